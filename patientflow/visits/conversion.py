"""Conversion from first visit to plan enrollment."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import start_of_next_day
from patientflow.functions.text import format_yes_no
from patientflow.operators.joins import left_join_all
from patientflow.plans.lifecycle import get_dated_plans
from patientflow.rules import DEFAULT_TODAY
from patientflow.sources.schemas import (
    APPOINTMENTS,
    PLANS,
    PRESCRIPTIONS,
    REGISTRATIONS,
)
from patientflow.sources.tables import Source, read_tables
from patientflow.visits.history import get_dated_visits


def visit_to_plan_conversion(
    spark: SparkSession,
    source: Source,
    *,
    today: date = DEFAULT_TODAY,
    within_days: int = 45
) -> DataFrame:
    """Compute conversion from first visit to plan purchase, by lead source and clinician's advice.

    Patients whose conversion window (``within_days``) is still open are excluded. The exact median is cheap:
    Spark keeps one counter per distinct wait time, and there are at most ``within_days`` + 1 of those.
    """
    appointments, registrations, prescriptions, plans = read_tables(
        spark, source, APPOINTMENTS, REGISTRATIONS, PRESCRIPTIONS, PLANS
    )
    first_visits = (
        get_dated_visits(appointments)
        .filter(
            F.col("appointment_date")
            < start_of_next_day(today - timedelta(days=within_days))
        )
        .groupBy("patient_id")
        .agg(F.min("opd_date").alias("first_visit"))
    )
    # The set size is bounded by the number of distinct dates, however many plans a patient has.
    enrollments = (
        get_dated_plans(plans)
        .groupBy("patient_id")
        .agg(F.collect_set("enrollment_date").alias("enrolled_on"))
    )
    days_to_enroll = F.transform(
        "enrolled_on", lambda day: F.datediff(day, "first_visit")
    )
    advice = prescriptions.groupBy("patient_id").agg(
        format_yes_no(F.bool_or("suggest_rpp")).alias("advice")
    )
    patients = registrations.select("patient_id", "lead_source").join(
        first_visits, "patient_id"
    )
    return (
        left_join_all(patients, enrollments, advice, on="patient_id")
        .withColumn(
            "wait",
            F.array_min(
                F.filter(days_to_enroll, lambda days: days.between(0, within_days))
            ),
        )
        .groupBy("lead_source", F.coalesce("advice", F.lit("Unknown")).alias("advice"))
        .agg(
            F.count("*").alias("patients"),
            F.count("wait").alias("converted"),
            (F.count("wait") / F.count("*")).alias("conversion_rate"),
            F.median("wait").alias("median_wait"),
        )
    )
