"""Acquisition paths and marketer attribution for each patient's first plan."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import month_of
from patientflow.functions.numbers import sum_finite
from patientflow.functions.text import is_non_empty
from patientflow.operators.dedup import first_per_key
from patientflow.operators.joins import left_join_all
from patientflow.plans.lifecycle import PLAN_ORDER, get_dated_plans, get_recent_plans
from patientflow.rules import DEFAULT_TODAY, is_plan_report_eligible
from patientflow.sources.schemas import APPOINTMENTS, PLANS, REGISTRATIONS
from patientflow.sources.tables import Source, read_tables
from patientflow.visits.history import get_first_bookings

# Acquisition path labels used in the plan report.
DIRECT_PLAN = "Direct Plan"
AFTER_OPD = "After OPD"


def acquisition_path() -> Column:
    """Derive the acquisition path from ``get_first_bookings`` output. Any booking counts, even one after the plan."""
    return F.when(F.col("has_booking"), AFTER_OPD).otherwise(DIRECT_PLAN)


def plan_acquisition_path(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Classify each first plan's acquisition path and flag whether the first booking was on or before enrolment."""
    plans, appointments = read_tables(spark, source, PLANS, APPOINTMENTS)
    first_plans = first_per_key(
        get_recent_plans(plans, today).drop("due_date"), ["patient_id"], PLAN_ORDER
    )
    return left_join_all(
        first_plans, get_first_bookings(appointments), on="patient_id"
    ).select(
        "patient_id",
        "plan_id",
        "enrollment_date",
        acquisition_path().alias("direct_after_opd"),
        "first_booked_day",
        (F.col("first_booked_day") <= F.col("enrollment_date"))
        .eqNullSafe(True)
        .alias("booked_before_plan"),
    )


def marketer_leaderboard(
    spark: SparkSession, source: Source, *, places: int = 5
) -> DataFrame:
    """Rank each month's top marketers by the number of first-time plan buyers referred. Ties share a rank."""
    plans, registrations = read_tables(spark, source, PLANS, REGISTRATIONS)
    referred_patients = registrations.filter(
        is_plan_report_eligible() & is_non_empty(F.col("marketing_person_name"))
    )
    return (
        first_per_key(
            get_dated_plans(plans, "amount").drop("due_date"),
            ["patient_id"],
            PLAN_ORDER,
        )
        .join(
            referred_patients.select("patient_id", "marketing_person_name"),
            "patient_id",
        )
        .groupBy(month_of("enrollment_date").alias("month"), "marketing_person_name")
        .agg(
            F.count("*").alias("new_patients"),
            sum_finite(F.col("amount")).alias("amount"),
        )
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy("month").orderBy(F.desc("new_patients"))),
        )
        .filter(F.col("place") <= places)
        .withColumn("place", F.col("place").cast("bigint"))
    )
