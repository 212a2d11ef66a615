"""Therapy session attendance metrics and absence streaks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import day_of, start_of_next_day, month_of
from patientflow.operators.joins import filter_not_null
from patientflow.patients.sponsorship import with_category
from patientflow.rules import DEFAULT_TODAY, is_attended, is_missed, report_period
from patientflow.sources.schemas import CSR_TERMS, REGISTRATIONS, SESSIONS
from patientflow.sources.tables import Source, read_table, read_tables


def staff_session_attendance(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute monthly session counts and absence rates by staff member and patient category (Regular or CSR)."""
    sessions, registrations, csr_terms = read_tables(
        spark, source, SESSIONS, REGISTRATIONS, CSR_TERMS
    )
    count_exprs = {
        "sessions": F.count("*"),
        "attended": F.count_if(is_attended()),
        "absent": F.count_if(is_missed()),
        "unmarked": F.count_if(F.col("is_absent").isNull()),
    }
    counts_by_patient = (
        sessions.filter(report_period(today).has_time("session_date"))
        .groupBy(
            "created_by_user_id", month_of("session_date").alias("month"), "patient_id"
        )
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        with_category(counts_by_patient, registrations, csr_terms)
        .groupBy("created_by_user_id", "month", "category_type")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.count("patient_id").alias("patients")
        )
        .withColumn(
            "absence_rate", F.try_divide("absent", F.col("attended") + F.col("absent"))
        )
    )


def absence_streaks(
    spark: SparkSession,
    source: Source,
    *,
    today: date = DEFAULT_TODAY,
    least_days: int = 3
) -> DataFrame:
    """Find streaks of at least ``least_days`` consecutive missed session days, with the patient's return date.

    A day is missed if all sessions with recorded attendance were missed. Uses gaps and islands: the running
    count of prior attended days groups each streak with the attended day that ends it.
    """
    daily_attendance = (
        filter_not_null(read_table(spark, source, SESSIONS), "patient_id", "is_absent")
        .filter(F.col("session_date") < start_of_next_day(today))
        .groupBy("patient_id", day_of("session_date").alias("day"))
        .agg(F.bool_and("is_absent").alias("missed"))
    )
    day, missed = F.col("day"), F.col("missed")
    prior_days_window = (
        Window.partitionBy("patient_id")
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_attendance.withColumn(
            "attended_before", F.count(F.when(~missed, day)).over(prior_days_window)
        )
        .groupBy("patient_id", "attended_before")
        .agg(
            F.min(F.when(missed, day)).alias("first_missed"),
            F.max(F.when(missed, day)).alias("last_missed"),
            F.count_if(missed).alias("missed_days"),
            F.max(F.when(~missed, day)).alias("returned_on"),
        )
        .filter(F.col("missed_days") >= least_days)
        .drop("attended_before")
    )
