"""Feedback call volumes, no-contact rates and session attribution."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import Period, day_of
from patientflow.functions.numbers import null_to_zero
from patientflow.operators.intervals import day_sequence
from patientflow.operators.joins import filter_not_null, lookup
from patientflow.operators.ordered import in_order, running_max
from patientflow.operators.rows import union_by_name
from patientflow.rules import DEFAULT_TODAY, is_missed, report_period
from patientflow.sources.schemas import FEEDBACK, SESSIONS
from patientflow.sources.tables import Source, read_table, read_tables

TREND_DAYS = 28


def hospital_feedback_trend(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute daily call counts per hospital, with rolling 28-day totals and no-contact rates."""
    output_period = report_period(today)
    input_period = Period(output_period.first - timedelta(days=TREND_DAYS - 1), today)
    daily_counts = (
        read_table(spark, source, FEEDBACK)
        .filter(input_period.has_time("feedback_date"))
        .groupBy("hosp_name", day_of("feedback_date").alias("feedback_day"))
        .agg(
            F.count("*").alias("calls"),
            F.count("is_absent").alias("marked"),
            F.count_if(is_missed()).alias("absent"),
        )
    )
    hospitals = (
        daily_counts.filter(output_period.has_day("feedback_day"))
        .select("hosp_name")
        .distinct()
    )
    date_spine = hospitals.withColumn(
        "feedback_day", F.explode(day_sequence(input_period))
    )
    rolling_window = (
        Window.partitionBy("hosp_name")
        .orderBy("feedback_day")
        .rowsBetween(1 - TREND_DAYS, Window.currentRow)
    )
    return (
        lookup(
            date_spine, daily_counts, ["hosp_name", "feedback_day"], match_nulls=True
        )
        .select(
            "hosp_name",
            "feedback_day",
            null_to_zero("calls").alias("calls"),
            null_to_zero(F.sum("calls").over(rolling_window)).alias("calls_28d"),
            null_to_zero(F.sum("absent").over(rolling_window)).alias("absent_28d"),
            F.try_divide(
                F.sum("absent").over(rolling_window),
                F.sum("marked").over(rolling_window),
            ).alias("absent_rate_28d"),
        )
        .filter(output_period.has_day("feedback_day"))
    )


def feedback_last_session(spark: SparkSession, source: Source) -> DataFrame:
    """Match each feedback call to the patient's latest session at or before the call.

    This as-of join avoids pairwise matching by unioning calls and sessions and forward-filling the latest session.
    """
    feedback, sessions = read_tables(spark, source, FEEDBACK, SESSIONS)
    call_events = feedback.select(
        "patient_id", F.col("feedback_date").alias("at"), F.lit(True).alias("is_call")
    )
    session_events = sessions.select(
        "patient_id",
        F.col("session_date").alias("at"),
        F.lit(False).alias("is_call"),
        "is_absent",
    )
    events = filter_not_null(
        union_by_name([call_events, session_events]), "patient_id", "at"
    )
    events_by_timestamp = events.groupBy("patient_id", "at").agg(
        F.count_if("is_call").alias("feedback_rows"),
        F.bool_or(~F.col("is_call")).alias("has_session"),
        F.bool_or("is_absent").alias("is_absent"),
    )
    last_session = running_max(
        F.when(F.col("has_session"), F.struct("at", "is_absent"))
    )
    timeline = in_order(
        events_by_timestamp,
        ["patient_id"],
        ["at"],
        {"session": last_session},
        sized_by=events,
    )
    return timeline.filter(F.col("feedback_rows") > 0).select(
        "patient_id",
        F.col("at").alias("feedback_date"),
        "feedback_rows",
        F.col("session.at").alias("session_date"),
        F.datediff(day_of("at"), day_of("session.at")).alias("days_since"),
        F.col("session.is_absent").alias("session_absent"),
    )
