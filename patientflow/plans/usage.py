"""Therapy session usage and coverage by care plan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import day_of
from patientflow.functions.numbers import null_to_zero
from patientflow.operators.intervals import join_best_interval
from patientflow.operators.joins import filter_not_null, left_join_all
from patientflow.operators.rows import union_by_name
from patientflow.plans.coverage import get_plan_intervals
from patientflow.rules import DEFAULT_TODAY, is_attended, is_missed, report_period
from patientflow.sources.schemas import PLANS, SESSIONS
from patientflow.sources.tables import Source, read_tables


def plan_session_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sessions by the plan active on the session date, using the latest plan when plans overlap."""
    plans, sessions = read_tables(spark, source, PLANS, SESSIONS)
    intervals = get_plan_intervals(plans)
    count_exprs = {
        "sessions": F.count("*"),
        "attended": F.count_if(is_attended()),
        "absent": F.count_if(is_missed()),
    }
    daily_counts = (
        filter_not_null(sessions, "patient_id", "session_date")
        .groupBy("patient_id", day_of("session_date").alias("day"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    attended_day = F.when(F.col("attended") > 0, F.col("day"))
    usage = (
        join_best_interval(
            daily_counts, intervals, "patient_id", "day", ["start", "plan_id"]
        )
        .groupBy("plan_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.min(attended_day).alias("first_attended"),
            F.max(attended_day).alias("last_attended"),
        )
    )
    return left_join_all(intervals, usage, on="plan_id").select(
        "plan_id",
        "patient_id",
        *(null_to_zero(name).alias(name) for name in count_exprs),
        "first_attended",
        "last_attended",
    )


def uncovered_sessions(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Summarize attended sessions in the report period that fall outside the patient's plan coverage.

    These sessions are unbilled care. Returns one row per patient and coverage gap.
    ``covered_until`` is the last covered day before the gap, or null if there is no earlier plan.
    """
    plans, sessions = read_tables(spark, source, PLANS, SESSIONS)
    attended = filter_not_null(sessions, "patient_id").filter(
        is_attended() & report_period(today).has_time("session_date")
    )
    timeline = union_by_name(
        [
            get_plan_intervals(plans).select(
                "patient_id", F.col("start").alias("day"), "end"
            ),
            attended.select("patient_id", day_of("session_date").alias("day")),
        ]
    )
    return (
        timeline.groupBy("patient_id", "day")
        .agg(
            F.max("end").alias("end"),
            F.count_if(F.col("end").isNull()).alias("sessions"),
        )
        .withColumn(
            "covered_until",
            F.max("end").over(Window.partitionBy("patient_id").orderBy("day")),
        )
        .filter(
            F.col("covered_until").isNull() | (F.col("covered_until") < F.col("day"))
        )
        .groupBy("patient_id", "covered_until")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("sessions").alias("sessions"),
        )
    )
