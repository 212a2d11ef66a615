"""Predict which sessions patients will miss."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import day_of, start_of_next_day, rolling_months
from patientflow.functions.numbers import null_to_zero
from patientflow.models.scoring import score_cases, smoothed_log_odds
from patientflow.operators.joins import filter_not_null, lookup
from patientflow.rules import DEFAULT_TODAY
from patientflow.sources.schemas import SESSIONS
from patientflow.sources.tables import Source, read_table

SCORED_MONTHS = 3


def session_absence_prediction(
    spark: SparkSession,
    source: Source,
    *,
    today: date = DEFAULT_TODAY,
    since: date | None = None,
    days_ahead: int = 0
) -> DataFrame:
    """Predict each session's absence probability, for targeting reminders.

    Sessions from ``since`` onwards (by default, the last three months) are scored by a model trained on earlier ones.
    Features are the session time and the patient's attendance on previous days.
    Sessions booked up to ``days_ahead`` days after ``today`` are also scored; their ``absent`` label is null.
    """
    since = since or rolling_months(today, SCORED_MONTHS).first
    is_upcoming = F.col("session_date") >= start_of_next_day(today)
    sessions = (
        filter_not_null(read_table(spark, source, SESSIONS), "patient_id")
        .filter(
            F.col("session_date")
            < start_of_next_day(today + timedelta(days=days_ahead))
        )
        .filter(F.col("is_absent").isNotNull() | is_upcoming)
        .groupBy("patient_id", "session_date")
        .agg(F.bool_or(F.when(~is_upcoming, F.col("is_absent"))).alias("absent"))
        .withColumn("day", day_of("session_date"))
    )
    features = {
        "weekday": F.dayofweek("day").cast("string"),
        "hour": F.hour("session_date").cast("string"),
        "absence_so_far": smoothed_log_odds(
            F.col("missed_before"), F.col("attended_before")
        ),
        "sessions_so_far": F.log1p(F.col("missed_before") + F.col("attended_before")),
        "missed_last_time": F.col("missed_last_time").cast("string"),
        "days_since_last": F.log1p("days_since_last"),
    }
    return score_cases(
        lookup(sessions, _build_history_features(sessions), ["patient_id", "day"]),
        "absent",
        features,
        learn_from=F.col("day") < since,
        score=F.col("day") >= since,
    ).select("patient_id", "session_date", "absent", "score")


def _build_history_features(sessions: DataFrame) -> DataFrame:
    """Build point-in-time attendance features per patient and session day, using only previous days."""
    daily_attendance = sessions.groupBy("patient_id", "day").agg(
        F.count_if("absent").alias("missed"),
        F.count_if(~F.col("absent")).alias("attended"),
        F.bool_or("absent").alias("missed_any"),
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    preceding_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_attendance.select(
        "patient_id",
        "day",
        null_to_zero(F.sum("missed").over(preceding_window)).alias("missed_before"),
        null_to_zero(F.sum("attended").over(preceding_window)).alias("attended_before"),
        F.last("missed_any", ignorenulls=True)
        .over(preceding_window)
        .alias("missed_last_time"),
        F.datediff("day", F.lag("day").over(patient_window)).alias("days_since_last"),
    )
