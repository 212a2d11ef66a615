"""Match the session and feedback streams to track timely follow-up calls for attended sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import day_of
from patientflow.operators.hot_keys import salted_lookup
from patientflow.operators.joins import filter_not_null
from patientflow.operators.ordered import in_order, reverse_running_min
from patientflow.operators.skipping import (
    collect_epoch_days,
    is_near_days,
    build_id_prefilter,
)
from patientflow.rules import is_attended
from patientflow.sinks.tables import KeyedTable, StoredTable
from patientflow.sources.schemas import FEEDBACK, SESSIONS
from patientflow.sources.tables import Source, read_stream
from patientflow.streaming.batches import History, run_stream_to_table
from patientflow.workspace import resolve_target_folder

FOLLOW_UP_WINDOW = timedelta(days=3)


def stream_session_feedback(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream sessions and feedback, flagging attended sessions that received a call within 72 hours.

    Events may arrive in either order: each one triggers a recompute of the patient's sessions in the preceding three days.
    """
    folder = resolve_target_folder(spark, target)
    table = KeyedTable(
        spark, f"{folder}/session_follow_ups", ["session_date", "patient_id"]
    )
    history = History(
        StoredTable(spark, f"{folder}/sessions_and_calls", sorted_by=["day"]),
        _get_nearby_events,
    )
    sessions = _select_events(
        read_stream(spark, source, SESSIONS).filter(is_attended()),
        "session_date",
        is_call=False,
    )
    calls = _select_events(
        read_stream(spark, source, FEEDBACK), "feedback_date", is_call=True
    )
    return run_stream_to_table(
        sessions.unionByName(calls), table, follow_ups, history=history, every=every
    )


def follow_ups(events: DataFrame) -> DataFrame:
    """Match each distinct session in ``events`` to the first call within the follow-up window."""
    timeline = events.groupBy("patient_id", "at").agg(
        F.bool_or("is_call").alias("has_call"),
        F.bool_or(~F.col("is_call")).alias("has_session"),
    )
    next_call = reverse_running_min(F.when(F.col("has_call"), F.col("at")))
    is_within_window = F.col("next_call") <= F.col("at") + F.lit(FOLLOW_UP_WINDOW)
    return (
        in_order(
            timeline, ["patient_id"], ["at"], {"next_call": next_call}, sized_by=events
        )
        .filter("has_session")
        .select(
            "patient_id",
            F.col("at").alias("session_date"),
            F.when(is_within_window, F.col("next_call")).alias("first_feedback"),
            is_within_window.eqNullSafe(True).alias("followed_up"),
        )
    )


def _select_events(df: DataFrame, time_col: str, is_call: bool) -> DataFrame:
    return filter_not_null(df, "patient_id", time_col).select(
        "patient_id",
        F.col(time_col).alias("at"),
        day_of(time_col).alias("day"),
        F.lit(is_call).alias("is_call"),
    )


def _get_nearby_events(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the sessions in the batch or its lookback window, and all calls that could match them."""
    days = collect_epoch_days(batch, "day")
    window_days = FOLLOW_UP_WINDOW.days
    event_time = F.col("at")
    interval = F.lit(FOLLOW_UP_WINDOW)
    bounds = batch.groupBy("patient_id").agg(
        (F.min(event_time) - interval).alias("since"), F.max(event_time).alias("until")
    )
    is_affected = is_near_days("day", days, before=window_days) & (
        event_time <= F.col("until")
    )
    pruned = history.filter(
        is_near_days("day", days, before=window_days, after=window_days)
        & build_id_prefilter(batch, "patient_id")
    )
    return (
        salted_lookup(pruned, bounds, "patient_id")
        .filter(event_time.between(F.col("since"), F.col("until") + interval))
        .filter(F.col("is_call") | is_affected)
    )
