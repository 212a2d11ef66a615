"""Incrementally refresh the monthly partitions of the rolling sessions table for the report period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import month_of, shift_months
from patientflow.operators.rows import create_local_df
from patientflow.rules import DEFAULT_TODAY, is_entered_by, report_period
from patientflow.sinks.tables import SlicedTable
from patientflow.sources.schemas import SESSIONS
from patientflow.sources.tables import Source, read_table, require_columns
from patientflow.workspace import resolve_target_folder

EMPTY_PARTITION_STATS = {"rows": 0, "checksum": None}


def refresh_months(table: SlicedTable, sessions: DataFrame, today: date) -> DataFrame:
    """Refresh the table as of ``today`` and return the action taken for each monthly partition.

    Each partition's row count and checksum are committed with its files. Comparing them with the source detects
    late-arriving, updated and deleted rows without scanning the table; only changed partitions are written.
    """
    snapshot = sessions.filter(
        is_entered_by(today) & report_period(today).has_time("session_date")
    )
    snapshot = snapshot.withColumn("month", month_of("session_date"))
    checksum_agg = F.sum(F.xxhash64(*sessions.columns).cast("decimal(38, 0)")).cast(
        "string"
    )
    summaries = snapshot.groupBy("month").agg(F.count("*"), checksum_agg).collect()

    stored_stats = table.version().notes.get("months", {})
    source_stats = {
        month.isoformat(): {"rows": count, "checksum": checksum}
        for month, count, checksum in summaries
    }
    changes = []
    for month in sorted(stored_stats.keys() | source_stats.keys()):
        old = stored_stats.get(month, EMPTY_PARTITION_STATS)
        new = source_stats.get(month, EMPTY_PARTITION_STATS)
        changes.append(
            (
                date.fromisoformat(month),
                old["rows"],
                new["rows"],
                _get_refresh_action(old, new),
            )
        )
    stale_months = [month for month, *_, action in changes if action != "untouched"]
    if stale_months or not table.exists():
        table.replace_slices(
            snapshot.filter(F.col("month").isin(stale_months)),
            stale_months,
            months=source_stats,
        )
    return create_local_df(
        table.spark,
        changes,
        "month date, rows_before bigint, rows_after bigint, action string",
    )


def session_month_refresh(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Refresh the rolling sessions table: add new partitions, overwrite changed ones and drop expired ones.

    If the table doesn't exist, it is first built as of a month ago so that the result shows one month of changes.
    """
    require_columns(spark, source, SESSIONS)
    sessions = read_table(spark, source, SESSIONS)
    table = SlicedTable(
        spark, f"{resolve_target_folder(spark, target)}/sessions_by_month", "month"
    )
    if not table.exists():
        refresh_months(table, sessions, shift_months(today, -1))
    return refresh_months(table, sessions, today)


def _get_refresh_action(old_stats: dict, new_stats: dict) -> str:
    if old_stats == EMPTY_PARTITION_STATS:
        return "added"
    if new_stats == EMPTY_PARTITION_STATS:
        return "dropped"
    return "untouched" if old_stats == new_stats else "rewritten"
