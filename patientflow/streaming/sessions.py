"""Streaming tables derived from therapy sessions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import day_of, start_of_day
from patientflow.operators.intervals import sessionize_days
from patientflow.operators.joins import filter_not_null, lookup
from patientflow.operators.skipping import (
    collect_epoch_days,
    is_near_days,
    build_id_prefilter,
)
from patientflow.patients.sponsorship import with_category
from patientflow.rules import DEFAULT_TODAY, is_attended, is_missed, report_period
from patientflow.sinks.tables import KeyedTable, StoredTable
from patientflow.sources.schemas import CSR_TERMS, REGISTRATIONS, SESSIONS
from patientflow.sources.tables import Source, read_stream, read_tables, require_columns
from patientflow.streaming.batches import History, run_stream_to_table
from patientflow.workspace import resolve_target_folder

WATERMARK_DELAY = timedelta(hours=24)
INACTIVITY_DAYS = 45


def stream_session_report(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and append the report period's sessions as they arrive, enriched with lead source and category.

    Future-dated sessions are stored because they won't be redelivered, but are excluded from the result until their date.
    """
    require_columns(spark, source, REGISTRATIONS, CSR_TERMS)
    table = StoredTable(
        spark,
        f"{resolve_target_folder(spark, target)}/live_sessions",
        sorted_by=["entered"],
    )
    period = report_period(today)

    def deduplicate_and_enrich(batch: DataFrame) -> DataFrame:
        registrations, csr_terms = read_tables(spark, source, REGISTRATIONS, CSR_TERMS)
        new_sessions = batch.distinct()
        if table.exists():
            registrations = registrations.filter(
                build_id_prefilter(batch, "patient_id")
            )
            # Prune by entry date: duplicates share it, and a batch rarely spans more than one or two dates.
            existing = (
                table.read()
                .filter(is_near_days("entered", collect_epoch_days(batch, "entered")))
                .select(*batch.columns)
            )
            new_sessions = lookup(
                new_sessions, existing, batch.columns, "left_anti", match_nulls=True
            )
        return with_category(new_sessions, registrations, csr_terms).drop(
            "report_copies"
        )

    sessions = (
        read_stream(spark, source, SESSIONS)
        .filter(F.col("session_date") >= start_of_day(period.first))
        .withColumn(
            "entered", F.coalesce(day_of("date_created"), day_of("session_date"))
        )
    )
    return (
        run_stream_to_table(sessions, table, deduplicate_and_enrich, every=every)
        .filter(period.has_time("session_date"))
        .drop("entered")
    )


def stream_daily_attendance(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily session and absence counts per staff member, updating past days when late data arrives."""
    table = KeyedTable(
        spark,
        f"{resolve_target_folder(spark, target)}/daily_attendance",
        ["session_day", "created_by_user_id"],
    )
    counts = (
        filter_not_null(read_stream(spark, source, SESSIONS), "session_date")
        .groupBy(day_of("session_date").alias("session_day"), "created_by_user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(is_attended()).alias("attended"),
            F.count_if(is_missed()).alias("absent"),
            F.count_if(
                F.col("date_created") > F.col("session_date") + F.lit(WATERMARK_DELAY)
            ).alias("late_rows"),
        )
    )
    return run_stream_to_table(counts, table, every=every)


def stream_care_episodes(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each patient's attended sessions into episodes of care, which end after 45 days of inactivity.

    A late session can extend an episode or merge two, so all of a patient's episodes are replaced together.
    """
    folder = resolve_target_folder(spark, target)
    table = KeyedTable(spark, f"{folder}/care_episodes", ["patient_id"])
    history = History(
        StoredTable(spark, f"{folder}/attended_days", sorted_by=["patient_id"]),
        summary=_sum_daily_sessions,
    )
    sessions = filter_not_null(
        read_stream(spark, source, SESSIONS), "patient_id", "session_date"
    ).filter(is_attended())
    attended = sessions.select(
        "patient_id", day_of("session_date").alias("day"), F.lit(1).alias("sessions")
    )
    return run_stream_to_table(
        attended, table, care_episodes, history=history, every=every
    )


def care_episodes(attended: DataFrame) -> DataFrame:
    """Sessionize attendance rows (``patient_id``, ``day`` and a ``sessions`` count) into episodes of care."""
    previous_day = F.lag("day").over(Window.partitionBy("patient_id").orderBy("day"))
    return (
        sessionize_days(
            _sum_daily_sessions(attended),
            ["patient_id"],
            "day",
            previous_day,
            INACTIVITY_DAYS,
        )
        .groupBy("patient_id", "spell_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("sessions").alias("sessions"),
            F.count("*").alias("session_days"),
        )
        .drop("spell_no")
    )


def _sum_daily_sessions(attended: DataFrame) -> DataFrame:
    return attended.groupBy("patient_id", "day").agg(
        F.sum("sessions").alias("sessions")
    )
