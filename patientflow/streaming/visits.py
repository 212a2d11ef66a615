"""Streaming deduplication of the visit report by phone number and day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import start_of_day
from patientflow.operators.joins import semi_join
from patientflow.operators.skipping import (
    collect_epoch_days,
    is_near_days,
    build_id_prefilter,
)
from patientflow.reports.visit_report import (
    deduplicate_by_phone_and_day,
    filter_reportable_visits,
)
from patientflow.rules import DEFAULT_TODAY, report_period
from patientflow.sinks.tables import KeyedTable
from patientflow.sources.schemas import APPOINTMENTS, CSR_TERMS, REGISTRATIONS
from patientflow.sources.tables import Source, read_stream, read_tables, require_columns
from patientflow.streaming.batches import run_stream_to_table
from patientflow.visits.history import get_dated_visits
from patientflow.workspace import materialize, resolve_target_folder

VISIT_COLUMNS = ("opd_date", "appointment_id", "patient_id", "appointment_date")


def stream_visit_dedup(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest visit per phone number and day, with the appointment count before deduplication.

    The stored row represents all earlier appointments: it is deduplicated with the new ones and the counts are summed.
    Future-dated visits are stored because they won't be redelivered, but are excluded from the result until their date.
    """
    require_columns(spark, source, REGISTRATIONS, CSR_TERMS)
    table = KeyedTable(
        spark,
        f"{resolve_target_folder(spark, target)}/live_visits",
        ["opd_date", "mobile_number"],
    )
    period = report_period(today)

    def get_candidate_visits(batch: DataFrame, patient_filter: Column) -> DataFrame:
        registrations, csr_terms = read_tables(spark, source, REGISTRATIONS, CSR_TERMS)
        visits = filter_reportable_visits(
            batch, registrations.filter(patient_filter), csr_terms
        )
        return visits.select(
            "mobile_number", *VISIT_COLUMNS, F.lit(1).alias("appointments")
        )

    def deduplicate_batch(batch: DataFrame) -> DataFrame:
        if table.exists():
            visits = materialize(
                get_candidate_visits(batch, build_id_prefilter(batch, "patient_id"))
            )
            existing = table.read().filter(
                is_near_days("opd_date", collect_epoch_days(visits, "opd_date"))
            )
            visits = visits.unionByName(
                semi_join(existing, visits, table.keys, match_nulls=True)
            )
        else:
            visits = get_candidate_visits(batch, F.lit(True))
        return deduplicate_by_phone_and_day(visits, appointments=F.sum("appointments"))

    appointments = read_stream(spark, source, APPOINTMENTS).filter(
        F.col("appointment_date") >= start_of_day(period.first)
    )
    stored = run_stream_to_table(
        get_dated_visits(appointments).select(*VISIT_COLUMNS),
        table,
        deduplicate_batch,
        every=every,
    )
    return stored.filter(period.has_day("opd_date"))
