"""Streaming upserts of each lead's latest state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.leads.responses import get_latest_observations, extract_observations
from patientflow.sinks.tables import KeyedTable
from patientflow.sources.schemas import LEAD_RESPONSES
from patientflow.sources.tables import Source, read_stream
from patientflow.streaming.batches import run_stream_to_table
from patientflow.workspace import resolve_target_folder

FIELDS = ("lead_name", "lead_phone", "lead_stage")


def stream_lead_upsert(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each lead's latest observation, first and last seen times, and observation count from CRM responses.

    Observations are ordered by fetch time, not arrival time, so a late response never overwrites a newer one.
    """
    observations = extract_observations(
        read_stream(spark, source, LEAD_RESPONSES), *FIELDS
    )
    leads = get_latest_observations(
        observations, first_seen=F.min("fetched_at"), sightings=F.count("*")
    ).select(
        "lead_id",
        "stage_id",
        "request_id",
        *FIELDS,
        "first_seen",
        F.col("fetched_at").alias("last_seen"),
        "sightings",
    )
    return run_stream_to_table(
        leads,
        KeyedTable(
            spark, f"{resolve_target_folder(spark, target)}/live_leads", ["lead_id"]
        ),
        every=every,
    )
