"""Streaming upserts of each patient's current plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.operators.dedup import last_per_key
from patientflow.plans.lifecycle import (
    PLAN_ORDER,
    REVIVAL,
    get_dated_plans,
    with_lifecycle,
)
from patientflow.sinks.tables import KeyedTable, StoredTable
from patientflow.sources.schemas import PLANS
from patientflow.sources.tables import Source, read_stream
from patientflow.streaming.batches import History, run_stream_to_table
from patientflow.workspace import resolve_target_folder


def stream_plan_status(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each patient's latest plan, its status, and their plan and revival counts as plans arrive.

    A backdated plan changes the status of the next one, so affected patients are recomputed from their full plan history.
    """
    folder = resolve_target_folder(spark, target)
    table = KeyedTable(spark, f"{folder}/current_plans", ["patient_id"])
    history = History(
        StoredTable(spark, f"{folder}/arrived_plans", sorted_by=["patient_id"])
    )
    return run_stream_to_table(
        get_dated_plans(read_stream(spark, source, PLANS)),
        table,
        current_plans,
        history=history,
        every=every,
    )


def current_plans(plans: DataFrame) -> DataFrame:
    """Return each patient's latest plan with its status, and their ``plans`` and ``revivals`` counts."""
    return last_per_key(
        with_lifecycle(plans).select(*plans.columns, "plan_status"),
        ["patient_id"],
        PLAN_ORDER,
        plans=F.count("*"),
        revivals=F.count_if(F.col("plan_status") == REVIVAL),
    )
