"""Field-level change history for leads, which the Leads tab loses when a row is overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.leads.responses import (
    OBSERVATION_ORDER,
    read_responses,
    extract_observations,
)
from patientflow.operators.ordered import in_order, previous_row
from patientflow.sources.schemas import LEAD_DETAILS
from patientflow.sources.tables import Source
from patientflow.workspace import materialize


def lead_field_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per field change between consecutive observations of a lead, with the old and new values.

    The change occurred between ``unchanged_at`` and ``fetched_at``. Missing fields are treated as null.
    """
    observations = materialize(
        extract_observations(read_responses(spark, source), *LEAD_DETAILS)
    )
    prev = F.col("before")
    comparisons = (
        F.struct(
            F.lit(name).alias("field"),
            prev[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in LEAD_DETAILS
    )
    return (
        in_order(
            observations,
            ["lead_id"],
            OBSERVATION_ORDER,
            {"before": previous_row("fetched_at", *LEAD_DETAILS)},
        )
        .filter(prev.isNotNull())
        .select(
            "lead_id",
            *OBSERVATION_ORDER,
            F.inline(F.array(*comparisons)),
            prev["fetched_at"].alias("unchanged_at")
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
