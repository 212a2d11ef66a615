"""Persisted plan status table, updated incrementally for late-arriving and corrected plans."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import rolling_months
from patientflow.operators.compare import find_changed_rows
from patientflow.operators.joins import (
    anti_join,
    semi_join,
    filter_not_null,
    left_join_all,
)
from patientflow.operators.rows import union_by_name
from patientflow.plans.lifecycle import get_dated_plans, with_lifecycle
from patientflow.rules import DEFAULT_TODAY, is_entered_by
from patientflow.sinks.tables import KeyedTable
from patientflow.sources.schemas import PLANS
from patientflow.sources.tables import Source, read_table, require_columns
from patientflow.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_target_folder,
)

PLAN_COLUMNS = ("plan_id", "patient_id", "enrollment_date", "due_date")
STATUS_COLUMNS = ("plan_status", "months_with_us")
# The initial load is built as of this many whole months ago, so the first run shows the effect of late-arriving plans.
FIRST_BUILD_MONTHS_AGO = 3


def compute_plan_statuses(plans: DataFrame) -> DataFrame:
    """Compute status table rows from dated plans. The input must include each patient's full plan history."""
    return with_lifecycle(plans).select(*PLAN_COLUMNS, *STATUS_COLUMNS)


def merge_plans(table: KeyedTable, batch: DataFrame) -> int:
    """Upsert dated plans into the status table by plan id, and return the number of rows that changed.

    Only patients affected by the batch are recomputed, and only changed rows are written.
    A row with a null ``patient_id`` is a tombstone that deletes the plan.
    """
    existing = table.read()
    # A correction may reassign a plan to another patient, so the previous patient must be recomputed too.
    affected_patients = union_by_name(
        [batch, semi_join(existing, batch, "plan_id")]
    ).select("patient_id")
    affected_plans = materialize(semi_join(existing, affected_patients, "patient_id"))
    merged = anti_join(
        affected_plans.select(*PLAN_COLUMNS), batch, "plan_id"
    ).unionByName(batch)
    changed = compute_plan_statuses(filter_not_null(merged, "patient_id")).subtract(
        affected_plans
    )
    return table.append(union_by_name([changed, batch.filter(_is_withdrawn())]))


def plan_status_incremental_merge(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Merge new, updated and deleted plans into the status table, and return each current plan's merge action.

    The batch is the full diff between the source and the table, regardless of when the last run was. A backdated
    plan changes the status and running count of subsequent plans.
    """
    require_columns(spark, source, PLANS)
    plans = read_table(spark, source, PLANS)
    in_initial_load = is_entered_by(
        rolling_months(today, FIRST_BUILD_MONTHS_AGO).first - timedelta(days=1)
    )
    table = KeyedTable(
        spark,
        f"{resolve_target_folder(spark, target)}/plan_status",
        ["plan_id"],
        deleted_if=_is_withdrawn(),
    )
    if not table.exists():
        table.replace(
            compute_plan_statuses(get_dated_plans(plans.filter(in_initial_load)))
        )
    previous_statuses = table.read().select(
        "plan_id", F.struct(*STATUS_COLUMNS).alias("before")
    )
    changes = find_changed_rows(
        table.read().select(*PLAN_COLUMNS), get_dated_plans(plans), ["plan_id"]
    )
    batch, (batch_size,) = materialize_with_metrics(
        changes.select("plan_id", "new.*"), F.count("*")
    )
    if batch_size:
        merge_plans(table, batch)
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") != F.struct(*STATUS_COLUMNS), "updated")
        .otherwise("unchanged")
    )
    return left_join_all(table.read(), previous_statuses, on="plan_id").select(
        "plan_id",
        "patient_id",
        "enrollment_date",
        *STATUS_COLUMNS,
        F.col("before.plan_status").alias("previous_status"),
        action.alias("action"),
    )


def _is_withdrawn() -> Column:
    return F.col("patient_id").isNull()
