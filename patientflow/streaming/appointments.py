"""Maintain an appointments replica and its daily counts from a change data capture (CDC) feed."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import day_of
from patientflow.operators.dedup import last_per_key
from patientflow.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    filter_not_null,
    lookup,
)
from patientflow.operators.skipping import collect_epoch_days, is_near_days
from patientflow.rules import has_visit_status
from patientflow.sinks.tables import KeyedTable
from patientflow.sources.schemas import APPOINTMENT_CHANGES
from patientflow.sources.tables import Source, read_stream
from patientflow.streaming.batches import run_stream_to_table
from patientflow.workspace import (
    ScratchTable,
    materialize_with_metrics,
    resolve_target_folder,
)

GROUP = ["opd_date", "hosp_name"]
COUNTS = ("appointments", "visits", "patients")
# The only stored columns needed to compare versions and compute the daily counts.
OUTLINE = ["_id", "version", "is_deleted", *GROUP, "appointment_status", "patient_id"]


def follow_appointment_changes(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the source's ``appointment_changes`` into a replica and maintain daily counts per hospital.

    The highest version is kept regardless of arrival order. Deletes are stored as tombstones (``is_deleted``) so
    late changes cannot restore them. Each batch recomputes counts only for the affected days and hospitals.
    """
    folder = resolve_target_folder(spark, target)
    replica = KeyedTable(spark, f"{folder}/live_appointments", ["_id"])
    counts_table = KeyedTable(
        spark,
        f"{folder}/daily_appointments",
        GROUP,
        deleted_if=F.col("appointments") == 0,
    )
    cleanup_stack = ExitStack()

    def merge_changes(batch: DataFrame) -> DataFrame:
        """Write counts before the replica is updated, so a retry after a failure between the writes is idempotent."""
        # The previous batch is already committed to the replica, so its scratch table can be dropped.
        cleanup_stack.close()
        candidates, unaffected = _split_merge_candidates(replica, batch)
        latest_versions = ScratchTable(_get_latest_versions(batch, candidates))
        cleanup_stack.callback(latest_versions.drop)
        upserts = latest_versions.rows.filter(F.col("layer").isNull())
        affected_groups = filter_not_null(
            batch.select(*GROUP).union(upserts.select("former_group.*")), "opd_date"
        ).distinct()
        affected_groups, (group_count,) = materialize_with_metrics(
            affected_groups, F.count("*")
        )
        snapshot = latest_versions.rows.select(*OUTLINE).unionByName(unaffected)
        pruned = snapshot.filter(
            is_near_days("opd_date", collect_epoch_days(affected_groups, "opd_date"))
        )
        affected_rows = lookup(
            pruned,
            broadcast_if_small(affected_groups, group_count),
            GROUP,
            "left_semi",
            match_nulls=True,
        )
        counts_table.append(_compute_daily_counts(affected_rows, affected_groups))
        return upserts.select(*batch.columns)

    changes = filter_not_null(read_stream(spark, source, APPOINTMENT_CHANGES), "_id")
    with cleanup_stack:
        run_stream_to_table(
            changes.withColumn("opd_date", day_of("appointment_date")),
            replica,
            merge_changes,
            every=every,
        )
    return counts_table.read().select("hosp_name", "opd_date", *COUNTS)


def _split_merge_candidates(
    replica: KeyedTable, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows (``OUTLINE`` columns) into versions to shuffle with the batch and the remaining appointments.

    A small batch selects candidates with a broadcast join. A large one uses all rows, as filtering would also shuffle them.
    """
    empty_df = batch.select(*OUTLINE).limit(0)
    if not replica.exists():
        return empty_df.withColumn("layer", F.lit(0)), empty_df
    stored = replica.read_unmerged("layer").select(*OUTLINE, "layer")
    if batch.count() > MAX_BROADCAST_ROWS:
        return stored, empty_df
    ids = F.broadcast(batch.select("_id").distinct())
    return lookup(stored, ids, "_id", "left_semi"), lookup(
        replica.read().select(*OUTLINE), ids, "_id", "left_anti"
    )


def _get_latest_versions(batch: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each appointment's highest version, with its currently stored day and hospital as ``former_group``.

    Incoming rows have a null ``layer``, so the stored row takes precedence on a tie.
    """
    versions = batch.unionByName(candidates, allowMissingColumns=True)
    former_group = F.max_by(F.struct(*GROUP), "layer")
    return last_per_key(
        versions, ["_id"], ["version", "is_deleted", "layer"], former_group=former_group
    )


def _compute_daily_counts(appointments: DataFrame, groups: DataFrame) -> DataFrame:
    visit_patient_id = F.when(has_visit_status(), F.col("patient_id"))
    active = appointments.filter(~F.col("is_deleted").eqNullSafe(True))
    counts = active.groupBy(*GROUP).agg(
        F.count("*"), F.count(visit_patient_id), F.count_distinct(visit_patient_id)
    )
    return lookup(groups, counts.toDF(*GROUP, *COUNTS), GROUP, match_nulls=True).fillna(
        0
    )
