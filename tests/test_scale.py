"""Tests for the query plan properties that let jobs handle large, skewed tables and executor loss."""

import re
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from patientflow.operators.components import find_component_roots
from patientflow.operators.hot_keys import HOT_KEY_SETTING, salted_lookup
from patientflow.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, lookup
from patientflow.operators.ordered import in_order, add_row_numbers, running_row_number
from patientflow.operators.rows import repeat_rows
from patientflow.operators.skipping import MAX_IN_LIST_IDS, exclude_existing_ids
from patientflow.patients.duplicates import duplicate_patients
from patientflow.reports.refresh import REPORTS
from patientflow.reports.visit_report import VISIT_REPORT
from patientflow.rules import DEFAULT_TODAY
from patientflow.sinks.tables import StoredTable
from patientflow.sources.schemas import REGISTRATIONS
from patientflow.streaming.batches import of_same_patients
from patientflow.streaming.plans import current_plans
from patientflow.streaming.sessions import care_episodes
from patientflow.workspace import CHECKPOINT_SETTING, materialize, get_shared_folder
from tests.builders import patient
from tests.support import (
    LARGE_INPUT_SETTINGS,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, with the AQE skew threshold lowered to 100 KB."""
    skew_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        HOT_KEY_SETTING: 1_000,
    }
    with settings(spark, LARGE_INPUT_SETTINGS | skew_conf):
        yield spark.range(ROW_COUNT, numPartitions=16).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS at"
        )


def largest_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    return (
        df.withColumn("part", F.spark_partition_id())
        .toPandas()
        .part.value_counts(normalize=True)
        .max()
    )


def test_lookup_splits_hot_key_when_joining_aggregate_on_same_key(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_partition_fraction(skewed.join(counts_df, "key", "left")) > 1 / 3
    assert largest_partition_fraction(lookup(skewed, counts_df, "key")) < 0.1


def test_salting_distributes_identical_rows_below_aqe_skew_threshold(spark, skewed):
    duplicates_df = skewed.withColumn("at", F.xxhash64("key"))
    lookup_df = spark.range(ROW_COUNT).selectExpr("id AS key", "-id AS fact")
    assert largest_partition_fraction(lookup(duplicates_df, lookup_df, "key")) > 1 / 3
    assert (
        largest_partition_fraction(salted_lookup(duplicates_df, lookup_df, "key")) < 0.1
    )


def test_ordered_measures_split_hot_key(skewed):
    assert (
        largest_partition_fraction(
            in_order(skewed, ["key"], ["at"], {"place": running_row_number()})
        )
        < 0.1
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_add_row_numbers_keeps_partitions_balanced(skewed, within):
    assert (
        largest_partition_fraction(
            add_row_numbers(skewed, "place", ["at"], within=within)
        )
        < 0.1
    )


def test_repeat_rows_distributes_copies_across_partitions(skewed):
    assert (
        largest_partition_fraction(
            repeat_rows(skewed.limit(1), F.lit(ROW_COUNT), ROW_COUNT)
        )
        < 0.1
    )


def test_duplicate_detection_distributes_similar_names_across_partitions(
    spark, skewed, source
):
    suffixes = product(map(chr, range(0x4E00, 0x4E00 + 50)), repeat=2)
    registrations = [
        patient(n, patient_name=f"Asha {a}{b}", mobile_number="5550000001")
        for n, (a, b) in enumerate(suffixes)
    ]
    captured_dfs = []

    def in_order_spy(*args, **kwargs):
        captured_dfs.append(in_order(*args, **kwargs))
        return captured_dfs[-1]

    with patch("patientflow.patients.duplicates.in_order", in_order_spy):
        result_df = duplicate_patients(spark, source({REGISTRATIONS: registrations}))
    assert collect_sorted_rows(result_df, "patient_id", "earlier_matches") == [
        (n, n) for n in range(1, len(registrations))
    ]
    assert largest_partition_fraction(captured_dfs[0]) < 0.15


def test_small_batch_pushes_down_in_filter_to_history_scan(spark, target):
    history_table = StoredTable(spark, target, sorted_by=["patient_id"])
    history_table.append(spark.range(ROW_COUNT).toDF("patient_id"))
    matched_df = of_same_patients(
        history_table.read(), spark.range(0, 2 * MAX_IN_LIST_IDS, 2).toDF("patient_id")
    )
    assert re.search(
        r"PushedFilters: \[.*In\(patient_id", get_executed_plan(matched_df)
    )
    assert matched_df.count() == MAX_IN_LIST_IDS


@pytest.mark.parametrize("changes", [care_episodes, current_plans])
def test_large_batch_semi_joins_history_before_shuffle(spark, skewed, target, changes):
    history_table = StoredTable(spark, target, sorted_by=["patient_id"])
    date_exprs = (
        f"DATE '2025-01-01' AS {name}"
        for name in ("day", "enrollment_date", "due_date")
    )
    history_table.append(
        spark.range(ROW_COUNT).selectExpr(
            "id AS patient_id", "id AS plan_id", "1 AS sessions", *date_exprs
        )
    )
    changed_df = changes(
        of_same_patients(
            history_table.read(), spark.range(0, ROW_COUNT, 10).toDF("patient_id")
        )
    )
    assert changed_df.count() == ROW_COUNT // 10 > MAX_IN_LIST_IDS
    # Physical plans are printed from the final operator down to the scans.
    pre_shuffle_plan = (
        get_executed_plan(changed_df)
        .partition("FileScan")[0]
        .rpartition("Exchange hashpartitioning")[2]
    )
    assert re.search(r"BroadcastHashJoin \[patient_id.*LeftSemi", pre_shuffle_plan)


def test_incremental_load_limits_scan_to_new_ids(spark, target):
    spark.range(ROW_COUNT).write.parquet(target)
    new_df = exclude_existing_ids(
        spark.read.parquet(target), spark.range(ROW_COUNT - 10), "id"
    )
    assert f"GreaterThanOrEqual(id,{ROW_COUNT - 10})" in get_executed_plan(new_df)


def test_broadcast_if_small_respects_row_count_threshold(spark, skewed):
    keys_df = spark.range(3).toDF("key")
    small_df = broadcast_if_small(keys_df, 3)
    large_df = broadcast_if_small(keys_df, MAX_BROADCAST_ROWS + 1)
    assert "Broadcast" in get_executed_plan(lookup(skewed, small_df, "key", "inner"))
    assert "Broadcast" not in get_executed_plan(
        lookup(skewed, large_df, "key", "inner")
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.tab)
def test_reports_need_no_broadcast_cross_join_python_udf_or_single_partition(
    spark, sample_tables, report
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(
            report.format(report.rows(spark, sample_tables, DEFAULT_TODAY))
        )
    assert (
        re.findall(r"Broadcast\w+|CartesianProduct|\w+Python|SinglePartition", plan)
        == []
    )


def test_visit_report_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        plan = get_executed_plan(VISIT_REPORT.rows(spark, sample_tables, DEFAULT_TODAY))
    pushed_filters, read_schemas = (
        " ".join(re.findall(pattern, plan))
        for pattern in (r"PushedFilters: .*\]", r"ReadSchema: .*")
    )
    assert "GreaterThanOrEqual(appointment_date,2024-06-01T00:00)" in pushed_filters
    assert "In(appointment_status, [1,5])" in pushed_filters
    assert "date_created" not in read_schemas


@pytest.mark.parametrize("as_table", [False, True])
def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, as_table):
    with patch.object(
        spark.conf, "get", return_value=tmp_path.as_uri()
    ) as mock_conf_get:
        df = materialize(spark.range(5), as_table=as_table)
    mock_conf_get.assert_any_call(CHECKPOINT_SETTING, None)
    assert list(tmp_path.rglob("part-*"))
    assert df.count() == 5


def test_connected_components_keeps_only_final_scratch_table(spark):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.glob("patientflow-*"))
    assert (
        find_component_roots(
            spark.range(20).selectExpr("id", "id + 1 AS next"), "id", "next"
        ).count()
        == 20
    )
    assert len(set(shared_dir.glob("patientflow-*")) - existing_paths) == 1


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(spark):
    sc = spark.sparkContext
    with patch.object(spark.conf, "get", return_value=None), patch.object(
        sc, "master", "yarn"
    ):
        with patch.object(sc, "getCheckpointDir", return_value=None):
            with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
                get_shared_folder(spark)
