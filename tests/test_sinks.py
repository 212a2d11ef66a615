from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from patientflow.operators.rows import create_local_df
from patientflow.sinks import tables
from patientflow.sinks.folder import Folder
from patientflow.sinks.run_log import RunLog
from patientflow.sinks.tables import KeyedTable, SlicedTable, StoredTable
from patientflow.sinks.tabs import Tab
from tests.awkward import COMMENTS
from tests.support import collect_sorted_rows, stopped_at

MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
JULY = date(2025, 7, 1)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, target):
    table = StoredTable(spark, target)
    assert table.replace(spark.range(2)) == 2
    snapshot_df, (old_dir,) = table.read(), table.folders()
    table.replace(spark.range(5, 6))
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(version=1))
        == [(0,), (1,)]
    )
    assert collect_sorted_rows(table.read()) == [(5,)]
    assert table.unused_folders() == [old_dir]


def test_reading_nonexistent_table_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, target).read()


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, target):
    table = StoredTable(spark, f"{target}/numbers")
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    with stopped_at("numbers"):
        table.append(spark.range(9))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_second_commit_of_same_version_fails(spark, target):
    folder = Folder(spark, target)
    folder.add_record("1", {"by": "first"})
    with pytest.raises(FileExistsError):
        folder.add_record("1", {"by": "second"})
    assert folder.read_record("1") == {"by": "first"}


def test_compaction_caps_layer_count_without_rewriting_large_layer(
    spark, target, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_LAYERS", 4)
    table = StoredTable(spark, target)
    table.append(spark.range(1_000), loaded_by="first run")
    (large_layer_dir,) = table.folders()
    for row_id in range(1_000, 1_009):
        table.append(spark.range(row_id, row_id + 1))
        assert len(table.folders()) <= 4
    assert table.folders()[0] == large_layer_dir
    assert collect_sorted_rows(table.read()) == [(row_id,) for row_id in range(1_009)]
    assert (table.version().number, table.version().notes) == (
        10,
        {"loaded_by": "first run"},
    )


def test_append_new_skips_existing_keys(spark, target):
    table = StoredTable(spark, target)
    assert [table.append_new(spark.range(end), "id") for end in (3, 3, 5)] == [3, 0, 2]


def test_schema_evolution_applies_to_existing_rows(spark, target):
    table = StoredTable(spark, target)
    table.append(create_local_df(spark, [(1,)], "budget bigint"))
    table.append(
        create_local_df(spark, [("high", True)], "budget string, flag boolean")
    )
    assert collect_sorted_rows(table.read()) == [("1", None), ("high", True)]


def test_upsert_replaces_all_rows_with_matching_key(spark, target, monkeypatch):
    monkeypatch.setattr(tables, "MOST_LAYERS", 3)
    table, expected = KeyedTable(spark, target, ["key"]), []
    for batch_id, keys in enumerate(
        [
            [*range(20), None],
            [1, 1, None],
            [2],
            [1],
            [],
            [None, 2, 2],
            list(range(9)),
            [30],
        ]
    ):
        rows = [(key, batch_id) for key in keys]
        table.append(create_local_df(spark, rows, "key int, batch int"))
        expected = [row for row in expected if row[0] not in keys] + rows
        assert collect_sorted_rows(table.read()) == sorted(
            expected, key=lambda row: (row[0] is None, row)
        )


def test_replace_slices_overwrites_only_specified_partitions(spark, target):
    table = SlicedTable(spark, target, "month")
    schema = "value int, month date"
    table.replace(create_local_df(spark, [(1, MAY), (2, JUNE), (3, JULY)], schema))
    may_dir, june_dir, july_dir = table.folders()
    table.replace_slices(create_local_df(spark, [(4, JULY)], schema), [MAY, JULY])
    assert collect_sorted_rows(table.read()) == [(2, JUNE), (4, JULY)]
    assert table.folders()[0] == june_dir
    assert table.unused_folders() == [may_dir, july_dir]


@pytest.mark.parametrize("exact", [True, False])
def test_tab_round_trips_arbitrary_text(spark, target, exact):
    texts = [
        *COMMENTS,
        '"',
        '""',
        "\r",
        "\n",
        ",",
        "\\",
        '\\"',
        "null",
        "\t",
        "\ufeffmark",
        "a\0b",
        "\0",
        "x" * 99_999,
    ]
    tab = Tab(spark, target, "Notes", exact=exact)
    tab.publish(
        create_local_df(
            spark,
            [(text, n, text) for n, text in enumerate(texts)],
            "a string, n int, b string",
        )
    )
    expected_cells = texts if exact else [text or "" for text in texts]
    assert collect_sorted_rows(tab.read(), "n", "a", "b") == [
        (n, cell, cell) for n, cell in enumerate(expected_cells)
    ]


def test_run_log_executes_step_once_per_run(spark, target):
    counter = iter(range(9))
    results = [
        RunLog(spark, target, run_id).once("step", lambda: {"result": next(counter)})
        for run_id in ("a", "a", "b")
    ]
    assert results == [{"result": 0}, {"result": 0}, {"result": 1}]
