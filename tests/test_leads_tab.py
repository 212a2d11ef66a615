"""Tests for the user-facing Leads tab: its eleven-column layout and row order."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from patientflow.leads.sheet import (
    import_leads_tab,
    lead_sheet_csv_load,
    lead_sheet_index,
    load_sheet_export,
)
from patientflow.leads.sheet_sync import lead_sheet_upsert
from patientflow.sinks.tabs import NumberedTab
from patientflow.sources.csv_files import HeaderError
from patientflow.sources.schemas import LEAD_HEADER, LEAD_SHEET, LEADS_TAB
from patientflow.sources.tables import read_table
from tests.builders import make_sheet_rows
from tests.support import collect_sorted_rows, settings, stopped_at


def list_published_files(spark, target) -> list[Path]:
    (tab_dir,) = NumberedTab(spark, target, LEADS_TAB).folders()
    return sorted(Path(tab_dir).glob("*.csv"))


def read_csv_records(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def write_export(path: Path, header, rows, line_terminator="\r\n") -> None:
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        writer = csv.DictWriter(csv_file, list(header), lineterminator=line_terminator)
        writer.writeheader()
        writer.writerows(rows)


def test_published_row_positions_match_row_numbers(spark, sample_tables, target):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        merged_df = lead_sheet_upsert(spark, sample_tables, target=target)
    csv_parts = [read_csv_records(path) for path in list_published_files(spark, target)]
    assert len(csv_parts) > 1 and {tuple(part[0]) for part in csv_parts} == {
        LEAD_HEADER
    }
    numbered_records = enumerate(
        (record for part in csv_parts for record in part[1:]), 2
    )
    assert [
        (row_no, *record) for row_no, record in numbered_records
    ] == collect_sorted_rows(merged_df.fillna(""), "row_no", *LEAD_HEADER)


def test_row_number_gaps_are_preserved(spark, source, target):
    sheet_rows = [{"row_no": 9, "lead_id": "b"}, {"row_no": 3, "lead_id": "a"}]
    lead_sheet_upsert(spark, source({LEAD_SHEET: sheet_rows}), target=target)
    assert collect_sorted_rows(
        read_table(spark, target, LEAD_SHEET), "row_no", "lead_id"
    ) == [(3, "a"), (9, "b")]
    assert NumberedTab(spark, target, LEADS_TAB).unused_folders() == []


def test_reordered_columns_are_resolved_by_header(spark, source, target):
    leads = [
        {"lead_id": "7", "lead_name": "Asha"},
        {"lead_id": "8", "lead_name": "Kiran"},
    ]
    source_dir = source({LEAD_SHEET: make_sheet_rows(*leads)})
    lead_sheet_upsert(spark, source_dir, target=target)
    (path,) = list_published_files(spark, target)
    write_export(path, ["lead_name", "lead_id", *LEAD_HEADER[2:]], leads)
    path.with_name(f".{path.name}.crc").unlink()
    assert collect_sorted_rows(lead_sheet_index(spark, source_dir, target=target)) == [
        ("7", 2, 2),
        ("8", 3, 2),
    ]


def test_external_export_rows_are_numbered_by_position_across_files(
    spark, tmp_path, target
):
    export_dir = tmp_path / "export"
    comment = ' two\nlines, "quoted" \\ é '
    export_dir.mkdir()
    write_export(
        export_dir / "a.csv", LEAD_HEADER, [{"lead_id": "x", "comments": comment}, {}]
    )
    write_export(
        export_dir / "b.csv", reversed(LEAD_HEADER), [{"lead_id": "\xa0x"}], "\n"
    )
    write_export(export_dir / "c.csv", LEAD_HEADER, [{"lead_id": "X"}])
    imported_df = import_leads_tab(spark, export_dir, target=target)
    expected = [
        (2, "x", comment, 4),
        (3, "", "", None),
        (4, "\xa0x", "", 4),
        (5, "X", "", 5),
    ]
    assert (
        collect_sorted_rows(
            imported_df, "sheet_row", "lead_id", "comments", "valid_row"
        )
        == expected
    )

    with stopped_at(LEADS_TAB):
        import_leads_tab(spark, export_dir / "c.csv", target=target)
    write_export(export_dir / "d.csv", LEAD_HEADER[1:], [])
    with pytest.raises(HeaderError, match=r"d\.csv.*lead_id"):
        import_leads_tab(spark, export_dir, target=target)
    (path,) = list_published_files(spark, target)
    assert [record[0] for record in read_csv_records(path)] == [
        "lead_id",
        "x",
        "",
        "\xa0x",
        "X",
    ]


def test_export_load_parses_timestamps(spark, source, tmp_path):
    timestamps = {
        "lead_created_at": "2025-02-28 23:59:59",
        "nextcallback_at": "01-03-2025",
        "last_updated": "30-02-2025",
    }
    leads = [
        {"lead_id": "\t7 ", "comments": ' a,"b"\n', **timestamps},
        {"last_updated": ""},
    ]
    expected = [
        (
            2,
            "7",
            ' a,"b"\n',
            datetime(2025, 2, 28, 23, 59, 59),
            datetime(2025, 3, 1),
            None,
            1,
        ),
        (3, "", "", None, None, None, 0),
    ]
    write_export(tmp_path / "export.csv", LEAD_HEADER, leads)
    round_trip_df = lead_sheet_csv_load(
        spark, source({LEAD_SHEET: make_sheet_rows(*leads)})
    )
    for loaded_df in (round_trip_df, load_sheet_export(spark, str(tmp_path))):
        assert (
            collect_sorted_rows(
                loaded_df, "row_no", "lead_id", "comments", *timestamps, "bad_times"
            )
            == expected
        )
