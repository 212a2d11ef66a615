"""Tests for building and publishing the visit, plan, feedback and session reports on small inputs."""

import csv
import logging
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patientflow.reports.activity_reports import (
    SESSION_REPORT,
    feedback_report_sync,
    session_report,
    session_report_sync,
)
from patientflow.reports.plan_report import plan_report_sync
from patientflow.reports.refresh import report_refresh_run
from patientflow.reports.visit_report import visit_report_sync
from patientflow.rules import DEFAULT_TODAY
from patientflow.sinks.tabs import Tab
from patientflow.sources.schemas import (
    APPOINTMENTS,
    ASSIGNMENTS,
    CSR_TERMS,
    DIAGNOSES,
    PLANS,
    PRESCRIPTIONS,
    REGISTRATIONS,
    SESSIONS,
)
from patientflow.sources.tables import MissingColumnsError, read_tables
from tests.builders import make_counsellor_assignment, patient, make_plan, make_visit
from tests.support import collect_sorted_rows, stopped_at

SYNCS = {
    "OPD": visit_report_sync,
    "RPP": plan_report_sync,
    "Feedback": feedback_report_sync,
    "Session": session_report_sync,
}


def list_tab_files(spark, workbook: str, tab_name: str) -> list[Path]:
    (tab_dir,) = Tab(spark, workbook, tab_name).folders()
    return sorted(Path(tab_dir).glob("*.csv"))


def test_visit_report_deduplicates_by_phone_and_date(spark, source):
    visits = [
        make_visit("a", 1, "2025-01-10 09:00"),
        make_visit("b", 2, "2025-01-10 15:00"),
        make_visit("c", 1, "2025-01-11"),
    ]
    tables = {
        REGISTRATIONS: [patient(1), patient(2, mobile_number="5550000001")],
        APPOINTMENTS: visits,
    }
    actual = collect_sorted_rows(
        visit_report_sync(spark, source(tables)), "opd_date", "patient_id"
    )
    assert actual == [("2025-01-10", "2"), ("2025-01-11", "1")]


def test_any_booking_on_earlier_date_classifies_visit_as_old_opd(spark, source):
    appointments = [
        make_visit("cancelled long ago", 1, "2020-01-01", appointment_status=3),
        make_visit("never booked", 2, "2025-01-01", appointment_time_slot=""),
        make_visit("earlier that day", 2, "2025-01-10 08:00"),
        make_visit("a", 1, "2025-01-10 09:00"),
        make_visit("b", 2, "2025-01-10 09:00"),
    ]
    prescriptions = [
        {"prescription_id": n, "patient_id": 1, "suggest_rpp": n > 1} for n in (3, 1, 2)
    ]
    patients = [patient(1, amount=2.5), patient(2, amount=float("inf"))]
    report_df = visit_report_sync(
        spark,
        source(
            {
                REGISTRATIONS: patients,
                APPOINTMENTS: appointments,
                PRESCRIPTIONS: prescriptions,
            }
        ),
    )
    actual = collect_sorted_rows(
        report_df, "patient_id", "opd_status", "is_suggest_rpp", "amount"
    )
    assert actual == [("1", "OLD OPD", "No", "2"), ("2", "NEW OPD", "", "")]


def test_plan_statuses_at_grace_period_boundaries(spark, source):
    plans = [
        make_plan(1, 1, "2023-05-31", "2023-06-30"),
        make_plan(2, 1, "2023-06-01", "2023-06-30"),
        make_plan(3, 1, "2023-06-30", "2023-08-01"),
        make_plan(4, 1, "2023-09-15", "2023-10-01"),
        make_plan(5, 1, "2023-11-16", None),
        make_plan(6, 1, "2023-11-17", "2025-06-14"),
    ]
    report_df = plan_report_sync(
        spark, source({REGISTRATIONS: [patient(1)], PLANS: plans})
    )
    assert collect_sorted_rows(
        report_df,
        "enrollment_date",
        "plan_status",
        "months_with_us",
        "direct_after_opd",
    ) == [
        (date(2023, 6, 1), "NEW PLAN", 1, "Direct Plan"),
        (date(2023, 6, 30), "RENEWAL", 2, None),
        (date(2023, 9, 15), "LATE RENEWAL", 3, None),
        (date(2023, 11, 16), "REVIVAL", 4, None),
        (date(2023, 11, 17), "REVIVAL", 5, None),
        (date(2025, 6, 14), "INACTIVE", 2, None),
    ]


def test_plan_report_marks_only_eligible_lapsed_patients_inactive(spark, source):
    expired_period = ("2025-01-01", "2025-03-01")
    tables = {
        REGISTRATIONS: [
            patient(1, is_nvf_facility=True),
            *map(patient, (2, 3, 4)),
            patient(5, lead_source=None),
        ],
        PLANS: [
            make_plan(1, 1, *expired_period, remark="NVF"),
            make_plan(2, 2, "2025-01-01", "2025-06-15"),
            *(make_plan(3, 3, *expired_period), make_plan(30, 3, "2025-07-01", None)),
            *(
                make_plan(4, 4, *expired_period),
                make_plan(40, 4, "2024-06-01", "2024-07-01"),
            ),
            make_plan(5, 5, *expired_period),
        ],
        CSR_TERMS: [{"rppobjectid": 4}],
    }
    actual = collect_sorted_rows(
        plan_report_sync(spark, source(tables)), "patient_id", "plan_status"
    )
    assert actual == [
        (1, "INACTIVE"),
        (2, "NEW PLAN"),
        (3, "NEW PLAN"),
        (4, "NEW PLAN"),
    ]


def test_plan_tab_contains_formatted_cells(spark, source, target):
    tables = {
        REGISTRATIONS: [patient(1, gender_name="nan")],
        PLANS: [
            make_plan(1, 1, "2025-02-01", None, patient_ref_id=2**53 + 1, amount=3.5)
        ],
        APPOINTMENTS: [make_visit("a", 1, "2025-03-01", patient_rpp_id=9)],
        ASSIGNMENTS: [
            make_counsellor_assignment(9, "Dated", "2025-01-01"),
            make_counsellor_assignment(9, "Undated", None),
        ],
        DIAGNOSES: [
            {"patient_id": 1, "diagnosis_name": name} for name in ("Worry", "low mood")
        ],
    }
    report_df = plan_report_sync(spark, source(tables), target=target)
    (row,) = [
        row
        for file in list_tab_files(spark, target, "RPP")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert list(row) == report_df.columns
    assert {name: cell for name, cell in row.items() if cell} == {
        "patient_id": "1",
        "mobile_number": "'5550000001",
        "patient_name": "Asha",
        "lead_source": "Website",
        "counsellor_name": "Undated",
        "enrollment_date": "01-02-2025",
        "plan_status": "NEW PLAN",
        "direct_after_opd": "After OPD",
        "patient_ref_id": "'9007199254740993",
        "months_with_us": "1",
        "diagnosis_name": "low mood",
        "amount": "4",
    }


def test_session_report_emits_one_row_per_matching_csr_entry(spark, source):
    source_dir = source(
        {
            REGISTRATIONS: [patient(1), patient(2)],
            CSR_TERMS: [
                {"patientid": 2},
                {"patientid": 2},
                {"patientid": None},
                {"patientid": None},
            ],
            SESSIONS: [
                {"patient_id": n, "created_by_user_id": n, "session_date": "2025-06-15"}
                for n in (1, 2, None)
            ],
        }
    )
    actual = collect_sorted_rows(
        session_report_sync(spark, source_dir), "created_by_user_id", "category_type"
    )
    assert actual == [(1, "Regular"), (2, "CSR"), (2, "CSR"), (None, "CSR")]
    tables = read_tables(spark, source_dir, *SESSION_REPORT.tables)
    assert session_report(*tables, DEFAULT_TODAY, once_each=True).count() == 3


@pytest.mark.parametrize("tab", SYNCS)
def test_publish_is_atomic_and_handles_empty_input(
    spark, awkward, empty_tables, target, caplog, tab
):
    sync = SYNCS[tab]
    output_tab = Tab(spark, target, tab)
    with caplog.at_level(logging.INFO, "patientflow"):
        sync(spark, awkward, target=target, today=date(2024, 12, 31))
    published_rows = collect_sorted_rows(output_tab.read())
    assert f"Published {len(published_rows)} rows" in caplog.text

    with stopped_at(tab):
        sync(spark, awkward, target=target)
    assert collect_sorted_rows(output_tab.read()) == published_rows != []

    empty_df = sync(spark, empty_tables, target=target)
    assert empty_df.isEmpty()
    if tab == "OPD":
        assert collect_sorted_rows(output_tab.read()) == published_rows
    else:
        assert [file.read_text() for file in list_tab_files(spark, target, tab)] == [
            ",".join(empty_df.columns) + "\n"
        ]


def test_interrupted_refresh_reruns_only_unfinished_tab(spark, awkward, target):
    with stopped_at("Feedback"):
        report_refresh_run(spark, awkward, target=target)
    assert not Tab(spark, target, "Feedback").exists()
    row_counts = collect_sorted_rows(
        report_refresh_run(spark, awkward, target=target), "tab", "row_count"
    )
    assert row_counts == sorted(
        (tab, Tab(spark, target, tab).read().count()) for tab in SYNCS
    )
    assert {Tab(spark, target, tab).version().number for tab in SYNCS} == {1}
    report_refresh_run(spark, awkward, target=target, today=date(2025, 6, 16))
    assert {Tab(spark, target, tab).version().number for tab in SYNCS} == {2}


def test_refresh_writes_nothing_when_source_column_is_missing(spark, source, target):
    source_dir = source({})
    (file,) = (source_dir / "patient_feedback.parquet").iterdir()
    pq.write_table(pa.table({"patient_id": [1]}), file)
    with pytest.raises(MissingColumnsError):
        report_refresh_run(spark, source_dir, target=target)
    assert not Path(target).exists()
