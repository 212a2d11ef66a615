"""Tests for jobs that maintain a table: stored output, recovery after interruption, and idempotency."""

from datetime import date
from pathlib import Path

import pytest

from patientflow.loads.appointments import MalformedNumberError, appointment_typed_load
from patientflow.loads.extract import source_tables_extract
from patientflow.loads.session_months import refresh_months, session_month_refresh
from patientflow.operators.rows import create_local_df
from patientflow.plans.state_history import patient_state_backfill
from patientflow.plans.status_table import (
    merge_plans,
    plan_status_incremental_merge,
    compute_plan_statuses,
)
from patientflow.sinks.tables import KeyedTable, SlicedTable, StoredTable
from patientflow.sources.schemas import APPOINTMENTS, CLINIC_TABLES, PLANS, SESSIONS
from patientflow.sources.tables import read_table
from tests.builders import make_plan
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    collect_sorted_rows,
    stopped_at,
)


def test_extract_resumes_and_is_readable_as_source(spark, awkward, target):
    with stopped_at(SESSIONS.name):
        source_tables_extract(spark, awkward, target=target)
    manifest_df = source_tables_extract(spark, awkward, target=target)
    assert_matches_sql(manifest_df, awkward, "source_tables_extract")
    for table in CLINIC_TABLES:
        assert StoredTable(spark, f"{target}/{table.name}").version().number == 1
        assert (
            read_table(spark, awkward, table)
            .exceptAll(read_table(spark, target, table))
            .isEmpty()
        )
    mtimes_before = get_file_mtimes(Path(target))
    assert collect_sorted_rows(
        source_tables_extract(spark, awkward, target=target)
    ) == collect_sorted_rows(manifest_df)
    assert get_file_mtimes(Path(target)) == mtimes_before


def test_appointment_load_partitions_by_month_and_quarantines_invalid_rows(
    spark, source, target
):
    appointments = [
        {
            "_id": "a",
            "patient_id": 1,
            "appointment_date": "1970-01-31",
            "assigned_to": " 07",
        },
        {"_id": "b", "patient_id": 1, "appointment_date": "2050-03-01"},
        {
            "_id": "c",
            "patient_id": 1,
            "appointment_date": "2025-01-01",
            "assigned_to": "7a",
        },
        {"_id": "d", "assigned_to": ""},
    ]
    source_dir = source({APPOINTMENTS: appointments})
    with pytest.raises(MalformedNumberError):
        appointment_typed_load(spark, source_dir, target=target, strict=True)
    assert not Path(target).exists()

    for _ in range(2):
        appointment_typed_load(spark, source_dir, target=target)
    accepted_table = SlicedTable(spark, f"{target}/appointments", "opd_month")
    assert accepted_table.slices() == {"1970-01-01", "2050-03-01"}
    assert collect_sorted_rows(
        accepted_table.read(), "appointment_id", "assigned_to"
    ) == [("a", 7), ("b", None)]
    rejected_df = StoredTable(spark, f"{target}/rejected_appointments").read()
    assert collect_sorted_rows(rejected_df, "assigned_to", "reject_reason") == [
        ("", "no_patient"),
        ("7a", "bad_assigned_to"),
    ]


def test_month_refresh_rewrites_only_changed_partitions(spark, source, target):
    def make_sessions_df(january_absent: bool):
        absent_by_date = {
            "2024-05-20": False,
            "2024-12-01": False,
            "2025-01-01": january_absent,
            "2025-06-01": False,
        }
        rows = [
            {"session_date": day, "is_absent": absent}
            for day, absent in absent_by_date.items()
        ]
        return read_table(spark, source({SESSIONS: rows}), SESSIONS)

    table = SlicedTable(spark, target, "month")
    refresh_months(table, make_sessions_df(january_absent=False), date(2025, 5, 15))
    _, december_dir, _ = table.folders()
    december_mtimes = get_file_mtimes(Path(december_dir))
    changes_df = refresh_months(
        table, make_sessions_df(january_absent=True), date(2025, 6, 15)
    )
    assert [row[-1] for row in collect_sorted_rows(changes_df)] == [
        "dropped",
        "untouched",
        "rewritten",
        "added",
    ]
    assert get_file_mtimes(Path(table.folders()[0])) == december_mtimes
    stored_rows = collect_sorted_rows(table.read(), "month", "is_absent")
    assert stored_rows == [
        (date(2024, 12, 1), False),
        (date(2025, 1, 1), True),
        (date(2025, 6, 1), False),
    ]


def test_month_refresh_resumes_and_is_idempotent(spark, awkward, target):
    with stopped_at("sessions_by_month", after=1):
        session_month_refresh(spark, awkward, target=target)
    assert_matches_sql(
        session_month_refresh(spark, awkward, target=target),
        awkward,
        "session_month_refresh",
    )
    assert set(
        collect_sorted_rows(
            session_month_refresh(spark, awkward, target=target), "action"
        )
    ) == {("untouched",)}


def test_backfill_resumes_without_rewriting_completed_partitions(
    spark, awkward, target
):
    table = SlicedTable(spark, f"{target}/patient_state", "month_end")
    with stopped_at("patient_state", after=1):
        patient_state_backfill(spark, awkward, target=target)
    completed_dirs = table.folders()
    assert_matches_sql(
        patient_state_backfill(spark, awkward, target=target),
        awkward,
        "patient_state_backfill",
    )
    assert (len(completed_dirs), len(table.folders())) == (4, 12)
    assert table.folders()[:4] == completed_dirs


def test_merge_resumes_and_is_idempotent(spark, awkward, target):
    with stopped_at("plan_status", after=1):
        plan_status_incremental_merge(spark, awkward, target=target)
    merged_df = plan_status_incremental_merge(spark, awkward, target=target)
    assert_matches_sql(merged_df, awkward, "plan_status_incremental_merge")
    assert set(
        collect_sorted_rows(
            plan_status_incremental_merge(spark, awkward, target=target), "action"
        )
    ) == {("unchanged",)}


def test_reassigning_plan_recomputes_statuses_for_both_patients(spark, target):
    def make_plans_df(*id_pairs: tuple[int, int]):
        rows = [
            (plan_id, patient_id, date(2025, plan_id, 1), date(2025, 12, 31))
            for plan_id, patient_id in id_pairs
        ]
        return create_local_df(
            spark,
            rows,
            "plan_id bigint, patient_id bigint, enrollment_date date, due_date date",
        )

    table = KeyedTable(spark, target, ["plan_id"])
    table.replace(compute_plan_statuses(make_plans_df((1, 1), (2, 1), (3, 2), (4, 3))))
    assert merge_plans(table, make_plans_df((1, 2))) == 3
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        compute_plan_statuses(make_plans_df((1, 2), (2, 1), (3, 2), (4, 3)))
    )


def test_merge_applies_all_changes_regardless_of_gap_between_runs(
    spark, source, target
):
    def run_merge(today: date, *plans: dict) -> list[tuple]:
        result_df = plan_status_incremental_merge(
            spark, source({PLANS: plans}), target=target, today=today
        )
        return collect_sorted_rows(
            result_df, "plan_id", "plan_status", "months_with_us", "action"
        )

    first_plan = make_plan(1, 1, "2025-01-01", "2025-06-20", date_created="2025-01-01")
    assert run_merge(date(2025, 6, 15), first_plan) == [(1, "NEW PLAN", 1, "unchanged")]
    plan_between_runs = make_plan(
        2, 1, "2025-06-20", "2025-10-01", date_created="2025-06-20"
    )
    plan_without_date_created = make_plan(3, 1, "2025-10-01", "2025-12-31")
    assert run_merge(
        date(2025, 10, 15), first_plan, plan_between_runs, plan_without_date_created
    ) == [
        (1, "NEW PLAN", 1, "unchanged"),
        (2, "RENEWAL", 2, "inserted"),
        (3, "RENEWAL", 3, "inserted"),
    ]
    # Years later, the first plan is extended and the second is deleted.
    assert run_merge(
        date(2028, 1, 1),
        {**first_plan, "due_date": "2025-09-01"},
        plan_without_date_created,
    ) == [
        (1, "NEW PLAN", 1, "unchanged"),
        (3, "LATE RENEWAL", 2, "updated"),
    ]
