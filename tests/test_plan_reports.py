"""Tests for care plan reports against hand-computed results."""

from datetime import date

from patientflow.plans.acquisition import plan_acquisition_path
from patientflow.plans.lifecycle import monthly_plan_movement, plan_status_transitions
from patientflow.plans.release import deidentified_plan_extract
from patientflow.plans.renewals import lapsed_plans, renewal_worklist
from patientflow.plans.value import lead_source_lifetime_value
from patientflow.reports.plan_report import plan_sheet_cells
from patientflow.sources.schemas import (
    APPOINTMENTS,
    CSR_TERMS,
    PLANS,
    REGISTRATIONS,
    SESSIONS,
)
from tests.builders import (
    make_attended_sessions,
    make_missed_sessions,
    patient,
    make_plan,
    make_visit,
)
from tests.support import collect_sorted_rows


def test_lapsed_plans_are_past_due_within_one_year_lookback(spark, source):
    due_dates = {
        1: "2025-06-14",
        2: "2025-06-15",
        3: "2024-06-01",
        4: "2024-05-31",
        5: None,
    }
    due_dates |= dict.fromkeys((6, 7, 8, 9), "2025-01-01")
    plans = [make_plan(n, n, "2024-01-01", day) for n, day in due_dates.items()]
    plans += [
        make_plan(16, 6, "2026-01-01", None),
        make_plan(17, 7, "2024-01-01", "2025-02-01"),
    ]
    patients = [
        *map(patient, range(1, 8)),
        patient(8, patient_name="Latest"),
        patient(9, lead_source=None),
    ]
    source_dir = source(
        {PLANS: plans, REGISTRATIONS: patients, CSR_TERMS: [{"rppobjectid": 17}]}
    )
    assert collect_sorted_rows(lapsed_plans(spark, source_dir)) == [
        (1, 1, "5550000001", None, date(2025, 6, 14), 1),
        (3, 3, "5550000003", None, date(2024, 6, 1), 379),
    ]


def test_renewal_worklist_includes_plans_within_45_days_of_due_date(spark, source):
    due_dates = {
        1: "2025-06-15",
        2: "2025-06-15",
        3: "2025-05-01",
        4: "2025-04-30",
        5: "2025-07-30",
        6: "2025-07-31",
        7: None,
    }
    source_dir = source(
        {
            PLANS: [make_plan(n, n, "2025-01-01", day) for n, day in due_dates.items()],
            REGISTRATIONS: list(map(patient, due_dates)),
            SESSIONS: make_attended_sessions("2025-06-01", "2025-06-16")
            + make_missed_sessions("2025-06-10"),
        }
    )
    assert collect_sorted_rows(
        renewal_worklist(spark, source_dir),
        "call_rank",
        "patient_id",
        "days_to_due",
        "phase",
        "last_attended",
    ) == [
        (1, 3, -45, "GRACE", None),
        (2, 1, 0, "DUE", date(2025, 6, 1)),
        (3, 2, 0, "DUE", None),
        (4, 5, 45, "DUE", None),
    ]


def test_any_booking_classifies_plan_as_after_opd_regardless_of_date(spark, source):
    plans = [make_plan(n, n, "2025-01-01", None) for n in (1, 2, 3, 4)]
    plans += [
        make_plan(5, 1, "2025-01-01", None),
        make_plan(6, 1, "2023-05-31", None),
        make_plan(7, None, "2025-01-01", None),
    ]
    bookings = [
        make_visit("same day", 1, "2025-01-01 23:00", appointment_time_slot=" "),
        make_visit("later", 2, "2025-01-02", appointment_status=7),
        make_visit("undated", 3, None),
        make_visit("unbooked", 4, "2024-01-01", appointment_time_slot=""),
    ]
    assert collect_sorted_rows(
        plan_acquisition_path(
            spark, source({PLANS: plans, APPOINTMENTS: bookings})
        ).drop("enrollment_date")
    ) == [
        (1, 1, "After OPD", date(2025, 1, 1), True),
        (2, 2, "After OPD", date(2025, 1, 2), False),
        (3, 3, "After OPD", None, False),
        (4, 4, "Direct Plan", None, False),
    ]


def test_monthly_plan_movement_and_status_transitions(spark, source):
    plans = [
        make_plan(1, 1, "2025-01-01", "2025-01-01", amount=10.0),
        make_plan(2, 1, "2025-01-01", "2025-01-15", amount=float("nan")),
        make_plan(
            3, 1, "2025-03-01", None, amount=-4.0, hosp_id=7, package_name="Plus"
        ),
        make_plan(4, 2, "2025-01-31", None),
        make_plan(5, None, "2025-01-01", None, amount=99.0),
    ]
    source_dir = source({PLANS: plans})
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    assert collect_sorted_rows(monthly_plan_movement(spark, source_dir)) == [
        ("detail", january, None, "NEW PLAN", 2, 2, 10.0),
        ("detail", january, None, "RENEWAL", 1, 1, 0.0),
        ("detail", march, 7, "LATE RENEWAL", 1, 1, -4.0),
        ("hospital", january, None, None, 3, 2, 10.0),
        ("hospital", march, 7, None, 1, 1, -4.0),
        ("month", january, None, None, 3, 2, 10.0),
        ("month", march, None, None, 1, 1, -4.0),
        ("total", None, None, None, 4, 2, 6.0),
    ]
    assert collect_sorted_rows(plan_status_transitions(spark, source_dir)) == [
        ("Plus", "LATE RENEWAL", "NONE", 1, 0, 1.0),
        (None, "NEW PLAN", "NONE", 1, 0, 0.5),
        (None, "NEW PLAN", "RENEWAL", 1, 0, 0.5),
        (None, "RENEWAL", "LATE RENEWAL", 1, 1, 1.0),
    ]


def test_plan_cells_escape_numeric_identifiers_and_blank_missing_values(spark, source):
    plans = [
        make_plan(
            1,
            1,
            "2025-02-01",
            None,
            patient_ref_id=42,
            hosp_id=3,
            amount=2.5,
            package_name="nan",
        ),
        make_plan(2, 2, None, "2099-12-31", amount=3.5, package_name="NaN"),
        make_plan(3, None, None, None, amount=float("inf")),
    ]
    patients = [
        patient(1, mobile_number=" +0555 "),
        patient(2, mobile_number="555-1", patient_name="-inf"),
    ]
    assert collect_sorted_rows(
        plan_sheet_cells(spark, source({PLANS: plans, REGISTRATIONS: patients}))
    ) == [
        (1, "Asha", "'555", "'42", 3, None, None, "01-02-2025", "", "", 2),
        (2, "", "", "", None, None, None, "", "31-12-2099", "NaN", 4),
        (3, "", "", "", None, None, None, "", "", "", None),
    ]


def test_lifetime_value_curve_spans_longest_patient_tenure(spark, source):
    plans = [
        make_plan(1, 1, "2022-12-31", None, amount=100.0),
        make_plan(2, 1, "2025-05-01", None, amount=50.0),
    ]
    curve_df = lead_source_lifetime_value(
        spark, source({PLANS: plans, REGISTRATIONS: [patient(1)]})
    )
    assert collect_sorted_rows(curve_df, "month_offset", "value_per_patient") == [
        *((month, 100.0) for month in range(29)),
        (29, 150.0),
    ]


def test_deidentified_extract_uses_finest_level_meeting_min_group_size(
    spark, source, caplog
):
    enrollments = [
        ("01-05", 1),
        ("01-20", 1),
        ("02-01", 1),
        ("03-31", 1),
        ("01-01", None),
        ("04-01", None),
        ("01-01", 3),
        ("01-01", 4),
    ]
    plans = [
        make_plan(n, n, f"2025-{day}", None, hosp_id=hospital_id)
        for n, (day, hospital_id) in enumerate(enrollments)
    ]
    plans += [
        make_plan(10, 0, "2024-01-01", None),
        make_plan(11, 0, "2024-01-02", None),
        make_plan(12, 99, "2024-01-01", None),
    ]
    with caplog.at_level("INFO", "patientflow"):
        extract_df = deidentified_plan_extract(
            spark,
            source({PLANS: plans, REGISTRATIONS: list(map(patient, range(8)))}),
            least_patients=2,
        )
    expected_groups = [
        (level, date(2025, 1, 1), hospital_id, 2)
        for level, hospital_id in ((1, 1), (2, 1), (3, None), (4, None))
    ]
    assert collect_sorted_rows(
        extract_df, "level", "period_start", "hosp_id", "group_patients"
    ) == sorted(expected_groups * 2)
    assert "2 plans are withheld" in caplog.text
