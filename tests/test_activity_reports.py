"""Tests for the visit, session and feedback reports, using hand-computed expected results."""

from datetime import date
from pathlib import Path

import pytest

from patientflow.models.forecast import visit_volume_forecast
from patientflow.reports.activity_reports import SESSION_REPORT, feedback_report_sync
from patientflow.reports.pages import report_pages_publish
from patientflow.reports.partial_sources import publish_servable_reports
from patientflow.sessions.attendance import staff_session_attendance
from patientflow.sessions.feedback import hospital_feedback_trend
from patientflow.sinks.table_sets import TableSets
from patientflow.sinks.tabs import PagedTab, Tab
from patientflow.sources.schemas import (
    APPOINTMENTS,
    CSR_TERMS,
    FEEDBACK,
    REGISTRATIONS,
    SESSIONS,
)
from patientflow.sources.tables import read_table
from patientflow.visits.history import monthly_visit_summary, visit_new_or_old
from tests.builders import (
    make_attended_sessions,
    make_feedback_calls,
    make_missed_sessions,
    patient,
    make_visit,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def test_feedback_report_emits_one_formatted_row_per_csr_term(spark, source):
    feedback = [
        {
            "patient_id": 1,
            "feedback_date": "2024-06-01",
            "hosp_name": "inf",
            "is_absent": True,
            "updated_by_user_id": " 07",
        },
        {
            "patient_id": 2,
            "feedback_date": "2025-06-15 23:59:59",
            "is_absent": False,
            "updated_by_user_id": "7a",
        },
        {"patient_id": 3, "feedback_date": "2025-01-01", "hosp_name": " None"},
        {"feedback_date": "2025-01-01"},
        *make_feedback_calls("2024-05-31 23:59:59", "2025-06-16", None),
    ]
    patients = [
        patient(1),
        patient(2),
        patient(3, is_nvf_facility=None, lead_source="nan"),
    ]
    source_dir = source(
        {
            FEEDBACK: feedback,
            REGISTRATIONS: patients,
            CSR_TERMS: [{"patientid": 2}, {"patientid": 2}, {}],
        }
    )
    assert collect_sorted_rows(feedback_report_sync(spark, source_dir)) == [
        (1, "", "01-06-2024", "Website", 1, 7, "Regular"),
        (2, "", "15-06-2025", "Website", 0, None, "CSR"),
        (2, "", "15-06-2025", "Website", 0, None, "CSR"),
        (3, " None", "01-01-2025", "", None, None, "CSR"),
        (None, "", "01-01-2025", "", None, None, "CSR"),
    ]


def test_visit_is_classified_as_old_after_any_booking_on_earlier_day(spark, source):
    appointments = [
        make_visit("a", 1, "2024-05-31", appointment_status=2),
        make_visit("b", 1, "2024-06-01"),
        make_visit("c", 2, "2024-07-31 09:00"),
        make_visit("d", 2, "2024-07-31 18:00", appointment_status=5),
        make_visit("e", 2, "2024-09-01"),
        make_visit("unbooked", 2, "2024-01-01", appointment_time_slot=""),
        make_visit("undated", 2, None),
        make_visit("nobody's", None, "2024-06-01"),
    ]
    source_dir = source({APPOINTMENTS: appointments})
    assert collect_sorted_rows(
        visit_new_or_old(spark, source_dir),
        "appointment_id",
        "previous_day",
        "day_number",
        "opd_status",
    ) == [
        ("a", None, 1, "NEW OPD"),
        ("b", date(2024, 5, 31), 2, "OLD OPD"),
        ("c", None, 1, "NEW OPD"),
        ("d", None, 1, "NEW OPD"),
        ("e", date(2024, 7, 31), 2, "OLD OPD"),
    ]
    assert collect_sorted_rows(monthly_visit_summary(spark, source_dir)) == [
        (date(2024, 6, 1), None, 1, 0, 1, 1, None),
        (date(2024, 7, 1), None, 2, 2, 0, 1, 1),
        (date(2024, 9, 1), None, 1, 0, 1, 1, 1),
    ]


def test_attendance_excludes_unmarked_sessions_from_rate(spark, source):
    sessions = make_attended_sessions(
        "2024-06-01", "2024-06-01", "2024-06-30", "2024-05-31", "2025-06-16"
    ) + make_missed_sessions("2024-06-02")
    sessions += [
        {"patient_id": patient_id, "session_date": "2024-06-03"}
        for patient_id in (1, 2, None)
    ]
    source_dir = source(
        {
            SESSIONS: sessions,
            REGISTRATIONS: [patient(1), patient(2)],
            CSR_TERMS: [{"patientid": 2}] * 2,
        }
    )
    assert collect_sorted_rows(staff_session_attendance(spark, source_dir)) == [
        (None, date(2024, 6, 1), "CSR", 2, 0, 0, 2, 1, None),
        (None, date(2024, 6, 1), "Regular", 5, 3, 1, 1, 1, 0.25),
    ]


def test_feedback_trend_27_day_lookback_extends_before_period_start(spark, source):
    is_absent_by_day = {
        "2024-05-04": True,
        "2024-05-05": True,
        "2024-05-06": False,
        "2024-06-01": None,
    }
    feedback = [
        {"feedback_date": day, "is_absent": is_absent}
        for day, is_absent in is_absent_by_day.items()
    ]
    feedback.append({"hosp_name": "closed", "feedback_date": "2024-05-31"})
    trend = collect_sorted_rows(
        hospital_feedback_trend(spark, source({FEEDBACK: feedback}))
    )
    assert len(trend) == 380
    assert trend[:3] + trend[27:29] == [
        (None, date(2024, 6, 1), 1, 3, 1, 0.5),
        (None, date(2024, 6, 2), 0, 2, 0, 0.0),
        (None, date(2024, 6, 3), 0, 1, 0, None),
        (None, date(2024, 6, 28), 0, 1, 0, None),
        (None, date(2024, 6, 29), 0, 0, 0, None),
    ]


def test_new_hospital_forecast_ignores_days_before_opening(spark, source):
    visits = [
        make_visit(f"{day}/{n}", n, f"2025-05-{day:02}", hosp_name="new")
        for day in range(5, 19)
        for n in range(20)
    ]
    forecast_df = visit_volume_forecast(spark, source({APPOINTMENTS: visits}))
    assert [
        value for (value,) in collect_sorted_rows(forecast_df, "forecast")
    ] == pytest.approx([20] * 28)


def test_pages_are_filled_in_date_order_and_replaced_together(spark, source, target):
    def read_dates_by_page(tab: str) -> dict[str, list[str]]:
        (pages_dir,) = PagedTab(spark, target, f"{tab}_pages").folders()
        files = Path(pages_dir).glob("*/*.csv")
        return {
            file.parent.name: [
                line.split(",")[1] for line in file.read_text().splitlines()
            ]
            for file in files
        }

    sessions = make_attended_sessions(
        "2025-02-01", "2024-12-31", "2025-01-15", "2025-01-15", "2025-03-01"
    )
    source_dir = source(
        {
            SESSIONS: sessions,
            REGISTRATIONS: [patient(1)],
            APPOINTMENTS: [make_visit("a", 1, "2025-01-01")],
        }
    )
    larger_source_dir = source({SESSIONS: sessions * 2})
    assert collect_sorted_rows(
        report_pages_publish(spark, source_dir, target=target, page_cells=46),
        "tab",
        "row_count",
    ) == [
        ("OPD", 1),
        ("Session", 5),
    ]
    assert collect_sorted_rows(
        report_pages_publish(spark, larger_source_dir, target=target, page_cells=46)
    ) == [
        ("Session", 1, 8, date(2024, 12, 31), date(2025, 2, 1)),
        ("Session", 2, 2, date(2025, 3, 1), date(2025, 3, 1)),
    ]
    assert read_dates_by_page("Session") == {
        "page_no=1": [
            "session_date",
            *["31-12-2024"] * 2,
            *["15-01-2025"] * 4,
            *["01-02-2025"] * 2,
        ],
        "page_no=2": ["session_date", "01-03-2025", "01-03-2025"],
    }
    assert collect_sorted_rows(
        PagedTab(spark, target, "OPD_pages").read(), "page_no", "opd_date"
    ) == [(1, "2025-01-01")]


def test_partial_source_publishes_only_reports_with_required_columns(
    spark, awkward, tmp_path, target, caplog
):
    tables = {
        table.name: read_table(spark, awkward, table) for table in SESSION_REPORT.tables
    }
    Tab(spark, target, "Feedback").publish(spark.range(1))
    outcomes_df = publish_servable_reports(
        spark, TableSets(spark, str(tmp_path)).write(tables), target=target
    )
    assert collect_sorted_rows(
        outcomes_df.filter("servable OR tab = 'Feedback'"), "tab", "lacking_tables"
    ) == [
        ("Feedback", "patient_feedback"),
        ("Session", ""),
    ]
    assert_matches_sql(
        Tab(spark, target, "Session").read(), awkward, "session_report_sync"
    )
    assert Tab(spark, target, "Feedback").version().number == 1
    assert "patient_csr_terms.rppobjectid" in caplog.text
