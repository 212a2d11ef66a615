"""Tests that each audit detects the data quality issue injected into its input."""

from datetime import date, datetime, timedelta

from patientflow.audits.entry_times import daily_entry_volume, late_entry_profile
from patientflow.audits.reports import (
    care_team_mismatches,
    report_fanout_audit,
    visit_exclusion_funnel,
    visit_report_restatement,
)
from patientflow.audits.values import number_conversion_audit, plan_record_faults
from patientflow.reports.refresh import report_refresh_run
from patientflow.sources.schemas import (
    APPOINTMENTS,
    ASSIGNMENTS,
    PLANS,
    REGISTRATIONS,
    SESSIONS,
)
from tests.builders import make_counsellor_assignment, patient, make_plan, make_visit
from tests.support import collect_sorted_rows


def test_audit_totals_reconcile_with_published_reports(spark, awkward):
    published_counts = dict(
        collect_sorted_rows(report_refresh_run(spark, awkward), "tab", "row_count")
    )
    outcome_counts = dict(
        collect_sorted_rows(
            visit_exclusion_funnel(spark, awkward)
            .groupBy("outcome")
            .sum("appointments")
        )
    )
    fanout_counts = dict(
        collect_sorted_rows(
            report_fanout_audit(spark, awkward).groupBy("report").sum("report_rows")
        )
    )
    assert outcome_counts["reported"] == published_counts["OPD"]
    assert fanout_counts == {
        tab: published_counts[tab] for tab in ("Feedback", "Session")
    }


def test_late_arriving_visit_replaces_same_phone_visit_and_reclassifies_later_visit(
    spark, source
):
    visits = [
        make_visit("relative", 2, "2025-01-10 09:00"),
        make_visit("later", 1, "2025-01-20"),
        make_visit("entered late", 1, "2025-01-10 15:00", date_created="2025-02-01"),
    ]
    source_dir = source(
        {
            APPOINTMENTS: visits,
            REGISTRATIONS: [patient(1), patient(2, mobile_number="5550000001")],
        }
    )
    assert collect_sorted_rows(
        visit_report_restatement(spark, source_dir, published_on=date(2025, 1, 31))
    ) == [
        (1, date(2025, 1, 10), "added", None, "NEW OPD", ""),
        (1, date(2025, 1, 20), "changed", "NEW OPD", "OLD OPD", "opd_status"),
        (2, date(2025, 1, 10), "removed", "NEW OPD", None, ""),
    ]


def test_detects_counsellor_mismatch_from_mistyped_plan_number(spark, source):
    tables = {
        PLANS: [
            make_plan(
                patient_id, patient_id, "2025-01-01", None, patient_rpp_id=patient_id
            )
            for patient_id in (1, 2, 3)
        ],
        ASSIGNMENTS: [
            make_counsellor_assignment(plan_number, name, None)
            for plan_number, name in enumerate(["Amy", "Zed", "Eva"], 1)
        ],
        APPOINTMENTS: [
            make_visit(str(patient_id), patient_id, "2025-01-10", patient_rpp_id=2)
            for patient_id in (1, 2)
        ],
    }
    actual = collect_sorted_rows(
        care_team_mismatches(spark, source(tables)),
        "patient_id",
        "shown_name",
        "plan_name",
    )
    assert actual == [(1, "Zed", "Amy"), (3, None, "Eva")]


def test_entry_volume_flags_outage_and_duplicate_load_but_not_weekly_seasonality(
    spark, source
):
    anomalies = {datetime(2025, 3, 4): 0, datetime(2025, 4, 2): 40}
    days = [datetime(2024, 3, 1) + timedelta(days=n) for n in range(480)]
    sessions = [
        {"date_created": day}
        for day in days
        for _ in range(anomalies.get(day, 20 if day.weekday() < 6 else 1))
    ]
    flagged_df = daily_entry_volume(spark, source({SESSIONS: sessions})).filter(
        "is_unusual"
    )
    assert collect_sorted_rows(flagged_df, "entry_day", "row_count") == [
        (day.date(), row_count) for day, row_count in anomalies.items()
    ]


def test_entry_lateness_is_measured_from_month_end(spark, source):
    entry_times = [None, "2025-01-31 23:59", "2025-02-07", "2025-03-03", "2025-06-16"]
    source_dir = source(
        {
            SESSIONS: [
                {"session_date": "2025-01-01", "date_created": created_at}
                for created_at in entry_times
            ]
        }
    )
    assert collect_sorted_rows(late_entry_profile(spark, source_dir)) == [
        ("patient_session", date(2025, 1, 1), 4, 2, 1, 1, 31, 0.5)
    ]


def test_number_conversion_audit_classifies_all_phone_outcomes(spark, source):
    phones = ["555", "+0555", " ", "555-1", "9" * 20]
    source_dir = source(
        {
            REGISTRATIONS: [
                patient(n, mobile_number=phone) for n, phone in enumerate(phones)
            ]
        }
    )
    actual = collect_sorted_rows(
        number_conversion_audit(spark, source_dir).filter(
            "column_name = 'mobile_number'"
        ),
        "outcome",
        "share",
    )
    assert dict(actual) == dict.fromkeys(
        ["exact", "altered", "missing", "not_a_number", "too_large"], 0.2
    )


def test_plan_audit_returns_one_row_per_fault(spark, source):
    plans = [
        make_plan(1, 1, "2025-01-01", "2025-03-31", amount=0.0),
        make_plan(2, 1, "2025-01-01", "2024-12-31", amount=10.0),
        make_plan(3, None, "2025-01-01", "2099-01-01", amount=float("-inf")),
    ]
    assert collect_sorted_rows(
        plan_record_faults(spark, source({PLANS: plans})), "plan_id", "fault"
    ) == [
        *(
            (2, fault)
            for fault in (
                "ends_before_previous",
                "ends_before_start",
                "same_day_as_previous",
            )
        ),
        *((3, fault) for fault in ("no_amount", "no_patient", "too_long")),
    ]
