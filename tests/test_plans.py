"""Tests for care plan analyses against hand-computed results."""

from datetime import date

import pytest

from patientflow.plans.coverage import (
    daily_plan_census,
    monthly_earned_revenue,
    plan_cohort_retention,
    plan_coverage_spells,
)
from patientflow.plans.lifecycle import plan_lifecycle_history, plan_snapshot_changes
from patientflow.plans.renewals import renewal_survival_curve
from patientflow.plans.usage import plan_session_usage, uncovered_sessions
from patientflow.plans.value import lead_source_lifetime_value
from patientflow.sources.schemas import PLANS, REGISTRATIONS, SESSIONS
from tests.builders import (
    make_attended_sessions,
    make_missed_sessions,
    patient,
    make_plan,
)
from tests.support import collect_sorted_rows


def test_same_day_plans_share_running_count_but_not_status(spark, source):
    plans = [
        make_plan(2, 1, "2025-01-01", None),
        make_plan(1, 1, "2025-01-01", "2025-01-31"),
        make_plan(3, 1, "2025-01-02", None),
    ]
    actual = collect_sorted_rows(
        plan_lifecycle_history(spark, source({PLANS: plans})),
        "plan_id",
        "months_with_us",
        "plan_status",
    )
    assert actual == [(1, 2, "NEW PLAN"), (2, 2, "RENEWAL"), (3, 3, "REVIVAL")]


def test_plan_becomes_new_when_previous_plan_leaves_lookback_window(spark, source):
    plans = [
        make_plan(1, 1, "2023-01-10", "2023-07-01"),
        make_plan(2, 1, "2023-07-01", None),
        make_plan(3, 2, "2025-02-01", None),
    ]
    assert collect_sorted_rows(
        plan_snapshot_changes(spark, source({PLANS: plans}), since=date(2025, 1, 31))
    ) == [
        (1, 1, "removed", "NEW PLAN", None, 1, None),
        (2, 1, "changed", "RENEWAL", "NEW PLAN", 2, 1),
        (3, 2, "added", None, "NEW PLAN", None, 1),
    ]


def test_coverage_spell_extends_to_latest_plan_end_date(spark, source):
    plans = [
        make_plan(1, 1, "2025-01-01", "2025-03-31"),
        make_plan(2, 1, "2025-01-05", "2025-01-06"),
        make_plan(3, 1, "2025-05-15", None),
        make_plan(4, 1, "2025-06-30", "2025-06-01"),
    ]
    assert collect_sorted_rows(plan_coverage_spells(spark, source({PLANS: plans}))) == [
        (1, 1, date(2025, 1, 1), date(2025, 5, 15), 3, 91),
        (1, 2, date(2025, 6, 30), date(2025, 6, 30), 1, 1),
    ]


def test_census_counts_patient_with_overlapping_plans_once(spark, source):
    plans = [
        make_plan(1, 1, "2020-01-01", "2024-06-02"),
        make_plan(2, 1, "2024-06-02", "2024-06-04"),
    ]
    assert collect_sorted_rows(
        daily_plan_census(spark, source({PLANS: plans})).drop("hosp_id")
    ) == [
        (date(2024, 6, 1), 1, 1, 0, 0),
        (date(2024, 6, 2), 2, 1, 1, 1),
        (date(2024, 6, 3), 1, 1, 0, 0),
        (date(2024, 6, 4), 1, 1, 0, 1),
    ]


def test_cohort_retention_counts_reactivated_patients(spark, source):
    plans = [
        make_plan(1, 1, "2025-03-31", "2025-04-01"),
        make_plan(2, 2, "2025-03-01", None),
        make_plan(3, 2, "2025-06-30", None),
    ]
    actual = collect_sorted_rows(
        plan_cohort_retention(spark, source({PLANS: plans})),
        "month_offset",
        "retention",
    )
    assert actual == [(0, 1.0), (1, 0.5), (2, 0.0), (3, 0.5)]


def test_earned_revenue_is_prorated_daily(spark, source):
    revenue_df = monthly_earned_revenue(
        spark,
        source({PLANS: [make_plan(1, 1, "2025-01-29", "2025-02-07", amount=100.0)]}),
    )
    assert collect_sorted_rows(revenue_df.drop("hosp_id")) == [
        (date(2025, 1, 1), 100, 30, 70),
        (date(2025, 2, 1), 0, 70, 0),
    ]


def test_survival_curve_right_censors_recently_ended_plans(spark, source):
    ended_plans = [
        make_plan(n, n, "2025-01-01", due_date)
        for n, due_date in enumerate(["2025-05-01"] * 3 + ["2025-06-10"])
    ]
    renewals = [
        make_plan(10, 0, "2025-04-20", None),
        make_plan(11, 1, "2025-05-11", None),
    ]
    curve_df = renewal_survival_curve(
        spark, source({PLANS: ended_plans + renewals})
    ).drop("package_name")
    assert collect_sorted_rows(curve_df) == [(0, 4, 1, 0.75), (10, 2, 1, 0.375)]


def test_sessions_match_latest_covering_plan_or_are_uncovered(spark, source):
    plans = [
        make_plan(2, 1, "2025-01-01", "2025-03-31"),
        make_plan(1, 1, "2025-02-01", "2025-02-10"),
    ]
    sessions = make_attended_sessions(
        "2024-12-31", "2025-02-10 23:00", "2025-02-11", "2025-04-01", "2025-04-09"
    )
    source_dir = source(
        {
            PLANS: plans,
            SESSIONS: sessions + make_missed_sessions("2025-03-31", "2025-04-10"),
        }
    )
    assert collect_sorted_rows(
        plan_session_usage(spark, source_dir), "plan_id", "attended", "absent"
    ) == [(1, 1, 0), (2, 1, 1)]
    assert collect_sorted_rows(uncovered_sessions(spark, source_dir)) == [
        (1, date(2025, 3, 31), date(2025, 4, 1), date(2025, 4, 9), 2),
        (1, None, date(2024, 12, 31), date(2024, 12, 31), 1),
    ]


def test_recent_patients_do_not_dilute_lifetime_value_of_later_months(spark, source):
    purchases = [
        (1, "2025-03-10", 100.0),
        (1, "2025-05-01", 60.0),
        (1, "2025-06-01", 999.0),
        (2, "2025-05-31", 200.0),
    ]
    plans = [
        make_plan(n, patient_id, day, None, amount=amount)
        for n, (patient_id, day, amount) in enumerate(purchases)
    ]
    lifetime_value_df = lead_source_lifetime_value(
        spark, source({PLANS: plans, REGISTRATIONS: [patient(1), patient(2)]})
    )
    actual = collect_sorted_rows(
        lifetime_value_df, "month_offset", "patients", "value_per_patient"
    )
    assert actual == [
        (0, 2, pytest.approx(150)),
        (1, 1, pytest.approx(150)),
        (2, 1, pytest.approx(210)),
    ]
