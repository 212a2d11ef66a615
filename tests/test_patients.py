"""Tests for patient, visit and session analyses against hand-computed results."""

from datetime import date, datetime

from patientflow.patients.care_team import care_team_history
from patientflow.patients.duplicates import duplicate_patients
from patientflow.patients.identity import contact_identity_clusters
from patientflow.sessions.attendance import absence_streaks
from patientflow.sessions.feedback import feedback_last_session
from patientflow.sources.schemas import (
    APPOINTMENTS,
    ASSIGNMENTS,
    FEEDBACK,
    LEAD_SHEET,
    PLANS,
    REGISTRATIONS,
    SESSIONS,
)
from patientflow.visits.conversion import visit_to_plan_conversion
from patientflow.visits.slots import double_booked_slots
from tests.builders import (
    make_attended_sessions,
    make_feedback_calls,
    make_counsellor_assignment,
    make_missed_sessions,
    patient,
    make_plan,
    make_visit,
)
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    collect_sorted_rows,
    settings,
)


def test_duplicates_match_closest_earlier_name_without_chaining(spark, source):
    names = ["Asha Rao", "Asha Raoxx", " ASHA  rao", "Asha Raoxxx", "Kiran Das"]
    registrations = [
        patient(n, patient_name=name, mobile_number="555-0000001")
        for n, name in enumerate(names, 1)
    ]
    result_df = duplicate_patients(
        spark,
        source({REGISTRATIONS: [*registrations, patient(6, patient_name="Asha Rao")]}),
    )
    assert collect_sorted_rows(result_df) == [(2, 1, 2, 1), (3, 1, 0, 2), (4, 2, 1, 1)]


def test_duplicates_match_sql_when_many_patients_share_a_phone(spark, source):
    names = [
        f"Walk-in {number * number % 211}" if number % 3 else "Walk-in"
        for number in range(400)
    ]
    registrations = [
        patient(n, patient_name=name, mobile_number="5550000001")
        for n, name in enumerate(names)
    ]
    source_dir = source({REGISTRATIONS: registrations})
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_matches_sql(
            duplicate_patients(spark, source_dir), source_dir, "duplicate_patients"
        )


def test_identity_clusters_link_transitively_and_ignore_placeholders(spark, source):
    contacts = {
        "a": ("5550000001", "one@example.org"),
        "b": ("+999 555 0000002", " ONE@example.org"),
        "c": ("0000000000", "x@none.invalid"),
        "d": ("0000000000", "x@none.invalid"),
    }
    lead_rows = [
        {"row_no": row_no, "lead_id": lead_id, "lead_phone": phone, "lead_email": email}
        for row_no, (lead_id, (phone, email)) in enumerate(contacts.items(), 2)
    ]
    clusters_df = contact_identity_clusters(
        spark, source({LEAD_SHEET: lead_rows, REGISTRATIONS: [patient(1), patient(2)]})
    )
    assert collect_sorted_rows(clusters_df.drop("record_id")) == [("L:a", 4, 2)] * 4 + [
        ("L:c", 1, 0),
        ("L:d", 1, 0),
    ]


def test_reassigned_clinician_starts_new_validity_period(spark, source):
    assignments = [
        make_counsellor_assignment(1, name, f"2025-01-0{day}")
        for day, name in enumerate(["Amy", "Amy", "Zed", "Amy"], 1)
    ]
    assert collect_sorted_rows(
        care_team_history(spark, source({ASSIGNMENTS: assignments})),
        "period_no",
        "valid_from",
        "valid_to",
    ) == [
        (1, datetime(2025, 1, 1), datetime(2025, 1, 3)),
        (2, datetime(2025, 1, 3), datetime(2025, 1, 4)),
        (3, datetime(2025, 1, 4), None),
    ]


def test_attended_session_ends_absence_streak(spark, source):
    sessions = make_missed_sessions(
        "2024-01-01", "2025-01-02", "2025-01-03", "2025-01-04", "2025-01-05"
    ) + make_attended_sessions("2025-01-03")
    assert collect_sorted_rows(
        absence_streaks(spark, source({SESSIONS: sessions}), least_days=2)
    ) == [
        (1, date(2024, 1, 1), date(2025, 1, 2), 2, date(2025, 1, 3)),
        (1, date(2025, 1, 4), date(2025, 1, 5), 2, None),
    ]


def test_feedback_joins_latest_session_as_of_call_time(spark, source):
    sessions = make_attended_sessions(
        "2025-01-01 10:00", "2025-01-03 10:00"
    ) + make_missed_sessions("2025-01-03 10:00")
    feedback = make_feedback_calls(
        "2025-01-01 09:00", "2025-01-03 09:00", "2025-01-03 10:00"
    )
    actual = collect_sorted_rows(
        feedback_last_session(spark, source({SESSIONS: sessions, FEEDBACK: feedback}))
    )
    assert [row[-2:] for row in actual] == [(None, None), (2, False), (0, True)]


def test_double_booking_requires_distinct_patients(spark, source):
    bookings = [
        ("a", 1, " 12 "),
        ("b", 2, "0012"),
        ("c", 3, "7"),
        ("d", 3, "7"),
        ("e", 4, "x"),
        ("f", 5, "x"),
    ]
    visits = [
        make_visit(visit_id, patient_id, "2025-01-10", assigned_to=staff_id)
        for visit_id, patient_id, staff_id in bookings
    ]
    result_df = double_booked_slots(spark, source({APPOINTMENTS: visits}))
    assert collect_sorted_rows(result_df) == [
        (12, date(2025, 1, 10), "10:00-10:30", 2, 2, "a", "b")
    ]


def test_conversion_requires_plan_within_window_after_first_visit(spark, source):
    enrollments = [
        (1, "2025-01-09"),
        (1, "2025-01-13"),
        (1, "2025-01-15"),
        (2, "2025-01-20"),
        (3, "2025-01-21"),
    ]
    tables = {
        REGISTRATIONS: [patient(patient_id) for patient_id in (1, 2, 3, 4)],
        APPOINTMENTS: [
            make_visit(str(patient_id), patient_id, "2025-01-10")
            for patient_id in (1, 2, 3, 4)
        ],
        PLANS: [
            make_plan(n, patient_id, day, None)
            for n, (patient_id, day) in enumerate(enrollments)
        ],
    }
    result_df = visit_to_plan_conversion(spark, source(tables), within_days=10)
    assert collect_sorted_rows(result_df) == [("Website", "Unknown", 4, 2, 0.5, 6.5)]
