"""Tests for patient reports and jobs that rewrite patient records, using hand-computed expected results."""

from datetime import date

import pytest

from patientflow.audits.links import source_integrity_audit
from patientflow.patients.call_sheet import call_list_screening
from patientflow.patients.care_team import care_team_by_patient, clinician_caseload
from patientflow.patients.diagnoses import diagnosis_by_patient, diagnosis_plan_outcomes
from patientflow.patients.erasure import patient_erasure
from patientflow.patients.merging import patient_merge_apply
from patientflow.patients.overview import patient_overview
from patientflow.patients.phones import approx_heavy_phones, shared_phone_groups
from patientflow.patients.sponsorship import patient_report_eligibility
from patientflow.sinks.table_sets import TableSets
from patientflow.sinks.tabs import Tab
from patientflow.sources.schemas import (
    APPOINTMENTS,
    ASSIGNMENTS,
    CSR_TERMS,
    DIAGNOSES,
    FEEDBACK,
    LEAD_RESPONSES,
    LEAD_SHEET,
    PLANS,
    PRESCRIPTIONS,
    REGISTRATIONS,
    SESSIONS,
)
from patientflow.sources.tables import read_table
from tests.builders import (
    make_attended_sessions,
    make_feedback_calls,
    make_counsellor_assignment,
    make_missed_sessions,
    patient,
    make_plan,
    make_response,
    make_sheet_rows,
    make_visit,
)
from tests.support import collect_sorted_rows

PHONE = "5550000001"


def test_care_team_prefers_undated_assignments_and_breaks_ties_by_name(spark, source):
    assignments = [
        make_counsellor_assignment(1, "Dated", "2030-01-01"),
        make_counsellor_assignment(1, "Undated", None),
        *(
            make_counsellor_assignment(2, name, "2025-01-01")
            for name in ("asha", "Zoya", "Zoya", None)
        ),
        make_counsellor_assignment(3, "Earlier", "2024-01-01"),
        make_counsellor_assignment(3, None, "2025-01-01"),
        {
            **make_counsellor_assignment(4, "Misspelt", None),
            "assigned_to_role_name": "counsellor",
        },
    ]
    appointments = [
        make_visit(str(n), n, None, patient_rpp_id=n, appointment_time_slot=None)
        for n in (1, 2, 3, 4, None)
    ]
    plans = [
        make_plan(n, 1, "2025-06-15", "2025-06-15", patient_rpp_id=rpp_id)
        for n, rpp_id in enumerate((1, 1, 2, 3, 4, None))
    ]
    plans += [
        make_plan(7, 1, "2025-01-01", "2025-06-14", patient_rpp_id=1),
        make_plan(8, 1, "2025-01-01", None, patient_rpp_id=1),
    ]
    source_dir = source(
        {ASSIGNMENTS: assignments, APPOINTMENTS: appointments, PLANS: plans}
    )
    assert collect_sorted_rows(care_team_by_patient(spark, source_dir)) == [
        (1, None, None, "Undated"),
        (2, None, None, "Zoya"),
        (3, None, None, None),
    ]
    assert collect_sorted_rows(clinician_caseload(spark, source_dir)) == [
        ("Counsellor", "Undated", 2, 1, 0.5),
        ("Counsellor", "Zoya", 1, 1, 0.25),
        ("Counsellor", None, 1, 1, 0.25),
    ]


def test_diagnoses_are_selected_by_byte_order_and_compared_by_patient(spark, source):
    diagnoses = [
        (1, "Zoster", "z"),
        (1, "anxiety", "A"),
        (1, "anxiety", None),
        (2, "", None),
        (2, "anxiety", None),
    ]
    diagnoses += [(3, None, None), (4, "ache", None), (None, "ache", "x")]
    plan_starts = [
        (1, "2025-01-01"),
        (1, "2025-01-01"),
        (2, "2025-01-01"),
        (2, "2025-01-02"),
        (4, None),
    ]
    source_dir = source(
        {
            DIAGNOSES: [
                dict(zip(DIAGNOSES.schema.names, row, strict=True)) for row in diagnoses
            ],
            PLANS: [
                make_plan(n, patient_id, start_date, None)
                for n, (patient_id, start_date) in enumerate(plan_starts)
            ],
            SESSIONS: [
                *make_attended_sessions(None, None, None),
                *make_missed_sessions(None),
                {"patient_id": 4},
            ],
        }
    )
    assert collect_sorted_rows(diagnosis_by_patient(spark, source_dir)) == [
        (1, "anxiety", "z", 2),
        (2, "anxiety", None, 2),
        (3, None, None, 0),
        (4, "ache", None, 1),
    ]
    assert collect_sorted_rows(diagnosis_plan_outcomes(spark, source_dir)) == [
        ("Zoster", 1, 1, 0, 4, 0.25),
        ("ache", 1, 0, 0, 0, None),
        ("anxiety", 2, 2, 1, 4, 0.25),
    ]


def test_each_report_applies_its_own_eligibility_rules(spark, source):
    patients = [
        patient(1),
        patient(2, patient_name="Latest"),
        patient(3, lead_source=None),
    ]
    patients += [patient(4, is_nvf_facility=None), patient(5, is_nvf_facility=True)]
    patients.append(
        patient(
            6, is_nvf_facility=True, is_nvf_support_revoked=True, patient_name=" test "
        )
    )
    plans = [
        make_plan(1, 4, None, None, remark="NVF"),
        make_plan(2, 5, None, None, remark="nvf "),
    ]
    source_dir = source(
        {REGISTRATIONS: patients, PLANS: plans, CSR_TERMS: [{"patientid": 1}] * 2}
    )
    assert collect_sorted_rows(patient_report_eligibility(spark, source_dir)) == [
        (1, True, True, True, True, "CSR"),
        (2, False, False, False, False, "Regular"),
        (3, True, True, False, False, "Regular"),
        (4, True, False, True, False, "CSR"),
        (5, True, False, True, True, "CSR"),
        (6, True, False, True, True, "CSR"),
    ]


def test_overview_aggregates_each_table_as_of_today(spark, source):
    source_dir = source(
        {
            REGISTRATIONS: [patient(1), patient(2)],
            APPOINTMENTS: [
                make_visit("a", 1, "2025-06-15 23:59"),
                make_visit("b", 1, "2025-06-16"),
                make_visit("c", 1, None),
            ],
            PLANS: [
                make_plan(1, 1, "2025-01-01", None, amount=8.0),
                make_plan(2, 1, "2025-02-01", None, amount=float("nan")),
            ],
            SESSIONS: make_attended_sessions("2025-03-01", "2025-03-01")
            + make_missed_sessions("2020-01-01"),
            FEEDBACK: make_feedback_calls("2019-01-01", None),
            PRESCRIPTIONS: [
                {"prescription_id": n, "patient_id": 1, "suggest_rpp": n == 1}
                for n in (0, 1)
            ],
        }
    )
    assert collect_sorted_rows(patient_overview(spark, source_dir)) == [
        (1, 1, 2, 8.0, 2, 1, 1, True, date(2025, 1, 1), date(2025, 6, 15)),
        (2, 0, 0, 0.0, 0, 0, 0, False, None, None),
    ]


def test_phones_are_grouped_by_exact_string_match(spark, source):
    phones = {1: None, 2: None, 3: "", 4: "", 5: PHONE, 6: f"{PHONE} "}
    appointments = [
        make_visit("a", 1, "2025-01-01"),
        make_visit("b", 1, "2025-01-01"),
        make_visit("c", 2, "2025-01-01 12:00"),
    ]
    appointments += [
        make_visit(f"{patient_id}/{n}", patient_id, None)
        for patient_id, visit_count in {3: 1_995, 5: 4, 6: 1}.items()
        for n in range(visit_count)
    ]
    source_dir = source(
        {
            REGISTRATIONS: [
                patient(n, mobile_number=phone) for n, phone in phones.items()
            ],
            APPOINTMENTS: appointments,
        }
    )
    assert collect_sorted_rows(shared_phone_groups(spark, source_dir)) == [
        ("", 2, 3, 0, 0, 0),
        (None, 2, 1, 2, 1, 1),
    ]
    assert collect_sorted_rows(approx_heavy_phones(spark, source_dir)) == [
        ("", 1_995, 2_000),
        (PHONE, 4, 2_000),
    ]


def test_integrity_audit_distinguishes_null_from_orphaned_foreign_keys(spark, source):
    csr_terms = [
        {"patientid": patient_id, "appointmentobjectid": appointment_id}
        for patient_id, appointment_id in ((1, "a"), (9, "A"), (9, ""), (None, None))
    ]
    source_dir = source(
        {
            REGISTRATIONS: [patient(1)],
            APPOINTMENTS: [make_visit("a", 1, None, patient_rpp_id=5)],
            PLANS: [make_plan(n, None, None, None, patient_rpp_id=5) for n in (1, 2)],
            CSR_TERMS: csr_terms,
        }
    )
    audit_rows = collect_sorted_rows(source_integrity_audit(spark, source_dir))
    assert len(audit_rows) == 11
    assert [row for row in audit_rows if row[2:] != (0, 0, 0, 0)] == [
        ("patient_appointment", "patient_id", 1, 0, 0, 0),
        ("patient_appointment", "patient_rpp_id", 1, 0, 0, 0),
        ("patient_csr_terms", "appointmentobjectid", 4, 1, 2, 2),
        ("patient_csr_terms", "patientid", 4, 1, 2, 1),
        ("patient_csr_terms", "rppobjectid", 4, 4, 0, 0),
        ("patient_rpp_registration", "patient_id", 2, 2, 0, 0),
    ]


def test_transitive_duplicates_merge_into_first_record(spark, source, target):
    demographics = {
        1: ("Asha", ""),
        2: ("Asha R", None),
        3: ("Asha Rao", "F"),
        4: ("Kiran Das", "M"),
    }
    patients = [
        patient(n, patient_name=name, gender_name=gender, mobile_number=PHONE)
        for n, (name, gender) in demographics.items()
    ]
    sessions = [{"patient_id": patient_id} for patient_id in (1, 3, 3, 99, None)]
    source_dir = source(
        {REGISTRATIONS: patients, SESSIONS: sessions, CSR_TERMS: [{"patientid": 2}]}
    )
    assert collect_sorted_rows(
        patient_merge_apply(spark, source_dir, target=target)
    ) == [
        (1, 3, "F", "Website", None, 0, 0, 3, 3),
        (4, 1, "M", "Website", None, 0, 0, 0, 0),
    ]
    merged_dir = TableSets(spark, target).latest()
    assert collect_sorted_rows(
        read_table(spark, merged_dir, SESSIONS), "patient_id"
    ) == [(1,), (1,), (1,), (99,), (None,)]
    assert collect_sorted_rows(
        read_table(spark, merged_dir, REGISTRATIONS), "patient_name", "gender_name"
    ) == [
        ("Asha", "F"),
        ("Kiran Das", "M"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{merged_dir}/patient_survivors.parquet")
    ) == [(1, 1), (2, 1), (3, 1), (4, 4)]


def test_erasure_cascades_and_preserves_shared_rpp_ids(spark, source, target):
    source_dir = source(
        {
            REGISTRATIONS: [
                patient(1, patient_name="TEST one"),
                patient(2, patient_name=None),
            ],
            PLANS: [
                make_plan(n, patient_id, None, None, patient_rpp_id=rpp_id)
                for n, (patient_id, rpp_id) in enumerate(((1, 7), (1, 8), (2, 8)))
            ],
            APPOINTMENTS: [
                make_visit("a", 1, None, patient_rpp_id=7),
                make_visit("b", 2, None, patient_rpp_id=7),
            ],
            ASSIGNMENTS: [
                make_counsellor_assignment(rpp_id, "Zoya", None)
                for rpp_id in (7, 8, None)
            ],
            CSR_TERMS: [
                {"patientid": 1},
                {"rppobjectid": 0},
                {"appointmentobjectid": "a"},
                {"appointmentobjectid": "A"},
            ],
        }
    )
    assert collect_sorted_rows(
        patient_erasure(spark, source_dir, target=target).filter("rows_before > 0")
    ) == [
        ("patient_appointment", 2, 1, 1, 1),
        ("patient_csr_terms", 4, 3, 0, 1),
        ("patient_registration", 2, 1, 0, 1),
        ("patient_rpp_assignment", 3, 1, 0, 2),
        ("patient_rpp_registration", 3, 2, 0, 1),
    ]
    cleaned_dir = TableSets(spark, target).latest()
    assert collect_sorted_rows(
        read_table(spark, cleaned_dir, APPOINTMENTS), "_id", "patient_rpp_id"
    ) == [("b", None)]
    with pytest.raises(FileExistsError, match="Use a new target"):
        patient_erasure(
            spark, source_dir, target=target, patients=spark.range(3).toDF("patient_id")
        )


def test_call_list_deduplicates_phones_and_excludes_do_not_call_numbers(
    spark, source, target
):
    due_dates = {
        9: "2025-06-20",
        10: "2025-06-01",
        2: "2025-06-20",
        3: "2025-06-20",
        4: "2025-06-20",
    }
    phones = {9: PHONE, 10: f"0{PHONE}", 2: "5550000002", 3: "5550000003", 4: "n/a"}
    initial_leads = [
        {"lead_id": "out", "do_not_call": True, "lead_phone": 5550000002},
        {"lead_id": "back", "do_not_call": True},
    ]
    updated_leads = [
        {"lead_id": "out", "do_not_call": "false"},
        {"lead_id": "back", "do_not_call": False, "lead_phone": phones[3]},
    ]
    source_dir = source(
        {
            REGISTRATIONS: [
                patient(n, mobile_number=phone) for n, phone in phones.items()
            ],
            PLANS: [
                make_plan(n, n, "2025-01-01", due_date)
                for n, due_date in due_dates.items()
            ],
            LEAD_SHEET: make_sheet_rows(
                {
                    "lead_id": "out",
                    "lead_phone": "5550000007",
                    "nextcallback_at": "01-06-2025",
                }
            ),
            LEAD_RESPONSES: [
                make_response(1, initial_leads),
                make_response(2, updated_leads),
            ],
        }
    )
    assert collect_sorted_rows(
        call_list_screening(spark, source_dir, target=target),
        "reason",
        "record_id",
        "outcome",
    ) == [
        ("callback", "L:out", "do_not_call"),
        ("renewal", "P:10", "call"),
        ("renewal", "P:2", "do_not_call"),
        ("renewal", "P:3", "call"),
        ("renewal", "P:4", "no_phone"),
        ("renewal", "P:9", "same_phone"),
        ("win_back", "P:10", "same_phone"),
    ]
    assert collect_sorted_rows(
        Tab(spark, target, "Calls").read(), "record_id", "phone_key"
    ) == [
        ("P:10", PHONE),
        ("P:3", phones[3]),
    ]
