"""Tests for the lead reports, using hand-computed expected results."""

from datetime import datetime

from patientflow.leads.attribution import campaign_revenue_attribution
from patientflow.leads.changes import lead_field_changes
from patientflow.leads.deletions import lead_deletion_evidence
from patientflow.leads.discovery import lead_counts_by_stage, lead_key_profile
from patientflow.leads.matching import lead_patient_match, lead_source_funnel
from patientflow.leads.sheet import overdue_callbacks
from patientflow.leads.stages import lead_stage_history
from patientflow.sources.schemas import (
    APPOINTMENTS,
    LEAD_RESPONSES,
    LEAD_SHEET,
    PLANS,
    REGISTRATIONS,
)
from tests.builders import (
    make_crawl_responses,
    patient,
    make_plan,
    make_response,
    make_sheet_rows,
    make_visit,
)
from tests.support import collect_sorted_rows

MARCH, APRIL, MAY, JUNE = (datetime(2025, month, 1) for month in (3, 4, 5, 6))
PHONE = "5550000001"


def test_stage_counts_assign_each_response_to_one_category(spark, source):
    bodies = [
        [{"lead_id": 1}, {"lead_id": " 1"}, {"lead_id": ""}, None],
        [],
        '{"lead_data": 5}',
        "[]",
        None,
    ]
    responses = [make_response(n, body) for n, body in enumerate(bodies)]
    responses += [
        make_response(7, bodies[0], http_status=500),
        make_response(8, None, http_status=None),
    ]
    counts = collect_sorted_rows(
        lead_counts_by_stage(
            spark,
            source({LEAD_RESPONSES: [*responses, make_response(9, [], stage_id=25)]}),
        )
    )
    assert counts.pop(2) == (3, 7, 2, 2, 1, 2, 4, 1)
    assert counts == [
        (stage, 0, 0, 0, 0, 0, 0, 0) for stage in range(1, 25) if stage != 3
    ]


def test_key_profile_distinguishes_value_types_and_key_case(spark, source):
    duplicate_key_body = (
        '{"lead_data": [{"a": true, "a": 2, "A": {"nested": 1}}, {"a": null}, 7]}'
    )
    responses = [
        make_response(1, [{"a": 1}, {"a": "1"}], fetched_at=MARCH),
        make_response(2, duplicate_key_body, fetched_at=MAY),
    ]
    assert collect_sorted_rows(
        lead_key_profile(spark, source({LEAD_RESPONSES: responses}))
    ) == [
        ("A", "object", 1, 0.25, MAY, MAY),
        ("a", "null", 1, 0.25, MAY, MAY),
        ("a", "number", 2, 0.5, MARCH, MAY),
        ("a", "string", 1, 0.25, MARCH, MARCH),
    ]


def test_leads_match_patients_by_phone_and_are_counted_once(spark, source):
    leads = make_sheet_rows(
        {"lead_id": "named", "lead_phone": "5550000003"},
        {
            "lead_id": "named ",
            "lead_phone": "+999 (555) 000-0001",
            "lead_name": " KIRAN",
            "lead_source": "Web",
        },
        {"lead_id": "nameless", "lead_phone": PHONE, "lead_source": ""},
        {"lead_id": "placeholder", "lead_phone": "0000000000"},
        {"lead_id": "quiet", "lead_phone": "5550000003", "lead_source": "Web"},
    )
    source_dir = source(
        {
            LEAD_SHEET: leads,
            REGISTRATIONS: [
                patient(1, patient_name=None),
                patient(2, patient_name="Kiran", mobile_number=PHONE),
                patient(3),
            ],
            APPOINTMENTS: [
                make_visit("a", 1, None),
                make_visit("b", 2, "2025-01-01"),
                make_visit("c", 3, "2025-01-01", appointment_status=2),
            ],
            PLANS: [make_plan(1, 2, None, None)],
        }
    )
    assert collect_sorted_rows(lead_patient_match(spark, source_dir)) == [
        ("named", PHONE, 2, 2, "phone_and_name"),
        ("nameless", PHONE, 2, 1, "phone"),
        ("placeholder", None, 0, None, "none"),
        ("quiet", "5550000003", 1, 3, "phone"),
    ]
    assert collect_sorted_rows(lead_source_funnel(spark, source_dir)) == [
        ("", 2, 1, 1, 1, 0.5),
        ("Web", 2, 2, 1, 1, 0.5),
    ]


def test_stage_history_and_field_changes_follow_fetch_order(spark, source):
    responses = [
        make_response(4, [{"lead_id": 1, "comments": "new"}] * 2, fetched_at=MARCH),
        make_response(3, [{"lead_id": "1", "comments": "new"}], fetched_at=APRIL),
        make_response(1, [{"lead_id": 1}], fetched_at=MAY, stage_id=5),
        make_response(2, [{"lead_id": 1, "comments": ""}], fetched_at=MAY),
    ]
    source_dir = source({LEAD_RESPONSES: responses})
    assert collect_sorted_rows(lead_stage_history(spark, source_dir)) == [
        ("1", 1, 3, MARCH, APRIL, 2, 5, MAY),
        ("1", 2, 5, MAY, MAY, 1, 3, MAY),
        ("1", 3, 3, MAY, MAY, 1, None, None),
    ]
    assert collect_sorted_rows(
        lead_field_changes(spark, source_dir),
        "request_id",
        "field",
        "old_value",
        "new_value",
        "unchanged_at",
    ) == [
        (1, "comments", "new", None, APRIL),
        (2, "comments", None, "", MAY),
    ]


def test_callback_is_overdue_from_next_day_until_lead_is_updated(spark, source):
    leads = make_sheet_rows(
        {
            "lead_id": "yesterday",
            "nextcallback_at": "2025-06-14 23:59:59",
            "last_updated": "soon",
        },
        {"lead_id": "today", "nextcallback_at": "15-06-2025"},
        {
            "lead_id": "updated",
            "nextcallback_at": "01-06-2025",
            "last_updated": "2025-06-01 00:00:00",
        },
        {"lead_id": "won", "nextcallback_at": "01-06-2025"},
        {"lead_id": "won", "nextcallback_at": "01-06-2025", "lead_stage": "Won"},
        {"lead_id": "tied", "nextcallback_at": "01-06-2025", "lead_stage": ""},
        {"lead_id": "also tied", "nextcallback_at": "01-06-2025"},
    )
    assert collect_sorted_rows(
        overdue_callbacks(spark, source({LEAD_SHEET: leads}))
    ) == [
        ("also tied", 8, "", JUNE, 14, 2),
        ("tied", 7, "", JUNE, 14, 1),
        ("yesterday", 2, "", datetime(2025, 6, 14, 23, 59, 59), 1, 3),
    ]


def test_lead_is_marked_deleted_only_after_complete_crawl_of_its_batch(spark, source):
    listed_lead, deleted_lead, missed_lead, other_batch_lead = (
        {"lead_id": lead_id} for lead_id in ("stays", "deleted", "missed", "elsewhere")
    )
    # A crawl that ends on a full page (two leads) is incomplete.
    crawls = [
        (5, [listed_lead, deleted_lead]),
        (4, [listed_lead]),
        (3, [listed_lead, missed_lead]),
        (6, [listed_lead, listed_lead]),
        (7, []),
        (8, [other_batch_lead]),
    ]
    responses = [
        row
        for month, (crawl_id, leads) in enumerate(crawls, 1)
        for row in make_crawl_responses(crawl_id, f"2025-0{month}-01", leads)
    ]
    assert collect_sorted_rows(
        lead_deletion_evidence(spark, source({LEAD_RESPONSES: responses}))
    ) == [
        ("deleted", 3, 5, 3, 4, "deleted"),
        ("elsewhere", 8, 8, 0, None, "listed"),
        ("missed", 3, 3, 1, None, "unknown"),
        ("stays", 3, 6, 0, None, "listed"),
    ]


def test_revenue_is_attributed_to_enquiries_on_or_before_sale_date(spark, source):
    enquiries = [
        ("01-01 00:00:00", "a"),
        ("02-01 23:59:59", "a"),
        ("02-01 23:59:59", 7),
        ("09-01 00:00:00", "late"),
    ]
    leads = [
        {
            "lead_id": n,
            "lead_phone": PHONE,
            "lead_created_at": f"2025-{created_at}",
            "campaign": {"code": code},
        }
        for n, (created_at, code) in enumerate(enquiries)
    ]
    sales = [
        (1, "2024-12-31", 5.0),
        (1, "2025-01-15", 100.0),
        (1, "2025-02-01", 30.0),
        (9, "2025-03-01", -1.0),
    ]
    plans = [
        make_plan(n, patient_id, day, None, amount=amount)
        for n, (patient_id, day, amount) in enumerate(sales)
    ]
    plans.append(make_plan(9, 1, "2025-03-01", None, amount=float("inf")))
    source_dir = source(
        {
            LEAD_RESPONSES: [make_response(1, leads)],
            REGISTRATIONS: [patient(1)],
            PLANS: plans,
        }
    )
    assert collect_sorted_rows(campaign_revenue_attribution(spark, source_dir)) == [
        (False, None, None, 2, 4.0, 4.0, 4.0),
        (True, None, "a", 2, 130.0, 100.0, 120.0),
        (True, None, None, 1, 0.0, 30.0, 10.0),
    ]
