"""Builders for source rows that pass all validation rules unless a test overrides their values."""

import json


def patient(patient_id: int, **columns: object) -> dict:
    defaults = {
        "patient_name": "Asha",
        "lead_source": "Website",
        "is_nvf_facility": False,
    }
    return {
        "patient_id": patient_id,
        "mobile_number": f"555000000{patient_id}",
        **defaults,
        **columns,
    }


def make_visit(
    appointment_id: str, patient_id: int, timestamp: str, **columns: object
) -> dict:
    defaults = {"appointment_time_slot": "10:00-10:30", "appointment_status": 1}
    return {
        "_id": appointment_id,
        "patient_id": patient_id,
        "appointment_date": timestamp,
        **defaults,
        **columns,
    }


def make_plan(
    plan_id: int,
    patient_id: int | None,
    start: str | None,
    end: str | None,
    **columns: object,
) -> dict:
    return {
        "_id": plan_id,
        "patient_id": patient_id,
        "enrollment_date": start,
        "due_date": end,
        **columns,
    }


def make_counsellor_assignment(
    plan_number: int, name: str, created_at: str | None
) -> dict:
    assignee = {"assigned_to_role_name": "Counsellor", "assigned_to_name": name}
    return {"patient_rpp_id": plan_number, **assignee, "date_created": created_at}


def make_attended_sessions(*timestamps: str) -> list[dict]:
    """Build one attended session per timestamp for patient 1."""
    return [
        {"patient_id": 1, "session_date": timestamp, "is_absent": False}
        for timestamp in timestamps
    ]


def make_missed_sessions(*timestamps: str) -> list[dict]:
    return [
        {**session, "is_absent": True}
        for session in make_attended_sessions(*timestamps)
    ]


def make_feedback_calls(*timestamps: str) -> list[dict]:
    """Build one feedback call per timestamp for patient 1."""
    return [{"patient_id": 1, "feedback_date": timestamp} for timestamp in timestamps]


def make_response(
    request_id: int, body: object, **columns: object
) -> dict[str, object]:
    """Build a raw API response row for a first-page request. A list ``body`` is serialized as JSON lead data."""
    return {
        "request_id": request_id,
        "crawl_id": 1,
        "fetched_at": "2025-06-14",
        "stage_id": 3,
        "from_date": "2021-01-01",
        "to_date": "2025-06-14",
        "page_limit": 2,
        "page_offset": 0,
        "http_status": 200,
        "body": json.dumps({"lead_data": body}) if isinstance(body, list) else body,
        **columns,
    }


def make_crawl_responses(crawl_id: int, fetched_at: str, leads: list) -> list[dict]:
    """Build first-page responses for all stages except the rejected stage 2. Only stage 3 has leads (page size 2)."""
    return [
        make_response(
            100 * crawl_id + stage,
            leads if stage == 3 else [],
            crawl_id=crawl_id,
            fetched_at=fetched_at,
            stage_id=stage,
        )
        for stage in range(1, 25)
        if stage != 2
    ]


def make_sheet_rows(*rows: dict) -> list[dict]:
    return [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 2)]
