"""Generate small random source tables with many ties, nulls, hot keys and boundary dates for every rule.

All names, numbers and malformed responses are synthetic.
"""

import json
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from random import Random

from patientflow.sources import schemas
from patientflow.sources.schemas import Table
from tests.support import Rows

NO_BREAK_SPACE = chr(0xA0)
EDGE_DAYS = [
    *(
        date(2023, 5, 1),
        date(2023, 6, 1),
        date(2024, 5, 1),
        date(2024, 6, 1),
        date(2024, 11, 17),
    ),
    *(
        date(2025, 3, 1),
        date(2025, 5, 1),
        date(2025, 5, 15),
        date(2025, 6, 1),
        date(2025, 6, 15),
    ),
]
EDGE_GAPS = [0, 0, 0, 1, -1, 3, 4, 27, 28, 45, 46, -45, -46]
PATIENTS = [1] * 25 + list(range(1, 44)) + [None] * 3
NAMES = [
    "Asha Rao",
    "asha  rao",
    " Asha Roa",
    "Ásha Rao",
    "Ash Rao",
    "Bo",
    "B",
    "Kiran Das",
    "Kiran Dass",
    "None",
    "",
]
TEST_NAMES = ["Test one", "one TEST", "Latest", " test ", None]
PHONES = ["5550000001"] * 4 + [
    "+999 555-0000001",
    "5550000002",
    " 5550000003 ",
    "0000000000",
    "555",
    "n/a",
    "",
    None,
]
EMAILS = [
    "a@example.org",
    " A@EXAMPLE.ORG ",
    "b@example.org",
    "c@example.org",
    "x@none.invalid",
    "na",
    "",
    None,
]
SOURCES = ["Website", "Website", "Helpline", "CSR", "csr", "nan", "inf", "", None]
HOSPITALS = ["North", "North", "north", 'East, "Wing"\nB', "NaT", "-inf", "", None]
AMOUNTS = [
    100.0,
    100.0,
    2.5,
    3.5,
    -0.5,
    0.0,
    -40.0,
    float("nan"),
    float("inf"),
    float("-inf"),
    None,
]
STAFF = [
    "12",
    "12",
    " 12 ",
    "0012",
    "+7",
    "-7",
    "1.0",
    "1e3",
    "\t12",
    "9" * 20,
    "x",
    "",
    None,
]
ROLES = [
    "Psychologist",
    "Psychologist",
    "Psychiatrist",
    "Counsellor",
    "counsellor",
    None,
]
FLAGS = [False, False, False, True, None]
TIME_CELLS = [
    *(
        "2025-06-14 23:59:59",
        "2025-06-15 00:00:00",
        "2024-03-01 10:00:00",
        "01-03-2024",
        "14-06-2025",
        "29-02-2024",
    ),
    *(
        "30-02-2025",
        "2025-02-30 10:00:00",
        "2025-6-1 10:00:00",
        "2025-06-01",
        " 14-06-2025",
        "soon",
        "",
        None,
    ),
]
COMMENTS = [
    'said "no", twice',
    "one\r\ntwo\nthree",
    "back\\slash\\",
    " padded ",
    "=1+1",
    "☎ 🙂",
    "#",
    "",
    None,
]
ODD_FIELDS = [
    {},
    {},
    {"lead_phone": 5550000002},
    {"treatment": {"z": ["s", None], "a": 0.5}},
]
MALFORMED_BODIES = [
    "",
    "<html></html>",
    "{}",
    "[]",
    "null",
    '{"lead_data":null}',
    '{"lead_data":{"lead_id":1}}',
    None,
]


def generate_edge_case_tables(seed: int) -> dict[Table, Rows]:
    rng = Random(seed)

    def make_dates(count: int = 60) -> list[date | None]:
        return [
            rng.choice(EDGE_DAYS) + timedelta(days=rng.choice(EDGE_GAPS))
            for _ in range(count)
        ] + [None] * 2

    def make_timestamps(count: int = 60) -> list[datetime | None]:
        times_of_day = [time(0), time(10), time(10), time(23, 59, 59)]
        return [
            day and datetime.combine(day, rng.choice(times_of_day))
            for day in make_dates(count)
        ] + [datetime(1970, 1, 1)]

    def make_rows(
        count: int, unique_key: dict[str, Sequence] | None = None, **choices: Sequence
    ) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        if unique_key is None:
            return rows + rows[:10]
        ((name, values),) = unique_key.items()
        return [
            {**row, name: value}
            for row, value in zip(rows, rng.sample(values, count), strict=True)
        ]

    plan_numbers = [1] * 8 + list(range(1, 25)) + [None]
    appointment_ids = [f"{number:024x}" for number in range(500)]
    plans = make_rows(
        160,
        {"_id": range(200)},
        patient_id=PATIENTS,
        patient_rpp_id=plan_numbers,
        enrollment_date=make_dates(),
        package_name=["Starter", "Starter", "starter", "None", None],
        amount=AMOUNTS,
        hosp_id=[1, 1, 2, None],
        hosp_name=HOSPITALS,
        assigned_to=[5, None],
        counsellor_user_id=[6, None],
        patient_ref_id=[2**53 + 1, None],
        remark=["nvf", "NVF", "NVF", " nvf", None],
        date_created=make_timestamps(),
    )
    for plan in plans:
        duration = rng.choice([-2, 0, 1, 14, 30, 45, 46, 400, 3000, None])
        plan["due_date"] = (
            None
            if duration is None
            else (plan["enrollment_date"] or EDGE_DAYS[0]) + timedelta(duration)
        )
    lead_choices = {
        "lead_name": NAMES,
        "lead_phone": PHONES + [f"555111000{digit}" for digit in range(10)],
        "lead_email": EMAILS,
        "lead_source": SOURCES,
        "lead_stage": ["New", "New", "Won", "Lost", "won", "", None],
        "treatment": ["Therapy", "", None],
        "comments": COMMENTS,
        **dict.fromkeys(schemas.LEAD_TIMES, TIME_CELLS),
    }
    lead_ids = ["1"] * 15 + [
        " 2\t",
        f"{NO_BREAK_SPACE}3",
        "04",
        "m-5",
        "M-5",
        " ",
        "",
        None,
    ]

    def make_response_body() -> str | None:
        leads = make_rows(
            rng.choice([0, 1, 2, 2, 3]),
            lead_id=[*lead_ids, *range(20, 70), 1.5, True],
            **lead_choices,
        )
        for lead in leads:
            lead.update(
                rng.choice(
                    [
                        {},
                        {"Lead_Source": "x"},
                        {"budget": 1},
                        {"budget": "1"},
                        {"a/b": {"c": [1]}},
                    ]
                )
            )
            lead.update(rng.choice(ODD_FIELDS))
            lead.pop(rng.choice([*lead, *[None] * 20]), None)
        entries = leads[: rng.randint(0, 3)] + rng.choice(
            [[], [], [None], [7], ['{"lead_id":"8"}']]
        )
        rng.shuffle(entries)
        payload = json.dumps(
            {"lead_data": entries},
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 1]),
        )
        return rng.choice(
            [payload] * 8 + [payload[:-1], payload + " x", rng.choice(MALFORMED_BODIES)]
        )

    return {
        schemas.REGISTRATIONS: make_rows(
            40,
            {"patient_id": range(1, 41)},
            patient_name=NAMES * 2 + TEST_NAMES,
            gender_name=["Female", "None", None],
            mobile_number=PHONES,
            lead_source=SOURCES,
            marketing_person_name=[*"ABCDEFG", "", None],
            is_nvf_facility=FLAGS,
            is_nvf_support_revoked=FLAGS,
            amount=[*AMOUNTS, 2.0**63, -(2.0**63)],
        ),
        schemas.PLANS: plans,
        schemas.APPOINTMENTS: make_rows(
            500,
            {"_id": appointment_ids},
            patient_id=[
                patient for patient in PATIENTS if patient not in range(30, 36)
            ],
            patient_rpp_id=plan_numbers + [None] * 30,
            appointment_date=make_timestamps(),
            appointment_time_slot=["10:00-10:30", "10:00-10:30", " ", "None", "", None],
            appointment_status=[1, 1, 5, 2, None],
            hosp_name=HOSPITALS,
            assigned_to=STAFF,
            assigned_to_role_name=ROLES,
            date_created=make_timestamps(),
        ),
        schemas.ASSIGNMENTS: make_rows(
            150,
            patient_rpp_id=plan_numbers,
            assigned_to_role_name=ROLES,
            assigned_to_name=["Zed", "Zed", "amy", "Éva", "", None],
            date_created=make_timestamps(20),
        ),
        schemas.CSR_TERMS: make_rows(
            30,
            patientid=[2, 2, 3, 4, 42, None],
            rppobjectid=[*range(200), *[None] * 60],
            appointmentobjectid=[*appointment_ids, *["", None] * 60],
        ),
        schemas.PRESCRIPTIONS: make_rows(
            70, {"prescription_id": range(99)}, patient_id=PATIENTS, suggest_rpp=FLAGS
        ),
        schemas.DIAGNOSES: make_rows(
            80,
            patient_id=PATIENTS,
            diagnosis_name=["Worry", "low", "Élan", "", None],
            assessment_name=["A", "b", None],
        ),
        schemas.SESSIONS: make_rows(
            400,
            patient_id=PATIENTS,
            session_date=make_timestamps(),
            is_absent=[False, False, True, True, None],
            created_by_user_id=[1, 1, 2, None],
            date_created=make_timestamps(),
        ),
        schemas.FEEDBACK: make_rows(
            200,
            patient_id=PATIENTS,
            hosp_name=HOSPITALS,
            feedback_date=make_timestamps(),
            is_absent=FLAGS,
            updated_by_user_id=STAFF,
            date_created=make_timestamps(),
        ),
        schemas.LEAD_SHEET: make_rows(
            80,
            {"row_no": range(2, 99)},
            lead_id=[*lead_ids, *map(str, range(40))],
            **lead_choices,
        ),
        schemas.LEAD_RESPONSES: make_rows(
            160,
            {"request_id": range(999)},
            crawl_id=[1, 1, 2],
            fetched_at=[
                datetime(2025, 5, 1),
                datetime(2025, 5, 31, 23, 59, 59),
                datetime(2025, 6, 1),
            ],
            stage_id=[3, 3, 3, 4, 4, 5, 23, 24, 25],
            from_date=[date(2021, 1, 1)],
            to_date=[date(2025, 6, 14)],
            page_limit=[2],
            page_offset=[0, 0, 2, 4],
            http_status=[200] * 6 + [500, None],
            body=[make_response_body() for _ in range(160)],
        ),
    }
