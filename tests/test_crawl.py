"""Tests for the crawler, using a fake CRM service and a dummy token. No network requests are made."""

import io
import json
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qsl

import pytest

from patientflow.leads.crawl import crm_live_fetch, lead_crawl_gaps
from patientflow.leads.responses import extract_observations
from patientflow.rules import DEFAULT_TODAY
from patientflow.sources import crm
from patientflow.sources.crm import CrmService, post_form
from patientflow.sources.schemas import LEAD_RESPONSES
from patientflow.sources.tables import read_table
from tests.support import assert_matches_sql, collect_sorted_rows

URL = "https://crm.example/leads"
TOKEN = "made-up-token"
LEADS_BY_STAGE = {3: 1, 4: 4, 5: 19}


def make_crm_service(*, failing: tuple[int, int] | None = None) -> CrmService:
    """Build a fake CRM service with two leads per page. Requests for the ``failing`` (stage, offset) always fail."""

    def fake_post(
        url: str, form: dict, timeout: float
    ) -> tuple[int | None, str | None]:
        stage, offset = form["stage_id"], form["offset"]
        if (url, form["token"], form["from_date"], form["to_date"]) != (
            URL,
            TOKEN,
            date(2021, 1, 1),
            DEFAULT_TODAY,
        ):
            return 400, ""
        if (stage, offset) == failing:
            return None, None
        lead_indices = range(LEADS_BY_STAGE.get(stage, 0))[
            offset : offset + form["limit"]
        ]
        return 200, json.dumps(
            {"lead_data": [{"lead_id": f"{stage}-{index}"} for index in lead_indices]}
        )

    return CrmService(
        URL, TOKEN, page_limit=2, connections=2, first_pause_seconds=0, post=fake_post
    )


def test_crawl_resumes_at_gap_without_refetching_successful_pages(spark, target):
    progress_df = crm_live_fetch(
        spark, target, target=target, crm=make_crm_service(failing=(5, 2))
    )
    assert collect_sorted_rows(
        progress_df.filter("NOT complete"), "stage_id", "requests", "lead_entries"
    ) == [(5, 4, 2)]
    assert collect_sorted_rows(lead_crawl_gaps(spark, target)) == [
        (20250615, 5, 2, 3, None)
    ]

    progress_df = crm_live_fetch(spark, target, target=target, crm=make_crm_service())
    assert collect_sorted_rows(progress_df, "complete") == [(True,)] * 24
    responses_df = read_table(spark, target, LEAD_RESPONSES)
    expected_ids = [
        (f"{stage}-{index}",)
        for stage, lead_count in LEADS_BY_STAGE.items()
        for index in range(lead_count)
    ]
    assert collect_sorted_rows(extract_observations(responses_df), "lead_id") == sorted(
        expected_ids
    )
    assert responses_df.select("request_id").distinct().count() == responses_df.count()


def test_replayed_crawl_reproduces_recorded_gaps(spark, sample_tables, target):
    crm_live_fetch(spark, sample_tables, target=target)
    assert_matches_sql(lead_crawl_gaps(spark, target), sample_tables, "lead_crawl_gaps")


def test_service_requires_token_and_omits_it_from_repr():
    assert TOKEN not in repr(make_crm_service())
    with pytest.raises(ValueError, match="token is missing"):
        CrmService(URL, "")


def test_post_form_handles_http_errors_and_timeouts(monkeypatch):
    def raise_forbidden(request, timeout):
        assert (request.get_method(), parse_qsl(request.data.decode())) == (
            "POST",
            [("token", "a&b")],
        )
        raise HTTPError(request.full_url, 403, "Forbidden", {}, io.BytesIO(b"refused"))

    def raise_timeout(request, timeout):
        raise TimeoutError

    monkeypatch.setattr(crm, "urlopen", raise_forbidden)
    assert post_form(URL, {"token": "a&b"}, 1.0) == (403, "refused")
    monkeypatch.setattr(crm, "urlopen", raise_timeout)
    assert post_form(URL, {}, 1.0) == (None, None)
