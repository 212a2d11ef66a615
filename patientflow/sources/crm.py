"""A CRM API client that runs on the executors, and a substitute that replays recorded responses."""

import http.client
import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patientflow.operators.dedup import first_per_key
from patientflow.operators.joins import semi_join
from patientflow.operators.rows import create_local_df
from patientflow.operators.skipping import build_id_prefilter
from patientflow.sources.schemas import LEAD_RESPONSES
from patientflow.workspace import materialize

# CRM API contract: stage ids, earliest lead date, request fields and response format.
STAGES = range(1, 25)
FIRST_LEAD_DAY = date(2021, 1, 1)
FORM_FIELDS = {
    "stage_id": "stage_id",
    "from_date": "from_date",
    "to_date": "to_date",
    "limit": "page_limit",
    "offset": "page_offset",
}
HTTP_OK = 200
LEADS_KEY = "lead_data"

# Non-retryable HTTP status codes.
REJECTION_STATUS_CODES = (400, 401, 403, 404)
# The CRM never returns leads in this stage.
REJECTED_STAGE = 2

PAGE_KEYS = ("crawl_id", "stage_id", "page_offset")
CRAWL_SCHEMA = StructType(
    [
        LEAD_RESPONSES.schema[name]
        for name in ("crawl_id", "from_date", "to_date", "page_limit")
    ]
)
RESPONSE_SCHEMA = StructType(
    [column for column in LEAD_RESPONSES.schema if column.name != "request_id"]
)

HttpResponse = tuple[int | None, str | None]


class Crm(Protocol):
    """The CRM client interface used by the crawler."""

    def crawls(self, spark: SparkSession, today: date) -> DataFrame:
        """Return the crawls due by ``today``, with schema ``CRAWL_SCHEMA``."""

    def fetch(self, pages: DataFrame) -> DataFrame:
        """Fetch the pages and return one ``RESPONSE_SCHEMA`` row per attempt, in attempt order within each page."""


def post_form(url: str, form: Mapping[str, object], timeout: float) -> HttpResponse:
    """POST a form and return the status and body, or ``(None, None)`` if no response was received."""
    request = Request(url, urlencode(form).encode(), {"Accept": "application/json"})
    try:
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class CrmService:
    """Client for the live CRM. Makes at most ``connections`` concurrent requests and retries with backoff."""

    url: str
    token: str = field(repr=False)
    page_limit: int = 100
    connections: int = 8
    attempts: int = 3
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 30.0
    post: Callable[[str, Mapping[str, object], float], HttpResponse] = post_form

    def __post_init__(self) -> None:
        if not self.token:
            raise ValueError("The CRM token is missing.")

    def crawls(self, spark: SparkSession, today: date) -> DataFrame:
        """Return the daily crawl, which covers the full lead history and uses the date as its id."""
        return create_local_df(
            spark,
            [(int(f"{today:%Y%m%d}"), FIRST_LEAD_DAY, today, self.page_limit)],
            CRAWL_SCHEMA,
        )

    def fetch(self, pages: DataFrame) -> DataFrame:
        return pages.repartition(self.connections, *PAGE_KEYS).mapInArrow(
            self._fetch_batches, RESPONSE_SCHEMA
        )

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(RESPONSE_SCHEMA)
        for batch in batches:
            for page in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(self._attempts(page)), schema)

    def _attempts(self, page: dict) -> Iterator[dict]:
        form = {
            "token": self.token,
            **{name: page[column] for name, column in FORM_FIELDS.items()},
        }
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            status, body = self.post(self.url, form, self.timeout_seconds)
            yield {
                **page,
                "fetched_at": datetime.now(),
                "http_status": status,
                "body": body,
            }
            if status in REJECTION_STATUS_CODES or (
                status == HTTP_OK and _has_lead_array(body)
            ):
                return


class RecordedCrm:
    """Replays the recorded responses for each requested page, for dry runs without the live service."""

    def __init__(self, responses: DataFrame):
        # Materialize once, sorted by offset, so that each batch of requests can skip unrelated data.
        self.responses = materialize(
            responses.sortWithinPartitions("page_offset"), as_table=True
        )

    def crawls(self, spark: SparkSession, today: date) -> DataFrame:
        due_df = self.responses.where(self.responses.to_date <= today).select(
            "request_id", *CRAWL_SCHEMA.names
        )
        return first_per_key(due_df, ["crawl_id"], ["request_id"]).drop("request_id")

    def fetch(self, pages: DataFrame) -> DataFrame:
        matched_df = semi_join(
            self.responses.where(build_id_prefilter(pages, "page_offset")),
            pages,
            PAGE_KEYS,
        )
        return (
            matched_df.repartition(*PAGE_KEYS)
            .sortWithinPartitions("request_id")
            .select(*RESPONSE_SCHEMA.names)
        )


def _has_lead_array(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body)[LEADS_KEY], list)
    except (ValueError, TypeError, KeyError):
        return False
