"""CRM pagination. Each stage is read from offset 0 until a page has fewer entries than the page limit.

A page is *valid* (``is_good``) if its response has a leads array, and *full* if that array reaches the page limit.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.numbers import null_to_zero
from patientflow.leads.responses import has_known_stage, read_responses, with_leads
from patientflow.operators.joins import anti_join, lookup
from patientflow.operators.rows import create_local_df, union_by_name
from patientflow.operators.skipping import filter_by_batch_ids
from patientflow.rules import DEFAULT_TODAY
from patientflow.sinks.folder import Folder
from patientflow.sources.crm import (
    CRAWL_SCHEMA,
    PAGE_KEYS,
    REJECTED_STAGE,
    STAGES,
    Crm,
    RecordedCrm,
)
from patientflow.sources.schemas import LEAD_RESPONSES
from patientflow.sources.tables import Source, TableFolder, read_table
from patientflow.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_target_folder,
)

log = logging.getLogger(__name__)

# Prefetch one extra page for every two pages already fetched in a stage. Large stages then need few
# request batches, and at most a third of their requests go past the last page.
PAGES_PER_READ_AHEAD = 2
MAX_READ_AHEAD = 10_000


def build_request_log(responses: DataFrame) -> DataFrame:
    """Replace each response's body with ``lead_entries``, the page's entry count (null for invalid pages)."""
    return _with_lead_entries(responses).drop("body")


def get_page_states(requests: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return one row per requested or expected page. A page is expected if it starts a stage or follows a full page.

    Each request emits its own page and, if full, the next page in a single pass, so bodies are parsed only once.
    """
    offset = F.col("page_offset").cast("bigint")
    page_offsets = F.array_compact(
        F.array(offset, F.when(_is_full_page(), offset + F.col("page_limit")))
    )
    other_columns = requests.drop("page_offset").columns
    page_refs = requests.select(
        *other_columns, F.posexplode(page_offsets).alias("mention", "page_offset")
    )
    first_pages = crawls.select(
        "crawl_id", F.explode(F.lit(list(STAGES))).alias("stage_id")
    )
    is_request = F.col("mention").eqNullSafe(0)
    return (
        union_by_name([page_refs, first_pages.withColumn("page_offset", F.lit(0))])
        .groupBy(*PAGE_KEYS)
        .agg(
            F.count_if(is_request).alias("attempts"),
            F.max_by("http_status", F.when(is_request, F.col("request_id"))).alias(
                "last_status"
            ),
            F.max(F.when(is_request, F.col("lead_entries"))).alias("lead_entries"),
            F.bool_or(~is_request).alias("is_wanted"),
        )
        .withColumn("is_good", F.col("lead_entries").isNotNull())
        .withColumn("is_gap", F.col("is_wanted") & ~F.col("is_good"))
    )


def lead_crawl_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List each crawl's missing pages with their attempt counts, so that the crawl can be resumed."""
    crawls = read_table(spark, source, LEAD_RESPONSES).select("crawl_id").distinct()
    pages = get_page_states(
        build_request_log(read_responses(spark, source).filter(has_known_stage())),
        crawls,
    )
    return pages.filter("is_gap").select(*PAGE_KEYS, "attempts", "last_status")


def find_unfinished_crawls(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``crawl_id`` of each crawl with missing pages, ignoring the stage that the CRM rejects."""
    return (
        lead_crawl_gaps(spark, source)
        .filter(F.col("stage_id") != REJECTED_STAGE)
        .select("crawl_id")
        .distinct()
    )


def crm_live_fetch(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
    crm: Crm | None = None,
) -> DataFrame:
    """Paginate through all 24 CRM stages, write every response to the landing table, and return progress per stage.

    Pages are fetched in batches, and each batch is written before the next starts. A run begins with the pages
    missing from the landing table, so it resumes after an interruption or failure without refetching valid pages.
    The target can then be used as the source for the other lead jobs.

    Pass a ``CrmService`` as ``crm`` to call the live API. By default, the source's responses are replayed.
    """
    crm = crm or RecordedCrm(read_table(spark, source, LEAD_RESPONSES))
    crawls = materialize(crm.crawls(spark, today))
    landing = LandingTable(spark, resolve_target_folder(spark, target))
    request_logs = [
        materialize(
            build_request_log(
                filter_by_batch_ids(landing.responses(), crawls, "crawl_id")
            )
        )
    ]
    pages, (has_more,) = materialize_with_metrics(
        get_page_states(request_logs[0], crawls), F.bool_or("is_gap")
    )
    batch = lookup(pages.filter("is_gap").select(*PAGE_KEYS), crawls, "crawl_id")
    while has_more:
        batch_log, has_more = landing.add(crm.fetch(batch))
        request_logs.append(batch_log)
        batch = _get_next_pages(
            batch_log,
            union_by_name([pages.filter("is_good"), landing.added()]).select(
                *PAGE_KEYS
            ),
        )
    return _summarize_progress(get_page_states(union_by_name(request_logs), crawls))


class LandingTable:
    """Landing table for raw CRM responses. Responses are independent of each other, so a plain append is safe."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = TableFolder(folder).location(LEAD_RESPONSES)
        (self._last_id,) = (
            self.responses().agg(null_to_zero(F.max("request_id"))).first()
        )
        self._last_id_before = self._last_id

    def responses(self) -> DataFrame:
        if not Folder(self._spark, self._path).exists():
            return create_local_df(self._spark, [], LEAD_RESPONSES.schema)
        return self._spark.read.schema(LEAD_RESPONSES.schema).parquet(self._path)

    def added(self) -> DataFrame:
        """Return the responses written during this run."""
        return self.responses().filter(F.col("request_id") > self._last_id_before)

    def add(self, new_responses: DataFrame) -> tuple[DataFrame, bool]:
        """Append responses with increasing request ids. Return their request log and whether any page was full."""
        with_ids = new_responses.withColumn(
            "request_id", F.monotonically_increasing_id() + self._last_id + 1
        )
        last_id = F.coalesce(F.max("request_id"), F.lit(self._last_id))
        responses, (self._last_id, response_count, full_page_count) = (
            materialize_with_metrics(
                _with_lead_entries(LEAD_RESPONSES.conform(with_ids)),
                last_id,
                F.count("*"),
                F.count_if(_is_full_page()),
            )
        )
        responses.drop("lead_entries").write.mode("append").parquet(self._path)
        log.info("Landed %d responses", response_count)
        return responses.drop("body"), full_page_count > 0


def _with_lead_entries(responses: DataFrame) -> DataFrame:
    return (
        with_leads(responses)
        .withColumn("lead_entries", F.array_size("leads"))
        .drop("leads", "fault")
    )


def _get_next_pages(requests: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Return the pages following the full pages in ``requests``, except those already valid or requested this run."""
    offset = F.col("page_offset").cast("bigint")
    limit = F.col("page_limit")
    candidates = requests.filter(_is_full_page() & (limit > 0)).withColumn(
        "page_offset", offset + limit
    )
    next_pages = anti_join(
        candidates.select(*CRAWL_SCHEMA.names, "stage_id", "page_offset"),
        fetched_pages,
        PAGE_KEYS,
    )
    read_ahead = F.least(
        F.floor(F.abs(offset) / limit / PAGES_PER_READ_AHEAD), F.lit(MAX_READ_AHEAD)
    )
    to_fetch = next_pages.withColumn(
        "page_offset", F.explode(F.sequence(offset, offset + read_ahead * limit, limit))
    )
    return anti_join(to_fetch, fetched_pages, PAGE_KEYS).distinct()


def _summarize_progress(pages: DataFrame) -> DataFrame:
    stages = pages.groupBy("crawl_id", "stage_id").agg(
        F.sum("attempts").alias("requests"),
        F.count_if("is_good").alias("good_pages"),
        null_to_zero(F.sum("lead_entries")).alias("lead_entries"),
        F.bool_and(~F.col("is_gap")).alias("complete"),
    )
    stages, (incomplete_count,) = materialize_with_metrics(
        stages, F.count_if(~F.col("complete"))
    )
    if incomplete_count:
        log.warning(
            "%d stages still lack a page; another run will ask for those again.",
            incomplete_count,
        )
    return stages


def _is_full_page() -> Column:
    return F.col("lead_entries") >= F.col("page_limit")
