"""Schema discovery and profiling for CRM responses: lead fields and response counts per stage."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.json_tokens import (
    is_object,
    token_keys,
    token_members,
    token_type,
)
from patientflow.leads.responses import (
    explode_entries,
    entry_tokens,
    has_known_stage,
    read_responses,
    is_successful,
    valid_lead_id,
    with_leads,
)
from patientflow.operators.joins import left_join_all
from patientflow.operators.rows import create_local_df, with_costly_column
from patientflow.sources.crm import STAGES
from patientflow.sources.schemas import LEAD_RESPONSES
from patientflow.sources.tables import Source, read_table
from patientflow.workspace import materialize

PROBE_ORDER = ("stage_id", "request_id")
# Prefilter: a body that contains a lead must contain an array whose first element is an object.
OBJECT_ARRAY_PATTERN = r"\[\s*\{"
INITIAL_PROBES = 4


class NoLeadsError(LookupError):
    """Raised when no CRM stage contains a lead."""


def lead_key_discovery(spark: SparkSession, source: Source) -> DataFrame:
    """List the field names of the first lead in the first non-empty stage, in document order.

    Parses only the first few candidate responses, and falls back to all candidates if none of those contains a lead.
    """
    is_first_page = is_successful() & has_known_stage() & (F.col("page_offset") == 0)
    candidates = read_table(spark, source, LEAD_RESPONSES).filter(
        is_first_page & F.col("body").rlike(OBJECT_ARRAY_PATTERN)
    )
    lead = _find_first_lead(
        candidates.orderBy(*PROBE_ORDER).limit(INITIAL_PROBES)
    ) or _find_first_lead(candidates)
    if lead is None:
        raise NoLeadsError(
            "No stage holds a lead. Check the dates that the crawl asked for."
        )
    keys = [
        (lead.stage_id, lead.request_id, key, position)
        for position, key in enumerate(lead.lead_keys, 1)
    ]
    return create_local_df(
        spark,
        keys,
        "stage_id int, request_id bigint, lead_key string, key_position int",
    )


def lead_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each lead field by JSON type, with its frequency and first and last fetch times.

    This surfaces schema drift, such as new fields, type changes or inconsistent spellings, before it breaks a load.
    """
    # posexplode_outer gives every object exactly one first row, even if empty, so the same pass counts the objects.
    profile = materialize(
        explode_entries(read_responses(spark, source))
        .filter(is_object(F.col("entry")))
        .select(
            "fetched_at",
            F.posexplode_outer(token_members(F.col("entry"))).alias(
                "member_no", "member"
            ),
        )
        .groupBy(
            F.col("member.key").alias("lead_key"),
            token_type(F.col("member.token")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("objects"),
            F.count_if(F.coalesce("member_no", F.lit(0)) == 0).alias("first_rows"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    (total_objects,) = profile.agg(F.sum("first_rows")).first()
    return profile.filter(F.col("lead_key").isNotNull()).select(
        "lead_key",
        "json_type",
        "objects",
        (F.col("objects") / F.lit(total_objects)).alias("share"),
        "first_fetched_at",
        "last_fetched_at",
    )


def lead_counts_by_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the failed, unparseable, empty and non-empty responses, and their leads, for each of the 24 stages."""
    index = F.col("index")
    is_unreadable = F.col("fault").eqNullSafe("unreadable_body")
    counts = (
        with_leads(read_responses(spark, source).filter(has_known_stage()))
        .select(
            "stage_id",
            "http_status",
            "fault",
            F.posexplode_outer("leads").alias("index", "lead"),
        )
        .groupBy("stage_id")
        .agg(
            F.count_if(index.isNull() | (index == 0)).alias("responses"),
            F.count_if(~is_successful()).alias("failed"),
            F.count_if(is_unreadable).alias("unreadable"),
            F.count_if(index == 0).alias("with_leads"),
            F.count_if(is_successful() & ~is_unreadable & index.isNull()).alias(
                "without_leads"
            ),
            F.count(index).alias("lead_entries"),
            F.count_distinct(valid_lead_id(F.col("lead"))).alias("distinct_leads"),
        )
    )
    return left_join_all(
        create_local_df(spark, zip(STAGES), "stage_id int"), counts, on="stage_id"
    ).fillna(0)


def _find_first_lead(responses: DataFrame) -> Row | None:
    return (
        with_costly_column(responses, "lead", F.get(entry_tokens(), 0))
        .filter(is_object(F.col("lead")))
        .orderBy(*PROBE_ORDER)
        .select(*PROBE_ORDER, token_keys(F.col("lead")).alias("lead_keys"))
        .first()
    )
