"""CRM response parsing. An *observation* is one lead object with a valid id in one successful response."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import start_of_day
from patientflow.functions.json_documents import (
    parse_json_array,
    is_json_object,
    string_struct_type,
)
from patientflow.functions.json_tokens import (
    is_integer,
    is_string,
    token_fields,
    token_text,
    extract_array_tokens,
)
from patientflow.functions.text import blank_to_null, strip_white_space
from patientflow.operators.dedup import last_per_key
from patientflow.operators.rows import repartition_small_scan, with_costly_column
from patientflow.sources.crm import HTTP_OK, LEADS_KEY, STAGES
from patientflow.sources.schemas import LEAD_RESPONSES
from patientflow.sources.tables import Source, read_table

OBSERVATION_ORDER = ("fetched_at", "request_id", "entry_no")
# Columns that trace an entry back to its source response and fetch time.
LINEAGE_COLUMNS = ("request_id", "entry_no", "stage_id", "fetched_at")
# Matches the start of a JSON value, read as text, that is neither a string nor an integer.
NON_ID_PATTERN = r'^(true|false|[\[{"]|-?[0-9]+[.])'


def read_responses(
    spark: SparkSession, source: Source, since: date | None = None
) -> DataFrame:
    """Read all responses, or only those fetched on or after ``since``, partitioned for parallel parsing."""
    responses = repartition_small_scan(
        read_table(spark, source, LEAD_RESPONSES), "request_id"
    )
    return (
        responses.filter(F.col("fetched_at") >= start_of_day(since))
        if since
        else responses
    )


def is_successful() -> Column:
    return F.col("http_status").eqNullSafe(HTTP_OK)


def has_known_stage() -> Column:
    return F.col("stage_id").between(STAGES[0], STAGES[-1])


def entry_tokens() -> Column:
    """Return the entries of a successful response's leads array as JSON tokens, or null if there is no such array."""
    return extract_array_tokens(_successful_body(), LEADS_KEY)


def explode_entries(responses: DataFrame) -> DataFrame:
    """Return one row per ``entry`` token, valid or not, with its ``LINEAGE_COLUMNS``."""
    entries = responses.filter(is_successful()).select(
        "*", F.posexplode(entry_tokens()).alias("index", "entry")
    )
    return entries.withColumn("entry_no", F.col("index") + 1).drop("index", "body")


def with_leads(responses: DataFrame, *fields: str) -> DataFrame:
    """Add ``leads``, an array of each entry's id and given fields as strings, and ``fault``, the reason if it is null.

    Most bodies are arrays of objects with unambiguous ids and are parsed in a single pass. The rest fall back to
    token-based parsing, which costs three times as much but distinguishes ``"1.5"`` from ``1.5``.
    """
    field_names = ["lead_id", *fields]
    parsed_leads = F.col("leads")
    use_fast_path = ~F.exists(
        parsed_leads,
        lambda lead: lead["lead_id"].rlike(NON_ID_PATTERN).eqNullSafe(True),
    )
    failure_reason = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(~is_successful(), "http_error")
        .when(is_json_object(F.col("body")), "no_lead_array")
        .otherwise("unreadable_body")
    )
    return (
        with_costly_column(
            responses,
            "leads",
            parse_json_array(
                _successful_body(), LEADS_KEY, string_struct_type(field_names)
            ),
        )
        .transform(
            with_costly_column,
            "leads",
            F.when(use_fast_path, parsed_leads).otherwise(_leads_from_tokens(fields)),
        )
        .withColumn("fault", F.when(F.col("leads").isNull(), failure_reason))
    )


def valid_lead_id(lead: Column) -> Column:
    """Return the trimmed id of a ``leads`` element, or null unless it is a non-blank string or an integer."""
    return blank_to_null(strip_white_space(lead["lead_id"]))


def explode_observations(
    parsed: DataFrame, *fields: str, of_response: Sequence[str] = ()
) -> DataFrame:
    """Explode ``leads`` into one row per observation, with its ``LINEAGE_COLUMNS``, id and the given fields."""
    lead = F.col("lead")
    return (
        parsed.select("*", F.posexplode("leads").alias("index", "lead"))
        .withColumn("entry_no", F.col("index") + 1)
        .select(
            *LINEAGE_COLUMNS,
            *of_response,
            valid_lead_id(lead).alias("lead_id"),
            *(lead[name].alias(name) for name in fields)
        )
        .filter(F.col("lead_id").isNotNull())
    )


def extract_observations(
    responses: DataFrame, *fields: str, of_response: Sequence[str] = ()
) -> DataFrame:
    """Parse raw responses into one row per observation. ``of_response`` lists extra response columns to keep."""
    return explode_observations(
        with_leads(responses.filter(is_successful()), *fields),
        *fields,
        of_response=of_response
    )


def extract_observation_tokens(responses: DataFrame, *fields: str) -> DataFrame:
    """Like ``extract_observations``, but return the fields as JSON tokens, which preserve their types."""
    leads = with_costly_column(
        explode_entries(responses),
        "lead",
        token_fields(F.col("entry"), ["lead_id", *fields]),
    )
    leads = leads.select(*LINEAGE_COLUMNS, "lead.*").withColumn(
        "lead_id", valid_lead_id(F.struct(_id_text(F.col("lead_id"))))
    )
    return leads.filter(F.col("lead_id").isNotNull())


def get_latest_observations(observations: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest observation for each lead."""
    return last_per_key(observations, ["lead_id"], OBSERVATION_ORDER, **aggregates)


def _successful_body() -> Column:
    return F.when(is_successful(), F.col("body"))


def _id_text(token: Column) -> Column:
    return F.when(is_string(token) | is_integer(token), token_text(token)).alias(
        "lead_id"
    )


def _leads_from_tokens(fields: Sequence[str]) -> Column:
    def decode_lead(tokens: Column) -> Column:
        return F.struct(
            _id_text(tokens["lead_id"]),
            *(token_text(tokens[name]).alias(name) for name in fields)
        )

    return F.transform(
        F.transform(
            entry_tokens(), lambda entry: token_fields(entry, ["lead_id", *fields])
        ),
        decode_lead,
    )
