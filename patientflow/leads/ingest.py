"""Incremental ingestion of raw CRM responses into a typed table of lead observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import parse_time
from patientflow.functions.json_tokens import is_object, token_text
from patientflow.leads.responses import (
    LINEAGE_COLUMNS,
    entry_tokens,
    read_responses,
    explode_observations,
    valid_lead_id,
    with_leads,
)
from patientflow.operators.joins import filter_not_null
from patientflow.operators.skipping import exclude_existing_ids
from patientflow.sinks.tables import StoredTable
from patientflow.sources.schemas import LEAD_DETAILS, LEAD_RESPONSES, LEAD_TIMES
from patientflow.sources.tables import Source, require_columns
from patientflow.workspace import (
    materialize_with_metrics,
    run_concurrently,
    resolve_target_folder,
)


def lead_response_ingest(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Append the observations from new responses to the lead table, and return that table.

    Failed or unparseable responses, and entries without an id, are written to quarantine tables with a reason.
    A response is marked as ingested only after all three tables are written, and each write is idempotent.
    """
    require_columns(spark, source, LEAD_RESPONSES)
    folder = resolve_target_folder(spark, target)
    ingestion_log = StoredTable(spark, f"{folder}/ingested_responses")
    responses = read_responses(spark, source)
    if ingestion_log.exists():
        responses = exclude_existing_ids(responses, ingestion_log.read(), "request_id")
    # Keep the raw body only if the response or one of its entries will be quarantined.
    is_valid = F.forall(
        "leads", lambda lead: valid_lead_id(lead).isNotNull()
    ).eqNullSafe(True)
    parsed = with_leads(responses, *LEAD_DETAILS).withColumn(
        "body", F.when(~is_valid, F.col("body"))
    )
    parsed, id_range = materialize_with_metrics(
        parsed, F.min("request_id"), F.max("request_id")
    )
    in_range = F.col("request_id").between(*id_range)
    outputs = {
        "leads": _extract_typed_leads(parsed),
        "rejected_entries": _extract_rejected_entries(parsed),
        "rejected_responses": filter_not_null(parsed, "fault")
        .drop("leads")
        .withColumnRenamed("fault", "reason"),
    }
    tables = {name: StoredTable(spark, f"{folder}/{name}") for name in outputs}
    run_concurrently(
        spark,
        lambda name: tables[name].append_new(
            outputs[name], "request_id", among=in_range
        ),
        list(outputs),
    )
    ingestion_log.append(parsed.select("request_id"))
    return tables["leads"].read()


def _extract_typed_leads(parsed: DataFrame) -> DataFrame:
    return explode_observations(parsed, *LEAD_DETAILS).withColumns(
        {name: parse_time(F.col(name)) for name in LEAD_TIMES}
    )


def _extract_rejected_entries(parsed: DataFrame) -> DataFrame:
    def keep_if_invalid(entry: Column, index: Column) -> Column:
        numbered_entry = F.struct((index + 1).alias("entry_no"), entry.alias("entry"))
        return F.when(valid_lead_id(F.get("leads", index)).isNull(), numbered_entry)

    invalid_entries = F.array_compact(F.transform(entry_tokens(), keep_if_invalid))
    reason = F.when(is_object(F.col("entry")), "no_lead_id").otherwise("not_an_object")
    rejected = filter_not_null(parsed, "leads", "body").select(
        "*", F.inline(invalid_entries)
    )
    return rejected.select(
        *LINEAGE_COLUMNS,
        token_text(F.col("entry")).alias("entry"),
        reason.alias("reason"),
    )
