"""Merge the renewal, callback and win-back lists into one deduplicated call sheet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.contacts import phone_key
from patientflow.functions.json_tokens import token_text, token_type
from patientflow.leads.responses import (
    OBSERVATION_ORDER,
    read_responses,
    extract_observation_tokens,
)
from patientflow.leads.sheet import overdue_callbacks
from patientflow.operators.joins import flag_listed, lookup
from patientflow.operators.rows import union_by_name
from patientflow.plans.renewals import get_plans_due_for_renewal, lapsed_plans
from patientflow.rules import DEFAULT_TODAY
from patientflow.sinks.tabs import Tab
from patientflow.sources.schemas import (
    CSR_TERMS,
    LEAD_RESPONSES,
    LEAD_SHEET,
    PLANS,
    REGISTRATIONS,
)
from patientflow.sources.tables import Source, read_table, require_columns
from patientflow.workspace import materialize, resolve_target_folder

# Call reasons, highest priority first.
REASONS = ("renewal", "callback", "win_back")


def call_list_screening(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY
) -> DataFrame:
    """Publish the Calls tab with one renewal, callback or win-back call per phone number, excluding opt-outs.

    Any number ever provided by an opted-out lead is suppressed for all records that share it. Returns every
    candidate record with its ``outcome``.
    """
    require_columns(
        spark, source, REGISTRATIONS, PLANS, CSR_TERMS, LEAD_SHEET, LEAD_RESPONSES
    )
    opted_out = materialize(_get_opted_out_leads(read_responses(spark, source)))
    records = flag_listed(
        _get_call_candidates(spark, source, today), opted_out, "phone_key", "is_barred"
    )
    records = flag_listed(records, opted_out, "record_id", "has_opted_out")
    phone = F.col("phone_key")
    skip_reason = F.when(phone.isNull(), "no_phone").when(
        F.col("is_barred") | F.col("has_opted_out"), "do_not_call"
    )
    priority = F.struct(
        F.array_position(F.lit(list(REASONS)), F.col("reason")).alias("urgency"),
        "record_id",
    )
    records = materialize(
        records.withColumns({"refusal": skip_reason, "claim": priority})
    )
    top_per_phone = (
        records.filter(F.col("refusal").isNull())
        .groupBy("phone_key")
        .agg(F.min("claim").alias("first"))
    )
    outcome = F.coalesce(
        "refusal",
        F.when(F.col("claim") == F.col("first"), "call").otherwise("same_phone"),
    )
    screened = lookup(records, top_per_phone, "phone_key").select(
        "reason", "record_id", phone, outcome.alias("outcome")
    )
    Tab(spark, resolve_target_folder(spark, target), "Calls").publish(
        screened.filter(F.col("outcome") == "call")
    )
    return screened


def _get_call_candidates(spark: SparkSession, source: Source, today: date) -> DataFrame:
    renewal, callback, win_back = (F.lit(reason).alias("reason") for reason in REASONS)
    patients = get_plans_due_for_renewal(spark, source, today).select(
        renewal, "patient_id", "mobile_number"
    )
    patients = patients.union(
        lapsed_plans(spark, source, today=today).select(
            win_back, "patient_id", "mobile_number"
        )
    )
    phones = read_table(spark, source, LEAD_SHEET).select("row_no", "lead_phone")
    leads = overdue_callbacks(spark, source, today=today).join(phones, "row_no")
    call_lists = [
        patients.select(
            "reason",
            F.concat(F.lit("P:"), F.col("patient_id").cast("string")),
            "mobile_number",
        ),
        leads.select(callback, F.concat(F.lit("L:"), "lead_id"), "lead_phone"),
    ]
    records = union_by_name(
        df.toDF("reason", "record_id", "phone") for df in call_lists
    )
    return records.select(
        "reason", "record_id", phone_key(F.col("phone")).alias("phone_key")
    )


def _get_opted_out_leads(responses: DataFrame) -> DataFrame:
    """Return the ``record_id`` and every ``phone_key`` of leads whose latest boolean ``do_not_call`` value is true."""
    preference = F.when(
        token_type(F.col("do_not_call")) == "boolean",
        F.struct(*OBSERVATION_ORDER, "do_not_call"),
    )
    phones = materialize(
        extract_observation_tokens(responses, "lead_phone", "do_not_call")
        .withColumns(
            {
                "record_id": F.concat(F.lit("L:"), "lead_id"),
                "phone_key": phone_key(token_text(F.col("lead_phone"))),
            }
        )
        .groupBy("record_id", "phone_key")
        .agg(F.max(preference).alias("said"))
    )
    leads = phones.groupBy("record_id").agg(
        F.max("said")["do_not_call"].alias("last_word")
    )
    return lookup(
        phones, leads.filter(F.col("last_word") == "true"), "record_id", "left_semi"
    ).drop("said")
