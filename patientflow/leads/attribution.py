"""Revenue attribution by lead source and campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.contacts import phone_key
from patientflow.functions.dates import day_of, parse_time
from patientflow.functions.json_tokens import is_string, token_fields, token_text
from patientflow.functions.numbers import finite, null_to_zero
from patientflow.leads.responses import (
    get_latest_observations,
    read_responses,
    extract_observation_tokens,
)
from patientflow.operators.joins import filter_not_null, lookup
from patientflow.operators.ordered import in_order, running_count, reverse_running_sum
from patientflow.operators.rows import union_by_name
from patientflow.sources.schemas import PLANS, REGISTRATIONS
from patientflow.sources.tables import Source, read_tables
from patientflow.workspace import materialize

ATTRIBUTION_COLUMNS = ("plans", "first_touch", "last_touch", "equal_share")


def campaign_revenue_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute plan revenue to prior enquiries from the same phone using first-touch, last-touch and linear models.

    To avoid joining plans to enquiries, both are unioned into one timeline per phone. Each plan is grouped with the
    latest preceding enquiry, and reverse running sums give each enquiry's totals over all subsequent plans.
    """
    plans, registrations = read_tables(spark, source, PLANS, REGISTRATIONS)
    phones = registrations.select(
        "patient_id", phone_key(F.col("mobile_number")).alias("phone")
    )
    priced_plans = filter_not_null(
        plans.withColumn("amount", finite(F.col("amount"))), "enrollment_date", "amount"
    )
    sales = (
        lookup(priced_plans, phones, "patient_id")
        .groupBy("phone", F.col("enrollment_date").alias("day"))
        .agg(F.count("*").alias("plans"), F.sum("amount").alias("amount"))
    )
    timeline = materialize(
        union_by_name([sales, _get_latest_enquiries(read_responses(spark, source))])
    )
    # Enquiries have a null plan count, so they sort before sales on the same day.
    sort_columns = ["day", "plans", "created_at", "lead_id"]
    touches = F.col("touches")
    sales_by_touch = (
        in_order(
            timeline,
            ["phone"],
            sort_columns,
            {"touches": running_count(F.col("channel").isNotNull())},
        )
        .groupBy("phone", "touches")
        .agg(
            F.max("channel").alias("channel"),
            *(null_to_zero(F.sum(name)).alias(name) for name in ("plans", "amount"))
        )
    )
    reverse_sums = {
        "touched": reverse_running_sum(F.col("plans")),
        "revenue": reverse_running_sum(F.col("amount")),
        "shares": reverse_running_sum(F.try_divide("amount", touches)),
    }
    attributed = (
        in_order(
            sales_by_touch.filter(touches > 0),
            ["phone"],
            ["touches"],
            reverse_sums,
            sized_by=timeline,
        )
        .filter(F.col("touched") > 0)
        .groupBy("phone", "channel")
        .agg(
            F.max("touched"),
            F.sum(F.when(touches == 1, F.col("revenue")).otherwise(0)),
            F.sum("amount"),
            F.sum("shares"),
        )
        .drop("phone")
    )
    unattributed = sales_by_touch.filter(touches == 0).select(
        "channel", "plans", "amount", "amount", "amount"
    )
    totals = (
        attributed.union(unattributed)
        .toDF("channel", *ATTRIBUTION_COLUMNS)
        .groupBy("channel")
    )
    totals = totals.agg(*(F.sum(name).alias(name) for name in ATTRIBUTION_COLUMNS))
    return totals.select(
        F.col("channel").isNotNull().alias("attributed"),
        "channel.*",
        *ATTRIBUTION_COLUMNS
    )


def _get_latest_enquiries(responses: DataFrame) -> DataFrame:
    """Return each lead's latest observation, if it has a phone and a creation time.

    ``channel`` is a struct of the lead source and campaign code.
    """
    campaign_code = token_fields(F.col("campaign"), ["code"])["code"]
    channel_fields = [
        token_text(F.col("lead_source")).alias("lead_source"),
        F.when(is_string(campaign_code), token_text(campaign_code)).alias(
            "campaign_code"
        ),
    ]
    observations = extract_observation_tokens(
        responses, "lead_phone", "lead_source", "lead_created_at", "campaign"
    )
    leads = get_latest_observations(observations).select(
        "lead_id",
        phone_key(token_text(F.col("lead_phone"))).alias("phone"),
        parse_time(token_text(F.col("lead_created_at"))).alias("created_at"),
        F.struct(*channel_fields).alias("channel"),
    )
    return filter_not_null(leads, "phone", "created_at").withColumn(
        "day", day_of("created_at")
    )
