"""Deletion detection: distinguish deleted leads from leads missed by an incomplete crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.leads.crawl import find_unfinished_crawls
from patientflow.leads.responses import read_responses, extract_observations
from patientflow.operators.components import find_component_roots
from patientflow.operators.joins import flag_listed, lookup, left_join_all
from patientflow.operators.ordered import (
    in_order,
    next_row,
    reverse_running_min,
    reverse_running_sum,
)
from patientflow.sources.schemas import LEAD_RESPONSES
from patientflow.sources.tables import Source, read_table
from patientflow.workspace import materialize

CRAWL_ORDER = ("started_at", "crawl_id")


def lead_deletion_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each lead as ``listed``, ``deleted`` (missing from a later complete crawl) or ``unknown``.

    Each crawl covers one batch of leads. Responses have no batch id, so batches are inferred as the connected
    components of crawls that share a lead.
    """
    starts = (
        read_table(spark, source, LEAD_RESPONSES)
        .groupBy("crawl_id")
        .agg(F.min("fetched_at").alias("started_at"))
    )
    lead_crawls = extract_observations(
        read_responses(spark, source), of_response=["crawl_id"]
    ).select("lead_id", "crawl_id")
    lead_crawls = materialize(lookup(lead_crawls.distinct(), starts, "crawl_id"))
    leads = materialize(
        lead_crawls.groupBy("lead_id").agg(
            F.max(F.struct(*CRAWL_ORDER))["crawl_id"].alias("last_crawl_id")
        )
    )
    batches = find_component_roots(
        lookup(lead_crawls, leads, "lead_id"), "crawl_id", "last_crawl_id"
    ).toDF("crawl_id", "batch_id")

    crawls = left_join_all(starts, batches, on="crawl_id").withColumn(
        "batch_id", F.coalesce("batch_id", "crawl_id")
    )
    crawls = materialize(
        flag_listed(
            crawls, find_unfinished_crawls(spark, source), "crawl_id", "has_gaps"
        )
    )
    reverse_aggregates = {
        "crawls": reverse_running_sum(F.lit(1)),
        "proof": reverse_running_min(
            F.when(~F.col("has_gaps"), F.struct(*CRAWL_ORDER))
        ),
    }
    crawls = in_order(
        crawls,
        ["batch_id"],
        CRAWL_ORDER,
        reverse_aggregates,
        {"later": next_row("proof")},
    ).select(
        "batch_id",
        F.col("crawl_id").alias("last_crawl_id"),
        (F.col("crawls") - 1).alias("later_crawls"),
        F.col("later.proof.crawl_id").alias("proof_crawl_id"),
    )
    verdict = F.when(F.col("later_crawls") == 0, "listed").when(
        F.col("proof_crawl_id").isNotNull(), "deleted"
    )
    lead_evidence = lookup(leads, crawls, "last_crawl_id")
    return lead_evidence.select(
        "lead_id", *crawls.columns, verdict.otherwise("unknown").alias("verdict")
    )
