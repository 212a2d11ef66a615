"""Synchronize the Leads tab with the CRM."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.leads.crawl import find_unfinished_crawls
from patientflow.leads.responses import (
    get_latest_observations,
    read_responses,
    extract_observations,
)
from patientflow.leads.sheet import (
    LeadsTab,
    get_current_leads,
    build_row_index,
    trimmed_lead_id,
)
from patientflow.operators.compare import compare_rows
from patientflow.operators.joins import (
    anti_join,
    flag_listed,
    semi_join,
    filter_not_null,
    left_join_all,
)
from patientflow.operators.ordered import add_row_numbers
from patientflow.operators.rows import union_by_name
from patientflow.rules import DEFAULT_TODAY
from patientflow.sources.csv_files import HEADER_ROW
from patientflow.sources.schemas import (
    LEAD_DETAILS,
    LEAD_HEADER,
    LEAD_RESPONSES,
    LEAD_SHEET,
)
from patientflow.sources.tables import Source, read_table, require_columns
from patientflow.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


class UnfinishedCrawlError(RuntimeError):
    """Raised when a crawl is missing pages, so absent leads cannot safely be treated as deleted."""


def build_crm_rows(responses: DataFrame) -> DataFrame:
    """Build the expected sheet row for each lead from its latest observation."""
    return (
        get_latest_observations(extract_observations(responses, *LEAD_DETAILS))
        .select(*LEAD_HEADER)
        .fillna("", list(LEAD_DETAILS))
    )


def lead_sheet_upsert(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Upsert CRM leads into the Leads tab and return it.

    Each matched lead's valid row is overwritten, new leads are appended in id order, and all other rows are unchanged.
    ``action`` records the outcome for each row. Pass ``since`` to skip earlier days that a previous run has merged.
    """
    require_columns(spark, source, LEAD_RESPONSES)
    tab = LeadsTab(spark, source, target)
    sheet = tab.read()
    (last_row_no,) = sheet.agg(F.coalesce(F.max("row_no"), F.lit(HEADER_ROW))).first()
    crm_rows = materialize(
        left_join_all(
            build_crm_rows(read_responses(spark, source, since)),
            build_row_index(sheet),
            on="lead_id",
        )
    )
    updated = filter_not_null(crm_rows, "row_no")
    inserted = add_row_numbers(
        crm_rows.filter(F.col("row_no").isNull()).drop("row_no"), "row_no", ["lead_id"]
    )
    rows_by_action = {
        "kept": anti_join(sheet, updated, "row_no"),
        "updated": updated,
        "inserted": inserted.withColumn("row_no", F.col("row_no") + last_row_no),
    }
    return tab.write(
        union_by_name(
            rows.withColumn("action", F.lit(action))
            for action, rows in rows_by_action.items()
        )
    )


def removed_leads_delete(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
    since: date | None = None,
    only_if_finished: bool = False,
) -> DataFrame:
    """Delete leads not observed in the CRM this month, or from ``since`` onward, and renumber the remaining rows.

    An incomplete crawl misses leads that still exist, so with ``only_if_finished`` the job fails if any crawl in the
    period is missing pages. If no leads were observed, nothing is deleted. Rows without an id are retained. Returns
    a mapping from original to new row numbers.
    """
    require_columns(spark, source, LEAD_RESPONSES)
    tab = LeadsTab(spark, source, target)
    recent_responses = read_responses(spark, source, since or today.replace(day=1))
    if only_if_finished and (
        crawl := semi_join(
            find_unfinished_crawls(spark, source), recent_responses, "crawl_id"
        ).first()
    ):
        raise UnfinishedCrawlError(
            f"Crawl {crawl.crawl_id} still lacks pages; resume it before deleting leads."
        )
    current_ids, (observation_count,) = materialize_with_metrics(
        extract_observations(recent_responses).select(F.col("lead_id").alias("id")),
        F.count("*"),
    )
    is_removed = F.col("id").isNotNull() & ~F.col("is_current")
    if observation_count == 0:
        log.warning("The CRM has shown no lead lately; no row is deleted.")
        is_removed = F.lit(False)
    rows = flag_listed(
        tab.read().withColumn("id", trimmed_lead_id()), current_ids, "id", "is_current"
    )
    rows = add_row_numbers(
        rows.withColumn("removed", is_removed), "place", ["row_no"], within=["removed"]
    )
    rows = rows.withColumn(
        "new_row_no", F.when(~F.col("removed"), F.col("place") + HEADER_ROW)
    )
    tab.write(rows.filter(~F.col("removed")).withColumn("row_no", F.col("new_row_no")))
    return rows.select("row_no", F.col("id").alias("lead_id"), "removed", "new_row_no")


def lead_sheet_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the Leads tab with the CRM and report missing, unknown or stale leads without modifying either."""
    sheet = get_current_leads(
        read_table(spark, source, LEAD_SHEET), *LEAD_DETAILS
    ).fillna("", list(LEAD_DETAILS))
    state = (
        F.when(F.col("new").isNull(), "sheet_only")
        .when(F.col("old").isNull(), "crm_only")
        .when(F.size("differing") == 0, "same")
        .otherwise("different")
    )
    return compare_rows(
        sheet, build_crm_rows(read_responses(spark, source)), ["lead_id"], LEAD_DETAILS
    ).select(
        "lead_id",
        "old.row_no",
        state.alias("state"),
        F.concat_ws(",", "differing").alias("changed_fields"),
    )
