"""Readers for the Leads tab. The tab is edited manually, so ids may be whitespace-padded, blank or duplicated."""

import logging
import uuid
from datetime import date
from os import PathLike, fspath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import day_of, parse_typed_time, start_of_day
from patientflow.functions.text import (
    blank_to_null,
    is_non_empty,
    null_to_blank,
    strip_white_space,
)
from patientflow.operators.dedup import last_per_key
from patientflow.operators.joins import filter_not_null, lookup
from patientflow.operators.ordered import add_row_numbers
from patientflow.rules import DEFAULT_TODAY
from patientflow.sinks.tabs import NumberedTab
from patientflow.sources.csv_files import read_csv_by_header, write_csv
from patientflow.sources.schemas import LEAD_HEADER, LEAD_SHEET, LEAD_TIMES, LEADS_TAB
from patientflow.sources.tables import Source, open_source, read_table, require_columns
from patientflow.workspace import resolve_target_folder

log = logging.getLogger(__name__)

FINAL_STAGES = ("Won", "Lost")


class LeadsTab:
    """The Leads tab. Reads use the copy in the target if one exists, and otherwise fall back to the source sheet."""

    def __init__(self, spark: SparkSession, source: Source, target: str | None):
        self._source = open_source(source)
        self._copy = NumberedTab(spark, resolve_target_folder(spark, target), LEADS_TAB)

    def read(self) -> DataFrame:
        """Return the tab's rows, creating a header-only tab if neither the source nor the target has one."""
        spark = self._copy.spark
        if not self._copy.exists() and self._source.has(spark, LEAD_SHEET):
            require_columns(spark, self._source, LEAD_SHEET)
            return self._source.read(spark, LEAD_SHEET)
        self._copy.create_if_absent(LEAD_SHEET.schema)
        return self._copy.read()

    def write(self, df: DataFrame) -> DataFrame:
        """Publish the ``LEAD_HEADER`` columns with rows ordered by ``row_no``, and return a materialized copy."""
        return self._copy.rewrite(df, LEAD_HEADER)


def trimmed_lead_id() -> Column:
    """Return the lead id without leading or trailing whitespace, or null if it is blank."""
    return blank_to_null(strip_white_space(F.col("lead_id")))


def build_row_index(sheet: DataFrame) -> DataFrame:
    """Map each ``lead_id`` to the ``row_no`` of its current row, which is the last row with that id."""
    rows_with_id = filter_not_null(
        sheet.withColumn("lead_id", trimmed_lead_id()), "lead_id"
    )
    return rows_with_id.groupBy("lead_id").agg(F.max("row_no").alias("row_no"))


def get_current_leads(sheet: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the sheet by ``lead_id``, keeping ``row_no`` and the given columns from each lead's last row."""
    rows_with_id = filter_not_null(
        sheet.select(trimmed_lead_id().alias("lead_id"), "row_no", *columns), "lead_id"
    )
    return last_per_key(rows_with_id, ["lead_id"], ["row_no"])


def lead_sheet_index(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Read the Leads tab, creating it if needed, and map each lead id to its current row number."""
    sheet = LeadsTab(spark, source, target).read()
    record_count = sheet.count()
    log.info("The Leads tab has %d records.", record_count)
    return build_row_index(sheet).withColumn(
        "total_records", F.lit(record_count).cast("bigint")
    )


def import_leads_tab(
    spark: SparkSession, export: str | PathLike, *, target: str | None = None
) -> DataFrame:
    """Publish a spreadsheet's CSV export (a single file, or a folder read in filename order) as the Leads tab.

    Columns are matched by header name and values are left unchanged. Each record is returned with ``sheet_row``, its
    row number starting at 2, and ``valid_row``, the number of the last row with the same lead id.
    """
    raw_df = read_csv_by_header(
        spark,
        fspath(export),
        LEAD_SHEET.only(*LEAD_HEADER).schema,
        numbered_as="row_no",
    )
    sheet = NumberedTab(spark, resolve_target_folder(spark, target), LEADS_TAB).rewrite(
        raw_df.fillna(""), LEAD_HEADER
    )
    indexed = lookup(
        sheet.withColumn("id", trimmed_lead_id()),
        build_row_index(sheet).toDF("id", "valid_row"),
        "id",
    )
    return indexed.select(F.col("row_no").alias("sheet_row"), *LEAD_HEADER, "valid_row")


def load_sheet_export(
    spark: SparkSession, folder: str, *, has_row_no: bool = False
) -> DataFrame:
    """Load CSV exports of the tab by header name, trimming ids and parsing timestamps.

    Rows are numbered by position unless ``has_row_no`` is set. ``bad_times`` counts the non-empty timestamp values
    in each row that fail to parse.
    """
    table = LEAD_SHEET if has_row_no else LEAD_SHEET.only(*LEAD_HEADER)
    raw_df = read_csv_by_header(
        spark, folder, table.schema, numbered_as=None if has_row_no else "row_no"
    ).fillna("")
    timestamps = {name: parse_typed_time(F.col(name)) for name in LEAD_TIMES}
    bad_times = sum(
        (is_non_empty(F.col(name)) & parsed.isNull()).cast("int")
        for name, parsed in timestamps.items()
    )
    return raw_df.withColumns(
        {
            "lead_id": strip_white_space(F.col("lead_id")),
            **timestamps,
            "bad_times": bad_times,
        }
    )


def lead_sheet_csv_load(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Export the Leads tab as CSV files to a new folder in the target, and load them with validation."""
    folder = f"{resolve_target_folder(spark, target)}/lead_exports/{uuid.uuid4().hex}"
    write_csv(read_table(spark, source, LEAD_SHEET), folder)
    log.info("Exported the Leads tab to %s", folder)
    return load_sheet_export(spark, folder, has_row_no=True)


def overdue_callbacks(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Rank open leads with an overdue callback and no update since it was due, oldest first within each stage."""
    leads = get_current_leads(
        read_table(spark, source, LEAD_SHEET),
        "lead_stage",
        "nextcallback_at",
        "last_updated",
    )
    callback_at = F.col("nextcallback_at")
    updated_at = F.col("last_updated")
    overdue = (
        leads.withColumns(
            {
                name: parse_typed_time(F.col(name))
                for name in ("nextcallback_at", "last_updated")
            }
        )
        .withColumn("lead_stage", null_to_blank(F.col("lead_stage")))
        .filter(
            (callback_at < start_of_day(today))
            & (updated_at.isNull() | (updated_at < callback_at))
        )
        .filter(~F.col("lead_stage").isin(*FINAL_STAGES))
        .withColumn("days_overdue", F.datediff(F.lit(today), day_of("nextcallback_at")))
        .drop("last_updated")
    )
    return add_row_numbers(
        overdue, "queue_no", ["nextcallback_at", "row_no"], within=["lead_stage"]
    )
