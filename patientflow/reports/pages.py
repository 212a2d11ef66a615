"""Pagination for reports too large for a single spreadsheet tab."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import day_of
from patientflow.operators.ordered import add_row_numbers
from patientflow.operators.rows import union_by_name
from patientflow.reports.publishing import Report
from patientflow.reports.refresh import REPORTS
from patientflow.rules import DEFAULT_TODAY
from patientflow.sinks.tabs import PagedTab
from patientflow.sources.tables import Source, require_columns
from patientflow.workspace import materialize, run_concurrently, resolve_target_folder


def report_pages_publish(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
    page_cells: int = 20_000,
) -> DataFrame:
    """Publish the four reports as numbered pages sorted by date, and return the page index.

    Each page holds up to ``page_cells`` cells, including the header. Tab ``X`` is stored as ``X_pages``.
    """
    require_columns(
        spark, source, *(table for report in REPORTS for table in report.tables)
    )
    workbook = resolve_target_folder(spark, target)

    def publish_pages(report: Report) -> DataFrame:
        paginated = _paginate(report.rows(spark, source, today), report.day, page_cells)
        # Formatting may cast every column to string, but these two sort keys must stay numeric.
        sort_columns = {
            name: F.col(name).cast("bigint") for name in ("page_no", "row_no")
        }
        cells = report.format(paginated.drop("day")).withColumns(sort_columns)
        PagedTab(spark, workbook, f"{report.tab}_pages").publish(
            cells, keep_if_empty=report.keep_if_empty
        )
        return paginated.groupBy(F.lit(report.tab).alias("tab"), "page_no").agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )

    return union_by_name(run_concurrently(spark, publish_pages, REPORTS))


def _paginate(df: DataFrame, date_column: str, page_cells: int) -> DataFrame:
    """Add the ``day``, ``row_no`` and ``page_no`` columns."""
    rows_per_page = page_cells // len(df.columns) - 1
    if rows_per_page < 1:
        raise ValueError(
            f"A page of {page_cells} cells cannot hold a header and a row of {len(df.columns)}."
        )
    # Order within a day doesn't matter, so salt the sort key with a hash to spread skewed dates across tasks.
    df = materialize(
        df.withColumns({"day": day_of(date_column), "spread": F.xxhash64(*df.columns)})
    )
    numbered = add_row_numbers(df, "row_no", ["day", "spread"]).drop("spread")
    return numbered.withColumn("page_no", F.ceil(F.col("row_no") / rows_per_page))
