"""Best-effort report publishing for sources with missing tables or columns."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patientflow.operators.rows import create_local_df
from patientflow.reports.publishing import Report
from patientflow.reports.refresh import REPORTS
from patientflow.rules import DEFAULT_TODAY
from patientflow.sources.schemas import Table
from patientflow.sources.tables import Source, missing_columns, open_source
from patientflow.workspace import run_concurrently, resolve_target_folder

log = logging.getLogger(__name__)


def publish_servable_reports(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Publish each report whose required columns exist, and list the missing or incomplete tables for the rest.

    A skipped report keeps its previous snapshot and does not block the others. Each missing column is logged.
    """
    workbook = resolve_target_folder(spark, target)

    def find_missing_inputs(table: Table) -> list[str]:
        return (
            missing_columns(spark, source, table)
            if open_source(source).has(spark, table)
            else [table.name]
        )

    def publish_if_servable(report: Report) -> tuple:
        missing = {
            table.name: names
            for table in report.tables
            if (names := find_missing_inputs(table))
        }
        if missing:
            log.warning(
                "Tab %s stays as it is; the source lacks %s",
                report.tab,
                ", ".join(sum(missing.values(), [])),
            )
            return report.tab, False, ",".join(sorted(missing)), None
        return (
            report.tab,
            True,
            "",
            report.publish(report.format(report.rows(spark, source, today)), workbook),
        )

    results = run_concurrently(spark, publish_if_servable, REPORTS)
    return create_local_df(
        spark,
        results,
        "tab string, servable boolean, lacking_tables string, row_count bigint",
    )
