"""Scheduled job that refreshes all four report tabs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patientflow.operators.rows import create_local_df
from patientflow.reports.activity_reports import FEEDBACK_REPORT, SESSION_REPORT
from patientflow.reports.plan_report import PLAN_REPORT
from patientflow.reports.publishing import Report
from patientflow.reports.visit_report import VISIT_REPORT
from patientflow.rules import DEFAULT_TODAY
from patientflow.sinks.run_log import RunLog
from patientflow.sources.tables import Source, require_columns
from patientflow.workspace import run_concurrently, resolve_target_folder

REPORTS = (VISIT_REPORT, PLAN_REPORT, FEEDBACK_REPORT, SESSION_REPORT)


def report_refresh_run(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh the four report tabs as of ``today`` and return a summary for each tab.

    All required source columns are validated before any write. Rerunning with the same ``run_id``
    (the date by default) retries only unfinished tabs; pass a new ID to refresh again on the same day.
    """
    require_columns(
        spark,
        source,
        *dict.fromkeys(table for report in REPORTS for table in report.tables),
    )
    workbook = resolve_target_folder(spark, target)
    run_log = RunLog(spark, workbook, run_id or today.isoformat())

    def publish(report: Report) -> dict[str, int]:
        cells = report.format(report.rows(spark, source, today))
        return {"rows": report.publish(cells, workbook), "columns": len(cells.columns)}

    def refresh(report: Report) -> tuple:
        stats = run_log.once(report.tab, lambda: publish(report))
        return (
            report.tab,
            today,
            stats["rows"],
            stats["columns"],
            stats["rows"] > 0 or not report.keep_if_empty,
        )

    results = run_concurrently(spark, refresh, REPORTS)
    return create_local_df(
        spark,
        results,
        "tab string, as_of date, row_count bigint, column_count int, published boolean",
    )
