"""Session and feedback reports: rows in the report period, enriched with the patient's lead source and category.

Both reports repeat each row once per CSR entry for the patient. ``report_fanout_audit`` measures this fan-out,
and ``once_each`` disables it.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.cells import typed_cells
from patientflow.operators.rows import repeat_rows
from patientflow.patients.sponsorship import get_max_report_copies, with_category
from patientflow.reports.publishing import Report
from patientflow.rules import DEFAULT_TODAY, report_period
from patientflow.sources.schemas import CSR_TERMS, FEEDBACK, REGISTRATIONS, SESSIONS
from patientflow.sources.tables import Source

# Output column order for each tab.
SESSION_HEADER = (
    "created_by_user_id",
    "session_date",
    "lead_source",
    "is_absent",
    "category_type",
)
FEEDBACK_HEADER = (
    "patient_id",
    "hosp_name",
    "feedback_date",
    "lead_source",
    "is_absent",
    "updated_by_user_id",
    "category_type",
)
CATEGORY_TABLES = (
    REGISTRATIONS.only("patient_id", "lead_source", "is_nvf_facility"),
    CSR_TERMS.only("patientid"),
)


def session_report(
    sessions: DataFrame,
    registrations: DataFrame,
    csr_terms: DataFrame,
    today: date,
    *,
    once_each: bool = False
) -> DataFrame:
    """Build the unformatted rows for the Session tab."""
    period_sessions = sessions.filter(report_period(today).has_time("session_date"))
    return _categorize_rows(
        period_sessions, registrations, csr_terms, once_each
    ).select(*SESSION_HEADER)


def feedback_report(
    feedback: DataFrame,
    registrations: DataFrame,
    csr_terms: DataFrame,
    today: date,
    *,
    once_each: bool = False
) -> DataFrame:
    """Build the unformatted rows for the Feedback tab."""
    period_feedback = feedback.filter(report_period(today).has_time("feedback_date"))
    return _categorize_rows(
        period_feedback, registrations, csr_terms, once_each
    ).select(*FEEDBACK_HEADER)


def _categorize_rows(
    df: DataFrame, registrations: DataFrame, csr_terms: DataFrame, once_each: bool
) -> DataFrame:
    df = with_category(df, registrations, csr_terms, may_repeat=True)
    return (
        df
        if once_each
        else repeat_rows(df, F.col("report_copies"), get_max_report_copies(csr_terms))
    )


SESSION_REPORT = Report(
    "Session",
    "session_date",
    (SESSIONS.without("date_created"), *CATEGORY_TABLES),
    session_report,
    partial(typed_cells, dates=["session_date"], numbers=["created_by_user_id"]),
)
FEEDBACK_REPORT = Report(
    "Feedback",
    "feedback_date",
    (FEEDBACK.without("date_created"), *CATEGORY_TABLES),
    feedback_report,
    partial(typed_cells, dates=["feedback_date"], numbers=["updated_by_user_id"]),
)


def session_report_sync(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY
) -> DataFrame:
    """Publish the past year's therapy sessions, categorized as Regular or CSR, to the Session tab."""
    return SESSION_REPORT.sync(spark, source, target, today)


def feedback_report_sync(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY
) -> DataFrame:
    """Publish the past year's feedback calls, categorized as Regular or CSR, to the Feedback tab."""
    return FEEDBACK_REPORT.sync(spark, source, target, today)
