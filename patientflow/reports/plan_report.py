"""The care-plan report, published as the RPP tab."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.cells import typed_cells
from patientflow.functions.numbers import parse_bigint, round_to_bigint
from patientflow.operators.dedup import first_per_key
from patientflow.operators.joins import anti_join, lookup, left_join_all
from patientflow.patients.care_team import get_care_teams_and_bookings
from patientflow.patients.diagnoses import get_display_diagnoses
from patientflow.patients.sponsorship import has_paid_plan, get_sponsored_plan_ids
from patientflow.plans.acquisition import acquisition_path
from patientflow.plans.lifecycle import (
    INACTIVE,
    NEW_PLAN,
    get_recent_plans,
    with_lifecycle,
)
from patientflow.plans.renewals import has_lapsed
from patientflow.reports.publishing import Report
from patientflow.rules import (
    DEFAULT_TODAY,
    is_enrolment_report_eligible,
    is_plan_report_eligible,
)
from patientflow.sources.schemas import (
    APPOINTMENTS,
    ASSIGNMENTS,
    CSR_TERMS,
    DIAGNOSES,
    PLANS,
    REGISTRATIONS,
)
from patientflow.sources.tables import Source, read_tables, require_columns
from patientflow.workspace import materialize, resolve_target_folder

# Output column order, followed by the columns that need type-specific formatting.
PLAN_HEADER = (
    "patient_id",
    "hosp_id",
    "assigned_to",
    "gender_name",
    "hosp_name",
    "mobile_number",
    "patient_name",
    "lead_source",
    "marketing_person_name",
    "psychologist_name",
    "psychiatrist_name",
    "counsellor_name",
    "counsellor_user_id",
    "enrollment_date",
    "due_date",
    "package_name",
    "plan_status",
    "direct_after_opd",
    "patient_ref_id",
    "months_with_us",
    "diagnosis_name",
    "assessment_name",
    "amount",
)
DATE_COLUMNS = ("enrollment_date", "due_date")
NUMERIC_COLUMNS = ("hosp_id", "assigned_to", "counsellor_user_id", "months_with_us")
NUMERIC_TEXT_COLUMNS = ("mobile_number", "patient_ref_id")

PLAN_DETAIL_COLUMNS = (
    "hosp_id",
    "hosp_name",
    "assigned_to",
    "counsellor_user_id",
    "package_name",
    "patient_ref_id",
    "amount",
)
# Fixed months_with_us for INACTIVE rows: one for the plan and one for the lapse, regardless of earlier history.
LAPSE_MONTHS_WITH_US = 2


def plan_report(
    registrations: DataFrame,
    plans: DataFrame,
    appointments: DataFrame,
    assignments: DataFrame,
    diagnoses: DataFrame,
    csr_terms: DataFrame,
    today: date,
) -> DataFrame:
    """Build the unformatted report rows: enrolments deduplicated by phone number and date, plus lapses.

    Sponsored plans are excluded from the output but still count as the predecessor of the next plan.
    """
    patients = left_join_all(
        registrations.filter(is_plan_report_eligible()).drop("amount"),
        get_care_teams_and_bookings(assignments, appointments),
        get_display_diagnoses(diagnoses),
        plans.groupBy("patient_id").agg(
            has_paid_plan(), F.max("enrollment_date").alias("last_enrolment")
        ),
        on="patient_id",
    )
    history = with_lifecycle(get_recent_plans(plans, today, *PLAN_DETAIL_COLUMNS))
    eligible_plans = lookup(
        anti_join(history, get_sponsored_plan_ids(csr_terms), "plan_id"),
        patients,
        "patient_id",
        "inner",
    )
    lines = _build_report_lines(eligible_plans, today).select(
        *PLAN_HEADER, "plan_id", "lapsed_patient"
    )
    # Lapses are also keyed by patient, so they aren't deduplicated against other rows with the same phone and date.
    deduplicated = first_per_key(
        lines,
        ["mobile_number", "enrollment_date", "lapsed_patient"],
        ["patient_id", "plan_id"],
    )
    return deduplicated.select(*PLAN_HEADER).withColumns(
        {
            "mobile_number": parse_bigint(F.col("mobile_number")),
            "amount": round_to_bigint(F.col("amount")),
        }
    )


def _build_report_lines(plans: DataFrame, today: date) -> DataFrame:
    """Expand each plan into an enrolment row, a lapse row, both or neither, in a single pass."""
    is_lapse = F.col("is_lapse")

    def override_if_lapse(value: Column, column_name: str) -> Column:
        return F.when(is_lapse, value).otherwise(F.col(column_name))

    lapsed = F.col("next").isNull() & has_lapsed(today)
    return (
        plans.withColumn("is_lapse", F.explode(F.lit([False, True])))
        .filter(
            F.when(is_lapse, lapsed).otherwise(
                is_enrolment_report_eligible(F.col("has_paid_plan"))
            )
        )
        .withColumns(
            {
                "enrollment_date": override_if_lapse(
                    F.col("due_date"), "enrollment_date"
                ),
                "due_date": override_if_lapse(F.lit(None), "due_date"),
                "plan_status": override_if_lapse(F.lit(INACTIVE), "plan_status"),
                "months_with_us": override_if_lapse(
                    F.lit(LAPSE_MONTHS_WITH_US), "months_with_us"
                ),
                "lapsed_patient": F.when(is_lapse, F.col("patient_id")),
            }
        )
        .withColumn(
            "direct_after_opd",
            F.when(F.col("plan_status") == NEW_PLAN, acquisition_path()),
        )
    )


def plan_cells(rows: DataFrame) -> DataFrame:
    """Apply the RPP tab's spreadsheet formatting to whichever report columns are present."""
    return typed_cells(
        rows,
        dates=DATE_COLUMNS,
        numbers=NUMERIC_COLUMNS,
        text_numbers=NUMERIC_TEXT_COLUMNS,
    )


PLAN_REPORT = Report(
    "RPP",
    "enrollment_date",
    (
        REGISTRATIONS.without("amount", "date_created"),
        PLANS.without("patient_rpp_id", "date_created"),
        APPOINTMENTS.only("patient_id", "patient_rpp_id", "appointment_time_slot"),
        ASSIGNMENTS,
        DIAGNOSES,
        CSR_TERMS.only("rppobjectid"),
    ),
    plan_report,
    plan_cells,
)


def plan_report_sync(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY
) -> DataFrame:
    """Publish 24 months of enrolments (with status, care team and diagnosis) and recent lapses to the RPP tab.

    Writes formatted cells to the tab and returns the same rows with their date and numeric types preserved.
    """
    require_columns(spark, source, *PLAN_REPORT.tables)
    rows = materialize(PLAN_REPORT.rows(spark, source, today))
    PLAN_REPORT.publish(plan_cells(rows), resolve_target_folder(spark, target))
    return rows


def plan_sheet_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return all plans, unfiltered, with RPP tab formatting for use in other exports."""
    plans, registrations = read_tables(spark, source, PLANS, REGISTRATIONS)
    enriched_plans = lookup(
        plans,
        registrations.select("patient_id", "patient_name", "mobile_number"),
        "patient_id",
    )
    return plan_cells(
        enriched_plans.select(
            F.col("_id").alias("plan_id"),
            "patient_name",
            "mobile_number",
            "patient_ref_id",
            "hosp_id",
            "assigned_to",
            "counsellor_user_id",
            "enrollment_date",
            "due_date",
            "package_name",
            round_to_bigint(F.col("amount")).alias("amount"),
        )
    )
