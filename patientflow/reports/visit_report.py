"""The outpatient visit report, published as the OPD tab."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.cells import text_cells
from patientflow.functions.dates import descending_time_key
from patientflow.functions.numbers import parse_bigint, round_to_bigint
from patientflow.functions.text import format_yes_no
from patientflow.operators.dedup import Order, first_per_key
from patientflow.operators.joins import anti_join, lookup, left_join_all
from patientflow.patients.sponsorship import get_sponsored_appointment_ids
from patientflow.reports.publishing import Report
from patientflow.rules import DEFAULT_TODAY, report_period, is_visit_report_eligible
from patientflow.sources.schemas import (
    APPOINTMENTS,
    CSR_TERMS,
    PRESCRIPTIONS,
    REGISTRATIONS,
)
from patientflow.sources.tables import Source
from patientflow.visits.history import (
    get_dated_visits,
    get_first_bookings,
    is_repeat_visit,
    visit_status,
)

DEDUP_KEYS = ("mobile_number", "opd_date")


def get_recent_visits(appointments: DataFrame, today: date) -> DataFrame:
    """Return the visits in the report period."""
    return get_dated_visits(appointments).filter(
        report_period(today).has_time("appointment_date")
    )


def filter_reportable_visits(
    visits: DataFrame, patients: DataFrame, csr_terms: DataFrame
) -> DataFrame:
    """Inner join unsponsored visits to eligible patients. ``patients`` must have one row per registration."""
    unsponsored = anti_join(
        visits, get_sponsored_appointment_ids(csr_terms), "appointment_id"
    )
    return lookup(
        unsponsored,
        patients.filter(is_visit_report_eligible()).drop("date_created"),
        "patient_id",
        "inner",
    )


def deduplicate_by_phone_and_day(
    visits: DataFrame, **aggregations: Column
) -> DataFrame:
    """Keep the latest visit per phone number and day.

    Relatives who share a number are deduplicated together, as are all patients without one.
    """
    return first_per_key(visits, DEDUP_KEYS, dedup_order(), **aggregations)


def dedup_order() -> Order:
    """Return the sort order that determines which visit is kept for each phone number and day."""
    return [descending_time_key("appointment_date"), "patient_id", "appointment_id"]


def visit_report(
    registrations: DataFrame,
    appointments: DataFrame,
    csr_terms: DataFrame,
    prescriptions: DataFrame,
    today: date,
) -> DataFrame:
    """Build the unformatted rows for the OPD tab.

    Patient attributes are joined into one row per patient first, so visits are shuffled by patient only once.
    """
    plan_suggestions = prescriptions.groupBy("patient_id").agg(
        F.min_by("suggest_rpp", "prescription_id").alias("suggest_rpp")
    )
    patients = left_join_all(
        registrations,
        get_first_bookings(appointments),
        plan_suggestions,
        on="patient_id",
    )
    output_columns = [
        "patient_id",
        "gender_name",
        "hosp_name",
        "mobile_number",
        "patient_name",
        "lead_source",
        "marketing_person_name",
        parse_bigint(F.col("assigned_to")).alias("assigned_to"),
        "assigned_to_role_name",
        "opd_date",
        "appointment_time_slot",
        visit_status(is_repeat_visit()).alias("opd_status"),
        round_to_bigint(F.col("amount")).alias("amount"),
        format_yes_no(F.col("suggest_rpp")).alias("is_suggest_rpp"),
    ]
    tiebreakers = ["appointment_date", "appointment_id"]
    visits = filter_reportable_visits(
        get_recent_visits(appointments, today), patients, csr_terms
    ).select(*output_columns, *tiebreakers)
    return (
        deduplicate_by_phone_and_day(visits).select(*visits.columns).drop(*tiebreakers)
    )


VISIT_REPORT = Report(
    "OPD",
    "opd_date",
    (
        REGISTRATIONS.without("is_nvf_support_revoked", "date_created"),
        APPOINTMENTS.without("patient_rpp_id", "date_created"),
        CSR_TERMS.only("appointmentobjectid"),
        PRESCRIPTIONS.without("date_created"),
    ),
    visit_report,
    text_cells,
    keep_if_empty=True,
)


def visit_report_sync(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY
) -> DataFrame:
    """Publish the past year's visits to the OPD tab, deduplicated by phone number and day and marked new or old.

    All cells are formatted as text. If no visits qualify, the previous snapshot is retained.
    """
    return VISIT_REPORT.sync(spark, source, target, today)
