"""Reconciliation audits that explain differences between the reports and the source tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow import rules
from patientflow.functions.dates import day_of, start_of_next_day, month_of
from patientflow.operators.compare import find_changed_rows
from patientflow.operators.joins import flag_listed, semi_join, lookup
from patientflow.operators.rows import union_by_name
from patientflow.patients.care_team import ROLE, TEAM_COLUMNS, get_care_teams
from patientflow.patients.sponsorship import (
    get_sponsored_appointment_ids,
    with_category,
)
from patientflow.reports.visit_report import DEDUP_KEYS, dedup_order, visit_report
from patientflow.sources.schemas import (
    APPOINTMENTS,
    ASSIGNMENTS,
    CSR_TERMS,
    FEEDBACK,
    PLANS,
    PRESCRIPTIONS,
    REGISTRATIONS,
    SESSIONS,
)
from patientflow.sources.tables import Source, read_tables
from patientflow.workspace import materialize


def visit_exclusion_funnel(
    spark: SparkSession, source: Source, *, today: date = rules.DEFAULT_TODAY
) -> DataFrame:
    """Count the appointments included in the visit report and those excluded by each rule, per hospital.

    Reuses the report's own rules so that the audit and the report stay consistent.
    """
    appointments, registrations, csr_terms = read_tables(
        spark, source, APPOINTMENTS, REGISTRATIONS, CSR_TERMS
    )
    appointment_exclusion = (
        F.when(
            ~rules.report_period(today).has_time("appointment_date").eqNullSafe(True),
            "out_of_period",
        )
        .when(~rules.is_booked(), "not_booked")
        .when(~rules.has_visit_status(), "status")
    )
    classified = appointments.withColumns(
        {"outcome": appointment_exclusion, "opd_date": day_of("appointment_date")}
    )
    classified = classified.withColumnRenamed("_id", "appointment_id")
    patient_exclusion = F.when(~rules.is_outside_nvf(), "nvf").when(
        ~rules.has_real_name(), "test_name"
    )
    patients = registrations.select(
        "patient_id",
        "mobile_number",
        F.struct(patient_exclusion.alias("fault")).alias("patient"),
    )
    lookup_exclusion = F.when(F.col("patient").isNull(), "unregistered").when(
        F.col("sponsored"), "csr_listed"
    )
    row_num = F.row_number().over(
        Window.partitionBy(*DEDUP_KEYS, "outcome").orderBy(*dedup_order())
    )

    # Most appointments are excluded by their own columns, so filter them out before the joins.
    visits = (
        lookup(classified.filter(F.col("outcome").isNull()), patients, "patient_id")
        .transform(
            flag_listed,
            get_sponsored_appointment_ids(csr_terms),
            "appointment_id",
            "sponsored",
        )
        .withColumn("outcome", F.coalesce(lookup_exclusion, "patient.fault"))
        .withColumn(
            "outcome",
            F.coalesce(
                "outcome", F.when(row_num == 1, "reported").otherwise("same_phone_day")
            ),
        )
    )
    return (
        union_by_name([classified.filter(F.col("outcome").isNotNull()), visits])
        .groupBy("hosp_name", "outcome")
        .agg(
            F.count("*").alias("appointments"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def report_fanout_audit(
    spark: SparkSession, source: Source, *, today: date = rules.DEFAULT_TODAY
) -> DataFrame:
    """Measure monthly fan-out in the session and feedback reports from duplicate rows and multiple CSR entries."""
    sessions, feedback, registrations, csr_terms = read_tables(
        spark, source, SESSIONS, FEEDBACK, REGISTRATIONS, CSR_TERMS
    )

    def count_copies(report_name: str, df: DataFrame, time_col: str) -> DataFrame:
        counts = (
            df.filter(rules.report_period(today).has_time(time_col))
            .groupBy(*df.columns)
            .count()
        )
        return counts.select(
            F.lit(report_name).alias("report"),
            month_of(time_col).alias("month"),
            "patient_id",
            "count",
        )

    reports = [
        count_copies("Session", sessions, "session_date"),
        count_copies("Feedback", feedback, "feedback_date"),
    ]
    return (
        with_category(union_by_name(reports), registrations, csr_terms)
        .groupBy("report", "month", "category_type")
        .agg(
            F.sum("count").alias("source_rows"),
            F.count("*").alias("distinct_rows"),
            F.sum(F.col("count") * F.col("report_copies")).alias("report_rows"),
        )
        .withColumn("inflation", F.col("report_rows") / F.col("distinct_rows"))
    )


def visit_report_restatement(
    spark: SparkSession,
    source: Source,
    *,
    today: date = rules.DEFAULT_TODAY,
    published_on: date | None = None
) -> DataFrame:
    """Show how late-arriving appointments change the visit report as of ``published_on`` (default: last month end).

    A late visit can add a row, replace a relative's row, or change a patient's later visit from new to old.
    """
    published_on = published_on or today.replace(day=1) - timedelta(days=1)
    registrations, appointments, csr_terms, prescriptions = read_tables(
        spark, source, REGISTRATIONS, APPOINTMENTS, CSR_TERMS, PRESCRIPTIONS
    )
    # A late booking can only affect patients who have the same phone number as the booked patient.
    appointments = appointments.filter(
        rules.is_booked()
        & (F.col("appointment_date") < start_of_next_day(published_on))
    )
    late_appointments = appointments.filter(
        rules.is_entered_by(today) != rules.is_entered_by(published_on)
    )
    late_entry_patients = semi_join(registrations, late_appointments, "patient_id")
    registrations = materialize(
        semi_join(registrations, late_entry_patients, "mobile_number", match_nulls=True)
    )
    appointments = materialize(semi_join(appointments, registrations, "patient_id"))

    def build_report(as_of: date) -> DataFrame:
        entered_appointments = appointments.filter(rules.is_entered_by(as_of))
        return visit_report(
            registrations, entered_appointments, csr_terms, prescriptions, published_on
        )

    return find_changed_rows(
        build_report(published_on), build_report(today), ["patient_id", "opd_date"]
    ).select(
        "patient_id",
        "opd_date",
        "change",
        F.col("old.opd_status").alias("old_status"),
        F.col("new.opd_status").alias("new_status"),
        F.concat_ws(",", "differing").alias("changed_columns"),
    )


def care_team_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """List the patients and roles whose assignee differs between the plan report and the patient's own plans.

    The report looks up care teams by the plan numbers on appointments. It therefore misses plans
    without appointments, and a mistyped number can match another patient's team.
    """
    assignments, appointments, plans = read_tables(
        spark, source, ASSIGNMENTS, APPOINTMENTS, PLANS
    )
    role_structs = (
        F.struct(
            F.lit(role).alias(ROLE),
            F.col("old")[name].alias("shown_name"),
            F.col("new")[name].alias("plan_name"),
        )
        for role, name in TEAM_COLUMNS.items()
    )
    return (
        find_changed_rows(
            get_care_teams(assignments, appointments),
            get_care_teams(assignments, plans),
            ["patient_id"],
        )
        .select("patient_id", F.inline(F.array(*role_structs)))
        .filter(~F.col("shown_name").eqNullSafe(F.col("plan_name")))
    )
