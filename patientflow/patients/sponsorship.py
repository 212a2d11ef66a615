"""Sponsorship of patients, plans and appointments, and its effect on report eligibility."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow import rules
from patientflow.operators.hot_keys import salted_lookup
from patientflow.operators.joins import filter_not_null, lookup, left_join_all
from patientflow.sources.schemas import CSR_TERMS, PLANS, REGISTRATIONS
from patientflow.sources.tables import Source, read_tables

REGULAR, SPONSORED = "Regular", "CSR"


def get_sponsored_plan_ids(csr_terms: DataFrame) -> DataFrame:
    """Return the ``plan_id`` of each CSR entry, including nulls and duplicates."""
    return csr_terms.select(F.col("rppobjectid").alias("plan_id"))


def get_sponsored_appointment_ids(csr_terms: DataFrame) -> DataFrame:
    """Return the ``appointment_id`` of each CSR entry, including nulls and duplicates."""
    return csr_terms.select(F.col("appointmentobjectid").alias("appointment_id"))


def with_category(
    df: DataFrame,
    registrations: DataFrame,
    csr_terms: DataFrame,
    *,
    may_repeat: bool = False
) -> DataFrame:
    """Add the patient's ``lead_source``, ``category_type`` and ``report_copies``, without join fan-out.

    Only a registered patient who is outside NVF and not on the CSR list is 'Regular'. ``report_copies`` is the number
    of times a row appears in the session and feedback reports: once per CSR entry of its patient, and at least once.
    Set ``may_repeat`` if ``df`` can contain duplicate rows.
    """
    patients = registrations.select("patient_id", "lead_source", "is_nvf_facility")
    lookup_fn = salted_lookup if may_repeat else lookup
    return (
        lookup_fn(
            df,
            patients.join(_count_csr_entries(csr_terms), "patient_id", "full"),
            "patient_id",
        )
        .transform(_with_category_type)
        .withColumn("report_copies", F.coalesce("csr_entries", F.lit(1)))
        .drop("is_nvf_facility", "csr_entries")
    )


def get_max_report_copies(csr_terms: DataFrame) -> int:
    """Return the maximum possible ``report_copies`` for any row."""
    max_row = _count_csr_entries(csr_terms).orderBy(F.desc("csr_entries")).first()
    return max_row.csr_entries if max_row else 1


def has_paid_plan() -> Column:
    """Return an aggregate expression that is true if any of a patient's plans is not marked NVF."""
    return F.bool_or(~rules.is_nvf_plan()).alias("has_paid_plan")


def patient_report_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each patient's eligibility per report, since reports apply different name and sponsorship filters."""
    registrations, plans, csr_terms = read_tables(
        spark, source, REGISTRATIONS, PLANS, CSR_TERMS
    )
    paid_plan_flags = plans.groupBy("patient_id").agg(has_paid_plan())
    patients = left_join_all(
        registrations, paid_plan_flags, _count_csr_entries(csr_terms), on="patient_id"
    )
    return _with_category_type(patients).select(
        "patient_id",
        rules.has_real_name().alias("name_ok"),
        rules.is_visit_report_eligible().alias("visits_ok"),
        rules.is_plan_report_eligible().alias("lapses_ok"),
        rules.is_enrolment_report_eligible(F.col("has_paid_plan")).alias(
            "enrolments_ok"
        ),
        "category_type",
    )


def _count_csr_entries(csr_terms: DataFrame) -> DataFrame:
    patient_entries = filter_not_null(csr_terms, "patientid")
    return patient_entries.groupBy(F.col("patientid").alias("patient_id")).agg(
        F.count("*").alias("csr_entries")
    )


def _with_category_type(patients: DataFrame) -> DataFrame:
    is_regular = rules.is_outside_nvf() & F.col("csr_entries").isNull()
    return patients.withColumn(
        "category_type", F.when(is_regular, REGULAR).otherwise(SPONSORED)
    )
