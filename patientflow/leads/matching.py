"""Lead-to-patient matching. The two systems share no id, so the normalized phone number is the join key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.contacts import normalize_name, phone_key
from patientflow.functions.text import null_to_blank
from patientflow.leads.sheet import get_current_leads
from patientflow.operators.joins import lookup, left_join_all
from patientflow.operators.rows import with_costly_column
from patientflow.rules import is_visit
from patientflow.sources.schemas import APPOINTMENTS, LEAD_SHEET, PLANS, REGISTRATIONS
from patientflow.sources.tables import Source, read_tables


def leads_with_phone_key(sheet: DataFrame, *columns: str) -> DataFrame:
    """Return each lead's current row with the given columns and its ``phone_key``."""
    return with_costly_column(
        get_current_leads(sheet, "lead_phone", *columns),
        "phone_key",
        phone_key(F.col("lead_phone")),
    )


def patients_with_phone_key(registrations: DataFrame) -> DataFrame:
    return with_costly_column(
        registrations, "phone_key", phone_key(F.col("mobile_number"))
    )


def lead_patient_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match each lead to a registered patient by phone, preferring a name match and then the lowest patient id.

    Patients are aggregated to one row per join key (phone, or phone and name), so shared phones cause no fan-out.
    """
    sheet, registrations = read_tables(spark, source, LEAD_SHEET, REGISTRATIONS)
    leads = leads_with_phone_key(sheet, "lead_name").withColumn(
        "name", normalize_name(F.col("lead_name"))
    )
    patients = patients_with_phone_key(registrations).withColumn(
        "name", normalize_name(F.col("patient_name"))
    )
    by_phone = patients.groupBy("phone_key").agg(
        F.count("*").alias("candidates"), F.min("patient_id").alias("earliest")
    )
    by_phone_and_name = patients.groupBy("phone_key", "name").agg(
        F.min("patient_id").alias("namesake")
    )
    match_type = (
        F.when(F.col("namesake").isNotNull(), "phone_and_name")
        .when(F.col("earliest").isNotNull(), "phone")
        .otherwise("none")
    )
    return lookup(
        lookup(leads, by_phone_and_name, ["phone_key", "name"]), by_phone, "phone_key"
    ).select(
        "lead_id",
        "phone_key",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.coalesce("namesake", "earliest").alias("patient_id"),
        match_type.alias("match_type"),
    )


def lead_source_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count leads per source at each funnel step (registered, visited, enrolled), matching patients by phone."""
    sheet, registrations, appointments, plans = read_tables(
        spark, source, LEAD_SHEET, REGISTRATIONS, APPOINTMENTS, PLANS
    )

    def flag_patients(df: DataFrame, flag_column: str) -> DataFrame:
        return df.select("patient_id").distinct().withColumn(flag_column, F.lit(True))

    patients = left_join_all(
        patients_with_phone_key(registrations),
        flag_patients(appointments.filter(is_visit()), "visited"),
        flag_patients(plans, "enrolled"),
        on="patient_id",
    )
    flags_by_phone = patients.groupBy("phone_key").agg(
        F.lit(True).alias("registered"),
        F.bool_or("visited").alias("visited"),
        F.bool_or("enrolled").alias("enrolled"),
    )
    lead_counts = (
        leads_with_phone_key(sheet, "lead_source")
        .groupBy("phone_key", null_to_blank(F.col("lead_source")).alias("lead_source"))
        .count()
    )

    def count_step(step: str) -> Column:
        return F.sum(F.when(F.col(step), F.col("count")).otherwise(0)).alias(step)

    return (
        lookup(lead_counts, flags_by_phone, "phone_key")
        .groupBy("lead_source")
        .agg(
            F.sum("count").alias("leads"),
            count_step("registered"),
            count_step("visited"),
            count_step("enrolled"),
        )
        .withColumn("enrolment_rate", F.col("enrolled") / F.col("leads"))
    )
