"""Provisional diagnoses and patient outcomes by diagnosis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.numbers import null_to_zero
from patientflow.functions.text import is_non_empty
from patientflow.operators.joins import filter_not_null, lookup
from patientflow.rules import is_missed
from patientflow.sources.schemas import DIAGNOSES, PLANS, SESSIONS
from patientflow.sources.tables import Source, read_table, read_tables


def get_display_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return one row per patient with the maximum diagnosis and assessment in byte order, chosen independently."""
    return (
        filter_not_null(diagnoses, "patient_id")
        .groupBy("patient_id")
        .agg(
            F.max("diagnosis_name").alias("diagnosis_name"),
            F.max("assessment_name").alias("assessment_name"),
            F.count_distinct("diagnosis_name").alias("distinct_diagnoses"),
        )
    )


def diagnosis_by_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's diagnosis and assessment as shown in the plan report, with a distinct diagnosis count."""
    return get_display_diagnoses(read_table(spark, source, DIAGNOSES))


def diagnosis_plan_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return, per diagnosis, how many patients bought a plan or bought again on another day, and the absence rate."""
    diagnoses, plans, sessions = read_tables(spark, source, DIAGNOSES, PLANS, SESSIONS)
    valid_diagnoses = filter_not_null(diagnoses, "patient_id").filter(
        is_non_empty(F.col("diagnosis_name"))
    )
    purchases = (
        filter_not_null(plans, "patient_id", "enrollment_date")
        .groupBy("patient_id")
        .agg(
            (F.min("enrollment_date") < F.max("enrollment_date")).alias("bought_again")
        )
    )
    attendance = (
        filter_not_null(sessions, "patient_id", "is_absent")
        .groupBy("patient_id")
        .agg(F.count("*").alias("marked"), F.count_if(is_missed()).alias("missed"))
    )
    outcomes = purchases.join(attendance, "patient_id", "full")
    return (
        lookup(
            valid_diagnoses.select("patient_id", "diagnosis_name").distinct(),
            outcomes,
            "patient_id",
        )
        .groupBy("diagnosis_name")
        .agg(
            F.count("*").alias("patients"),
            F.count("bought_again").alias("with_plan"),
            F.count_if("bought_again").alias("with_repeat_plan"),
            null_to_zero(F.sum("marked")).alias("sessions_marked"),
            F.try_divide(F.sum("missed"), F.sum("marked")).alias("absence_rate"),
        )
    )
