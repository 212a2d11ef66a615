"""Detect clinician scheduling conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.numbers import parse_bigint
from patientflow.operators.rows import with_costly_column
from patientflow.sources.schemas import APPOINTMENTS
from patientflow.sources.tables import Source, read_table
from patientflow.visits.history import get_dated_visits


def double_booked_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Find time slots in which a clinician had visits with more than one patient.

    Staff IDs are compared as numbers, so ' 12 ' and '0012' are the same person.
    """
    visits = get_dated_visits(read_table(spark, source, APPOINTMENTS))
    return (
        with_costly_column(visits, "clinician", parse_bigint(F.col("assigned_to")))
        .filter(F.col("clinician").isNotNull())
        .groupBy(
            F.col("clinician").alias("assigned_to"), "opd_date", "appointment_time_slot"
        )
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("patient_id").alias("patients"),
            F.min("appointment_id").alias("first_appointment_id"),
            F.max("appointment_id").alias("last_appointment_id"),
        )
        .filter(F.col("patients") > 1)
    )
