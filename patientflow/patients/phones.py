"""Phone numbers shared by multiple patients, which distort reports that deduplicate by phone and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.numbers import null_to_zero
from patientflow.operators.joins import filter_not_null, lookup
from patientflow.sources.schemas import APPOINTMENTS, REGISTRATIONS
from patientflow.sources.tables import Source, read_tables
from patientflow.visits.history import get_dated_visits
from patientflow.workspace import materialize


def shared_phone_groups(spark: SparkSession, source: Source) -> DataFrame:
    """List shared phone numbers, with the number of visit days that deduplicating by phone would drop.

    As in the reports, numbers are compared as raw strings and all nulls form one group.
    """
    registrations, appointments = read_tables(
        spark, source, REGISTRATIONS, APPOINTMENTS
    )
    phones = registrations.select("patient_id", "mobile_number")
    shared_phones = (
        phones.groupBy("mobile_number")
        .agg(
            F.count("*").alias("patients"),
            F.min("patient_id").alias("first_patient_id"),
        )
        .filter(F.col("patients") > 1)
    )
    day_counts = (
        lookup(
            get_dated_visits(appointments).select("patient_id", "opd_date").distinct(),
            phones,
            "patient_id",
            "inner",
        )
        .groupBy("mobile_number")
        .agg(
            F.count("*").alias("patient_days"),
            F.count_distinct("opd_date").alias("phone_days"),
        )
    )
    return (
        lookup(shared_phones, day_counts, "mobile_number", match_nulls=True)
        .fillna(0, ["patient_days", "phone_days"])
        .withColumn("hidden_days", F.col("patient_days") - F.col("phone_days"))
    )


def approx_heavy_phones(
    spark: SparkSession, source: Source, *, least_share: float = 0.0015
) -> DataFrame:
    """Find heavy hitters: placeholder and shared numbers that account for a large share of all appointments.

    The counts are exact. Appointments must be aggregated by patient to look up phone numbers anyway, and
    the result is too small to benefit from an approximate sketch.
    """
    appointments, registrations = read_tables(
        spark, source, APPOINTMENTS, REGISTRATIONS
    )
    counts_by_phone = materialize(
        appointments.groupBy("patient_id")
        .count()
        .join(filter_not_null(registrations, "mobile_number"), "patient_id")
        .groupBy("mobile_number")
        .agg(F.sum("count").alias("appointments"))
    )
    (total,) = counts_by_phone.agg(null_to_zero(F.sum("appointments"))).first()
    heavy_hitters = counts_by_phone.filter(F.col("appointments") >= total * least_share)
    return heavy_hitters.withColumn("total_appointments", F.lit(total).cast("bigint"))
