"""Approximate distinct patient counts over any range of months, using stored HyperLogLog sketches instead of raw visits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import Period, month_of, shift_months
from patientflow.operators.intervals import month_sequence
from patientflow.rules import DEFAULT_TODAY, report_period
from patientflow.sinks.tables import StoredTable
from patientflow.sources.schemas import APPOINTMENTS
from patientflow.sources.tables import Source, read_table, require_columns
from patientflow.visits.history import get_dated_visits
from patientflow.workspace import resolve_target_folder

TRAILING_MONTHS = 12
# HyperLogLog with 2^15 registers: at most 32 KB per sketch, and a standard error of about 0.6%.
SKETCH_BITS = 15


def approx_patient_reach(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Estimate each hospital's distinct patients per month and over the trailing twelve months.

    One sketch is stored per hospital and month because, unlike distinct counts, sketches can be merged.
    """
    require_columns(spark, source, APPOINTMENTS)
    output_period = report_period(today)
    input_period = Period(shift_months(output_period.first, 1 - TRAILING_MONTHS), today)
    sketches = StoredTable(
        spark, f"{resolve_target_folder(spark, target)}/patient_sketches"
    )
    sketches.replace(
        get_dated_visits(read_table(spark, source, APPOINTMENTS))
        .filter(input_period.has_time("appointment_date"))
        .groupBy("hosp_name", month_of("opd_date").alias("visit_month"))
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
        )
    )
    window_end_months = month_sequence(
        F.col("visit_month"), F.add_months("visit_month", TRAILING_MONTHS - 1)
    )
    is_visit_month = F.col("visit_month") == F.col("month")
    return (
        sketches.read()
        .withColumn("month", F.explode(window_end_months))
        .filter(output_period.has_day("month"))
        .groupBy("hosp_name", "month")
        .agg(
            F.max(F.when(is_visit_month, F.col("visits"))).alias("visits"),
            F.max(F.when(is_visit_month, F.hll_sketch_estimate("patients"))).alias(
                "patients_month"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients_12m"),
        )
        .filter(F.col("visits").isNotNull())
    )
