"""Patient lifetime value by lead source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import month_of, months_apart
from patientflow.functions.numbers import null_to_zero, sum_finite
from patientflow.operators.intervals import fill_running_totals
from patientflow.plans.lifecycle import get_dated_plans
from patientflow.rules import DEFAULT_TODAY, is_plan_report_eligible
from patientflow.sources.schemas import PLANS, REGISTRATIONS
from patientflow.sources.tables import Source, read_tables


def lead_source_lifetime_value(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Estimate cumulative plan spend per patient, by lead source and months since first purchase.

    Only complete months are included. Each month's ``amount`` is divided by the number of ``patients`` observed
    for that long, so recent cohorts don't bias later months downward. The earliest cohort sets the maximum offset.
    """
    plans, registrations = read_tables(spark, source, PLANS, REGISTRATIONS)
    current_month = today.replace(day=1)
    first_month = F.min("month").over(Window.partitionBy("patient_id"))
    purchases = (
        get_dated_plans(plans, "amount")
        .filter(F.col("enrollment_date") < current_month)
        .groupBy("patient_id", month_of("enrollment_date").alias("month"))
        .agg(sum_finite(F.col("amount")).alias("amount"))
        .withColumn("bought_at", months_apart(first_month, F.col("month")))
        .join(
            registrations.filter(is_plan_report_eligible()).select(
                "patient_id", "lead_source"
            ),
            "patient_id",
        )
    )
    # Each first purchase also updates the observed patient count: +1 at offset 0 and -1 at the current month.
    is_first = F.col("bought_at") == 0
    is_exit = F.col("event") == 1
    offsets = F.array_compact(
        F.array(
            "bought_at",
            F.when(is_first, months_apart(F.col("month"), F.lit(current_month))),
        )
    )
    monthly_deltas = (
        purchases.select("*", F.posexplode(offsets).alias("event", "month_offset"))
        .groupBy("lead_source", "month_offset")
        .agg(
            F.sum(F.when(is_exit, -1).when(is_first, 1).otherwise(0)).alias("patients"),
            null_to_zero(F.sum(F.when(~is_exit, F.col("amount")))).alias("amount"),
        )
    )
    cumulative_window = Window.partitionBy("lead_source").orderBy("month_offset")
    return (
        fill_running_totals(
            monthly_deltas,
            ["lead_source"],
            "month_offset",
            None,
            levels=["patients"],
            flows=["amount"],
        )
        .filter(F.col("patients") > 0)
        .select("lead_source", "month_offset", "patients", "amount")
        .withColumn(
            "value_per_patient",
            F.sum(F.col("amount") / F.col("patients")).over(cumulative_window),
        )
    )
