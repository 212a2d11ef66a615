"""Metrics based on plan coverage intervals: spells of care, daily census, cohort retention and earned revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import Period, month_of, months_apart, month_period
from patientflow.functions.numbers import finite
from patientflow.operators.intervals import (
    make_intervals_disjoint,
    month_sequence,
    fill_running_totals,
    sessionize_days,
)
from patientflow.operators.rows import union_by_name
from patientflow.plans.lifecycle import get_dated_plans
from patientflow.rules import DEFAULT_TODAY, GRACE_DAYS, report_period
from patientflow.sources.schemas import PLANS
from patientflow.sources.tables import Source, read_table


def get_plan_intervals(plans: DataFrame, *columns: str) -> DataFrame:
    """Return each plan's coverage interval as ``start`` and ``end``.

    A plan whose due date is null or before enrolment covers only its enrolment date.
    """
    return get_dated_plans(plans, *columns).select(
        "plan_id",
        "patient_id",
        F.col("enrollment_date").alias("start"),
        F.greatest("enrollment_date", "due_date").alias("end"),
        *columns,
    )


def plan_coverage_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each patient's plans into spells of care, allowing gaps no longer than the grace period."""
    disjoint_intervals = make_intervals_disjoint(
        get_plan_intervals(read_table(spark, source, PLANS)), ["patient_id"]
    )
    return (
        sessionize_days(
            disjoint_intervals, ["patient_id"], "start", F.col("reach"), GRACE_DAYS
        )
        .groupBy("patient_id", "spell_no")
        .agg(
            F.min("start").alias("spell_start"),
            F.max("end").alias("spell_end"),
            F.sum("intervals").alias("plans"),
            F.sum("fresh_days").alias("covered_days"),
        )
    )


def daily_plan_census(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Count active plans and patients per hospital for each day of the report period.

    Uses a running total instead of exploding plans into days: each plan emits +1 on its start date and -1 on
    the day after it ends. Patients are counted the same way from their disjoint coverage intervals.
    """
    period = report_period(today)
    plans = get_plan_intervals(read_table(spark, source, PLANS), "hosp_id").filter(
        _overlaps(period)
    )
    patient_intervals = make_intervals_disjoint(
        plans, ["hosp_id", "patient_id"]
    ).filter(F.col("fresh_days") > 0)

    def day_offset(column: str) -> Column:
        return F.datediff(column, F.lit(period.first))

    def make_delta(
        offset: Column,
        plans: int = 0,
        patients: int = 0,
        starts: Column | int = 0,
        ends: int = 0,
    ) -> Column:
        counts = {"plans": plans, "patients": patients, "starts": starts, "ends": ends}
        return F.struct(
            F.greatest(offset, F.lit(0)).alias("day_no"),
            *(F.lit(n).alias(name) for name, n in counts.items()),
        )

    plan_deltas = F.array(
        make_delta(
            day_offset("start"), plans=1, starts=(day_offset("start") >= 0).cast("int")
        ),
        make_delta(day_offset("end"), ends=1),
        make_delta(day_offset("end") + 1, plans=-1),
    )
    patient_deltas = F.array(
        make_delta(day_offset("fresh_start"), patients=1),
        make_delta(day_offset("end") + 1, patients=-1),
    )
    deltas = (
        union_by_name(
            [
                plans.select("hosp_id", F.inline(plan_deltas)),
                patient_intervals.select("hosp_id", F.inline(patient_deltas)),
            ]
        )
        .groupBy("hosp_id", "day_no")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("plans", "patients", "starts", "ends")
            )
        )
    )
    last_offset = F.lit((period.last - period.first).days)
    daily_counts = fill_running_totals(
        deltas,
        ["hosp_id"],
        "day_no",
        last_offset,
        ["plans", "patients"],
        ["starts", "ends"],
    )
    census_date = F.date_add(F.lit(period.first), F.col("day_no")).alias("census_date")
    return daily_counts.filter(F.col("plans") > 0).select(
        census_date, "hosp_id", "plans", "patients", "starts", "ends"
    )


def plan_cohort_retention(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute retention for monthly cohorts of first-time buyers: the share covered by a plan in each later month."""
    current_month = month_period(today)
    month_intervals = (
        get_plan_intervals(read_table(spark, source, PLANS))
        .filter(F.col("start") <= current_month.last)
        .select(
            "patient_id",
            month_of("start").alias("start"),
            F.last_day("end").alias("end"),
        )
    )
    cohort = F.col("cohort_month")
    entry_delta = F.struct(
        months_apart(cohort, F.col("fresh_start")).alias("month_offset"),
        F.lit(1).alias("retained"),
    )
    exit_delta = F.struct(
        (months_apart(cohort, F.col("end")) + 1).alias("month_offset"),
        F.lit(-1).alias("retained"),
    )
    deltas = (
        make_intervals_disjoint(month_intervals, ["patient_id"])
        .withColumn(
            "cohort_month",
            F.first("start").over(Window.partitionBy("patient_id").orderBy("start")),
        )
        .filter(F.col("fresh_days") > 0)
        .select(cohort, F.inline(F.array(entry_delta, exit_delta)))
        .groupBy(cohort, "month_offset")
        .agg(F.sum("retained").alias("retained"))
    )
    last_offset = months_apart(cohort, F.lit(current_month.first))
    cohort_size = F.first("retained").over(
        Window.partitionBy(cohort).orderBy("month_offset")
    )
    return (
        fill_running_totals(
            deltas, ["cohort_month"], "month_offset", last_offset, levels=["retained"]
        )
        .select(cohort, "month_offset", cohort_size.alias("cohort_size"), "retained")
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )


def monthly_earned_revenue(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute billed, earned and deferred revenue by hospital and month, prorating each plan's price by day."""
    period = Period(report_period(today).first, month_period(today).last)
    plans = get_plan_intervals(read_table(spark, source, PLANS), "hosp_id", "amount")
    months = month_sequence(
        F.greatest("start", F.lit(period.first)), F.least("end", F.lit(period.last))
    )
    overlap_start = F.greatest("start", "month")
    overlap_end = F.least("end", F.last_day("month"))
    daily_rate = F.col("amount") / (F.datediff("end", "start") + 1)
    return (
        plans.filter(_overlaps(period) & finite(F.col("amount")).isNotNull())
        .withColumn("month", F.explode(months))
        .groupBy("month", "hosp_id")
        .agg(
            F.sum(
                F.when(F.col("start") >= F.col("month"), F.col("amount")).otherwise(0)
            ).alias("billed"),
            F.sum(daily_rate * (F.datediff(overlap_end, overlap_start) + 1)).alias(
                "earned"
            ),
            F.sum(daily_rate * F.datediff("end", overlap_end)).alias("deferred"),
        )
    )


def _overlaps(period: Period) -> Column:
    return (F.col("start") <= period.last) & (F.col("end") >= period.first)
