"""Call lists for expiring and lapsed plans, and time-to-renewal metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import Period, day_of, start_of_next_day
from patientflow.operators.dedup import last_per_key
from patientflow.operators.joins import anti_join, left_join_all
from patientflow.operators.ordered import add_row_numbers
from patientflow.patients.sponsorship import get_sponsored_plan_ids
from patientflow.plans.lifecycle import PLAN_ORDER, get_dated_plans, with_lifecycle
from patientflow.rules import (
    DEFAULT_TODAY,
    GRACE_DAYS,
    is_attended,
    plan_history_period,
    is_plan_report_eligible,
    report_period,
)
from patientflow.sources.schemas import CSR_TERMS, PLANS, REGISTRATIONS, SESSIONS
from patientflow.sources.tables import Source, read_table, read_tables

# Limits a quantile's rank error to 1/10,000 of the group size.
QUANTILE_ACCURACY = 10_000
GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def has_lapsed(today: date) -> Column:
    """Check whether the plan expired within the report period, before today, and the patient has not enrolled since.

    Requires a ``last_enrolment`` column: the patient's latest enrolment date across all plans, including future ones.
    """
    expiry_period = Period(report_period(today).first, today - timedelta(days=1))
    return expiry_period.has_day("due_date") & (
        F.col("last_enrolment") <= F.col("due_date")
    )


def lapsed_plans(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """List patients whose latest plan expired in the past year without renewal, for win-back calls."""
    plans, registrations, csr_terms = read_tables(
        spark, source, PLANS, REGISTRATIONS, CSR_TERMS
    )
    is_recent = plan_history_period(today).has_day("enrollment_date")
    latest_plans = last_per_key(
        get_dated_plans(plans, "package_name"),
        ["patient_id"],
        [is_recent, *PLAN_ORDER],
        last_enrolment=F.max("enrollment_date"),
    )
    return _filter_contactable_plans(
        latest_plans.filter(is_recent & has_lapsed(today)), registrations, csr_terms
    ).select(
        "patient_id",
        "plan_id",
        "mobile_number",
        "package_name",
        "due_date",
        F.datediff(F.lit(today), "due_date").alias("days_lapsed"),
    )


def get_plans_due_for_renewal(
    spark: SparkSession, source: Source, today: date
) -> DataFrame:
    """Return each contactable patient's latest plan if it is about to expire or is in its grace period."""
    plans, registrations, csr_terms = read_tables(
        spark, source, PLANS, REGISTRATIONS, CSR_TERMS
    )
    due_plans = (
        last_per_key(get_dated_plans(plans, "hosp_id"), ["patient_id"], PLAN_ORDER)
        .withColumn("days_to_due", F.datediff("due_date", F.lit(today)))
        .filter(F.abs("days_to_due") <= GRACE_DAYS)
    )
    return _filter_contactable_plans(due_plans, registrations, csr_terms)


def renewal_worklist(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Rank each hospital's patients whose latest plan is about to expire or is in its grace period."""
    last_attended = (
        read_table(spark, source, SESSIONS)
        .filter(is_attended() & (F.col("session_date") < start_of_next_day(today)))
        .groupBy("patient_id")
        .agg(F.max(day_of("session_date")).alias("last_attended"))
    )
    worklist = left_join_all(
        get_plans_due_for_renewal(spark, source, today), last_attended, on="patient_id"
    ).select(
        "patient_id",
        "plan_id",
        "hosp_id",
        "due_date",
        "days_to_due",
        F.when(F.col("days_to_due") < 0, "GRACE").otherwise("DUE").alias("phase"),
        "last_attended",
    )
    return add_row_numbers(
        worklist, "call_rank", ["due_date", "patient_id"], within=["hosp_id"]
    )


def renewal_survival_curve(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Estimate the share of expired plans still unrenewed, by package and days since expiry.

    Uses the Kaplan-Meier estimator: unrenewed plans are right-censored at ``today``, so only observed days count.
    """
    plans = get_dated_plans(read_table(spark, source, PLANS), "package_name").filter(
        F.col("enrollment_date") <= today
    )
    observation_end = F.coalesce("next.enrollment_date", F.lit(today))
    counts_by_duration = (
        with_lifecycle(plans)
        .filter(F.col("due_date") < today)
        .groupBy(
            "package_name",
            F.greatest(F.datediff(observation_end, "due_date"), F.lit(0)).alias(
                "wait_days"
            ),
        )
        .agg(F.count("*").alias("plans"), F.count("next").alias("renewed"))
    )
    package_window = Window.partitionBy("package_name")
    unrenewed_share = F.product(1 - F.col("renewed") / F.col("at_risk")).over(
        package_window.orderBy("wait_days")
    )
    return (
        counts_by_duration.withColumn(
            "at_risk", F.sum("plans").over(package_window.orderBy(F.desc("wait_days")))
        )
        .filter(F.col("renewed") > 0)
        .select(
            "package_name",
            "wait_days",
            "at_risk",
            "renewed",
            unrenewed_share.alias("unrenewed_share"),
        )
    )


def approx_renewal_gap_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail quantiles of days from plan expiry to the next enrolment, per package."""
    plans = with_lifecycle(
        get_dated_plans(read_table(spark, source, PLANS), "package_name")
    )
    quantiles = F.percentile_approx(
        "gap", list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        plans.withColumn("gap", F.datediff("next.enrollment_date", "due_date"))
        .filter(F.col("gap").isNotNull())
        .groupBy("package_name")
        .agg(F.count("*").alias("gaps"), quantiles.alias("quantiles"))
        .select(
            "package_name",
            "gaps",
            *(
                F.col("quantiles")[i].alias(name)
                for i, name in enumerate(GAP_QUANTILES)
            ),
        )
    )


def _filter_contactable_plans(
    latest_plans: DataFrame, registrations: DataFrame, csr_terms: DataFrame
) -> DataFrame:
    """Keep unsponsored plans of report-eligible patients and add ``mobile_number``. Expects one plan per patient."""
    patients = registrations.filter(is_plan_report_eligible()).select(
        "patient_id", "mobile_number"
    )
    return anti_join(
        latest_plans.join(patients, "patient_id"),
        get_sponsored_plan_ids(csr_terms),
        "plan_id",
    )
