"""Care plan lifecycle status, derived from the due date of the patient's previous plan."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import month_of, shift_months
from patientflow.functions.numbers import sum_finite
from patientflow.operators.compare import find_changed_rows
from patientflow.operators.joins import filter_not_null
from patientflow.operators.ordered import (
    in_order,
    next_row,
    running_row_number,
    previous_row,
    reverse_running_min,
)
from patientflow.operators.rows import union_by_name
from patientflow.rules import DEFAULT_TODAY, GRACE_DAYS, plan_history_period
from patientflow.sources.schemas import PLANS
from patientflow.sources.tables import Source, read_table

# Plan status labels used in the reports.
NEW_PLAN = "NEW PLAN"
RENEWAL = "RENEWAL"
LATE_RENEWAL = "LATE RENEWAL"
REVIVAL = "REVIVAL"
INACTIVE = "INACTIVE"

PLAN_ORDER = ("enrollment_date", "plan_id")


def get_dated_plans(plans: DataFrame, *columns: str) -> DataFrame:
    """Select the ids, dates and given columns of plans with a non-null patient and enrolment date."""
    return filter_not_null(plans, "patient_id", "enrollment_date").select(
        F.col("_id").alias("plan_id"),
        "patient_id",
        "enrollment_date",
        "due_date",
        *columns
    )


def get_recent_plans(plans: DataFrame, today: date, *columns: str) -> DataFrame:
    """Return dated plans in the plan report's lookback period. Older plans are excluded, even as predecessors."""
    return get_dated_plans(plans, *columns).filter(
        plan_history_period(today).has_day("enrollment_date")
    )


def renewal_status(enrollment_date: Column, previous_due_date: Column) -> Column:
    """Return the status of a plan that has a predecessor. A null previous due date always yields ``REVIVAL``."""
    days_late = F.datediff(enrollment_date, previous_due_date)
    return (
        F.when(days_late <= 0, RENEWAL)
        .when(days_late <= GRACE_DAYS, LATE_RENEWAL)
        .otherwise(REVIVAL)
    )


def with_lifecycle(plans: DataFrame, next_columns: Sequence[str] = ()) -> DataFrame:
    """Add ``plan_status``, ``months_with_us``, and the ``previous`` and ``next`` plan to dated plans.

    The adjacent plans are structs, null where there is none; ``next_columns`` lists extra fields for ``next``.
    Despite its name, ``months_with_us`` is the patient's running plan count by enrolment date, so same-day
    plans share a value. Catalyst prunes any columns the caller doesn't select.
    """
    enrollment_date = F.col("enrollment_date")
    is_last_of_day = ~enrollment_date.eqNullSafe(F.col("next.enrollment_date"))
    ordered = in_order(
        plans,
        ["patient_id"],
        PLAN_ORDER,
        {
            "previous": previous_row("enrollment_date", "due_date"),
            "next": next_row("enrollment_date", *next_columns),
            "plan_no": running_row_number(),
        },
        {
            "months_with_us": reverse_running_min(
                F.when(is_last_of_day, F.col("plan_no"))
            )
        },
    )
    previous = F.col("previous")
    status = F.when(previous.isNull(), NEW_PLAN).otherwise(
        renewal_status(enrollment_date, previous["due_date"])
    )
    return ordered.withColumn("plan_status", status).drop("plan_no")


def plan_lifecycle_history(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the last 24 months of plans with predecessor, running count and status, before any report filter."""
    return with_lifecycle(
        get_recent_plans(read_table(spark, source, PLANS), today)
    ).select(
        "plan_id",
        "patient_id",
        "enrollment_date",
        "due_date",
        F.col("previous.enrollment_date").alias("prev_enrollment"),
        F.col("previous.due_date").alias("prev_due"),
        "months_with_us",
        "plan_status",
    )


def plan_snapshot_changes(
    spark: SparkSession,
    source: Source,
    *,
    today: date = DEFAULT_TODAY,
    since: date | None = None
) -> DataFrame:
    """List plans added, removed or changed between the report snapshots at ``since`` and ``today``.

    ``since`` defaults to one month ago. A plan can change without being edited: when its predecessor ages out
    of the 24-month lookback period, it is reclassified as a new plan.
    """
    plans = read_table(spark, source, PLANS)

    def build_snapshot(as_of: date) -> DataFrame:
        return with_lifecycle(get_recent_plans(plans, as_of)).select(
            "plan_id", "patient_id", "plan_status", "months_with_us"
        )

    return find_changed_rows(
        build_snapshot(since or shift_months(today, -1)),
        build_snapshot(today),
        ["plan_id", "patient_id"],
    ).select(
        "plan_id",
        "patient_id",
        "change",
        F.col("old.plan_status").alias("old_status"),
        F.col("new.plan_status").alias("new_status"),
        F.col("old.months_with_us").alias("old_months"),
        F.col("new.months_with_us").alias("new_months"),
    )


def plan_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count status transitions and package switches between consecutive plans, per package."""
    plans = with_lifecycle(
        get_dated_plans(read_table(spark, source, PLANS), "package_name"),
        ["package_name"],
    )
    has_next = F.col("next").isNotNull()
    to_status = F.when(
        has_next, renewal_status(F.col("next.enrollment_date"), F.col("due_date"))
    ).otherwise("NONE")
    is_package_switch = has_next & ~F.col("next.package_name").eqNullSafe(
        F.col("package_name")
    )
    return (
        plans.groupBy(
            "package_name",
            F.col("plan_status").alias("from_status"),
            to_status.alias("to_status"),
        )
        .agg(
            F.count("*").alias("plans"), F.count_if(is_package_switch).alias("switched")
        )
        .withColumn(
            "share",
            F.col("plans")
            / F.sum("plans").over(Window.partitionBy("package_name", "from_status")),
        )
    )


def monthly_plan_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate plans, patients and amount by month, hospital and status, with subtotals and a grand total."""
    plans = with_lifecycle(
        get_dated_plans(read_table(spark, source, PLANS), "hosp_id", "amount")
    )
    # A rollup over empty input has no grand total row. An all-null row forces one without affecting the aggregates.
    null_row = spark.range(1, numPartitions=1).select(
        F.lit(None).cast("bigint").alias("plan_id")
    )
    rollup_level = F.bit_count(F.grouping_id())
    return (
        union_by_name(
            [plans.withColumn("month", month_of("enrollment_date")), null_row]
        )
        .rollup("month", "hosp_id", "plan_status")
        .agg(
            F.get(F.lit(["detail", "hospital", "month", "total"]), rollup_level).alias(
                "level"
            ),
            F.count("plan_id").alias("plans"),
            F.count_distinct("patient_id").alias("patients"),
            sum_finite(F.col("amount")).alias("amount"),
        )
        .select(
            "level", "month", "hosp_id", "plan_status", "plans", "patients", "amount"
        )
        .filter((F.col("plans") > 0) | (F.col("level") == "total"))
    )
