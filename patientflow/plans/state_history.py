"""Month-end snapshots of each patient's plan state, preserving history that is lost when reports are overwritten."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import shift_months, month_period
from patientflow.operators.dedup import last_per_key
from patientflow.plans.lifecycle import INACTIVE, PLAN_ORDER, get_dated_plans
from patientflow.rules import DEFAULT_TODAY, GRACE_DAYS, REPORT_MONTHS
from patientflow.sinks.tables import SlicedTable
from patientflow.sources.schemas import PLANS
from patientflow.sources.tables import Source, read_table, require_columns
from patientflow.workspace import materialize, resolve_target_folder


def patient_state_backfill(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
    months: int = REPORT_MONTHS,
    months_per_write: int = 4,
) -> DataFrame:
    """Backfill each patient's state (active, grace or inactive) for the last ``months`` month ends.

    Month ends already in the table are skipped, so an interrupted run resumes where it stopped.
    """
    require_columns(spark, source, PLANS)
    table = SlicedTable(
        spark, f"{resolve_target_folder(spark, target)}/patient_state", "month_end"
    )
    month_ends = [
        month_period(shift_months(today, -months_ago)).last
        for months_ago in range(months, 0, -1)
    ]
    completed = table.version().notes.get("month_ends", [])
    missing = [day for day in month_ends if day.isoformat() not in completed]
    if missing:
        state_intervals = materialize(
            _build_state_intervals(
                read_table(spark, source, PLANS), missing[0], missing[-1]
            )
        )
        for offset in range(0, len(missing), months_per_write):
            batch_dates = missing[offset : offset + months_per_write]
            completed = completed + [day.isoformat() for day in batch_dates]
            table.replace_slices(
                _get_month_end_states(state_intervals, batch_dates),
                batch_dates,
                month_ends=completed,
            )
    return table.read().filter(F.col("month_end").isin(month_ends))


def _build_state_intervals(
    plans: DataFrame, first_month_end: date, last_month_end: date
) -> DataFrame:
    """Return each patient's latest plan and running plan count, valid for month ends in ``[since, until)``."""
    enrolled = get_dated_plans(plans).filter(F.col("enrollment_date") <= last_month_end)
    by_month = enrolled.withColumn(
        "since", F.greatest(F.last_day("enrollment_date"), F.lit(first_month_end))
    )
    patient_window = Window.partitionBy("patient_id").orderBy("since")
    return last_per_key(
        by_month, ["patient_id", "since"], PLAN_ORDER, plans=F.count("*")
    ).select(
        "patient_id",
        "plan_id",
        "due_date",
        "since",
        F.lead("since").over(patient_window).alias("until"),
        F.sum("plans").over(patient_window).alias("plans_so_far"),
    )


def _get_month_end_states(
    state_intervals: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    month_end = F.col("month_end")
    days_overdue = F.datediff("month_end", "due_date")
    state = (
        F.when(days_overdue > GRACE_DAYS, INACTIVE)
        .when(days_overdue > 0, "GRACE")
        .otherwise("ACTIVE")
    )
    return (
        state_intervals.withColumn("month_end", F.explode(F.lit(list(month_ends))))
        .filter(
            (month_end >= F.col("since"))
            & (F.col("until").isNull() | (month_end < F.col("until")))
        )
        .select(
            month_end, "patient_id", "plan_id", state.alias("state"), "plans_so_far"
        )
    )
