"""Operators on date intervals stored in inclusive ``start`` and ``end`` columns.

Every window runs over one row per key and day, so its size is bounded by the date range even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import Period, month_of, months_apart
from patientflow.operators.joins import lookup


def make_intervals_disjoint(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate intervals to one row per key and ``start``, and find the days not covered by earlier intervals.

    In the result, ``intervals`` counts the intervals with that start and ``end`` is their latest end. ``reach`` is
    the last day covered by earlier intervals, or null for the first. The non-overlapping range runs from
    ``fresh_start`` through ``end``, and ``fresh_days`` is its length, which may be 0.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("intervals"))
        .withColumn("reach", F.max("end").over(preceding_window))
        .withColumn("fresh_start", F.greatest("start", F.date_add("reach", 1)))
        .withColumn(
            "fresh_days", F.greatest(F.datediff("end", "fresh_start") + 1, F.lit(0))
        )
    )


def sessionize_days(
    days: DataFrame,
    keys: Sequence[str],
    day_column: str,
    prev_end: Column,
    max_gap: int,
) -> DataFrame:
    """Add a session number, ``spell_no``, to a DataFrame with one row per key and day.

    A new session starts when a day is more than ``max_gap`` days after ``prev_end``, or ``prev_end`` is null.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(day_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    flagged = days.withColumn(
        "_opens", F.when(F.datediff(day_column, prev_end) <= max_gap, 0).otherwise(1)
    )
    return flagged.withColumn("spell_no", F.sum("_opens").over(window)).drop("_opens")


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates, from the month of ``start`` through the month of ``end``."""
    offsets = F.sequence(F.lit(0), months_apart(start, end))
    return F.transform(
        offsets, lambda offset: F.add_months(F.trunc(start, "month"), offset)
    )


def day_sequence(period: Period) -> Column:
    """Return an array of all dates in the period."""
    offsets = F.sequence(F.lit(0), F.lit((period.last - period.first).days))
    return F.transform(offsets, lambda offset: F.date_add(F.lit(period.first), offset))


def fill_running_totals(
    deltas: DataFrame,
    keys: Sequence[str],
    step: str,
    last_step: Column | None,
    levels: Sequence[str],
    flows: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals, with a row for every integer ``step`` from each key's first through ``last_step``.

    ``deltas`` has one row per key and step. The ``levels`` columns become forward-filled cumulative sums, and the
    ``flows`` columns are 0 at missing steps. If ``last_step`` is None, each key's rows end at its last delta.
    """
    last_step = F.col(step) if last_step is None else last_step
    window = Window.partitionBy(*keys).orderBy(step)
    return (
        deltas.filter(F.col(step) <= last_step)
        .withColumns({name: F.sum(name).over(window) for name in levels})
        .withColumns(
            {
                "_from": F.col(step),
                "_to": F.coalesce(F.lead(step).over(window) - 1, last_step),
            }
        )
        .withColumn(step, F.explode(F.sequence("_from", "_to")))
        .withColumns(
            {
                name: F.when(F.col(step) == F.col("_from"), F.col(name)).otherwise(0)
                for name in flows
            }
        )
        .drop("_from", "_to")
    )


def join_best_interval(
    days: DataFrame,
    intervals: DataFrame,
    key: str,
    day_column: str,
    rank_by: Sequence[str],
) -> DataFrame:
    """Join each row of ``days`` to the highest-ranked interval containing it, adding the ``rank_by`` columns.

    ``days`` has one row per key and day; unmatched days are dropped. Intervals are split by month, keeping only
    months in which their key appears in ``days``, then reduced to the highest-ranked one per date range. This
    limits join fan-out to 496 rows per day (the possible date ranges in a month), however many intervals a key has.
    """
    days = days.withColumn("_month", month_of(day_column))
    active_months = days.groupBy(key).agg(F.collect_set("_month").alias("_months"))
    overlapping_months = F.filter(
        "_months", lambda month: month.between(F.trunc("start", "month"), F.col("end"))
    )
    monthly_ranges = (
        lookup(intervals, active_months, key, "inner")
        .withColumn("_month", F.explode(overlapping_months))
        .groupBy(
            key,
            "_month",
            F.greatest("start", "_month").alias("_from"),
            F.least("end", F.last_day("_month")).alias("_to"),
        )
        .agg(F.max(F.struct(*rank_by)).alias("_rank"))
    )
    matches = days.join(monthly_ranges, [key, "_month"]).filter(
        F.col(day_column).between(F.col("_from"), F.col("_to"))
    )
    best_matches = matches.groupBy(*days.columns).agg(F.max("_rank").alias("_rank"))
    return best_matches.select(*days.columns, "_rank.*").drop("_month")
