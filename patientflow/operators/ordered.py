"""Skew-safe window functions that don't require all of a key's rows in one task.

A plain window is enough when rows per key are bounded, e.g. at most one per calendar day. For unbounded keys,
use ``in_order``: it range-partitions each hot key into consecutive slices, evaluates the window within each
slice, and propagates a one-row summary across slice boundaries. The result is exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from patientflow.operators.hot_keys import detect_hot_keys
from patientflow.operators.joins import broadcast_if_small, lookup
from patientflow.workspace import materialize, materialize_with_metrics

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the current row and all preceding rows, or all following rows if ``backward``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    backward: bool = False

    def within_slice(self, window: WindowSpec, order_by: Sequence[str]) -> Column:
        return self.aggregate(self.value).over(
            self._frame(window, order_by, Window.currentRow)
        )

    def slice_summary(self, order_by: Sequence[str]) -> Column:
        return self.aggregate(self.value)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return self.aggregate(summary).over(self._frame(window, [SLICE_COLUMN], -1))

    def _frame(
        self, window: WindowSpec, order_by: Sequence[str], end: int
    ) -> WindowSpec:
        direction = F.desc if self.backward else F.asc
        return window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, end
        )


@dataclass(frozen=True)
class AdjacentRow:
    """A struct of columns from the previous (lag) or next (lead) row, or null if there is no such row."""

    value: Column
    shift: Callable[[Column], Column]
    outermost: Callable[[Column, Column], Column]

    def within_slice(self, window: WindowSpec, order_by: Sequence[str]) -> Column:
        return self.shift(self.value).over(window.orderBy(*order_by))

    def slice_summary(self, order_by: Sequence[str]) -> Column:
        return self.outermost(self.value, F.struct(*order_by))

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return self.shift(summary).over(window.orderBy(SLICE_COLUMN))

    def merge(self, within: Column, carry: Column) -> Column:
        return F.coalesce(within, carry)


WindowStep = Mapping[str, RunningAggregate | AdjacentRow]


def previous_row(*columns: str) -> AdjacentRow:
    return AdjacentRow(F.struct(*columns), F.lag, F.max_by)


def next_row(*columns: str) -> AdjacentRow:
    return AdjacentRow(F.struct(*columns), F.lead, F.min_by)


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda within, carry: F.coalesce(within + carry, within, carry)
    )


def running_count(condition: Column) -> RunningAggregate:
    return running_sum(F.when(condition, 1).otherwise(0))


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def reverse_running_sum(value: Column) -> RunningAggregate:
    return replace(running_sum(value), backward=True)


def reverse_running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, backward=True)


def in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: WindowStep,
    sized_by: DataFrame | None = None
) -> DataFrame:
    """Add the window columns defined by ``steps``. A step may reference columns from earlier steps.

    ``order_by`` is ascending and must be unique within a key. Null keys form one group.

    Hot key detection eagerly runs one Spark job. If ``rows`` is expensive to compute, pass a cheaper
    DataFrame with the same keys as ``sized_by``, such as the input of an aggregation.
    """
    hot_keys = detect_hot_keys(rows if sized_by is None else sized_by, keys)
    if hot_keys is None:
        return _apply_single_window(rows, keys, order_by, steps)
    non_skewed = _apply_single_window(
        lookup(rows, hot_keys, keys, "left_anti", match_nulls=True),
        keys,
        order_by,
        steps,
    )
    return non_skewed.unionByName(
        _apply_sliced_windows(
            lookup(rows, hot_keys, keys, "left_semi", match_nulls=True),
            keys,
            order_by,
            steps,
        )
    )


def add_row_numbers(
    rows: DataFrame, name: str, order_by: Sequence[str], *, within: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers, globally or ``within`` groups of any size, using one shuffle.

    Each partition of a distributed sort is numbered independently, then offset by the count of preceding rows.
    """
    sorted_rows = rows.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    rows = materialize(
        sorted_rows.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    slice_keys = [*within, SLICE_COLUMN]
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy(*within).orderBy(SLICE_COLUMN)
    )
    offsets = rows.groupBy(*slice_keys).agg(
        (cumulative_count - F.max(name)).alias("_shift")
    )
    offsets, (slice_count,) = materialize_with_metrics(offsets, F.count("*"))
    with_offsets = lookup(
        rows, broadcast_if_small(offsets, slice_count), slice_keys, match_nulls=True
    )
    return with_offsets.withColumn(name, F.col(name) + F.col("_shift")).drop(
        SLICE_COLUMN, "_shift"
    )


def _apply_single_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[WindowStep],
) -> DataFrame:
    window = Window.partitionBy(*keys)
    for step in steps:
        rows = rows.withColumns(
            {name: func.within_slice(window, order_by) for name, func in step.items()}
        )
    return rows


def _apply_sliced_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[WindowStep],
) -> DataFrame:
    # Range boundaries vary between evaluations, so materialize to keep slice assignments stable.
    rows = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )
    slice_keys = [*keys, SLICE_COLUMN]
    slice_window = Window.partitionBy(*slice_keys)
    key_window = Window.partitionBy(*keys)
    for step in steps:
        summaries = rows.groupBy(*slice_keys).agg(
            *(func.slice_summary(order_by).alias(name) for name, func in step.items())
        )
        carry_values = summaries.select(
            *slice_keys,
            F.struct(
                *(
                    func.from_other_slices(F.col(name), key_window).alias(name)
                    for name, func in step.items()
                )
            ).alias("_carried"),
        )
        rows = rows.withColumns(
            {
                name: func.within_slice(slice_window, order_by)
                for name, func in step.items()
            }
        )
        # Safe to broadcast: the summary count is at most the number of hot keys plus shuffle partitions.
        rows = (
            lookup(rows, F.broadcast(carry_values), slice_keys, match_nulls=True)
            .withColumns(
                {
                    name: func.merge(F.col(name), F.col("_carried")[name])
                    for name, func in step.items()
                }
            )
            .drop("_carried")
        )
    return rows.drop(SLICE_COLUMN)
