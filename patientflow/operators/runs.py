"""Group consecutive rows with the same value into runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientflow.operators.ordered import (
    in_order,
    next_row,
    previous_row,
    running_count,
)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    *,
    sized_by: DataFrame | None = None
) -> DataFrame:
    """Return one row per run of equal ``value_column`` values per key. ``order_by`` must start with the time column.

    The result contains the keys, the value, ``run_no`` (1-based), ``first_at``, ``last_at`` and ``length``,
    plus ``next_value`` and ``next_at`` from the following run, which are null for the last run.
    """
    time_column = order_by[0]
    is_run_start = F.col("_previous").isNull() | ~F.col("_previous")[
        value_column
    ].eqNullSafe(F.col(value_column))
    numbered = in_order(
        df,
        keys,
        order_by,
        {
            "_previous": previous_row(value_column),
            "_next": next_row(value_column, time_column),
        },
        {"run_no": running_count(is_run_start)},
        sized_by=sized_by,
    )
    next_run = F.when(
        ~F.col("_next")[value_column].eqNullSafe(F.col(value_column)), F.col("_next")
    )
    return numbered.groupBy(*keys, "run_no", value_column).agg(
        F.min(time_column).alias("first_at"),
        F.max(time_column).alias("last_at"),
        F.count("*").alias("length"),
        F.max(next_run[value_column]).alias("next_value"),
        F.max(next_run[time_column]).alias("next_at"),
    )
