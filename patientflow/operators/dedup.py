"""Deduplicate rows by key.

These functions use aggregates rather than windows: partial aggregation leaves one candidate per key and task before
the shuffle, so hot keys don't cause skew. Null keys form one group. End ``order_by`` with a unique column to break ties.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order_by``. Per-key ``aggregates`` add or replace columns."""
    return _deduplicate(F.min_by, rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return the last row per key, sorted ascending by ``order_by``. Per-key ``aggregates`` add or replace columns."""
    return _deduplicate(F.max_by, rows, keys, order_by, aggregates)


def _deduplicate(
    select_row: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    selected_row = select_row(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_chosen"
    )
    grouped = rows.groupBy(*keys).agg(
        selected_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_chosen.*", *aggregates)
