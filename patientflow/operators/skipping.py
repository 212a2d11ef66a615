"""Data skipping: literal predicates that let a large table scan prune data irrelevant to a small batch."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientflow.operators.joins import (
    broadcast_if_small,
    anti_join,
    semi_join,
    filter_not_null,
    lookup,
)
from patientflow.workspace import materialize_with_metrics

MAX_IN_LIST_IDS = 5_000
# Each integer id takes about 30 bytes in a broadcast with no other columns.
MAX_BROADCAST_IDS = 4_000_000


def build_id_prefilter(batch: DataFrame, id_column: str) -> Column:
    """Build a predicate matching a superset of the rows whose integer id occurs in ``batch``.

    If the batch has too many ids for an IN list, all rows match, so callers must still apply the actual join.
    """
    ids = (
        filter_not_null(batch, id_column)
        .select(id_column)
        .distinct()
        .take(MAX_IN_LIST_IDS + 1)
    )
    return (
        F.lit(True)
        if len(ids) > MAX_IN_LIST_IDS
        else _is_in_literals(id_column, [str(id_value) for (id_value,) in ids])
    )


def filter_by_batch_ids(df: DataFrame, batch: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose integer id occurs in ``batch``. ``df`` is shuffled only for batches of millions of ids."""
    ids = filter_not_null(batch, id_column).select(id_column).distinct()
    ids, (id_count, *id_range) = materialize_with_metrics(
        ids, F.count("*"), F.min(id_column), F.max(id_column)
    )
    if id_count <= MAX_IN_LIST_IDS:
        return df.filter(
            _is_in_literals(id_column, [str(id_value) for (id_value,) in ids.collect()])
        )
    return semi_join_ids(
        df.filter(F.col(id_column).between(*id_range)), ids, id_column, id_count
    )


def semi_join_ids(
    df: DataFrame, lookup_df: DataFrame, id_column: str, lookup_count: int
) -> DataFrame:
    """Return the rows whose integer id occurs in ``lookup_df``, broadcasting the ids if ``lookup_count`` is small."""
    if lookup_count > MAX_BROADCAST_IDS:
        return semi_join(df, lookup_df, id_column)
    ids = F.broadcast(lookup_df.select(F.col(id_column).alias("_listed")).distinct())
    return df.join(ids, F.col(id_column) == F.col("_listed"), "left_semi")


def exclude_existing_ids(
    df: DataFrame, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the rows of a wide ``df`` whose unique id is not in ``existing_df``.

    The id column is anti-joined on its own first. If ids increase over time, the full scan then skips the old rows.
    """
    new_ids = anti_join(df.select(id_column), existing_df, id_column)
    new_ids, (id_count, min_id) = materialize_with_metrics(
        new_ids, F.count("*"), F.min(id_column)
    )
    return lookup(
        df.filter(F.col(id_column) >= min_id),
        broadcast_if_small(new_ids, id_count),
        id_column,
        "left_semi",
    )


def collect_epoch_days(batch: DataFrame, date_column: str) -> set[int]:
    """Collect the distinct dates in ``batch`` as days since the Unix epoch.

    Dates must not be null. The result size is bounded by the number of calendar days.
    """
    return {
        epoch_day
        for (epoch_day,) in batch.select(F.unix_date(date_column)).distinct().collect()
    }


def is_near_days(
    date_column: str, epoch_days: Collection[int], *, before: int = 0, after: int = 0
) -> Column:
    """Build a predicate matching ``epoch_days`` and the given number of days ``before`` and ``after`` each."""
    target_days = sorted(
        {day + offset for day in epoch_days for offset in range(-before, after + 1)}
    )
    return _is_in_literals(
        date_column, [f"date_from_unix_date({day})" for day in target_days]
    )


def _is_in_literals(column: str, literals: Collection[str]) -> Column:
    """Build a SQL IN predicate. ``isin`` would make one JVM call for each of thousands of values."""
    return F.expr(f"{column} IN ({', '.join(literals)})") if literals else F.lit(False)
