"""Join a large, possibly skewed table to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]

MAX_BROADCAST_ROWS = 200_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table``, which must have at most one row per join key.

    Spark broadcasts ``table`` if it is small enough. Otherwise both sides are shuffled and AQE splits skewed
    partitions, but only if no adjacent operator shares the join's partitioning. With a plain ``==``, an
    aggregate on the same key before or after the join silently disables this optimization.
    A null-safe comparison is partitioned differently, so skew join handling remains available.

    Consecutive lookups on the same key do share a partitioning, so join their lookup tables first.
    """
    keys = _to_key_list(on)
    if not match_nulls:
        table = filter_not_null(table, *keys)
        if how in ("inner", "left_semi"):
            rows = filter_not_null(rows, *keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [F.col(key).eqNullSafe(F.col(key_aliases[key])) for key in keys]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(
    rows: DataFrame, listed: DataFrame, on: Keys, *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in ``listed``."""
    return lookup(
        rows,
        listed.select(*_to_key_list(on)).distinct(),
        on,
        "left_semi",
        match_nulls=match_nulls,
    )


def anti_join(
    rows: DataFrame, listed: DataFrame, on: Keys, *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose join key does not exist in ``listed``."""
    return lookup(
        rows,
        listed.select(*_to_key_list(on)).distinct(),
        on,
        "left_anti",
        match_nulls=match_nulls,
    )


def flag_listed(rows: DataFrame, listed: DataFrame, on: Keys, flag: str) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's join key exists in ``listed``."""
    flagged_keys = (
        listed.select(*_to_key_list(on)).distinct().withColumn(flag, F.lit(True))
    )
    return lookup(rows, flagged_keys, on).withColumn(flag, F.col(flag).isNotNull())


def left_join_all(left_df: DataFrame, *right_dfs: DataFrame, on: Keys) -> DataFrame:
    """Left-join tables that each have one row per key. Unique keys rule out skew, so the joins share a partitioning."""
    for right_df in right_dfs:
        left_df = left_df.join(right_df, _to_key_list(on), "left")
    return left_df


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows, such as short keys."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return rows.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def _to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
