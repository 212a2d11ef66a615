"""Row-level comparison of two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Full outer join two versions of a table, returning one row per key. Keys must be unique and non-null.

    The ``old`` and ``new`` columns are structs of each side's non-key columns, or null if that side lacks the key.
    ``differing`` lists the ``compare_columns`` whose values differ, using null-safe equality.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*keys, F.struct(*df.drop(*keys).columns).alias(alias))

    old_row, new_row = F.col("old"), F.col("new")
    in_both = old_row.isNotNull() & new_row.isNotNull()
    changed_columns = (
        F.when(in_both & ~old_row[name].eqNullSafe(new_row[name]), name)
        for name in compare_columns
    )
    joined = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(keys), "full"
    )
    return joined.withColumn("differing", F.array_compact(F.array(*changed_columns)))


def find_changed_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare all columns and return the rows that differ, with ``change`` set to 'added', 'removed' or 'changed'."""
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.size("differing") > 0, "changed")
    )
    comparison = compare_rows(old_df, new_df, keys, old_df.drop(*keys).columns)
    return comparison.withColumn("change", change_type).filter(
        F.col("change").isNotNull()
    )
