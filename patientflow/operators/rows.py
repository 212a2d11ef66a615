"""Helpers for creating, reshaping and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COPIES_PER_STEP = 256


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan so no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repeat_rows(rows: DataFrame, num_copies: Column, max_copies: int) -> DataFrame:
    """Repeat each row ``num_copies`` times, which must be between 1 and ``max_copies``.

    A task makes at most ``COPIES_PER_STEP`` copies of a row. Larger counts are exploded in stages: each
    intermediate row represents a chunk of the copies and is repartitioned before the next explode.
    """
    chunk_sizes = [1]
    while chunk_sizes[-1] * COPIES_PER_STEP < max_copies:
        chunk_sizes.append(chunk_sizes[-1] * COPIES_PER_STEP)
    rows = rows.withColumn("_copies", num_copies)
    for chunk_size in reversed(chunk_sizes):
        rows = rows.withColumn(
            "_copies", F.explode(F.sequence("_copies", F.lit(1), F.lit(-chunk_size)))
        )
        if chunk_size > 1:
            rows = repartition_for_explode(
                rows.withColumn("_copies", F.least("_copies", F.lit(chunk_size)))
            )
    return rows.drop("_copies")


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` only once per row.

    Catalyst inlines a projected expression into every downstream filter on it, but does not inline a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out. AQE sees only the input size and would otherwise coalesce the partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_small_scan(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores before costly per-row work. Larger inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_column)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
