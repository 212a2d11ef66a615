"""Apply Python functions to texts in chunks of about 1 MB, bounding task memory regardless of batch size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


def make_chunked_udf(
    func: Callable[..., Sequence], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF. ``func`` takes one list per input column, texts first, and returns one result per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice].to_pylist() for column in columns]
            for row_slice in _iter_chunks(columns[0], CHUNK_BYTES)
        )
        return pa.chunked_array(
            [pa.array(func(*chunk), arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    return F.arrow_udf(process_chunks, spark_type)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to row chunks sized by the ``text`` column. It returns any number of rows as a list of columns."""
    output_schema = arrow_schema(schema)

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_chunks(batch["text"], chunk_bytes):
                yield record_batch(func(batch[row_slice]), output_schema)

    return df.mapInArrow(process_chunks, schema)


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a list of columns, to each ``bucket``. The caller must bound the bucket size."""
    output_schema = arrow_schema(schema)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches([record_batch(func(bucket), output_schema)])

    return df.groupBy("bucket").applyInArrow(process_bucket, schema)


def bucket_count(df: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return the number of ``bucket_size`` buckets needed to hold ``total_size``, with at least one per core."""
    return max(
        -(-total_size // bucket_size), df.sparkSession.sparkContext.defaultParallelism
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(schema))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def _iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive texts that start in the same ``chunk_bytes`` block. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        mark_run_starts((np.cumsum(sizes) - sizes) // chunk_bytes)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )
