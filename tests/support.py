"""Test helpers for writing small source tables and comparing results against reference SQL."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from patientflow import plain_sql
from patientflow.operators.hot_keys import HOT_KEY_SETTING
from patientflow.operators.rows import create_local_df
from patientflow.sinks.folder import Folder
from patientflow.sources.schemas import (
    CLINIC_TABLES,
    DATE,
    LEAD_RESPONSES,
    LEAD_SHEET,
    TIME,
    Table,
)

Rows = Sequence[Mapping[str, object]]
ALL_TABLES = (*CLINIC_TABLES, LEAD_SHEET, LEAD_RESPONSES)
TEXT_PARSERS = {DATE: date.fromisoformat, TIME: datetime.fromisoformat}
# Force large-input code paths on small tables: disable auto-broadcast joins and treat a key with five rows as hot.
LARGE_INPUT_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_SETTING: 4}


def add_rows(source_dir: Path, table: Table, rows: Rows) -> None:
    """Append rows as a new Parquet file. Omitted columns are null; dates and timestamps may be ISO strings."""

    def coerce_value(column_name: str, value: object) -> object:
        parser = TEXT_PARSERS.get(table.schema[column_name].dataType)
        return parser(value) if parser and isinstance(value, str) else value

    table_dir = source_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
        table_dir / ".draft",
    )
    (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4()}.parquet")


def write_source(source_dir: Path, rows_by_table: Mapping[Table, Rows]) -> Path:
    """Write all source tables, leaving those missing from ``rows_by_table`` empty."""
    for table in ALL_TABLES:
        add_rows(source_dir, table, rows_by_table.get(table, []))
    return source_dir


def run_sql(source_dir: Path, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = source_dir / f"{table.name}.parquet"
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    return in_order(tuple(row) for row in df.select(*columns or ["*"]).collect())


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(result_df: DataFrame, source_dir: Path, query_name: str) -> None:
    expected_columns, expected_rows = run_sql(
        source_dir, plain_sql.load_statement(query_name)
    )
    actual_rows = collect_sorted_rows(result_df)
    assert result_df.columns == expected_columns
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(actual_rows, in_order(expected_rows), strict=True):
        if actual != expected:
            assert actual == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected
            )


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    indexed_df = create_local_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(1)
    return [
        result
        for _, result in sorted(
            indexed_df.select("place", column_fn(F.col("value"))).collect()
        )
    ]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file under the directory to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(table: str, *, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to the table, then crash the job with its data files written but uncommitted."""
    original_add_record = Folder.add_record
    commit_counter = count()

    def add_record_or_crash(folder: Folder, name: str, record: dict) -> None:
        if folder.path.endswith(f"/{table}/versions") and next(commit_counter) >= after:
            raise SimulatedCrash(f"Stopped at {table}")
        original_add_record(folder, name, record)

    # Streaming queries wrap the error in a StreamingQueryException.
    with patch.object(Folder, "add_record", add_record_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=f"Stopped at {table}"
        ):
            yield
