"""Source table readers. A ``source`` is a folder, a JDBC URL, ``catalog:<namespace>`` or a ``TableSource``."""

from dataclasses import dataclass
from os import PathLike, fspath
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from patientflow.sinks.folder import Folder
from patientflow.sinks.tables import StoredTable
from patientflow.sinks.tabs import NumberedTab
from patientflow.sources.database import Database
from patientflow.sources.schemas import LEAD_SHEET, LEADS_TAB, Table
from patientflow.workspace import run_concurrently

JDBC_PREFIX, CATALOG_PREFIX = "jdbc:", "catalog:"


class MissingColumnsError(ValueError):
    """A source is missing required columns."""


class TableSource(Protocol):
    """Interface for reading source tables. Sources that support streaming also implement ``read_stream``."""

    def has(self, spark: SparkSession, table: Table) -> bool:
        """Return whether the table exists in the source."""

    def columns(self, spark: SparkSession, table: Table) -> list[str]:
        """Return the table's actual column names in the source."""

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table with exactly its declared columns and types."""


@dataclass(frozen=True)
class TableFolder:
    """A folder with a Parquet file or directory ``<table>.parquet`` for each table.

    A copy of a table stored there by a job (an extract or the edited Leads tab) takes precedence.
    """

    path: str
    files_per_batch: int = 1_000

    def location(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def stored_copy(self, spark: SparkSession, table: Table) -> StoredTable:
        if table.name == LEAD_SHEET.name:
            return NumberedTab(spark, self.path, LEADS_TAB)
        return StoredTable(spark, f"{self.path}/{table.name}")

    def has(self, spark: SparkSession, table: Table) -> bool:
        return (
            self.stored_copy(spark, table).exists()
            or Folder(spark, self.location(table)).has_content()
        )

    def columns(self, spark: SparkSession, table: Table) -> list[str]:
        stored_table = self.stored_copy(spark, table)
        return (
            stored_table.read()
            if stored_table.exists()
            else spark.read.parquet(self.location(table))
        ).columns

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        stored_table = self.stored_copy(spark, table)
        if stored_table.exists():
            return stored_table.read().select(*table.schema.names)
        return spark.read.schema(table.schema).parquet(self.location(table))

    def read_stream(self, spark: SparkSession, table: Table) -> DataFrame:
        if self.stored_copy(spark, table).exists():
            raise TypeError(
                f"{self.path} holds a copy of {table.name}, which is replaced whole and is no stream."
            )
        reader = spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        if Folder(spark, self.location(table)).exists():
            return reader.parquet(self.location(table))
        # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.path}/{{{table.name}.parquet}}")


@dataclass(frozen=True)
class Catalog:
    """Tables or views in the Spark catalog, optionally qualified by ``namespace``."""

    namespace: str | None = None

    def has(self, spark: SparkSession, table: Table) -> bool:
        return spark.catalog.tableExists(self._name(table))

    def columns(self, spark: SparkSession, table: Table) -> list[str]:
        return spark.table(self._name(table)).columns

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        return table.conform(spark.table(self._name(table)))

    def read_stream(self, spark: SparkSession, table: Table) -> DataFrame:
        return table.conform(spark.readStream.table(self._name(table)))

    def _name(self, table: Table) -> str:
        return f"{self.namespace}.{table.name}" if self.namespace else table.name


Source = str | PathLike | TableSource


def open_source(source: Source) -> TableSource:
    if not isinstance(source, str | PathLike):
        return source
    location = fspath(source)
    if location.startswith(JDBC_PREFIX):
        return Database(location)
    if location.startswith(CATALOG_PREFIX):
        return Catalog(location.removeprefix(CATALOG_PREFIX))
    return TableFolder(location.rstrip("/"))


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    return open_source(source).read(spark, table)


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


def read_stream(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read the table as a stream. Validate it first, since a wrong path would silently produce no data."""
    table_source = open_source(source)
    if not hasattr(table_source, "read_stream"):
        raise TypeError(
            f"A {type(table_source).__name__} cannot be read as a stream; use a folder or a catalog."
        )
    require_columns(spark, table_source, table)
    return table_source.read_stream(spark, table)


def require_columns(spark: SparkSession, source: Source, *tables: Table) -> None:
    """Raise if a table is missing a declared column, which a Parquet read would silently fill with nulls."""
    if missing := missing_columns(spark, source, *tables):
        raise MissingColumnsError(
            f"The source lacks these columns: {', '.join(missing)}"
        )


def missing_columns(spark: SparkSession, source: Source, *tables: Table) -> list[str]:
    """Return the declared columns missing from the source, as distinct ``table.column`` names."""
    table_source = open_source(source)
    tables_by_name = {table.name: table for table in tables}

    def get_actual_columns(table: Table) -> set[str]:
        return {
            f"{table.name}.{name.lower()}"
            for name in table_source.columns(spark, table)
        }

    actual_columns = set().union(
        *run_concurrently(spark, get_actual_columns, list(tables_by_name.values()))
    )
    declared_columns = dict.fromkeys(
        f"{table.name}.{name}" for table in tables for name in table.schema.names
    )
    return [column for column in declared_columns if column not in actual_columns]
