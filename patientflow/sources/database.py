"""Partitioned JDBC reads from the clinic database."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from numbers import Number

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, SparkSession

from patientflow.sources.schemas import CLINIC_TABLES, Table

READ_PROPERTIES = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
# SQLSTATE class for a missing table or insufficient privileges.
ACCESS_ERROR_SQLSTATE_CLASS = "42"


@dataclass(frozen=True)
class Database:
    """A JDBC source for the clinic's tables. The driver jar must be on Spark's classpath.

    ``properties`` are JDBC options such as ``user`` and ``password``. ``connections`` limits the read
    parallelism per table. ``renamed`` maps the database's column names to the declared ones where they differ.

    Every scan queries the database, so extract the tables once with ``source_tables_extract`` for heavy use.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "public"
    connections: int = 16
    renamed: Mapping[str, str] = field(default_factory=dict)

    def has(self, spark: SparkSession, table: Table) -> bool:
        """Return whether this user can read the table. The Leads tab and CRM responses are not in the database."""
        try:
            return table.name in (
                clinic_table.name for clinic_table in CLINIC_TABLES
            ) and bool(self.columns(spark, table))
        except (Py4JJavaError, CapturedException) as error:
            if any(
                state.startswith(ACCESS_ERROR_SQLSTATE_CLASS)
                for state in _iter_sql_states(error)
            ):
                return False
            raise

    def columns(self, spark: SparkSession, table: Table) -> list[str]:
        return self._scan(spark, self._qualified(table)).columns

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        return table.conform(
            self._scan(spark, self._qualified(table), self._parts(spark, table))
        )

    def _parts(self, spark: SparkSession, table: Table) -> list[str] | None:
        """Build one index-friendly range predicate per connection.

        Every row matches exactly one predicate, including rows written after the boundaries were computed.
        """
        source_names = {
            declared_name: source_name
            for source_name, declared_name in self.renamed.items()
        }
        column = _quote(source_names.get(table.split_by, table.split_by))
        bounds = table.split_by in self.columns(spark, table) and self._quantiles(
            spark, self._qualified(table), column
        )
        if not bounds:
            return None
        inner_predicates = [
            f"{column} > {start} AND {column} <= {end}"
            for start, end in pairwise(bounds)
        ]
        return [
            f"{column} <= {bounds[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} > {bounds[-1]}",
        ]

    def _quantiles(self, spark: SparkSession, relation: str, column: str) -> list[str]:
        """Return the column's quantiles as SQL literals, giving evenly sized partitions despite outliers."""
        (count,) = self._scan(
            spark, f"(SELECT COUNT({column}) AS known FROM {relation}) counted"
        ).first()
        ordered_sql = f"SELECT {column} FROM {relation} WHERE {column} IS NOT NULL ORDER BY {column}"
        numbered_sql = f"SELECT {column}, ROW_NUMBER() OVER () AS place FROM ({ordered_sql}) ordered"
        is_boundary = (
            f"MOD(place, {count // self.connections + 1}) = 0 AND place < {count}"
        )
        bounds = self._scan(
            spark,
            f"(SELECT {column} FROM ({numbered_sql}) numbered WHERE {is_boundary}) cuts",
        ).collect()
        return [
            str(bound) if isinstance(bound, Number) else _quote(str(bound), "'")
            for (bound,) in sorted(set(bounds))
        ]

    def _scan(
        self, spark: SparkSession, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {**READ_PROPERTIES, **self.properties}
        df = spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )
        return df.withColumnsRenamed(dict(self.renamed))

    def _qualified(self, table: Table) -> str:
        return f"{_quote(self.schema)}.{_quote(table.name)}"


def _iter_sql_states(error: Py4JJavaError | CapturedException) -> Iterator[str]:
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error._origin
    while cause is not None:
        if "getSQLState" in dir(cause):
            yield cause.getSQLState() or ""
        cause = cause.getCause()


def _quote(text: str, quote_char: str = '"') -> str:
    return quote_char + text.replace(quote_char, 2 * quote_char) + quote_char
