"""Source validation, formatting and publishing logic shared by the four reports."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patientflow.sinks.tabs import Tab
from patientflow.sources.schemas import Table
from patientflow.sources.tables import Source, read_tables, require_columns
from patientflow.workspace import resolve_target_folder


@dataclass(frozen=True)
class Report:
    """A report definition. ``build`` takes ``tables`` in order plus the as-of date; ``format`` converts rows to cells.

    ``tables`` declares only the required columns. ``day`` is the name of the report's date column.
    """

    tab: str
    day: str
    tables: tuple[Table, ...]
    build: Callable[..., DataFrame]
    format: Callable[[DataFrame], DataFrame]
    keep_if_empty: bool = False

    def rows(self, spark: SparkSession, source: Source, today: date) -> DataFrame:
        return self.build(*read_tables(spark, source, *self.tables), today)

    def publish(self, cells: DataFrame, workbook: str) -> int:
        return Tab(cells.sparkSession, workbook, self.tab).publish(
            cells, keep_if_empty=self.keep_if_empty
        )

    def sync(
        self, spark: SparkSession, source: Source, target: str | None, today: date
    ) -> DataFrame:
        """Publish the report and return its cells as read back from the tab."""
        require_columns(spark, source, *self.tables)
        workbook = resolve_target_folder(spark, target)
        cells = self.format(self.rows(spark, source, today))
        return (
            Tab(spark, workbook, self.tab).read_untouched()
            if self.publish(cells, workbook)
            else cells.limit(0)
        )
