"""Spreadsheet tabs, stored as importable CSV files with a header row."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patientflow.operators.joins import left_join_all
from patientflow.operators.ordered import add_row_numbers
from patientflow.sinks.tables import StoredTable
from patientflow.sources.csv_files import (
    DIALECT,
    HEADER_ROW,
    read_csv,
    read_csv_by_header,
    write_csv,
)
from patientflow.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


class Tab(StoredTable):
    """The tab ``name`` in the folder ``workbook``. Columns are resolved by header name, since users may reorder them.

    As in a spreadsheet, null and '' are both written as an empty cell, which string columns read back as ''.
    ``exact`` preserves the distinction, so that editing a tab leaves its other cells unchanged.
    """

    def __init__(
        self, spark: SparkSession, workbook: str, name: str, *, exact: bool = False
    ):
        super().__init__(spark, f"{workbook}/{name}")
        self.name = name
        self.exact = exact

    def publish(self, df: DataFrame, *, keep_if_empty: bool = False) -> int:
        """Overwrite the tab and return the row count. With ``keep_if_empty``, empty input leaves it unchanged."""
        current = self.version()
        layer = self._write_layer(df)
        if layer.rows == 0 and keep_if_empty:
            log.warning("No rows for tab %s; the previous snapshot stays.", self.name)
        else:
            self._commit(current, [layer], layer.schema, {})
            log.info("Published %d rows as tab %s", layer.rows, self.name)
        return layer.rows

    def read_untouched(self) -> DataFrame:
        """Read a freshly published tab by column position, avoiding the cost of scanning its headers."""
        return self._filled(
            read_csv(
                self.spark, self.folders(), StructType.fromJson(self.version().schema)
            )
        )

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        write_csv(rows, folder, quote_empty_text=self.exact)

    def _read_files(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self._filled(read_csv_by_header(self.spark, folders, schema))

    def _filled(self, df: DataFrame) -> DataFrame:
        return df if self.exact else df.fillna("")


class NumberedTab(Tab):
    """A user-edited tab whose rows are read and written with a ``row_no`` column.

    The row number is derived from the row's position in the CSV files rather than stored in them. If the
    numbers have gaps, they are persisted in a sidecar table.
    """

    def __init__(self, spark: SparkSession, workbook: str, name: str):
        super().__init__(spark, workbook, name, exact=True)

    def read(self, version: int | None = None) -> DataFrame:
        snapshot = self.version(version)
        if snapshot.number == 0:
            raise FileNotFoundError(f"{self.path} holds no such version of a tab.")
        folders = [self._location(layer.folder) for layer in snapshot.layers]
        df = read_csv_by_header(
            self.spark,
            folders,
            StructType.fromJson(snapshot.schema),
            numbered_as="row_no",
        )
        if not snapshot.notes.get("row_numbers"):
            return df
        sidecar_df = self.spark.read.parquet(
            self._location(snapshot.notes["row_numbers"])
        ).toDF("row_no", "kept")
        return (
            left_join_all(df, sidecar_df, on="row_no")
            .withColumn("row_no", F.coalesce("kept", "row_no"))
            .drop("kept")
        )

    def replace(self, rows: DataFrame, **notes: object) -> int:
        self.rewrite(rows, rows.drop("row_no").columns, **notes)
        return self.version().layers[0].rows

    def rewrite(
        self, rows: DataFrame, header: Sequence[str], **notes: object
    ) -> DataFrame:
        """Overwrite the tab with the ``header`` columns. Return ``rows`` materialized, to avoid recomputation."""
        rows, (count, *bounds) = materialize_with_metrics(
            rows, F.count("*"), F.min("row_no"), F.max("row_no")
        )
        sidecar_folder = (
            uuid.uuid4().hex
            if count and bounds != [HEADER_ROW + 1, HEADER_ROW + count]
            else None
        )
        if sidecar_folder:
            positions_df = add_row_numbers(rows.select("row_no"), "place", ["row_no"])
            sidecar_df = positions_df.select(
                (F.col("place") + HEADER_ROW).alias("position"), "row_no"
            )
            sidecar_df.write.parquet(self._location(sidecar_folder))
        super().replace(
            rows.orderBy("row_no").select(*header), row_numbers=sidecar_folder, **notes
        )
        return rows

    def unused_folders(self) -> list[str]:
        sidecar_folder = self.version().notes.get("row_numbers")
        return [
            folder
            for folder in super().unused_folders()
            if folder != self._location(sidecar_folder)
        ]


class PagedTab(Tab):
    """A tab too large for one sheet, partitioned into ``page_no=N`` folders with one file per page.

    The input must have ``page_no`` and ``row_no`` columns. Publishing overwrites all pages atomically.
    """

    def publish(self, df: DataFrame, *, keep_if_empty: bool = False) -> int:
        sorted_df = (
            df.repartition("page_no")
            .sortWithinPartitions("page_no", "row_no")
            .drop("row_no")
        )
        return super().publish(sorted_df, keep_if_empty=keep_if_empty)

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        rows.write.partitionBy("page_no").options(
            **DIALECT, emptyValue="", maxRecordsPerFile=0
        ).csv(folder)

    def _read_files(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self._filled(
            read_csv(self.spark, folders, schema, enforceSchema="false")
        )
