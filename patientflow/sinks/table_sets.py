"""Atomic publishing for sets of tables that reference each other."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from patientflow.sinks.folder import Folder
from patientflow.workspace import make_unique_path, run_concurrently

log = logging.getLogger(__name__)


class TableSets:
    """Snapshots of the clinic tables under ``path``. Each is a folder that can be read as a source once published."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._records = Folder(spark, f"{path}/published")

    def write(self, tables: Mapping[str, DataFrame]) -> str:
        """Stage the tables in a new folder that is not visible to readers until published."""
        folder = make_unique_path(self._path, "tables")
        run_concurrently(
            self._spark,
            lambda name: tables[name].write.parquet(f"{folder}/{name}.parquet"),
            list(tables),
        )
        return folder

    def publish(self, folder: str) -> None:
        self._records.add_record(
            f"{self._count() + 1:012}", {"folder": folder.rpartition("/")[2]}
        )
        log.info("The tables in %s are complete.", folder)

    def latest(self) -> str | None:
        """Return the folder of the latest published snapshot, or None if nothing has been published."""
        record = self._records.read_record(f"{self._count():012}")
        return record and f"{self._path}/{record['folder']}"

    def _count(self) -> int:
        return sum(name.endswith(".json") for name in self._records.names())
