"""Versioned, file-based tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job can leave a partial table. Here every write
goes to a new folder under ``data/`` and becomes visible once a numbered commit record under ``versions/``
references it. Concurrent writers are not supported. Superseded folders are retained for active readers;
``unused_folders`` lists them.
"""

import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patientflow.operators.joins import anti_join
from patientflow.operators.rows import create_local_df, union_by_name
from patientflow.sinks.folder import Folder

log = logging.getLogger(__name__)

MOST_LAYERS = 16
# Compact a layer only once all newer layers total this fraction of its rows, so large layers are rarely rewritten.
RIVAL_SHARE = 0.25


@dataclass(frozen=True)
class Layer:
    """Data files from one write: their folder under ``data/``, JSON schema and optional row count."""

    folder: str
    schema: dict[str, Any]
    rows: int | None = None


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` holds job metadata that is committed with the data and inherited by later versions."""

    number: int = 0
    layers: Sequence[Layer] = ()
    schema: dict[str, Any] | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A versioned Parquet table that supports overwrite and append.

    Each file is sorted by ``sorted_by``, which enables data skipping for filters on the leading sort column.
    """

    def __init__(self, spark: SparkSession, path: str, sorted_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self._sorted_by = list(sorted_by)
        self._versions = Folder(spark, f"{path}/versions")

    def version(self, number: int | None = None) -> Version:
        """Return the given version (default: latest), or version 0 if it does not exist."""
        record = self._versions.read_record(
            _format_record_name(self._latest_number() if number is None else number)
        )
        if record is None:
            return Version()
        return Version(
            **{**record, "layers": [Layer(**layer) for layer in record["layers"]]}
        )

    def exists(self) -> bool:
        return self._versions.has_record(_format_record_name(1))

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table with this schema if the table does not exist."""
        if not self.exists():
            self.replace(create_local_df(self.spark, [], schema))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version (default: latest). Later writes don't affect the returned DataFrame."""
        snapshot = self.version(version)
        if snapshot.number == 0:
            raise FileNotFoundError(f"{self.path} holds no such version of a table.")
        schema = StructType.fromJson(snapshot.schema)
        return (
            self._combine(snapshot.layers, schema)
            if snapshot.layers
            else create_local_df(self.spark, [], schema)
        )

    def replace(self, rows: DataFrame, **notes: Any) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        current = self.version()
        layer = self._write_layer(rows)
        self._commit(current, [layer], layer.schema, notes)
        return layer.rows

    def append(self, rows: DataFrame, **notes: Any) -> int:
        """Append ``rows`` and return the number of rows written.

        The table adopts the new schema: existing rows are cast to it on read, with nulls in added columns.
        """
        current = self.version()
        layers = self._compacted(current)
        new_layer = self._write_layer(rows)
        self._commit(
            current,
            [*layers, new_layer] if new_layer.rows else layers,
            new_layer.schema,
            notes,
        )
        return new_layer.rows

    def append_new(
        self, rows: DataFrame, key: str, *, among: Column | str = "true"
    ) -> int:
        """Idempotently append the rows whose key is not already in the table.

        ``among`` is a predicate that prunes the scan of existing rows. All incoming keys must satisfy it.
        """
        return self.append(
            anti_join(rows, self.read().filter(among), key) if self.exists() else rows
        )

    def folders(self) -> list[str]:
        """Return the data folders of the latest version."""
        return [self._location(layer.folder) for layer in self.version().layers]

    def unused_folders(self) -> list[str]:
        """Return folders from superseded or uncommitted writes. They are safe to delete while no job is running."""
        used = {layer.folder.partition("/")[0] for layer in self.version().layers}
        return [
            self._location(name)
            for name in Folder(self.spark, f"{self.path}/data").names()
            if name not in used
        ]

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, to avoid listing a long history. Versions are contiguous."""

        def is_unused(number: int) -> bool:
            return not self._versions.has_record(_format_record_name(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _compacted(self, current: Version) -> Sequence[Layer]:
        """Return the version's layers, compacting the newest into one if the layer limit has been reached."""
        sizes = [layer.rows for layer in current.layers]
        if len(sizes) < MOST_LAYERS:
            return current.layers
        candidates = (
            i
            for i, size in enumerate(sizes[:-1])
            if sum(sizes[i + 1 :]) >= size * RIVAL_SHARE
        )
        start = next(candidates, len(sizes) - 2)
        merged_df = self._combine(
            current.layers[start:], StructType.fromJson(current.schema)
        )
        return [*current.layers[:start], self._write_layer(merged_df.hint("rebalance"))]

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _read_files(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _write_layer(self, rows: DataFrame) -> Layer:
        folder = uuid.uuid4().hex
        observation = Observation()
        if self._sorted_by:
            rows = rows.sortWithinPartitions(*self._sorted_by)
        self._write_files(
            rows.observe(observation, F.count("*").alias("rows")),
            self._location(folder),
        )
        log.info("Wrote %d rows to %s", observation.get["rows"], self._location(folder))
        return Layer(
            folder, rows.schema.toNullable().jsonValue(), observation.get["rows"]
        )

    def _combine(self, layers: Sequence[Layer], schema: StructType) -> DataFrame:
        paths_by_schema = defaultdict(list)
        for layer in layers:
            paths_by_schema[StructType.fromJson(layer.schema)].append(
                self._location(layer.folder)
            )
        return union_by_name(
            _align_to_schema(self._read_files(paths, file_schema), schema)
            for file_schema, paths in paths_by_schema.items()
        )

    def _commit(
        self,
        current: Version,
        layers: Sequence[Layer],
        schema: dict[str, Any],
        notes: dict[str, Any],
    ) -> None:
        next_version = Version(
            current.number + 1, list(layers), schema, {**current.notes, **notes}
        )
        self._versions.add_record(
            _format_record_name(next_version.number), asdict(next_version)
        )

    def _location(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"


class KeyedTable(StoredTable):
    """A merge-on-read table in which new rows replace all existing rows with the same key.

    ``append`` is an upsert: it writes only the incoming rows, and reads resolve each key to its latest layer.
    A row matching ``deleted_if`` is a tombstone for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        deleted_if: Column | None = None,
    ):
        super().__init__(spark, path, sorted_by=keys)
        self.keys = list(keys)
        self._deleted_if = deleted_if

    def read(self, version: int | None = None) -> DataFrame:
        df = super().read(version)
        return df if self._deleted_if is None else df.filter(~self._deleted_if)

    def read_unmerged(self, numbered_as: str) -> DataFrame:
        """Read all stored rows, including superseded ones, without a shuffle.

        The ``numbered_as`` column holds the layer index. For each key, the rows with the highest index are current.
        """
        snapshot, read_layers = self.version(), super()._combine
        layer_dfs = [
            read_layers([layer], StructType.fromJson(snapshot.schema))
            for layer in snapshot.layers
        ] or [self.read()]
        return union_by_name(
            df.withColumn(numbered_as, F.lit(index))
            for index, df in enumerate(layer_dfs)
        )

    def _combine(self, layers: Sequence[Layer], schema: StructType) -> DataFrame:
        read_layers = super()._combine
        base_df, *delta_dfs = (read_layers([layer], schema) for layer in layers)
        if not delta_dfs:
            return base_df
        changes_df = union_by_name(
            df.withColumn("_age", F.lit(age))
            for age, df in enumerate(reversed(delta_dfs))
        )
        ranked_df = changes_df.withColumn(
            "_rank", F.rank().over(Window.partitionBy(*self.keys).orderBy("_age"))
        )
        latest_df = ranked_df.filter("_rank = 1").drop("_age", "_rank")
        return anti_join(base_df, changes_df, self.keys, match_nulls=True).unionByName(
            latest_df
        )


class SlicedTable(StoredTable):
    """A date-partitioned table that supports overwriting individual partitions without rewriting the others."""

    def __init__(self, spark: SparkSession, path: str, sliced_by: str):
        super().__init__(spark, path)
        self.sliced_by = sliced_by

    def slices(self) -> set[str]:
        """Return the partition values as ISO date strings."""
        return {_get_partition_value(layer) for layer in self.version().layers}

    def replace(self, rows: DataFrame, **notes: Any) -> int:
        return self.replace_slices(rows, self.slices(), **notes)

    def append(self, rows: DataFrame, **notes: Any) -> int:
        return self.replace_slices(rows, (), **notes)

    def replace_slices(
        self, rows: DataFrame, stale_dates: Collection[date | str], **notes: Any
    ) -> int:
        """Atomically drop the partitions for ``stale_dates`` and insert ``rows``."""
        current = self.version()
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        new_layer = self._write_layer(rows.hint("rebalance", self.sliced_by))
        names = Folder(self.spark, self._location(new_layer.folder)).names()
        added = [
            Layer(f"{new_layer.folder}/{name}", new_layer.schema)
            for name in names
            if "=" in name
        ]
        retained = [
            layer
            for layer in current.layers
            if _get_partition_value(layer) not in set(map(str, stale_dates))
        ]
        self._commit(
            current,
            sorted(retained + added, key=_get_partition_value),
            new_layer.schema,
            notes,
        )
        return new_layer.rows

    def unused_folders(self) -> list[str]:
        used = set(self.folders())
        base_paths = sorted({folder.rpartition("/")[0] for folder in used})
        partition_paths = [
            f"{base}/{name}"
            for base in base_paths
            for name in Folder(self.spark, base).names()
            if "=" in name
        ]
        return super().unused_folders() + [
            folder for folder in partition_paths if folder not in used
        ]

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        rows.write.partitionBy(self.sliced_by).parquet(folder)

    def _read_files(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths_by_base = defaultdict(list)
        for folder in folders:
            paths_by_base[folder.rpartition("/")[0]].append(folder)
        return union_by_name(
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
            for base_path, partition_paths in paths_by_base.items()
        )


def _format_record_name(number: int) -> str:
    return f"{number:012}"


def _get_partition_value(layer: Layer) -> str:
    return layer.folder.rpartition("=")[2]


def _align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    if rows.schema == schema:
        return rows
    source_columns = {name: rows[name] for name in rows.columns}
    return rows.select(
        *(
            source_columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )
