"""Shared storage for intermediate results, and helpers for running Spark actions concurrently."""

import atexit
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from tempfile import TemporaryDirectory
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from patientflow.sinks.folder import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Falls back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = TemporaryDirectory(prefix="patientflow-", ignore_cleanup_errors=True)
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if not checkpoint_dir or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output folder: ``target`` if given, or a new path in shared storage for a trial run."""
    return (
        target.rstrip("/")
        if target
        else make_unique_path(get_shared_folder(spark), "patientflow")
    )


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary folder in shared storage, deleted by ``drop`` or when Spark exits."""

    def __init__(self, spark: SparkSession):
        self.path = resolve_target_folder(spark, None)
        self._files, self._made = resolve_hadoop_path(spark, self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def drop(self) -> None:
        """Delete the folder. Call only when nothing will read from it again."""
        self._files.cancelDeleteOnExit(self._made)
        self._files.delete(self._made, True)


class ScratchTable(ScratchFolder):
    """A temporary Parquet table. ``totals`` holds the ``metrics`` observed on write. Shuffle files are freed immediately."""

    def __init__(self, rows: DataFrame, *metrics: Column):
        spark = rows.sparkSession
        super().__init__(spark)
        observed, get_metrics = _observe_metrics(rows, metrics)
        with _temporarily_enable(spark, SHUFFLE_CLEANUP_SETTING):
            observed.write.parquet(f"{self.path}/rows", compression="zstd")
        self.rows = spark.read.schema(rows.schema).parquet(f"{self.path}/rows")
        self.totals = get_metrics()


def materialize(rows: DataFrame, *, as_table: bool = False) -> DataFrame:
    """Compute ``rows`` once and write the result to shared storage, so it survives executor loss.

    A checkpoint is fastest, but retains Spark's size estimate. Iterative self-joins square that estimate until
    the arithmetic alone stalls the planner, so they need ``as_table``, which uses the actual size.
    A table is also compressed and supports column pruning.
    """
    if as_table:
        return ScratchTable(rows).rows
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column, as_table: bool = False
) -> tuple[DataFrame, tuple]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observed, get_metrics = _observe_metrics(rows, metrics)
    return materialize(observed, as_table=as_table), get_metrics()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Every item is attempted; the first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def _observe_metrics(
    rows: DataFrame, metrics: Sequence[Column]
) -> tuple[DataFrame, Callable[[], tuple]]:
    """Return the observed DataFrame and a function that gets the metric values after an action has run."""
    if not metrics:
        return rows, tuple
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(f"total_{n}") for n, metric in enumerate(metrics))
    )
    return observed, lambda: tuple(observation.get.values())


@contextmanager
def _temporarily_enable(spark: SparkSession, name: str) -> Iterator[None]:
    """Enable a boolean Spark config within the context. Only the thread that changed it restores it."""
    if spark.conf.get(name).lower() == "true":
        yield
        return
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, "false")
