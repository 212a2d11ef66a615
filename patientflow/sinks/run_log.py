"""Step checkpoints that let an interrupted job resume without rerunning completed steps."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from patientflow.sinks.folder import Folder


class RunLog:
    """Tracks completed steps for run ``run_id`` of the job that writes to ``target``."""

    def __init__(self, spark: SparkSession, target: str, run_id: str):
        self._records = Folder(spark, f"{target}/runs/{run_id}")

    def once(self, step: str, step_fn: Callable[[], dict[str, Any]]) -> dict[str, Any]:
        """Execute the step unless it already completed in this run, and return its recorded result.

        ``step_fn`` must be idempotent: it runs again if the job is interrupted before the result is recorded.
        """
        result = self._records.read_record(step)
        if result is None:
            result = step_fn()
            self._records.add_record(step, result)
        return result
