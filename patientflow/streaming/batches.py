"""Exactly-once writes of streaming micro-batches to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from patientflow.operators.rows import create_local_df
from patientflow.operators.skipping import filter_by_batch_ids
from patientflow.sinks.folder import Folder
from patientflow.sinks.tables import StoredTable

FIRST_BATCH_ID = 0


def of_same_patients(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return all history rows for the patients in the batch."""
    return filter_by_batch_ids(history, batch, "patient_id")


@dataclass(frozen=True)
class History:
    """A table that accumulates the ``summary`` of each batch. ``related`` selects the rows relevant to a batch."""

    table: StoredTable
    related: Callable[[DataFrame, DataFrame], DataFrame] = of_same_patients
    summary: Callable[[DataFrame], DataFrame] = lambda batch: batch

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch and return it together with the related historical rows."""
        if _is_new_batch(self.table, batch_id):
            self.table.append(self.summary(batch), batch_id=batch_id)
        return (
            self.related(self.table.read(), batch)
            if batch_id > FIRST_BATCH_ID
            else self.table.read()
        )


def run_stream_to_table(
    stream: DataFrame,
    table: StoredTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    *,
    history: History | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply ``transform`` to each batch, append the result to ``table``, and return its rows when the stream ends.

    A batch contains new rows, or updated groups for a streaming aggregation. Each table commits the batch ID
    together with its rows, so a batch that Spark replays after a restart is not applied twice.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if _is_new_batch(table, batch_id):
            table.append(
                transform(history.add(batch, batch_id) if history else batch),
                batch_id=batch_id,
            )
        else:
            # Force evaluation: a streaming aggregation only commits its state when the batch is computed.
            batch.write.format("noop").mode("overwrite").save()

    checkpoint = Folder(table.spark, f"{table.path}/checkpoint")
    if table.exists() and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint.path} is gone, so it is unknown what the table holds. Use a new target."
        )
    writer = stream.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint.path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        process_batch(
            create_local_df(table.spark, [], stream.schema), FIRST_BATCH_ID - 1
        )
    return table.read()


def _is_new_batch(table: StoredTable, batch_id: int) -> bool:
    last_batch_id = table.version().notes.get("batch_id")
    return last_batch_id is None or last_batch_id < batch_id
