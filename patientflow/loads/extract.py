"""Extract a validated copy of the clinic tables so that reports don't repeatedly query the live database."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patientflow.operators.rows import create_local_df
from patientflow.rules import DEFAULT_TODAY
from patientflow.sinks.run_log import RunLog
from patientflow.sources.schemas import CLINIC_TABLES, Table
from patientflow.sources.tables import Source, TableFolder, read_table, require_columns
from patientflow.workspace import run_concurrently, resolve_target_folder

ALL_ROWS = "all rows"


def source_tables_extract(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
    run_id: str | None = None,
) -> DataFrame:
    """Run a full extract of the nine clinic tables and return row and null counts for every extracted column.

    Nothing is written unless all tables have their required columns. Rerunning with the same ``run_id``
    (by default, the date) copies only unfinished tables. Counts are collected during the write.
    The target can then be used as the source for other jobs.
    """
    require_columns(spark, source, *CLINIC_TABLES)
    target_folder = TableFolder(resolve_target_folder(spark, target))
    run_log = RunLog(spark, target_folder.path, run_id or today.isoformat())

    def copy_table(table: Table) -> dict[str, int]:
        observation = Observation()
        counts = [
            F.count("*").alias(ALL_ROWS),
            *(F.count(name).alias(name) for name in table.schema.names),
        ]
        target_folder.stored_copy(spark, table).replace(
            read_table(spark, source, table).observe(observation, *counts)
        )
        return observation.get

    def extract_table(table: Table) -> list[tuple]:
        counts = run_log.once(table.name, lambda: copy_table(table))
        return [
            (table.name, name, counts[ALL_ROWS], counts[ALL_ROWS] - counts[name])
            for name in table.schema.names
        ]

    stats = [
        row
        for table_stats in run_concurrently(spark, extract_table, CLINIC_TABLES)
        for row in table_stats
    ]
    return create_local_df(
        spark,
        stats,
        "table_name string, column_name string, row_count bigint, null_count bigint",
    )
