"""Deduplicate patients who registered more than once into a single record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.text import is_non_empty
from patientflow.operators.components import find_component_roots
from patientflow.operators.joins import lookup, left_join_all
from patientflow.operators.rows import union_by_name
from patientflow.patients.duplicates import duplicate_patients
from patientflow.sinks.table_sets import TableSets
from patientflow.sources.schemas import (
    APPOINTMENTS,
    PATIENT_COLUMNS,
    PLANS,
    REGISTRATIONS,
    SESSIONS,
    Table,
)
from patientflow.sources.tables import Source, read_table, require_columns
from patientflow.workspace import materialize, resolve_target_folder

# Backfilled on the surviving record from the patient's earliest registration with a non-empty value.
BACKFILL_COLUMNS = ("gender_name", "lead_source", "marketing_person_name")
COUNTED_TABLES = {"appointments": APPOINTMENTS, "plans": PLANS, "sessions": SESSIONS}


def patient_merge_apply(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Merge duplicate patients into their surviving record, in a copy of the tables that reference patients.

    Also writes ``patient_survivors``, which maps every registered id to its survivor. Returns one summary row
    per survivor.
    """
    require_columns(spark, source, REGISTRATIONS, *PATIENT_COLUMNS)
    # Every edge points to a lower id, so the root of each connected component is its lowest id.
    survivor_mapping = find_component_roots(
        duplicate_patients(spark, source), "patient_id", "duplicate_of"
    )

    def with_survivor(df: DataFrame, column: str) -> DataFrame:
        joined = lookup(df, survivor_mapping.toDF(column, "survivor"), column)
        return joined.withColumn("survivor", F.coalesce("survivor", column))

    def remap_patient_ids(table: Table, column: str) -> DataFrame:
        df = with_survivor(read_table(spark, source, table), column)
        return df.withColumn(column, F.col("survivor")).select(*table.schema.names)

    def count_rows_by_patient(table: Table, column: str) -> DataFrame:
        counts = (
            read_table(spark, source, table)
            .groupBy(F.col(column).alias("patient_id"))
            .count()
        )
        return counts.withColumn("table", F.lit(table.name))

    registrations = materialize(
        with_survivor(read_table(spark, source, REGISTRATIONS), "patient_id")
    )
    survivors = materialize(_build_surviving_records(registrations))
    table_sets = TableSets(spark, resolve_target_folder(spark, target))
    tables = {
        table.name: remap_patient_ids(table, column)
        for table, column in PATIENT_COLUMNS.items()
    }
    tables[REGISTRATIONS.name] = REGISTRATIONS.conform(survivors)
    tables["patient_survivors"] = registrations.select("patient_id", "survivor")
    table_sets.publish(table_sets.write(tables))

    counts = with_survivor(
        union_by_name(count_rows_by_patient(*ref) for ref in PATIENT_COLUMNS.items()),
        "patient_id",
    )
    conditions = {
        name: F.col("table") == table.name for name, table in COUNTED_TABLES.items()
    }
    conditions["moved_rows"] = F.col("patient_id") != F.col("survivor")
    totals = counts.groupBy("survivor").agg(
        *(F.sum(F.when(cond, F.col("count"))) for cond in conditions.values())
    )
    summary = left_join_all(
        survivors, totals.toDF("patient_id", *conditions), on="patient_id"
    )
    return summary.select(
        "patient_id", "records", *BACKFILL_COLUMNS, *conditions
    ).fillna(0)


def _build_surviving_records(registrations: DataFrame) -> DataFrame:
    earliest_values = (
        F.min_by(name, F.when(is_non_empty(F.col(name)), F.col("patient_id")))
        for name in BACKFILL_COLUMNS
    )
    merged = (
        registrations.groupBy("survivor")
        .agg(F.count("*"), *earliest_values)
        .toDF("patient_id", "records", *BACKFILL_COLUMNS)
    )
    return registrations.drop(*BACKFILL_COLUMNS).join(merged, "patient_id")
