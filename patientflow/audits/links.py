"""Referential integrity checks for the clinic tables, whose foreign keys the database doesn't enforce."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.numbers import null_to_zero
from patientflow.operators.rows import union_by_name
from patientflow.sources import schemas
from patientflow.sources.schemas import APPOINTMENTS, CSR_TERMS, PLANS, Table
from patientflow.sources.tables import Source, read_table


class KeyColumn(NamedTuple):
    table: Table
    column: str


# Maps each join key used by the reports to the foreign keys that reference it.
FOREIGN_KEYS = {
    KeyColumn(schemas.REGISTRATIONS, "patient_id"): (
        KeyColumn(PLANS, "patient_id"),
        KeyColumn(APPOINTMENTS, "patient_id"),
        KeyColumn(CSR_TERMS, "patientid"),
        KeyColumn(schemas.PRESCRIPTIONS, "patient_id"),
        KeyColumn(schemas.DIAGNOSES, "patient_id"),
        KeyColumn(schemas.SESSIONS, "patient_id"),
        KeyColumn(schemas.FEEDBACK, "patient_id"),
    ),
    KeyColumn(PLANS, "patient_rpp_id"): (
        KeyColumn(APPOINTMENTS, "patient_rpp_id"),
        KeyColumn(schemas.ASSIGNMENTS, "patient_rpp_id"),
    ),
    KeyColumn(PLANS, "_id"): (KeyColumn(CSR_TERMS, "rppobjectid"),),
    KeyColumn(APPOINTMENTS, "_id"): (KeyColumn(CSR_TERMS, "appointmentobjectid"),),
}


def source_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values in every foreign key that the reports rely on."""
    return union_by_name(
        _audit_foreign_keys(spark, source, key, fks)
        for key, fks in FOREIGN_KEYS.items()
    )


def _audit_foreign_keys(
    spark: SparkSession,
    source: Source,
    parent_key: KeyColumn,
    foreign_keys: Sequence[KeyColumn],
) -> DataFrame:
    """Audit all foreign keys of one parent key by counting their values together, with one shuffle and no join."""
    key_values = union_by_name(
        read_table(spark, source, table).select(
            F.col(column).alias("value"), F.lit(table.name).alias("table_name")
        )
        for table, column in (parent_key, *foreign_keys)
    )
    value_counts = key_values.groupBy("value").agg(
        *(
            F.count_if(F.col("table_name") == table.name).alias(table.name)
            for table, _ in (parent_key, *foreign_keys)
        )
    )
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & (F.col(parent_key.table.name) == 0)

    def build_metrics(foreign_key: KeyColumn) -> Column:
        row_count = F.col(foreign_key.table.name)
        return F.struct(
            F.lit(foreign_key.table.name).alias("table_name"),
            F.lit(foreign_key.column).alias("column_name"),
            null_to_zero(F.sum(row_count)).alias("row_count"),
            null_to_zero(F.sum(F.when(is_null, row_count))).alias("null_rows"),
            null_to_zero(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
            F.count_if(is_orphan & (row_count > 0)).alias("orphan_keys"),
        )

    return value_counts.agg(
        F.array(*map(build_metrics, foreign_keys)).alias("links")
    ).select(F.inline("links"))
