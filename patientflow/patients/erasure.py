"""Copy the clinic tables with selected patients' data erased."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.text import starts_or_ends_with
from patientflow.operators.joins import flag_listed, semi_join, filter_not_null
from patientflow.operators.rows import create_local_df, union_by_name
from patientflow.rules import TEST_NAME_MARKER
from patientflow.sinks.folder import Folder
from patientflow.sinks.table_sets import TableSets
from patientflow.sources.schemas import (
    APPOINTMENTS,
    ASSIGNMENTS,
    CLINIC_TABLES,
    CSR_TERMS,
    PATIENT_COLUMNS,
    PLANS,
    REGISTRATIONS,
    Table,
)
from patientflow.sources.tables import Source, read_table, require_columns
from patientflow.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_target_folder,
)

PATIENT_ID_COLUMNS = {REGISTRATIONS: "patient_id", **PATIENT_COLUMNS}
SUMMARY_SCHEMA = "table_name string, rows_before bigint, erased bigint, unlinked bigint, rows_after bigint"


def patient_erasure(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    patients: str | DataFrame | None = None,
) -> DataFrame:
    """Copy the nine clinic tables, excluding ``patients`` (test records by default) and all rows referencing them.

    ``patients`` is a DataFrame or Parquet path with a ``patient_id`` column. The target must be new or contain an
    erasure of the same patients, since files from any other copy would still contain their rows.
    """
    require_columns(spark, source, *CLINIC_TABLES)
    if patients is None:
        is_test = starts_or_ends_with(F.col("patient_name"), TEST_NAME_MARKER)
        patients = read_table(spark, source, REGISTRATIONS).filter(is_test)
    elif isinstance(patients, str):
        patients = spark.read.parquet(patients)
    ids = (
        filter_not_null(patients, "patient_id")
        .select(F.col("patient_id").cast("bigint"))
        .distinct()
    )
    ids, (digest,) = materialize_with_metrics(
        ids, F.bit_xor(F.xxhash64("patient_id")), as_table=True
    )
    folder = Folder(spark, resolve_target_folder(spark, target))
    if all(name.startswith(".") for name in folder.names()):
        folder.add_record("erasure", {"patients": digest})
    if folder.read_record("erasure") != {"patients": digest}:
        raise FileExistsError(
            f"{folder.path} may hold rows of these patients. Use a new target."
        )

    flagged = _flag_rows_for_erasure(
        {table: read_table(spark, source, table) for table in CLINIC_TABLES}, ids
    )
    metrics = [
        F.count("*").alias("before"),
        *(F.count_if(flag).alias(flag) for flag in ("erased", "unlinked")),
    ]
    observations = {table: Observation() for table in flagged}
    retained = {
        table.name: table.conform(
            df.observe(observations[table], *metrics).filter("NOT erased")
        )
        for table, df in flagged.items()
    }
    table_sets = TableSets(spark, folder.path)
    snapshot = table_sets.write(retained)
    referenced_ids = union_by_name(
        read_table(spark, snapshot, table).select(column).toDF("patient_id")
        for table, column in PATIENT_ID_COLUMNS.items()
    )
    if not semi_join(referenced_ids, ids, "patient_id").isEmpty():
        raise RuntimeError(
            f"A row in {snapshot} names an erased patient; the copy was not published."
        )
    table_sets.publish(snapshot)
    counts = {table.name: observations[table].get.values() for table in flagged}
    return create_local_df(
        spark,
        [
            (name, total, erased, unlinked, total - erased)
            for name, (total, erased, unlinked) in counts.items()
        ],
        SUMMARY_SCHEMA,
    )


def _flag_rows_for_erasure(
    tables: Mapping[Table, DataFrame], ids: DataFrame
) -> dict[Table, DataFrame]:
    """Add ``erased`` and ``unlinked`` flags to each table, and null out appointments' references to erased plans.

    A reference is cleared only if no retained plan has the same plan number.
    """
    flagged = {
        table: flag_listed(tables[table], ids.toDF(column), column, "erased")
        for table, column in PATIENT_ID_COLUMNS.items()
    }
    for table, foreign_key in (
        (PLANS, "rppobjectid"),
        (APPOINTMENTS, "appointmentobjectid"),
    ):
        erased_keys = semi_join(tables[table], ids, "patient_id").select(
            F.col("_id").alias(foreign_key)
        )
        terms = flag_listed(flagged[CSR_TERMS], erased_keys, foreign_key, "follows")
        flagged[CSR_TERMS] = terms.withColumn(
            "erased", F.col("erased") | F.col("follows")
        ).drop("follows")
    erased_plans = materialize(
        flagged[PLANS]
        .groupBy("patient_rpp_id")
        .agg(F.bool_and("erased").alias("gone"))
        .filter("gone")
    )
    flagged[ASSIGNMENTS] = flag_listed(
        tables[ASSIGNMENTS], erased_plans, "patient_rpp_id", "erased"
    )
    flagged = {
        table: df.withColumn("unlinked", F.lit(False)) for table, df in flagged.items()
    }
    is_plan_erased = F.col("is_retired")
    flagged[APPOINTMENTS] = flag_listed(
        flagged[APPOINTMENTS], erased_plans, "patient_rpp_id", "is_retired"
    ).withColumns(
        {
            "unlinked": is_plan_erased & ~F.col("erased"),
            "patient_rpp_id": F.when(~is_plan_erased, F.col("patient_rpp_id")),
        }
    )
    return flagged
