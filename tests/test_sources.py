import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patientflow.sources.csv_files import HeaderError, read_csv_by_header
from patientflow.sources.database import Database
from patientflow.sources.schemas import DIAGNOSES, PRESCRIPTIONS, SESSIONS, Table
from patientflow.sources.tables import (
    MissingColumnsError,
    open_source,
    read_stream,
    read_table,
    require_columns,
)
from patientflow.streaming.sessions import stream_daily_attendance
from tests.support import assert_matches_sql, collect_sorted_rows

EXPORT_SCHEMA = "id bigint, note string"


def test_require_columns_reports_missing_column_names(spark, tmp_path):
    pq.write_table(
        pa.table({"PATIENT_ID": [1], "suggest_rpp": [True]}),
        tmp_path / "patient_prescription.parquet",
    )
    with pytest.raises(
        MissingColumnsError,
        match=r": patient_prescription.prescription_id, \S+.date_created$",
    ):
        require_columns(spark, tmp_path, PRESCRIPTIONS)


def test_read_stream_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_stream(spark, tmp_path, SESSIONS)


def test_stream_preserves_partition_columns(spark, awkward, tmp_path):
    read_table(spark, awkward, SESSIONS).write.partitionBy("is_absent").parquet(
        f"{tmp_path}/{SESSIONS.name}.parquet"
    )
    assert_matches_sql(
        stream_daily_attendance(spark, tmp_path), awkward, "stream_daily_attendance"
    )


def test_catalog_table_is_cast_to_declared_schema(spark, awkward):
    sessions_df = read_table(spark, awkward, SESSIONS)
    mismatched_schema_df = sessions_df.withColumns(
        {
            "patient_id": sessions_df.patient_id.cast("string"),
            "extra": sessions_df.is_absent,
        }
    )
    mismatched_schema_df.createOrReplaceGlobalTempView(SESSIONS.name)
    catalog = open_source("catalog:global_temp")
    assert collect_sorted_rows(
        read_table(spark, catalog, SESSIONS)
    ) == collect_sorted_rows(sessions_df)
    assert catalog.has(spark, SESSIONS) and not catalog.has(spark, PRESCRIPTIONS)


def create_in_memory_database(df: DataFrame, table: Table) -> str:
    """Write `df` to an in-memory Derby database and return its JDBC URL. Derby ships with Spark and opens no port."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    df.write.jdbc(url, f'"public"."{table.name}"')
    return url


@pytest.mark.parametrize(
    "table", [PRESCRIPTIONS, SESSIONS], ids=["split by id", "split by time"]
)
def test_partitioned_jdbc_read_returns_all_rows(spark, awkward, table):
    source_df = read_table(spark, awkward, table)
    url = create_in_memory_database(
        source_df.withColumnRenamed("date_created", "entered"), table
    )
    database = Database(url, connections=4, renamed={"entered": "date_created"})
    require_columns(spark, database, table)
    result_df = read_table(spark, database, table)
    assert result_df.rdd.getNumPartitions() == 4
    assert result_df.dtypes == source_df.dtypes
    assert collect_sorted_rows(result_df) == collect_sorted_rows(source_df)


def test_outlier_ids_do_not_skew_jdbc_partitions(spark, source):
    ids = [*range(160), -7, 10**15, None]
    source_df = read_table(
        spark,
        source({DIAGNOSES: [{"patient_id": patient_id} for patient_id in ids]}),
        DIAGNOSES,
    )
    partition_sizes_df = (
        read_table(spark, create_in_memory_database(source_df, DIAGNOSES), DIAGNOSES)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert collect_sorted_rows(
        partition_sizes_df.agg(F.sum("count"), F.max("count"))
    ) == [(len(ids), 12)]


def test_jdbc_read_returns_all_rows_when_partition_column_is_all_null(spark, source):
    source_df = read_table(spark, source({SESSIONS: [{"patient_id": 1}]}), SESSIONS)
    assert collect_sorted_rows(
        read_table(spark, create_in_memory_database(source_df, SESSIONS), SESSIONS)
    ) == collect_sorted_rows(source_df)


def test_reads_database_with_subset_of_tables_and_columns(spark, awkward):
    projected_table = PRESCRIPTIONS.only("patient_id", "suggest_rpp")
    source_df = read_table(spark, awkward, projected_table)
    database = Database(create_in_memory_database(source_df, projected_table))
    assert database.has(spark, projected_table) and not database.has(spark, SESSIONS)
    assert collect_sorted_rows(
        read_table(spark, database, projected_table)
    ) == collect_sorted_rows(source_df)


def test_database_hides_credentials_and_rejects_streaming(spark):
    database = Database("jdbc:none:made-up-secret", {"password": "made-up-secret"})
    assert "secret" not in repr(database)
    with pytest.raises(TypeError, match="cannot be read as a stream"):
        read_stream(spark, database, SESSIONS)


def test_csv_columns_are_read_by_header_name(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(b'id,note\n1,"two\nlines"\n')
    (tmp_path / "export [2].csv").write_bytes(
        b'note,extra,id\r\n"a ""b""",x,2\r\n,y,3\r\n'
    )
    (tmp_path / "marked.csv").write_bytes('\ufeff"id","note"\r\n4,é\r\n'.encode())
    result_df = read_csv_by_header(
        spark, str(tmp_path), StructType.fromDDL(EXPORT_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [
        (1, "two\nlines"),
        (2, 'a "b"'),
        (3, None),
        (4, "é"),
    ]


@pytest.mark.parametrize("header", ["id,notes", "id,note,note", "id,Note"])
def test_csv_header_with_missing_or_duplicate_column_is_rejected(
    spark, tmp_path, header
):
    (tmp_path / "good.csv").write_text("id,note\n1,a\n")
    (tmp_path / "bad.csv").write_text(f"{header}\n")
    with pytest.raises(HeaderError, match=r"bad\.csv.*\['note'\]"):
        read_csv_by_header(spark, str(tmp_path), StructType.fromDDL(EXPORT_SCHEMA))


def test_csv_record_with_wrong_field_count_is_rejected(spark, tmp_path):
    (tmp_path / "ragged.csv").write_text("id,note\n1,a\n2,b,c\n")
    with pytest.raises(ValueError, match=r"ragged\.csv doesn't fit"):
        read_csv_by_header(spark, str(tmp_path), StructType.fromDDL(EXPORT_SCHEMA))
