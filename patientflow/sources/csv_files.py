"""Read and write spreadsheet-compatible CSV: a header row, quotes escaped by doubling, and multiline fields."""

import csv
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from patientflow.operators.joins import semi_join
from patientflow.operators.ordered import add_row_numbers
from patientflow.operators.rows import create_local_df, union_by_name
from patientflow.sources.schemas import TEXT
from patientflow.workspace import materialize, materialize_with_metrics

DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Limit file size: multiline CSV is not splittable across tasks, and spreadsheets cannot open large files.
ROWS_PER_FILE = 400_000
HEADER_ROW = 1
MAX_DISTINCT_HEADERS = 200
FILE = "_file"
RECORD = "_record"
BROKEN = "_broken"


class HeaderError(ValueError):
    """An expected column is missing from, or duplicated in, a file's header."""


def write_csv(df: DataFrame, folder: str, *, quote_empty_text: bool = False) -> None:
    """Write CSV to a new folder. Nulls become empty fields, as do empty strings unless ``quote_empty_text`` is set."""
    empty_value = '""' if quote_empty_text else ""
    df.write.options(
        **DIALECT, emptyValue=empty_value, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read CSV, matching ``schema`` by position. Unquoted empty fields become null and quoted ones become ''."""
    # Quoted and unquoted empty fields both match the default nullValue, so use a random sentinel that none can match.
    options = {
        **DIALECT,
        "nullValue": uuid.uuid4().hex,
        "multiLine": "true",
        "mode": "FAILFAST",
        **options,
    }
    return spark.read.schema(schema).options(**options).csv(paths)


def read_csv_by_header(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    *,
    numbered_as: str | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` by header name, allowing reordered and extra columns.

    Spark matches CSV columns by position, so files are grouped by header line and each group is read separately.
    ``numbered_as`` adds a column with the spreadsheet row number, starting at 2, with files ordered by name.
    """
    files_df = materialize(_read_header_lines(spark, paths))
    headers = (
        files_df.groupBy("header")
        .agg(F.min(FILE), F.max(FILE))
        .take(MAX_DISTINCT_HEADERS + 1)
    )
    if len(headers) > MAX_DISTINCT_HEADERS:
        raise HeaderError(
            f"The files start with over {MAX_DISTINCT_HEADERS} different lines; they seem to have no header."
        )

    def read_header_group(
        header_line: str, first_file: str, last_file: str
    ) -> DataFrame:
        names = next(csv.reader([header_line]))
        if invalid_columns := [name for name in schema.names if names.count(name) != 1]:
            raise HeaderError(
                f"The header of {first_file} must have each of these names exactly once: {invalid_columns}"
            )
        fields = [
            schema[name] if name in schema.names else StructField(f"_{i}", TEXT)
            for i, name in enumerate(names)
        ]
        permissive_options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
        line_sep = "\r\n" if header_line.endswith("\r") else "\n"
        df = read_csv(
            spark,
            paths,
            StructType(fields).add(BROKEN, TEXT),
            lineSep=line_sep,
            **permissive_options,
        )
        df = df.withColumn(FILE, F.col("_metadata.file_path")).filter(
            F.col(FILE).between(first_file, last_file)
        )
        df = df.withColumn(RECORD, F.monotonically_increasing_id())
        if len(headers) > 1:
            df = semi_join(df, files_df.filter(F.col("header") == header_line), FILE)
        return df.select(*schema.names, FILE, RECORD, BROKEN)

    empty_df = create_local_df(
        spark,
        [],
        StructType(list(schema)).add(FILE, TEXT).add(RECORD, "long").add(BROKEN, TEXT),
    )
    df = union_by_name([empty_df, *(read_header_group(*header) for header in headers)])
    df, (corrupt_file,) = materialize_with_metrics(
        df, F.min(F.when(F.col(BROKEN).isNotNull(), F.col(FILE)))
    )
    if corrupt_file:
        raise ValueError(f"A record of {corrupt_file} doesn't fit its header.")
    if numbered_as is None:
        return df.select(*schema.names)
    numbered_df = add_row_numbers(df, numbered_as, [FILE, RECORD])
    return numbered_df.select(
        (F.col(numbered_as) + HEADER_ROW).alias(numbered_as), *schema.names
    )


def _read_header_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return one row per file, with its path and its first line as ``header``."""
    lines_df = spark.read.text(paths, lineSep="\n").filter(
        F.col("_metadata.file_block_start") == 0
    )
    numbered_df = lines_df.withColumns(
        {FILE: F.col("_metadata.file_path"), RECORD: F.monotonically_increasing_id()}
    )
    return numbered_df.groupBy(FILE).agg(F.min_by("value", RECORD).alias("header"))
