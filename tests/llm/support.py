"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.llm.tables import SCHEMAS
from patientflow.operators.rows import create_local_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "bucket spans start size hash words fingerprint rank row count score draw copies first host toxic".split()


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = ("ka", "lo", "mé", "ri", "tun", "es", "vo", "na", "pil", "so")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def run_sql(corpus_dir: Path, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir / table}.parquet'"
            )
        return connection.sql(query).fetchall()
