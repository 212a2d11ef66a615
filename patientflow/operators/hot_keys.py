"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientflow.operators.joins import lookup
from patientflow.operators.rows import create_local_df

HOT_KEY_SETTING = "spark.patientflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Any key outside the top 10,000 holds under 0.01% of the rows, which a single task can handle.
MAX_HOT_KEYS = 10_000
# Key counts are estimated from a sample in which a key at the threshold has about this many rows.
SAMPLED_ROWS_PER_HOT_KEY = 500
MAX_SALTS = 10_000


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return up to ``MAX_HOT_KEYS`` hot keys with a broadcast hint, or None if there are none.

    ``_parts`` is the number of splits each key needs. This eagerly runs one Spark job. The result is a
    sample-based estimate, so use it only for performance, never for correctness.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    split_count = F.ceil(F.count("*") / (threshold * fraction)).alias("_parts")
    hot_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(split_count)
        .filter(F.col("_parts") > 1)
    )
    top_keys = hot_keys.orderBy(F.desc("_parts")).take(MAX_HOT_KEYS)
    return (
        F.broadcast(create_local_df(rows.sparkSession, top_keys, hot_keys.schema))
        if top_keys
        else None
    )


def salted_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run a salted left ``lookup`` for rows that have no unique id and may be heavily duplicated.

    Such rows compress so well that AQE, which detects skew by byte size, would leave them in one task. Each
    hot key's rows are salted by their input partition id, which is deterministic across task retries.
    """
    hot_keys = detect_hot_keys(rows, [key])
    if hot_keys is None:
        return lookup(rows, table, key)
    salt_count = F.least(F.coalesce("_parts", F.lit(1)), F.lit(MAX_SALTS))
    rows, table = (lookup(df, hot_keys, key, match_nulls=True) for df in (rows, table))
    rows = rows.withColumn("_salt", F.spark_partition_id() % salt_count).drop("_parts")
    table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    ).drop("_parts")
    return lookup(rows, table, [key, "_salt"]).drop("_salt")
