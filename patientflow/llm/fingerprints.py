"""Document fingerprinting using consistent weighted sampling (Ioffe, ICDM 2010).

Each text is a bag of lowercase words weighted by term frequency. Two fingerprints match in a sample with probability
equal to the bags' generalized Jaccard similarity: the sum of the minimum counts over the sum of the maximum counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientflow.llm.text import lower_hex, lower_words

SAMPLE_DIGITS = 8
# Samples computed per row, limited to keep the generated code small enough for the JVM to compile.
SAMPLES_PER_GROUP = 8


def weighted_fingerprints(
    docs: DataFrame,
    *,
    keys: Sequence[str] = ("doc_id",),
    samples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each ``text``, with eight hex digits per sample.

    Identical texts have identical fingerprints, as do all texts that are null or have no words. Keys may be null. Rows
    with the same keys are deduplicated only if they also have the same bag of words. Other columns are ignored, and
    empty input produces empty output. Words are counted within each row, so only samples are shuffled.
    """
    if samples < 1 or samples % SAMPLES_PER_GROUP:
        raise ValueError(
            f"The number of samples must be a positive multiple of {SAMPLES_PER_GROUP}."
        )
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    hashes = F.sort_array(
        F.transform(lower_words("text"), lambda word: F.xxhash64(F.lit(seed), word))
    )
    terms = _weighted_terms(
        docs.select(*keys, hashes).toDF(*key_aliases, "hashes"), samples
    )
    min_values = [
        F.min(_sample_value(F.col("first") + offset))
        for offset in range(SAMPLES_PER_GROUP)
    ]
    digits = F.concat(
        *(
            lower_hex(F.shiftrightunsigned(F.xxhash64(value), 32), SAMPLE_DIGITS)
            for value in min_values
        )
    )
    sorted_groups = F.sort_array(F.collect_list(F.struct("first", "digits")))
    return (
        terms.groupBy(*key_aliases, "bag", "first")
        .agg(digits.alias("digits"))
        .groupBy(*key_aliases, "bag")
        .agg(F.array_join(sorted_groups["digits"], ""))
        .drop("bag")
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalized Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_DIGITS))
    width = F.lit(SAMPLE_DIGITS)
    return F.size(
        F.filter(
            starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
        )
    ) / F.size(starts)


def _weighted_terms(bags: DataFrame, samples: int) -> DataFrame:
    """Explode sorted word hashes into one row of ``term`` and ``weight`` per distinct hash and sample group."""
    hashes, ends = F.col("hashes"), F.col("ends")
    run_ends = F.transform(
        hashes, lambda term, i: F.when(~term.eqNullSafe(F.get(hashes, i + 1)), i + 1)
    )

    def build_weighted_term(end: Column, i: Column) -> Column:
        weight = end - F.coalesce(F.get(ends, i - 1), F.lit(0))
        return F.struct(
            F.get(hashes, end - 1).alias("term"), weight.cast("double").alias("weight")
        )

    return (
        bags.withColumns(
            {
                "bag": F.xxhash64(hashes),
                "total": F.size(hashes),
                "ends": F.array_compact(run_ends),
            }
        )
        .withColumn("terms", F.transform(ends, build_weighted_term))
        .withColumn(
            "first", F.explode(F.lit(list(range(0, samples, SAMPLES_PER_GROUP))))
        )
        .select("*", F.inline_outer("terms"))
    )


def _sample_value(sample_index: Column) -> Column:
    """Compute a term's value for one sample. The minimum value identifies the sampled term and its level.

    With r and c drawn from Gamma(2, 1) and b uniform, the level is t = floor(ln(weight) / r + b) and the value is
    c / exp(r * (t - b + 1)). For uniform u, take r = -ln(u1 * u2), b = -ln(u1) / r, which is independent of r, and
    c = -ln(u3 * u4). The value is then c * u2 * (u1 * u2) ** t, and t is 0 whenever weight * u2 < 1.

    A text's minimum value is exponentially distributed with the total weight as its rate, so it exceeds 40 / total with
    probability below 1e-17. Terms whose lower bound reaches that cutoff return null, skipping the logarithms.
    """
    (u1, u2), (u3, u4) = (
        _uniform_pair(F.xxhash64("term", 2 * sample_index + offset))
        for offset in (0, 1)
    )
    weight, step = F.col("weight"), u1 * u2
    is_lowest_level = weight * u2 < 1
    level = F.floor(F.log(u1 / weight) / F.log(step))
    value = -F.log(u3 * u4) * F.when(is_lowest_level, u2).otherwise(
        u2 * F.pow(step, level)
    )
    lower_bound = (1 - u3 * u4) * F.when(is_lowest_level, u2).otherwise(step / weight)
    return F.when(lower_bound * F.col("total") < 40, value)


def _uniform_pair(bits: Column) -> tuple[Column, Column]:
    return (F.shiftrightunsigned(bits, 32) + 0.5) * 2.0**-32, (
        bits.bitwiseAND(2**32 - 1) + 0.5
    ) * 2.0**-32
