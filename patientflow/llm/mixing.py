"""Mix corpus sources to target weights using deterministic hash-based sampling on the document id.

Each source is included for a number of full passes, plus a partial pass over the documents whose sampling hash
(``draw``) is below the source's threshold. The threshold comes from a histogram of word counts by hash prefix. Only the
bucket that reaches the target is refined with further bits, until one document remains. Documents are never sorted,
and mixes are nested: a smaller budget selects a subset of what a larger one selects.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientflow.llm.text import word_count
from patientflow.operators.joins import broadcast_if_small, lookup
from patientflow.operators.ordered import add_row_numbers
from patientflow.operators.rows import union_by_name
from patientflow.workspace import materialize, materialize_with_metrics

DRAW_BITS, BUCKET_BITS = 60, 12
QUOTA_KEY = ["budget", "source"]

Weights = DataFrame | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Sampling quotas: ``source_size``, ``target``, ``passes`` and ``threshold`` per ``budget`` and ``source``."""

    quotas: DataFrame
    seed: int

    def with_copies(self, df: DataFrame) -> DataFrame:
        """Return each row as a ``row`` struct, once per ``budget``, with its quota and number of ``copies``."""
        hashed = df.select(
            "source",
            _sampling_hash(self.seed).alias("draw"),
            F.struct("*").alias("row"),
        )
        copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")
        planned = lookup(hashed, self.quotas, "source", "inner", match_nulls=True)
        return planned.select(
            "row", "budget", "source_size", "target", copies.alias("copies")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    most_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample and repeat documents according to ``plan_mix``, numbering the copies from 1 in the ``copy`` column.

    All other columns are preserved; an existing ``copy`` column is replaced.
    """
    plan = plan_mix(
        compute_document_sizes(docs),
        weights,
        budgets=[budget],
        most_repeats=most_repeats,
        seed=seed,
    )
    sampled = plan.with_copies(docs.drop("copy")).filter(F.col("copies") > 0)
    return sampled.select(
        "row.*",
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words, materialized so the text is scanned only once."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), as_table=True
    )


def plan_mix(
    sizes: DataFrame,
    weights: Weights,
    *,
    budgets: Sequence[float] = (1.0,),
    most_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix for each budget (a multiple of the corpus size) from the output of ``compute_document_sizes``.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a sequence assigned round-robin to the sources in code
    point order, nulls last. The budget is allocated by weight, with each source capped at ``most_repeats`` times its
    size and the excess redistributed. Each source ends up within half a document of its target.

    Null is treated as a regular source. Sources with a missing, null or non-positive weight get no allocation, and
    duplicate weights resolve to the maximum. Null and empty texts have size 0, and a source with only such texts gets
    no allocation. Rows with the same id, including null, are sampled together. Empty input produces an empty plan.
    """
    if not budgets or min(budgets) < 0 or most_repeats < 1:
        raise ValueError(
            "Give at least one budget, none of them negative, and allow at least one copy."
        )
    sources = _with_weights(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    sources, (row_count, total_words) = materialize_with_metrics(
        sources, F.count("*"), F.sum("source_size"), as_table=True
    )
    quotas = union_by_name(
        _allocate_targets(sources, budget, budget * (total_words or 0), most_repeats)
        for budget in sorted(set(budgets))
    )
    rounded = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    quotas = quotas.withColumns(
        {
            "passes": ((rounded - rounded % size) / size).cast("long"),
            "wanted": rounded % size,
        }
    )
    row_count *= len(budgets)
    quotas = lookup(
        quotas,
        _compute_sampling_thresholds(sizes, quotas, row_count, seed),
        QUOTA_KEY,
        match_nulls=True,
    ).fillna({"threshold": 0})
    return MixPlan(
        broadcast_if_small(
            materialize(quotas.drop("wanted"), as_table=True), row_count
        ),
        seed,
    )


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - DRAW_BITS)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights = weights.groupBy("source").agg(
            F.max(F.col("weight").cast("double")).alias("weight")
        )
        return lookup(sources, weights, "source", match_nulls=True)
    numbered = add_row_numbers(
        sources.withColumn("last", F.col("source").isNull()),
        "number",
        ["last", "source"],
    )
    index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        "source_size",
        F.get(F.lit([float(w) for w in weights]), index).alias("weight"),
    )


def _allocate_targets(
    sources: DataFrame, budget: float, word_budget: float, most_repeats: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit of weight until no further source hits its cap."""
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * most_repeats
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        capped_words, uncapped_weight = sources.select(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (word_budget - (capped_words or 0)) / uncapped_weight)
            <= level
        ):
            break
        level = next_level
    target = F.least(weight * level, cap.cast("double"))
    return sources.select(
        F.lit(float(budget)).alias("budget"),
        "source",
        "source_size",
        target.alias("target"),
    )


def _compute_sampling_thresholds(
    sizes: DataFrame, quotas: DataFrame, quota_count: int, seed: int
) -> DataFrame:
    """Compute the hash threshold for each quota that still needs words (``wanted``) after its full passes."""
    hashed = sizes.filter(F.col("size") > 0).select(
        "source", "size", _sampling_hash(seed).alias("draw")
    )
    pending = quotas.filter(F.col("wanted") > 0).select(
        *QUOTA_KEY, "wanted", F.lit(0).cast("long").alias("bucket")
    )
    has_single_hash = F.col("lowest") == F.col("highest")
    threshold = F.col("lowest") + (2 * F.col("wanted") >= F.col("words")).cast("long")
    resolved = []
    for shift in range(DRAW_BITS, 0, -BUCKET_BITS):
        candidates = hashed.withColumn("bucket", F.shiftright("draw", shift))
        candidates = lookup(
            candidates,
            broadcast_if_small(pending, quota_count),
            ["source", "bucket"],
            "inner",
            match_nulls=True,
        )
        boundaries = _find_boundary_buckets(
            candidates.withColumn("bucket", F.shiftright("draw", shift - BUCKET_BITS))
        )
        boundaries, (quota_count,) = materialize_with_metrics(
            boundaries, F.count_if(~has_single_hash), as_table=True
        )
        resolved.append(
            boundaries.filter(has_single_hash).select(
                *QUOTA_KEY, threshold.alias("threshold")
            )
        )
        pending = boundaries.filter(~has_single_hash).select(
            *QUOTA_KEY, "wanted", "bucket"
        )
        if not quota_count:
            break
    return union_by_name(resolved)


def _find_boundary_buckets(hashed: DataFrame) -> DataFrame:
    """Find the bucket where each quota's cumulative word count reaches ``wanted``, and the words needed from it."""
    histogram = hashed.groupBy(*QUOTA_KEY, "wanted", "bucket").agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy(*QUOTA_KEY).orderBy("bucket")
    ) - F.col("words")
    return histogram.withColumn("wanted", F.col("wanted") - preceding_words).filter(
        F.col("wanted").between(1, F.col("words"))
    )
