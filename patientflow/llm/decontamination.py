"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity to a long document that contains it, so fixed-length signatures would miss
it. Instead, items are partitioned by size. A partition's upper bound determines how many of an item's smallest hashes
its signature needs to guarantee overlap with a containing document. The largest such hash is the partition's hash
cutoff. A document's sketch holds all its hashes up to the cutoffs of the partitions it is large enough to match,
so the sketch grows with the document. There are no false negatives, and candidates are verified on the actual shingles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patientflow.llm.text import ALPHANUMERIC_PATTERN, lower_words
from patientflow.operators.joins import broadcast_if_small, semi_join, lookup
from patientflow.workspace import materialize_with_metrics

PARTITION_GROWTH = 1.25
# Signature hashes kept in addition to the number of shingles that a containing document may be missing.
GUARANTEED_HITS = 2
# Shingles shared by more items than this, such as prompt boilerplate, are used in a signature only as a last resort.
MAX_ITEMS_PER_SHINGLE = 8
MOST_BROADCAST_HASHES = 4_000_000


def find_contamination(
    docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs where the document contains at least ``threshold`` of the item's shingles.

    Also returns ``item_shingles``, ``shared_shingles`` and their ratio ``containment``. ``text`` is tokenized into
    lowercase alphanumeric words, and only distinct shingles count. A text shorter than ``shingle_words`` forms a single
    shingle, so such an item matches only a document with exactly those words. Null texts and texts without words match
    nothing. Rows with the same id, including null, are treated as one document or item. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle must have a word."
        )
    shingles = (
        _explode_shingles(items, "item_id", shingle_words)
        .select("item_id", "shingle", "hash")
        .distinct()
    )
    shingles = shingles.withColumn(
        "item_shingles", F.count("*").over(Window.partitionBy("item_id"))
    )
    shingles, (shingle_count,) = materialize_with_metrics(
        shingles, F.count("*"), as_table=True
    )
    candidates = _find_candidate_pairs(
        _explode_shingles(docs, "doc_id", shingle_words),
        _build_signatures(shingles, threshold),
    )
    candidates, (pair_count,) = materialize_with_metrics(
        candidates, F.count("*"), as_table=True
    )

    candidate_ids = broadcast_if_small(
        candidates.select("doc_id").distinct(), pair_count
    )
    candidate_docs = lookup(
        docs.select("doc_id", "text"),
        candidate_ids,
        "doc_id",
        "left_semi",
        match_nulls=True,
    )
    doc_shingles = _filter_by_hashes(
        _explode_shingles(candidate_docs, "doc_id", shingle_words),
        shingles,
        shingle_count,
    )
    candidate_item_shingles = lookup(
        candidates, shingles, "item_id", "inner", match_nulls=True
    )
    return (
        semi_join(
            candidate_item_shingles,
            doc_shingles,
            ["doc_id", "shingle"],
            match_nulls=True,
        )
        .groupBy("doc_id", "item_id", "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .filter(F.col("containment") >= threshold)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop rows whose ``doc_id`` is flagged by ``find_contamination``, preserving all columns."""
    matches = find_contamination(
        docs, items, shingle_words=shingle_words, threshold=threshold
    )
    contaminated_ids, (id_count,) = materialize_with_metrics(
        matches.select("doc_id").distinct(), F.count("*"), as_table=True
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup(
        rows,
        broadcast_if_small(contaminated_ids, id_count),
        "doc_id",
        "left_anti",
        match_nulls=True,
    ).select("row.*")


def _explode_shingles(texts: DataFrame, key: str, shingle_words: int) -> DataFrame:
    """Return one row per position with the ``shingle``, its ``hash``, and the text's shingle count as ``size``."""
    words = F.col("words")
    size = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), size - 1))
    shingle = [F.get(words, F.col("start") + offset) for offset in range(shingle_words)]
    return (
        texts.select(key, lower_words("text", ALPHANUMERIC_PATTERN).alias("words"))
        .withColumn("start", F.explode(starts))
        .select(
            key,
            size.alias("size"),
            F.concat_ws(" ", *shingle).alias("shingle"),
            F.xxhash64(*shingle).alias("hash"),
        )
    )


def _build_signatures(shingles: DataFrame, threshold: float) -> DataFrame:
    """Select each item's smallest hashes, with the shingles ``needed`` for a match and the implied ``least_hits``."""
    size = F.col("item_shingles")
    partition = F.ceil(F.log(PARTITION_GROWTH, size))
    signature_length = F.least(
        F.floor((1 - threshold) * F.pow(F.lit(PARTITION_GROWTH), partition))
        + GUARANTEED_HITS,
        size,
    )
    min_shingles = F.greatest(F.ceil(threshold * size - 1e-9), F.lit(1))
    common_hash_flags = shingles.groupBy("hash").agg(
        (F.count("*") > MAX_ITEMS_PER_SHINGLE).alias("is_common")
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy("is_common", "hash")
    )
    return (
        lookup(shingles.drop("shingle"), common_hash_flags, "hash")
        .withColumn("place", hash_rank)
        .filter(F.col("place") <= signature_length)
        .select(
            "item_id",
            "hash",
            partition.alias("partition"),
            min_shingles.alias("needed"),
            (signature_length - (size - min_shingles)).alias("least_hits"),
        )
    )


def _find_candidate_pairs(doc_shingles: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs whose sketch and signature share at least ``least_hits`` hashes."""
    signatures, (hash_count,) = materialize_with_metrics(
        signatures, F.count("*"), as_table=True
    )
    # Safe to collect: partition bounds grow geometrically, so there are fewer than 200 partitions.
    partitions = (
        signatures.groupBy("partition")
        .agg(F.min("needed"), F.max("hash"))
        .drop("partition")
        .collect()
    )
    in_sketch, max_cutoff = F.lit(False), None
    for min_shingles, cutoff in sorted(partitions):
        if max_cutoff is None or cutoff > max_cutoff:
            in_sketch = in_sketch | (
                (F.col("hash") <= cutoff) & (F.col("size") >= min_shingles)
            )
            max_cutoff = cutoff
    hits = (
        _filter_by_hashes(doc_shingles.filter(in_sketch), signatures, hash_count)
        .select("doc_id", "hash")
        .distinct()
    )
    hit_counts = (
        lookup(hits, signatures, "hash", "inner")
        .groupBy("doc_id", "item_id", "least_hits")
        .count()
    )
    return hit_counts.filter(F.col("count") >= F.col("least_hits")).select(
        "doc_id", "item_id"
    )


def _filter_by_hashes(
    shingles: DataFrame, lookup_df: DataFrame, lookup_count: int
) -> DataFrame:
    """Keep shingles whose hash is in ``lookup_df``, broadcasting to avoid a shuffle if ``lookup_count`` allows."""
    hashes = lookup_df.select("hash").distinct()
    if lookup_count <= MOST_BROADCAST_HASHES:
        return shingles.join(F.broadcast(hashes), "hash", "left_semi")
    return lookup(shingles, hashes, "hash", "left_semi")
