"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

By the triangle inequality, two fingerprints within Hamming distance ``d`` differ by at most ``d`` in their distance to
any third one. Each fingerprint therefore gets a vector of distances to reference fingerprints (pivots). Pairs whose
vectors differ by more than ``d`` in any coordinate are pruned, and the remaining candidates are verified exactly.

Pivot filtering alone would leave a fixed fraction of all pairs to compare, so it runs within *blocks* of bounded size.
Blocking loses no matches: when the bits are split into ``d + 1`` parts, matching fingerprints agree on at least one.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from patientflow.llm.chunks import bucket_count, make_chunked_udf, map_buckets
from patientflow.llm.text import encode_utf8
from patientflow.operators.components import find_component_roots
from patientflow.operators.joins import broadcast_if_small, lookup
from patientflow.operators.rows import union_by_name
from patientflow.workspace import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
PIVOTS = np.array([xxh64_intdigest(f"pivot {i}") for i in range(32)], np.uint64)
MAX_BLOCK_SIZE = 512
FINGERPRINTS_PER_BUCKET = 50_000
SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms one shingle.
    Null texts and texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word.")
    return make_chunked_udf(
        lambda texts: [_compute_fingerprint(text, shingle_words) for text in texts],
        "long",
    )(encode_utf8(text))


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, most_bits: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if at most ``most_bits`` bits differ. Null texts and texts without words link like any other.
    Rows with null or duplicate ids are preserved; ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        as_table=True,
    )
    components = _find_group_representatives(
        fingerprints, F.col("doc_id"), most_bits
    ).toDF("fingerprint", "component_id")
    return lookup(fingerprints, components, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, most_bits: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Null ids sort last, ties on id are broken by a hash of the whole row, and identical rows are deduplicated.
    Groups are the same as in ``group_near_duplicates``.
    """
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    rank = F.struct(
        F.col("doc_id").isNull().alias("last"),
        F.col("doc_id"),
        row_hash.alias("content"),
    )
    fingerprints = materialize(
        docs.select(
            rank.alias("rank"), simhash("text", shingle_words).alias("fingerprint")
        ),
        as_table=True,
    )
    representatives = _find_group_representatives(
        fingerprints, F.col("rank"), most_bits
    )
    ranked = lookup(
        fingerprints.groupBy("fingerprint", "rank").count(),
        representatives,
        "fingerprint",
    )
    is_representative = F.col("rank") == F.col("leader")
    duplicates = ranked.filter(~is_representative | (F.col("count") > 1)).select(
        "rank", is_representative.alias("stays")
    )
    duplicates, (n_duplicates, n_to_keep) = materialize_with_metrics(
        duplicates, F.count("*"), F.count_if("stays"), as_table=True
    )
    keyed_docs = docs.select(rank.alias("rank"), F.struct("*").alias("row"))
    duplicates = broadcast_if_small(duplicates, n_duplicates)
    deduped = lookup(keyed_docs, duplicates, "rank", "left_anti")
    if n_to_keep:
        deduped = deduped.union(
            lookup(
                keyed_docs, duplicates.filter("stays"), "rank", "left_semi"
            ).dropDuplicates(["rank"])
        )
    return deduped.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, most_bits: int, *, most_per_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Link distinct ``fingerprint`` values with edges (``one``, ``other``) giving the same components as all matches.

    Each block emits at most one edge per member, regardless of how many of its pairs are within ``most_bits``.
    """
    if not 0 <= most_bits < FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be between 0 and {FINGERPRINT_BITS - 1} bits."
        )
    blocks, n_rows = _build_blocks(fingerprints, most_bits, most_per_block)
    bucket = F.pmod(
        "block", F.lit(bucket_count(blocks, n_rows, FINGERPRINTS_PER_BUCKET))
    )
    search = partial(_search_by_pivots, most_bits=most_bits)
    return map_buckets(
        blocks.withColumn("bucket", bucket), search, "one long, other long"
    )


def _find_group_representatives(
    fingerprints: DataFrame, rank: Column, most_bits: int
) -> DataFrame:
    """Map each distinct fingerprint to the smallest ``rank`` in its group, returned as ``leader``."""
    min_ranks = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("best")),
        as_table=True,
    )
    roots = find_component_roots(
        link_fingerprints(min_ranks, most_bits), "one", "other"
    ).toDF("fingerprint", "root")
    with_roots = lookup(min_ranks, roots, "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = with_roots.groupBy("root").agg(F.min("best").alias("leader"))
    return lookup(with_roots, representatives, "root").select("fingerprint", "leader")


def _build_blocks(
    fingerprints: DataFrame, most_bits: int, most_per_block: int
) -> tuple[DataFrame, int]:
    """Return (``block``, ``fingerprint``) rows and their count. Oversized blocks are split on their varying bits."""
    members = fingerprints.select(F.lit(0).cast("long").alias("block"), "fingerprint")
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    final_blocks, n_rows = [], members.count()
    while True:
        oversized = members.groupBy("block").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = oversized.filter(
            (F.col("size") > most_per_block) & (F.bit_count("varying") > most_bits)
        )
        oversized = oversized.select(
            "block",
            "size",
            _split_bitmask(F.col("varying"), most_bits + 1).alias("masks"),
        )
        oversized, (n_oversized, n_split_rows) = materialize_with_metrics(
            oversized, F.count("*"), F.sum("size"), as_table=True
        )
        if not n_oversized:
            return union_by_name([*final_blocks, members]), n_rows
        oversized = broadcast_if_small(oversized, n_oversized)
        final_blocks.append(lookup(members, oversized, "block", "left_anti"))
        exploded = lookup(members, oversized, "block", "inner").withColumn(
            "mask", F.explode("masks")
        )
        block_id = F.xxhash64(
            "block", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        members = materialize(
            exploded.select(block_id.alias("block"), "fingerprint"), as_table=True
        )
        n_rows += n_split_rows * most_bits


def _split_bitmask(bitmask: Column, n_parts: int) -> Column:
    """Distribute the set bits round-robin across ``n_parts`` masks."""
    single_bits = F.lit(np.left_shift(1, np.arange(FINGERPRINT_BITS, dtype=np.int64)))
    single_bits = F.filter(single_bits, lambda bit: bitmask.bitwiseAND(bit) != 0)

    def build_mask(part: Column) -> Column:
        part_bits = F.filter(single_bits, lambda _, i: i % n_parts == part)
        return F.aggregate(
            part_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_parts - 1)), build_mask)


def _search_by_pivots(members: pa.Table, most_bits: int) -> list[np.ndarray]:
    """Find edges by sorting each block on distance to the first pivot and comparing rows at increasing offsets."""
    blocks = members["block"].to_numpy()
    fingerprints = members["fingerprint"].to_numpy().view(np.uint64)
    distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((distances[:, 0], blocks))
    blocks = blocks[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    roots = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    for gap in range(1, len(fingerprints)):
        left = left[left + gap < len(fingerprints)]
        left = left[
            (blocks[left + gap] == blocks[left])
            & (distances[left + gap, 0] - distances[left, 0] <= most_bits)
        ]
        if not len(left):
            break
        candidates = left[
            np.abs(distances[left + gap] - distances[left]).max(axis=1) <= most_bits
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates + gap] ^ fingerprints[candidates])
            <= most_bits
        ]
        _union_pairs(roots, matches, matches + gap)
    has_parent = roots != np.arange(len(fingerprints))
    return [
        fingerprints[has_parent].view(np.int64),
        fingerprints[roots[has_parent]].view(np.int64),
    ]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair, updating ``roots`` in place (union-find with path compression)."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, SHINGLE_SEED) for shingle in shingles], "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
