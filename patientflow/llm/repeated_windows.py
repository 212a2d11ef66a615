"""Remove all but the first occurrence of each repeated word sequence, using Rabin-Karp hashes.

Each word window gets two rolling hashes: one selects its bucket, and a second, 64-bit hash identifies it within that
bucket. The bucket count scales with the corpus, so the collision probability per window stays near one in ten trillion
at any size. Shuffling one row per window would take several times the size of the text, so each chunk instead emits
one compressed block of deduplicated windows per bucket. When there are so many buckets that blocks would be tiny,
windows are shuffled in two or three stages, starting with ranges of buckets.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from patientflow.llm.chunks import (
    arrow_schema,
    bucket_count,
    make_chunked_udf,
    map_chunks,
    record_batch,
    mark_run_starts,
)
from patientflow.llm.text import (
    SPANS_TYPE,
    merge_spans,
    span,
    total_span_length,
    encode_utf8,
)
from patientflow.operators.joins import lookup
from patientflow.workspace import materialize

TEXT_KEY = ["place", "version"]
BLOCK_SCHEMA = "bucket int, block binary"
REPEAT_SCHEMA = "place long, version long, start int"
# One occurrence of a window. ``settled`` marks a known duplicate, which no longer needs its hash.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("place", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("bucket", "<i4"),
        ("settled", "?"),
    ]
)
# Odd multipliers for the two rolling hashes, which are computed modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15
BUCKET_BASE = 0xD1B54A32D192ED03
CHUNK_BYTES = 3 << 20
TEXT_BYTES_PER_BUCKET = 4 << 20
OCCURRENCES_IN_MEMORY = 1_000_000
MOST_BLOCKS_PER_HOP = 5_000
MAX_TASKS = 50_000
MAX_SORT_KEY = 2**63 - 1


def remove_repeated_windows(docs: DataFrame, *, window: int = 20) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` consecutive words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start position. Words are split on ASCII whitespace and compared
    without normalization. For each input row, return ``doc_id``, ``n_words``, ``n_removed``, the merged ``spans`` of
    removed words, and the ``kept`` words joined by spaces.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document, and
    each receives the same result. Rows that share only the id are ordered by text hash. Other columns are ignored, and
    empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_SORT_KEY))
    texts = docs.select(
        "doc_id", sort_key.alias("place"), encode_utf8("text").alias("text")
    )
    total_bytes, has_duplicate_ids = texts.select(
        F.sum(F.length("text")), F.count("*") > F.count_distinct("place")
    ).first()
    # When ids are unique, the version is a constant and takes no space in the shuffle.
    texts = texts.withColumn(
        "version", F.xxhash64("text") if has_duplicate_ids else F.lit(0).cast("long")
    )
    buckets = bucket_count(docs, total_bytes or 0, TEXT_BYTES_PER_BUCKET)
    removed_spans = (
        _find_repeats(
            _partition_windows(texts.select(*TEXT_KEY, "text"), window, buckets)
        )
        .groupBy(*TEXT_KEY)
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
        .select(
            *TEXT_KEY,
            F.transform("starts", lambda start: span(start, start + window)).alias(
                "spans"
            ),
        )
        .withColumn("spans", merge_spans(F.col("spans")))
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    cleaned = make_chunked_udf(_remove_spans, "n_words long, kept binary")(
        "text", spans
    )
    # Span arrays decompress to many times their stored size, so that size must not trigger a broadcast join.
    return (
        lookup(
            texts,
            materialize(removed_spans, as_table=True).hint("shuffle_hash"),
            TEXT_KEY,
        )
        .select("doc_id", spans.alias("spans"), cleaned.alias("cut"))
        .select(
            "doc_id",
            "cut.n_words",
            total_span_length(F.col("spans")).alias("n_removed"),
            "spans",
            F.col("cut.kept").cast("string").alias("kept"),
        )
    )


def rolling_hashes(tokens: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of every ``window`` consecutive tokens using prefix sums."""
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.cumsum(np.append(np.uint64(0), tokens * inverse_powers))
    return (prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]


def _partition_windows(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Pack all windows into blocks, evenly partitioned by ``bucket`` (a bucket range in intermediate stages)."""
    schema, width = arrow_schema(BLOCK_SCHEMA), 1
    while buckets > width * MOST_BLOCKS_PER_HOP:
        width *= MOST_BLOCKS_PER_HOP

    def rebucket(
        batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        return (
            record_batch(_pack_blocks(batch, width), schema)
            for batch in _iter_occurrence_batches(batches)
        )

    blocks = map_chunks(
        texts,
        partial(_bucket_chunk_windows, window=window, buckets=buckets, width=width),
        BLOCK_SCHEMA,
        CHUNK_BYTES,
    )
    while width := width // MOST_BLOCKS_PER_HOP:
        rebalanced = blocks.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        blocks = rebalanced.mapInArrow(partial(rebucket, width=width), BLOCK_SCHEMA)
    return blocks.repartitionById(min(buckets, MAX_TASKS), "bucket")


def _bucket_chunk_windows(
    chunk: pa.RecordBatch, window: int, buckets: int, width: int
) -> list:
    """Hash a chunk's windows into blocks. Duplicates within the chunk are resolved map-side to avoid bucket skew."""
    word_hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        for text in chunk["text"].to_pylist()
    ]
    tokens = np.concatenate(word_hashes)
    word_counts = np.array([len(hashes) for hashes in word_hashes])
    n_windows = np.maximum(word_counts - window + 1, 0)
    occurrences = np.zeros(n_windows.sum(), OCCURRENCE_DTYPE)
    for name in TEXT_KEY:
        occurrences[name] = np.repeat(chunk[name].to_numpy(), n_windows)
    occurrences["start"] = np.arange(len(occurrences)) - np.repeat(
        np.cumsum(n_windows) - n_windows, n_windows
    )
    positions = occurrences["start"] + np.repeat(
        np.cumsum(word_counts) - word_counts, n_windows
    )
    occurrences["hash"] = rolling_hashes(tokens, window, HASH_BASE)[positions]
    occurrences["bucket"] = (
        rolling_hashes(tokens, window, BUCKET_BASE)[positions] >> np.uint64(24)
    ) % buckets
    occurrences["settled"] = is_repeat = _mark_duplicates(occurrences)
    occurrences["hash"][is_repeat], occurrences["bucket"][is_repeat] = (
        0,
        occurrences["place"][is_repeat] % buckets,
    )
    return _pack_blocks(occurrences, width)


def _pack_blocks(occurrences: np.ndarray, width: int) -> list:
    """Pack occurrences into one compressed block per range of ``width`` buckets."""
    range_ids = occurrences["bucket"] // width
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    run_starts = np.flatnonzero(mark_run_starts(range_ids[order]))
    return [
        range_ids[order[run_starts]],
        [_pack(occurrences.take(idx)) for idx in np.split(order, run_starts)[1:]],
    ]


def _find_repeats(blocks: DataFrame) -> DataFrame:
    """Return the start positions of duplicate windows. Only first occurrences are held in memory between batches."""
    schema = arrow_schema(REPEAT_SCHEMA)

    def find_bucket_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_occurrences = np.zeros(0, OCCURRENCE_DTYPE)
        for batch in _iter_occurrence_batches(batches):
            occurrences = np.concatenate([first_occurrences, batch])
            is_repeat = occurrences["settled"] | _mark_duplicates(occurrences)
            first_occurrences = occurrences.compress(~is_repeat)
            yield record_batch(
                [occurrences[name][is_repeat] for name in schema.names], schema
            )

    return blocks.groupBy("bucket").applyInArrow(find_bucket_repeats, REPEAT_SCHEMA)


def _mark_duplicates(occurrences: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences that share a hash with an earlier one, ignoring those already ``settled``."""
    unresolved = np.flatnonzero(~occurrences["settled"])
    order = unresolved[np.argsort(occurrences["hash"][unresolved])]
    is_run_start = mark_run_starts(occurrences["hash"][order])
    has_duplicates = ~(is_run_start & np.roll(is_run_start, -1))
    order = order[has_duplicates]
    is_run_start = is_run_start[has_duplicates]
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    is_earliest = np.ones(len(order), bool)
    for name in (*TEXT_KEY, "start"):
        values = np.where(
            is_earliest, occurrences[name][order].astype(np.int64), MAX_SORT_KEY
        )
        is_earliest &= values == np.minimum.reduceat(values, run_starts)[run_ids]
    is_repeat = np.zeros(len(occurrences), bool)
    is_repeat[order] = ~is_earliest
    return is_repeat


def _pack(occurrences: np.ndarray) -> bytes:
    """Transpose occurrences into byte planes and compress them. In this layout all but the hashes compress well."""
    return zstandard.compress(
        occurrences.view(np.uint8).reshape(len(occurrences), -1).T.tobytes(), 1
    )


def _unpack(block: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
        OCCURRENCE_DTYPE.itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), OCCURRENCE_DTYPE)


def _iter_occurrence_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Unpack blocks and yield their occurrences in batches of about ``OCCURRENCES_IN_MEMORY``."""
    buffer, n_buffered = [], 0
    for block in chain.from_iterable(batch["block"] for batch in batches):
        buffer.append(_unpack(block.as_py()))
        n_buffered += len(buffer[-1])
        if n_buffered >= OCCURRENCES_IN_MEMORY:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _remove_spans(
    texts: list[bytes], spans: list[list[dict]]
) -> list[tuple[int, bytes]]:
    def remove_words(words: list[bytes], word_spans: list[dict]) -> tuple[int, bytes]:
        starts = [0, *(s["end"] for s in word_spans)]
        ends = [*(s["start"] for s in word_spans), len(words)]
        return len(words), b" ".join(
            chain.from_iterable(map(words.__getitem__, map(slice, starts, ends)))
        )

    return [
        remove_words(text.split(), word_spans)
        for text, word_spans in zip(texts, spans, strict=True)
    ]
