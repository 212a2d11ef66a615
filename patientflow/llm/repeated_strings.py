"""Exact substring deduplication: use suffix arrays to remove long byte strings that repeat in a corpus.

A corpus-wide suffix array does not fit on one machine, so suffixes are partitioned by content. Each *window* (a
substring of the target length) selects an *anchor* (a minimizer) from its own bytes, so equal windows have equal
anchors. Consecutive windows usually share an anchor and form a *segment*, also called a piece. Segments are shuffled by
anchor, and each bucket of anchors gets a suffix array in which equal windows are adjacent.

Bytes are fetched only for segments that need sorting: unique anchors are skipped and duplicates are fetched once.
A skewed anchor with too many distinct segments for one task is split by reprocessing them as texts with longer anchors.
Segments are identified by two 64-bit hashes; windows are compared byte for byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from patientflow.llm.chunks import (
    bucket_count,
    make_chunked_udf,
    map_buckets,
    map_chunks,
    mark_run_starts,
)
from patientflow.llm.suffix_sorting import build_suffix_array
from patientflow.llm.text import (
    SPANS_TYPE,
    merge_spans,
    span,
    total_span_length,
    encode_utf8,
)
from patientflow.operators.joins import broadcast_if_small, lookup
from patientflow.workspace import ScratchTable, materialize, materialize_with_metrics

TEXT_KEY = ["text_id", "text_hash"]
PIECE_KEY = ["anchor", "digest"]
SEGMENT_SCHEMA = "text_id long, text_hash long, anchor long, digest long, start int, size int, lead int"
SEGMENTS_PER_BUCKET = 500
MAX_SEGMENTS_PER_ANCHOR = 2_000
# To split a skewed anchor, the number of candidate anchor positions per window is divided by this factor.
NARROWING_FACTOR = 20
SYMBOL_BYTES = 8
WINDOW_BATCH_SIZE = 1 << 18
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_strings(
    docs: DataFrame, *, length: int = 400, most_pieces: int = MAX_SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Remove from each ``text`` every byte covered by a ``length``-byte substring that also occurs elsewhere.

    All occurrences are removed, including overlapping ones within a text, and matches never cross texts. For each row,
    returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``, and the ``kept`` bytes, which may
    start or end mid-character. ``most_pieces`` caps a task's segments per anchor and does not affect the result.

    Null text is treated as empty. Each row is a separate document even if its id is null or duplicated, so duplicate
    rows count as repeats. Other columns are ignored, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("The length must be at least one byte.")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("text_id"),
        F.xxhash64("text").alias("text_hash"),
        encode_utf8("text").alias("text"),
    )
    repeated_spans = _find_repeated_spans(
        texts, length, length - length // 3, most_pieces
    )
    sorted_spans = F.sort_array(F.collect_set(span(F.col("start"), F.col("end"))))
    removed = (
        repeated_spans.groupBy(*TEXT_KEY)
        .agg(sorted_spans.alias("spans"))
        .withColumn("spans", merge_spans(F.col("spans")))
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    deduplicated = make_chunked_udf(_remove_spans, "binary")(
        F.when(F.col("spans").isNotNull(), F.col("text")), "spans"
    )
    # Avoid a broadcast join: span arrays take many times their stored size in memory.
    removed = materialize(removed, as_table=True).hint("shuffle_hash")
    return lookup(texts, removed, TEXT_KEY, match_nulls=True).select(
        F.col("text_id").alias("doc_id"),
        F.length("text").cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("spans"),
        F.coalesce(deduplicated, "text").alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, choices: int, most_pieces: int
) -> DataFrame:
    """Find the ``start`` and ``end`` of runs of repeated windows, each with ``choices`` candidate anchor positions."""
    segments = _find_candidate_segments(texts, length, choices)
    representative = F.min(
        F.struct(*TEXT_KEY, "start", "size", "lead", "contested")
    ).alias("copy")
    distinct = segments.groupBy(*PIECE_KEY).agg(
        representative, F.count("*").alias("copies")
    )
    distinct, (contested_count,) = materialize_with_metrics(
        distinct.select(*PIECE_KEY, "copy.*", "copies"),
        F.count_if("contested"),
        as_table=True,
    )
    matches = distinct.filter(F.col("copies") > 1).select(
        *PIECE_KEY, F.lit(0).alias("low"), F.col("size").alias("high")
    )
    if contested_count:
        contested_segments = materialize(
            _with_segment_bytes(distinct.filter("contested"), texts), as_table=True
        )
        matches = matches.union(
            _find_shared_spans(
                contested_segments, contested_count, length, choices, most_pieces
            )
        )
    matches = matches.groupBy(*PIECE_KEY).agg(
        F.collect_list(F.struct("low", "high")).alias("runs")
    )
    full_span = F.struct(F.lit(0).alias("low"), F.col("size").alias("high"))
    runs = F.when(F.array_contains("runs", full_span), F.array(full_span)).otherwise(
        F.col("runs")
    )
    occurrences = lookup(segments, matches, PIECE_KEY, "inner").select(
        *TEXT_KEY, "start", F.inline(runs)
    )
    start = F.col("start")
    return occurrences.select(
        *TEXT_KEY,
        (start + F.col("low")).alias("start"),
        (start + F.col("high")).alias("end"),
    )


def _find_candidate_segments(texts: DataFrame, length: int, choices: int) -> DataFrame:
    """Find segments that share an anchor, flagged ``contested`` if the anchor has more than one distinct segment."""
    all_segments = ScratchTable(
        map_chunks(
            texts,
            partial(_segment_chunk, length=length, choices=choices),
            SEGMENT_SCHEMA,
        )
    )
    digests_differ = F.min("digest") != F.max("digest")
    anchors = all_segments.rows.groupBy("anchor").agg(
        F.count("*").alias("pieces"), digests_differ.alias("contested")
    )
    candidates = lookup(
        all_segments.rows,
        anchors.filter(F.col("pieces") > 1).drop("pieces"),
        "anchor",
        "inner",
    )
    candidates = materialize(candidates, as_table=True)
    all_segments.drop()
    return candidates


def _with_segment_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each segment's bytes, grouping segments by text so that each text is shuffled only once."""
    segment = F.struct(*PIECE_KEY, "lead", "start", "size")
    segments_by_text = pieces.groupBy(*TEXT_KEY).agg(
        F.collect_list(segment).alias("wanted")
    )
    # Deduplicate the texts so that each segment is extracted only once.
    source_texts = lookup(
        texts, segments_by_text, TEXT_KEY, "inner", match_nulls=True
    ).dropDuplicates(TEXT_KEY)
    return map_chunks(
        source_texts.select("text", "wanted"),
        _extract_segment_bytes,
        "anchor long, digest long, lead int, text binary",
    )


def _find_shared_spans(
    pieces: DataFrame, segment_count: int, length: int, choices: int, most_pieces: int
) -> DataFrame:
    """Find the spans of distinct segments covered by windows that also occur in another segment."""
    skewed_anchors = (
        pieces.groupBy("anchor")
        .count()
        .filter(F.col("count") > most_pieces)
        .select("anchor")
    )
    skewed_anchors, (skewed_count,) = materialize_with_metrics(
        skewed_anchors, F.count("*"), as_table=True
    )
    skewed_anchors = broadcast_if_small(skewed_anchors, skewed_count)
    bucket = F.pmod(
        "anchor", F.lit(bucket_count(pieces, segment_count, SEGMENTS_PER_BUCKET))
    )
    buckets = lookup(pieces, skewed_anchors, "anchor", "left_anti").withColumn(
        "bucket", bucket
    )
    matches = map_buckets(
        buckets,
        partial(_find_bucket_repeats, length=length),
        "anchor long, digest long, low int, high int",
    )
    if not skewed_count:
        return matches
    skewed_texts = (
        lookup(pieces, skewed_anchors, "anchor", "left_semi")
        .select(*PIECE_KEY, "text")
        .toDF(*TEXT_KEY, "text")
    )
    return matches.union(
        _find_repeated_spans(
            skewed_texts, length, max(choices // NARROWING_FACTOR, 1), most_pieces
        )
    )


def _segment_chunk(chunk: pa.RecordBatch, length: int, choices: int) -> list:
    texts = enumerate(chunk["text"].to_pylist())
    segments = (
        (row, *segment)
        for row, text in texts
        for segment in _iter_segments(text, length, choices)
    )
    rows, *columns = np.fromiter(segments, (np.uint64, 6)).view(np.int64).T
    return [*(chunk[name].take(rows) for name in TEXT_KEY), *columns]


def _iter_segments(text: bytes, length: int, choices: int) -> Iterator[tuple[int, ...]]:
    """Yield each segment's anchor, digest, start, size and ``lead`` (the anchor's offset within the segment)."""
    anchor_bytes = length - choices + 1
    for offset in range(0, len(text) - length + 1, WINDOW_BATCH_SIZE):
        batch = text[offset : offset + WINDOW_BATCH_SIZE + length - 1]
        anchor_positions = _select_anchors(batch, anchor_bytes, choices)
        starts = np.flatnonzero(mark_run_starts(anchor_positions))
        ends = np.append(starts[1:], len(anchor_positions)) + length - 1
        for start, end, pos in zip(
            starts.tolist(),
            ends.tolist(),
            anchor_positions[starts].tolist(),
            strict=True,
        ):
            anchor = xxh3_64_intdigest(batch[pos : pos + anchor_bytes])
            digest = xxh3_64_intdigest(batch[start:end])
            yield anchor, digest, offset + start, end - start, pos - start


def _select_anchors(text: bytes, anchor_bytes: int, choices: int) -> np.ndarray:
    """Return each window's minimizer: the leftmost of its first ``choices`` positions with the lowest prefix hash."""
    position_count = len(text) - anchor_bytes + 1
    prefixes = np.ndarray(
        position_count, "<u8", text + bytes(7), strides=1
    ) << np.uint64(8 * max(8 - anchor_bytes, 0))
    minimizers = (prefixes * HASH_MULTIPLIER) & ~POSITION_MASK | np.arange(
        position_count, dtype=np.uint64
    )
    width = 1
    while width < choices:
        step = min(width, choices - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    return (minimizers & POSITION_MASK).view(np.int64)


def _extract_segment_bytes(chunk: pa.RecordBatch) -> list:
    texts = chunk["text"].to_pylist()
    counts = chunk["wanted"].value_lengths().to_numpy()
    anchors, digests, leads, starts, sizes = chunk["wanted"].flatten().flatten()
    slices = zip(
        np.repeat(np.arange(len(texts)), counts).tolist(),
        starts.to_pylist(),
        sizes.to_pylist(),
        strict=True,
    )
    return [
        anchors,
        digests,
        leads,
        [texts[row][start : start + size] for row, start, size in slices],
    ]


def _find_bucket_repeats(pieces: pa.Table, length: int) -> list:
    texts = pieces["text"].to_pylist()
    bounds = np.cumsum([0, *map(len, texts)])
    windows = _find_repeated_windows(
        b"".join(texts), bounds, pieces["lead"].to_numpy(), length
    )
    segment_ids = np.searchsorted(bounds, windows, side="right") - 1
    is_run_start = mark_run_starts(windows - np.arange(len(windows)), segment_ids)
    rows = segment_ids[is_run_start]
    low = windows[is_run_start] - bounds[rows]
    high = windows[np.roll(is_run_start, -1)] - bounds[rows] + length
    return [*(pieces[name].to_numpy()[rows] for name in PIECE_KEY), low, high]


def _find_repeated_windows(
    data: bytes, bounds: np.ndarray, anchor_offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the start offsets of windows that occur more than once in ``data``, a concatenation of segments.

    Equal windows have the same anchor offset, so segments can be encoded as multi-byte symbols aligned to the anchor.
    A window is then a *core* of whole symbols, matched by the suffix array, plus a few edge bytes on either side.
    """
    width = min(SYMBOL_BYTES, (length + 1) // 2)
    core_length = (length - width + 1) // width
    padded = np.frombuffer(data + bytes(3 * width), np.uint8)
    aligned_starts = bounds[:-1] + anchor_offsets % width
    counts = (bounds[1:] - aligned_starts) // width
    segment_ids = np.repeat(np.arange(len(anchor_offsets)), counts)
    offsets = aligned_starts[segment_ids] + width * (
        np.arange(len(segment_ids)) - (np.cumsum(counts) - counts)[segment_ids]
    )
    symbols = _factorize_rows(sliding_window_view(padded, width)[offsets])

    suffixes = build_suffix_array(symbols)
    suffixes = suffixes[
        offsets[suffixes] + core_length * width <= bounds[1:][segment_ids[suffixes]]
    ]
    cores = sliding_window_view(symbols.astype(np.int32), core_length)[suffixes]
    is_group_start = np.append(True, (cores[1:] != cores[:-1]).any(axis=1))
    has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
    core_ids = np.cumsum(is_group_start)[has_duplicate]
    suffixes = suffixes[has_duplicate]

    offsets = offsets[suffixes]
    segment_ids = segment_ids[suffixes]
    edge_length = length - core_length * width
    edge_bytes = padded[
        offsets[:, None] + np.r_[1 - width : 0, core_length * width : length]
    ]
    is_repeated = np.zeros(len(data), bool)
    for prefix_length in range(width):
        starts = offsets - prefix_length
        in_bounds = (starts >= bounds[segment_ids]) & (
            starts + length <= bounds[segment_ids + 1]
        )
        window_ids = _factorize_rows(
            edge_bytes[in_bounds, width - 1 - prefix_length :][:, :edge_length],
            core_ids[in_bounds],
        )
        is_repeated[starts[in_bounds][np.bincount(window_ids)[window_ids] > 1]] = True
    return np.flatnonzero(is_repeated)


def _factorize_rows(byte_rows: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Assign integer codes so that two rows share a code if and only if they are equal."""
    packed = np.zeros((len(byte_rows), -(-byte_rows.shape[1] // 8)), np.uint64)
    packed.view(np.uint8)[:, : byte_rows.shape[1]] = byte_rows
    keys = [*packed.T, *columns]
    order = np.lexsort(keys)
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(mark_run_starts(*(key[order] for key in keys)))
    return codes


def _remove_spans(
    texts: list[bytes | None], spans: list[list[dict] | None]
) -> list[bytes | None]:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(s["end"] for s in text_spans)]
        ends = [*(s["start"] for s in text_spans), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(starts, ends, strict=True)
        )

    return [
        text_spans and remove_from_text(text, text_spans)
        for text, text_spans in zip(texts, spans, strict=True)
    ]
