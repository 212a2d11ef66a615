"""Score toxicity by how much better a text compresses with a toxic zstandard dictionary than with an ordinary one.

Toxic texts consist mostly of ordinary words, so frequency-based dictionaries for the two classes are nearly identical.
They are trained contrastively instead. The toxic dictionary holds the words that distinguish toxic texts. The ordinary
dictionary holds every fragment of ordinary text that the toxic one would otherwise compress better.

Each text is compressed in short windows with both. Bytes saved by the toxic dictionary beyond a margin count as evidence.
The margin and the mapping from evidence to toxicity probability are calibrated on all labelled texts.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientflow.llm.chunks import make_chunked_udf, map_chunks
from patientflow.llm.text import ALPHANUMERIC_PATTERN, lower_words
from patientflow.operators.joins import filter_not_null
from patientflow.operators.skipping import MAX_BROADCAST_IDS
from patientflow.workspace import ScratchTable, materialize_with_metrics

TOXICITY_THRESHOLD = 0.7
MIN_MATCH_LENGTH = 6
MARGINS = (0, 1, 2, 3, 4)
# Below 64 literal bytes, zstandard skips entropy coding, whose savings would mask those of a single match.
WINDOW_PATTERN = re.compile(rb".{1,52} |.{52}", re.DOTALL)
# zstandard stores a block raw if it saves only a few bytes, and starts no match in the last eight. Padding avoids both.
WINDOW_FRAME = bytes(16) + b" %b" + bytes(range(1, 9))
# Score each text by its most toxic passage of this many windows, so long texts do not dilute the evidence.
PASSAGE_WINDOWS = 100
# Smoothing term added to the window count when averaging evidence, so short texts need slightly more of it.
EXTRA_WINDOWS = 10
# Dictionary size limits, which cap the toxic words at about 100 kB.
CANDIDATE_WORDS = 50_000
DICTIONARY_WORDS = 2_000
LONGEST_WORD = 48
# The lower confidence bound on a word's toxic rate must be at least this fraction of the way from the base rate to 1.
LEAST_LEAD, CONFIDENCE = 1 / 3, 1.96
MIN_VOTES = 0.3
CALIBRATION_STEPS_PER_DOUBLING = 4


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the two dictionaries. Entries are separated by newlines, which never occur in a window."""

    toxic: bytes
    ordinary: bytes

    def evidence(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return, for each text, the bytes per window that the toxic dictionary saves beyond each of ``MARGINS``."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)
        margins = np.array(MARGINS)[:, None]
        no_match_window = WINDOW_FRAME % bytes(range(128, 180))
        overhead = len(compress_toxic(no_match_window)) - len(no_match_window)

        def count_bytes_saved(window: bytes) -> int:
            """Compare compressed sizes. Most windows have no toxic match and cannot save bytes, so they return 0."""
            toxic_size = len(compress_toxic(window))
            return (
                len(compress_ordinary(window)) - toxic_size
                if toxic_size < len(window) + overhead
                else 0
            )

        def compute_evidence(text: bytes) -> np.ndarray:
            windows = [
                WINDOW_FRAME % window for window in WINDOW_PATTERN.findall(text + b" ")
            ]
            savings = np.array([0, *map(count_bytes_saved, windows)])
            prefix_sums = np.maximum(savings - margins, 0).cumsum(axis=1)
            passage_len = min(len(windows), PASSAGE_WINDOWS)
            return (
                prefix_sums[:, passage_len:]
                - prefix_sums[:, : len(savings) - passage_len]
            ).max(axis=1) / (passage_len + EXTRA_WINDOWS)

        return [compute_evidence(text) for text in texts]


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity probabilities (``chances``) at ascending ``thresholds`` of evidence beyond ``margin``."""

    dictionaries: CompressionDictionaries
    margin: int
    thresholds: tuple[float, ...]
    chances: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null and empty texts have no evidence and score lowest."""
        return make_chunked_udf(self._chances, "double")(
            _join_words(lower_words(text, ALPHANUMERIC_PATTERN))
        )

    def _chances(self, texts: list[bytes]) -> np.ndarray:
        evidence = [
            by_margin[MARGINS.index(self.margin)]
            for by_margin in self.dictionaries.evidence(texts)
        ]
        return np.interp(evidence, self.thresholds, self.chances)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the ``text`` of every row whose ``doc_id`` has a ``toxic`` label of 0 or 1, without sampling.

    Null labels and ids count as unlabelled. Texts are deduplicated, and an id or text with conflicting labels is
    treated as toxic. Other columns are ignored. Without labels, every text scores 0.5.
    """
    labels = (
        filter_not_null(labels, "toxic")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    labels, (n_labels,) = materialize_with_metrics(labels, F.count("*"), as_table=True)
    labels = F.broadcast(labels) if n_labels <= MAX_BROADCAST_IDS else labels
    texts = (
        docs.select("doc_id", "text")
        .join(labels, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic"))
    )
    examples = ScratchTable(
        texts.withColumn("text", lower_words("text", ALPHANUMERIC_PATTERN)).toDF(
            "words", "toxic"
        )
    )
    model = _calibrate(_train_dictionaries(examples.rows), examples.rows)
    examples.drop()
    return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving all columns. Rows are scored independently."""
    return docs.filter(model.score("text") < threshold)


def _join_words(words: Column) -> Column:
    return F.array_join(words, " ").cast("binary")


def _train_dictionaries(examples: DataFrame) -> CompressionDictionaries:
    doc_words = examples.withColumn("example", F.xxhash64("words")).withColumn(
        "word", F.explode(F.array_distinct("words"))
    )
    doc_counts = doc_words.groupBy("word").agg(
        F.count("*").alias("texts"), F.count_if("toxic").alias("toxic")
    )
    vocabulary = ScratchTable(doc_counts, F.zeroifnull(F.sum("toxic") / F.sum("texts")))
    (base_rate,) = vocabulary.totals
    is_likely_toxic = F.col("toxic") / F.col("texts") > (1 + base_rate) / 2
    toxic_words = _select_toxic_words(
        doc_words.filter("toxic"), vocabulary.rows.filter(is_likely_toxic), base_rate
    )
    toxic_dict = _serialize_dictionary([f" {word} ".encode() for word in toxic_words])
    ordinary_words = vocabulary.rows.filter(~is_likely_toxic).select(
        F.col("word").cast("binary").alias("text")
    )
    # Safe to collect: fragments are substrings of the toxic dictionary's entries, so their count is bounded.
    fragments = (
        map_chunks(
            ordinary_words,
            partial(_find_shared_fragments, toxic=toxic_dict),
            "fragment binary",
        )
        .distinct()
        .collect()
    )
    vocabulary.drop()
    return CompressionDictionaries(
        toxic_dict,
        _serialize_dictionary(
            _drop_contained_fragments({bytes(fragment) for (fragment,) in fragments})
        ),
    )


def _select_toxic_words(
    toxic_doc_words: DataFrame, vocabulary: DataFrame, base_rate: float
) -> list[str]:
    """Select words whose toxic rate is well above the base rate, using the lower bound of the Wilson score interval.

    Each toxic text splits one vote among its candidate words, which downweights rare words shared by near-duplicates.
    """
    n_toxic, n_texts = F.col("toxic"), F.col("texts")
    error_term = CONFIDENCE * F.sqrt(
        n_toxic * (1 - n_toxic / n_texts) + CONFIDENCE**2 / 4
    )
    lower_bound = (n_toxic + CONFIDENCE**2 / 2 - error_term) / (n_texts + CONFIDENCE**2)
    is_eligible = (lower_bound >= base_rate + LEAST_LEAD * (1 - base_rate)) & (
        F.octet_length("word") <= LONGEST_WORD
    )
    candidates = (
        vocabulary.filter(is_eligible)
        .orderBy(F.desc(lower_bound), "word")
        .limit(CANDIDATE_WORDS)
        .select("word")
    )
    doc_candidates = toxic_doc_words.join(F.broadcast(candidates), "word")
    doc_candidates = doc_candidates.groupBy("example").agg(
        F.collect_list("word").alias("words")
    )
    votes = doc_candidates.select(
        (1 / F.size("words")).cast("decimal(9, 8)").alias("vote"),
        F.explode("words").alias("word"),
    )
    selected = (
        votes.groupBy("word")
        .agg(F.sum("vote").alias("votes"))
        .filter(F.col("votes") >= MIN_VOTES)
    )
    return [
        row.word
        for row in selected.orderBy(F.desc("votes"), "word").take(DICTIONARY_WORDS)
    ]


def _find_shared_fragments(words: pa.RecordBatch, toxic: bytes) -> list[list[bytes]]:
    """Return the longest toxic dictionary match at each position in ``words``, deduplicated."""
    seeds = {toxic[start : start + MIN_MATCH_LENGTH] for start in range(len(toxic))}

    def iter_matches(word: bytes) -> Iterator[bytes]:
        for start in range(len(word) - MIN_MATCH_LENGTH + 1):
            if word[start : (end := start + MIN_MATCH_LENGTH)] in seeds:
                while end < len(word) and word[start : end + 1] in toxic:
                    end += 1
                yield word[start:end]

    return [
        list(
            {
                match
                for word in words["text"].to_pylist()
                for match in iter_matches(b" %b " % word)
            }
        )
    ]


def _drop_contained_fragments(fragments: set[bytes]) -> list[bytes]:
    """Drop fragments contained in others. Their suffixes are also fragments, so prefix and suffix checks suffice."""
    prefixes = {
        fragment[:end]
        for fragment in fragments
        for end in range(MIN_MATCH_LENGTH, len(fragment))
    }
    return sorted(fragments - prefixes - {fragment[1:] for fragment in fragments})


def _serialize_dictionary(entries: Sequence[bytes]) -> bytes:
    """A dictionary's content. Its last eight bytes are never matched."""
    return b"\n".join([b"", *entries, b"\n" * 8])


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=MIN_MATCH_LENGTH,
        window_log=14,
        hash_log=17,
        chain_log=17,
        search_log=6,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _calibrate(
    dictionaries: CompressionDictionaries, examples: DataFrame
) -> ToxicityModel:
    """Fit an isotonic regression to each margin's evidence histogram and select the margin with the lowest error."""
    evidence = make_chunked_udf(dictionaries.evidence, "array<double>")(
        _join_words(F.col("words"))
    )
    evidence_by_margin = examples.select(
        "toxic", F.posexplode(evidence).alias("margin", "evidence")
    )
    bin_index = F.floor(F.log2("evidence") * CALIBRATION_STEPS_PER_DOUBLING)
    level = F.zeroifnull(
        F.pow(2.0, (bin_index + 0.5) / CALIBRATION_STEPS_PER_DOUBLING)
    ).alias("level")
    histogram = sorted(
        evidence_by_margin.groupBy("margin", level)
        .agg(F.count_if("toxic"), F.count("*"))
        .collect()
    )
    fits = [
        _fit_isotonic([row[1:] for row in histogram if row.margin == i])
        for i in range(len(MARGINS))
    ]
    errors = [
        sum(pool.toxic * (1 - pool.toxic / pool.texts) for pool in pools)
        for pools in fits
    ]
    best_index = errors.index(min(errors))
    knots = {
        level: pool.chance
        for pool in fits[best_index]
        for level in (pool.lowest, pool.highest)
    } or {0.0: 0.5}
    return ToxicityModel(
        dictionaries, MARGINS[best_index], tuple(knots), tuple(knots.values())
    )


@dataclass(frozen=True)
class _IsotonicPool:
    lowest: float
    highest: float
    toxic: int
    texts: int

    @property
    def chance(self) -> float:
        return (self.toxic + 0.5) / (self.texts + 1)


def _fit_isotonic(bins: Sequence[tuple[float, int, int]]) -> list[_IsotonicPool]:
    """Fit an isotonic regression by pooling adjacent bins until the probabilities are strictly increasing (PAVA)."""
    pools: list[_IsotonicPool] = []
    for level, n_toxic, n_texts in bins:
        pool = _IsotonicPool(level, level, n_toxic, n_texts)
        while pools and pools[-1].chance >= pool.chance:
            previous = pools.pop()
            pool = _IsotonicPool(
                previous.lowest,
                level,
                previous.toxic + pool.toxic,
                previous.texts + pool.texts,
            )
        pools.append(pool)
    return pools
