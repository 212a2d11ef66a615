"""Detect and redact personally identifiable information (PII).

Four strict regex patterns detect high-confidence PII: email addresses, IPv4 addresses, valid card numbers and
international phone numbers. A conditional random field (CRF) over word shapes adds PII identifiable only by format and
context, such as a name after a title, a local phone number, a mistyped card number or a secret after ``token =``.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientflow.llm.chunks import make_chunked_udf
from patientflow.llm.crf import ChainCrf, fit_crf
from patientflow.llm.text import null_to_empty
from patientflow.llm.word_shapes import ShapedTexts, extract_word_shapes

FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
# The first group is optional so that a long run without it is consumed once instead of rescanned from each character.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
    "ip": re.compile(r"[0-9]+((?:\.[0-9]++){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
DIGIT = re.compile("[0-9]")
OCTET = re.compile("0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")
OUTSIDE, UNKNOWN_FEATURE = 0, 0

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Tagger:
    """A trained PII tagger with BIO labels: 0 is outside; kind n (1-based) uses 2n - 1 for begin and 2n for inside."""

    kinds: tuple[str, ...]
    features: dict[bytes, int]
    crf: ChainCrf
    longest_example: int

    def find(self, text: Column | str) -> Column:
        """Return the ``kind``, ``start`` and ``end`` (in code points) of every PII span in the full text.

        Spans are sorted by kind, with the four regex kinds first, then by start. Regex matches are flagged
        ``by_pattern`` and always kept; the model adds spans they don't fully cover. Null and empty texts have no spans.
        """
        return make_chunked_udf(self._findings, FINDINGS_TYPE)(
            F.make_valid_utf8(null_to_empty(text))
        )

    def redact(self, text: Column | str) -> Column:
        """Replace each span or group of overlapping spans with a placeholder like ``<EMAIL>``, preserving nulls."""
        return F.coalesce(
            make_chunked_udf(self._changed_texts, "string")(
                F.make_valid_utf8(null_to_empty(text))
            ),
            text,
        )

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Return the spans predicted by the CRF alone for each text."""
        shapes = extract_word_shapes(
            texts, lambda feature: self.features.get(feature, UNKNOWN_FEATURE)
        )
        labels = self.crf.decode(shapes.sequences)
        kind_ids = (labels + 1) // 2
        is_start = (labels % 2 == 1) | (labels == OUTSIDE)
        spans = [[] for _ in texts]
        first_words, last_words = (
            np.flatnonzero(mask & (kind_ids > 0))
            for mask in (is_start, np.roll(is_start, -1))
        )
        for first, last in zip(first_words, last_words, strict=True):
            row = (
                np.searchsorted(shapes.offsets, shapes.starts[first], side="right") - 1
            )
            start, end = (
                position - int(shapes.offsets[row])
                for position in shapes.without_marks(first, last)
            )
            # A span far longer than any training span is a list in an unseen format, not a single entity.
            if start < end and last - first < 2 * self.longest_example:
                spans[row].append((self.kinds[kind_ids[first] - 1], start, end))
        return spans

    def _findings(self, texts: list[str]) -> list[list[tuple]]:
        def merge_findings(text: str, model_spans: list[Span]) -> list[tuple]:
            findings, covered = [], np.zeros(len(text), bool)
            for kind, start, end in find_pattern_spans(text):
                findings.append((kind, start, end, True))
                covered[start:end] = True
            for kind, start, end in model_spans:
                # Word shapes can't reveal an out-of-range octet, so leave IPv4 addresses to the regex validation.
                has_ipv4_format = kind == "ip" and PATTERNS["ip"].fullmatch(
                    text, start, end
                )
                if not has_ipv4_format and not covered[start:end].all():
                    findings.append((kind, start, end, False))
            return sorted(
                findings, key=lambda span: (self.kinds.index(span[0]), *span[1:])
            )

        return list(map(merge_findings, texts, self.tag(texts)))

    def _changed_texts(self, texts: list[str]) -> list[str | None]:
        def redact_spans(text: str, spans: list[tuple]) -> str | None:
            parts, cursor = [], 0
            for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
                if start >= cursor:
                    parts += [text[cursor:start], f"<{kind.upper()}>"]
                cursor = max(cursor, end)
            return "".join([*parts, text[cursor:]]) if spans else None

        return list(map(redact_spans, texts, self._findings(texts)))


def train_tagger(
    examples: DataFrame, *, max_rows: int = 5_000, max_chars: int = 2_000
) -> Tagger:
    """Train a tagger on a small table of ``text`` and labelled ``spans`` (``kind``, ``start`` and ``end``).

    Training runs on the driver, on at most ``max_rows`` rows sampled by hash from texts of up to ``max_chars``
    characters. Null texts and incomplete spans are skipped, and rows are not deduplicated. A model trained on no
    examples predicts no spans.
    """
    valid_spans = F.filter(
        "spans", lambda span: span["kind"].isNotNull() & (span["start"] < span["end"])
    )
    eligible = examples.filter(F.length("text") <= max_chars).select(
        "text", valid_spans.alias("spans")
    )
    rows = eligible.orderBy(F.xxhash64("text", "spans")).take(max_rows)
    spans = [
        [(span.kind, span.start, span.end) for span in row.spans or ()] for row in rows
    ]
    kinds = (
        *PATTERNS,
        *sorted(
            {kind for row_spans in spans for kind, _, _ in row_spans} - set(PATTERNS)
        ),
    )
    features = defaultdict(count(UNKNOWN_FEATURE + 1).__next__)
    shapes = extract_word_shapes([row.text for row in rows], features.__getitem__)
    crf = fit_crf(
        shapes.sequences,
        _encode_labels(shapes, spans, kinds),
        len(features) + 1,
        _allowed_transitions(kinds),
    )
    max_span_words = max(
        (
            len(row.text[span.start : span.end].split())
            for row in rows
            for span in row.spans or ()
        ),
        default=0,
    )
    return Tagger(kinds, dict(features), crf, max_span_words)


def redact_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Redact PII in ``text`` and recompute ``n_chars`` if present, preserving all rows and other columns."""
    redacted = docs.withColumn("text", tagger.redact("text"))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost non-overlapping matches. Invalid matches are dropped without rescanning."""
    has_digit = DIGIT.search(text)
    for kind, pattern in PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if match[1] and _is_valid(kind, match[0]):
                    yield kind, *match.span()


def _is_valid(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(OCTET.fullmatch(octet) for octet in match.split("."))
    digits = [int(digit) for digit in DIGIT.findall(match)]
    if kind == "card":
        luhn_checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _allowed_transitions(kinds: tuple[str, ...]) -> np.ndarray:
    """Build the BIO transition mask: an inside label must follow a begin or inside label of the same kind."""
    prev_label, next_label = np.indices((2 * len(kinds) + 1,) * 2)
    return (
        (next_label == OUTSIDE)
        | (next_label % 2 == 1)
        | ((prev_label + 1) // 2 == next_label // 2)
    )


def _encode_labels(
    shapes: ShapedTexts, spans: list[list[Span]], kinds: tuple[str, ...]
) -> np.ndarray:
    labels = np.full(len(shapes.words), OUTSIDE)
    for offset, row_spans in zip(shapes.offsets, spans, strict=False):
        for kind, start, end in row_spans:
            first = np.searchsorted(shapes.ends, offset + start, side="right")
            span_labels = labels[first : np.searchsorted(shapes.starts, offset + end)]
            span_labels[:] = 2 * kinds.index(kind) + 2
            span_labels[:1] -= 1
    return labels
