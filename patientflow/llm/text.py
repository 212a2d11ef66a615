"""Column expressions for text, words and spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def lower_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Lowercase the text and extract all matches of ``pattern``. Null text returns an empty array."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(pattern), 0)


def span(start: Column, end: Column) -> Column:
    """Build a 0-based span from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both their starts and their ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda s, i: (i == 0) | (F.get(spans, i - 1)["end"] < s["start"])
    )
    last_spans = F.filter(
        spans,
        lambda s, i: F.coalesce(s["end"] < F.get(spans, i + 1)["start"], F.lit(True)),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: span(first["start"], last["end"])
    )


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def lower_hex(value: Column, digits: int) -> Column:
    return F.lpad(F.lower(F.hex(value)), digits, "0")
