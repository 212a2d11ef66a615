"""String predicates and cleaning functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, WHITESPACE_CODE_POINTS))


def strip_white_space(text: Column) -> Column:
    """Trim Unicode whitespace, including the tabs and non-breaking spaces in pasted cells that ``trim`` misses."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_non_empty(text: Column) -> Column:
    """Check that the string is neither null nor ''. Whitespace-only strings count as non-empty."""
    return text.isNotNull() & (text != "")


def blank_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def null_to_blank(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def starts_or_ends_with(text: Column, substring: str) -> Column:
    """Check whether the untrimmed text starts or ends with ``substring``, ignoring case."""
    lowercase_text = F.lower(text)
    return lowercase_text.startswith(substring.lower()) | lowercase_text.endswith(
        substring.lower()
    )


def format_yes_no(flag: Column) -> Column:
    """Format a boolean as 'Yes' or 'No', preserving nulls."""
    return F.when(flag, "Yes").when(~flag, "No")
