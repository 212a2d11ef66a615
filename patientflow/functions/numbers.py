"""Numeric casts and aggregations that tolerate malformed and non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
BIGINT_LIMIT = float(2**63)


def parse_bigint(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces. Return null on invalid input or overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def round_to_bigint(number: Column) -> Column:
    """Cast to bigint, rounding half to even instead of truncating. Return null for NaN, infinities and overflow."""
    return F.when(
        (number >= -BIGINT_LIMIT) & (number < BIGINT_LIMIT),
        F.rint(number).try_cast("bigint"),
    )


def finite(number: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def null_to_zero(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def sum_finite(number: Column) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return null_to_zero(F.sum(finite(number)))
