"""Normalized join keys for matching people across the clinic database and the CRM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patientflow.functions.text import blank_to_null

PHONE_DIGITS = 10
# Ten digits that are not all the same.
VALID_PHONE_PATTERN = r"^(?!(.)\1{9}).{10}"
PLACEHOLDER_DOMAIN = ".invalid"


def phone_key(phone: Column) -> Column:
    """Return the last ten digits, or null if there are fewer or all ten are identical (a placeholder)."""
    digits = F.right(F.regexp_replace(phone, "[^0-9]+", ""), F.lit(PHONE_DIGITS))
    return F.regexp_substr(digits, F.lit(VALID_PHONE_PATTERN))


def email_key(email: Column) -> Column:
    """Trim and lowercase the address. Return null for placeholders and values without an '@'."""
    address = F.lower(F.trim(email))
    return F.when(
        address.contains("@") & ~address.endswith(PLACEHOLDER_DOMAIN), address
    )


def normalize_name(name: Column) -> Column:
    """Trim and lowercase the name. Return null if the result is empty."""
    return blank_to_null(F.lower(F.trim(name)))


def plain_name(name: Column) -> Column:
    """Normalize the name and collapse consecutive spaces."""
    return F.regexp_replace(normalize_name(name), " {2,}", " ")
