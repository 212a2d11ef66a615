"""Type-preserving string encoding for JSON values.

``from_json`` can read any value as a string, but that makes ``"12"`` and ``12`` indistinguishable. The variant
type preserves types, but loses key order and rejects duplicate keys.

Instead, a regex first prefixes every string, including keys, with a marker. A value read from the marked
JSON is a *token*: its first character identifies its JSON type, and ``token_text`` strips the markers.
JSON null and missing values are null tokens.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patientflow.functions.json_documents import (
    STRICT_JSON_OPTIONS,
    parse_json_array,
    string_struct_type,
)

STRING_MARKER = "s"
# Matches the rest of a string after its opening quote. Never backtracks, even on a truncated document.
STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'


def extract_array_tokens(document: Column, key: str) -> Column:
    """Return the array at a top-level key as tokens, or null unless the input is one JSON object with that array."""
    return parse_json_array(
        F.regexp_replace(document, f'"{STRING_TAIL_PATTERN}', f'"{STRING_MARKER}$1'),
        STRING_MARKER + key,
        "string",
    )


def token_fields(token: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` into a struct of tokens. Keys are case-sensitive; duplicate keys use the last value."""
    marked_keys = [STRING_MARKER + key for key in keys]
    return F.from_json(
        F.when(is_object(token), token),
        string_struct_type(marked_keys),
        STRICT_JSON_OPTIONS,
    ).cast(string_struct_type(keys))


def token_keys(token: Column) -> Column:
    """Return the object's distinct keys in order of first occurrence."""
    return F.transform(F.array_distinct(F.json_object_keys(token)), _strip_marker)


def token_members(token: Column) -> Column:
    """Return the object's members as structs of ``key`` and ``token``. Duplicate keys use the last value."""

    def extract_members(parsed: Column) -> Column:
        keys = F.map_keys(parsed)
        entries = F.map_entries(parsed)
        last_per_key = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(keys)), entry.key
            ),
        )
        deduped = F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(last_per_key)
        return F.transform(
            deduped,
            lambda entry: F.struct(
                _strip_marker(entry.key).alias("key"), entry.value.alias("token")
            ),
        )

    return F.transform(
        F.array(F.from_json(token, "map<string, string>", STRICT_JSON_OPTIONS)),
        extract_members,
    )[0]


def is_object(token: Column) -> Column:
    return token.startswith("{")


def is_string(token: Column) -> Column:
    return token.startswith(STRING_MARKER)


def is_integer(token: Column) -> Column:
    return token.rlike(r"^-?[0-9]+\z")


def token_type(token: Column) -> Column:
    """Return the token's JSON type: 'null', 'string', 'object', 'array', 'boolean' or 'number'."""
    return (
        F.when(token.isNull(), "null")
        .when(is_string(token), "string")
        .when(is_object(token), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def token_text(token: Column) -> Column:
    """Return decoded text for string tokens and compact JSON for other types. Nulls are preserved."""
    compact_json = F.regexp_replace(
        token, f'"{STRING_MARKER}?{STRING_TAIL_PATTERN}', '"$1'
    )
    return F.when(is_string(token), _strip_marker(token)).otherwise(compact_json)


def _strip_marker(text: Column) -> Column:
    return F.substr(text, F.lit(len(STRING_MARKER) + 1))
