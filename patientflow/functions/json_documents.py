"""Strict JSON document parsing built on Spark's parser, which otherwise accepts trailing content."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    "maxStringLen": str(2**31 - 1),
}
# Randomized to avoid collisions with document keys.
SENTINEL_KEY = f"end_{uuid.uuid4().hex}"


def is_json_object(document: Column) -> Column:
    """Check whether the entire string is a single valid JSON object."""
    return _parse_document(document).isNotNull()


def parse_json_array(document: Column, key: str, element_type: str) -> Column:
    """Parse the array at a top-level key. Null unless the input is one JSON object and all elements match the type."""
    return _parse_document(document, f"`{key}`: array<{element_type}>")[key]


def string_struct_type(keys: Sequence[str]) -> str:
    """Build a DDL struct type that reads ``keys`` as text: strings are decoded, other values become compact JSON.

    Keys are case-sensitive, and duplicate keys use the last value. In compact JSON, Spark escapes
    characters above U+FFFF, such as emoji.
    """
    fields = ", ".join(f"`{key}`: string" for key in keys)
    return f"struct<{fields}>"


def _parse_document(document: Column, *fields: str) -> Column:
    """Parse the document inside an array, requiring an appended sentinel as the second element to reject trailing content."""
    wrapped = F.concat(
        F.lit('{"values":['), document, F.lit(f',{{"{SENTINEL_KEY}":true}}]}}')
    )
    fields_ddl = ", ".join([f"{SENTINEL_KEY}: boolean", *fields])
    parsed = F.from_json(
        wrapped,
        f"struct<values: array<struct<{fields_ddl}>>, broken: string>",
        STRICT_JSON_OPTIONS,
    )

    def unwrap_document(wrapper: Column) -> Column:
        is_valid = (
            wrapper["broken"].isNull()
            & F.get(wrapper["values"], 1)[SENTINEL_KEY].isNotNull()
        )
        return F.when(is_valid, F.get(wrapper["values"], 0))

    # Bind the parsed value to a lambda variable so that Spark doesn't reparse it for each reference.
    return F.transform(F.array(parsed), unwrap_document)[0]
