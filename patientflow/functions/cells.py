"""Format a DataFrame for spreadsheet export in a single projection, with one formatting rule per column."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, NumericType

from patientflow.functions.numbers import finite, parse_bigint, round_to_bigint
from patientflow.functions.text import null_to_blank

SHEET_DATE_FORMAT = "dd-MM-yyyy"
# A leading apostrophe makes a spreadsheet treat digits as text.
TEXT_ESCAPE_PREFIX = "'"

# String literals that earlier exports wrote for missing or infinite values.
NULL_LITERALS = ("nan", "None", "NaT")
INFINITY_LITERALS = ("inf", "-inf")

FLOATING_TYPES = (FloatType, DoubleType)


def text_cells(
    rows: DataFrame, *, blank_words: Collection[str] = NULL_LITERALS
) -> DataFrame:
    """Cast every column to string, replacing missing values and values in ``blank_words`` with ''."""

    def format_cell(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, FLOATING_TYPES):
            value = finite(value)
        elif isinstance(data_type, BooleanType):
            value = F.when(value, "True").when(~value, "False")
        return _to_text_cell(value, blank_words)

    return rows.withColumns(
        {
            field.name: format_cell(rows[i], field.dataType)
            for i, field in enumerate(rows.schema)
        }
    )


def typed_cells(
    rows: DataFrame,
    *,
    dates: Collection[str] = (),
    numbers: Collection[str] = (),
    text_numbers: Collection[str] = (),
    blank_words: Collection[str] = NULL_LITERALS + INFINITY_LITERALS,
) -> DataFrame:
    """Format each column so that a spreadsheet infers the correct type.

    ``dates`` are formatted as dd-MM-yyyy. ``numbers`` are parsed as integers if they are strings.
    ``text_numbers``, such as phone numbers, become integers prefixed with an apostrophe. Names not in
    ``rows`` are ignored. Other numeric columns stay numeric, booleans become 1 or 0, and the rest
    are cast to string, with missing values and ``blank_words`` replaced by ''.
    """

    def format_cell(value: Column, name: str, data_type: DataType) -> Column:
        if name in dates:
            return null_to_blank(
                F.date_format(value.try_cast("date"), SHEET_DATE_FORMAT)
            )
        if name in text_numbers:
            return null_to_blank(
                F.concat(
                    F.lit(TEXT_ESCAPE_PREFIX),
                    _to_integer_cell(value, data_type).cast("string"),
                )
            )
        if isinstance(data_type, FLOATING_TYPES):
            return finite(value)
        if isinstance(data_type, NumericType):
            return value
        if isinstance(data_type, BooleanType):
            return value.cast("int")
        return (
            _to_integer_cell(value, data_type)
            if name in numbers
            else _to_text_cell(value, blank_words)
        )

    return rows.withColumns(
        {
            field.name: format_cell(rows[i], field.name, field.dataType)
            for i, field in enumerate(rows.schema)
        }
    )


def _to_integer_cell(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, FLOATING_TYPES):
        return round_to_bigint(value)
    if isinstance(data_type, NumericType):
        return F.round(value).try_cast("bigint")
    return parse_bigint(value.cast("string"))


def _to_text_cell(value: Column, blank_words: Collection[str]) -> Column:
    text = value.cast("string")
    return F.when(text.isNull() | text.isin(list(blank_words)), "").otherwise(text)
