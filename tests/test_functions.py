from datetime import date, datetime

import pytest

from patientflow.functions.cells import text_cells, typed_cells
from patientflow.functions.contacts import email_key, phone_key, plain_name
from patientflow.functions.dates import (
    Period,
    parse_time,
    parse_typed_time,
    rolling_months,
    shift_months,
)
from patientflow.functions.numbers import finite, parse_bigint, round_to_bigint
from patientflow.functions.text import starts_or_ends_with, strip_white_space
from patientflow.operators.rows import create_local_df
from tests.support import evaluate_column_function, collect_sorted_rows, settings

NAN, INFINITY = float("nan"), float("inf")


def assert_function_results(
    spark, column_fn, expected: dict, data_type: str = "string"
) -> None:
    for ansi_enabled in (True, False):
        with settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert evaluate_column_function(
                spark, column_fn, list(expected), data_type
            ) == list(expected.values())


def test_parse_bigint_requires_ascii_digits_with_optional_sign(spark):
    valid = {
        " 12 ": 12,
        "+0012": 12,
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "5": 5,
    }
    invalid = [
        "",
        " ",
        "1.0",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "--1",
        "١٢",
        "0x1F",
        str(2**63),
        None,
    ]
    assert_function_results(spark, parse_bigint, valid | dict.fromkeys(invalid))


def test_amounts_round_half_to_even(spark):
    valid = {0.5: 0, 1.5: 2, 2.5: 2, -2.5: -2, 99.5: 100, 2.6: 3, -(2.0**63): -(2**63)}
    assert_function_results(
        spark,
        round_to_bigint,
        valid | dict.fromkeys([NAN, INFINITY, -INFINITY, 2.0**63, None]),
        "double",
    )


def test_non_finite_numbers_become_null(spark):
    assert_function_results(
        spark,
        finite,
        {-1.5: -1.5, 1e308: 1e308, NAN: None, INFINITY: None, -INFINITY: None},
        "double",
    )


def test_timestamp_parsing_requires_valid_value_and_exact_format(spark):
    invalid = [
        "2025-02-30 10:00:00",
        "2025-06-01 24:00:00",
        "2025-06-01T10:00:00",
        "2025-6-1 10:00:00",
        "2025-06-01",
    ]
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)
    } | dict.fromkeys([*invalid, "soon", "", None])
    assert_function_results(spark, parse_time, expected | {"01-06-2025": None})
    assert_function_results(
        spark,
        parse_typed_time,
        expected | {"01-06-2025": datetime(2025, 6, 1), "29-02-2025": None},
    )


def test_strips_only_leading_and_trailing_whitespace(spark):
    zero_width = "\u200ba"
    assert_function_results(
        spark,
        strip_white_space,
        {"\t\u00a0 a b\u3000\r\n": "a b", " ": "", zero_width: zero_width},
    )


def test_starts_or_ends_with_is_case_insensitive(spark):
    expected = {
        "Test x": True,
        "x TEST": True,
        "Latest": True,
        " test ": False,
        "a test b": False,
        None: None,
    }
    assert_function_results(
        spark, lambda name: starts_or_ends_with(name, "test"), expected
    )


def test_contact_keys_are_normalized(spark):
    phones = dict.fromkeys(
        ["5550000001", "+999 (555) 000-0001", "05550000001"], "5550000001"
    )
    assert_function_results(
        spark,
        phone_key,
        phones
        | dict.fromkeys(["555000000", "0000000000", "+91111111111", "n/a", None]),
    )
    assert_function_results(
        spark,
        email_key,
        {" A@Example.org ": "a@example.org", "x@y.INVALID": None, "na": None},
    )
    assert_function_results(
        spark, plain_name, {"  Ásha   Rao ": "ásha rao", " ": None, None: None}
    )


@pytest.mark.parametrize(
    ("today", "months", "first"),
    [
        (date(2025, 6, 15), 12, date(2024, 6, 1)),
        (date(2025, 1, 31), 24, date(2023, 1, 1)),
    ],
)
def test_rolling_period_starts_on_first_of_month(today, months, first):
    assert rolling_months(today, months) == Period(first, today)


def test_shift_months_clamps_to_month_end():
    assert shift_months(date(2024, 3, 31), -1) == date(2024, 2, 29)


def test_period_includes_entire_first_and_last_day(spark):
    period = Period(date(2024, 6, 1), date(2025, 6, 15))
    in_range = dict.fromkeys(
        [datetime(2024, 6, 1), datetime(2025, 6, 15, 23, 59, 59, 999_999)], True
    )
    out_of_range = dict.fromkeys(
        [datetime(2024, 5, 31, 23, 59, 59), datetime(2025, 6, 16)], False
    )
    assert_function_results(
        spark,
        lambda _: period.has_time("value"),
        in_range | out_of_range,
        "timestamp_ntz",
    )


def test_period_supports_min_and_max_dates(spark):
    full_range = Period(date.min, date.max)
    assert_function_results(
        spark,
        lambda _: full_range.has_time("value"),
        {datetime.min: True, datetime.max: True},
        "timestamp_ntz",
    )


@pytest.fixture
def mixed_rows(spark):
    rows = [
        (date(2025, 6, 1), " 07 ", "+5550000001", True, 1.5, "inf"),
        (None, "x", "n/a", None, INFINITY, "None"),
    ]
    return create_local_df(
        spark,
        rows,
        "day date, staff string, phone string, flag boolean, fee double, note string",
    )


def test_typed_cells_formats_listed_columns_and_ignores_missing_columns(mixed_rows):
    cells_df = typed_cells(
        mixed_rows,
        dates=["day", "absent"],
        numbers=["staff"],
        text_numbers=["phone", "missing"],
    )
    assert cells_df.columns == mixed_rows.columns
    assert collect_sorted_rows(cells_df) == [
        ("", None, "", None, None, ""),
        ("01-06-2025", 7, "'5550000001", 1, 1.5, ""),
    ]


def test_text_cells_converts_all_columns_to_strings(mixed_rows):
    assert collect_sorted_rows(text_cells(mixed_rows)) == [
        ("", "x", "n/a", "", "", ""),
        ("2025-06-01", " 07 ", "+5550000001", "True", "1.5", "inf"),
    ]


def test_typed_cells_can_preserve_null_like_strings(mixed_rows):
    assert collect_sorted_rows(typed_cells(mixed_rows, blank_words=()), "note") == [
        ("None",),
        ("inf",),
    ]
