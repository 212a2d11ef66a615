"""Tests that response parsing matches Python's JSON parser. The malformed bodies are synthetic test data."""

import json

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patientflow.functions.json_documents import is_json_object
from patientflow.functions.json_tokens import (
    token_keys,
    token_members,
    token_type,
    extract_array_tokens,
)
from patientflow.functions.text import WHITESPACE
from patientflow.leads.responses import extract_observations
from patientflow.operators.rows import create_local_df
from tests.support import evaluate_column_function, in_order, collect_sorted_rows

texts = st.text(' \t\u00a0"\\s{}[]:,.1aé🙂\n', max_size=6) | st.sampled_from(
    ["true", "null", "1.5", '{"lead_id":1}']
)
scalars = (
    st.none()
    | st.booleans()
    | st.integers(-(10**25), 10**25)
    | st.sampled_from([0.5, -2.25])
    | texts
)
values = st.recursive(
    scalars,
    lambda children: st.lists(children) | st.dictionaries(texts, children),
    max_leaves=4,
)
leads = st.fixed_dictionaries(
    {}, optional={"lead_id": scalars | values, "comments": values, "Comments": values}
)
pages = st.lists(st.one_of(leads, leads, leads, values), max_size=4)


def collect_sightings(spark, bodies: list[str]) -> list[tuple]:
    responses_df = create_local_df(
        spark, enumerate(bodies), "request_id bigint, body string"
    ).repartition(1)
    responses_df = responses_df.withColumns(
        {"http_status": F.lit(200), "stage_id": F.lit(3), "fetched_at": F.lit(None)}
    )
    return collect_sorted_rows(
        extract_observations(responses_df, "comments"),
        "request_id",
        "entry_no",
        "lead_id",
        "comments",
    )


def as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False).replace(
        "🙂", r"\uD83D\uDE42"
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    st.lists(pages, min_size=20, max_size=20), st.booleans(), st.sampled_from([None, 1])
)
def test_extracted_observations_match_python_reference(
    spark, response_pages, ensure_ascii, indent
):
    bodies = [
        json.dumps({"lead_data": page}, ensure_ascii=ensure_ascii, indent=indent)
        for page in response_pages
    ]
    expected = [
        (request_id, entry_no, lead_id, as_text(lead.get("comments")))
        for request_id, page in enumerate(response_pages)
        for entry_no, lead in enumerate(page, 1)
        if isinstance(lead, dict) and type(lead.get("lead_id")) in (str, int)
        if (lead_id := str(lead["lead_id"]).strip(WHITESPACE))
    ]
    assert collect_sightings(spark, bodies) == in_order(expected)


def test_lead_id_must_be_json_string_or_integer(spark):
    ids = ["1.5", '"1.5"', "true", '"true"', "[1]", '"[1]"', "1e3", "1e999", "12"]
    bodies = [f'{{"lead_data":[{{"lead_id":{lead_id}}}]}}' for lead_id in ids]
    assert [row[2] for row in collect_sightings(spark, bodies)] == [
        "1.5",
        "true",
        "[1]",
        "12",
    ]


def test_duplicate_keys_use_last_value(spark):
    lead = '{"lead_id":"old","comments":"old","lead\\u005fid":"new","comments":null}'
    bodies = [
        f'{{"lead_data":[{lead}]}}',
        f'{{"lead_data":[7,{lead}]}}',
        f'{{"lead_data":[],"lead_data":[{lead}]}}',
    ]
    assert collect_sightings(spark, bodies) == [
        (0, 1, "new", None),
        (1, 2, "new", None),
        (2, 1, "new", None),
    ]


def test_long_strings_are_not_truncated(spark):
    comment = 'a "quoted" \\ line\n' * 50_000
    lead = {"lead_id": 1, "comments": comment}
    bodies = [json.dumps({"lead_data": [lead]}), json.dumps({"lead_data": [lead, 7]})]
    assert [row[3] == comment for row in collect_sightings(spark, bodies)] == [
        True,
        True,
    ]


def test_document_must_be_single_well_formed_json_object(spark):
    valid_body = '{"lead_data":[{"lead_id":1}]}'
    malformed = [valid_body[:length] for length in range(len(valid_body))] + [
        valid_body + suffix for suffix in (" x", "]}", ",", ",{}", valid_body)
    ]
    other_invalid = [
        f"[{valid_body}]",
        "null",
        "7",
        '"text"',
        "{'lead_data':[]}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":[1,]}',
        "<html>",
    ]
    assert not any(
        evaluate_column_function(
            spark, is_json_object, [*malformed, *other_invalid, None]
        )
    )
    assert collect_sightings(spark, malformed + other_invalid) == []
    assert all(
        evaluate_column_function(
            spark,
            is_json_object,
            [valid_body, f" {valid_body}\n", "{}", '{"lead_data":7}'],
        )
    )


def test_token_type_identifies_json_types(spark):
    document = '{"items":["12", 12, 1.5, "true", false, null, {}, [], "{}", ""]}'
    (types,) = evaluate_column_function(
        spark,
        lambda text: F.transform(extract_array_tokens(text, "items"), token_type),
        [document],
    )
    assert (
        types
        == "string number number string boolean null object array string string".split()
    )


def test_duplicate_keys_keep_first_position_and_last_value(spark):
    document = '{"items":[{"b":1,"A \\u00e9":{"inner":2},"b":null,"":3}]}'
    (keys,) = evaluate_column_function(
        spark,
        lambda text: token_keys(extract_array_tokens(text, "items")[0]),
        [document],
    )
    (members,) = evaluate_column_function(
        spark,
        lambda text: token_members(extract_array_tokens(text, "items")[0]),
        [document],
    )
    assert keys == ["b", "A é", ""]
    assert [member.token for member in members if member.key == "b"] == [None]
