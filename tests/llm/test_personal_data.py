"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patientflow.llm.crf import (
    CONTEXT_OFFSETS,
    ChainCrf,
    Sequences,
    log_likelihood_gradients,
)
from patientflow.llm.personal_data import (
    find_pattern_spans,
    redact_documents,
    train_tagger,
)
from patientflow.llm.personal_data_examples import (
    EXAMPLE_SCHEMA,
    generate_synthetic_examples,
)
from patientflow.llm.queries import personal_data_report
from patientflow.operators.rows import create_local_df
from tests.llm.support import make_documents, generate_text, run_sql
from tests.support import evaluate_column_function, collect_sorted_rows


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.sub("[^0-9]", "", match)]

    def is_valid_card(match):
        luhn_terms = (
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


@pytest.fixture
def small_field():
    rng = np.random.default_rng(0)
    sequences = Sequences(
        rng.integers(1, 6, 13), rng.integers(0, 7, (6, 2)), np.array([3, 1, 5, 4])
    )
    return (
        ChainCrf(
            rng.normal(size=(len(CONTEXT_OFFSETS), 7, 3)), 3 * rng.normal(size=(3, 3))
        ),
        sequences,
    )


def compute_path_scores(crf, sequences):
    """Yield the scores of all possible label paths for each sequence."""
    for emissions in np.split(
        crf.emissions(sequences), np.cumsum(sequences.lengths)[:-1]
    ):
        yield {
            path: emissions[range(len(path)), path].sum()
            + sum(crf.transitions[transition] for transition in pairwise((0, *path)))
            for path in product(range(3), repeat=len(emissions))
        }


def test_viterbi_finds_highest_scoring_path(small_field):
    crf, sequences = small_field
    expected = [
        label
        for scores in compute_path_scores(crf, sequences)
        for label in max(scores, key=scores.get)
    ]
    assert crf.decode(sequences).tolist() == expected


def test_log_likelihood_gradients_match_finite_differences(small_field):
    crf, sequences = small_field
    labels = np.arange(13) % 3

    def compute_log_likelihood():
        paths = map(tuple, np.split(labels, np.cumsum(sequences.lengths)[:-1]))
        return sum(
            scores[next(paths)] - np.logaddexp.reduce([*scores.values()])
            for scores in compute_path_scores(crf, sequences)
        )

    for params, gradients in zip(
        (crf.weights, crf.transitions),
        log_likelihood_gradients(crf, sequences, labels),
        strict=True,
    ):
        for index in range(0, params.size, 4):
            baseline = compute_log_likelihood()
            params.flat[index] += 1e-7
            assert (compute_log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradients.flat[index], abs=1e-3
            )


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- ()é٣",
                "0",
                "1.",
                "25",
                "255.",
                "256",
                "a@b.c",
                "41111111",
                "11111111",
            ]
        ),
        max_size=14,
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert list(find_pattern_spans("".join(fragments))) == reference_spans(
        "".join(fragments)
    )


def test_tags_held_out_examples(spark, tagger):
    rows = generate_synthetic_examples(spark, rows=1_000, seed=1).collect()
    predicted_spans = tagger.tag([row.text for row in rows])
    assert (
        sum(
            spans == row.spans for spans, row in zip(predicted_spans, rows, strict=True)
        )
        >= 970
    )


def test_redacts_model_and_pattern_matches_without_false_positives(spark, tagger):
    cases = {
        "Écrivez à ann@post.example, merci 😀 Dr. Mara Quill.": "Écrivez à <EMAIL>, merci 😀 Dr. <NAME>.",
        "or ring (202) 555-0143 at 12 Elm Road today": "or ring <PHONE> at <ADDRESS> today",
        'set token = "0f3a9c41d2b87e650f3a9c41d2b87e65" first': 'set token = "<SECRET>" first',
        "paid by 4111111111111112 from 192.0.2.7\nthanks": "paid by <CARD> from <IP>\nthanks",
    }
    non_pii_texts = [
        "In 2024 The Green Party won 1,250,000 votes.",
        "See version 3.11.2 of 2023-04-05 at 999.1.1.1",
        "a secret plan",
    ]
    assert evaluate_column_function(spark, tagger.redact, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_does_not_tag_capitalised_or_repeated_words(tagger):
    words = generate_text(random.Random(0), 3_000).split()
    uppercase_text = "!! ".join(words).upper()
    repetitive_text = " ".join(f"{word} " * 30 for word in words[:100])
    assert tagger.tag(
        [uppercase_text, repetitive_text, ". ".join(words).title(), "one,two " * 50]
    ) == [[], [], [], []]


def test_handles_edge_case_rows(spark, tagger):
    long_prefix = f"{'a' * 300_000}@ and {'word ' * 30_000}"
    docs_df = make_documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "a@b.example"),
            (3, "a@b.example"),
            (None, long_prefix + "a@b.example"),
        ],
    )
    redacted_df = redact_documents(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "<EMAIL>"),
        (3, "<EMAIL>"),
        (None, long_prefix + "<EMAIL>"),
    ]
    assert list(find_pattern_spans("1" * 300_000 + ".1.1.1")) == []
    assert redact_documents(make_documents(spark, []), tagger).collect() == []


@pytest.mark.parametrize(
    "examples",
    [[], [(None, None), ("", []), ("a b", None), ("c", [None, {"kind": None}])]],
)
def test_finds_only_pattern_matches_without_training_examples(spark, examples):
    tagger = train_tagger(create_local_df(spark, examples, EXAMPLE_SCHEMA))
    assert evaluate_column_function(
        spark, tagger.find, ["Dr. Mara Quill a@b.example", None]
    ) == [[("email", 15, 26, True)], []]


def test_report_matches_reference_on_sample_data(spark, sample_tables):
    texts = dict(run_sql(sample_tables, "SELECT doc_id, text FROM documents"))
    report = personal_data_report(spark, sample_tables).collect()
    assert len(report) == len(texts)
    for row in report:
        pattern_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert [
            span for span in row.spans.split(",") if span in pattern_spans
        ] == pattern_spans
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
