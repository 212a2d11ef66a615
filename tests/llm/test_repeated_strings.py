import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patientflow.llm.queries import repeated_string_report
from patientflow.llm.repeated_strings import remove_repeated_strings
from patientflow.llm.suffix_sorting import build_suffix_array
from tests.llm.support import make_documents, generate_text, run_sql
from tests.support import in_order, collect_sorted_rows


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    hash_counts = Counter(
        hash(text[start : start + length])
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if hash_counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), sum(removal_mask), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), retained_bytes


def run_string_removal(spark, rows, **options):
    result = remove_repeated_strings(make_documents(spark, rows), **options).collect()
    return in_order(
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
        for row in result
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=60)
    | st.lists(st.integers(-5, 10**12), max_size=30),
    st.integers(1, 4),
)
def test_suffix_array_matches_naive_sort(symbols, repetitions):
    symbols = symbols * repetitions
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_suffix_sort_stays_linear_on_single_repeated_symbol():
    assert build_suffix_array(np.zeros(200_000, np.int64)).tolist() == list(
        reversed(range(200_000))
    )


@pytest.mark.parametrize("length", [1, 7, 30, 45])
def test_removal_matches_brute_force(spark, length):
    rng = random.Random(length)
    base_text = generate_text(rng, 150)
    substrings = [
        base_text[start : start + rng.randint(length - 1, 2 * length)]
        for start in rng.choices(range(len(base_text)), k=120)
    ]
    rows = [
        (n, generate_text(rng, 3).join(substrings[3 * n : 3 * n + 3]))
        for n in range(40)
    ]
    rows += [
        (40, "ab" * 100),
        (41, "".join(rng.choices("xy", k=2_000))),
        (42, "z" * length),
        (43, "q" * (length + 1)),
    ]
    assert run_string_removal(spark, rows, length=length) == in_order(
        brute_force(rows, length)
    )


def test_splitting_skewed_passage_group_preserves_result(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 120)
    rows = [
        (
            n,
            f"{generate_text(rng, 30)} {passage[: 380 + 7 * n]} {generate_text(rng, 30)}",
        )
        for n in range(40)
    ]
    assert run_string_removal(spark, rows, most_pieces=5) == in_order(
        brute_force(rows, 400)
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id, and a text"),
        (3, "a repeated row"),
        (3, "a repeated row"),
    ]
    rows += [
        (4, "the same id twice"),
        (4, "but with other words"),
        (5, "ends in abcde"),
        (6, "fghij starts"),
    ]
    rows += [(7, "-abcdefghij-"), (8, long_text + long_text[:5_000])]
    actual = run_string_removal(spark, rows, length=10)
    assert actual == in_order(brute_force(rows, 10))
    assert (7, 12, 0, 0, b"-abcdefghij-") in actual


def test_handles_empty_input(spark):
    assert run_string_removal(spark, []) == []


def test_report_matches_brute_force_on_sample_data(spark, sample_tables):
    expected = brute_force(
        run_sql(sample_tables, "SELECT doc_id, text FROM documents"), 400
    )
    expected_report = [
        (*counts, hashlib.sha256(retained_bytes).hexdigest())
        for *counts, retained_bytes in expected
    ]
    assert collect_sorted_rows(
        repeated_string_report(spark, sample_tables)
    ) == in_order(expected_report)
