import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patientflow.llm.fingerprints import estimate_similarity, weighted_fingerprints
from tests.llm.support import make_documents, generate_text
from tests.support import get_executed_plan, collect_sorted_rows


def generalised_jaccard(left, right):
    left = Counter(left.split())
    right = Counter(right.split())
    return (left & right).total() / (left | right).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rng = random.Random(0)
    text = generate_text(rng, 3_000)
    pairs = [
        ("a", "a a"),
        ("a " * 30, "a " * 100),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a b c", "d e f"),
        (text, text[:15_000] + generate_text(rng, 700)),
        (text, f"{text} {text} {text}"),
    ]
    docs_df = make_documents(
        spark,
        [(2 * n + side, pair[side]) for n, pair in enumerate(pairs) for side in (0, 1)],
    )
    fingerprints_by_pair = weighted_fingerprints(docs_df, samples=2_048).groupBy(
        F.floor(F.col("doc_id") / 2).alias("pair")
    )
    estimates = [
        value
        for _, value in collect_sorted_rows(
            fingerprints_by_pair.agg(
                estimate_similarity(F.min("fingerprint"), F.max("fingerprint"))
            )
        )
    ]
    assert estimates == pytest.approx(
        [generalised_jaccard(*pair) for pair in pairs], abs=0.035
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "b A a"),
        (4, "b A a"),
        (None, "a a\tB"),
        (5, "one"),
        (5, "other"),
    ]
    actual = collect_sorted_rows(
        weighted_fingerprints(
            make_documents(
                spark, [*rows, (6, generate_text(random.Random(1), 200_000))]
            )
        )
    )
    fingerprints = dict(actual)
    assert [doc_id for doc_id, _ in actual] == [1, 2, 3, 4, 5, 5, 6, None]
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
        == fingerprints[None]
    )
    assert {len(fingerprint) for _, fingerprint in actual} == {512}


def test_handles_empty_input(spark):
    assert weighted_fingerprints(make_documents(spark, [])).collect() == []


def test_plan_has_no_python_udfs(spark):
    plan = get_executed_plan(weighted_fingerprints(make_documents(spark, [(1, "a b")])))
    assert "Python" not in plan and "Arrow" not in plan
