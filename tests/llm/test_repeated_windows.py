import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from patientflow.llm import repeated_windows
from patientflow.llm.queries import REPEATED_WINDOW_REPORT_SQL, repeated_window_report
from patientflow.llm.repeated_windows import (
    HASH_BASE,
    remove_repeated_windows,
    rolling_hashes,
)
from tests.llm.support import make_documents, generate_text, run_sql
from tests.support import in_order, collect_sorted_rows


def brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed_indices = text.encode().split(), set()
        for i in range(len(words) - window + 1):
            if (ngram := tuple(words[i : i + window])) in seen:
                removed_indices.update(range(i, i + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed_indices), b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        ).decode()


def run_window_removal(spark, rows, window):
    return collect_sorted_rows(
        remove_repeated_windows(make_documents(spark, rows), window=window),
        "doc_id",
        "n_words",
        "n_removed",
        "kept",
    )


def test_rolling_hash_matches_polynomial_definition():
    tokens = [random.Random(n).getrandbits(64) for n in range(9)]
    expected = [
        (a * HASH_BASE**2 + b * HASH_BASE + c) % 2**64
        for a, b, c in zip(tokens, tokens[1:], tokens[2:])
    ]
    assert (
        rolling_hashes(np.array(tokens, np.uint64), 3, HASH_BASE).tolist() == expected
    )


@pytest.mark.parametrize(("window", "blocks_per_hop"), [(1, 1_000), (4, 4), (20, 10)])
def test_removal_matches_brute_force_regardless_of_partitioning(
    spark, monkeypatch, window, blocks_per_hop
):
    monkeypatch.setattr(repeated_windows, "MOST_BLOCKS_PER_HOP", blocks_per_hop)
    monkeypatch.setattr(repeated_windows, "TEXT_BYTES_PER_BUCKET", 100 * window)
    monkeypatch.setattr(repeated_windows, "CHUNK_BYTES", 500)
    monkeypatch.setattr(repeated_windows, "OCCURRENCES_IN_MEMORY", 50)
    rng = random.Random(window)
    passages = [generate_text(rng, rng.randint(1, 2 * window)) for _ in range(30)]
    doc_ids = rng.sample(range(-100, 100), 60)
    rows = [
        (
            doc_id,
            rng.choice([" ", "\n", " \t", "\xa0"]).join(rng.choices(passages, k=4)),
        )
        for doc_id in doc_ids
    ]
    assert run_window_removal(spark, rows, window) == in_order(
        brute_force(rows, window)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "a b c"),
        (3, "a b"),
        (4, "d e"),
        (4, "d e"),
        (5, "a b f"),
        (5, "g h i"),
    ]
    assert run_window_removal(spark, [*rows, (6, "x " * 300_000)], 2) == [
        (1, 0, 0, ""),
        (2, 0, 0, ""),
        (3, 2, 0, "a b"),
        (4, 2, 0, "d e"),
        (4, 2, 0, "d e"),
        (5, 3, 0, "g h i"),
        (5, 3, 2, "f"),
        (6, 300_000, 299_999, "x"),
        (None, 3, 2, "c"),
    ]


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert run_window_removal(spark, [], 20) == []
    assert run_window_removal(spark, [(1, "too short"), (2, None)], 20) == [
        (1, 2, 0, "too short"),
        (2, 0, 0, ""),
    ]


def test_report_matches_reference_sql(spark, sample_tables):
    expected = run_sql(sample_tables, REPEATED_WINDOW_REPORT_SQL)
    assert collect_sorted_rows(
        repeated_window_report(spark, sample_tables)
    ) == in_order(expected)


def test_treats_many_null_id_rows_as_separate_documents(spark):
    half_count = 150_000
    text = F.format_string(
        "%s b %d",
        F.when(F.col("id") < half_count, "a").otherwise(F.col("id").cast("string")),
        "id",
    )
    docs_df = spark.range(2 * half_count).select(
        F.lit(None).cast("long").alias("doc_id"), text.alias("text")
    )
    assert collect_sorted_rows(
        remove_repeated_windows(docs_df, window=2).groupBy("n_removed").count()
    ) == [
        (0, half_count + 1),
        (2, half_count - 1),
    ]
