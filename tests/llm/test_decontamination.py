import random

import pytest
import regex

from patientflow.llm import decontamination
from patientflow.llm.decontamination import drop_contaminated, find_contamination
from patientflow.llm.queries import CONTAMINATION_REPORT_SQL, contamination_report
from tests.llm.support import make_documents, generate_text, run_sql
from tests.support import LARGE_INPUT_SETTINGS, in_order, collect_sorted_rows, settings


def get_shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("threshold", "broadcast_hashes"), [(0.8, 1_000_000), (0.5, 0)]
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, threshold, broadcast_hashes
):
    monkeypatch.setattr(decontamination, "MOST_BROADCAST_HASHES", broadcast_hashes)
    rng = random.Random(0)
    items = [
        (n, "which of the following is true " * (n % 2) + generate_text(rng, 5 + 2 * n))
        for n in range(40)
    ]
    excerpts = [text[: int(len(text) * rng.uniform(0.4, 1.1))] for _, text in items * 6]
    docs = [
        (n, f"{generate_text(rng, rng.choice([0, 9, 900]))} {excerpt.upper()}!")
        for n, excerpt in enumerate(excerpts)
    ]
    doc_shingles, item_shingles = (
        {key: get_shingles(text) for key, text in rows} for rows in (docs, items)
    )
    overlaps = [
        (d, i, len(item_shingles[i]), len(doc_shingles[d] & item_shingles[i]))
        for d in doc_shingles
        for i in item_shingles
    ]
    expected = [
        (d, i, size, overlap, overlap / size)
        for d, i, size, overlap in overlaps
        if overlap / size >= threshold
    ]
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert (
            collect_sorted_rows(
                find_contamination(
                    make_documents(spark, docs),
                    make_benchmark(spark, items),
                    threshold=threshold,
                )
            )
            == expected
        )
    assert 50 < len(expected) < len(overlaps) / 10


def test_handles_edge_case_rows(spark):
    item = "a b c d e f g h i"
    filler = generate_text(random.Random(1), 100_000)
    benchmark_df = make_benchmark(
        spark,
        [(1, item), (1, item), (2, None), (3, "?"), (4, "Yes"), (None, "p q r s t")],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{filler} {item}"),
        (4, item[:-2]),
        (4, item[:-2]),
        (5, item[:-4]),
    ]
    docs_df = make_documents(
        spark, [*rows, (6, "yes."), (7, "yes or no"), (None, "o p q r s t")]
    )
    actual = collect_sorted_rows(
        find_contamination(docs_df, benchmark_df), "doc_id", "item_id", "containment"
    )
    assert actual == [(3, 1, 1.0), (4, 1, 0.8), (6, 4, 1.0), (None, None, 1.0)]
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert collect_sorted_rows(decontaminated_df, "doc_id") == [(1,), (2,), (5,), (7,)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_documents(spark, []), make_benchmark(spark, [(1, "a b c d e")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "a b c d e")]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_report_matches_reference_sql(spark, sample_tables):
    expected = run_sql(sample_tables, CONTAMINATION_REPORT_SQL)
    assert expected
    assert collect_sorted_rows(contamination_report(spark, sample_tables)) == in_order(
        expected
    )
