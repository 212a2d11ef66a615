import random
from collections import Counter, defaultdict

import pytest

from patientflow.llm.mixing import compute_document_sizes, mix_sources, plan_mix
from patientflow.llm.queries import source_mix
from patientflow.operators.rows import create_local_df
from tests.llm.support import run_sql, with_clashing_columns
from tests.support import LARGE_INPUT_SETTINGS, collect_sorted_rows, settings

SIZES = "doc_id long, source string, size long"
TEXTS = "doc_id long, source string, text string"


def assert_near_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        assert max(row.copies for row in source_rows) <= min(
            min(row.copies for row in source_rows) + 1, 3
        )


def test_caps_targets_and_redistributes_excess(spark):
    sizes_df = create_local_df(
        spark, [(1, "B", 10), (2, "a", 70), (3, "é", 420), (4, None, 500)], SIZES
    )
    # "B" hits its cap immediately, "a" only after receiving excess from "B". The other two split 760 words 1:5.
    targets = dict(
        collect_sorted_rows(plan_mix(sizes_df, (5, 2, 1)).quotas, "source", "target")
    )
    assert targets == pytest.approx(
        {"B": 30, "a": 210, "é": 760 / 6, None: 760 * 5 / 6}
    )


def test_mixes_meet_targets_and_are_nested_across_budgets(spark):
    rng = random.Random(0)
    sizes_df = create_local_df(
        spark,
        [(n, rng.choice("aaaaabcd"), rng.randint(0, 90)) for n in range(20_000)],
        SIZES,
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        planned_rows = (
            plan_mix(sizes_df, (5, 2, 1), budgets=(0.1, 0.5, 2, 9))
            .with_copies(sizes_df)
            .select("row.*", "*")
            .collect()
        )
    mixes = [
        sorted(row for row in planned_rows if row.budget == budget)
        for budget in (0.1, 0.5, 2, 9)
    ]
    for mix in mixes:
        assert len(mix) == 20_000
        assert_near_targets(mix)
    assert all(
        a.copies <= b.copies <= c.copies <= d.copies == 3
        for a, b, c, d in zip(*mixes, strict=True)
    )


def test_handles_edge_case_rows_with_weights_table(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "x " * 100_000),
        (2, "blank", None),
        (3, "blank", ""),
    ]
    docs_df = with_clashing_columns(
        create_local_df(
            spark, [*rows, (4, "unlisted", "x"), (5, "unwanted", "x")], TEXTS
        )
    )
    weights = [
        ("a", 1),
        ("a", None),
        (None, 1),
        ("blank", 1),
        ("unwanted", -1),
        ("absent", 1),
    ]
    mix_df = mix_sources(
        docs_df, create_local_df(spark, weights, "source string, weight int")
    )
    assert mix_df.columns == [*docs_df.columns, "copy"]
    assert Counter(collect_sorted_rows(mix_df, "doc_id", "copy")) == {
        (1, 1): 2,
        (1, 2): 2,
        (1, 3): 2,
        (None, 1): 1,
    }


def test_splits_words_only_on_ascii_whitespace(spark):
    assert collect_sorted_rows(
        compute_document_sizes(
            create_local_df(spark, [(1, "a", " a\x0bb\xa0c\r\nd ")], TEXTS)
        ),
        "size",
    ) == [(3,)]


def test_handles_empty_input(spark):
    assert mix_sources(create_local_df(spark, [], TEXTS), (5, 2, 1)).collect() == []


def test_report_meets_targets_and_is_deterministic_on_sample_data(spark, sample_tables):
    rows = sorted(source_mix(spark, sample_tables).collect())
    texts = run_sql(sample_tables, "SELECT text FROM documents ORDER BY doc_id")
    assert [row.size for row in rows] == [
        len(text.encode().split()) for (text,) in texts
    ]
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert_near_targets(rows)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert sorted(source_mix(spark, sample_tables).collect()) == rows
