"""Tests that compare each operator with a brute-force reference implementation."""

from datetime import date, timedelta
from itertools import combinations, groupby, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from patientflow.operators import ordered, similar_text
from patientflow.operators.compare import find_changed_rows
from patientflow.operators.components import find_component_roots
from patientflow.operators.dedup import first_per_key, last_per_key
from patientflow.operators.hot_keys import HOT_KEY_SETTING, salted_lookup
from patientflow.operators.intervals import (
    join_best_interval,
    make_intervals_disjoint,
    fill_running_totals,
)
from patientflow.operators.joins import anti_join, flag_listed, semi_join, lookup
from patientflow.operators.rows import COPIES_PER_STEP, repeat_rows, create_local_df
from patientflow.operators.runs import collapse_runs
from patientflow.operators.similar_text import SimilarityMatches, find_similar_texts
from patientflow.operators.skipping import (
    MAX_IN_LIST_IDS,
    collect_epoch_days,
    is_near_days,
    build_id_prefilter,
)
from tests.support import collect_sorted_rows, settings


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return time-ordered (key, time, value) rows with one hot key and many null keys."""
    rng = Random(3)
    return [
        (rng.choice([1] * 12 + [None] * 4 + [2, 3]), ts, rng.choice([1, 2, None, None]))
        for ts in range(300)
    ]


def test_null_join_keys_match_only_when_enabled(spark):
    df = create_local_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, "none")], "key int, name string"
    )
    duplicated_df = lookup_df.union(lookup_df)
    assert collect_sorted_rows(lookup(df, lookup_df, "key")) == [
        (1, "one"),
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert collect_sorted_rows(
        lookup(df, lookup_df, "key", "inner", match_nulls=True)
    ) == [(1, "one"), (1, "one"), (None, "none")]
    assert collect_sorted_rows(semi_join(df, duplicated_df, "key")) == [(1,), (1,)]
    assert collect_sorted_rows(anti_join(df, duplicated_df, "key")) == [(2,), (None,)]
    assert collect_sorted_rows(flag_listed(df, duplicated_df, "key", "listed")) == [
        (1, True),
        (1, True),
        (2, False),
        (None, False),
    ]


def test_salted_lookup_matches_left_join(spark, events):
    events_df = create_local_df(
        spark, events, "key int, at int, value int"
    ).repartition(7)
    lookup_df = create_local_df(
        spark,
        [(1, "hot"), (2, "ordinary"), (None, "never matched")],
        "key int, name string",
    )
    with settings(spark, {HOT_KEY_SETTING: 30}):
        assert collect_sorted_rows(
            salted_lookup(events_df, lookup_df, "key")
        ) == collect_sorted_rows(events_df.join(lookup_df, "key", "left"))


def test_deduplicates_to_first_or_last_row_per_key(spark, events):
    events_df = create_local_df(spark, events, "key int, at int, value int")
    groups = [[event for event in events if event[0] == key] for key in (1, 2, 3, None)]
    assert collect_sorted_rows(first_per_key(events_df, ["key"], ["at"])) == [
        group[0] for group in groups
    ]
    latest_df = last_per_key(events_df, ["key"], ["at"], size=F.count("*"))
    assert collect_sorted_rows(latest_df) == [
        (*group[-1], len(group)) for group in groups
    ]


@pytest.mark.parametrize(
    "hot_key_rows", [1, 30, 1_000], ids=["all sliced", "some sliced", "none sliced"]
)
def test_window_measures_are_independent_of_hot_key_splitting(
    spark, events, hot_key_rows
):
    value_col = F.col("value")
    first_step = {
        "place": ordered.running_row_number(),
        "total": ordered.running_sum(value_col),
        "highest": ordered.running_max(value_col),
        "lowest_ahead": ordered.reverse_running_min(value_col),
        "previous": ordered.previous_row("at"),
        "next": ordered.next_row("value"),
    }
    second_step = {"places": ordered.running_sum(F.col("place"))}
    with settings(
        spark, {HOT_KEY_SETTING: hot_key_rows, "spark.sql.adaptive.enabled": False}
    ):
        events_df = create_local_df(spark, events, "key int, at int, value int")
        actual = ordered.in_order(
            events_df, ["key"], ["at"], first_step, second_step
        ).collect()
    assert len(actual) == len(events)
    for row in actual:
        preceding = [
            event for event in events if event[0] == row.key and event[1] < row.at
        ]
        following = [
            event for event in events if event[0] == row.key and event[1] > row.at
        ]
        prefix_values = [value for *_, value in [*preceding, row[:3]] if value]
        suffix_values = [value for *_, value in [row[:3], *following] if value]
        assert (row.place, row.places) == (
            len(preceding) + 1,
            sum(range(len(preceding) + 2)),
        )
        assert (row.total, row.highest) == (
            sum(prefix_values) or None,
            max(prefix_values, default=None),
        )
        assert row.lowest_ahead == min(suffix_values, default=None)
        assert row.previous == (preceding[-1][1:2] if preceding else None)
        assert row.next == (following[0][2:] if following else None)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(spark, events, within):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        events_df = create_local_df(spark, events[::-1], "key int, at int, value int")
        actual = collect_sorted_rows(
            ordered.add_row_numbers(events_df, "place", ["at"], within=within),
            "at",
            "place",
        )
    assert actual == [
        (ts, sum(not within or event[0] == key for event in events[: ts + 1]))
        for key, ts, _ in events
    ]


def test_collapses_runs_of_equal_values(spark, events):
    with settings(spark, {HOT_KEY_SETTING: 30, "spark.sql.adaptive.enabled": False}):
        runs = collapse_runs(
            create_local_df(spark, events, "key int, at int, value int"),
            ["key"],
            ["at"],
            "value",
        )
        actual = collect_sorted_rows(
            runs,
            "key",
            "run_no",
            "value",
            "first_at",
            "last_at",
            "length",
            "next_at",
            "next_value",
        )
    expected = []
    for key in (1, 2, 3, None):
        runs = [
            list(run)
            for _, run in groupby(
                (event for event in events if event[0] == key), lambda event: event[2]
            )
        ]
        for run_no, (run, next_run) in enumerate(
            pairwise([*runs, [(None, None, None)]]), 1
        ):
            expected.append(
                (
                    key,
                    run_no,
                    run[0][2],
                    run[0][1],
                    run[-1][1],
                    len(run),
                    *next_run[0][1:],
                )
            )
    assert actual == expected


def test_repeat_rows_produces_exact_counts_across_step_boundaries(spark):
    repeat_counts = [
        1,
        3,
        COPIES_PER_STEP,
        COPIES_PER_STEP + 1,
        COPIES_PER_STEP**2,
        2 * COPIES_PER_STEP**2 + 1,
    ]
    repeated_df = repeat_rows(
        create_local_df(spark, zip(repeat_counts), "times bigint"),
        F.col("times"),
        max(repeat_counts),
    )
    assert collect_sorted_rows(repeated_df.groupBy("times").count()) == [
        (count, count) for count in repeat_counts
    ]


def test_data_skipping_filters_have_no_false_negatives(spark):
    df = spark.range(2 * MAX_IN_LIST_IDS).withColumn(
        "day", F.date_from_unix_date(F.col("id").cast("int"))
    )
    for batch_size in (0, 3, MAX_IN_LIST_IDS):
        assert (
            df.filter(build_id_prefilter(spark.range(batch_size), "id")).count()
            == batch_size
        )
    assert (
        df.filter(build_id_prefilter(spark.range(MAX_IN_LIST_IDS + 1), "id")).count()
        == df.count()
    )
    date_filter = is_near_days(
        "day", collect_epoch_days(df.filter("id IN (10, 20)"), "day"), before=1, after=2
    )
    assert collect_sorted_rows(df.filter(date_filter), "id") == list(
        zip([9, 10, 11, 12, 19, 20, 21, 22])
    )


def test_detects_changed_removed_and_added_rows(spark):
    schema = "key int, a string, b string"
    old_df = create_local_df(
        spark, [(1, "x", None), (2, "x", None), (3, None, None)], schema
    )
    new_df = create_local_df(
        spark, [(1, "x", None), (2, "x", "y"), (4, None, None)], schema
    )
    actual = collect_sorted_rows(
        find_changed_rows(old_df, new_df, ["key"]), "key", "change", "differing"
    )
    assert actual == [(2, "changed", ["b"]), (3, "removed", []), (4, "added", [])]


def test_forward_fills_running_totals_and_zero_fills_flows(spark):
    changes_df = create_local_df(
        spark,
        [("a", 1, 2, 5), ("a", 3, -1, 7), ("a", 9, 1, 1)],
        "key string, n int, up int, by int",
    )
    filled_df = fill_running_totals(
        changes_df, ["key"], "n", F.lit(4), levels=["up"], flows=["by"]
    )
    assert collect_sorted_rows(filled_df, "n", "up", "by") == [
        (1, 2, 5),
        (2, 2, 0),
        (3, 1, 7),
        (4, 1, 0),
    ]


def test_interval_operators_match_daily_expansion(spark):
    rng = Random(5)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(400)]
    starts = [rng.choice(days[:330:11]) for _ in range(40)]
    intervals = [
        (n % 3, start, start + timedelta(rng.choice([0, 3, 60])), n)
        for n, start in enumerate(starts)
    ]
    intervals_df = create_local_df(
        spark, intervals, "key int, start date, end date, rank int"
    )
    ranks_by_key_day = {
        (key, day): [
            rank
            for interval_key, start, end, rank in intervals
            if interval_key == key and start <= day <= end
        ]
        for key, day in product(range(3), days)
    }
    disjoint_intervals = make_intervals_disjoint(intervals_df, ["key"]).collect()
    covered_days = [
        (row.key, row.fresh_start + timedelta(n))
        for row in disjoint_intervals
        for n in range(row.fresh_days)
    ]
    assert sorted(covered_days) == [
        key_day for key_day, ranks in ranks_by_key_day.items() if ranks
    ]
    best_match_df = join_best_interval(
        create_local_df(spark, ranks_by_key_day, "key int, day date"),
        intervals_df,
        "key",
        "day",
        ["rank"],
    )
    assert collect_sorted_rows(best_match_df) == [
        (*key_day, max(ranks)) for key_day, ranks in ranks_by_key_day.items() if ranks
    ]


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = Random(7)
    chain_nodes = rng.sample(range(150), 150)
    star_edges = [(299, leaf) for leaf in range(200, 260)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)),
    ]
    roots = {node: node for edge in edges for node in edge}
    for _ in roots:
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    roots_df = find_component_roots(
        create_local_df(spark, edges, "one int, other int"), "one", "other"
    )
    assert collect_sorted_rows(roots_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_long_chain_does_not_stall_query_planner(spark):
    edges_df = spark.range(30_000).select(
        F.xxhash64("id").alias("one"), F.xxhash64(F.col("id") + 1).alias("other")
    )
    assert collect_sorted_rows(
        find_component_roots(edges_df, "one", "other").groupBy("root").count(), "count"
    ) == [(30_000,)]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (left_char != right_char),
                )
            )
    return costs[-1]


def generate_misspellings(text: str, count: int, rng: Random) -> set[str]:
    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "🙂"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    return {apply_random_edits(text) for _ in range(count)} | {text}


@pytest.mark.parametrize(
    "texts",
    [
        generate_misspellings("asha rao", 20, Random(1)),
        {
            text
            for name in ("asha rao", "kiran kumar das", "bo lin")
            for text in generate_misspellings(name, 25, Random(2))
        },
        {
            "".join(letters)
            for length in range(1, 7)
            for letters in product("ab", repeat=length)
        },
        {f"patient no. {number}" for number in range(0, 1_300, 7)}
        | generate_misspellings("patient no. 70", 60, Random(3)),
        {f"no. {number}" for number in Random(4).sample(range(1_200), 450)}
        | generate_misspellings("no. 70", 30, Random(5)),
    ],
    ids=[
        "small group",
        "large group",
        "all short texts",
        "word and counter",
        "overlapping crowds",
    ],
)
def test_fuzzy_matching_has_no_missing_or_duplicate_pairs(spark, monkeypatch, texts):
    monkeypatch.setattr(similar_text, "TEXTS_PER_TILE", 5)
    texts = sorted(texts)
    rows = [("shared", text, key) for key, text in enumerate(texts)] + [
        ("alone", texts[0], -1)
    ]
    matches = find_similar_texts(
        create_local_df(spark, rows, "phone string, name string, key int"),
        "phone",
        "name",
        "key",
    )
    pairs = (
        (a, b, edit_distance(left, right))
        for (a, left), (b, right) in combinations(enumerate(texts), 2)
    )
    assert_similarity_matches(matches, [pair for pair in pairs if pair[2] <= 2])


def test_text_pairs_match_using_only_their_own_branch_points(spark, monkeypatch):
    monkeypatch.setattr(similar_text, "FEW_TEXTS", 1)
    words = [
        "".join(letters)
        for length in range(8)
        for letters in product("\0🙂", repeat=length)
    ]
    groups = list(combinations(words, 2))
    rows = [
        (n, text, 2 * n + side)
        for n, group in enumerate(groups)
        for side, text in enumerate(group)
    ]
    matches = find_similar_texts(
        create_local_df(spark, rows, "phone int, name string, key int"),
        "phone",
        "name",
        "key",
    )
    pairs = (
        (2 * n, 2 * n + 1, edit_distance(*group)) for n, group in enumerate(groups)
    )
    assert_similarity_matches(matches, [pair for pair in pairs if pair[2] <= 2])


def test_long_common_prefix_does_not_trigger_all_pairs_comparison(spark):
    names_df = spark.range(5_000).selectExpr(
        "1 AS phone", "repeat('x', 300) || md5(string(id)) AS name", "id"
    )
    misspelled_df = names_df.filter("id = 7").selectExpr(
        "phone", "overlay(name PLACING 'y' FROM 150) || 'z' AS name", "-1"
    )
    assert_similarity_matches(
        find_similar_texts(names_df.union(misspelled_df), "phone", "name", "id"),
        [(-1, 7, 2)],
    )


def test_mutually_similar_texts_form_one_clique_and_no_pairs(spark):
    suffixes = product(map(chr, range(0x4E00, 0x4E00 + 64)), repeat=2)
    rows = [(1, "asha " + "".join(suffix), key) for key, suffix in enumerate(suffixes)]
    matches = find_similar_texts(
        create_local_df(spark, rows, "phone int, name string, key int"),
        "phone",
        "name",
        "key",
    )
    assert matches.pairs.isEmpty()
    assert collect_sorted_rows(
        matches.crowds.filter("is_home").groupBy("crowd").count(), "count"
    ) == [(4_096,)]


def assert_similarity_matches(
    matches: SimilarityMatches, expected_pairs: list[tuple]
) -> None:
    """Assert that each expected pair appears once per direction and each text's nearest lower-key match is reported."""
    members_df = matches.crowds.selectExpr("crowd", "key AS member")
    clique_pairs_df = (
        matches.crowds.filter("is_home")
        .join(members_df, "crowd")
        .filter("key != member")
        .select("key", "member")
    )
    pairs = matches.pairs.collect()
    directed_pairs = [(a, b) for a, b, is_counted, _ in pairs if is_counted] + [
        (b, a) for a, b, _, is_counted in pairs if is_counted
    ]
    assert sorted(collect_sorted_rows(clique_pairs_df) + directed_pairs) == sorted(
        pair for a, b, _ in expected_pairs for pair in ((a, b), (b, a))
    )

    def get_nearest_matches(candidates: list[tuple]) -> dict:
        return {
            key: (distance, match_key)
            for distance, match_key, key in sorted(candidates, reverse=True)
            if match_key < key
        }

    actual_candidates = collect_sorted_rows(
        matches.nearby.distinct(), "edits", "near", "key"
    )
    assert get_nearest_matches(actual_candidates) == get_nearest_matches(
        [(distance, lower, higher) for lower, higher, distance in expected_pairs]
    )
