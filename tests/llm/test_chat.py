"""Tests for chat formatting and reply trees. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from patientflow.llm.chat import (
    escape,
    format_conversations,
    parse_conversations,
    unescape,
)
from patientflow.llm.reply_trees import build_reply_chains, build_reply_trees
from patientflow.operators.rows import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import (
    LARGE_INPUT_SETTINGS,
    evaluate_column_function,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def format_messages(spark, rows, **options):
    return format_conversations(
        build_reply_trees(
            with_clashing_columns(create_local_df(spark, rows, MESSAGE_SCHEMA))
        ),
        **options,
    )


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Hi", 0.0),
        (1, 2, 1, "assistant", "Go away", -1.0),
        (1, 3, 1, "assistant", "😀</s>", 2.0),
    ]
    (row,) = format_messages(spark, rows).collect()
    assert row.text == "<s>[INST]user[/INST]Hi</s>[INST]assistant[/INST]😀&lt;/s></s>"
    assert (row.branch, row.score, row.message_ids) == (1, 1.0, [1, 3])
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀&lt;/s>"]


def test_branch_ranking_matches_brute_force(spark):
    rng = random.Random(0)
    rows, expected = [], []
    for tree_id in range(8):
        paths, scores = {0: [0]}, [float(rng.randint(0, 2)) for _ in range(40)]
        for node in range(1, 40):
            paths[node] = [*paths[rng.randrange(max(node - 2**tree_id, 0), node)], node]
        rows += [
            (tree_id, node, [None, *path][-2], "user", "", scores[node])
            for node, path in paths.items()
        ]
        leaves = set(paths) - {path[-2] for path in paths.values() if len(path) > 1}
        ranked = sorted(
            (
                -sum(scores[n] for n in paths[leaf]) / len(paths[leaf]),
                -len(paths[leaf]),
                leaf,
            )
            for leaf in leaves
        )
        expected += [
            (tree_id, rank, paths[leaf])
            for rank, (*_, leaf) in enumerate(ranked[:3], 1)
        ]
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert (
            collect_sorted_rows(
                format_messages(spark, rows, branches=3),
                "tree_id",
                "branch",
                "message_ids",
            )
            == expected
        )


def test_handles_orphans_duplicates_cycles_and_null_ids(spark):
    orphan = (1, 5, 99, None, None, None)
    duplicate = (2, 1, None, "user", "a", 1.0)
    null_id_message = (2, None, 1, "user", "", 9.0)
    cycle = [
        (3, 1, 2, "user", "", 0.0),
        (3, 2, 1, "user", "", 0.0),
        (3, 3, 2, "user", "", 0.0),
        (4, 1, 1, "user", "", 0.0),
    ]
    null_id_tree = [
        (None, 1, None, "user", "b", float("nan")),
        (None, 2, 1, "user", "c", 1.0),
    ]
    assert collect_sorted_rows(
        format_messages(
            spark,
            [orphan, duplicate, duplicate, null_id_message, *cycle, *null_id_tree],
        ),
        "tree_id",
        "score",
        "text",
    ) == [
        (1, 0.0, "<s>[INST][/INST]</s>"),
        (2, 1.0, "<s>[INST]user[/INST]a</s>"),
        (None, 0.5, "<s>[INST]user[/INST]b</s>[INST]user[/INST]c</s>"),
    ]


@pytest.fixture(scope="module")
def hostile_texts():
    rng = random.Random(1)
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "&",
        "amp;",
        "&lt;",
        "&lsqb;",
        "/s>",
        "INST]",
        "<",
        "[",
        "\n",
        "😀",
        "s>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(300)]


def test_escaping_is_reversible_and_leaves_no_special_tokens(spark, hostile_texts):
    assert (
        evaluate_column_function(
            spark, lambda text: unescape(escape(text)), hostile_texts
        )
        == hostile_texts
    )
    assert not any(
        evaluate_column_function(
            spark, lambda text: escape(text).rlike(r"</?s>|\[/?INST\]"), hostile_texts
        )
    )


def test_turns_round_trip_through_format_and_parse(spark, hostile_texts):
    long_chat = [
        (1, 3 * n, ("assistant", text)[n % 2], text)
        for n, text in enumerate([*hostile_texts[:30], "😀x" * 200_000])
    ]
    edge_case_chat = [
        (None, 0, None, None),
        (None, 1, "assistant", "a"),
        (None, 1, "assistant", "a"),
        (None, 1, "user", "a"),
    ]
    edge_case_chat.append((None, None, "assistant", "last"))
    turns_df = with_clashing_columns(
        create_local_df(spark, [*long_chat, *edge_case_chat], TURN_SCHEMA).orderBy(
            F.rand(1)
        )
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        parsed_by_id = {
            row.tree_id: row
            for row in parse_conversations(
                format_conversations(build_reply_chains(turns_df))
            ).collect()
        }
    for conv_id, chat in ((1, long_chat), (None, edge_case_chat)):
        assert parsed_by_id[conv_id].turns == [
            (role or "", text or "") for *_, role, text in chat
        ]
        assert parsed_by_id[conv_id].loss_text == "".join(
            text for *_, role, text in chat if role == "assistant"
        )


def test_handles_empty_input(spark):
    assert (
        format_conversations(
            build_reply_chains(create_local_df(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )


def test_breaks_ties_by_text(spark):
    letters = "dbeac"
    chain = build_reply_chains(
        create_local_df(
            spark, [(1, 0, "assistant", letter) for letter in letters], TURN_SCHEMA
        )
    )
    assert parse_conversations(format_conversations(chain)).first().loss_text == "abcde"
    versions = [(1, 1, None, "assistant", letter, 0.0) for letter in letters]
    assert (
        parse_conversations(format_messages(spark, versions)).first().loss_text == "a"
    )


def test_resolves_shared_texts_across_branches_of_large_tree(spark):
    question = [(1, 0, None, "user", "Pick a number", 0.0)] * 300
    answers = [
        (1, message_id, 0, "assistant", str(message_id // 2), float(message_id))
        for message_id in range(1, 600)
    ]
    with settings(spark, LARGE_INPUT_SETTINGS):
        actual = (
            parse_conversations(
                format_messages(spark, [*question, *answers], branches=3)
            )
            .orderBy("branch")
            .collect()
        )
    assert [[turn.text for turn in row.turns] for row in actual] == [
        ["Pick a number", answer] for answer in ("299", "299", "298")
    ]


def test_texts_are_shuffled_once(spark):
    rows = [(conv_id, turn, "user", "Hi") for conv_id in range(3) for turn in range(3)]
    conversations_df = format_conversations(
        build_reply_chains(create_local_df(spark, rows, TURN_SCHEMA))
    )
    assert get_executed_plan(conversations_df).count("Exchange") == 1
