"""Format conversations as training text with a loss mask, and parse them back into turns.

A conversation is ``<s>`` followed by ``[INST]role[/INST]text</s>`` for each turn. These four special tokens never occur
within a role or text: their first character, and every ``&``, is escaped as a character reference.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientflow.llm.reply_trees import ReplyTrees, select_best_branches
from patientflow.llm.text import span

START = "<s>"
ROLE_START = "[INST]"
ROLE_END = "[/INST]"
TURN_END = "</s>"
ESCAPES = (
    ("&", "&amp;"),
    (START, "&lt;s>"),
    (TURN_END, "&lt;/s>"),
    (ROLE_START, "&lsqb;INST]"),
    (ROLE_END, "&lsqb;/INST]"),
)
CONVERSATION_KEY = ["tree_id", "branch"]
PAGE_CHARACTERS = 2048


def format_conversations(
    trees: ReplyTrees,
    *,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each reply tree's best branches as one ``text`` per branch, with the ``loss_spans`` to train on.

    Each row also includes ``tree_id``, ``branch``, ``score`` and ``message_ids``.

    The loss mask has one code point span for the text of each turn by the ``trained_roles``. Null roles and texts are
    treated as empty, and text is never truncated. See ``build_reply_trees`` and ``build_reply_chains`` for how trees
    are built and malformed or duplicate rows are handled, and ``select_best_branches`` for tie-breaking. Trees may be
    of any size, but each selected branch must fit in one row.
    """
    header = F.concat(F.lit(ROLE_START), escape(F.col("role")), F.lit(ROLE_END))
    turns = select_best_branches(trees, branches=branches).withColumn(
        "text", escape(F.col("text"))
    )
    turns = turns.withColumns(
        {"size": F.length("text"), "text": F.concat(header, "text", F.lit(TURN_END))}
    )
    cumulative_length = F.sum(F.length("text")).over(
        Window.partitionBy(*CONVERSATION_KEY).orderBy("turn")
    )
    end = cumulative_length + len(START) - len(TURN_END)
    turns = turns.withColumn(
        "loss",
        F.when(F.col("role").isin(*trained_roles), span(end - F.col("size"), end)),
    )
    ordered_turns = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", "text", "loss"))
    )
    return (
        turns.groupBy(*CONVERSATION_KEY, "score")
        .agg(ordered_turns.alias("path"))
        .select(
            *CONVERSATION_KEY,
            "score",
            F.col("path.message_id").alias("message_ids"),
            F.concat(F.lit(START), F.array_join("path.text", "")).alias("text"),
            F.array_compact("path.loss").alias("loss_spans"),
        )
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations, adding ``turns`` (role and text) and ``loss_text`` (text in the loss spans)."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, ROLE_END, 1), ROLE_START, -1)
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, ROLE_END, -1)).alias("text"),
        )

    def extract_span_text(loss_span: Column) -> Column:
        first_page, last_page = (
            F.floor(loss_span[bound] / PAGE_CHARACTERS).cast("int")
            for bound in ("start", "end")
        )
        page_text = F.array_join(
            F.slice("pages", first_page + 1, last_page - first_page + 1), ""
        )
        return page_text.substr(
            loss_span["start"] % PAGE_CHARACTERS + 1,
            loss_span["end"] - loss_span["start"],
        )

    # Seeking to a code point is linear in its offset, so extract spans from fixed-size pages of the text.
    paged_df = conversations.withColumn(
        "pages", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PAGE_CHARACTERS}}}"), 0)
    )
    turns = F.transform(F.array_remove(F.split("text", TURN_END), ""), parse_turn)
    loss_text = unescape(F.array_join(F.transform("loss_spans", extract_span_text), ""))
    return paged_df.withColumns({"turns": turns, "loss_text": loss_text}).drop("pages")


def escape(text: Column) -> Column:
    return reduce(
        lambda result, pair: F.replace(result, F.lit(pair[0]), F.lit(pair[1])),
        ESCAPES,
        text,
    )


def unescape(text: Column) -> Column:
    return reduce(
        lambda result, pair: F.replace(result, F.lit(pair[1]), F.lit(pair[0])),
        reversed(ESCAPES),
        text,
    )
