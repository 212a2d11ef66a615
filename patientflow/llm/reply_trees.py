"""Select the highest-scoring conversations from reply trees.

Each leaf defines one root-to-leaf path. Each self-join doubles the path length aggregated per message (pointer
doubling), so a depth of 1,000 takes ten joins. Paths are ranked on these aggregates, and only the selected ones are
expanded into turns. These steps use only ids and hashes: texts stay in the source until one shuffle attaches them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patientflow.llm.text import null_to_empty
from patientflow.operators.dedup import first_per_key
from patientflow.operators.hot_keys import detect_hot_keys
from patientflow.operators.joins import (
    broadcast_if_small,
    anti_join,
    semi_join,
    filter_not_null,
    lookup,
)
from patientflow.operators.ordered import in_order, running_row_number
from patientflow.workspace import materialize, materialize_with_metrics

MESSAGE_KEY = ["tree_id", "message_id"]
CONTENT_KEY = ["tree_id", "content"]


@dataclass(frozen=True)
class ReplyTrees:
    """Reply trees, with their structure held separately from the message content.

    ``nodes`` has one row per ``tree_id`` and ``message_id``, with ``parent_id``, ``score`` and ``content``, a 64-bit
    hash that only needs to be unique within a tree. ``texts`` maps each tree and hash to ``said`` (role and text).
    """

    nodes: DataFrame
    texts: DataFrame


def build_reply_trees(messages: DataFrame) -> ReplyTrees:
    """Build trees from rows of ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.

    Rows with a null ``tree_id`` form one tree. Null roles and texts become empty, and null and NaN scores become 0.
    Rows are deduplicated on ``message_id`` within each tree, keeping the first by parent, role, text and score. Rows
    with a null ``message_id`` are dropped, and other columns are ignored.
    """
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    df = filter_not_null(
        messages.select(
            *MESSAGE_KEY, "parent_id", "role", "text", score.alias("score")
        ),
        "message_id",
    )
    nodes, texts = _split_nodes_and_texts(df, MESSAGE_KEY)
    return ReplyTrees(
        first_per_key(nodes, MESSAGE_KEY, ["parent_id", "said", "score"]).drop("said"),
        texts,
    )


def build_reply_chains(turns: DataFrame) -> ReplyTrees:
    """Build linear trees from ``conv_id``, ``turn``, ``role`` and ``text``: each row replies to the previous one.

    All rows are preserved. Null turns sort last, ties on turn are broken by role and text, and rows with a null
    ``conv_id`` form one conversation. Null roles and texts become empty, and other columns are ignored.
    """
    df = turns.select(
        F.col("conv_id").alias("tree_id"),
        F.col("turn").isNull().alias("last"),
        "turn",
        "role",
        "text",
    )
    nodes, texts = _split_nodes_and_texts(df, ["tree_id", "turn"])
    numbered = in_order(
        nodes,
        ["tree_id"],
        ["last", "turn", "said"],
        {"message_id": running_row_number()},
        sized_by=df,
    )
    parent = F.nullif(F.col("message_id") - 1, F.lit(0))
    return ReplyTrees(
        numbered.select(
            *MESSAGE_KEY,
            parent.alias("parent_id"),
            F.lit(0.0).alias("score"),
            "content",
        ),
        texts,
    )


def select_best_branches(trees: ReplyTrees, *, branches: int = 1) -> DataFrame:
    """Return the message ids, roles and texts on each tree's best paths, with ``branch``, ``score`` and ``turn``.

    A path's score is the mean of its message scores. ``branch`` is its 1-based rank; ties go to the longer path, then
    to the smaller leaf id. Turns are 0-based. The output is partitioned by tree, so grouping by tree needs no shuffle.

    A message whose parent is null or missing is a root. Messages in or below a cycle are unreachable from any root and
    are excluded. Empty input produces empty output.
    """
    nodes, (n_replies,) = materialize_with_metrics(
        trees.nodes, F.count("parent_id"), as_table=True
    )
    ancestor_tables = _build_ancestor_tables(nodes, n_replies)

    parents = filter_not_null(nodes, "parent_id").select(
        "tree_id", F.col("parent_id").alias("message_id")
    )
    paths = anti_join(
        ancestor_tables[-1].filter(F.col("above").isNull()),
        parents,
        MESSAGE_KEY,
        match_nulls=True,
    )
    paths = paths.select(
        *MESSAGE_KEY,
        (F.col("total") / F.col("length")).alias("score"),
        (F.col("length") - 1).alias("turn"),
    )
    rank = F.row_number().over(
        Window.partitionBy("tree_id").orderBy(
            F.desc("score"), F.desc("turn"), "message_id"
        )
    )
    turns = _expand_paths(
        paths.withColumn("branch", rank).filter(F.col("branch") <= branches),
        ancestor_tables[:-1],
    )
    turns = lookup(
        turns,
        nodes.select(*MESSAGE_KEY, "content"),
        MESSAGE_KEY,
        "inner",
        match_nulls=True,
    )
    turns = _with_texts(materialize(turns, as_table=True), trees.texts)
    return turns.select(
        "tree_id", "branch", "score", "turn", "message_id", "said.role", "said.text"
    )


def _split_nodes_and_texts(
    df: DataFrame, key_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into nodes and texts. Only nodes with duplicate ``key_cols`` keep ``said``, as a tiebreaker."""
    message = F.struct(
        null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )
    df = df.withColumns({"said": message, "content": F.xxhash64(message)}).drop(
        "role", "text"
    )
    duplicate_keys = (
        df.groupBy(*key_cols).agg((F.count("*") > 1).alias("is_tied")).filter("is_tied")
    )
    duplicate_keys, (n_keys,) = materialize_with_metrics(
        duplicate_keys, F.count("*"), as_table=True
    )
    flagged = lookup(
        df, broadcast_if_small(duplicate_keys, n_keys), key_cols, match_nulls=True
    )
    nodes = flagged.withColumn("said", F.when(F.col("is_tied"), F.col("said"))).drop(
        "is_tied"
    )
    return nodes, df.select(*CONTENT_KEY, "said")


def _with_texts(turns: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach ``said`` to each turn. Trees too large for one task are first filtered to their selected texts.

    A join would spread a conversation across partitions by content hash. A union, sorted so that each text precedes
    its turns, preserves the partitioning by tree.
    """
    hot_keys = detect_hot_keys(texts, ["tree_id"])
    if hot_keys is not None:
        hot_texts = lookup(
            texts, hot_keys, "tree_id", "left_semi", match_nulls=True
        ).distinct()
        selected_texts = semi_join(hot_texts, turns, CONTENT_KEY, match_nulls=True)
        texts = lookup(texts, hot_keys, "tree_id", "left_anti", match_nulls=True).union(
            selected_texts
        )
    text_first_window = Window.partitionBy(*CONTENT_KEY).orderBy(
        F.asc_nulls_first("turn")
    )
    combined = turns.unionByName(texts, allowMissingColumns=True).repartition("tree_id")
    return filter_not_null(
        combined.withColumn("said", F.first("said").over(text_first_window)), "turn"
    )


def _build_ancestor_tables(nodes: DataFrame, n_pending: int) -> list[DataFrame]:
    """Build tables that aggregate 1, 2, 4... messages up each path, with the next ancestor's id in ``above``."""
    base_cols = [
        F.col("parent_id").alias("above"),
        F.lit(1).cast("long").alias("length"),
        F.col("score").alias("total"),
    ]
    ancestor_tables = [nodes.select(*MESSAGE_KEY, *base_cols)]
    while n_pending:
        current = ancestor_tables[-1]
        ancestors = current.toDF(
            "tree_id", "above", "beyond", "upper_length", "upper_total"
        )
        doubled = lookup(
            filter_not_null(current, "above"),
            ancestors,
            ["tree_id", "above"],
            match_nulls=True,
        ).select(
            *MESSAGE_KEY,
            F.col("beyond").alias("above"),
            (F.col("length") + F.zeroifnull("upper_length")).alias("length"),
            (F.col("total") + F.zeroifnull("upper_total")).alias("total"),
        )
        doubled = doubled.union(current.filter(F.col("above").isNull()))
        doubled, (n_remaining,) = materialize_with_metrics(
            doubled, F.count("above"), as_table=True
        )
        ancestor_tables.append(doubled)
        # Each iteration resolves at least one message to its root, unless only cycles remain.
        n_pending = n_remaining if n_remaining < n_pending else 0
    return ancestor_tables


def _expand_paths(turns: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path by adding every known turn's ancestor at distance ..., 4, 2 and 1."""
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        ancestor_turn = F.struct(
            F.col("above").alias("message_id"), (F.col("turn") - 2**level).alias("turn")
        )
        turns = (
            lookup(
                turns,
                filter_not_null(ancestors, "above").select(*MESSAGE_KEY, "above"),
                MESSAGE_KEY,
                match_nulls=True,
            )
            .select(
                "tree_id",
                "branch",
                "score",
                F.inline(F.array(F.struct("message_id", "turn"), ancestor_turn)),
            )
            .filter(F.col("turn") >= 0)
        )
    return turns
