"""Similarity self-join that finds all texts within edit distance 2 without comparing or enumerating all pairs.

If two texts are at most two edits apart, one edit is at their first difference and the other at their last. Both
therefore match a *pattern* with a wildcard gap of zero or one character at each position, and all texts matching a
pattern are within two edits of each other. A first difference can only occur at a *branch position* (``fork``), where
texts with a common prefix diverge. The same holds for suffixes. A text has few branch positions, so few patterns.

The texts matching a frequent pattern form a *block* (``crowd``), and a text's largest block is its *primary block*
(``home``). Matches within the primary block are implied by membership. Only the other matches are listed as pairs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientflow.operators.joins import lookup
from patientflow.operators.rows import repartition_for_explode
from patientflow.workspace import materialize, materialize_with_metrics

MAX_EDIT_DISTANCE = 2
# Groups and patterns with at most this many texts are paired directly.
FEW_TEXTS = 32
TEXTS_PER_TILE = 256


@dataclass(frozen=True)
class SimilarityMatches:
    """Each text's matches, each represented once: by its primary block, or by a row of ``pairs`` that counts for it.

    ``crowds`` holds block membership: ``crowd``, ``key`` and ``is_home``. ``pairs`` holds the keys ``one`` and
    ``other``, with ``one_counts`` and ``other_counts`` flagging whether the pair counts as a match for that side.
    ``nearby`` holds ``key``, ``near`` and an upper bound on their distance, ``edits``. It includes the lowest
    key within one edit and the lowest within two.
    """

    crowds: DataFrame
    pairs: DataFrame
    nearby: DataFrame


def find_similar_texts(
    texts: DataFrame, group: str, text: str, key: str
) -> SimilarityMatches:
    """Find texts in the same group within edit distance 2. Each text in a group must have one unique ``key``."""
    group_sizes = (
        texts.groupBy(group).agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    is_large = F.col("size") > FEW_TEXTS
    texts = (
        lookup(texts, group_sizes, group, "inner")
        .select(group, text, key, "size")
        .toDF("group", "text", "key", "size")
    )
    texts, (large_group_text_count,) = materialize_with_metrics(
        texts, F.count_if(is_large)
    )
    direct_matches = _compare_all_pairs(texts.filter(~is_large))
    pairs = direct_matches.drop("edits").withColumns(
        {"one_counts": F.lit(True), "other_counts": F.lit(True)}
    )
    nearby = direct_matches.select("other", "one", "edits").toDF("key", "near", "edits")
    if not large_group_text_count:
        return SimilarityMatches(
            texts.limit(0).selectExpr("0L AS crowd", "key", "true AS is_home"),
            pairs,
            nearby,
        )
    members = materialize(_find_shared_patterns(texts.filter(is_large)))
    blocks = members.filter(is_large).selectExpr(
        "pattern AS crowd", "key", "pattern = home.pattern AS is_home"
    )
    min_keys = members.select("key", "lowest", "edits")
    return SimilarityMatches(
        blocks, pairs.union(_find_cross_block_pairs(members)), nearby.union(min_keys)
    )


def _compare_all_pairs(texts: DataFrame) -> DataFrame:
    left, right = (
        texts.select("group", F.struct("key", "text").alias(side))
        for side in ("one", "other")
    )
    return (
        left.join(right, "group")
        .filter(F.col("one.key") < F.col("other.key"))
        .select(
            "one.key",
            "other.key",
            F.levenshtein("one.text", "other.text", MAX_EDIT_DISTANCE),
        )
        .toDF("one", "other", "edits")
        .filter(F.col("edits") >= 0)
    )


def _find_shared_patterns(texts: DataFrame) -> DataFrame:
    """Return each text's shared patterns with their ``size`` and ``lowest`` key.

    Each row also includes the text's blocks (``crowds``) and primary block (``home``).
    """
    members = materialize(_generate_patterns(texts).distinct())
    patterns = members.groupBy("pattern").agg(
        F.count("*").alias("size"), F.min("key").alias("lowest")
    )
    block = F.when(F.col("size") > FEW_TEXTS, F.struct("size", "pattern"))
    key_window = Window.partitionBy("key")
    return lookup(
        members, patterns.filter(F.col("size") > 1).hint("merge"), "pattern", "inner"
    ).withColumns(
        {
            "home": F.max(block).over(key_window),
            "crowds": F.collect_list(block["pattern"]).over(key_window),
        }
    )


def _find_cross_block_pairs(members: DataFrame) -> DataFrame:
    """Find pairs where one text is outside the other's primary block, joining in tiles of bounded size.

    Members with the same primary block need no explicit pair. So for each pattern, only *outliers* (``is_stranger``)
    are joined to the other members. An outlier has no primary block, or one that isn't the largest among the members.
    """
    largest_blocks = (
        members.groupBy("pattern").agg(F.max("home").alias("largest")).hint("merge")
    )
    is_outlier = F.coalesce(F.col("home") != F.col("largest"), F.lit(True))
    members = lookup(members, largest_blocks, "pattern").withColumn(
        "is_stranger", is_outlier
    )
    outlier_counts = (
        members.filter("is_stranger")
        .groupBy("pattern")
        .agg(F.count("*").alias("strangers"))
    )
    members = lookup(
        members, materialize(outlier_counts).hint("merge"), "pattern", "inner"
    )

    def assign_tiles(
        df: DataFrame, side: str, size_column: str, other_size_column: str
    ) -> DataFrame:
        tile_count, other_tile_count = (
            F.ceil(F.col(column) / TEXTS_PER_TILE)
            for column in (size_column, other_size_column)
        )
        return df.select(
            "pattern",
            F.pmod(F.xxhash64("key"), tile_count).alias(f"tile_of_{size_column}"),
            F.explode(F.sequence(F.lit(0), other_tile_count - 1)).alias(
                f"tile_of_{other_size_column}"
            ),
            F.struct(
                "key", F.col("home.pattern").alias("home"), "crowds", "is_stranger"
            ).alias(side),
        )

    def build_endpoint(member: Column, other: Column) -> Column:
        counts_as_match = ~F.array_contains(other["crowds"], member["home"]).eqNullSafe(
            True
        )
        return F.struct(member["key"].alias("key"), counts_as_match.alias("counts"))

    join_keys = ["pattern", "tile_of_strangers", "tile_of_size"]
    tiled_outliers = repartition_for_explode(
        assign_tiles(members.filter("is_stranger"), "a", "strangers", "size"),
        *join_keys,
    )
    tiled_members = repartition_for_explode(
        assign_tiles(members, "b", "size", "strangers"), *join_keys
    )
    a, b = F.col("a"), F.col("b")
    left, right = (
        func(build_endpoint(a, b), build_endpoint(b, a))
        for func in (F.least, F.greatest)
    )
    # Force a sort-merge join: Spark's size estimate ignores the pattern fan-out and could trigger a broadcast.
    return (
        tiled_outliers.join(tiled_members.hint("merge"), join_keys)
        .filter((a["key"] < b["key"]) | ~b["is_stranger"])
        .filter(build_endpoint(a, b)["counts"] | build_endpoint(b, a)["counts"])
        .select(left["key"], right["key"], left["counts"], right["counts"])
        .toDF("one", "other", "one_counts", "other_counts")
        .distinct()
    )


def _generate_patterns(texts: DataFrame) -> DataFrame:
    """Return rows of ``key``, ``pattern`` hash and the maximum distance (``edits``) between texts matching it."""
    text, prefix_len, suffix_len, first_gap, last_gap = map(
        F.col, ("text", "head", "tail", "first_gap", "last_gap")
    )
    # Also try adjacent gaps: when a repeat such as 'anan' is extended, the last difference comes before
    # the first. With the last gap empty, adjacent gaps also represent a single edit.
    remaining_len = F.length(text) - prefix_len - first_gap - last_gap
    suffix_lengths = F.array_append(
        F.transform("backward_forks", lambda pos: F.length(text) - pos), remaining_len
    )
    edits = F.when(
        (suffix_len == remaining_len) & (last_gap == 0), F.lit([1, MAX_EDIT_DISTANCE])
    ).otherwise(F.lit([MAX_EDIT_DISTANCE]))
    segments = [
        F.left(text, prefix_len),
        F.substr(text, prefix_len + first_gap + 1, remaining_len - suffix_len),
        F.right(text, suffix_len),
    ]
    return (
        repartition_for_explode(texts.join(_find_branch_positions(texts), "key"), "key")
        .withColumn(
            "head", F.explode(F.transform("forward_forks", lambda pos: pos - 1))
        )
        .withColumn("first_gap", F.explode(F.lit([0, 1])))
        .withColumn("last_gap", F.explode(F.lit([0, 1])))
        .withColumn("tail", F.explode(suffix_lengths))
        .filter(suffix_len.between(0, remaining_len))
        .withColumn("edits", F.explode(edits))
        .select(
            "key",
            F.xxhash64("group", "edits", prefix_len, suffix_len, *segments).alias(
                "pattern"
            ),
            "edits",
        )
    )


def _find_branch_positions(texts: DataFrame) -> DataFrame:
    """Return the 1-based branch positions for each ``key``, scanning its text forwards and backwards."""
    text = F.col("text")
    is_backward = F.col("is_backward")
    affix_len = F.col("step")
    affix = F.when(is_backward, F.right(text, affix_len)).otherwise(
        F.left(text, affix_len)
    )
    position = F.when(is_backward, F.length(text) - affix_len).otherwise(affix_len + 1)
    affixes = (
        repartition_for_explode(texts)
        .withColumn("is_backward", F.explode(F.lit([False, True])))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.length(text))))
        .select(
            "key",
            is_backward,
            position.alias("place"),
            F.xxhash64("group", is_backward, affix).alias("stem"),
            F.when(
                affix_len < F.length(text), F.ascii(F.substr(text, position, F.lit(1)))
            )
            .otherwise(-1)
            .alias("letter"),
        )
    )
    branch_flags = affixes.groupBy("stem").agg(
        (F.min("letter") < F.max("letter")).alias("is_fork")
    )
    return (
        lookup(affixes, branch_flags.filter("is_fork"), "stem", "left_semi")
        .groupBy("key")
        .agg(
            F.collect_list(F.when(~is_backward, F.col("place"))).alias("forward_forks"),
            F.collect_list(F.when(is_backward, F.col("place"))).alias("backward_forks"),
        )
    )
