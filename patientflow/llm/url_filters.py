"""Allow or block URLs using explicit rules, falling back to path templates learnt for each host.

A host's paths form a tree of segments, with numbers and ids replaced by wildcards. Working down from the root,
branches whose labels do not differ significantly from their siblings' are merged into ``*``, along with their subtrees.
Each path through the merged tree is a template. Its *purity* is the smoothed fraction of its labelled URLs that are bad.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientflow.llm.text import null_to_empty
from patientflow.operators.joins import broadcast_if_small, filter_not_null, lookup
from patientflow.workspace import ScratchTable

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Patterns for the variable parts of a path, applied in order: long hexadecimal ids (dashes optional), then numbers.
WILDCARDS = (
    (r"(?<![0-9A-Za-z-])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])", "{id}"),
    (r"[0-9]+", "{n}"),
)
# Keywords found in the URLs of gambling, adult, drug-selling and advertising sites.
SUSPECT_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "sex", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)
COUNT_COLUMNS = ("urls", "labelled", "bad")
PARENT_KEY = ["host", "template"]


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is '{ALLOW}' or '{BLOCK}', not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Hyperparameters for template learning.

    ``levels`` is the maximum tree depth; the last level treats the rest of the path as one segment. To avoid being
    merged, a branch needs at least ``least_urls`` URLs and, if it has siblings, a bad-label rate more than
    ``least_deviations`` standard deviations from the median. A template's rate is smoothed towards its host's, and the
    host's towards ``prior``, with ``smoothing`` as the pseudo-count. Templates with a purity of at least ``reject_at``
    are blocked.
    """

    levels: int = 6
    least_urls: int = 3
    least_deviations: float = 3.0
    prior: float = 0.1
    smoothing: float = 2.0
    reject_at: float = 0.75

    def smoothed(
        self, bad_count: Column, labelled_count: Column, prior_rate: Column | float
    ) -> Column:
        return (bad_count + self.smoothing * prior_rate) / (
            labelled_count + self.smoothing
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    is_bad: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest matching rule takes precedence, and block rules win ties. All other URLs are classified by template.
    Templates are trained on rule verdicts and, where no rule matches, on the ``is_bad`` label (null means unlabelled).
    The default label is whether the URL contains a suspect word; an isolated match in a good template is not blocked.

    A URL that is null or lacks ``://`` gets an empty host and path. Every row is counted and returned, even with a null
    or duplicate id. Other columns are ignored, and empty input produces empty output.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    label = (has_suspect_word("url") if is_bad is None else is_bad).cast("boolean")
    host = F.translate(host, UPPER_CASE, UPPER_CASE.lower())
    urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), label.alias("bad")
    )
    urls = urls.withColumns(
        {"ruling": _match_rule(rules), "shape": _normalize_path(F.col("path"))}
    )
    labelled_urls = urls.withColumn(
        "bad", F.coalesce(F.col("ruling.verdict") == BLOCK, "bad")
    )
    template_verdict = F.when(F.col("purity") >= settings.reject_at, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("ruling.verdict", template_verdict).alias("verdict")
    scored_urls = lookup(
        urls, _learn_templates(labelled_urls, settings), ["host", "shape"]
    )
    return scored_urls.select(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def has_suspect_word(url: Column | str) -> Column:
    """Check whether the URL contains a suspect word. Used as a weak label for corpora with no labelled URLs."""
    return F.lower(url).rlike(f"(?<![a-z])(?:{'|'.join(SUSPECT_WORDS)})(?![a-z])")


def _match_rule(rules: Sequence[Rule]) -> Column:
    def build_rule_expr(rule: Rule) -> Column:
        matches = F.concat(F.lit("."), "host").endswith(
            "." + rule.host.lower()
        ) & F.col("path").startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    )
    return F.coalesce(
        *map(build_rule_expr, by_precedence),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _normalize_path(path: Column) -> Column:
    for pattern, wildcard in WILDCARDS:
        path = F.regexp_replace(path, pattern, wildcard)
    return path


def _learn_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return ``template`` and ``purity`` per ``host`` and ``shape``, using aggregated counts to scale to large hosts."""
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*"), F.count("bad"), F.count_if("bad")
    )
    segments = F.slice(F.split("shape", "/", settings.levels + 1), 2, settings.levels)
    shapes = shapes.toDF("host", "shape", *COUNT_COLUMNS).withColumns(
        {"segments": segments, "template": F.lit("")}
    )
    # Weight rows by length so that a long URL counts as several rows against the broadcast threshold.
    tree = ScratchTable(
        shapes,
        F.max(F.size("segments")),
        F.sum(1 + F.length(F.concat("host", "shape")) / 64),
    )
    depth, weighted_row_count = (metric or 0 for metric in tree.totals)
    for level in range(depth):
        previous_tree, tree = tree, ScratchTable(
            _extend_templates(tree.rows, level, settings)
        )
        previous_tree.drop()
    templates = _sum_counts(tree.rows, PARENT_KEY)
    templates = lookup(templates, _sum_counts(templates, ["host"], "host_"), "host")
    host_rate = settings.smoothed(
        F.col("host_bad"), F.col("host_labelled"), settings.prior
    )
    purities = templates.select(
        *PARENT_KEY,
        settings.smoothed(F.col("bad"), F.col("labelled"), host_rate).alias("purity"),
    )
    return broadcast_if_small(
        lookup(tree.rows.select(*PARENT_KEY, "shape"), purities, PARENT_KEY),
        weighted_row_count,
    )


def _extend_templates(
    shapes: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Append this level's segment to each template, or ``*`` if the branch is merged with its siblings."""
    shapes = shapes.withColumn("segment", F.get("segments", level))
    branches = _sum_counts(filter_not_null(shapes, "segment"), [*PARENT_KEY, "segment"])
    urls, labelled, bad, median = map(F.col, (*COUNT_COLUMNS, "usual"))
    # Round each rate to the midpoint of its 1% bin to bound the memory needed to compute the median.
    bad_rate = (
        F.floor(100 * settings.smoothed(bad, labelled, settings.prior)) + 0.5
    ) / 100
    median_agg = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY share)").alias(
        "usual"
    )
    parents = (
        branches.withColumn("share", bad_rate)
        .groupBy(*PARENT_KEY)
        .agg(median_agg, F.count("*").alias("branches"))
    )
    branches = lookup(branches, parents, PARENT_KEY)
    is_outlier = F.abs(bad - labelled * median) > settings.least_deviations * F.sqrt(
        labelled * median * (1 - median)
    )
    keep_segment = (urls >= settings.least_urls) & (
        is_outlier | (F.col("branches") == 1)
    )
    names = branches.select(
        *PARENT_KEY,
        "segment",
        F.when(keep_segment, F.col("segment")).otherwise("*").alias("name"),
    )
    joined = lookup(shapes, names, [*PARENT_KEY, "segment"])
    return joined.withColumn("template", F.concat_ws("/", "template", "name")).drop(
        "segment", "name"
    )


def _sum_counts(df: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in COUNT_COLUMNS)
    )
