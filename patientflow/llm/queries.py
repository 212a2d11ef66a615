"""Reports that run the operators on corpus tables with default settings and return one row per item.

Large outputs are reported as SHA-256 digests so runs can be compared. Call the operators directly for the full text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.llm.decontamination import find_contamination
from patientflow.llm.mixing import compute_document_sizes, plan_mix
from patientflow.llm.personal_data import PATTERNS, train_tagger
from patientflow.llm.personal_data_examples import generate_synthetic_examples
from patientflow.llm.repeated_strings import remove_repeated_strings
from patientflow.llm.repeated_windows import remove_repeated_windows
from patientflow.llm.simhash import group_near_duplicates
from patientflow.llm.tables import CorpusPath, read_corpus_table, read_documents
from patientflow.llm.text import lower_hex
from patientflow.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, train_toxicity
from patientflow.llm.url_filters import ALLOW, BLOCK, Rule, classify_urls

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# DuckDB reference implementations of some reports, not designed to scale. Tests compare them with the Spark output.
REPEATED_WINDOW_REPORT_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (SELECT *, size = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS again FROM runs),
covered AS (SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents),
words AS (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts),
shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE is_item)
SELECT id AS doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE NOT is_item GROUP BY id, item_id, item_shingles HAVING containment >= 0.8
"""
URL_RULINGS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
    SELECT page_id, unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['written', 'path'])) FROM pages),
hosts AS (SELECT *, translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM urls)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM hosts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def repeated_string_report(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Summarize each document after removing every 400-byte substring that occurs more than once."""
    return remove_repeated_strings(read_documents(spark, corpus)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_window_report(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Summarize each document after removing every 20-word window that occurred earlier."""
    deduplicated = remove_repeated_windows(read_documents(spark, corpus))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def personal_data_report(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Count each document's regex PII matches by kind, and list both regex and model spans."""

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(items, ",")

    def filter_by_kind(kind: str) -> Column:
        return F.filter(pattern_spans, lambda span: span["kind"] == kind)

    tagger = train_tagger(generate_synthetic_examples(spark))
    findings = read_documents(spark, corpus).select(
        "doc_id", tagger.find("text").alias("found")
    )
    pattern_spans = F.filter("found", lambda span: span["by_pattern"])
    return findings.select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its path template."""
    return classify_urls(read_corpus_table(spark, corpus, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Score each document's toxicity. A third of the documents are held out from training for evaluation."""
    docs = read_documents(spark, corpus)
    model = train_toxicity_without_holdout(spark, docs, corpus)
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Report the number of words sampled from each document for a corpus-sized mix, with at most three copies each."""
    sizes = compute_document_sizes(read_documents(spark, corpus))
    sampled_words = (F.col("row.size") * F.col("copies")).alias("taken")
    planned = plan_mix(sizes, SOURCE_WEIGHTS).with_copies(sizes)
    return planned.select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "copies",
    )


def near_duplicate_report(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, corpus))
    return groups.select(
        "doc_id",
        lower_hex(F.col("fingerprint"), 16).alias("fingerprint"),
        "component_id",
    )


def contamination_report(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """List (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_documents(spark, corpus), read_corpus_table(spark, corpus, "benchmark")
    )


def train_toxicity_without_holdout(
    spark: SparkSession, docs: DataFrame, corpus: CorpusPath
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding held-out labels."""
    return train_toxicity(
        docs, read_corpus_table(spark, corpus, "labels").filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _count(items: Column | str) -> Column:
    return F.size(items).cast("long")
