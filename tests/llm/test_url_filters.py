"""Tests for URL filtering. All URLs are synthetic."""

from pyspark.sql import functions as F

from patientflow.llm.queries import URL_RULES, URL_RULINGS_SQL, url_verdicts
from patientflow.llm.url_filters import (
    ALLOW,
    BLOCK,
    Rule,
    TemplateSettings,
    classify_urls,
)
from patientflow.operators.rows import create_local_df
from tests.llm.support import run_sql, with_clashing_columns
from tests.support import LARGE_INPUT_SETTINGS, in_order, collect_sorted_rows, settings


def make_pages(spark, urls):
    return with_clashing_columns(
        create_local_df(spark, enumerate(urls), "page_id long, url string")
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.ORG/es/1?x=/y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "x://É.com/de/\n://y": ("É.com", "/de/\n://y", "com/de/", BLOCK),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    actual = collect_sorted_rows(
        classify_urls(make_pages(spark, cases), URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_merges_similar_branches_and_blocks_unlabelled_urls_of_bad_templates(spark):
    sections = ("news", "sport", "science", "tag")
    urls = [
        f"https://paper.example/{section}/{n}"
        for section in sections
        for n in range(40)
    ]
    urls += [
        f"https://shop.example/{brand}/{page}"
        for brand in "abcdefghijklmnopqrstuvwxyz"
        for page in ("cart", "faq", "info")
    ]
    label = F.when(F.col("page_id") % 2 == 0, F.col("url").rlike("/tag/|/cart"))
    with settings(spark, LARGE_INPUT_SETTINGS):
        verdict_counts_df = (
            classify_urls(make_pages(spark, urls), is_bad=label)
            .groupBy("host", "template", "verdict")
            .count()
        )
        assert collect_sorted_rows(verdict_counts_df) == [
            ("paper.example", "/*/{n}", ALLOW, 120),
            ("paper.example", "/tag/{n}", BLOCK, 40),
            ("shop.example", "/*/*", ALLOW, 52),
            ("shop.example", "/*/cart", BLOCK, 26),
        ]


def test_suspicious_keywords_block_host_but_not_isolated_article(spark):
    urls = [
        f"http://{host}.example/{n}"
        for host in ("casino-luck", "alphabet")
        for n in range(5)
    ]
    urls += [
        f"http://paper.example/{slug}"
        for slug in ("casino-closes", "rain", "vote", "harvest")
    ]
    verdicts_df = (
        classify_urls(make_pages(spark, urls)).select("host", "verdict").distinct()
    )
    assert collect_sorted_rows(verdicts_df) == [
        ("alphabet.example", ALLOW),
        ("casino-luck.example", BLOCK),
        ("paper.example", ALLOW),
    ]


def test_handles_edge_case_rows_and_tied_rules(spark):
    rows = [
        (None, "http://a.example/x"),
        (1, "http://a.example/x"),
        (1, "http://a.example/x"),
        (2, "x://b" + "/c" * 50_000),
    ]
    rules = [Rule(ALLOW, "a.example"), Rule(BLOCK, "a.example")]
    classified_df = classify_urls(
        create_local_df(spark, rows, "page_id long, url string"),
        rules,
        settings=TemplateSettings(levels=2),
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (1, BLOCK),
        (1, BLOCK),
        (2, ALLOW),
        (None, BLOCK),
    ]


def test_handles_empty_input(spark):
    assert classify_urls(make_pages(spark, []), URL_RULES).collect() == []


def test_rule_verdicts_match_reference_sql(spark, sample_tables):
    rule_verdicts_df = url_verdicts(spark, sample_tables).withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert collect_sorted_rows(
        rule_verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == in_order(run_sql(sample_tables, URL_RULINGS_SQL))
