"""Tests for URL rules, canonicalization and the Bloom pre-filter for the blocklist join. All URLs are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chainhouse.llm.bloom import BloomFilter
from chainhouse.llm.url_filter import UrlRule, canonical_url, filter_urls
from tests.llm.corpus import to_multiset, documents

PAGES_SCHEMA = "page_id long, url string"
RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("allow", "tie.test", "/"),
    UrlRule("block", "tie.test", "/"),
]


def test_rules_take_precedence_over_blocklist(spark):
    cases = {
        "https://A.Example.COM/en/1?x=/y#z": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/listed": ("example.com", "/EN/listed", "com/", "allow"),
        "http://example.com?next=http://b.com/": ("example.com", "", None, "allow"),
        "https://WWW.bad.test/a/?utm_source=x#top": (
            "www.bad.test",
            "/a/",
            None,
            "block",
        ),
        "http://bad.test/a?page=2": ("bad.test", "/a", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "://É.test/\n"
        + "x" * 200_000: ("É.test", "/\n" + "x" * 200_000, None, "allow"),
        "bad.test/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    blocklist = [
        "http://bad.test/a",
        "http://bad.test/a/",
        "http://example.com/EN/listed",
        "bad.test/a",
        "",
        None,
    ]
    verdicts_df = filter_urls(
        documents(spark, rows, PAGES_SCHEMA),
        documents(spark, list(enumerate(blocklist)), PAGES_SCHEMA),
        RULES,
    )
    assert to_multiset(verdicts_df.drop("listed"), "*") == Counter(
        (page_id, *cases[url]) for page_id, url in rows
    )


@pytest.mark.parametrize(
    "url, expected",
    [
        (
            "HTTPS://user@WWW.Site.test.:443//a/./B/?b=2&utm_medium=x&a=1#part?c",
            "site.test/a/B?a=1&b=2",
        ),
        ("http://site.test:8080/#a?b", "site.test:8080"),
        ("file:///etc", None),
    ],
)
def test_canonicalizes_urls(spark, url, expected):
    assert spark.range(1).select(canonical_url(F.lit(url))).first()[0] == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(55_000).select(
        "id", F.format_string("site.test/%d", "id").alias("canonical")
    )
    candidates_df = BloomFilter.of(
        urls_df.where("id < 5000"), "canonical"
    ).possible_members(urls_df)
    assert candidates_df.where("id < 5000").count() == 5_000
    assert 0 < candidates_df.where("id >= 5000").count() < 150


@pytest.mark.parametrize("bits_per_url", [16, 0.01])
def test_exact_join_removes_false_positives_even_with_saturated_filter(
    spark, bits_per_url
):
    pages_df = spark.range(6_000).selectExpr(
        "id AS page_id", "concat('http://site.test/', id) AS url"
    )
    verdicts_df = filter_urls(
        pages_df, pages_df.where("page_id % 3 = 0"), bits_per_url=bits_per_url
    )
    assert to_multiset(verdicts_df, "page_id", "verdict") == Counter(
        (i, "allow" if i % 3 else "block") for i in range(6_000)
    )


def test_handles_empty_inputs(spark):
    pages_df = documents(spark, [(1, "http://a.test/")], PAGES_SCHEMA)
    empty_df = documents(spark, [], PAGES_SCHEMA)
    assert filter_urls(empty_df, pages_df).isEmpty()
    assert to_multiset(filter_urls(pages_df, empty_df), "verdict") == {("allow",): 1}
