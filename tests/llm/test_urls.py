"""Test URL rules, URL canonicalization and the Bloom filter. All URLs are fictional."""

import re

import pytest
from pyspark.sql import functions as F

from quadloom.llm.joins import BlockedBloomFilter, salted_lookup_join
from quadloom.llm.urls import UrlRule, canonical_url, apply_url_rules
from tests.llm.support import to_multiset, create_df, with_conflicting_columns
from tests.support.plans import session_settings

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "a.test", "/xy"),
    UrlRule("block", "b.a.test", "/"),
]
SAMPLE_URLS = [
    "http://bad.test/page",
    "https://example.org/fine",
    None,
    "no scheme",
    "x://",
]
URL_VERDICT_CASES = [
    ("http://Example.ORG/fine", "example.org", "/fine", "org/", "allow"),
    (
        "http://a.example.org/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?a/es/", "example.org", "", None, "allow"),
    ("http://b.a.test/xy", "b.a.test", "/xy", "b.a.test/", "block"),
    (
        "https://WWW.bad.test:443//p%61ge/?utm_id=1",
        "www.bad.test:443",
        "//p%61ge/",
        None,
        "block",
    ),
    ("http://bad.test/page?id=1", "bad.test", "/page", None, "allow"),
    ("x://É.test/%zz/y://z\n", "É.test", "/%zz/y://z\n", None, "allow"),
    ("x://h/" + "a/" * 100_000, "h", "/" + "a/" * 100_000, None, "allow"),
    *((url, "", "", None, "allow") for url in (None, "", "no scheme", "x://")),
]


def test_rules_take_precedence_over_blocklist(spark, capsys):
    pages_df = create_df(
        spark,
        [(page_id, row[0]) for row in URL_VERDICT_CASES for page_id in (1, 1, None)],
        PAGES_SCHEMA,
    )
    blocklist_df = create_df(spark, enumerate(SAMPLE_URLS * 2), PAGES_SCHEMA)
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages_df),
        with_conflicting_columns(blocklist_df),
        RULES,
    )
    result_df = verdicts_df.filter("salt = 'mine' AND listed = 'mine'")
    assert to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == to_multiset(URL_VERDICT_CASES * 3)
    verdicts_df.explain()
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_equivalent_urls_have_same_canonical_url(spark):
    urls = [
        "http://a.test/x?b=2&a=1",
        "HTTPS://me@www.A.test.:80/x/index.html?a=1&gclid=5&b=2#top",
    ]
    canonical_rows = (
        create_df(spark, enumerate(urls), PAGES_SCHEMA)
        .select(canonical_url("url"))
        .collect()
    )
    assert {row[0] for row in canonical_rows} == {"a.test/x?a=1&b=2"}


@pytest.mark.parametrize("max_blocks", [1, 4096])
def test_saturated_bloom_filter_does_not_change_verdicts(spark, max_blocks):
    pages_df = spark.range(6000).selectExpr(
        "id AS page_id", "'http://a.test/' || id AS url"
    )
    verdicts_df = apply_url_rules(
        pages_df, pages_df.filter("page_id < 2000"), max_blocks=max_blocks
    )
    counts = verdicts_df.groupBy(F.col("page_id") < 2000, "verdict").count().collect()
    assert to_multiset(counts) == to_multiset(
        [(True, "block", 2000), (False, "allow", 4000)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BlockedBloomFilter(spark.range(10_000).toDF("key"))
    _, candidates_df = bloom_filter.split(spark.range(110_000), F.col("id"))
    assert (
        candidates_df.filter("id < 10000").count() == 10_000
        and candidates_df.count() < 10_400
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000, numPartitions=1).selectExpr(
        "id", "if(id < 8000, 7, id) AS key"
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "id AS value")
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        joined_df = salted_lookup_join(skewed_df, lookup_df, "key", F.col("id"))
        partition_counts = to_multiset(
            joined_df.select(F.spark_partition_id(), "value").collect()
        )
    assert (
        sum(count for (_, value), count in partition_counts.items() if value == 7)
        == 8000
    )
    assert partition_counts.total() == 9000 and max(partition_counts.values()) < 4000


def test_handles_empty_tables(spark):
    empty_df = create_df(spark, [], PAGES_SCHEMA)
    single_row_df = create_df(spark, [(1, "http://a.test/")], PAGES_SCHEMA)
    assert apply_url_rules(empty_df, single_row_df).collect() == []
    assert apply_url_rules(single_row_df, empty_df).first().verdict == "allow"
