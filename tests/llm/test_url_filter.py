import pytest
from pyspark.sql.functions import col

from accesslens.llm.bloom import BlockedBloomFilter
from accesslens.llm.queries import URL_RULES
from accesslens.llm.url_filter import canonical_url, classify_urls
from tests.llm.support import table
from tests.support import column, explain_plan

PAGES_SCHEMA = "page_id bigint, url string"
EXPECTED_BY_URL = {
    "http://WWW.Example.com/en/a?x#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/listed": ("example.com", "/listed", "com/", "allow"),
    "http://example.com?q=/en/": ("example.com", "", None, "allow"),
    "ftp://net/fr/x://y": ("net", "/fr/x://y", "net/fr/", "block"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "http://É.ORG/a\nb#/c": ("É.org", "/a\nb", None, "allow"),
    "http://example.org/listed/": ("example.org", "/listed/", None, "block"),
    "http://example.org/"
    + "a/" * 3000: ("example.org", "/" + "a/" * 3000, None, "allow"),
    "example.org/listed": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_urls_df(spark, urls):
    return table(spark, enumerate(urls), PAGES_SCHEMA)


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    blocklist = ["https://www.example.org/listed"] * 2 + [
        "http://example.com/listed",
        None,
        "",
        "x",
    ]
    pages = make_urls_df(spark, [*EXPECTED_BY_URL, *EXPECTED_BY_URL]).selectExpr(
        "*", "1 AS host", "2 AS possible", "3 fit"
    )
    classified_df = classify_urls(pages, make_urls_df(spark, blocklist), URL_RULES)
    rows = classified_df.select(
        "url", "host", "path", "rule", "verdict", "possible", "fit"
    ).collect()
    assert {row.url: row[1:5] for row in rows} == EXPECTED_BY_URL
    assert [row[5:] for row in rows] == [(2, 3)] * 2 * len(EXPECTED_BY_URL)


def test_normalizes_urls_to_canonical_form(spark):
    expected = {
        "HTTPS://me@WWW.Example.org.:443//a/./x/../%62%2f/?z=1&utm_source=f&a=%7e#top": (
            "example.org/a/b%2F?a=~&z=1"
        ),
        "http://example.org": "example.org/",
        "http://example.org:8080/../A?": "example.org:8080/A",
        "http://example.org/100%/%zz%C3%a9": "example.org/100%/%zz%C3%A9",
        "http:///path": None,
    }
    assert (
        dict(
            make_urls_df(spark, expected)
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr("id", "string(id) AS key")
    bloom = BlockedBloomFilter.build(keys.filter("id < 20000").select("key"))
    candidate_ids = column(bloom.probe(keys, "key").filter("possible"), "id")
    assert candidate_ids[:20_000] == list(range(20_000)) and len(candidate_ids) < 20_200


def test_bloom_filter_too_large_to_broadcast_has_few_false_positives(no_broadcast):
    keys = no_broadcast.range(40_000).selectExpr("id", "string(id) AS key")
    bloom = BlockedBloomFilter.build(
        keys.filter("id < 20000").select("key"), max_blocks=4
    )
    candidates_df = bloom.probe(keys, "key").filter("possible")
    assert (
        "Broadcast" not in explain_plan(candidates_df)
        and 20_000 <= candidates_df.count() < 20_200
    )


@pytest.mark.parametrize("bits_per_key", [0.5, 12])
def test_exact_join_removes_false_positives_with_skewed_urls(spark, bits_per_key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pages = session.range(3000).selectExpr(
        "id", "'http://a.org/' || if(id < 1000, 0, id) AS url"
    )
    blocklist = session.range(0, 6000, 3).selectExpr(
        "concat('https://A.org/', id, '/') AS url"
    )
    classified_df = classify_urls(pages, blocklist, bits_per_key=bits_per_key)
    assert (
        "ShuffledHashJoin" in explain_plan(classified_df)
        and classified_df.count() == 3000
    )
    blocked_ids = column(classified_df.filter("verdict = 'block'"), "id")
    assert blocked_ids == [n for n in range(3000) if n < 1000 or n % 3 == 0]


def test_handles_empty_inputs(spark):
    urls_df = make_urls_df(spark, ["http://a.org/"])
    empty_df = make_urls_df(spark, [])
    assert column(classify_urls(urls_df, empty_df), "verdict") == ["allow"]
    assert classify_urls(empty_df, urls_df).collect() == []
