"""Test the URL trie against a linear scan of all rules. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from shelfrank.llm.jobs import URL_RULES
from shelfrank.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_trie,
    apply_url_rules,
    find_longest_match,
)
from tests.support import collect_rows


def test_trie_matches_linear_scan():
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/".join(
            ["", *rng.choices(["", "x", "xy", "y"], k=rng.randrange(4))]
        )

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path())
        for _ in range(200)
    ]
    trie = build_trie(rules)
    for host, path in (generate_host_and_path() for _ in range(5000)):
        matches = [
            (len(rule.host), len(rule.path), rule.host + rule.path, rule.verdict)
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        assert find_longest_match(trie, host, path) == (
            max(matches)[2:] if matches else None
        )


def test_parses_urls_and_applies_rules(spark):
    deep_path = "/fr/" + "a/" * 100_000
    cases = [
        (
            "https://M.EXAMPLE.com/en/1?x=/",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://m.www.example.com/en/#a",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://É.com?to=http://a.net/es/", "É.com", "", None, ALLOW),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
        (f"ftp://net{deep_path}", "net", deep_path, "net/fr/", BLOCK),
        *[(url, "", "", None, ALLOW) for url in (None, None, "", "a.net/es/")],
    ]
    urls = [(n, case[0]) for n, case in enumerate(cases)]
    urls_df = spark.createDataFrame(urls, "n int, url string")
    result_df = apply_url_rules(urls_df.withColumn("rule", lit(1)), URL_RULES)
    actual = collect_rows(result_df, "n", "url", "host", "path", "rule", "verdict")
    assert actual == [(n, *case) for n, case in enumerate(cases)]
    assert collect_rows(apply_url_rules(urls_df, [], default=BLOCK), "verdict") == [
        (BLOCK,)
    ] * len(cases)
    assert apply_url_rules(urls_df.limit(0), URL_RULES).isEmpty()


def test_rejects_invalid_or_oversized_rule_lists():
    with pytest.raises(ValueError, match="too many to broadcast"):
        build_trie(URL_RULES, most_chars=20)
    with pytest.raises(ValueError, match="not a valid rule"):
        build_trie([UrlRule(BLOCK, "example.com", "en/")])
