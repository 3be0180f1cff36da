"""URL rules against a plain loop over all rules."""

from __future__ import annotations

import re

from granary.llm.url_rules import RULES, judge_urls, rule_table

URLS = [
    "http://example.com/en/1", "https://WWW.Example.com/en/", "https://www.example.com/fr/", "http://a.b.net/es/x?q=/fr/",
    "http://net/fr/", "http://example.net/", "http://example.com", "http://example.com/en", "ftp://x.org/en/#a://b.com/",
    "example.com/en/", "", None, "://", "http://.com/", "http://com/", "http://example.com:80/en/", "http://notexample.com/en/",
    "http://a.com/" + "x/" * 20_000, "http://example.com?x/en/", "HTTP://éx.example.com/en/ü",
]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), v, h + p) for v, h, p in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *((max(fits)[3], max(fits)[2]) if fits else (None, "allow"))


def test_same_as_a_loop_over_the_rules(spark):
    rows = [(i, url, "other") for i, url in enumerate(URLS + URLS)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, rule string")
    got = judge_urls(pages, rule_table(spark)).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == [
        (i, *expected(url)) for i, url, _ in rows]


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id bigint, url string")
    assert judge_urls(pages.limit(0), rule_table(spark)).count() == 0
    nothing = judge_urls(pages, spark.createDataFrame([], "verdict string, host string, path string"))
    assert [(r.rule, r.verdict) for r in nothing.collect()] == [(None, "allow")]
