"""URL verdicts against a plain loop over all rules."""

import re

import pytest

from tests.conftest import data_dir
from waitlens.llm import url_filter as U

SCHEMA = "page_id long, url string, host string, number int"


def plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    for rule in U.by_precedence(rules):
        if rule.site:
            site, _, start = rule.name.partition("/")
            hit = (host == site or host.endswith("." + site)) and path.startswith("/" + start)
        else:
            hit = re.search(rule.pattern, host + path)
        if hit:
            return host, path, rule.name if rule.site else None, rule.verdict, None if rule.site else rule.name
    return host, path, None, "allow", None


def same(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], SCHEMA)
    got = {r.page_id: tuple(r)[1:] for r in U.judged_urls(pages, rules).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate(urls)}
    return got


def test_equals_all_rules(spark):
    urls = [r.url for s in ("sf0.1", "odd") for r in spark.read.parquet(data_dir(s) + "/pages.parquet").select("url").collect()]
    got = same(spark, urls, (*U.SITE_RULES, *U.GENERAL_RULES))
    assert {r[3] for r in got.values()} == {"allow", "block"} and {r[2] for r in got.values()} >= {"net/", "example.net/en/", None}


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "://", "http://", "http://net", "http://net/", "HTTP://WWW.Example.NET/en/x?y#z", "http://example.net/EN/",
            "http://xexample.com/de/", "http://example.com/de", "a://b://example.com/de/", "http://ads.example.org?x=/fr/", "http://é.org/fr/é",
            "http://casino/", "http://casinos.org/", "file:///net/", "http://a.net\n/", "http://x.org/cgi-bin/a", "http://x.org/xcgi-bin/", "http://x.org/"] * 2
    same(spark, urls, (*U.SITE_RULES, *U.GENERAL_RULES))
    assert U.judged_urls(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rules_need_a_word(spark):
    with pytest.raises(ValueError):
        U.judged_urls(spark.createDataFrame([], SCHEMA), [U.UrlRule("any", ".*", (), "block")])
