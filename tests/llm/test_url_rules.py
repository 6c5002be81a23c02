"""URL rules against a plain version, on URLs and rules made up for the test."""

from __future__ import annotations

import itertools

import pytest

from docketlink.llm.url_rules import judge_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("example.org", "/a/b", "block"), ("example.org", "/a/b", "allow"), ("example.org", "", "block"), (None, "/", "block"),
]
HOSTS = ["net", "example.net", "A.Example.NET", "example.com", "notexample.com", "x.y.example.org", "org", ".net", "example.net.", "net:80", "ÉX.net", "a." * 300 + "org"]
PATHS = ["", "/", "/en/", "/en", "/en/x?y=/de/", "/EN/", "/de/1#top", "/fr//", "/a/b", "/a/bc/d", "/a/" + "b/" * 2000, "?x=/en/", "#/en/"]


def plain(url):
    """host, path, rule and verdict by trying every rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), len(h), verdict == "block", h + p, verdict)
        for h, p, verdict in RULES
        if h and host and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *max(fits)[3:]) if fits else (host, path, None, "allow")


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_verdicts_equal_trying_every_rule(spark, rules):
    urls = [f"http://{h}{p}" for h, p in itertools.product(HOSTS, PATHS)]
    urls += [None, "", "no scheme", "://", "http://", "http://net/\nx", "a://b://net/", "http://net/", "http://net/"]
    pages = spark.createDataFrame([(i, u, u, 0) for i, u in enumerate(urls)] + [(None, None, "", 1), (None, "http://net/", "", 1)], "page_id long, url string, rule string, digest int")
    found = judge_urls(pages, rules).collect()
    expected = {i: plain(u) for i, u in enumerate(urls)}
    assert {r.page_id: tuple(r)[1:] for r in found if r.page_id is not None} == expected
    assert sorted(tuple(r)[1:] for r in found if r.page_id is None and r.rule) == [plain("http://net/")]
    assert len(found) == len(urls) + 2


def test_without_pages_or_rules(spark, rules):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0), default="block").collect()] == [(1, "a.net", "/", None, "block")]


def test_no_python_in_the_plan(spark, rules, capsys):
    judge_urls(spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string"), rules).explain()
    assert "Python" not in capsys.readouterr().out
