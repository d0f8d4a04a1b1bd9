"""URL parts and rules against plain Python, and the trees on made-up URLs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from encore.llm.urls import judge_urls, train_urls, url_parts

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
URLS = [None, "", "no scheme/path", "http://Example.NET/en/1?x=/de/", "https://a.example.net/EN/", "https://x.example.com/de/2#t",
        "ftp://example.com?de/", "https://notexample.com/de/", "https://a.org/fr/", "https://a.org/fr", "http://net", "http://net/",
        "a://b://c/d", "http://HÉ.org/fr/\n?q", "://x.net/a"]


def parts(url):
    if "://" not in (url or ""):
        return "", ""
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def rule(host, path):
    fits = [r for r, _ in RULES if (host == r.split("/", 1)[0] or host.endswith("." + r.split("/", 1)[0]))
            and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


def test_rules_and_trees(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], "page_id bigint, url string")
    host, path = url_parts(F.col("url"))
    known = [(f"https://shop{i}.pay-{i}-now.example.info/a/b/{i * 7919}?id={i}&ref={i}", 1) for i in range(150)]
    known += [(f"https://site{'abcdefgh'[i % 8]}.example.edu/news/item", 0) for i in range(8)] * 3
    known += [(f"https://www.example.edu/{'x' * i}/page", 0) for i in range(150)]
    model = train_urls(spark.createDataFrame(known, "url string, bad int"))
    for r in judge_urls(pages, "page_id", RULES, model).collect():
        expected = parts(URLS[r["page_id"]])
        assert (r["host"], r["path"]) == expected
        assert r["rule"] == rule(*expected) and r["verdict"] in ("allow", "block")
        assert r["rule"] is None or r["verdict"] == dict(RULES)[r["rule"]]
    new = spark.createDataFrame([(1, "https://shop999.pay-999-now.example.info/a/b/99991?id=9&ref=9"),
                                 (2, "https://www.example.edu/about/page")], "page_id bigint, url string")
    assert {r["page_id"]: r["verdict"] for r in judge_urls(new, "page_id", [], model).collect()} == {1: "block", 2: "allow"}
    one_kind = train_urls(spark.createDataFrame([("http://a", 0)], "url string, bad int"))
    assert judge_urls(pages, "page_id", [], one_kind).where("verdict = 'allow'").count() == len(URLS)
    assert judge_urls(pages.limit(0), "page_id", RULES, model).count() == 0


def test_every_labelled_host_counts(spark):
    def url(host, page):  # made-up hosts whose names say nothing about them
        return f"https://www.h{host * 7919 % 10007:05d}.example{host % 7}.test/page/{page}"

    known = [(url(h, p), h // 3 % 2) for h in range(1500) for p in range(4)] + [(url(0, 0), 0)] * 3000
    model = train_urls(spark.createDataFrame(known, "url string, bad int"), max_urls=600)
    new = spark.createDataFrame([(h, url(h, 9)) for h in range(1500)], "page_id bigint, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in judge_urls(new, "page_id", [], model).collect()}
    assert sum(v == ("block" if h // 3 % 2 else "allow") for h, v in verdicts.items()) > 1450
