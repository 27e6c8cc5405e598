"""Hosts, paths and rules of web addresses against Python's own string functions, and held-out words."""

import re

import pytest
from pyspark.sql import functions as F

from booksmith.llm import jobs, url_filters

ADDRESSES = [
    "https://www.Example.com/en/1", "http://example.com/en/", "http://notexample.com/en/1", "http://a.b.example.com/fr/?q=/en/", "http://example.com", "http://example.com?x=/",
    "http://x.net/es/1#top", "http://net/fr/", "http://x.net/ES/", "HTTP://X.ORG/a b\nc?d", "http://com/", "http://É.com/", "://", "a://b://c/d", "no address", "", None,
    "http://example.com:80/en/", "http://x.net/es/1#top", "http://" + "a." * 5000 + "net/es/" + "y" * 50_000,
]


def plain(url):
    """Host, path, rule and its verdict by string functions."""
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = []
    for rule in jobs.ADDRESS_RULES:
        domain, start = rule.prefix.split("/", 1)
        if ("." + host).endswith("." + domain) and path.startswith("/" + start):
            fitting.append(rule)
    longest = max(fitting, key=lambda r: len(r.prefix), default=None)
    return host, path, longest and longest.prefix, longest and longest.verdict


@pytest.fixture(scope="module")
def model(spark):
    return url_filters.train(url_filters.labelled_addresses(spark))


def test_rules_equal_plain_string_functions(spark, model):
    pages = spark.createDataFrame([(i, u, "mine", "theirs") for i, u in enumerate(ADDRESSES)], "page_id long, url string, host string, pieces string")
    judged = url_filters.judge(pages, jobs.ADDRESS_RULES, model)
    assert judged.columns == ["page_id", "url", "pieces", "host", "path", "rule", "verdict"]
    rows = sorted(judged.collect())
    assert len(rows) == len(ADDRESSES)
    for row, url in zip(rows, ADDRESSES, strict=True):
        host, path, rule, verdict = plain(url)
        assert (row["pieces"], row["host"], row["path"], row["rule"]) == ("theirs", host, path, rule)
        assert row["verdict"] == verdict if rule else row["verdict"] in ("allow", "block")
    assert url_filters.judge(pages.where("false"), jobs.ADDRESS_RULES, model).collect() == []


def test_judgement_of_addresses_in_unseen_shapes(spark, model):
    def share_blocked(words):
        urls = [(f"http://static.{w}{end}.example.org/{n}/page-{n}.htm",) for w in words for end in ("", "-club", "-4u") for n in (5, 77)]
        judged = url_filters.judge(spark.createDataFrame(urls, "url string"), [], model)
        return judged.agg(F.avg((F.col("verdict") == "block").cast("int"))).first()[0]

    assert share_blocked(url_filters.UNWANTED) > 0.9
    assert share_blocked(["casinos", "pornhouse", "spammy", "slotsking", "viagras"]) > 0.6
    assert share_blocked(url_filters.WANTED) < 0.05
    assert share_blocked(["thereand", "onlythat", "mountain", "poetry", "cathedral", "engineers", "railway"]) < 0.05


def test_training_leaves_nulls_out(spark):
    labelled = spark.createDataFrame([("http://bad.example/", 1), ("http://good.example/", 0), (None, 1), ("http://x.example/", None)] * 3, "url string, label int")
    model = url_filters.train(labelled)
    verdicts = url_filters.judge(labelled.where("url is not null"), [], model).select("url", "verdict").distinct().collect()
    assert {("http://bad.example/", "block"), ("http://good.example/", "allow")} <= {tuple(r) for r in verdicts}
