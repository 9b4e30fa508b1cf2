"""URL rules against a plain version, and the trees on labelled URLs kept aside; all URLs are made up for these tests."""

import math
import random
from collections import Counter

import pytest

from obsflow.llm import url_filter as U

BLOCK, ALLOW = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]
ODD = [None, "", "no url", "http://", "HTTP://A.NET", "http://a.net/", "x://net/en/", "http://b.Example.NET/en/1?a=/de/", "http://example.net?/en/", "http://example.com/de/#x"]
ODD += ["http://notexample.com/de/", "http://w.example.com/DE/", "http://fr.org/fr/", "http://fr.org/fr", "a://b://c.net/", "http://é.net/ü", "http://x.com/" + "long" * 5000]


def by_hand(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    rules = [r for r in BLOCK + ALLOW if (h := r.split("/")[0]) and (host == h or host.endswith("." + h)) and path.startswith(r[len(h) :])]
    return host, path, max(rules, key=len, default=None)


def table(spark, urls):
    return spark.createDataFrame([(i, u, "x", 0) for i, u in enumerate(urls)], "page_id long, url string, host string, blocked int").repartition(3)


def test_rules_as_by_hand(spark):
    found = U.judge_urls(table(spark, ODD + ODD), BLOCK, ALLOW).collect()
    assert len(found) == 2 * len(ODD)
    for row in found:
        assert (row.host, row.path, row.rule) == by_hand((ODD + ODD)[row.page_id])
        assert row.rule is None or row.verdict == ("block" if row.rule in BLOCK else "allow")


def test_trees_tell_unseen_urls_apart(spark):
    rng = random.Random(8)
    letters = lambda n, of="abcdefghij": "".join(rng.choice(of) for _ in range(n))
    good = lambda: f"https://{letters(7)}.{rng.choice(['org', 'com'])}/{letters(5)}/{letters(9)}.html"
    bad = lambda: f"http://{letters(4)}-{letters(4)}-{letters(3, '0123456789')}.{rng.choice(['top', 'com'])}/{letters(12, '0123456789abcdef')}?id={letters(6, '0123456789')}&s=1"
    labelled = spark.createDataFrame([(f(), y) for f, y in ((good, 0), (bad, 1)) for _ in range(300)], "url string, blocked int")
    unseen = [good() for _ in range(100)] + [bad() for _ in range(100)]
    found = {r.page_id: r.verdict for r in U.judge_urls(table(spark, unseen), [], [], labelled).collect()}
    assert sum((found[i] == "block") == (i >= 100) for i in range(200)) >= 190


def test_one_kind_of_label_and_no_rows(spark):
    found = U.judge_urls(table(spark, ["http://a.net/", "http://a.com/"]), [], ["net/"]).collect()
    assert {(r.page_id, r.score, r.verdict) for r in found} == {(0, None, "allow"), (1, None, "allow")}
    assert U.judge_urls(table(spark, []), BLOCK, ALLOW).count() == 0


@pytest.mark.parametrize("text", ["", "a", "aaaa", "abab", "http://a.example/b?c=1"])
def test_entropy(spark, text):
    found = spark.createDataFrame([(text,)], "t string").select(U._entropy(U.F.col("t"))).first()[0]
    assert found == pytest.approx(-sum(c / len(text) * math.log2(c / len(text)) for c in Counter(text).values()), abs=1e-9)
