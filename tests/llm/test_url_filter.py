"""The filter cascade against plain set membership, and rules against a direct reading."""

from __future__ import annotations

import numpy as np
import pytest

from corvid.llm import url_filter
from corvid.llm.url_filter import build_cascade, hosts_with_terms, judge_urls, key_hashes

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block")]


def test_cascade_is_exact(spark):
    universe = spark.range(30_000).selectExpr("concat('host', id, '.example/') key")
    listed = spark.range(0, 40_000, 7).selectExpr("concat('host', id, '.example/') key")
    cascade = build_cascade(universe.union(universe.limit(50)), listed.union(listed))
    assert len(cascade.levels) > 1
    held = cascade.holds(key_hashes([f"host{i}.example/" for i in range(30_000)]))
    assert held.tolist() == [i % 7 == 0 for i in range(30_000)]


#: url, then the host, path, rule and verdict that it must get
CASES = [
    ("https://www.Example.org/en/17?x=/es/", "www.example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/en/27#top", "example.org", "/en/27", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
    ("http://m.free-bets.example.net/", "m.free-bets.example.net", "/", None, "block"),
    ("http://free-bets.example.org/x", "free-bets.example.org", "/x", "org/", "allow"),
    ("http://alphabets.example.net/", "alphabets.example.net", "/", None, "allow"),
    ("no address", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://É.net/ü", "É.net", "/ü", None, "allow"),
    ("x\ny://a.net/b\nc", "a.net", "/b\nc", None, "allow"),
]


def test_rules_and_block_list(spark):
    pages = spark.createDataFrame([(i, case[0], 7) for i, case in enumerate(CASES)] + [(None, None, 8)], "page_id bigint, url string, host int")
    result = judge_urls(pages, RULES, hosts_with_terms(pages, ["bets"])).where("page_id is not null").orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in result] == CASES


def test_keys_that_share_their_hashes_end_with_an_error(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_LEVELS", 2)
    monkeypatch.setattr(url_filter, "key_hashes", lambda keys: np.ones((len(keys), 2), np.uint64))
    keys = spark.createDataFrame([("a.example/",), ("b.example/",)], "key string")
    with pytest.raises(RuntimeError, match="in doubt"):
        build_cascade(keys, keys.where("key < 'b'"))


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string")
    assert judge_urls(pages, RULES, hosts_with_terms(pages, ["bets"])).collect() == []
