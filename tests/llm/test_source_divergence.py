"""Comparison of sources against its SQL statement, which forms every pair of shares."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from corvid.llm import source_divergence
from corvid.llm.source_divergence import sort_pointers, source_divergence as compare_sources, word_pointers
from corvid.llm.source_divergence_sql import SOURCE_DIVERGENCE_SQL
from tests.conftest import assert_same_rows

KEYS = ["lang", "source", "part", "item"]


def expected(docs):
    documents = docs.toPandas()
    assert len(documents.columns) > 2
    con = duckdb.connect()
    con.register("documents", documents)
    return con.sql(SOURCE_DIVERGENCE_SQL).df()


@pytest.mark.parametrize("together", [1 << 21, 60])
def test_same_as_sql(spark, monkeypatch, together):
    monkeypatch.setattr(source_divergence, "SHARES_TOGETHER", together)
    rng = random.Random(11)
    vocabulary = ["The", "von", "été", "internationalisation", "internationalise", "internationalisations", "a", "日本語", "Ab1c"]
    vocabulary += ["".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(40)]
    rows = []
    for i in range(400):
        source = rng.choice(["s1", "s2", "s10", "Ä", None])
        weights = [1 + (hash((source == "s1", j)) % 7) * (j % 3) for j in range(len(vocabulary))]
        rows.append((i, " ".join(rng.choices(vocabulary, weights, k=rng.choice([0, 1, 12, 40]))), rng.choice(["en", "en", "de", None]), source))
    rows += [(1, "only here", "xx", "s1"), (2, None, "xx", "s2"), (3, "", "yy", "s1")]
    docs = spark.createDataFrame(rows, "n int, text string, lang string, source string").repartition(3)
    result = compare_sources(docs).toPandas()
    assert set(result.part) == {"pair", "term"}
    assert_same_rows(result, expected(docs), KEYS)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", 1000)
    rows = [("word other 'word' Word" * 300, "en", "a", "x")] * 12 + [("été-word" * 900, "en", "b", None), (None, None, None, None), ("", "", "", "")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term string")
    assert_same_rows(compare_sources(docs).toPandas(), expected(docs), KEYS)
    assert compare_sources(docs.limit(0)).collect() == []


def test_pointers_are_sorted_by_word():
    rng = random.Random(2)
    words = ["".join(rng.choices("ab", k=rng.choice([1, 3, 8, 9, 16, 17, 30]))) for _ in range(500)] + ["b" * 40, "b" * 41, "b" * 40]
    letters = np.frombuffer("\0".join(words).encode(), np.uint8)
    starts, stops = word_pointers(letters, np.array([0, len(letters)]))
    order, new = sort_pointers(letters, starts, stops)
    assert [words[i] for i in order] == sorted(words)
    assert new.sum() == len(set(words))
