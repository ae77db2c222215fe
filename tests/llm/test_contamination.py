"""Benchmark passages in documents against a comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from corvid.llm import contamination
from corvid.llm.contamination import find_benchmark_passages


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_all_windows(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """(doc_id, n_words, hit words, items) of every document, from every window of every item."""
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9)) if own else ():
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    result = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(own[i : i + size])]
        result.append((doc_id, len(own), tuple(sorted(hit)), tuple(sorted(str(x) for x in found if x is not None))))
    return result


def found(df) -> list[tuple]:
    return [(r.doc_id, r.n_words, tuple(w for a, b in zip(r.spans[::2], r.spans[1::2]) for w in range(a, b)), tuple(r.items)) for r in df.collect()]


@pytest.mark.parametrize("together", [1 << 20, 150])
def test_same_as_all_windows(spark, monkeypatch, together):
    monkeypatch.setattr(contamination, "WINDOWS_TOGETHER", together)
    rng = random.Random(7)
    vocabulary = ["The", "of", "été", "x1", "42", "日本", "and", "on"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 4, 6, 9, 10, 11, 40])))) for i in range(12)] + [(12, "of of of")]
    docs = []
    for i in range(150):
        text = rng.choices(vocabulary, k=rng.choice([0, 1, 9, 10, 60]))
        for _ in range(rng.choice([0, 1, 2])):
            passage = rng.choice(items)[1].upper().split(" ")
            start = rng.randint(0, len(passage) - 1)
            text += passage[start : start + rng.choice([5, 10, 15, 40])] + rng.choices(vocabulary, k=2)
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    expected = by_all_windows(docs, items)
    assert sum(bool(r[2]) for r in expected) > 30
    result = find_benchmark_passages(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(found(result)) == expected


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(contamination, "WORDS_TOGETHER", 1000)
    passage = " ".join(f"w{i}" for i in range(12))
    long = "a b c " * 50_000 + passage + " z" * 50_000
    docs = [(1, None), (1, ""), (None, passage), (3, "?! -"), (4, passage), (4, passage), (5, long), (6, passage[:-10]), (7, "w0 w1 w2 w3 w4")]
    items = [("a", passage), ("a", passage), ("b", None), ("c", ""), (None, "w11 z z z z z z z z z"), ("ab", passage.upper()), ("d", "...")]
    table = spark.createDataFrame([(*d, "old", "x") for d in docs], "doc_id int, text string, items string, item string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    result = find_benchmark_passages(table, benchmark)
    assert result.columns == ["doc_id", "text", "item", "n_words", "spans", "items"]
    assert found(result) == by_all_windows(docs, items)
    assert find_benchmark_passages(table.limit(0), benchmark).collect() == []
    assert all(r.spans == [] and r.items == [] for r in find_benchmark_passages(table, benchmark.limit(0)).collect())
