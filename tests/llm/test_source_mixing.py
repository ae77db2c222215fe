"""Targets against a loop that reshares excess weight, and samples against their targets."""

from __future__ import annotations

import random

import pytest

from corvid.llm.source_mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string, size int, target string"


def resharing(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Clamp, reshare the excess by weight, and repeat until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped: dict = {}
    while True:
        free = [s for s in order if s not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        target = capped | {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: most * sizes[s] for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def test_targets_and_taken_words(spark):
    rng = random.Random(3)
    rows = []
    for source, count in (("a", 2000), ("b", 40), ("c", 300), ("Z", 90), (None, 120), ("empty", 3)):
        for _ in range(count):
            words = 0 if source == "empty" else int(rng.lognormvariate(3, 1))
            rows.append((len(rows), " ".join(["w"] * words) if words else None, source, 1, "x"))
    docs = spark.createDataFrame(rows, SCHEMA)
    result = mix_sources(docs).collect()
    assert len(result) == len(rows)
    sizes: dict = {}
    for r in result:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = resharing(sizes)
    for source, size in sizes.items():
        own = [r for r in result if r.source == source]
        taken = sum(r.size * r.repeats for r in own)
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(want[source])
        assert taken == pytest.approx(want[source], rel=0.03, abs=1)
        assert all(0 <= r.repeats <= 3 for r in own)
    again = mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.repeats) for r in again} == {(r.doc_id, r.repeats) for r in result}


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, None, None, None, None)] * 2 + [(1, "one two", None, None, None)] * 2
    assert len(mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()) == 4


def test_other_columns_may_have_any_name(spark):
    names = ["cut", "whole", "large", "of", "drawn", "draw", "document", "row"]
    docs = spark.createDataFrame([(i, "a b c", "s", *range(8)) for i in range(30)], "doc_id bigint, text string, source string, " + ", ".join(f"`{n}` int" for n in names))
    result = mix_sources(docs)
    assert result.columns == [*docs.columns, "size", "source_size", "target", "repeats"]
    assert {tuple(r[n] for n in names) for r in result.collect()} == {tuple(range(8))}
