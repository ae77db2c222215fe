"""Scores: the word-count base by hand, a proper distribution, and held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.llm.language_model import MixingModel, code_tree, score_texts


def test_code_tree_is_complete():
    starts, nodes, bits, ones = code_tree(np.array([50, 20, 20, 5, 5, 1]))
    chances = [math.prod(ones[n] if b else 1 - ones[n] for n, b in zip(nodes[a:z], bits[a:z])) for a, z in zip(starts[:-1], starts[1:])]
    assert sum(chances) == pytest.approx(1)
    assert chances[0] == pytest.approx(0.5, abs=0.05)


def test_next_symbols_add_up_to_one():
    """Whatever came before, the chances of all possible next symbols sum to one."""
    model = MixingModel(np.arange(10, 40, dtype=np.uint64), np.arange(30, 0, -1) * 10, 4650 + 100, 60)
    model.counters[:] = np.random.default_rng(1).integers(0, 50, model.counters.shape)
    before = np.random.default_rng(2).integers(0, 31, 200).astype(np.int32)
    ends = np.array([0, 200])
    known = model.tree_log10(before, ends)[0]
    chances = [10 ** (model.tree_log10(np.append(before, s).astype(np.int32), ends + [0, 1])[0] - known) for s in range(31)]
    assert sum(chances) == pytest.approx(1, abs=1e-4)


def test_rarer_words_follow_from_the_words_before():
    """A word too rare for a leaf of its own is more likely after the word that it was seen with."""
    rare = np.arange(100, 164, dtype=np.uint64)
    words, counts = np.append(np.array([1, 2], np.uint64), rare), np.append([40_000, 40_000], np.ones(64, np.int64))
    masses = np.full(4, 16 + 0.1 * 17)
    model = MixingModel(words, counts, int(counts.sum()), len(words), masses)
    seen = model.look_up(np.tile(np.array([1, 100, 2, 101], np.uint64), 200))[0]
    _, _, bits, _, slots = model.events(seen, np.array([0, len(seen)]))
    for k, slot in enumerate(slots):
        np.add.at(model.counters[k], (slot, bits), 1)

    def chances(before: int) -> list[float]:
        first = model.look_up(np.array([before], np.uint64))[0]
        known = model.tree_log10(first, np.array([0, 1]))[0]
        return [10 ** (model.tree_log10(np.append(first, s).astype(np.int32), np.array([0, 2]))[0] - known) for s in range(6)]

    one, two = chances(1), chances(2)
    assert sum(one) == pytest.approx(1, abs=1e-4) and sum(two) == pytest.approx(1, abs=1e-4)
    own, other = model.look_up(np.array([100, 101], np.uint64))[0]
    assert one[own] > 5 * two[own] and two[other] > 5 * one[other]


def test_scores(spark):
    rng = random.Random(8)
    halves = {0: ["the", "of", "and", "to"], 1: ["le", "de", "et", "un"]}
    rows = []
    for i in range(400):
        common = halves[i % 2]
        rows.append((i, " ".join(rng.choice(common) if rng.random() < 0.6 else f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(rng.randint(1, 300)))))
    rows += [(1000, None), (1001, ""), (1002, "The THE\tthe"), (None, "unseen-word")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, row int").repartition(3)
    result = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 10 != 0).collect()}

    words = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]
    counts = Counter(w for i, text in rows if i is not None and i % 10 for w in words(text))
    total = sum(counts.values())
    for doc_id, text in rows:
        own, r = words(text), result[doc_id]
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(want)
        assert r.score < 0
    held = [r for r in result.values() if not r.learned]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
