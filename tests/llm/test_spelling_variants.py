"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from corvid.llm.spelling_variants import spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_all_pairs(texts: list[str | None]) -> dict[str, tuple]:
    """{word: (form, root, n, n_near, form_n)} from every pair of words."""
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in beside.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), counts[w], len(beside[w]), counts.get(form.get(w))) for w in counts}


def found(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_same_as_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aabé", k=rng.randint(6, 7))) for _ in range(400)]
    counts = {w: rng.choice([1, 4, 5, 6, 30, 150, 800]) for w in words}
    pool = [w.upper() if rng.random() < 0.1 and w.isascii() else w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(pool)
    texts = [" ".join(pool[i : i + 50]) for i in range(0, len(pool), 50)]
    expected = by_all_pairs(texts)
    assert sum(v[0] is not None for v in expected.values()) > 20
    assert any(v[0] != v[1] for v in expected.values() if v[0])
    assert found(spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"))) == expected


def test_long_chains_of_forms_end_at_one_root(spark):
    # "aaaaaa", "aaaaab", "aaaabb", ...: each is five times as frequent as the one before it.
    words = ["aaaaaa"[: 6 - i] + "b" * i for i in range(6)]
    rows = [(" ".join([w] * (5 * 5**i)),) for i, w in enumerate(words)]
    result = found(spelling_variants(spark.createDataFrame(rows, "text string")))
    assert {r[1] for r in result.values()} == {words[-1]}
    assert result == by_all_pairs([t for t, in rows])


def test_odd_rows(spark):
    long = "straße " * 200_000
    rows = [(None, "a"), ("", "b"), ("Letter,letter;LETTER3letter letters' letters letters letters letters", "c"), ("letter", None), ("letter", None), (long, "d"), ("×××÷÷÷ " * 5, "e")]
    docs = spark.createDataFrame(rows, "text string, n string")
    assert found(spelling_variants(docs)) == by_all_pairs([r[0] for r in rows])
    assert spelling_variants(docs.limit(0)).collect() == []
