"""The similarity join against all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from corvid.llm import ngram_jaccard
from corvid.llm.ngram_jaccard import near_sketches, parity_sketch, similar_documents


def by_all_pairs(rows):
    """{doc_id: (size, smallest doc_id reachable)} from every pair of documents."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return {d: (len(s), label[d]) for d, s in sets.items()}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_same_classes_as_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 4, 5, 6, 9, 20, 80, 300]))
        if rng.random() < 0.3:
            words += passage
        for _ in range(rng.choice([1, 2, 5])):
            copy = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.01, 0.03, 0.05]) else w for w in words]
            rows.append((len(rows), rng.choice([" ", "\n", " \t"]).join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "One two THREE"), (1004, "one two three "), (1005, "É two"), (1006, "é two")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, set_id string, grp int").repartition(4)
    assert found(similar_documents(docs)) == by_all_pairs(rows)


def test_short_texts_with_one_word_added(spark):
    """Texts of 8 to 20 words and the same with one more word: every pair is linked."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        words = [f"w{rng.randrange(10**9)}" for _ in range(8 + i % 13)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words, "more"]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    assert [d for d, (_, first) in found(similar_documents(docs)).items() if first != d - d % 2] == []


def test_large_family_of_near_copies(spark, monkeypatch):
    """More near copies than one task compares at once, some of them too far from the rest."""
    monkeypatch.setattr(ngram_jaccard, "MOST_TOGETHER", 200)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(700):
        copy = list(words)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            copy[rng.randrange(60)] = f"n{rng.randrange(30)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    assert found(similar_documents(docs)) == by_all_pairs(rows)


def test_sketches_tell_long_texts_apart():
    """Unrelated sets of any size differ by their sketches; similar ones do not, even with sketches of two lengths."""
    rng = np.random.default_rng(8)
    for size in (100, 2040, 6000, 30000):
        tokens = rng.integers(0, 1 << 63, 3 * size).astype(np.uint64)
        sets = [tokens[:size], tokens[size // 20 : size + size // 20], tokens[2 * size :]]
        sets.append(tokens[: size + size // 20])
        rows = pa.table({"n_shingles": [len(s) for s in sets], "sketch": pa.array([parity_sketch(s) for s in sets], pa.binary())})
        near = near_sketches(rows, 80)
        assert near(0, np.array([1, 2, 3])).tolist() == [True, False, True]
        assert near(3, np.array([0, 2])).tolist() == [True, False]
        assert near(0, np.array([1])).tolist() == near(3, np.array([0])).tolist() == near(0, np.array([3])).tolist() == [True]


def test_long_texts_of_nearly_equal_length(spark):
    """Copies that grew past a length at which sketches double are still linked."""
    rng = random.Random(9)
    rows = []
    for i in range(6):
        words = [f"w{rng.randrange(10**6)}" for _ in range(2040 + 900 * (i % 3))]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words, *(f"n{k}" for k in range(300))]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    assert found(similar_documents(docs)) == by_all_pairs(rows)


def test_tables_without_rows_or_ids(spark):
    schema = "doc_id bigint, text string"
    assert found(similar_documents(spark.createDataFrame([], schema))) == {}
    rows = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None)], schema)
    result = sorted((tuple(r) for r in similar_documents(rows).collect()), key=str)
    assert result == [(7, 2, 7), (7, 2, 7), (None, 0, None), (None, 2, 7)]
