"""Removed bytes against a direct search for every window."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from corvid.llm import repeated_passages
from corvid.llm.repeated_passages import remove_repeated_passages, repeated_windows


def by_search(rows, window=100):
    """{doc_id: (bytes, removed, runs, hash of the rest)}, looking every window up in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - window + 1):
            if raw[start : start + window] in seen:
                gone[start : start + window] = b"\1" * window
            seen.add(raw[start : start + window])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[doc_id] = len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()
    return out


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 2])
def test_same_bytes_as_by_search(spark, monkeypatch, crowd):
    """Also if windows of common digits travel one by one."""
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rng = random.Random(2)
    letters = "abcdefgh é\n"
    draw = lambda n: "".join(rng.choices(letters, k=n))
    passages = [draw(n) for n in (95, 99, 100, 101, 130, 260, 700)]
    rows = []
    for i in range(150):
        text = draw(rng.randint(0, 400))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            text += passage[rng.randint(0, 3) :] + draw(rng.randint(0, 150))
        rows.append((i, text))
    rows += [(200 + k, rows[k][1]) for k in range(0, 40, 3)]
    rows += [(300, None), (301, ""), (302, "a" * 1500), (303, "ab" * 65), (304, "xyz" * 60), (305, "a" * 99), (306, "a" * 99), (307, "a" * 100), (308, draw(70_000) + passages[5])]
    shuffled = rng.sample(rows, len(rows))
    docs = spark.createDataFrame([(*r, "x", 1) for r in shuffled], "doc_id bigint, text string, id string, copy int").repartition(4)
    result = remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in result} == by_search(rows)


def test_odd_tables(spark):
    schema = "doc_id bigint, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    text = "".join(random.Random(1).choices("abcdef", k=150))
    rows = [(4, text), (4, text), (None, text), (5, text + "!"), (6, None)]
    result = sorted((str(r.doc_id), r.n_removed) for r in remove_repeated_passages(spark.createDataFrame(rows, schema)).collect())
    assert result == [("4", 0), ("4", 0), ("5", 150), ("6", 0), ("None", 150)]


def test_windows_that_share_a_hash_are_told_apart():
    bodies = np.random.default_rng(3).integers(97, 99, (60, 16)).astype(np.uint8)
    counts = np.random.default_rng(4).integers(1, 9, 60)
    for keys_of in (lambda x: x, lambda x: x & np.uint64(3), lambda x: x * np.uint64(0)):
        rows, starts, again = repeated_windows(bodies, counts, 8, keys_of)
        seen, want = set(), []
        for row, start in zip(rows, starts):
            text = bodies[row, start : start + 8].tobytes()
            want.append(text in seen)
            seen.add(text)
        assert again.tolist() == want and any(want) and not all(want)
