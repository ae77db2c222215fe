"""Packing as an exact round trip of all token ids, and the curve's defining property."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer

from corvid.llm.packing import WordTokenizer, hilbert_keys, pack_documents


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        keys = hilbert_keys(points, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("special_as_text", [False, True])
def test_all_tokens_once_without_gaps(spark, special_as_text):
    rng = random.Random(4)
    words = ["The", "don't", "Éa", "x1y2", "naïve", "日本語", "a b", "é", "***", "ΟΔΟΣ", "<|endoftext|>", "\x1cq", "\U0001f600", "I'M"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", "\n", "  ", "\t", "\r\n"]) for _ in range(int(rng.lognormvariate(5, 1.3))))) for i in range(500)]
    rows += [(900, None), (901, ""), (None, "no id"), (3, "id again"), (902, "word " * 9000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, start int").repartition(4)
    pieces = pack_documents(docs, special_as_text=special_as_text).toPandas()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = special_as_text
    want = []
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want += [(doc_id, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes()), len(ids)) for at in range(0, len(ids), 4096)]
    found = [(None if np.isnan(r[0]) else int(r[0]), *map(int, r[1:])) for r in pieces[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]].itertuples(index=False)]
    assert sorted(found, key=str) == sorted(want, key=str)

    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 4096
    assert pieces.length.sum() >= 0.97 * 4096 * pieces.sequence_id.nunique()
    assert pack_documents(docs.limit(0)).count() == 0


def test_known_words_are_small_and_right():
    """Words become known once, in few bytes each, also if a token takes in the space before it."""
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole.add_special_tokens([AddedToken("<mark>", lstrip=True)])
    words = WordTokenizer(whole.to_str())
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["<mark>", "Word", "word", "".join(rng.choices("abcdeé.", k=7))]) for _ in range(400)) for _ in range(50)]
    for _ in range(2):
        assert [ids.tolist() for ids in words.ids(pa.array([*texts, None, ""]))] == [e.ids for e in whole.encode_batch([*texts, "", ""], add_special_tokens=False)]
        assert len(words.words) == len(set(" ".join(texts).split(" ")))
        assert sum(a.nbytes for a in (words.words, words.first, words.size, words.known_ids)) < 64 * len(words.words)
