"""Packing of documents into training sequences along a space-filling curve.

Every document becomes a hashed vector of its tokens, projected to a few dimensions;
its place on a Hilbert curve through that space is the sort key. Documents that lie
close together on the curve are alike, and fill the same sequences.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corvid.llm.storage import stored
from corvid.llm.words import located_words, mix, slices, text_bytes

HASHED = 256
DIMENSIONS, BITS = 4, 15
#: Words that a worker knows at a time, and new ones that are encoded as one line.
CACHED_WORDS, LINE_WORDS = 1_000_000, 200
#: Pieces that are packed together in order of size, and sequences that stay open for later pieces.
WINDOW, OPEN = 256, 64
PARTITION_PIECES = 50_000
PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class WordTokenizer:
    """Token ids of texts from those of their words; the tokenizer splits at white space, so each word needs it once.

    Known words are kept as hashes with the place of their ids in one array, which takes a
    tenth of the memory of a dictionary of strings.
    """

    def __init__(self, definition: str, special_as_text: bool = False) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_as_text
        self.forget()

    def forget(self) -> None:
        self.words, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, "<u4")

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; words not met before are encoded together."""
        if len(self.words) > CACHED_WORDS:
            self.forget()
        words, begins, stops, ends = located_words(texts)
        different, example, which = np.unique(words, return_index=True, return_inverse=True)
        at = np.searchsorted(self.words, different)
        new = np.flatnonzero(np.append(self.words, np.uint64(0))[at] != different) if len(self.words) else np.arange(len(different))
        if len(new):
            raw = text_bytes(texts)[0]
            ids, size = self.encode([raw[a:b].tobytes().decode() for a, b in zip(begins[example[new]], stops[example[new]])])
            first = len(self.known_ids) + np.cumsum(size) - size
            self.words, self.first, self.size = (np.insert(old, at[new], more) for old, more in ((self.words, different[new]), (self.first, first), (self.size, size)))
            self.known_ids = np.append(self.known_ids, ids)
            at = np.searchsorted(self.words, different)
        first, size = self.first[at][which], self.size[at][which]
        after = np.append(0, np.cumsum(size))
        found = self.known_ids[np.repeat(first - after[:-1], size) + np.arange(after[-1])]
        return [found[a:b] for a, b in zip(after[ends[:-1]], after[ends[1:]])]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` end to end, and how many each has.

        Words are encoded as lines of many, which costs half as much as one by one; the
        tokens' places tell their words. Lines with a token that reaches over a space are
        encoded word by word.
        """
        lines = [words[i : i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)]
        ids, sizes = [], []
        for line, found in zip(lines, self.tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)):
            starts = np.cumsum([0, *(len(word) + 1 for word in line)])
            places = np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2)
            begin, end = (np.searchsorted(starts, place, "right") - 1 for place in (places[:, 0], places[:, 1] - 1))
            if np.array_equal(begin, end) and (np.diff(begin) >= 0).all():
                ids.append(np.array(found.ids, "<u4"))
                sizes.append(np.bincount(begin, minlength=len(line)))
            else:
                single = [e.ids for e in self.tokenizer.encode_batch_fast(line, add_special_tokens=False)]
                ids.append(np.array([*chain.from_iterable(single)], "<u4"))
                sizes.append(np.array([*map(len, single)]))
        return np.concatenate(ids), np.concatenate(sizes)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str, special_as_text: bool) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, so that words stay known."""
    return WordTokenizer(definition, special_as_text)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each row of ``points`` (integers below 2**bits) on the Hilbert curve.

    The coordinates are untwisted from the coarsest bit to the finest, read as a Gray
    code across dimensions, and interleaved.
    """
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    twist, q = np.zeros_like(x[0]), top
    while q > 1:
        twist = np.where(x[-1] & q, twist ^ (q - 1), twist)
        q >>= 1
    x ^= twist
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


def curve_places(vectors: np.ndarray) -> np.ndarray:
    """Hilbert keys of hashed vectors: unit length, projected at random, each dimension cut into equal steps of a sigmoid."""
    projection = np.random.default_rng(5).standard_normal((vectors.shape[1], DIMENSIONS))
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    spread = 1 / (1 + np.exp(-1.7 * (units @ projection)))
    return hilbert_keys((spread * ((1 << BITS) - 1)).astype(np.int64))


def token_pieces(docs: DataFrame, tokenizer: str, end_token: int, length: int, special_as_text: bool) -> DataFrame:
    """Each document's tokens in pieces of at most ``length``: (PIECE columns, place)."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(definition.value, special_as_text)
        for part in (x for batch in batches for x in slices(batch, most_bytes=1 << 20)):
            vectors, rows = np.zeros((part.num_rows, HASHED)), []
            for i, (doc_id, own) in enumerate(zip(part.column("doc_id").to_pylist(), words.ids(part.column("text")))):
                ids = np.append(own, np.uint32(end_token)).astype("<u4")
                hashed = mix(ids.astype(np.uint64) + np.uint64(1))
                sign = (hashed >> np.uint64(63)).astype(np.float64) * 2 - 1
                sums = np.bincount((hashed % np.uint64(HASHED)).astype(np.int64), weights=sign, minlength=HASHED)
                vectors[i] = np.sign(sums) * np.sqrt(np.abs(sums))
                rows += [(i, doc_id, at, min(length, len(ids) - at), zlib.crc32(ids[at : at + length].tobytes()), len(ids)) for at in range(0, len(ids), length)]
            places, columns = curve_places(vectors), list(zip(*rows))
            arrays = [pa.array(c, pa.int64()) for c in columns[1:]]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(places[list(columns[0])])], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "place"])
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(tokenize, PIECE + ", place bigint")


class Sequences:
    """Open sequences of one task; a piece goes where it leaves the least room."""

    def __init__(self, length: int, first: int) -> None:
        self.length, self.next = length, first
        self.room: list[tuple[int, int]] = []

    def put(self, size: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``size`` tokens."""
        at = bisect.bisect_left(self.room, (size, -1))
        if at < len(self.room):
            left, sequence = self.room.pop(at)
        else:
            left, sequence = self.length, self.next
            self.next += 1
        if left > size:
            bisect.insort(self.room, (left - size, sequence))
            if len(self.room) > OPEN:
                self.room.pop(0)
        return sequence, self.length - left


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_token: int = 2, length: int = 4096, special_as_text: bool = False) -> DataFrame:
    """Place all tokens of ``docs`` (doc_id, text) in sequences of at most ``length`` tokens.

    ``tokenizer``: path of a tokenizers JSON file that splits at white space; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names. Every document is its
    token ids and ``end_token``; null and empty texts have that one only. Returns a row
    for each piece: doc_id, start (tokens of the document before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and
    offset. Only documents longer than a sequence are cut. Offsets have no gaps. The names of
    special tokens in a text become these tokens, or plain text with ``special_as_text``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), path, end_token, length, special_as_text), "token-pieces")
    order = ["place", "doc_id", "start", "ids_crc32"]
    along = pieces.repartitionByRange(max(1, pieces.count() // PARTITION_PIECES), *order).sortWithinPartitions(*order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(length, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start in range(0, batch.num_rows, WINDOW):
                window = batch.slice(start, WINDOW).drop_columns(["place"])
                window = window.take(pa.array(np.argsort(-window.column("length").to_numpy(), kind="stable")))
                placed = [sequences.put(size) for size in window.column("length").to_pylist()]
                yield pa.RecordBatch.from_arrays([*window.columns, *(pa.array(c, pa.int64()) for c in zip(*placed))], names=[*window.schema.names, "sequence_id", "offset"])

    return along.mapInArrow(pack, PIECE + ", sequence_id bigint, offset bigint")
