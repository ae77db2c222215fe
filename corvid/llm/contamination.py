"""Benchmark passages in documents, found by winnowed fingerprints.

Of the word grams in every window of a passage only the one with the smallest hash is
kept. Equal windows keep equal grams, so a document that shares a window with a benchmark
text always shares a fingerprint with it; most documents share none and are done. Hits are
extended to the windows around them, whose words decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.storage import extended, stored
from corvid.llm.words import BLOCK_BYTES, mix, shingles, slices, text_bytes, word_hashes

GRAM_WORDS = 5
#: Benchmark windows that are looked up at once, about 40 bytes each; more are looked up in turns.
WINDOWS_TOGETHER = 1 << 20
#: Words whose windows a task forms together.
WORDS_TOGETHER = 1 << 20
FOUND = "n_words bigint, spans array<bigint>, items array<string>"

#: ASCII letters and digits and all other characters form words; every other ASCII character separates them.
_WORD_BYTES = np.full(256, 0x20, dtype=np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _WORD_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts``, A-Z lower-cased, and the n + 1 offsets of each text's words."""
    raw, ends = text_bytes(texts)
    spaced = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(_WORD_BYTES[raw])])
    return word_hashes(spaced)


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """For every window of ``length`` words the smallest hash of its grams."""
    count, size = len(words) - length + 1, min(GRAM_WORDS, length)
    if count < 1:
        return np.zeros(0, np.uint64)
    grams = shingles(words, size)
    least = grams[:count].copy()
    for k in range(1, length - size + 1):
        np.minimum(least, grams[k : k + count], out=least)
    return least


def window_hashes(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of all words of the windows that begin at ``at``."""
    total = np.full(len(at), length, dtype=np.uint64)
    for k in range(length):
        total = mix(total + words[at + k])
    return total


def _benchmark_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for part in (x for batch in batches for x in slices(batch, most_bytes=BLOCK_BYTES)):
        words, ends = words_of(part.column("text"))
        for item, begin, end in zip(part.column("item").to_pylist(), ends[:-1], ends[1:]):
            own, size = words[begin:end], min(length, int(end - begin))
            if size:
                least = fingerprints(own, size)
                columns = [least.view(np.int64), window_hashes(own, np.arange(len(least)), size).view(np.int64), np.full(len(least), size, np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([item] * len(least), pa.string())], names=["least", "window", "size", "item"])


class Windows:
    """Benchmark windows of some lengths, to be looked up by fingerprint and then by all their words."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("window").combine_chunks()
        self.by_size = {}
        sizes = rows.column("size").to_numpy()
        for size in np.unique(sizes):
            own = rows.filter(pa.array(sizes == size))
            least, window = (own.column(c).to_numpy().view(np.uint64) for c in ("least", "window"))
            order = np.argsort(window, kind="stable")
            self.by_size[int(size)] = np.unique(least), window[order], own.column("item").to_numpy(zero_copy_only=False)[order]

    def hits(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(length, first words of the document windows that occur, and for each the range of its benchmark windows)."""
        for size, (known, windows, _) in self.by_size.items():
            for start in range(0, len(words), WORDS_TOGETHER):
                near = words[start : start + WORDS_TOGETHER + size - 1]
                least = fingerprints(near, size)
                if not len(least):
                    continue
                # Windows side by side mostly keep the same gram, which is looked up once.
                runs = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
                place = np.minimum(np.searchsorted(known, least[runs]), len(known) - 1)
                shared = np.repeat(known[place] == least[runs], np.diff(np.append(runs, len(least))))
                at = np.flatnonzero(shared)
                within = ends[np.searchsorted(ends, at + start, "right")] >= at + start + size
                at = at[within]
                hashes = window_hashes(near, at, size)
                low, high = np.searchsorted(windows, hashes, "left"), np.searchsorted(windows, hashes, "right")
                occurs = high > low
                yield size, at[occurs] + start, low[occurs], high[occurs]


def _lists(values: np.ndarray | list, rows: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """One list for each of ``n`` rows; ``rows``, ascending, tells where each value belongs."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def _look_up(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Adds what is found to n_words, spans (first and last word + 1, in turns) and items of each row."""
    windows: Windows = shared.value
    for part in (x for batch in batches for x in slices(batch, most_bytes=BLOCK_BYTES)):
        words, ends = words_of(part.column("text"))
        n = part.num_rows
        covered = np.zeros(len(words) + 1, dtype=np.int64)
        earlier = part.column("spans")
        if len(earlier.flatten()):
            owner = np.repeat(np.arange(n), np.diff(np.append(0, np.cumsum([len(x) for x in earlier.to_pylist()]))))
            edges = earlier.flatten().to_numpy() + ends[owner]
            np.add.at(covered, edges[::2], 1)
            np.add.at(covered, edges[1::2], -1)
        items = [set(x) for x in part.column("items").to_pylist()]
        for size, at, low, high in windows.hits(words, ends):
            np.add.at(covered, at, 1)
            np.add.at(covered, at + size, -1)
            rows = np.searchsorted(ends, at, "right") - 1
            names = windows.by_size[size][2]
            for row, a, b in set(zip(rows.tolist(), low.tolist(), high.tolist())):
                items[row].update(names[a:b])
        inside = np.append(np.cumsum(covered[:-1]) > 0, False)
        before = np.append(False, inside[:-1])
        border = np.zeros(len(inside), dtype=bool)
        border[ends] = True
        # A run of hits ends with its text, even if the next text goes on with one.
        first, last = np.flatnonzero(inside & (~before | border)), np.flatnonzero(before & (~inside | border))
        owner = np.searchsorted(ends, first, "right") - 1
        spans = np.stack([first, last], axis=1) - ends[owner][:, None]
        found = [pa.array(np.diff(ends)), _lists(spans.ravel(), np.repeat(owner, 2), n, pa.int64()), pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))]
        kept = [c for c in part.schema.names if c not in ("n_words", "spans", "items")]
        yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *found], names=[*kept, "n_words", "spans", "items"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Adds to ``docs`` what its texts share with those of ``benchmark`` (item_id, text).

    - ``n_words``: words of the text, runs of ASCII letters and digits and of all characters
      beyond ASCII, with A-Z lower-cased
    - ``spans``: the words inside any ``length`` consecutive words of a benchmark text, as
      ascending numbers: first word, word after the last, and so on. A benchmark text of
      fewer words counts as a whole
    - ``items``: ids, as sorted strings, of the benchmark texts with such words

    A null text has no words. Benchmark texts without id mark words but are not listed;
    repeated rows of either table change nothing. Columns of these names are replaced.

    The documents are read once and not shuffled. The benchmark is looked up in blocks of
    WINDOWS_TOGETHER windows, so that a task's memory does not grow with it.
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string"))
    schema = "least bigint, window bigint, size int, item string"
    windows = stored(texts.mapInArrow(partial(_benchmark_windows, length=length), schema).distinct(), "benchmark-windows")
    blocks = -(-windows.count() // WINDOWS_TOGETHER)
    docs = docs.drop("n_words", "spans", "items")
    full = extended(docs.schema, FOUND)
    found = docs.selectExpr("*", "cast(0 as bigint) n_words", "cast(array() as array<bigint>) spans", "cast(array() as array<string>) items")
    for block in range(max(1, blocks)):
        rows = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(max(1, blocks))) == block)
        found = found.mapInArrow(partial(_look_up, shared=spark.sparkContext.broadcast(Windows(rows.toArrow()))), full)
    return found
