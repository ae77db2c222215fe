"""Words of Arrow text columns as 64-bit hashes, computed with NumPy over whole batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased. Equal words have equal hashes on every
executor; different words share one with a probability near 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit values that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    """A random odd-looking 64-bit value for each byte; upper-case ASCII letters take the lower-case value."""
    lowered = np.arange(256, dtype=np.uint64)
    lowered[65:91] += np.uint64(32)
    return mix((lowered + np.uint64(1)) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_VALUES = _byte_values()
PLAIN_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept for the usual block size."""
    size = BLOCK_BYTES if n <= BLOCK_BYTES else n
    tables = _POWERS.get(size) or (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
    if size == BLOCK_BYTES:
        _POWERS[size] = tables
    return tables


def byte_sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``(sums[b] - sums[a]) * inverse[a]`` hashes the bytes from a to b, and ``inverse``."""
    power, inverse = _power_tables(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(PLAIN_VALUES[raw] * power[: len(raw)], out=sums[1:])
    return sums, inverse


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, end to end, and the n + 1 offsets of its texts; null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def _cut(raw: np.ndarray, start: int) -> int:
    """The end of the block that begins at ``start``: about BLOCK_BYTES on, never inside a word."""
    end = start + BLOCK_BYTES
    if end >= len(raw):
        return len(raw)
    width = 4096
    while end > start:
        found = np.flatnonzero(SEPARATORS[raw[max(start, end - width) : end]])
        if len(found):
            return max(start, end - width) + int(found[-1]) + 1
        if end - width <= start:
            break
        width *= 8
    later = np.flatnonzero(SEPARATORS[raw[start + BLOCK_BYTES :]])
    return start + BLOCK_BYTES + int(later[0]) + 1 if len(later) else len(raw)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts`` in order, and the n + 1 offsets of each text's words."""
    hashes, _, _, ends = located_words(texts, _VALUES)
    return hashes, ends


def located_words(texts: pa.Array, values: np.ndarray = PLAIN_VALUES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts`` in order, their begins and ends in the bytes, and the n + 1 offsets of each text's words.

    ``values`` holds a number for each byte; by default upper and lower case differ. The bytes
    are hashed in blocks, so that the working memory follows the number of words.
    """
    raw, ends = text_bytes(texts)
    hashes, positions, closes, start = [], [], [], 0
    while start < len(raw):
        end = _cut(raw, start)
        block = raw[start:end]
        inside = np.zeros(len(block) + 2, dtype=bool)
        np.logical_not(SEPARATORS[block], out=inside[1:-1])
        first = inside[1:] & ~inside[:-1]
        last = inside[:-1] & ~inside[1:]
        borders = ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, end, "left")] - start
        borders = borders[inside[borders] & inside[borders + 1]]
        first[borders] = True
        last[borders] = True
        begins, stops = np.flatnonzero(first), np.flatnonzero(last)
        power, inverse = _power_tables(len(block))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(values[block] * power[: len(block)], out=sums[1:])
        hashes.append(mix((sums[stops] - sums[begins]) * inverse[begins]))
        positions.append(begins + start)
        closes.append(stops + start)
        start = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(ends), np.int64)
    begins = np.concatenate(positions)
    return np.concatenate(hashes), begins, np.concatenate(closes), np.searchsorted(begins, ends, "left")


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``most_bytes`` of text each, at least one row a run."""
    _, ends = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` consecutive words; fewer words make one run, none make none."""
    count = min(size, len(words))
    if not count:
        return words
    total = np.zeros(len(words) - count + 1, dtype=np.uint64)
    for k in range(count):
        total += words[k : len(words) - count + 1 + k] * np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
    return mix(total + np.uint64(count))
