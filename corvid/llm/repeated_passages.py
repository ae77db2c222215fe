"""Removal of passages that occur earlier in the corpus, exact to the byte.

All suffixes of all texts would have to be ordered by their first ``window`` bytes; equal
ones are the repeated windows. The order is built digit by digit, most significant
first, and a suffix leaves as soon as it is alone. The first digit is the smallest hash
of the short grams in a window, which equal windows share; a bitmap of digits met more
than once lets most suffixes go at once. Neighbouring windows mostly have the same digit
and travel together, as one run of text, to the bucket of that digit, where they are
sorted by all of their bytes. A digit of too many runs for one bucket sends its windows
one by one, each to the bucket of its own bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.storage import stored
from corvid.llm.words import BLOCK_BYTES, byte_sums, mix, slices, text_bytes

GRAM = 48
#: Text for each bucket of digits, and the largest bitmap of digits (64 MB); a fuller one only lets more suffixes stay.
BUCKET_BYTES = 8 << 20
MOST_BITS = 1 << 29
#: Runs of one digit that a bucket takes at least, and runs that a task gathers before it hands them on.
CROWD = 1 << 16
FLUSH = 1 << 17
#: Digits that a task gathers before it hands them on, and text that it works on at a time.
FLUSH_DIGITS = 1 << 19
SLICE_BYTES = 1 << 18
BROADCAST_ROWS = 1 << 20
PLACES = "source bigint, ids array<bigint>, texts array<bigint>, runs array<int>, places binary"
DEALT = f"bucket bigint, {PLACES}, body binary"
SPANS = "doc_id bigint, text_hash bigint, begins array<bigint>, ends array<bigint>"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values, by doubling."""
    done, out = 1, values
    while 2 * done <= width:
        out, done = np.minimum(out[:-done], out[done:]), 2 * done
    left = len(values) - width + 1
    return np.minimum(out[:left], out[width - done : width - done + left])


def _digits(raw: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The starts of all whole windows of the texts, the first digits, all gram hashes, and what hashes longer strings."""
    sums, inverse = byte_sums(raw)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(sums) - GRAM])
    lengths = np.maximum(np.diff(ends) - window + 1, 0)
    starts = np.repeat(ends[:-1] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    return starts, sliding_min(grams, window - GRAM + 1), grams, sums, inverse


def _borders(digits: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Where the buckets of sorted digits begin, and the end."""
    return np.searchsorted(digits >> np.uint64(64 - bucket_bits) if bucket_bits else np.zeros(len(digits)), np.arange((1 << bucket_bits) + 1))


def _first_digits(batches: Iterator[pa.RecordBatch], window: int, bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """Digits of the texts' grams by bucket: (bucket, once, often, times), the last being the counts of those met often."""

    def emit(digits: np.ndarray) -> pa.RecordBatch:
        found, counts = np.unique(digits, return_counts=True)
        borders, repeated = _borders(found, bucket_bits), counts > 1
        parts = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(borders[:-1], borders[1:])) if b > a]
        columns = {
            "bucket": pa.array([k for k, _ in parts], pa.int64()),
            "once": pa.array([found[p][~repeated[p]].tobytes() for _, p in parts], pa.binary()),
            "often": pa.array([found[p][repeated[p]].tobytes() for _, p in parts], pa.binary()),
            "times": pa.array([counts[p][repeated[p]].astype(np.int32).tobytes() for _, p in parts], pa.binary()),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    kept: list[np.ndarray] = []
    for part in (x for batch in batches for x in slices(batch, most_bytes=SLICE_BYTES)):
        raw, ends = text_bytes(part.column("text"))
        if len(raw) < window:
            continue
        starts, least, grams, _, _ = _digits(raw, ends, window)
        # A gram counts once for each place at which it is the least of some window.
        inside = np.full(len(least), np.uint64(0xFFFFFFFFFFFFFFFF))
        inside[starts] = ~least[starts]
        padded = np.concatenate([np.full(window - GRAM, ~np.uint64(0)), inside, np.full(window - GRAM, ~np.uint64(0))])
        # The least hashes are all small; mixed again, they spread over all buckets.
        kept.append(mix(grams[~sliding_min(padded, window - GRAM + 1)[: len(grams)] == grams]))
        if sum(map(len, kept)) > FLUSH_DIGITS:
            yield emit(np.concatenate(kept))
            kept = []
    if kept:
        yield emit(np.concatenate(kept))


def _repeated_digits(group: pa.Table, digit_bits: int, bucket_bits: int, crowd: int) -> pa.Table:
    """The slice of the bitmap for a bucket: a bit for the leading bits of every digit met more than once.

    ``crowded`` lists the digits met more than ``crowd`` times.
    """
    once, often = (np.frombuffer(b"".join(group.column(c).to_pylist()), np.uint64) for c in ("once", "often"))
    times = np.frombuffer(b"".join(group.column("times").to_pylist()), np.int32)
    digits, where = np.unique(np.concatenate([once, often]), return_inverse=True)
    counts = np.bincount(where, np.concatenate([np.ones(len(once)), times]), len(digits))
    bits = np.zeros(1 << (digit_bits - bucket_bits), np.uint8)
    bits[((digits[counts > 1] >> np.uint64(64 - digit_bits)) & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
    columns = {"bits": np.packbits(bits, bitorder="little").tobytes(), "crowded": digits[counts > crowd].tobytes()}
    return pa.table({"bucket": [group.column("bucket")[0].as_py()]} | {c: pa.array([v], pa.binary()) for c, v in columns.items()})


def _row(source: int, docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, ids: np.ndarray, texts: np.ndarray) -> tuple:
    """One row of PLACES: runs of ``counts`` windows from ``starts`` on, in the order of ``docs``.

    Starts are kept as differences, byte by byte, as all but the first bytes are mostly zero.
    """
    firsts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
    numbers = np.concatenate([np.diff(starts, prepend=0), counts]).astype(np.int32)
    return source, ids[docs[firsts]], texts[docs[firsts]], np.diff(np.append(firsts, len(docs))).astype(np.int32), numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def _table(rows: list[tuple], schema: str) -> dict[str, pa.Array]:
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    names = [column.split() for column in schema.split(", ")]
    return {name: pa.array(list(column), kinds[kind]) for (name, kind), column in zip(names, zip(*rows) if rows else [[]] * len(names))}


def _places(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every run of the rows: row, doc_id, text hash, start and number of windows."""
    numbers = [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view(np.int32).reshape(2, -1) for x in group.column("places").to_pylist()]
    starts = np.concatenate([np.zeros(0, np.int64), *(n[0].cumsum(dtype=np.int64) for n in numbers)])
    counts = np.concatenate([np.zeros(0, np.int64), *(n[1] for n in numbers)])
    runs = group.column("runs").combine_chunks()
    lengths = runs.flatten().to_numpy()
    ids, texts = (np.repeat(group.column(c).combine_chunks().flatten().to_numpy(), lengths) for c in ("ids", "texts"))
    rows = np.repeat(np.repeat(np.arange(group.num_rows), np.diff(runs.offsets.to_numpy())), lengths)
    return rows, ids, texts, starts, counts


def _width(window: int) -> int:
    """Bytes kept for a run: its longest text, in whole words of 8 bytes."""
    return -(-(2 * window - GRAM) // 8) * 8


def _deal(batches: Iterator[pa.RecordBatch], window: int, digits, digit_bits: int, bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows whose first digit repeats, with their text, by bucket.

    Each different run leaves a task once, from its earliest place there; later ones are
    known to be repeated and stay in a bucket of the task's own, numbered below zero.
    """
    (marks, crowded), source, width = digits.value, TaskContext.get().partitionId() << 32, _width(window)
    factors = mix(np.arange(1, width // 8 + 1, dtype=np.uint64)) | np.uint64(1)
    found: list[tuple] = []
    ids: list[np.ndarray] = []
    texts: list[np.ndarray] = []

    def emit() -> pa.RecordBatch:
        all_ids, all_texts = np.concatenate(ids), np.concatenate(texts)
        docs, starts, counts, address, bodies = (np.concatenate(x) for x in zip(*found))
        found.clear()
        rank = np.empty(len(all_ids), np.int64)
        rank[np.lexsort((all_texts, all_ids))] = np.arange(len(all_ids))
        place = np.lexsort((starts, rank[docs]))
        sums = (bodies.view(np.uint64) * factors).sum(axis=1, dtype=np.uint64) + counts.astype(np.uint64)
        order = place[np.argsort(sums[place], kind="stable")]
        near = np.flatnonzero(sums[order][1:] == sums[order][:-1])
        before, after = order[near], order[near + 1]
        again = np.zeros(len(docs), bool)
        again[after[(counts[before] == counts[after]) & (bodies[before] == bodies[after]).all(axis=1)]] = True
        later, own = place[again[place]], place[~again[place]]
        rows = [(-1 - source, *_row(source, docs[later], starts[later], counts[later], all_ids, all_texts), b"")]
        own = own[np.argsort(address[own] >> np.uint64(64 - bucket_bits) if bucket_bits else np.zeros(len(own)), kind="stable")]
        borders = _borders(address[own], bucket_bits)
        for bucket in np.flatnonzero(np.diff(borders)):
            part = own[borders[bucket] : borders[bucket + 1]]
            rows.append((bucket, *_row(source, docs[part], starts[part], counts[part], all_ids, all_texts), pa.compress(bodies[part].tobytes(), "zstd", asbytes=True)))
        columns = _table(rows, DEALT)
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    for part in (x for batch in batches for x in slices(batch, most_bytes=SLICE_BYTES)):
        raw, ends = text_bytes(part.column("text"))
        if len(raw) < window:
            continue
        starts, least, _, sums, inverse = _digits(raw, ends, window)
        digit = mix(least[starts])
        at = digit >> np.uint64(64 - digit_bits)
        stays = (marks[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
        starts, digit = starts[stays], digit[stays]
        alone = np.isin(digit, crowded) if len(crowded) else np.zeros(len(digit), bool)
        fresh = np.append(True, (digit[1:] != digit[:-1]) | (starts[1:] != starts[:-1] + 1))[: len(digit)]
        first = np.flatnonzero(fresh)
        # Text that repeats within itself can keep its digit for long; its runs are cut.
        inside = np.arange(len(digit)) - np.repeat(first, np.diff(np.append(first, len(digit))))
        first = np.flatnonzero(alone | (inside % (window - GRAM + 1) == 0))
        counts, begins = np.diff(np.append(first, len(digit))), starts[first]
        bodies = np.lib.stride_tricks.sliding_window_view(np.append(raw, np.zeros(width, np.uint8)), width)[begins]
        bodies[np.arange(width) >= (counts + window - 1)[:, None]] = 0
        address = np.where(alone[first], mix((sums[begins + window] - sums[begins]) * inverse[begins]), digit[first])
        docs = np.searchsorted(ends, begins, "right") - 1
        found.append((docs + sum(map(len, ids)), begins - ends[docs], counts, address, bodies))
        ids.append(part.column("doc_id").to_numpy())
        texts.append(part.column("text_hash").to_numpy())
        if sum(len(f[0]) for f in found) > FLUSH:
            yield emit()
            found, ids, texts, source = [], [], [], source + 1
    if found:
        yield emit()
    pa.default_memory_pool().release_unused()


def repeated_windows(bodies: np.ndarray, counts: np.ndarray, window: int, keys_of=mix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the first ``counts`` windows of each row of bytes, which equal one before them.

    Returns the row and the start of every window, in order, and whether it is repeated.
    Windows are sorted by a hash; neighbours with the same one are compared byte by byte.
    """
    width, step = bodies.shape[1], max(1, BLOCK_BYTES // bodies.shape[1])
    rows = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    inside = (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
    keys, borders = np.empty(len(rows), np.uint64), np.append(0, np.cumsum(counts))
    for a in range(0, len(counts), step):
        sums, inverse = byte_sums(bodies[a : a + step].ravel())
        own = slice(borders[a], borders[min(a + step, len(counts))])
        at = (rows[own] - a) * width + inside[own]
        keys[own] = keys_of((sums[at + window] - sums[at]) * inverse[at])
    order = np.argsort(keys, kind="stable")
    near = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    windows = np.lib.stride_tricks.sliding_window_view(bodies, window, axis=1)
    again, mixed = np.zeros(len(rows), bool), []
    again[order[near + 1]] = True
    for a in range(0, len(near), 1 << 15):
        one, two = order[near[a : a + (1 << 15)]], order[near[a : a + (1 << 15)] + 1]
        mixed.append(keys[one[(windows[rows[one], inside[one]] != windows[rows[two], inside[two]]).any(axis=1)]])
    # Different windows that share a hash are told apart by their bytes.
    for key in np.unique(np.concatenate(mixed)) if mixed else ():
        seen: set[bytes] = set()
        for k in order[np.searchsorted(keys[order], key) : np.searchsorted(keys[order], key, "right")]:
            text = windows[rows[k], inside[k]].tobytes()
            again[k] = text in seen
            seen.add(text)
    return rows, inside, again


def _later_windows(group: pa.Table, window: int) -> pa.Table:
    """Of a bucket's windows, those with an equal earlier one, back to where they came from."""
    names = [column.split()[0] for column in PLACES.split(", ")]
    if group.column("bucket")[0].as_py() < 0:
        return group.select(names)
    group = group.combine_chunks()
    sources, ids, texts, starts, counts = _places(group)
    width, lengths = _width(window), np.bincount(sources, minlength=group.num_rows)
    bodies = np.concatenate([np.frombuffer(pa.decompress(x, int(n) * width, "zstd"), np.uint8).reshape(-1, width) for x, n in zip(group.column("body").to_pylist(), lengths)])
    order = np.lexsort((starts, texts, ids))
    rows, inside, again = repeated_windows(bodies[order], counts[order], window)
    begins = np.flatnonzero(again & np.append(True, ~again[:-1] | (rows[1:] != rows[:-1])))
    stops = np.flatnonzero(again & np.append(~again[1:] | (rows[1:] != rows[:-1]), True))
    runs, starts, counts = order[rows[begins]], starts[order[rows[begins]]] + inside[begins], stops - begins + 1
    by_source = np.argsort(sources[runs], kind="stable")
    borders = np.searchsorted(sources[runs][by_source], np.arange(group.num_rows + 1))
    result = []
    for source, a, b in zip(group.column("source").to_pylist(), borders[:-1], borders[1:]):
        own = by_source[a:b]
        if len(own):
            docs, texts_of = ids[runs[own]], texts[runs[own]]
            new = np.append(True, (docs[1:] != docs[:-1]) | (texts_of[1:] != texts_of[:-1]))
            result.append(_row(source, np.cumsum(new) - 1, starts[own], counts[own], docs[new], texts_of[new]))
    return pa.table(_table(result, PLACES))


def _spans(group: pa.Table, window: int) -> pa.Table:
    """The covered spans of every document of a source."""
    _, ids, texts, starts, counts = _places(group.combine_chunks())
    order = np.lexsort((starts, texts, ids))
    ids, texts, starts, ends = ids[order], texts[order], starts[order], (starts + counts - 1 + window)[order]
    fresh = np.append(True, (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1]))[: len(ids)]
    begins = np.flatnonzero(fresh | np.append(True, starts[1:] > ends[:-1])[: len(ids)])
    stops = np.append(begins[1:], len(ids))[: len(begins)] - 1
    docs = np.flatnonzero(fresh[begins])
    cut = lambda values: [values[a:b] for a, b in zip(docs, np.append(docs[1:], len(begins)))]
    return pa.table(_table(list(zip(ids[begins][docs], texts[begins][docs], cut(starts[begins]), cut(ends[stops]))), SPANS))


def _remove(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part in (x for batch in batches for x in slices(batch)):
        rows = []
        for doc, text, copy, begins, ends in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "copy", "begins", "ends"))):
            raw = (text or "").encode()
            spans = [(0, len(raw))] if copy and len(raw) >= window else list(zip(begins or [], ends or []))
            kept = b"".join(raw[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(b for b, _ in spans), len(raw)]))
            rows.append((doc, len(raw), len(raw) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
    pa.default_memory_pool().release_unused()


def remove_repeated_passages(docs: DataFrame, window: int = 100) -> DataFrame:
    """Cut every byte that lies in a string of ``window`` bytes with an earlier occurrence in the corpus.

    ``docs``: doc_id, text. Earlier means a smaller doc_id, or an earlier start in the same
    document; occurrences are judged on the input and may overlap. Returns a row for each
    row: doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256 (of the bytes left)
    and kept_text (the same as text, without characters that were cut through). A null text is
    empty. Repeated rows count as one document, rows that share only their doc_id as
    documents in the order of a hash, and rows without doc_id come last.
    """
    last = (1 << 63) - 1
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    place = F.coalesce("doc_id", F.lit(last))
    texts = stored(docs.select(place.alias("id"), "text_hash", F.octet_length("text").alias("size")), "text-hashes")
    total = texts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Copies of a whole text are covered by the first one and need no further work.
    counted = texts.groupBy("text_hash", "id").count().groupBy("text_hash")
    firsts = counted.agg(F.min(F.struct("id", "count")).alias("first"), F.max("id").alias("last"))
    copied = firsts.select("text_hash", F.col("first.id").alias("first"), "last", (F.col("first.count") > 1).alias("again"))
    copied = stored(copied.where("first < last or again").drop("last"), "copied-texts")
    repeats = not copied.where("again").isEmpty()
    copied = F.broadcast(copied) if copied.count() <= BROADCAST_ROWS else copied
    marked = docs.join(copied, "text_hash", "left").withColumn("copy", F.coalesce(place > F.col("first"), F.lit(False))).drop("first")
    single = marked.where(~F.col("copy") & (F.octet_length("text") >= window)).select(place.alias("doc_id"), "text_hash", "text", F.coalesce("again", F.lit(False)).alias("again"))
    if repeats:
        single = single.where("not again").union(single.where("again").dropDuplicates(["doc_id", "text_hash"]))
    single = single.drop("again")

    bucket_bits = max(0, (total // BUCKET_BYTES).bit_length())
    digit_bits = min(MOST_BITS.bit_length() - 1, max(total.bit_length(), bucket_bits + 3, 16))
    # So many runs fit into one task, and so few digits can have more that their list stays small.
    crowd = max(CROWD, total >> 28)
    digits = single.select("text").mapInArrow(partial(_first_digits, window=window, bucket_bits=bucket_bits), "bucket bigint, once binary, often binary, times binary")

    def mark(group: pa.Table) -> pa.Table:
        return _repeated_digits(group, digit_bits, bucket_bits, crowd)

    def find_later(group: pa.Table) -> pa.Table:
        return _later_windows(group, window)

    def join_spans(group: pa.Table) -> pa.Table:
        return _spans(group, window)

    slices_of_map = digits.groupBy("bucket").applyInArrow(mark, "bucket bigint, bits binary, crowded binary").toArrow()
    bitmap = np.zeros((1 << bucket_bits, (1 << (digit_bits - bucket_bits)) // 8), np.uint8)
    for bucket, bits in zip(slices_of_map.column("bucket").to_pylist(), slices_of_map.column("bits").to_pylist()):
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
    crowded = np.frombuffer(b"".join(slices_of_map.column("crowded").to_pylist()), np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast((bitmap.ravel(), crowded))

    dealt = single.mapInArrow(partial(_deal, window=window, digits=shared, digit_bits=digit_bits, bucket_bits=bucket_bits), DEALT)
    later = dealt.groupBy("bucket").applyInArrow(find_later, PLACES)
    spans = stored(later.groupBy("source").applyInArrow(join_spans, SPANS).dropDuplicates(["doc_id", "text_hash"]), "repeated-spans")

    # Only documents with something to remove meet their spans in a join.
    spans = spans.withColumnRenamed("doc_id", "id")
    keys = spans.select("id", "text_hash")
    touched = marked.withColumn("id", place)
    few = keys.count() <= BROADCAST_ROWS
    columns = ["doc_id", "text", "copy", "begins", "ends"]
    if few:
        plain = touched.join(F.broadcast(keys), ["id", "text_hash"], "left_anti").withColumns({c: F.lit(None).cast("array<bigint>") for c in ("begins", "ends")}).select(columns)
        cut = touched.join(F.broadcast(keys), ["id", "text_hash"], "left_semi").join(spans, ["id", "text_hash"]).select(columns)
        joined = plain.union(cut)
    else:
        joined = touched.join(spans, ["id", "text_hash"], "left").select(columns)
    return joined.mapInArrow(partial(_remove, window=window), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string")
