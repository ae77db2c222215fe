"""Similarity join of documents on their sets of word shingles, by parity sketches.

Every shingle of a document flips bits that its hash chooses, so the sketches of two
sets differ in at most as many places as the sets differ in shingles. Sets that are
similar enough differ in at most D shingles, D following from their sizes; with the
sketch cut into D + 1 blocks, one block at least is equal in both. Equal blocks give
the candidates, whole sketches rule most of the wrong ones out, and the shingle sets
decide. Where the equal blocks could all be empty, the sets' smallest shingles are keys
too: similar sets share one of them. No link is lost, whatever the sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.components import connected_components, links_within, numbered_parts
from corvid.llm.storage import stored
from corvid.llm.words import mix, shingles, slices, word_hashes

#: Bits of a sketch: the first power of two that is not below the set's size, within these limits.
SKETCH_BITS, MOST_SKETCH_BITS = 1 << 11, 1 << 17
SMALL_GROUP = 24
#: Members of a large group, or of a family of near copies, that one task compares with as many others.
MOST_TOGETHER = 2048
BROADCAST_ROWS = 1 << 20
#: Text that a task works on at a time.
SLICE_BYTES = 1 << 19


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower edges of the size bands up to ``largest``, and the number of sketch blocks of each band.

    A band's blocks serve the pairs whose smaller set lies in it. The larger set is
    then in the same band or the next.
    """
    ratio = max(1.5, 100 / percent)
    edges = [1]
    while edges[-1] <= largest:
        edges.append(int(edges[-1] * ratio) + 1)
    small = np.array(edges[1:], dtype=np.int64) - 1
    return np.array(edges[:-1]), most_apart(small, small * 100 // percent, percent) + 1


def most_apart(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """The most shingles that only one of two similar sets of these sizes can hold."""
    return (one + other) * (100 - percent) // (100 + percent)


def block_keys(tokens: np.ndarray, band: int, blocks: int, largest: int, percent: int) -> np.ndarray:
    """A key for each non-empty block of the sketch: the parity of its shingles' bits, with band and block number.

    Two similar sets have no such key in common only if the shingles that one of them
    lacks reach every non-empty block. A set with so few non-empty blocks also gets its
    smallest shingles as keys: one more than may be missing in a similar set. ``largest``
    is the size that the other set can have at most.
    """
    block = ((tokens >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    values, number = np.bitwise_xor.reduceat(mix(tokens), starts), block[starts]
    size = len(tokens)
    if len(starts) < blocks and len(starts) <= most_apart(size, largest, percent):
        smallest = mix(tokens[: size * (100 - percent) // 100 + 1])
        values, number = np.append(values, smallest), np.append(number, np.full(len(smallest), blocks, np.uint64))
    return mix(values ^ mix(number + np.uint64(band << 32)))


def parity_sketch(tokens: np.ndarray) -> bytes:
    """A number of bits that grows with the set, each flipped once for every shingle that its hash sends there.

    In a sketch much smaller than its set about half of the bits are set whatever it holds,
    so all long texts would look alike.
    """
    bits = min(max(SKETCH_BITS, 1 << (len(tokens) - 1).bit_length()), MOST_SKETCH_BITS)
    return np.packbits(np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def set_id(tokens: np.ndarray) -> int:
    """The same number for equal shingle sets only (up to a 64-bit hash)."""
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))]))[:1].view(np.int64)[0])


def _sketch(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    edges, blocks = size_bands(percent, 1 << 40)
    seen: set[int] = set()
    for part in (x for batch in batches for x in slices(batch, most_bytes=SLICE_BYTES)):
        words, ends = word_hashes(part.column("text"))
        rows = []
        for begin, end in zip(ends[:-1], ends[1:]):
            tokens = np.unique(shingles(words[begin:end], size))
            if not len(tokens):
                rows.append((0, None, None, None))
                continue
            own, keys = set_id(tokens), None
            if own not in seen:
                seen.add(own)
                band = int(np.searchsorted(edges, len(tokens), "right")) - 1
                below = band > 0 and len(tokens) * percent < 100 * edges[band]
                largest = {band - 1: int(edges[band]) - 1, band: len(tokens) * 100 // percent}
                keys = np.concatenate([block_keys(tokens, b, int(blocks[b]), largest[b], percent) for b in range(band - below, band + 1)]).view(np.int64)
            rows.append((len(tokens), own, parity_sketch(tokens), keys))
        counts, sets, sketches, keys = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sets, pa.int64()), pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_id", "sketch", "keys"],
        )
    pa.default_memory_pool().release_unused()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, set_id), sorted, to candidate pairs (null, a, b) of small groups and members (key, a, null) of large ones."""

    def out(group, a, b) -> pa.RecordBatch:
        blank = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([blank if group is None else pa.array(group), pa.array(a), blank if b is None else pa.array(b)], names=["grp", "a", "b"])

    keys, sets, large = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in (*batches, None):
        if batch is not None:
            keys, sets = np.append(keys, batch.column(0).to_numpy()), np.append(sets, batch.column(1).to_numpy())
            fresh = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))
            keys, sets = keys[fresh], sets[fresh]
        if not len(keys):
            continue
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        hot = (sizes > SMALL_GROUP) | (keys[starts] == large if large is not None else False)
        # The last group may go on in the next batch, unless it is known to be large.
        kept = 0 if batch is None or hot[-1] else int(sizes[-1])
        large = keys[-1] if hot[-1] else None
        done = len(keys) - kept
        in_hot = np.repeat(hot, sizes)[:done]
        if in_hot.any():
            yield out(keys[:done][in_hot], sets[:done][in_hot], None)
        k, s = keys[:done][~in_hot], sets[:done][~in_hot]
        pairs = []
        for step in range(1, SMALL_GROUP):
            at = np.flatnonzero(k[step:] == k[:-step])
            if not len(at):
                break
            pairs.append(np.stack([s[at], s[at + step]]))
        if pairs:
            yield out(None, *np.concatenate(pairs, axis=1))
        keys, sets = keys[done:], sets[done:]


def _sketches_by_length(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of sketches, in 64-bit words: the rows that have it, and their sketches."""
    sketches = column.to_pylist()
    words = np.array([len(s) // 8 for s in sketches], dtype=np.int64)
    rows = {int(n): np.flatnonzero(words == n) for n in np.unique(words)}
    return {n: (at, np.frombuffer(b"".join(sketches[i] for i in at), np.uint64).reshape(len(at), n)) for n, at in rows.items()}


def bits_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many bits the sketches of two tables differ, row by row; the longer ones are first folded to the others' length."""
    words = min(one.shape[1], other.shape[1])
    one, other = (np.bitwise_xor.reduce(s.reshape(len(s), s.shape[1] // words, words), axis=1) if s.shape[1] > words else s for s in (one, other))
    return np.bitwise_count(one ^ other).sum(axis=1)


def near_sketches(rows: pa.Table, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A test of which rows' sketches differ from row i's in no more bits than similar sets may."""
    sizes, sketches = rows.column("n_shingles").to_numpy(), _sketches_by_length(rows.column("sketch"))
    length, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for words, (at, _) in sketches.items():
        length[at], place[at] = words, np.arange(len(at))

    def near(i: int, others: np.ndarray) -> np.ndarray:
        own, apart = sketches[length[i]][1][place[i]][None], np.zeros(len(others), np.int64)
        for words, (_, table) in sketches.items():
            at = np.flatnonzero(length[others] == words)
            apart[at] = bits_apart(table[place[others[at]]], own)
        return apart <= most_apart(sizes[others], sizes[i], percent)

    return near


def similar_sets(rows: pa.Table, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A test of which rows' shingle sets are similar to row i's, by exact count after the sketches' test."""
    near = near_sketches(rows, percent)
    column = rows.column("tokens")
    sizes = rows.column("n_shingles").to_numpy()
    ends = np.append(0, np.cumsum(sizes))
    # Shingles become small numbers once, so that a table of flags tells which ones a row has.
    numbers = np.unique(np.frombuffer(b"".join(column.to_pylist()), np.uint64), return_inverse=True)[1].astype(np.int32)
    held = np.zeros(int(numbers.max(initial=0)) + 1, dtype=bool)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        own, found = numbers[ends[i] : ends[i + 1]], near(i, others)
        held[own] = True
        for k in np.flatnonzero(found):
            row = others[k]
            common = np.count_nonzero(held[numbers[ends[row] : ends[row + 1]]])
            found[k] = 100 * common >= percent * (sizes[i] + sizes[row] - common)
        held[own] = False
        return found

    return similar


def _token_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for part in (x for batch in batches for x in slices(batch, most_bytes=SLICE_BYTES)):
        words, ends = word_hashes(part.column("text"))
        sets = [np.unique(shingles(words[a:b], size)) for a, b in zip(ends[:-1], ends[1:])]
        right = np.array([len(t) > 0 and set_id(t) == want for t, want in zip(sets, part.column("member").to_pylist())], dtype=bool)
        columns = [*(part.column(c) for c in ("grp", "member", "parts", "part")), pa.array([len(t) for t in sets], pa.int64()), pa.array([parity_sketch(t) for t in sets], pa.binary()), pa.array([t.tobytes() for t in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["grp", "member", "parts", "part", "n_shingles", "sketch", "tokens"]).filter(pa.array(right))
    pa.default_memory_pool().release_unused()


def _near_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        apart = np.zeros(len(batch), np.int64)
        for at, one in _sketches_by_length(batch.column("s_a")).values():
            for within, other in _sketches_by_length(batch.column("s_b").take(pa.array(at))).values():
                apart[at[within]] = bits_apart(one[within], other)
        allowed = most_apart(batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), percent)
        yield batch.select(["a", "b"]).filter(pa.array(apart <= allowed))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs doc_id and text; other columns are ignored. A document's set holds
    its distinct runs of ``size`` words (A-Z lower-cased); with fewer words, their whole
    sequence. A null or wordless text has an empty set and is linked with nothing.
    Returns a row for each input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable by links, itself included). Rows without doc_id keep a null id
    but still link; repeated rows link like other copies.

    Equal sets are joined once and large groups of candidates are compared in parts
    of bounded size, so copies in any number need no list of their pairs.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "doc_id bigint, n_shingles bigint, set_id bigint, sketch binary, keys array<bigint>"
    sets = stored(docs.mapInArrow(partial(_sketch, size=size, percent=percent), schema), "shingle-sketches")

    keys = sets.select(F.explode("keys").alias("key"), "set_id").repartition("key").sortWithinPartitions("key", "set_id")
    candidates = stored(keys.mapInArrow(_groups, "grp bigint, a bigint, b bigint"), "shingle-candidates")
    classes = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    classes = stored(classes, "shingle-classes")

    one = classes.selectExpr("set_id a", "n_shingles n_a", "sketch s_a")
    other = classes.selectExpr("set_id b", "n_shingles n_b", "sketch s_b")
    pairs = candidates.where("grp is null").select("a", "b").distinct().join(one, "a").join(other, "b")
    pairs = pairs.where(f"(n_a + n_b) * {100 - percent} div {100 + percent} >= abs(n_a - n_b)")
    near = pairs.mapInArrow(partial(_near_pairs, percent=percent), "a bigint, b bigint")
    large = numbered_parts(candidates.where("grp is not null").selectExpr("grp", "a member"), MOST_TOGETHER)
    large = large.join(classes.selectExpr("set_id member", "n_shingles", "sketch"), "member")
    near = near.union(links_within(large, partial(near_sketches, percent=percent)))

    families = connected_components(near).join(classes.selectExpr("set_id node", "first_id"), "node").selectExpr("component grp", "node member", "first_id")
    families = stored(numbered_parts(families, MOST_TOGETHER), "shingle-families")
    wanted = F.broadcast(families) if families.count() <= BROADCAST_ROWS else families
    texts = docs.join(wanted, docs.doc_id.eqNullSafe(families.first_id)).select("grp", "member", "parts", "part", "text")
    members = texts.mapInArrow(partial(_token_sets, size=size), "grp bigint, member bigint, parts int, part int, n_shingles bigint, sketch binary, tokens binary")
    links = links_within(members, partial(similar_sets, percent=percent))

    linked = classes.select("set_id", "first_id").join(connected_components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    linked = linked.select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("set_id", "component_id")
    return sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
