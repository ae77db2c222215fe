"""How the sources of a language differ in their words.

Every task sorts pointers to the word starts of its texts, without copying a word: by
eight letters first, then, where these are equal, by the next eight. Equal words become
runs of pointers, and a run's length and its different texts are the word's counts. Sources
are compared over all words of their language, in slices of words of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.storage import stored
from corvid.llm.words import BLOCK_BYTES, slices, text_bytes
from corvid.operators.text import top_k_per_group

#: Shares are whole numbers of parts in a billion, so that sums are exact in any order.
SCALE = 1_000_000_000
#: Shares (words times sources) that one task compares.
SHARES_TOGETHER = 1 << 16

#: Lower-case letters and all bytes of characters beyond ASCII stay; other bytes become 0.
_LETTERS = np.zeros(256, dtype=np.uint8)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def word_pointers(letters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts that lie end to end start and stop; no word reaches over the end of a text."""
    inside = np.concatenate([[False], letters > 0, [False]])
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    borders = ends[inside[ends] & inside[ends + 1]]
    first[borders] = last[borders] = True
    return np.flatnonzero(first), np.flatnonzero(last)


def sort_pointers(letters: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the pointers by their words, equal words in order of place, and whether each begins a new word."""
    padded = np.append(letters, np.zeros(8, np.uint8))
    eight = np.ndarray(len(letters) + 1, ">u8", padded, strides=(1,))
    sizes = stops - starts

    def key(pointers: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(sizes[pointers] - depth, 0, 8)
        at = np.minimum(starts[pointers] + depth, len(letters))
        unused = (8 * (8 - left)).astype(np.uint64)
        kept = eight[at].astype(np.uint64) >> np.minimum(unused, np.uint64(63)) << np.minimum(unused, np.uint64(63))
        return np.where(left > 0, kept, np.uint64(0))

    keys = key(np.arange(len(starts)), 0)
    order = np.argsort(keys, kind="stable")
    new = np.append(True, np.diff(keys[order]) != 0)[: len(order)]
    for depth in range(8, int(sizes.max(initial=0)), 8):
        run = np.cumsum(new) - 1
        # Only runs of several pointers with words that go on are sorted further.
        going_on = (np.bincount(run, sizes[order] > depth) > 0) & (np.bincount(run) > 1)
        at = np.flatnonzero(going_on[run])
        if len(at):
            keys = key(order[at], depth)
            deeper = np.lexsort((keys, run[at]))
            order[at], keys = order[at][deeper], keys[deeper]
            new[at[1:]] |= keys[1:] != keys[:-1]
    return order, new


def _strings(letters: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    ends = np.append(0, np.cumsum(stops - starts))
    places = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], stops - starts)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters[places])]).cast(pa.string())


def count_words(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """(group, word, occurrences, texts that hold it) for texts whose group numbers ascend."""
    raw, ends = text_bytes(texts)
    letters = _LETTERS[raw]
    starts, stops = word_pointers(letters, ends)
    order, new = sort_pointers(letters, starts, stops)
    text = (np.searchsorted(ends, starts, "right") - 1)[order]
    group = groups[text]
    other_text = new | np.append(True, np.diff(text) != 0)[: len(text)]
    begins = np.flatnonzero(new | np.append(True, np.diff(group) != 0)[: len(group)])
    if not len(begins):
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = order[begins]
    held_by = np.add.reduceat(other_text.astype(np.int64), begins)
    return group[begins], _strings(letters, starts[first], stops[first]), np.diff(np.append(begins, len(order))), held_by


def _blocks(text: str) -> Iterator[str]:
    """A long text in pieces of about BLOCK_BYTES characters, cut where no word is."""
    start = 0
    while start < len(text):
        end = min(start + BLOCK_BYTES, len(text))
        while end < len(text) and (text[end].isalpha() or not text[end].isascii()):
            end += 1
        yield text[start:end]
        start = end


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (x for batch in batches for x in slices(batch, most_bytes=BLOCK_BYTES)):
        names = list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist()))
        numbers = {name: i for i, name in enumerate(dict.fromkeys(names))}
        groups = np.array([numbers[name] for name in names])
        order = np.argsort(groups, kind="stable")
        texts = part.column("text").take(pa.array(order))
        if part.num_rows == 1 and len(texts[0].as_py() or "") > BLOCK_BYTES:
            pieces = [count_words(pa.array([piece]), groups) for piece in _blocks(texts[0].as_py())]
            table = pa.table({"term": pa.chunked_array([p[1] for p in pieces]), "n": np.concatenate([p[2] for p in pieces])})
            table = table.group_by("term").aggregate([("n", "sum")]).combine_chunks()
            term, n = table.column("term").combine_chunks(), table.column("n_sum").to_numpy()
            group, held_by = np.zeros(len(n), np.int64), np.ones(len(n), np.int64)
        else:
            group, term, n, held_by = count_words(texts, groups[order])
        known = list(numbers)
        lang, source = (pa.array([k[i] for k in known], pa.string()).take(pa.array(group)) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([lang, source, term, pa.array(n), pa.array(held_by)], names=["lang", "source", "term", "n", "docs"])


def _share(count: str, total: str) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * kept)), in whole numbers that cannot overflow."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * cast({count} + 2 as decimal(20, 0))) div cast({total} + 2 * kept as decimal(20, 0))")


def _pairs(rows: pa.Table) -> pa.Table:
    """Sums of the distances between the sources' shares over one slice of words; rows without term hold a source's share of words it lacks."""
    lacking = np.array([t is None for t in rows.column("term").to_pylist()], dtype=bool)
    base = rows.filter(pa.array(lacking)).sort_by("source")
    sources = base.column("source").to_pylist()
    number = {s: i for i, s in enumerate(sources)}
    held = rows.filter(pa.array(~lacking))
    terms = np.unique(held.column("term").to_numpy(), return_inverse=True)[1] if len(held) else np.zeros(0, np.int64)
    shares = np.tile(base.column("share").to_numpy(), (int(terms.max(initial=-1)) + 1, 1))
    shares[terms, [number[s] for s in held.column("source").to_pylist()]] = held.column("share").to_numpy()
    one, other, sums = [], [], []
    for i in range(len(sources) - 1):
        apart, both = shares[:, i + 1 :] - shares[:, i : i + 1], shares[:, i + 1 :] + shares[:, i : i + 1]
        one += [sources[i]] * (len(sources) - i - 1)
        other += sources[i + 1 :]
        sums.append((apart * apart // both).sum(axis=0))
    lang = [rows.column("lang")[0].as_py()] * len(one)
    value = np.concatenate(sums) if sums else np.zeros(0, np.int64)
    return pa.table([pa.array(lang, pa.string()), pa.array(one, pa.string()), pa.array(other, pa.string()), pa.array(value, pa.int64())], names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compares the sources of each language by word use: (lang, source, part, item, value, rank).

    Words are runs of letters (every character beyond ASCII is one) with A-Z lower-cased; a
    language keeps those in at least ``least_documents`` of its documents. A word's share is
    (count + 2) / (all + 2 * kept words) in parts in a billion, plus one, so that missing words
    count as rare ones. Two shares p and q are (p - q)^2 / (p + q) apart, rounded down.

    - part ``pair``: how far apart each other source of the language (``item``) is, summed over
      all kept words; 0 if none is kept
    - part ``term``: the ``top_terms`` words (``item``) that set the source apart from its
      whole language by being more frequent

    ``docs`` needs text, lang and source, null counting as ''; other columns are ignored.
    Repeated rows count as often as they occur. Ranks start at 1 and follow the value, ties the item.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = docs.mapInArrow(_word_counts, "lang string, source string, term string, n bigint, docs bigint")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    word = Window.partitionBy("lang", "term")
    kept = counted.select("lang", "source", "term", "n", F.sum("n").over(word).alias("lang_n"), F.sum("docs").over(word).alias("lang_docs"), (F.min("source").over(word) == F.col("source")).alias("first"))
    kept = stored(kept.where(F.col("lang_docs") >= least_documents).drop("lang_docs"), "source-word-counts")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("firsts"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0, ["total", "firsts"])
    lang = Window.partitionBy("lang")
    groups = groups.select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"), F.sum("firsts").over(lang).alias("kept"), F.count("*").over(lang).alias("sources"))
    groups = stored(groups.withColumn("slices", F.expr(f"cast(1 + kept * sources div {SHARES_TOGETHER} as int)")), "source-totals")

    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))
    own = shares.withColumn("usual", _share("lang_n", "lang_total")).where("share > usual")
    own = own.select("lang", "source", F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value"))
    own = top_k_per_group(own, ["lang", "source"], [F.desc("value"), F.asc("item")], top_terms, "rank")

    slice_of = F.pmod(F.xxhash64("term"), F.col("slices")).cast("int")
    absent = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.when(F.col("kept") > 0, _share("0", "total")).otherwise(1).alias("share"), F.explode(F.expr("sequence(0, slices - 1)")).alias("slice"))
    pairs = shares.select("lang", "source", "term", "share", slice_of.alias("slice")).union(absent)
    pairs = pairs.groupBy("lang", "slice").applyInArrow(_pairs, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.selectExpr("lang", "value", "stack(2, source, item, item, source) as (source, item)")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    pairs = pairs.select("lang", "source", "item", "value", F.row_number().over(ranked).alias("rank"))
    named = [part.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for name, part in (("pair", pairs), ("term", own))]
    return named[0].union(named[1])
