"""Scores of texts under a language model that mixes bit predictors of hashed contexts.

Every word is written as a path of bits in a code tree, whose leaves are the common words
and groups of rarer ones. Each bit is predicted from the tree alone and from counts of
several contexts, hashed into tables; the predictions are added on the logistic scale with
weights that depend on the depth in the tree and are refined within every text by the bits
already seen. Within its group a rarer word is told by its exact count, so the model is a
proper distribution of texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.storage import stored
from corvid.llm.words import mix, slices, word_hashes

END = np.uint64(0xE4D)
#: Words that make up at least this share of all tokens have their own leaf of the code tree, or are in the table of counts.
TREE_SHARE, TABLE_SHARE = 2.0**-14, 2.0**-20
#: Groups of all other words, by their hashes.
GROUPS = 1 << 8
CONTEXTS = 3
SLOTS = 1 << 20
COUNTER_BLOCK = 1 << 15
DEPTHS = 6
FIRST_WEIGHT = 0.45
ALPHA = 0.1


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with END after each, and the offsets of the texts."""
    words, ends = word_hashes(texts)
    return np.insert(words, ends[1:], END), ends + np.arange(len(ends))


def code_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The Huffman tree of symbols with these counts.

    Returns each symbol's start in the two path arrays (n + 1 offsets), the nodes and
    the bits on the paths, and each node's share of ones.
    """
    heap = [(int(c), i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    parent, ones, size = {}, {}, len(counts)
    for node in range(size, 2 * size - 1):
        (zero, a), (one, b) = heapq.heappop(heap), heapq.heappop(heap)
        parent[a], parent[b], ones[node] = (node, 0), (node, 1), (one + 0.5) / (zero + one + 1)
        heapq.heappush(heap, (zero + one, node))
    paths = []
    for symbol in range(size):
        path = []
        while symbol in parent:
            symbol, bit = parent[symbol]
            path.append((2 * size - 2 - symbol, bit))
        paths.append(path[::-1])
    starts = np.cumsum([0, *map(len, paths)])
    nodes, bits = (np.array([step[k] for path in paths for step in path], np.int32) for k in (0, 1))
    return starts, nodes, bits, np.array([ones[n] for n in range(2 * size - 2, size - 1, -1)], np.float32)


@dataclass
class MixingModel:
    """Bounded tables: the common words with their counts, the code tree, and the contexts' counters.

    ``masses`` are the smoothed counts of the groups of words that are not common, one that
    was never seen in each included; by default there is one group.
    """

    words: np.ndarray
    counts: np.ndarray
    total: int
    different: int
    masses: np.ndarray | None = None
    counters: np.ndarray = field(default_factory=lambda: np.zeros((CONTEXTS, SLOTS, 2), np.float32))

    def __post_init__(self) -> None:
        common = np.flatnonzero(self.counts >= max(2, self.total * TREE_SHARE))
        common = common[np.lexsort((self.words[common], -self.counts[common]))]
        self.other = len(common)
        if self.masses is None:
            outside = self.total - int(self.counts[common].sum())
            self.masses = np.array([outside + ALPHA * (self.different - len(common) + 1)])
        #: The symbol of each word of the table: its rank among the common ones, or that of its group.
        self.symbols = self.group_symbols(self.words)
        self.symbols[common] = np.arange(len(common))
        self.tree = code_tree(np.append(self.counts[common], np.maximum(self.masses, 1)))
        self.base_mass = self.total + ALPHA * (self.different + 1)

    def group_symbols(self, words: np.ndarray) -> np.ndarray:
        """The symbols of the groups, a power of two in number, that ``words`` fall into."""
        return (words & np.uint64(len(self.masses) - 1)).astype(np.int32) + np.int32(self.other)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's symbol, and its count (0 if it is not in the table)."""
        if not len(self.words):
            return self.group_symbols(tokens), np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        known = self.words[at] == tokens
        return np.where(known, self.symbols[at], self.group_symbols(tokens)), np.where(known, self.counts[at], 0)

    def events(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """The bits of all tokens: token number, node, bit, depth, and the slot in each context's table.

        The contexts are the last very common word (which tells the language), the
        previous word, and the two previous words. Rarer words stand for their groups.
        """
        starts, nodes, bits, _ = self.tree
        lengths = starts[symbols + 1] - starts[symbols]
        token = np.repeat(np.arange(len(symbols), dtype=np.int32), lengths)
        depth = np.arange(len(token)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = starts[symbols][token] + depth
        first = np.zeros(len(symbols), bool)
        first[ends[:-1]] = True
        none = self.other + len(self.masses)
        previous = np.where(first, none, np.append(none, symbols[:-1]))
        marks = np.where((previous < 48) | first, np.arange(len(symbols)), 0)
        marker = np.minimum(previous[np.maximum.accumulate(marks)], 63).astype(np.uint64)
        last = mix(previous.astype(np.uint64) + np.uint64(64))
        second = np.where(first, np.uint64(0), np.append(np.uint64(0), last[:-1]))
        contexts = (mix(marker), last, mix(last + (second >> np.uint64(1))))
        step = nodes[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots = [(mix(c[token] + step) & np.uint64(SLOTS - 1)).astype(np.int32) for c in contexts]
        return token, nodes[at], bits[at], np.minimum(depth, DEPTHS - 1), slots

    def tree_log10(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each text, the log10 probability of its tokens' paths.

        A text is read in blocks that double in length. After each block the weights of
        the contexts take a damped Newton step on the bits of the block, so every bit is
        predicted from what stands before it.
        """
        texts = len(ends) - 1
        token, node, bit, depth, slots = self.events(symbols, ends)
        share = self.tree[3][node]
        inputs = np.empty((CONTEXTS, len(token)), np.float32)
        start = np.log(share / (1 - share))
        for k, slot in enumerate(slots):
            seen = self.counters[k][slot]
            inputs[k] = np.log((seen[:, 1] + 4 * share) / (seen[:, 0] + 4 * (1 - share))) - start
        text = np.repeat(np.arange(texts), np.diff(ends))[token]
        block = np.log2((token - ends[text]) / 64 + 1).astype(np.int8)
        cell = text * DEPTHS + depth
        weights = np.full((CONTEXTS, texts * DEPTHS), FIRST_WEIGHT, np.float32)
        result = np.zeros(texts)
        for now in range(int(block.max(initial=-1)) + 1):
            own = np.flatnonzero(block == now)
            x, where, ones = inputs[:, own], cell[own], bit[own]
            logit = start[own] + sum(weights[k][where] * x[k] for k in range(CONTEXTS))
            result -= np.bincount(text[own], np.logaddexp(0, np.where(ones, -logit, logit)), texts)
            chance = 1 / (1 + np.exp(-logit))
            for k in range(CONTEXTS):
                slope = np.bincount(where, (ones - chance) * x[k], texts * DEPTHS)
                bend = np.bincount(where, chance * (1 - chance) * x[k] ** 2, texts * DEPTHS)
                weights[k] += slope / (CONTEXTS * bend + 20)
        return result / np.log(10)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in (*batches, None):
        for part in slices(batch) if batch is not None else ():
            found, own = np.unique(tokens_of(part.column("text"))[0], return_counts=True)
            words, counts = np.append(words, found), np.append(counts, own)
        if len(words) > 1 << 21 or batch is None:
            words, where = np.unique(words, return_inverse=True)
            counts = np.bincount(where, counts, len(words)).astype(np.int64)
            if len(words) > 1 << 20 or batch is None:
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])
                words, counts = words[:0], counts[:0]


def learn_model(docs: DataFrame) -> tuple[MixingModel, DataFrame]:
    """The model of the texts of ``docs`` (text), and the counts of all their words (word, n)."""
    spark = docs.sparkSession
    counts = stored(docs.select("text").mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table = counts.where(F.col("n") >= max(2, total * TABLE_SHARE)).toArrow()
    words = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    # Every group has room for one word that was never seen.
    rarer = counts.where(F.col("n") < max(2, total * TREE_SHARE)).groupBy(F.col("word").bitwiseAND(F.lit(GROUPS - 1)).alias("group"))
    masses = np.full(GROUPS, ALPHA)
    for row in rarer.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        masses[row["group"]] += row["n"] + ALPHA * row["words"]
    model = MixingModel(words[order], table.column("n").to_numpy()[order], total, different, masses)
    shared = spark.sparkContext.broadcast(model)

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((CONTEXTS, 2 * SLOTS), np.uint32)
        for part in (x for batch in batches for x in slices(batch, most_bytes=1 << 20)):
            tokens, ends = tokens_of(part.column("text"))
            _, _, bit, _, slots = shared.value.events(shared.value.look_up(tokens)[0], ends)
            for k, slot in enumerate(slots):
                sums[k] += np.bincount(2 * slot + bit, minlength=2 * SLOTS).astype(np.uint32)
        blocks = sums.reshape(-1, COUNTER_BLOCK)
        filled = np.flatnonzero(blocks.any(axis=1))
        for at in filled:
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([blocks[at].tobytes()], pa.binary())], names=["block", "counters"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counters in zip(batch.column("block").to_pylist(), batch.column("counters").to_pylist()):
                sums[at] = sums.get(at, 0) + np.frombuffer(counters, np.uint32).astype(np.float32)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["block", "counters"])

    schema = "block bigint, counters binary"
    # The tables have one size whatever the corpus; every task adds its own counts to them.
    blocks = docs.select("text").mapInArrow(count_bits, schema).repartition("block").mapInArrow(add_up, schema).toArrow()
    flat = model.counters.reshape(-1, COUNTER_BLOCK)
    for at, counters in zip(blocks.column("block").to_pylist(), blocks.column("counters").to_pylist()):
        flat[at] = np.frombuffer(counters, np.float32)
    return model, counts


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Scores of all texts under a model learned from those that ``learn_from`` marks.

    ``docs``: doc_id, text. Returns doc_id, learned, n_tokens, n_known (tokens that occur
    in the learned texts), train_tokens, base_score (log10 probability by smoothed word
    counts), score (by the model) and bits_per_byte of the model. Tokens are words with
    A-Z lower-cased, and one end for each text; a null text has only that one.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"), F.coalesce(learn_from, F.lit(False)).alias("learned"))
    model, counts = learn_model(docs.where("learned"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = shared.value, TaskContext.get().partitionId() << 33
        for part in (x for batch in batches for x in slices(batch, most_bytes=1 << 20)):
            tokens, ends = tokens_of(part.column("text"))
            symbols, seen = model.look_up(tokens)
            text = np.repeat(np.arange(part.num_rows), np.diff(ends))
            chances = np.log10(seen + ALPHA)
            tabled, outside = seen > 0, symbols >= model.other
            groups = np.log10(model.masses)[np.maximum(symbols - model.other, 0)]
            total = lambda values, where: np.bincount(text[where], values[where] if values is not None else None, part.num_rows)
            rare = [np.unique(tokens[a:b][~tabled[a:b]], return_counts=True) for a, b in zip(ends[:-1], ends[1:])]
            columns = {
                "row": pa.array(np.arange(part.num_rows) + row),
                "n_tokens": pa.array(np.diff(ends)),
                "n_bytes": pa.array([len((t.as_py() or "").encode()) for t in part.column("text")], pa.int64()),
                "n_known": pa.array(total(None, tabled)),
                "base": pa.array(total(chances, tabled) - np.diff(ends) * np.log10(model.base_mass)),
                "mixed": pa.array(model.tree_log10(symbols, ends) + total(chances, tabled & outside) - total(groups, outside)),
                "rare": pa.array([r[0].view(np.int64) for r in rare], pa.list_(pa.int64())),
                "times": pa.array([r[1] for r in rare], pa.list_(pa.int64())),
            }
            row += part.num_rows
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("learned"), *columns.values()], names=["doc_id", "learned", *columns])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, learned boolean, row bigint, n_tokens bigint, n_bytes bigint, n_known bigint, base double, mixed double, rare array<bigint>, times array<bigint>"
    scored = stored(docs.mapInArrow(score, schema), "text-scores")
    # Words outside the bounded table meet their exact counts in a join.
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    chances = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ALPHA)).alias("chance"), F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("known")
    )
    joined = scored.drop("rare", "times").join(chances, "row", "left")
    chance = F.coalesce("chance", F.lit(0.0))
    result = joined.select("doc_id", "learned", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(model.total).cast("bigint").alias("train_tokens"), (F.col("base") + chance).alias("base_score"), (F.col("mixed") + chance).alias("score"), "n_bytes")
    return result.select("*", F.when(F.col("n_bytes") > 0, -F.col("score") / np.log10(2) / F.col("n_bytes")).alias("bits_per_byte")).drop("n_bytes")
