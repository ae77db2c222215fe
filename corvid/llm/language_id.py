"""Language identification with bit-sliced Bloom filters of n-grams.

One filter serves all languages: each slot holds a bit mask, a bit for each language.
The masks of an n-gram's slots, combined with AND, name every language that holds the
n-gram. A text's n-grams are counted for each language, the counts are corrected for
the filter's false positives, and the largest one decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.storage import extended
from corvid.llm.words import mix, slices, text_bytes

UNDETERMINED = "und"
GRAM_BYTES = (3, 4)
SLOTS = 1 << 20
PROBES = 3
#: An n-gram belongs to a language if it makes up at least this share of its n-grams of that length.
LEAST_SHARE = 2e-5
#: Training reads about this many documents of each language at most.
TRAINING_DOCUMENTS = 20_000
#: Text that a task looks at together; its n-grams take about 95 bytes for each byte of text.
TOGETHER_BYTES = 1 << 19

_LETTERS = np.zeros(256, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the n-grams of all texts as numbers, and the n + 1 offsets of each text's n-grams.

    An n-gram is a run of lower-case UTF-8 bytes of a word, with the word's border
    counted as a byte, so that beginnings and ends of words count as such.
    """
    raw, ends = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    letters = np.zeros(len(raw) + len(ends) + max(GRAM_BYTES), dtype=np.uint8)
    shifted = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    letters[np.arange(len(raw)) + shifted + 1] = _LETTERS[raw]
    starts = ends + np.arange(len(ends))
    for size in GRAM_BYTES:
        count = len(letters) - size
        codes = np.full(count, size, dtype=np.uint64)
        inside = np.ones(count, dtype=bool)
        for k in range(size):
            codes = (codes << np.uint64(8)) | letters[k : k + count]
            if 0 < k < size - 1:
                inside &= letters[k : k + count] > 0
        at = np.flatnonzero(inside)
        yield codes[at], np.searchsorted(at, starts, "left")


def pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
    """``batch`` in slices of about TOGETHER_BYTES, each with its texts; a longer text is alone and cut into several.

    Cuts lie behind a space, so that they change no n-gram, or after TOGETHER_BYTES characters without one.
    """
    for part in slices(batch, most_bytes=TOGETHER_BYTES):
        text = part.column("text")[0].as_py() if part.num_rows == 1 else None
        if text is None or len(text) <= TOGETHER_BYTES:
            yield part, [part.column("text")]
            continue
        cuts = [0]
        while cuts[-1] < len(text):
            end = cuts[-1] + TOGETHER_BYTES
            cuts.append(len(text) if end >= len(text) else text.rfind(" ", cuts[-1], end) + 1 or end)
        yield part, [pa.array([text[a:b]], pa.string()) for a, b in zip(cuts[:-1], cuts[1:])]


def slots(codes: np.ndarray) -> Iterator[np.ndarray]:
    """The PROBES slots of each n-gram."""
    hashed = mix(codes * np.uint64(0x9E3779B97F4A7C15))
    for k in range(PROBES):
        yield ((hashed >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """Learned languages, commonest first, and for every 64 of them a mask in each slot."""

    languages: list[str]
    masks: np.ndarray

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the corrected number of its n-grams in each language, and their number."""
        found, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for codes, ends in grams(texts):
            n, at = np.diff(ends), list(slots(codes))
            total += n
            for plane, masks in enumerate(self.masks):
                held = np.bitwise_and.reduce([masks[s] for s in at])
                for bit, language in enumerate(range(64 * plane, min(64 * plane + 64, len(self.languages)))):
                    sums = np.zeros(len(codes) + 1, dtype=np.int64)
                    np.cumsum((held >> np.uint64(bit)) & np.uint64(1), out=sums[1:], dtype=np.int64)
                    wrong = ((masks >> np.uint64(bit)) & np.uint64(1)).mean() ** PROBES
                    found[:, language] += (np.diff(sums[ends]) - n * wrong) / max(1 - wrong, 1e-9)
        return np.maximum(found, 0), total


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, cut in (x for batch in batches for x in pieces(batch)):
        languages = part.column("lang").to_pylist()
        for language, texts in ((x, t) for x in dict.fromkeys(languages) for t in cut):
            texts = texts.filter(pa.array([x == language for x in languages]))
            codes, counts = np.unique(np.concatenate([c for c, _ in grams(texts)]), return_counts=True)
            names = pa.array([language] * len(codes), pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(codes.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])
    pa.default_memory_pool().release_unused()


def learn_languages(docs: DataFrame) -> LanguageFilters:
    """Fit filters to documents (text, lang) with a language each, about TRAINING_DOCUMENTS of each language.

    The driver gets at most 1 / LEAST_SHARE n-grams of each length and language.
    """
    docs = docs.where("lang is not null and text is not null").select("text", "lang")
    known = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(known, key=lambda x: (-known[x], x))
    masks = np.zeros((-(-len(languages) // 64), SLOTS), dtype=np.uint64)
    if languages:
        limits = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, TRAINING_DOCUMENTS / known[lang]))))
        sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < limits[F.col("lang")] * (1 << 30))
        counted = sample.mapInArrow(_gram_counts, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        size = F.when(F.col("gram") >= 1 << (8 * GRAM_BYTES[1]), GRAM_BYTES[1]).otherwise(GRAM_BYTES[0])
        counted = counted.withColumn("size", size).persist()
        totals = counted.groupBy("lang", "size").agg((F.sum("n") * LEAST_SHARE).alias("least"))
        held = counted.join(F.broadcast(totals), ["lang", "size"]).where("n >= greatest(least, 2)").select("lang", "gram").toPandas()
        counted.unpersist()
        for number, language in enumerate(languages):
            codes = held.gram[held.lang == language].to_numpy(np.int64).view(np.uint64)
            for at in slots(codes):
                masks[number // 64][at] |= np.uint64(1 << number % 64)
    return LanguageFilters(languages, masks)


def _decide(filters: LanguageFilters, texts: pa.Array, cut: list[pa.Array]) -> tuple[list[str], np.ndarray]:
    counts, total = np.zeros((len(texts), max(1, len(filters.languages)))), np.zeros(len(texts))
    for piece in cut if filters.languages else ():
        found, grams_held = filters.counts(piece)
        counts, total = counts + found, total + grams_held
    best = counts.argmax(axis=1)
    score = np.minimum(counts[np.arange(len(texts)), best] / np.maximum(total, 1), 1.0)
    names = [filters.languages[i] for i in best] if filters.languages else [UNDETERMINED] * len(texts)
    # Without any word the text has no letter; other texts without ASCII letters are looked at by character.
    ascii_letters = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_pylist()
    for i, has in enumerate(ascii_letters):
        if not has and not any(map(str.isalpha, texts[i].as_py() or "")):
            names[i], score[i] = UNDETERMINED, 0.0
    return names, score


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Adds lang_pred and score (0 to 1, the share of n-grams that the language holds) to ``docs`` by their text.

    A null text, or one without a letter, gets "und" and 0. A text that no language
    knows gets the commonest language and 0; ties go to the commoner language. Columns
    named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, cut in (x for batch in batches for x in pieces(batch)):
            names, score = _decide(shared.value, part.column("text"), cut)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(score)], names=[*part.schema.names, "lang_pred", "score"])
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(detect, extended(docs.schema, "lang_pred string, score double"))
