"""URL rules and block lists as a cascade of Bloom filters with exact answers.

The first filter holds the listed keys. The second holds the keys of the corpus that
the first one takes for listed, the third the listed keys that the second takes for
those, and so on until no key is left in doubt. As every key that the corpus can ask
about took part, the answers are exact, and judging a page needs no join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.storage import extended, stored
from corvid.llm.words import mix

BITS_PER_KEY = 12
PROBES = 6
#: The largest filter that is sent to executors, in bits (64 MB); it holds about 45 million listed keys.
MOST_BITS = 1 << 29
#: Each filter leaves about one key in 300 in doubt, so a tenth of these levels serves any corpus.
MOST_LEVELS = 64


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"\A(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1)


def keys_of(host: str, path: str, lengths: Sequence[int]) -> list[str]:
    """Every rule that could fit a page: its host or a parent domain, with a beginning of its path; longest first."""
    labels = host.split(".") if host else []
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    starts = [path[:n] for n in lengths if n <= len(path)]
    return sorted((h + p for h in hosts for p in starts), key=lambda key: (-len(key), key))


def key_hashes(keys: Sequence[str]) -> np.ndarray:
    """128 bits of each key as a row of two numbers, so that no two of a corpus's keys share them."""
    return np.frombuffer(b"".join(hashlib.blake2b(k.encode(), digest_size=16).digest() for k in keys), np.uint64).reshape(-1, 2)


def bit_places(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The PROBES bits of each key in the filter of a level, as rows."""
    steps = np.arange(1, PROBES + 1, dtype=np.uint64)[:, None] + np.uint64(64 * level)
    return mix(mix(hashes[None, :, 0] + steps * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[None, :, 1]) % np.uint64(bits)


@dataclass
class FilterCascade:
    """Filters of listed keys (even levels) and of keys mistaken for listed (odd levels), as 64-bit words."""

    levels: list[np.ndarray]

    def holds(self, hashes: np.ndarray, first: int = 0) -> np.ndarray:
        """Whether each key is listed: the first filter that lacks it tells."""
        listed = np.full(len(hashes), len(self.levels) % 2 == 1)
        open_keys = np.arange(len(hashes))
        for level, words in enumerate(self.levels):
            places = bit_places(hashes[open_keys], level, 64 * len(words))
            inside = ((words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=0)
            listed[open_keys[~inside]] = level % 2 == 1
            open_keys = open_keys[inside]
        return listed


def _filter_of(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """The Bloom filter of ``keys`` (key), set bit by bit in the tasks and combined with OR."""
    bits = 64 * max(1, -(-count * BITS_PER_KEY // 64))
    if bits > MOST_BITS:
        raise ValueError(f"{count} keys need a filter of {bits} bits; {MOST_BITS} is the most that is sent to executors")

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = bit_places(key_hashes(batch.column("key").to_pylist()), level, bits).ravel()
            masks = np.uint64(1) << (places & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(6)).astype(np.int64)), pa.array(masks.view(np.int64))], names=["word", "mask"])

    rows = keys.mapInArrow(set_bits, "word bigint, mask bigint").groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    words = np.zeros(bits // 64, dtype=np.uint64)
    words[rows["word"].to_numpy(np.int64)] = rows["mask"].to_numpy(np.int64).view(np.uint64)
    return words


def build_cascade(universe: DataFrame, listed: DataFrame) -> FilterCascade:
    """A cascade that tells for every key of ``universe`` (key) whether ``listed`` (key) has it.

    Both may repeat keys; null keys are left out. Listed keys outside the universe take no space.
    """
    known = universe.where("key is not null").distinct()
    marked = known.join(listed.select("key").distinct().withColumn("listed", F.lit(True)), "key", "left")
    marked = stored(marked.select("key", F.coalesce("listed", F.lit(False)).alias("listed")), "url-keys")
    cascade, todo = FilterCascade([]), marked
    while True:
        level = len(cascade.levels)
        keys = todo.where(F.col("listed") == (level % 2 == 0)).select("key")
        count = keys.count()
        if not count:
            return cascade
        if level >= MOST_LEVELS:
            raise RuntimeError(f"{count} keys are still in doubt after {level} filters; listed and other keys must share their hashes")
        cascade.levels.append(_filter_of(keys, level, count))
        shared = keys.sparkSession.sparkContext.broadcast(cascade.levels[-1])

        def passing(batches: Iterator[pa.RecordBatch], level: int = level, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = bit_places(key_hashes(batch.column("key").to_pylist()), level, 64 * len(shared.value))
                inside = ((shared.value[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=0)
                yield batch.filter(pa.array(inside))

        todo = stored(todo.mapInArrow(passing, "key string, listed boolean"), "url-keys-in-doubt")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], blocked_hosts: DataFrame) -> DataFrame:
    """Judge each page's url by the longest rule that fits, else by a block list of hosts.

    ``rules``: (host and path, allow or block); one fits its host and all subdomains if the
    path begins with the rule's. ``blocked_hosts``: (host), each with its subdomains.
    Returns all columns of ``pages`` with host, path, rule (null if none fits) and verdict.
    A null url, or one without ``://``, has an empty host and path; no rule fits it and it is allowed.
    """
    verdicts = dict(rules)
    lengths = sorted({len(rule) - rule.index("/") for rule in verdicts} | {0})
    own = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*own, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {k for h, p in zip(*(c.to_pylist() for c in batch.columns)) for k in keys_of(h, p, lengths)}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(keys), pa.string())], names=["key"])

    universe = parsed.select("host", "path").mapInArrow(list_keys, "key string")
    given = pages.sparkSession.createDataFrame([(rule,) for rule in verdicts], "key string")
    cascade = pages.sparkSession.sparkContext.broadcast(build_cascade(universe, given.union(blocked_hosts.select("host"))))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [keys_of(h, p, lengths) for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            flat = [k for own_keys in keys for k in own_keys]
            hits = iter(cascade.value.holds(key_hashes(flat)).tolist())
            found = [[k for k in own_keys if next(hits)] for own_keys in keys]
            fits = [next((k for k in listed if k in verdicts), None) for listed in found]
            verdict = [verdicts[rule] if rule else "block" if listed else "allow" for rule, listed in zip(fits, found)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(fits, pa.string()), pa.array(verdict, pa.string())], names=[*batch.schema.names, "rule", "verdict"])

    return parsed.mapInArrow(judge, extended(parsed.schema, "rule string, verdict string"))


def hosts_with_terms(pages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """The pages' hosts from the label on that has one of ``terms`` (regular expressions) as a whole word between hyphens: (host)."""
    hosts = pages.select(url_host(F.col("url")).alias("name")).distinct()
    labels = hosts.select("name", F.posexplode(F.split("name", "[.]")).alias("place", "label"))
    return labels.where(F.col("label").rlike(f"(^|-)({'|'.join(terms)})(-|$)")).selectExpr("array_join(slice(split(name, '[.]'), place + 1, 1000), '.') host").distinct()
