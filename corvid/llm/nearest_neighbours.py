"""Nearest neighbours by inner product: inverted lists scanned dimension by dimension.

Vectors are rotated at random, so that every block of columns says about as much as
any other. Within a probed list the inner products grow block by block, and after each
one a hypothesis test drops the candidates that can hardly still reach the query's
list of best ones. What is left is scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.components import hash_part
from corvid.llm.storage import stored
from corvid.llm.vectors import codebook, matrix, sampled, squared_distances, usable_vectors

LIST_ROWS = 1024
MOST_LISTS = 4096
BLOCKS = 4
#: Standard deviations below the expected partial product at which a candidate is dropped.
DOUBT = 3.0
SPARE = 6


class InvertedLists:
    """Centres, a random rotation, how many lists a query probes, and a sample that bounds a query's best products."""

    def __init__(self, sample: np.ndarray, rows: int, k: int, target_recall: float) -> None:
        self.centres = codebook(sample, min(MOST_LISTS, max(1, rows // LIST_ROWS)))
        self.rotation = np.linalg.qr(np.random.default_rng(11).standard_normal((sample.shape[1],) * 2))[0]
        self.sample, self.k = sample, k
        queries = sample[:: max(1, len(sample) // 256)]
        products = queries @ sample.T
        best = np.argsort(-products, axis=1)[:, 1 : k + 1]
        place = np.argsort(np.argsort(-(queries @ self.centres.T), axis=1), axis=1)
        needed = np.take_along_axis(place, self.list_of(sample)[best], axis=1)
        self.probes = int(np.quantile(needed, target_recall, method="higher")) + 1 if needed.size else 1

    def list_of(self, vectors: np.ndarray) -> np.ndarray:
        return squared_distances(vectors, self.centres).argmin(axis=1)

    def probed(self, queries: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """For each query its lists, best centre first, and a product that its k best candidates there reach.

        The bound is taken from the sample's members of these lists, with some to spare:
        the query itself may be one of them, and the scan may drop one by mistake.
        """
        enough = self.k + SPARE
        order = np.argsort(-(queries @ self.centres.T), axis=1, kind="stable")
        own = self.list_of(self.sample)
        held = np.bincount(own, minlength=len(self.centres))[order].cumsum(axis=1)
        probes = np.maximum(self.probes, (held < enough).sum(axis=1) + 1)
        inside = np.zeros(order.shape, dtype=bool)
        np.put_along_axis(inside, order, np.arange(order.shape[1]) < probes[:, None], axis=1)
        products = np.where(inside[:, own], queries @ self.sample.T, -np.inf)
        least = np.partition(products, -enough, axis=1)[:, -enough] if len(self.sample) >= enough else np.full(len(queries), -np.inf)
        return [row[:n] for row, n in zip(order, probes)], least


def scan(queries: np.ndarray, candidates: np.ndarray, least: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) whose inner product may reach the query's ``least``, after all blocks of columns."""
    q, c = queries @ rotation, candidates @ rotation
    dims, step = q.shape[1], -(-q.shape[1] // BLOCKS)
    spread = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    sums = q[:, :step] @ c[:, :step].T
    at, of, partial = *np.indices(sums.shape).reshape(2, -1), sums.ravel()
    for done in range(step, dims + step, step):
        share = min(done, dims) / dims
        slack = DOUBT * (share * (1 - share) / dims) ** 0.5 * spread[0][at] * spread[1][of] + 1e-9 * (1 + np.abs(least[at]))
        alive = ~(partial < least[at] * share - slack)
        at, of, partial = at[alive], of[alive], partial[alive]
        if done < dims:
            partial = partial + np.einsum("ij,ij->i", q[at, done : done + step], c[of, done : done + step])
    return at, of


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, target_recall: float = 0.97) -> DataFrame:
    """The ``k`` rows of largest inner product for each query row: (query_id, rank, vec_id, score).

    ``table``: vec_id, embedding; ``is_query`` marks the queries, and every row but the
    query's own is a candidate. Nearest first, ties to the smaller vec_id; a query gets
    fewer rows only if there are fewer candidates. Vectors that are null, zero or not
    finite take no part, nor do rows without vec_id. ``target_recall`` sets how many
    lists are probed, by a sample; scores are exact.
    """
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    rows = stored(usable_vectors(table.select("vec_id", "embedding").where("vec_id is not null")), "search-vectors")
    count = rows.count()
    if not count:
        return table.sparkSession.createDataFrame([], schema)
    lists = table.sparkSession.sparkContext.broadcast(InvertedLists(sampled(rows), count, k, target_recall))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = lists.value.list_of(matrix(batch.column("embedding")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], names=[*batch.schema.names, "list"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probed, least = lists.value.probed(matrix(batch.column("embedding")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least), pa.array(probed, pa.list_(pa.int64()))], names=[*batch.schema.names, "least", "lists"])

    def search(task: pa.Table) -> pa.Table:
        task = task.combine_chunks()
        asked = task.column("least").is_valid().to_numpy()
        vectors, ids = matrix(task.column("embedding")), task.column("vec_id").to_numpy()
        queries, candidates = np.flatnonzero(asked), np.flatnonzero(~asked)
        out = []
        for start in range(0, len(queries), 512):
            own = queries[start : start + 512]
            at, of = scan(vectors[own], vectors[candidates], task.column("least").to_numpy()[own], lists.value.rotation)
            at, of = own[at], candidates[of]
            at, of = at[ids[at] != ids[of]], of[ids[at] != ids[of]]
            score = (vectors[at] * vectors[of]).sum(axis=1)
            order = np.lexsort((ids[of], -score, at))
            at, of, score = at[order], of[order], score[order]
            best = np.arange(len(at)) - np.searchsorted(at, at, "left") < k
            out.append((ids[at[best]], ids[of[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    placed = rows.mapInArrow(place, "vec_id bigint, embedding array<float>, list bigint")
    sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / (2 * LIST_ROWS)).cast("int").alias("parts"))
    sizes = F.broadcast(stored(sizes, "search-lists"))  # one row for each of at most MOST_LISTS lists
    candidates = placed.join(sizes, "list").select("list", hash_part("vec_id").alias("part"), "vec_id", "embedding", F.lit(None).cast("double").alias("least"))
    asked = rows.where(is_query).mapInArrow(probe, "vec_id bigint, embedding array<float>, least double, lists array<bigint>")
    asked = asked.select(F.explode("lists").alias("list"), "vec_id", "embedding", "least").join(sizes, "list")
    asked = asked.select("list", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "vec_id", "embedding", "least")
    found = candidates.union(asked).groupBy("list", "part").applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
