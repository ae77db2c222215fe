"""Near-duplicate vectors through an inverted multi-index.

Each half of the unit vectors has a codebook of its own; the pairs of centres form a
grid of cells far finer than one codebook could give. A vector visits the cells
nearest to it, in the order of the summed distances of both halves, as many as a
partner at the threshold needs to be met with the target recall. Candidates of the
same label are then compared in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.components import connected_components, join_roots, meetings, numbered_parts
from corvid.llm.storage import stored
from corvid.llm.vectors import codebook, matrix, sampled, squared_distances, usable_vectors

CELL_ROWS = 64
MOST_CENTRES = 256


class MultiIndex:
    """Two codebooks, and how many cells a vector visits."""

    def __init__(self, sample: np.ndarray, rows: int, threshold: float, target_recall: float) -> None:
        units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.half = units.shape[1] // 2
        size = min(MOST_CENTRES, max(1, round((rows / CELL_ROWS) ** 0.5)))
        self.books = [codebook(part, size) for part in self.halves(units)]
        self.visits = 1
        # Partners at the threshold, in random directions, tell how far the traversal must go.
        noise = np.random.default_rng(3).standard_normal(units.shape)
        noise -= (noise * units).sum(axis=1, keepdims=True) * units
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        partners = self.cells(threshold * units + (1 - threshold**2) ** 0.5 * noise, 1)[:, 0]
        order = self.cells(units, 64)
        found = (order == partners[:, None]).cumsum(axis=1).astype(bool).mean(axis=0)
        self.visits = int(np.searchsorted(found, min(target_recall, found[-1]))) + 1

    def halves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return units[:, : self.half], units[:, self.half :]

    def cells(self, units: np.ndarray, count: int | None = None) -> np.ndarray:
        """For each vector, the nearest cells in order of the summed distances of both halves.

        The n-th best cell has at most the n-th best centre of either half, so only the
        corner of the grid up to there takes part.
        """
        count = self.visits if count is None else count
        distances = [squared_distances(part, book) for part, book in zip(self.halves(units), self.books)]
        nearest = [np.argsort(d, axis=1, kind="stable")[:, :count] for d in distances]
        first, second = (np.take_along_axis(d, n, axis=1) for d, n in zip(distances, nearest))
        sums = (first[:, :, None] + second[:, None, :]).reshape(len(units), -1)
        best = np.argsort(sums, axis=1, kind="stable")[:, :count]
        one, other = np.divmod(best, second.shape[1])
        return np.take_along_axis(nearest[0], one, axis=1) * len(self.books[1]) + np.take_along_axis(nearest[1], other, axis=1)


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.98, target_recall: float = 0.995) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``threshold``: (vec_id, n_links, component_id, kept).

    ``table``: vec_id, embedding, label (an integer); one row comes back for each row.
    n_links counts the other rows linked directly, component_id is the smallest vec_id
    reachable, and kept marks the row that has it. Vectors that are null, zero or not
    finite, and those without label, are linked with nothing. Every found link is
    checked exactly; about 1 in 200 links at the very threshold may be missed, fewer above it.
    """
    rows = table.select("vec_id", "embedding", F.col("label").cast("bigint"))
    usable = usable_vectors(rows.where("label is not null"))
    same = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    same = stored(same.withColumn("set_id", F.xxhash64("label", "embedding")), "vector-classes")
    count = same.count()
    alone = rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return alone
    index = table.sparkSession.sparkContext.broadcast(MultiIndex(sampled(same), count, threshold, target_recall))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = matrix(batch.column("embedding"))
            cells = index.value.cells(units / np.linalg.norm(units, axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int64()))], names=[*batch.schema.names, "cells"])

    placed = same.select("label", F.col("set_id").alias("member"), "copies", "embedding").mapInArrow(visit, "label bigint, member bigint, copies bigint, embedding array<float>, cells array<bigint>")
    visits = placed.withColumn("cell", F.explode("cells")).withColumn("grp", F.struct("label", "cell"))

    def compare(task: pa.Table) -> pa.Table:
        task = task.combine_chunks().sort_by("member")
        ids, part, cell = (task.column(c).to_numpy() for c in ("member", "part", "cell"))
        copies, cells = task.column("copies").to_numpy(), matrix(task.column("cells")).astype(np.int64)
        units = matrix(task.column("embedding"))
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        links, parent, one_part = np.zeros(len(ids), np.int64), np.arange(len(ids)), task.column("low")[0] == task.column("high")[0]
        here = cell[0]
        for i in range(len(ids) - 1):
            rest = slice(i + 1, None)
            near = units[rest] @ units[i] >= threshold
            if not near.any():
                continue
            join_roots(parent, i, np.flatnonzero(near) + i + 1)
            # A pair may meet in several cells; it counts in the smallest one.
            shared = np.isin(cells[rest], cells[i]) & near[:, None]
            first = np.where(shared, cells[rest], np.iinfo(np.int64).max).min(axis=1) == here
            counted = near & first & (one_part | (part[rest] != part[i]))
            links[i] += copies[rest][counted].sum()
            links[rest][counted] += copies[i]
        return pa.table({"a": ids, "b": ids[parent], "n": links})

    met = stored(meetings(numbered_parts(visits, 256)).groupBy("grp", "low", "high").applyInArrow(compare, "a bigint, b bigint, n bigint"), "vector-links")
    components = connected_components(met.select("a", "b")).withColumnRenamed("node", "set_id")
    found = same.join(met.groupBy(F.col("a").alias("set_id")).agg(F.sum("n").alias("n")), "set_id", "left").join(components, "set_id", "left")
    found = found.select("label", "embedding", "first_id", F.coalesce("component", "set_id").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    smallest = found.groupBy("component").agg(F.min("first_id").alias("smallest"))
    found = found.join(smallest, "component").select("label", "embedding", "n", "smallest")
    result = rows.join(found, ["label", "embedding"], "left")
    component = F.coalesce("smallest", "vec_id")
    return result.select("vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
