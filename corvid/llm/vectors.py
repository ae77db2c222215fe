"""Embedding columns as NumPy matrices, samples of them, and codebooks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Codebooks are fitted on at most this many vectors; everything is indexed with them.
SAMPLE_ROWS = 8192


def usable_vectors(table: DataFrame) -> DataFrame:
    """``table`` without vectors that have no direction: null, zero, or with null or non-finite components.

    Vectors of another length than most are left out too.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    usual = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size("embedding") == (usual["n"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def sampled(table: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """At most ``rows`` vectors, the same in every run, as a matrix."""
    taken = table.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(rows).toArrow()
    return matrix(taken.column("embedding")) if taken.num_rows else np.zeros((0, 1))


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by k-means; fewer than ``size`` if there are not that many different points."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(7).permutation(len(centres))[:size]]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1), 0)
