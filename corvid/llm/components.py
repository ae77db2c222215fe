"""Connected components of a distributed edge list, and links within groups of any size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.session import checkpoint_dir

EDGES = "a bigint, b bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node that it reaches: (node, component).

    Each round hangs all larger neighbours of a node on the smallest one it knows,
    then all smaller ones, until only stars around the smallest nodes are left; the
    number of rounds grows with the logarithm of the longest path. A round is
    checkpointed, minima are combined before each shuffle, and no node's neighbours
    are gathered in one place. Self-links and repeated edges are allowed.
    """
    checkpoint_dir(edges.sparkSession)
    stars = edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct().checkpoint()
    known = None
    while True:
        size = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == known:
            return stars.selectExpr("a node", "b component").union(stars.selectExpr("b node", "b component").distinct())
        known = size
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").selectExpr("b a", "low b").where("a <> b").distinct()
        below = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(below, "a").selectExpr("stack(2, a, low, b, low) as (a, b)")
        stars = small.where("a <> b").distinct().checkpoint()


def join_roots(parent: np.ndarray, one: int, others: np.ndarray) -> None:
    """Put ``one`` and ``others`` in one set; ``parent`` holds each node's root."""
    roots = np.unique(np.append(parent[others], parent[one]))
    if len(roots) > 1:
        parent[np.isin(parent, roots)] = roots[0]


def links_within(members: DataFrame, compare: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Edges (a, b) that connect exactly the linked members of each group, without listing its pairs.

    ``members``: (grp, member, parts, part, ...), as numbered_parts gives them. Every two
    parts of a group meet in a task of their own, so no task holds more than two parts
    however large a group is. ``compare(table)``
    returns a function of (i, others) that tells which of the rows ``others`` link to
    row i; rows that are already connected are not asked about. Each task returns one
    edge a member at most.
    """

    def connect(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids = rows.column("member").to_numpy()
        rows = rows.take(pa.array(np.argsort(ids)))
        ids = np.sort(ids)
        parent, linked = np.arange(len(ids)), compare(rows)
        for i in range(len(ids) - 1):
            others = np.flatnonzero(parent[i + 1 :] != parent[i]) + i + 1
            if len(others):
                join_roots(parent, i, others[linked(i, others)])
        hung = np.flatnonzero(parent != np.arange(len(ids)))
        return pa.table({"a": ids[hung], "b": ids[parent[hung]]})

    return meetings(members).groupBy("grp", "low", "high").applyInArrow(connect, EDGES)


def hash_part(column: str) -> Column:
    """The part, from 0 to ``parts`` - 1, that a row's hash puts it in."""
    return F.pmod(F.xxhash64(column), F.col("parts")).cast("int")


def numbered_parts(members: DataFrame, most: int) -> DataFrame:
    """Members (grp, member, ...) with the number of parts of their group, one for every ``most`` members, and their own part."""
    sizes = members.groupBy("grp").agg(F.ceil(F.count("*") / most).cast("int").alias("parts"))
    return members.join(sizes, "grp").withColumn("part", hash_part("member"))


def meetings(members: DataFrame) -> DataFrame:
    """Members with numbered parts, once for each pair of parts (low, high) in which they meet others of their group."""
    met = members.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    return met.select("*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).drop("other", "parts")
