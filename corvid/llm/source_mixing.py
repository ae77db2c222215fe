"""Mixing of sources to target weights: capped water-filling, then seeded whole and fractional repetitions.

A source may be repeated a few times at most. Weight that such a cap leaves over goes
to the other sources in proportion until no target is above its cap. A source is then
taken as often as its target holds it whole, and a seeded sample of its documents
fills the fraction that is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents above this share of their source are sampled one by one; a source has fewer than a hundred.
LARGE_SHARE = 0.01


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: float) -> DataFrame:
    """Water-filled targets of sources (source, source_size): adds target, in the unit of the sizes.

    ``weights`` go to the sources in code-point order, null last, and repeat. There
    is one row a source here, so ordering them all in one task is cheap.
    """
    every = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(every) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    levels = capped.withColumn("level", (total - before) / still).withColumn("place", F.row_number().over(filling))
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level"))
    level = F.min(open_level).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))["level"]
    return levels.select("source", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def _picked(order: Column, quota: Column) -> Column:
    """Of (draw, size) structs in their order, the draws of those that still fit into ``quota``."""
    start = F.struct(F.lit(0).cast("double").alias("sum"), F.array().cast("array<bigint>").alias("draws"))

    def step(state: Column, doc: Column) -> Column:
        total = state["sum"] + doc["size"]
        taken = F.struct(total.alias("sum"), F.concat(state["draws"], F.array(doc["draw"])).alias("draws"))
        return F.when(total <= quota, taken).otherwise(state)

    return F.aggregate(order, start, step)


def mixing_plan(sized: DataFrame, weights: Sequence[float], most_epochs: float) -> DataFrame:
    """One row a source that settles every document: whole epochs, drawn large documents, and the cut of the others' draws.

    ``sized``: (source, size, draw), draw being a seeded random bigint.
    """
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(epochs)).withColumn("part", epochs - F.col("whole"))
    plan = sources.withColumn("large", F.col("source_size") * LARGE_SHARE)
    plan = stored(plan, "mixing-targets")

    same = F.col("source").eqNullSafe(F.col("of"))
    known = plan.select(F.col("source").alias("of"), "part", "large", (F.col("part") * F.col("source_size")).alias("wanted"))
    docs = sized.where("size > 0").join(F.broadcast(known) if plan.count() <= 1 << 16 else known, same)
    large = docs.where("size > large").groupBy("source").agg(F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("docs"), F.first("part").alias("part"))
    # A source without repeated rows has under 1 / LARGE_SHARE large documents, whatever its size.
    quota = F.aggregate("docs", F.lit(0.0), lambda total, doc: total + doc["size"]) * F.col("part")
    large = large.select(F.col("source").alias("of"), _picked(F.col("docs"), quota).alias("drawn"))

    # The other documents fill the rest in the order of their draws. Sums of 4096 slices of
    # the draws find the slice in which a source is full; only that one is then ordered.
    small = docs.where("size <= large").withColumn("slice", F.shiftright("draw", 52))
    slices = small.groupBy("source", "slice").agg(F.sum("size").alias("size"), F.first("wanted").alias("wanted"))
    slices = slices.join(large, same, "left").withColumn("wanted", F.col("wanted") - F.coalesce("drawn.sum", F.lit(0.0))).drop("of", "drawn")
    upto = Window.partitionBy("source").orderBy("slice")
    slices = slices.withColumn("before", F.sum("size").over(upto) - F.col("size"))
    last = slices.where("before < wanted").groupBy("source").agg(F.max(F.struct("slice", "before", "wanted")).alias("last"))
    last = last.select(F.col("source").alias("of"), "last.*").withColumnRenamed("slice", "last_slice")
    edge = small.drop("of", "wanted").join(last, same & (F.col("slice") == F.col("last_slice")))
    edge = edge.groupBy("source", "draw", "before", "wanted").agg(F.sum("size").alias("size"))
    within = F.sum("size").over(Window.partitionBy("source").orderBy("draw")) + F.col("before")
    cut = edge.withColumn("short", F.col("wanted") - within).where("short >= -size / 2").groupBy("source").agg(F.max("draw").alias("cut"))
    slice_start = F.shiftleft(F.col("last_slice"), 52) - 1
    cuts = last.select("of", slice_start.alias("floor")).join(cut, F.col("of").eqNullSafe(F.col("source")), "left").select("of", F.coalesce("cut", "floor").alias("cut"))

    plan = plan.join(large, same, "left").drop("of").join(cuts, same, "left").drop("of")
    return plan.select("source", "source_size", "target", "whole", "large", "cut", F.coalesce("drawn.draws", F.array().cast("array<bigint>")).alias("drawn"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: float = 3, seed: int = 17) -> DataFrame:
    """How often a mix takes each document so that every source comes near its target share of all words.

    ``docs`` needs doc_id, text and source. Returns all of its columns with size (words
    of the text; null has none), source_size, target (words, of the document's source)
    and repeats (0 to ``most_epochs``, rounded up). Reruns with the same seed agree,
    in any partitioning; equal rows are taken alike. A null source is a source of its own,
    and texts without words are taken with the whole epochs only.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "repeats")]
    # All columns of the documents travel in one, so that their names meet no others.
    document = F.struct(*(F.col(c) for c in kept)).alias("document")
    sized = docs.select(document, "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), F.col("doc_id"), "text").alias("draw"))
    plan = mixing_plan(stored(sized.select("source", "size", "draw"), "mixing-sizes"), weights, most_epochs)
    plan = stored(plan.withColumnRenamed("source", "of"), "mixing-plan")
    picked = F.when(F.col("size") > F.col("large"), F.array_contains("drawn", F.col("draw"))).otherwise((F.col("size") > 0) & (F.col("draw") <= F.coalesce("cut", F.lit(-(1 << 63)))))
    joined = sized.join(F.broadcast(plan) if plan.count() <= 1 << 16 else plan, F.col("source").eqNullSafe(F.col("of")))
    return joined.select("document.*", "size", "source_size", "target", (F.col("whole") + picked.cast("bigint")).alias("repeats"))
