"""Link analysis operators: page parsing, the link graph and PageRank.

A page dump is a DataFrame with a ``line`` column, one page per line. A page is
a distinct title; its links are those of every line carrying that title.
PageRank uses the update ``rank(v) = (1 - d) + d * sum(rank(u) / out(u))`` over
links u -> v, starting from 1/N, with ``out(u)`` counting every link of u,
repeats, self-links and links to missing pages included. Rank sent to a
missing page is lost, and the teleport term is not divided by N.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.functions.markup import any_first_case, meant_title, page_links, page_title
from corvid.session import checkpoint_dir, work_dir
from corvid.sources.text_files import rank_state_lines

DAMPING = 0.85


# ---------------------------------------------------------------- parsing

def page_titles(pages: DataFrame, keep: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """(keep..., title) for every line with a non-empty title."""
    keep = keep or []
    titled = pages.select(*keep, page_title(F.col(line_col)).alias("title"))
    return titled.where(F.col("title") != "")


def parse_pages(pages: DataFrame, keep: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """(keep..., title, links) for every titled line, links in order of appearance."""
    keep = keep or []
    parsed = pages.select(*keep, page_title(F.col(line_col)).alias("title"), page_links(F.col(line_col)).alias("links"))
    return parsed.where(F.col("title") != "")


def extract_links(pages: DataFrame, keep: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """(keep..., ordinal, title, link): one row per link of a titled line, 1-based order."""
    keep = keep or []
    parsed = parse_pages(pages, keep, line_col)
    exploded = parsed.select(*keep, "title", F.posexplode("links").alias("pos", "link"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("ordinal"), "title", "link")


def page_count(pages: DataFrame, line_col: str = "line") -> DataFrame:
    """One row (n): lines holding at least one character. Untitled and repeated lines count."""
    return pages.agg(F.count_if(F.length(F.col(line_col)) >= 1).cast("bigint").alias("n"))


def page_count_value(pages: DataFrame, line_col: str = "line") -> int:
    return int(page_count(pages, line_col).first()["n"])


def link_graph(parsed: DataFrame) -> DataFrame:
    """(title, links): one row per distinct title, all its links in byte order, repeats kept.

    The per-title lists are built by partial aggregation; a title repeated on
    many lines is merged in steps rather than row by row.
    """
    merged = parsed.groupBy("title").agg(F.flatten(F.collect_list("links")).alias("links"))
    return merged.select("title", F.sort_array("links").alias("links"))


def out_degree(graph: DataFrame) -> DataFrame:
    """(title, out_degree): number of link occurrences of each page."""
    return graph.select("title", F.size("links").cast("bigint").alias("out_degree"))


def graph_edges(graph: DataFrame) -> DataFrame:
    """(src, dst, out): one row per link occurrence, with the source's out-degree."""
    return graph.select(F.col("title").alias("src"), F.size("links").alias("out"), F.explode("links").alias("dst"))


def initial_ranks(vertices: DataFrame, n: int) -> DataFrame:
    """(title, rank): every page at 1/N; no pages (N = 0) gives no rows."""
    if n <= 0:
        return vertices.select("title", F.lit(None).cast("double").alias("rank")).where(F.lit(False))
    return vertices.select("title", (F.lit(1.0) / F.lit(float(n))).alias("rank"))


def rank_contributions(graph: DataFrame, ranks: DataFrame) -> DataFrame:
    """(src, dst, share): rank / out-degree sent along every link occurrence."""
    edges = graph_edges(graph)
    joined = edges.join(ranks.withColumnRenamed("title", "src"), "src", "inner")
    return joined.select("src", "dst", (F.col("rank") / F.col("out")).alias("share"))


def incoming_rank(contributions: DataFrame) -> DataFrame:
    """(title, mass): shares summed per link target, pages or not."""
    return contributions.groupBy(F.col("dst").alias("title")).agg(F.sum("share").alias("mass"))


def apply_damping(vertices: DataFrame, incoming: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(title, rank) = (1 - d) + d * mass for every page; targets that are not pages drop out."""
    joined = vertices.select("title").join(incoming, "title", "left")
    rank = F.lit(1.0 - damping) + F.lit(damping) * F.coalesce(F.col("mass"), F.lit(0.0))
    return joined.select("title", rank.alias("rank"))


def pagerank_step(graph: DataFrame, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One synchronous round over a (title, links) graph from (title, rank)."""
    return apply_damping(graph.select("title"), incoming_rank(rank_contributions(graph, ranks)), damping)


def dangling_links(graph: DataFrame) -> DataFrame:
    """(target, link_count, source_pages) for link texts that are no page title."""
    edges = graph_edges(graph)
    missing = edges.join(graph.select(F.col("title").alias("dst")), "dst", "left_anti")
    return missing.groupBy(F.col("dst").alias("target")).agg(
        F.count(F.lit(1)).alias("link_count"), F.count_distinct("src").alias("source_pages")
    )


def link_repairs(graph: DataFrame) -> DataFrame:
    """(target, page, link_count) for link texts that are no page title: the page each one means, or null.

    A link means the page with its cleaned text as title, the case of the first character
    aside; a page that is equal in case too goes first, then the first in byte order.
    """
    broken = dangling_links(graph).select("target", "link_count", meant_title(F.col("target")).alias("meant"))
    titles = graph.select("title", any_first_case(F.col("title")).alias("key"))
    found = broken.withColumn("key", any_first_case(F.col("meant"))).join(titles, "key", "left")
    best = F.min(F.when(F.col("title").isNotNull(), F.struct(F.col("title") != F.col("meant"), "title")))
    return found.groupBy("target", "link_count").agg(best["title"].alias("page")).select("target", "page", "link_count")


def repaired_graph(graph: DataFrame, repairs: DataFrame) -> DataFrame:
    """(title, links) with the pages that ``repairs`` (target, page) found in place of broken links."""
    links = graph.select("title", F.explode_outer("links").alias("target"))
    mended = links.join(repairs.where("page is not null").select("target", "page"), "target", "left")
    return mended.groupBy("title").agg(F.sort_array(F.collect_list(F.coalesce("page", "target"))).alias("links"))


# ---------------------------------------------------------------- iteration

@dataclass
class PreparedGraph:
    """A graph laid out for repeated rounds.

    ``vertices`` and ``cold_edges`` are hash-partitioned on the page title (and
    on ``src``) into the same number of partitions, so joining ranks to edges
    needs no shuffle in any round. Edges of hot sources, pages whose out-degree
    exceeds a fair share of one partition, are spread over all partitions by
    (src, dst) and meet their sources' ranks through a broadcast of those few
    ranks; the hot set is bounded by (edges / threshold) rows.
    """

    vertices: DataFrame
    adjacency: DataFrame
    cold_edges: DataFrame
    hot_edges: DataFrame
    hot_titles: list[str]
    partitions: int

    def release(self) -> None:
        for df in (self.vertices, self.adjacency, self.cold_edges, self.hot_edges):
            df.unpersist()


def prepare_graph(
    graph: DataFrame, partitions: int | None = None, hot_share: float = 0.25, edges_per_partition: int = 50_000
) -> PreparedGraph:
    """Weight and lay out the edges of a (title, links) graph for PageRank rounds.

    Each edge carries w = multiplicity / out(src); repeated links are merged.
    Links to titles that are not pages are dropped here: they carry rank nowhere.
    Unless given, the partition count grows with the link count (one per
    ``edges_per_partition``) up to the session's shuffle partitions, so small
    graphs do not pay for idle tasks in every round, and beyond them once a
    partition would hold 100 times as many links. A source is hot when its
    links exceed ``hot_share`` of an even partition; one small aggregate of
    the out-degrees finds the total and the largest degree, and the hot
    titles are listed only when that degree is over the threshold.
    """
    spark = graph.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    degree = F.size("links")
    stats = graph.agg(F.sum(degree).alias("total"), F.max(degree).alias("top")).first()
    total, top = int(stats["total"] or 0), int(stats["top"] or 0)
    if partitions is None:
        p = max(1, min(p, -(-total // edges_per_partition)), -(-total // (100 * edges_per_partition)))
    threshold = max(1, int(hot_share * total / p))
    hot = [r["title"] for r in graph.where(degree > threshold).select("title").collect()] if top > threshold else []
    adjacency = graph.select("title", "links").repartition(p, "title").persist()
    vertices = adjacency.select("title")
    edges = graph_edges(graph)
    to_pages = edges.join(graph.select(F.col("title").alias("dst")), "dst", "left_semi")
    weighted = to_pages.groupBy("src", "dst").agg((F.count(F.lit(1)) / F.first("out")).alias("w"))
    if hot:
        is_hot = F.col("src").isin(hot)
        cold = weighted.where(~is_hot).repartition(p, "src").persist()
        hot_edges = weighted.where(is_hot).repartition(p, "src", "dst").persist()
    else:
        cold = weighted.repartition(p, "src").persist()
        hot_edges = weighted.where(F.lit(False))
    return PreparedGraph(vertices, adjacency, cold, hot_edges, hot, p)


def co_partitioned_ranks(ranks: DataFrame, prepared: PreparedGraph) -> DataFrame:
    return ranks.repartition(prepared.partitions, "title")


def shares_sent(prepared: PreparedGraph, ranks: DataFrame) -> DataFrame:
    """(title, mass): what the pages of ``ranks`` send along their links, summed per target; undamped."""
    r = ranks.select(F.col("title").alias("src"), "rank")
    shares = prepared.cold_edges.join(r, "src", "inner").select("dst", (F.col("w") * F.col("rank")).alias("share"))
    if prepared.hot_titles:
        hot_ranks = r.where(F.col("src").isin(prepared.hot_titles))
        hot = prepared.hot_edges.join(F.broadcast(hot_ranks), "src", "inner")
        shares = shares.unionByName(hot.select("dst", (F.col("w") * F.col("rank")).alias("share")))
    return shares.groupBy(F.col("dst").alias("title")).agg(F.sum("share").alias("mass"))


def run_round(prepared: PreparedGraph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One round on a prepared graph; ``ranks`` must be partitioned like the vertices."""
    return apply_damping(prepared.vertices, shares_sent(prepared, ranks), damping)


def pass_on_changes(
    prepared: PreparedGraph, ranks: DataFrame, bound: float, max_rounds: int, damping: float = DAMPING, check_every: int = 5, on_round=None
) -> tuple[DataFrame, int]:
    """(ranks, rounds run) after up to ``max_rounds`` rounds in which only pages whose rank still changes send anything.

    The first round is a full one and tells how much every rank changes. After that a page
    sends its change on once it exceeds ``bound`` and keeps smaller ones until they add up,
    so a round's work follows the number of pages that still move. It ends early when none does.

    Every rank is within ``bound`` / (1 - damping), relative, of what full rounds give: changes
    held back reach other pages along the same paths as the constant 1 - damping, of which
    ranks are the sum. That holds after any number of rounds and for the fixed point.

    Each round's changes are a small table in the shared work folder, so lineage stays short.
    ``on_round(sent)`` sees the (title, rank) changes sent in each later round.
    """
    spark = prepared.vertices.sparkSession
    folder = work_dir(spark, "rank-changes")

    def changes(i: int) -> DataFrame:
        return spark.read.schema("title string, rank double").parquet(os.path.join(folder, f"round={i}"))

    large = F.abs("rank") > bound
    with shuffle_partitions(spark, prepared.partitions):
        start = co_partitioned_ranks(ranks, prepared).checkpoint(eager=True)
        after = run_round(prepared, start, damping).join(start.withColumnRenamed("rank", "old"), "title")
        after.select("title", (F.col("rank") - F.col("old")).alias("rank")).where("rank <> 0").write.parquet(os.path.join(folder, "round=1"))
        done = 1
        while done < max_rounds:
            if (done - 1) % check_every == 0 and not changes(done).where(large).limit(1).count():
                break
            sent = co_partitioned_ranks(changes(done).where(large), prepared)
            if on_round is not None:
                on_round(sent)
            arrived = shares_sent(prepared, sent).select("title", (F.col("mass") * damping).alias("rank"))
            left = changes(done).where(~large).union(arrived).groupBy("title").agg(F.sum("rank").alias("rank"))
            done += 1
            left.write.parquet(os.path.join(folder, f"round={done}"))
        # A change counts in the round that sends it on, and the last ones as they are.
        every = spark.read.schema("title string, rank double, round int").parquet(folder)
        counted = every.where(large | (F.col("round") == done)).select("title", "rank")
        return start.union(counted).groupBy("title").agg(F.sum("rank").alias("rank")).checkpoint(eager=True), done


def iterate_pagerank(
    prepared: PreparedGraph,
    ranks: DataFrame,
    rounds: int,
    damping: float = DAMPING,
    on_round=None,
    until: float | None = None,
    state_dir: str | None = None,
    first_round: int = 0,
    check_every: int = 1,
) -> tuple[DataFrame, int]:
    """Run up to ``rounds`` rounds; returns (final ranks, rounds run).

    Every round's ranks are checkpointed to the session's reliable checkpoint
    folder, so lineage is one round long and a lost executor costs at most one
    round. With ``state_dir`` the round's ``title<TAB>rank#####links`` state is
    also written to ``state_dir/iteration-<n>``. ``on_round(i, ranks)`` sees each round's
    stored ranks. With ``until``, iteration stops after the first checked
    round moving no rank by more than ``until``; rounds are checked every
    ``check_every`` rounds, each check being one more small job.
    """
    spark = prepared.vertices.sparkSession
    checkpoint_dir(spark)
    with shuffle_partitions(spark, prepared.partitions):
        return _iterate(prepared, ranks, rounds, damping, on_round, until, state_dir, first_round, check_every)


@contextmanager
def shuffle_partitions(spark, n: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n`` and adaptive execution off.

    The per-round aggregation then shuffles into the graph's own partitioning,
    so the vertices and edges it meets are never reshuffled. The rounds need
    no runtime re-planning (the layout is fixed and hot sources are split
    explicitly), and without it a round runs as one job instead of one job
    per stage. Both settings are restored afterwards.
    """
    settings = {"spark.sql.shuffle.partitions": str(n), "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _iterate(prepared, ranks, rounds, damping, on_round, until, state_dir, first_round, check_every):
    current = co_partitioned_ranks(ranks, prepared)
    done = 0
    for i in range(1, rounds + 1):
        nxt = run_round(prepared, current, damping).checkpoint(eager=True)
        if state_dir is not None:
            path = os.path.join(state_dir, f"iteration-{first_round + i}")
            state = nxt.join(prepared.adjacency, "title", "inner").select("title", "rank", "links")
            rank_state_lines(state).write.mode("errorifexists").text(path)
        done = i
        if on_round is not None:
            on_round(i, nxt)
        if until is not None and i % check_every == 0:
            moved = nxt.join(current.withColumnRenamed("rank", "old"), "title", "inner").agg(
                F.max(F.abs(F.col("rank") - F.col("old"))).alias("d")
            ).first()["d"]
            current = nxt
            if moved is None or moved <= until:
                break
        else:
            current = nxt
    return current, done


def settle_pagerank(prepared: PreparedGraph, ranks: DataFrame, max_change: float = 1e-7, damping: float = DAMPING, max_rounds: int = 1000) -> DataFrame:
    """Go on from ``ranks`` until no page has a change of more than ``max_change`` to pass on.

    Every rank is then within max_change / (1 - damping), relative, of the fixed point.
    Raises RuntimeError if ranks still change after ``max_rounds``.
    """
    settled, done = pass_on_changes(prepared, ranks, max_change, max_rounds, damping)
    if done >= max_rounds:
        raise RuntimeError(f"ranks still changed by more than {max_change} after {max_rounds} rounds")
    return settled


def rank_positions(ranks: DataFrame) -> list[Column]:
    """The ranking order: rank descending (NaN first), then title in byte order."""
    return [F.desc("rank"), F.asc("title")]
