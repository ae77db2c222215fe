"""Link analysis jobs: the wiki link graph, PageRank and stored rank states.

A wiki dump is the ``wiki_pages`` table, one page per line. Titles come from
the first ``<title>..</title>`` pair, trimmed of characters up to U+0020; links
are the ``[[..]]`` spans of the whole line. N, the starting denominator, counts
every non-empty line, so untitled and repeated lines make it exceed the page count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.markup import page_title, without_tags
from corvid.operators import graph as G
from corvid.operators import text as T
from corvid.operators.text import number_by
from corvid.session import checkpoint_dir, work_dir
from corvid.sources.tables import read_table, spread
from corvid.sources.text_files import (
    adjacency_lines,
    parse_adjacency,
    parse_rank_state,
    rank_state_lines,
    read_lines,
    score_lines,
    stored_rounds,
)

ROUNDS = 10
# Query terms used when a search of the wiki is given none.
DEFAULT_WIKI_TERMS = ["Portal", "Category", "List"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir if out_dir else work_dir(spark, name)


def wiki_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "wiki_pages").select("line_id", "line"))


# ---------------------------------------------------------------- graph building

def page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, title) of every dump line with a usable title."""
    return G.page_titles(wiki_pages(spark, tables_dir), ["line_id"])


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, ordinal, title, link): every link of every titled line, in order."""
    return G.extract_links(wiki_pages(spark, tables_dir), ["line_id"])


def page_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row (n) of non-empty dump lines; also stored as a ``TotalPages<TAB>n`` line."""
    counted = G.page_count(wiki_pages(spark, tables_dir))
    path = _out(spark, out_dir, "page_count")
    counted.select(F.concat(F.lit("TotalPages\t"), F.col("n").cast("string")).alias("value")).coalesce(1).write.mode("errorifexists").text(path)
    back = read_lines(spark, path)
    return back.select(F.substring_index("line", "\t", -1).cast("bigint").alias("n"))


def dump_graph(pages: DataFrame) -> DataFrame:
    """(title, links) of a dump: one row per distinct title, links in byte order."""
    return G.link_graph(G.parse_pages(pages))


def link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump_graph(wiki_pages(spark, tables_dir))


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.out_degree(link_graph(spark, tables_dir))


def initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = wiki_pages(spark, tables_dir)
    return G.initial_ranks(dump_graph(pages).select("title"), G.page_count_value(pages))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, dst, share) of the first round: (1/N) / out(src) per link occurrence."""
    pages = wiki_pages(spark, tables_dir)
    graph = dump_graph(pages)
    ranks = G.initial_ranks(graph.select("title"), G.page_count_value(pages))
    return G.rank_contributions(graph, ranks)


def incoming_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.incoming_rank(rank_contributions(spark, tables_dir))


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, rank) after one round from the initial ranks."""
    pages = wiki_pages(spark, tables_dir)
    graph = dump_graph(pages)
    ranks = G.initial_ranks(graph.select("title"), G.page_count_value(pages))
    return G.pagerank_step(graph, ranks)


def dangling_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.dangling_links(link_graph(spark, tables_dir))


def link_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(target, page, link_count): the page that each broken link means, null if there is none.

    Stores them as ``<out_dir>/repairs`` and the link graph with these pages in place of the
    broken links as ``<out_dir>/graph`` (title, links).
    """
    out = _out(spark, out_dir, "link_repair")
    graph = stored_graph(wiki_pages(spark, tables_dir))
    G.link_repairs(graph).write.mode("errorifexists").parquet(os.path.join(out, "repairs"))
    repairs = spark.read.parquet(os.path.join(out, "repairs"))
    G.repaired_graph(graph, repairs).write.mode("errorifexists").parquet(os.path.join(out, "graph"))
    return repairs


def html_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page_id, title) of shared web pages, with the dump's title rule."""
    pages = read_table(spark, tables_dir, "pages").where(F.col("html").isNotNull())
    return G.page_titles(pages, ["page_id"], "html")


# ---------------------------------------------------------------- PageRank runs

def ranked(ranks: DataFrame) -> DataFrame:
    """(title, rank, position): position 1 is the highest rank, ties by title."""
    return number_by(ranks, G.rank_positions(ranks)).select("title", "rank", "position")


def write_ranking(ranking: DataFrame, path: str) -> None:
    """``title<TAB>rank`` lines in position order."""
    ranking.orderBy("position").select(score_lines(ranking, "title", "rank").alias("value")).write.mode("errorifexists").text(path)


def stored_graph(pages: DataFrame) -> DataFrame:
    """The link graph of a dump, parsed once and checkpointed for the steps that read it again."""
    checkpoint_dir(pages.sparkSession)
    return dump_graph(pages).checkpoint(eager=True)


def run_pagerank(
    graph: DataFrame,
    n: int,
    rounds: int = ROUNDS,
    damping: float = G.DAMPING,
    state_dir: str | None = None,
    until: float | None = None,
    on_round=None,
) -> tuple[DataFrame, int]:
    """(ranks, rounds run) of a (title, links) graph, starting every page at 1/N."""
    prepared = G.prepare_graph(graph)
    start = G.initial_ranks(prepared.vertices, n)
    try:
        return G.iterate_pagerank(prepared, start, rounds, damping, on_round, until, state_dir)
    finally:
        # the final ranks are read from stored rounds, not from these caches
        prepared.release()


def pagerank_of_dump(pages: DataFrame, out_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Full PageRank program over a page dump with stored intermediate results.

    Writes under ``out_dir``: ``graph`` (``title<TAB>a*#*#*#b``), ``page_count``
    (``TotalPages<TAB>N``), ``rounds/iteration-i`` (``title<TAB>rank#####links``)
    and ``ranking`` (``title<TAB>rank`` in position order). Returns the
    stored (title, rank, position) ranking.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    n = G.page_count_value(pages)
    spark.createDataFrame([(f"TotalPages\t{n}",)], "value string").coalesce(1).write.mode("errorifexists").text(os.path.join(out_dir, "page_count"))
    graph = stored_graph(pages)
    adjacency_lines(graph).write.mode("errorifexists").text(os.path.join(out_dir, "graph"))
    final, _ = run_pagerank(graph, n, rounds, state_dir=os.path.join(out_dir, "rounds"))
    ranking_path = os.path.join(out_dir, "ranking-table")
    ranked(final).write.mode("errorifexists").parquet(ranking_path)
    stored = spark.read.parquet(ranking_path)
    write_ranking(stored, os.path.join(out_dir, "ranking"))
    return stored


def pagerank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(title, rank, position) of the wiki dump after ten rounds, with stored steps."""
    return pagerank_of_dump(wiki_pages(spark, tables_dir), _out(spark, out_dir, "pagerank"))


def pagerank_iterations(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """(round, title, rank) for rounds 1..10 of the wiki dump."""
    pages = wiki_pages(spark, tables_dir)
    kept: list[DataFrame] = []
    run_pagerank(stored_graph(pages), G.page_count_value(pages), rounds, on_round=lambda i, r: kept.append(r.select(F.lit(i).alias("round"), "title", "rank")))
    out = kept[0]
    for df in kept[1:]:
        out = out.unionByName(df)
    return out


def top_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """(title, rank, position) of the ``k`` highest-ranked pages after ten rounds."""
    pages = wiki_pages(spark, tables_dir)
    final, _ = run_pagerank(stored_graph(pages), G.page_count_value(pages))
    top = final.orderBy(*G.rank_positions(final)).limit(k)
    w = Window.orderBy(*G.rank_positions(top))
    return top.select("title", "rank", F.row_number().over(w).cast("int").alias("position"))


def pagerank_converged(spark: SparkSession, tables_dir: str, tolerance: float = 1e-10, max_rounds: int = 200) -> DataFrame:
    """(title, rank, rounds, position): rounds until no rank moves more than ``tolerance``."""
    pages = wiki_pages(spark, tables_dir)
    final, done = run_pagerank(stored_graph(pages), G.page_count_value(pages), max_rounds, until=tolerance)
    return ranked(final).select("title", "rank", F.lit(done).cast("int").alias("rounds"), "position")


def approx_pagerank(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS, within: float = 0.01) -> DataFrame:
    """(title, rank), each rank within ``within`` (relative) of that of ``pagerank``.

    After the first round only pages whose rank still changes noticeably send shares; most
    have no links to them or settle early.
    """
    pages = wiki_pages(spark, tables_dir)
    prepared = G.prepare_graph(stored_graph(pages))
    try:
        start = G.initial_ranks(prepared.vertices, G.page_count_value(pages))
        return G.pass_on_changes(prepared, start, within * (1 - G.DAMPING), rounds, check_every=rounds)[0]
    finally:
        prepared.release()


def rank_changes(spark: SparkSession, tables_dir: str, dump: str | None = None) -> DataFrame:
    """(title, rank_before, rank_now, growth): page ranks with and without the rows of ``dump``, by default the last one.

    Both rankings cover the dumps before it as well. New pages have neither an earlier rank nor growth.
    """
    pages = read_table(spark, tables_dir, "wiki_pages").select("dump", "line")
    dump = pages.agg(F.max("dump")).first()[0] if dump is None else dump

    def ranks(rows: DataFrame, name: str) -> DataFrame:
        rows = spread(rows)
        return run_pagerank(stored_graph(rows), G.page_count_value(rows))[0].select("title", F.col("rank").alias(name))

    before = ranks(pages.where(F.col("dump") < F.lit(dump)), "rank_before")
    now = ranks(pages.where(F.col("dump") <= F.lit(dump)), "rank_now")
    both = now.join(before, "title", "left")
    return both.select("title", "rank_before", "rank_now", (F.col("rank_now") / F.col("rank_before")).alias("growth"))


def wiki_search(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """(title, score, rank) of the wiki pages that hold any of ``terms``: their TF-IDF score and their PageRank.

    A page's text is that of all lines with its title, without tags. Only the terms asked for are counted.
    """
    pages = wiki_pages(spark, tables_dir)
    graph = stored_graph(pages)
    texts = G.page_titles(pages, ["line"]).select(F.col("title").alias("doc_id"), without_tags(F.col("line")).alias("line"))
    counts = T.match_terms(T.doc_word_count(texts), DEFAULT_WIKI_TERMS if terms is None else terms)
    scores = T.sum_weights(T.weight_terms(counts, graph.count(), store=False))
    ranks, _ = run_pagerank(graph, G.page_count_value(pages))
    return scores.withColumnRenamed("doc_id", "title").join(ranks, "title").select("title", "score", "rank")


# ---------------------------------------------------------------- stored states

def stored_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rank-state lines, exact repeats of a line within an iteration kept once."""
    return read_table(spark, tables_dir, "rank_state").distinct()


def rank_state_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(iteration, title, rank, links) of every stored rank-state line."""
    return parse_rank_state(stored_states(spark, tables_dir), keep=["iteration"])


def last_state(spark: SparkSession, tables_dir: str, max_iteration: int | None = None) -> tuple[DataFrame, int | None]:
    """The parsed lines of the highest stored iteration (at most ``max_iteration``)."""
    states = stored_states(spark, tables_dir)
    if max_iteration is not None:
        states = states.where(F.col("iteration") <= max_iteration)
    k = states.agg(F.max("iteration")).first()[0]
    if k is None:
        return parse_rank_state(states.where(F.lit(False))), None
    return parse_rank_state(states.where(F.col("iteration") == k)), int(k)


def sort_ranks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(title, rank, position) of the last stored state, also written as ranked text."""
    state, _ = last_state(spark, tables_dir)
    path = _out(spark, out_dir, "sort_ranks")
    ranked(state.select("title", "rank")).write.mode("errorifexists").parquet(path + "-table")
    stored = spark.read.parquet(path + "-table")
    write_ranking(stored, path)
    return stored


def finish_rounds(state: DataFrame, done: int, rounds: int, out_dir: str) -> DataFrame:
    """Go on from a (title, rank, links) state after round ``done`` up to round ``rounds``.

    Stores the new rounds under ``<out_dir>/rounds`` and the final ranking as table and
    text; returns the stored (title, rank, position).
    """
    spark = state.sparkSession
    checkpoint_dir(spark)
    state = state.select("title", "rank", "links").checkpoint(eager=True)
    prepared = G.prepare_graph(state.select("title", "links"))
    final, _ = G.iterate_pagerank(prepared, state.select("title", "rank"), rounds - done, state_dir=os.path.join(out_dir, "rounds"), first_round=done)
    prepared.release()
    ranking_path = os.path.join(out_dir, "ranking-table")
    ranked(final).write.mode("errorifexists").parquet(ranking_path)
    stored = spark.read.parquet(ranking_path)
    write_ranking(stored, os.path.join(out_dir, "ranking"))
    return stored


def pagerank_resume(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Finish an interrupted run from its last stored round k: rounds k+1..10.

    Pages are the titles of the stored state with their ranks and links; new
    rounds are stored in the same text form, then the final ranking.
    """
    state, k = last_state(spark, tables_dir, rounds)
    return finish_rounds(state, k or 0, rounds, _out(spark, out_dir, "pagerank_resume"))


def continue_rounds(spark: SparkSession, rounds_dir: str, out_dir: str, rounds: int) -> DataFrame:
    """Continue a run from the rounds it stored in ``rounds_dir``, up to round ``rounds``.

    Starts at the last round that was stored completely. New rounds go to
    ``<out_dir>/rounds``, from where they can be continued as well. Returns (title, rank, position).
    """
    complete = [i for i in stored_rounds(spark, rounds_dir) if i <= rounds]
    if not complete:
        raise ValueError(f"no complete round up to {rounds} in {rounds_dir}")
    state = parse_rank_state(read_lines(spark, os.path.join(rounds_dir, f"iteration-{complete[-1]}")))
    return finish_rounds(state, complete[-1], rounds, out_dir)


def pagerank_continue(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rounds: int = 2 * ROUNDS) -> DataFrame:
    """(title, rank) after twenty rounds: a stored run of ten, continued from what it stored."""
    out = _out(spark, out_dir, "pagerank_continue")
    pagerank_of_dump(wiki_pages(spark, tables_dir), os.path.join(out, "first"))
    return continue_rounds(spark, os.path.join(out, "first", "rounds"), os.path.join(out, "next"), rounds).select("title", "rank")


def adjacency_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the link graph as adjacency text and read it back: (title, links)."""
    path = _out(spark, out_dir, "adjacency")
    adjacency_lines(link_graph(spark, tables_dir)).write.mode("errorifexists").text(path)
    return parse_adjacency(read_lines(spark, path))


def rank_state_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the initial rank state as text and read it back: (title, rank, links)."""
    pages = wiki_pages(spark, tables_dir)
    graph = dump_graph(pages)
    state = G.initial_ranks(graph.select("title"), G.page_count_value(pages)).join(graph, "title")
    path = _out(spark, out_dir, "rank_state")
    rank_state_lines(state.select("title", "rank", "links")).write.mode("errorifexists").text(path)
    return parse_rank_state(read_lines(spark, path))
