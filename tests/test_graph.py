"""Page parsing, the link graph and PageRank on a small hand-made dump."""

import os
import random

import pytest
from pyspark.sql import functions as F

from corvid.functions.markup import page_links, page_title
from corvid.operators import graph as G
from corvid.plans.link_analysis import pagerank_of_dump, run_pagerank

DUMP = [
    "<title>A</title><text>[[B]] [[B]] [[C]] [[X]]</text>",
    "<title>B</title><text>[[C]] [[]]</text>",
    "<title> C </title><text>[[A]] [[C]]</text>",
    "",
    "<title>D</title><text>no links</text>",
    "<title>B</title><text>[[D]]</text>",
    "<title>E</title><comment>[[A]]</comment>",
    "<title> </title><text>[[A]]</text>",
]

# Ranks after rounds 1 and 10, worked out by hand from N = 7.
EXPECTED = {
    "A": (["B", "B", "C", "X"], 0.332143, 0.600842),
    "B": (["C", "D"], 0.210714, 0.403060),
    "C": (["A", "C"], 0.301786, 0.769792),
    "D": ([], 0.210714, 0.319920),
    "E": (["A"], 0.150000, 0.150000),
}


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(i, line) for i, line in enumerate(DUMP)], "line_id bigint, line string")


@pytest.fixture(scope="module")
def graph(pages):
    return G.link_graph(G.parse_pages(pages))


@pytest.mark.parametrize(
    "line,links",
    [
        ("[[A|label]]", ["A|label"]),
        ("[[A#sec]]", ["A#sec"]),
        ("[[File:x|[[A]] y]]", ["File:x|A"]),
        ("[[ A ]]", [" A "]),
        ("[[[A]]]", ["[A"]),
        ("[[]]", []),
        ("[[A", []),
    ],
)
def test_link_extraction(spark, line, links):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(page_links(F.col("line")).alias("l")).first()["l"] == links


@pytest.mark.parametrize(
    "line,title",
    [("<title> C </title>", "C"), ("<title>\tT x\t</title>", "T x"), ("<title>  </title>", ""), ("<title>x", ""), ("", ""), ("<title>a<title>b</title>", "a<title>b")],
)
def test_titles(spark, line, title):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(page_title(F.col("line")).alias("t")).first()["t"] == title


def test_page_count_and_graph(pages, graph):
    assert G.page_count_value(pages) == 7
    got = {r.title: r.links for r in graph.collect()}
    assert got == {t: links for t, (links, _, _) in EXPECTED.items()}


def test_untitled_line_counts_but_adds_no_page(spark):
    pages = spark.createDataFrame([("no tags here",), ("<title>A</title>",)], "line string")
    assert G.page_count_value(pages) == 2
    assert [r.title for r in G.link_graph(G.parse_pages(pages)).collect()] == ["A"]


def test_one_round(graph, pages):
    start = G.initial_ranks(graph.select("title"), G.page_count_value(pages))
    got = {r.title: r.rank for r in G.pagerank_step(graph, start).collect()}
    assert got == {t: pytest.approx(r1, abs=1e-6) for t, (_, r1, _) in EXPECTED.items()}


@pytest.mark.parametrize("hot_share", [0.25, 0.01])
def test_ten_rounds_with_and_without_hot_sources(graph, hot_share):
    prepared = G.prepare_graph(graph, partitions=3, hot_share=hot_share)
    if hot_share < 0.1:
        assert prepared.hot_titles
    start = G.initial_ranks(prepared.vertices, 7)
    final, rounds = G.iterate_pagerank(prepared, start, 10)
    got = {r.title: r.rank for r in final.collect()}
    assert rounds == 10
    assert got == {t: pytest.approx(r10, abs=1e-6) for t, (_, _, r10) in EXPECTED.items()}


def test_every_rank_at_least_teleport(graph):
    seen = []
    run_pagerank(graph, 7, 3, on_round=lambda i, r: seen.append(r.agg(F.min("rank")).first()[0]))
    assert len(seen) == 3 and all(v >= 0.15 - 1e-12 for v in seen)


def test_full_program_writes_its_steps(pages, out_dir):
    ranking = pagerank_of_dump(pages, out_dir)
    assert [r.title for r in ranking.orderBy("position").collect()] == ["C", "A", "B", "D", "E"]
    for step in ("graph", "page_count", "ranking", os.path.join("rounds", "iteration-1"), os.path.join("rounds", "iteration-10")):
        assert os.path.isdir(os.path.join(out_dir, step)), step
    count = "".join(open(os.path.join(out_dir, "page_count", f)).read() for f in os.listdir(os.path.join(out_dir, "page_count")) if f.startswith("part-"))
    assert count.strip() == "TotalPages\t7"


def test_dangling_links(graph):
    got = {(r.target, r.link_count, r.source_pages) for r in G.dangling_links(graph).collect()}
    assert got == {("X", 1, 1)}


def test_empty_dump(spark):
    pages = spark.createDataFrame([], "line string")
    graph = G.link_graph(G.parse_pages(pages))
    assert G.page_count_value(pages) == 0
    assert G.initial_ranks(graph.select("title"), 0).count() == 0


def random_graph(spark, pages: int, seed: int):
    """Pages that link to up to eight others, most of them to the first ten; a third of them have no links."""
    rng = random.Random(seed)

    def target():
        return f"p{rng.choice([rng.randrange(10), rng.randrange(pages)])}"

    return spark.createDataFrame([(f"p{i}", [target() for _ in range(rng.choice([0, 2, 8]))]) for i in range(pages)], "title string, links array<string>")


def senders(changes: list, graph) -> int:
    """How many shares the rounds sent along links."""
    degree = {r.title: len(r.links) for r in graph.collect()}
    return sum(degree[t] for sent in changes for t in sent)


def test_passing_on_changes_stays_near_full_rounds_and_sends_less(spark):
    graph = random_graph(spark, 400, 1).persist()
    prepared = G.prepare_graph(graph, partitions=3, hot_share=0.05)
    start = G.initial_ranks(prepared.vertices, 400)
    full = {r.title: r.rank for r in G.iterate_pagerank(prepared, start, 10)[0].collect()}
    sent = []
    near, done = G.pass_on_changes(prepared, start, 0.0015, 10, on_round=lambda changes: sent.append([r.title for r in changes.collect()]))
    near = {r.title: r.rank for r in near.collect()}
    assert done == 10 and near.keys() == full.keys()
    assert max(abs(near[t] / full[t] - 1) for t in full) <= 0.01
    assert 0 < senders(sent, graph) < 0.6 * 9 * senders([full], graph)


def test_settled_ranks_take_little_work_for_a_small_change(spark):
    graph = random_graph(spark, 400, 2)
    settled = G.settle_pagerank(G.prepare_graph(graph, partitions=3), graph.selectExpr("title", "1D rank"))
    changed = graph.withColumn("links", F.when(F.col("title") == "p300", F.array(F.lit("p301"))).otherwise(F.col("links")))
    prepared, sent = G.prepare_graph(changed, partitions=3), []
    exact = {r.title: r.rank for r in G.iterate_pagerank(prepared, graph.selectExpr("title", "1D rank"), 130)[0].collect()}
    again, _ = G.pass_on_changes(prepared, settled, 1e-7, 1000, on_round=lambda changes: sent.append(changes.count()))
    assert max(abs(r.rank / exact[r.title] - 1) for r in again.collect()) < 6.7e-7
    assert sent[0] < 12 and sum(sent) < 20 * 400


def test_links_are_repaired(spark):
    """Labels, sections, stray spaces and brackets, and the case of the first character alone."""
    links = ["old town|here", "Old_town#History", "[Old town", " Old \t town ", "Old Town", "ßx", "#top", "iris|a|b"]
    rows = [("Old town", links + ["Iris"]), ("Iris", ["Old town|x", "old town|here"]), ("iris", []), ("SSx", [])]
    graph = spark.createDataFrame(rows, "title string, links array<string>")
    repairs = {r.target: (r.page, r.link_count) for r in G.link_repairs(graph).collect()}
    want = {link: ("Old town", 1) for link in links[:4]} | {link: (None, 1) for link in links[4:7]}
    assert repairs == want | {"old town|here": ("Old town", 2), "Old town|x": ("Old town", 1), "iris|a|b": ("iris", 1)}
    mended = {r.title: r.links for r in G.repaired_graph(graph, G.link_repairs(graph)).collect()}
    assert mended["Old town"] == sorted(["Old town"] * 4 + ["Old Town", "ßx", "#top", "iris", "Iris"])
    assert mended["Iris"] == ["Old town"] * 2 and mended["iris"] == []
