"""Physical plan checks: JVM-only text pipelines, pushed filters, shared scans, bounded lineage."""

import os
import re

import pytest
from pyspark.sql import functions as F

from corvid.operators import graph as G
from corvid.operators import text as T
from corvid.plans import retrieval as R
from corvid.plans.link_analysis import continue_rounds, dump_graph, pagerank_of_dump, wiki_pages
from corvid.sources.tables import read_corpus
from corvid.sources.text_files import stored_rounds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    qe = df._jdf.queryExecution()
    qe.executedPlan().executeCollect()
    return qe.executedPlan().toString().split("== Initial Plan ==")[0]


def test_text_pipeline_runs_without_python(spark, sf0001):
    index = R.corpus_tfidf(spark, sf0001)
    plan = _plan(T.search(index, ["the"]))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_tokenized_counts_are_shared_by_both_sides_of_the_weighting(spark, sf0001):
    spark.catalog.clearCache()
    counts = T.doc_word_count(read_corpus(spark, sf0001))
    plan = _final_plan(T.weight_terms(counts, 10, store=False))
    assert plan.count("Generate explode") == 1
    assert "ReusedExchange" in plan


def test_measured_small_document_frequencies_are_broadcast(spark, sf0001):
    plan = _final_plan(R.corpus_tfidf(spark, sf0001))
    postings_side = plan.split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"hashpartitioning\(term#\d+, \d+\)", postings_side)


def test_term_filter_reaches_the_stored_index_scan(spark, sf0001, tmp_path):
    stored = R.store_index(R.corpus_tfidf(spark, sf0001), str(tmp_path / "index"))
    plan = _plan(T.search(stored, ["the", "que"]))
    assert "PushedFilters: [In(term, [que,the])" in plan or "PushedFilters: [IsNotNull(term), In(term, [que,the])" in plan
    assert "ReadSchema: struct<term:string,doc_id:string,tfidf:double>" in plan
    assert T.search(stored, ["the", "que"]).count() == T.search(R.corpus_tfidf(spark, sf0001), ["the", "que"]).count()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(R.documents_word_count(spark, sf0001))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_pagerank_rounds_do_not_grow_the_plan(spark, sf0001):
    pages = wiki_pages(spark, sf0001)
    graph = dump_graph(pages).checkpoint(eager=True)
    prepared = G.prepare_graph(graph)
    sizes = []

    def record(i, ranks):
        sizes.append(len(G.run_round(prepared, ranks)._jdf.queryExecution().optimizedPlan().toString()))

    G.iterate_pagerank(prepared, G.initial_ranks(prepared.vertices, G.page_count_value(pages)), 4, on_round=record)
    assert max(sizes) - min(sizes) < 200


def test_round_joins_edges_without_reshuffling_them(spark, sf0001):
    pages = wiki_pages(spark, sf0001)
    prepared = G.prepare_graph(dump_graph(pages).checkpoint(eager=True), partitions=4)
    ranks = G.co_partitioned_ranks(G.initial_ranks(prepared.vertices, 10), prepared).checkpoint(eager=True)
    with G.shuffle_partitions(spark, prepared.partitions):
        plan = G.run_round(prepared, ranks)._jdf.queryExecution().executedPlan().toString()
    # neither the edges (by src) nor the vertices (by title) move; only rank shares do (by dst)
    assert not re.search(r"hashpartitioning\((src|title)#\d+, \d+\), ENSURE_REQUIREMENTS", plan)
    assert re.search(r"hashpartitioning\(dst#\d+, 4\), ENSURE_REQUIREMENTS", plan)


def test_checkpoints_go_to_the_configured_folder(spark, sf0001):
    from corvid.session import checkpoint_dir

    folder = checkpoint_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert folder.replace("file:", "").startswith(os.path.abspath(configured))


def test_top_k_uses_a_group_limit_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").cast("double").alias("v"))
    plan = _plan(T.top_k_per_group(df, ["g"], [F.desc("v")], 3))
    assert "WindowGroupLimit" in plan


def test_search_filters_terms_before_counting(spark, sf0001):
    for found in (R.match_terms(spark, sf0001), R.corpus_search(spark, sf0001), R.documents_search(spark, sf0001)):
        plan = _plan(found)
        assert "InMemoryTableScan" not in plan
    plan = _plan(R.corpus_search(spark, sf0001))
    assert plan.rindex("Straße") > plan.rindex("partial_count")


def test_pagerank_goes_on_from_the_last_complete_round(spark, tmp_path):
    lines = [f"<title>p{i}</title>[[p{i * 7 % 30}]][[p{i * i % 30}]][[gone]]" for i in range(30)]
    pages = spark.createDataFrame([(line,) for line in lines], "line string")
    pagerank_of_dump(pages, str(tmp_path / "one"), 6)
    pagerank_of_dump(pages, str(tmp_path / "two"), 4)
    (tmp_path / "two/rounds/iteration-5").mkdir()
    (tmp_path / "two/rounds/iteration-5/part-00000").write_text("p1\t0.")
    rest = continue_rounds(spark, str(tmp_path / "two/rounds"), str(tmp_path / "next"), 6)
    expected = {r.title: r["rank"] for r in spark.read.parquet(str(tmp_path / "one/ranking-table")).collect()}
    assert {r.title: r["rank"] for r in rest.collect()} == pytest.approx(expected, rel=1e-12)
    assert stored_rounds(spark, str(tmp_path / "next/rounds")) == [5, 6]
