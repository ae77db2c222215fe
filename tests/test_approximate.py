"""Approximate jobs against exact brute-force answers on sf0.01."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.functions.text import is_decimal, lenient_double
from corvid.operators.graph import settle_pagerank, prepare_graph
from corvid.operators.text import approx_top_terms, number_by
from corvid.plans import link_analysis as L
from corvid.plans import retrieval as R


def test_approx_pagerank_within_one_percent(spark, sf001):
    got = L.approx_pagerank(spark, sf001).toPandas().set_index("title")["rank"]
    exact = L.pagerank(spark, sf001).toPandas().set_index("title")["rank"]
    assert set(got.index) == set(exact.index)
    rel = np.abs(got - exact.loc[got.index]) / exact.loc[got.index]
    assert rel.max() <= 0.01


def test_approx_document_frequency_bounds(spark, sf001):
    est = R.approx_document_frequency(spark, sf001).toPandas().set_index("term")["df_estimate"]
    exact = R.document_frequency(spark, sf001).toPandas().set_index("term")["df"]
    assert set(est.index) == set(exact.index)
    est = est.loc[exact.index]
    err = np.abs(est - exact)
    assert (err[exact <= 100] == 0).all()
    assert (err <= 0.2 * exact).all()
    assert (err <= 0.05 * exact).mean() >= 0.99


def test_approx_top_terms_bounds(spark, sf001):
    got = R.approx_top_terms(spark, sf001).toPandas().set_index("term")["count_estimate"]
    totals = R.corpus_vocabulary(spark, sf001).toPandas().set_index("term")["total"]
    t = totals.sum()
    hundredth = totals.sort_values(ascending=False).iloc[99]
    assert len(got) == min(100, len(totals))
    assert (np.abs(got - totals.loc[got.index]) <= 0.001 * t).all()
    assert (totals.loc[got.index] >= hundredth - 0.002 * t).all()


def test_top_terms_of_a_flat_vocabulary(spark):
    terms = spark.range(40_000).selectExpr("concat('t', id % 20000) term")
    assert [r.count_estimate for r in approx_top_terms(terms, 100).collect()] == [2] * 100


def test_positions_are_dense_with_columns_outside_the_order(spark):
    rows = spark.range(300_000).selectExpr("cast(pmod(xxhash64(id), 1000000007) as bigint) k", "id", "rand() other")
    numbered = number_by(rows, [F.col("k"), F.col("id")], "position", 16)
    assert numbered.select("position").distinct().count() == 300_000


def test_numbers_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("1.5\r",), ("1.5\u0085",), ("1.5",)], "t string")
    assert [tuple(r) for r in texts.select(is_decimal(F.col("t")), lenient_double(F.col("t"))).collect()] == [(False, 1.5), (False, 0.0), (True, 1.5)]


def test_ranks_that_do_not_settle_raise(spark):
    links = spark.createDataFrame([("a", ["b"]), ("b", ["c"]), ("c", ["a", "b"])], "title string, links array<string>")
    with pytest.raises(RuntimeError):
        prepared = prepare_graph(links)
        settle_pagerank(prepared, links.selectExpr("title", "1.0D rank"), max_rounds=5)
