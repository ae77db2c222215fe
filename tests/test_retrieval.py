"""Counting, TF-IDF weighting and search on a small hand-made corpus."""

import math

import pytest
from pyspark.sql import functions as F

from corvid.operators import text as T

DOCS = [
    ("a.txt", "cat cat dog\nCat, dog!"),
    ("b.txt", "cat fish"),
    ("c.txt", "dog"),
    ("d.txt", "fish fish fish fish fish fish fish fish fish fish cat"),
    ("e.txt", ""),
]

# (term, doc_id, cnt, df, tf, idf, tfidf) worked out by hand with N = 5.
EXPECTED_INDEX = [
    ("!", "a.txt", 1, 1, 1.0, 0.778151, 0.778151),
    (",", "a.txt", 1, 1, 1.0, 0.778151, 0.778151),
    ("Cat", "a.txt", 1, 1, 1.0, 0.778151, 0.778151),
    ("cat", "a.txt", 2, 3, 1.301030, 0.301030, 0.391649),
    ("cat", "b.txt", 1, 3, 1.0, 0.301030, 0.301030),
    ("cat", "d.txt", 1, 3, 1.0, 0.301030, 0.301030),
    ("dog", "a.txt", 2, 2, 1.301030, 0.477121, 0.620749),
    ("dog", "c.txt", 1, 2, 1.0, 0.477121, 0.477121),
    ("fish", "b.txt", 1, 2, 1.0, 0.477121, 0.477121),
    ("fish", "d.txt", 10, 2, 2.0, 0.477121, 0.954243),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id string, text string")


@pytest.fixture(scope="module")
def index(docs):
    n = T.corpus_size_value(docs)
    return T.tfidf(docs, n, text_col="text")


def test_corpus_size_counts_empty_documents(docs):
    assert T.corpus_size_value(docs) == 5


def test_counts_and_weights(docs, index):
    counts = {(r.term, r.doc_id): r.cnt for r in T.doc_word_count(docs, "text").collect()}
    weights = {(r.term, r.doc_id): r.tfidf for r in index.collect()}
    tf = {(r.term, r.doc_id): r.tf for r in T.term_frequency(T.doc_word_count(docs, "text")).collect()}
    dfs = {r.term: r.df for r in T.document_frequency(T.doc_word_count(docs, "text")).collect()}
    assert set(counts) == {(t, d) for t, d, *_ in EXPECTED_INDEX}
    for term, doc, cnt, df, tfv, _idf, tfidf in EXPECTED_INDEX:
        assert counts[(term, doc)] == cnt
        assert dfs[term] == df
        assert tf[(term, doc)] == pytest.approx(tfv, abs=1e-6)
        assert weights[(term, doc)] == pytest.approx(tfidf, abs=1e-6)


def test_floor_idf_differs_from_plain(docs):
    counts = T.doc_word_count(docs, "text")
    floor = {r.term: r.idf for r in T.inverse_document_frequency(T.document_frequency(counts), 5).collect()}
    plain = {r.term: r.idf for r in T.inverse_document_frequency(T.document_frequency(counts), 5, "plain").collect()}
    assert floor["cat"] == pytest.approx(math.log10(1 + 5 // 3))
    assert plain["cat"] == pytest.approx(math.log10(5 / 3))


def test_term_in_every_document_still_weighs(spark):
    docs = spark.createDataFrame([("x", "a"), ("y", "a")], "doc_id string, text string")
    idf = T.inverse_document_frequency(T.document_frequency(T.doc_word_count(docs, "text")), 2).first()
    assert idf.idf == pytest.approx(math.log10(2))


@pytest.mark.parametrize(
    "terms,expected",
    [
        (["cat", "dog"], {"a.txt": 1.012398, "b.txt": 0.301030, "c.txt": 0.477121, "d.txt": 0.301030}),
        (["fish", "fish"], {"b.txt": 0.477121, "d.txt": 0.954243}),
        (["Cat"], {"a.txt": 0.778151}),
        (["cat dog"], {}),
        ([], {}),
    ],
)
def test_search(index, terms, expected):
    got = {r.doc_id: r.score for r in T.search(index, terms).collect()}
    assert set(got) == set(expected)
    for doc, score in expected.items():
        assert got[doc] == pytest.approx(score, abs=1e-6)


def test_adding_a_term_never_lowers_a_score(index):
    one = {r.doc_id: r.score for r in T.search(index, ["dog"]).collect()}
    two = {r.doc_id: r.score for r in T.search(index, ["dog", "fish"]).collect()}
    assert all(two[d] >= s for d, s in one.items())


def test_batch_search_matches_single_searches(spark, index):
    requests = spark.createDataFrame(
        [(1, ["cat", "dog"]), (1, ["cat", "dog"]), (2, ["fish", "fish"]), (3, []), (4, ["cat dog", " cat"])],
        "request_id bigint, terms array<string>",
    )
    got = {(r.request_id, r.doc_id): r.score for r in T.batch_search(index, requests).collect()}
    expected = {}
    for rid, terms in [(1, ["cat", "dog"]), (2, ["fish"])]:
        for r in T.search(index, terms).collect():
            expected[(rid, r.doc_id)] = r.score
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_top_k_per_group_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(1, "b", 1.0), (1, "a", 1.0), (1, "c", 2.0), (2, "z", 0.5)], "g int, k string, v double")
    got = T.top_k_per_group(df, ["g"], [F.desc("v"), F.asc("k")], 2).orderBy("g", "position").collect()
    assert [(r.g, r.k, r.position) for r in got] == [(1, "c", 1), (1, "a", 2), (2, "z", 1)]


def test_number_by_gives_a_dense_global_order(spark):
    rows = [(f"t{i:03d}", float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "title string, rank double")
    got = T.number_by(df, [F.desc("rank"), F.asc("title")], buckets=5).toPandas()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(got.position) == list(range(1, 301))
    assert [t for t, _ in expected] == list(got.sort_values("position").title)


def test_inverted_index_postings_sorted_by_doc(docs):
    got = {r.term: [(p.doc_id, p.tf) for p in r.postings] for r in T.inverted_index(T.doc_word_count(docs, "text")).collect()}
    assert [d for d, _ in got["cat"]] == ["a.txt", "b.txt", "d.txt"]
    assert got["fish"][1] == ("d.txt", pytest.approx(2.0))


def test_top_terms_and_their_counts(spark):
    # a skewed made-up stream: term k occurs 1000 // k times
    rows = [(f"w{k}",) for k in range(1, 400) for _ in range(1000 // k)]
    terms = spark.createDataFrame(rows, "term string").repartition(4)
    got = [(r.term, r.count_estimate) for r in T.approx_top_terms(terms, k=10).collect()]
    assert got == [(f"w{k}", 1000 // k) for k in range(1, 11)]


def test_approx_document_frequency_exact_for_small_df(docs):
    pairs = T.terms_of(docs, "text")
    got = {r.term: r.df_estimate for r in T.approx_document_frequency(pairs).collect()}
    exact = {r.term: r.df for r in T.document_frequency(T.doc_word_count(docs, "text")).collect()}
    assert got == exact


def test_phrases_stand_side_by_side_in_one_line(spark):
    docs = spark.createDataFrame([("x", "a a a, b"), ("x", "c"), ("y", "a  b c"), ("z", "a"), ("z", "b c")], "doc_id string, line string")
    asked = [(1, ["a a"]), (2, [" a", "c"]), (3, ["a b"]), (3, ["a b"]), (4, ["b c", "a"]), (5, ["", "\n"]), (6, ["A"]), (7, ["c", "a ", "a"]), (8, ["a, b"]), (9, [])]
    requests = spark.createDataFrame(asked, "request_id bigint, terms array<string>")
    found = sorted((r.request_id, r.doc_id, r.hits) for r in T.phrase_search(docs, requests).collect())
    both = [("x", 4), ("y", 2), ("z", 2)]
    assert found == [(1, "x", 2), *((2, *b) for b in both), (3, "y", 1), (4, "y", 2), (4, "z", 2), *((7, *b) for b in both), (8, "x", 1)]
