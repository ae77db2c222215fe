"""Every table job against its DuckDB statement, on sf0.01 and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

import pytest

from corvid.plans import link_analysis as L
from corvid.plans import link_analysis_sql as LS
from corvid.plans import regression as R
from corvid.plans import regression_sql as RS
from corvid.plans import retrieval as T
from corvid.plans import retrieval_sql as TS

from .conftest import assert_same_rows, duck_over

CASES = [
    (T.corpus_documents, TS.CORPUS_DOCUMENTS_SQL, ["file_id", "line_no"]),
    (T.tokenize, TS.TOKENIZE_SQL, ["file_id", "line_no", "ordinal"]),
    (T.corpus_size, TS.CORPUS_SIZE_SQL, []),
    (T.doc_word_count, TS.DOC_WORD_COUNT_SQL, ["term", "doc_id"]),
    (T.term_frequency, TS.TERM_FREQUENCY_SQL, ["term", "doc_id"]),
    (T.document_frequency, TS.DOCUMENT_FREQUENCY_SQL, ["term"]),
    (T.inverse_document_frequency, TS.INVERSE_DOCUMENT_FREQUENCY_SQL, ["term"]),
    (T.corpus_vocabulary, TS.CORPUS_VOCABULARY_SQL, ["term"]),
    (T.tfidf_index, TS.TFIDF_INDEX_SQL, ["term", "doc_id"]),
    (T.tfidf_index_plain_idf, TS.TFIDF_INDEX_PLAIN_IDF_SQL, ["term", "doc_id"]),
    (T.index_text_round_trip, TS.TFIDF_INDEX_SQL, ["term", "doc_id"]),
    (T.match_terms, TS.MATCH_TERMS_SQL, ["term", "doc_id"]),
    (T.corpus_search, TS.CORPUS_SEARCH_SQL, ["doc_id"]),
    (T.batch_search, TS.BATCH_SEARCH_SQL, ["request_id", "doc_id"]),
    (T.phrase_search, TS.PHRASE_SEARCH_SQL, ["request_id", "doc_id"]),
    (T.batch_search_by_client, TS.BATCH_SEARCH_BY_CLIENT_SQL, ["client"]),
    (T.search_quality, TS.SEARCH_QUALITY_SQL, ["request_id"]),
    (T.similar_documents, TS.SIMILAR_DOCUMENTS_SQL, ["doc_id"]),
    (T.saved_index_parse, TS.SAVED_INDEX_PARSE_SQL, []),
    (T.keyword_search, TS.KEYWORD_SEARCH_SQL, ["doc_id"]),
    (T.saved_index_batch_search, TS.SAVED_INDEX_BATCH_SEARCH_SQL, ["request_id", "doc_id"]),
    (T.documents_word_count, TS.DOCUMENTS_WORD_COUNT_SQL, ["term", "doc_id"]),
    (T.documents_tfidf, TS.DOCUMENTS_TFIDF_INDEX_SQL, ["term", "doc_id"]),
    (L.page_titles, LS.PAGE_TITLES_SQL, ["line_id"]),
    (L.extract_links, LS.EXTRACT_LINKS_SQL, ["line_id", "ordinal"]),
    (L.page_count, LS.PAGE_COUNT_SQL, []),
    (L.link_graph, LS.LINK_GRAPH_SQL, ["title"]),
    (L.adjacency_round_trip, LS.LINK_GRAPH_SQL, ["title"]),
    (L.rank_state_round_trip, LS.RANK_STATE_ROUND_TRIP_SQL, ["title"]),
    (L.out_degree, LS.OUT_DEGREE_SQL, ["title"]),
    (L.initial_ranks, LS.INITIAL_RANKS_SQL, ["title"]),
    (L.rank_contributions, LS.RANK_CONTRIBUTIONS_SQL, []),
    (L.incoming_rank, LS.INCOMING_RANK_SQL, ["title"]),
    (L.pagerank_step, LS.PAGERANK_STEP_SQL, ["title"]),
    (L.pagerank, LS.PAGERANK_SQL, ["title"]),
    (L.pagerank_iterations, LS.PAGERANK_ITERATIONS_SQL, ["round", "title"]),
    (L.dangling_links, LS.DANGLING_LINKS_SQL, ["target"]),
    (L.link_repair, LS.LINK_REPAIR_SQL, ["target"]),
    (L.rank_changes, LS.RANK_CHANGES_SQL, ["title"]),
    (L.wiki_search, LS.WIKI_SEARCH_SQL, ["title"]),
    (L.html_page_titles, LS.HTML_PAGE_TITLES_SQL, ["page_id"]),
    (L.rank_state_parse, LS.RANK_STATE_PARSE_SQL, []),
    (L.sort_ranks, LS.SORT_RANKS_SQL, ["title"]),
    (L.pagerank_resume, LS.PAGERANK_RESUME_SQL, ["title"]),
    (R.validate_observations, RS.VALIDATE_OBSERVATIONS_SQL, ["dataset", "line_no"]),
    (R.gram_matrix, RS.GRAM_MATRIX_SQL, ["dataset", "i", "j"]),
    (R.read_observations, RS.READ_OBSERVATIONS_SQL, ["line_no"]),
    (R.design_matrix, RS.DESIGN_MATRIX_SQL, ["line_no"]),
    (R.moment_vector, RS.MOMENT_VECTOR_SQL, ["dataset", "i"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    import os

    from .conftest import data_root

    path = os.path.join(data_root(), request.param)
    return path, duck_over(path)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql, keys):
    path, con = tables
    actual = job(spark, path).toPandas()
    expected = con.sql(sql).df()[list(actual.columns)]
    assert_same_rows(actual, expected, keys, rel=1e-9)


def _ranked_matches(actual, expected, group, key, score):
    """Top-k lists agree up to the order of scores equal within rounding."""
    assert len(actual) == len(expected)
    for g, part in expected.groupby(group):
        mine = actual[actual[group] == g].sort_values("position")
        assert list(mine[score]) == pytest.approx(list(part.sort_values("position")[score]), rel=1e-9)


def test_batch_search_top10(spark, tables):
    path, con = tables
    actual = T.batch_search_top10(spark, path).toPandas()
    _ranked_matches(actual, con.sql(TS.BATCH_SEARCH_TOP10_SQL).df(), "request_id", "doc_id", "score")


def test_document_keywords_top5(spark, tables):
    path, con = tables
    actual = T.document_keywords_top5(spark, path).toPandas()
    _ranked_matches(actual, con.sql(TS.DOCUMENT_KEYWORDS_TOP5_SQL).df(), "doc_id", "term", "tfidf")


def test_ranked_exports(spark, tables):
    path, con = tables
    actual = T.search_scores_export(spark, path).toPandas()
    expected = con.sql(TS.SEARCH_SCORES_EXPORT_SQL).df()
    assert_same_rows(actual[["doc_id", "score", "position"]], expected[["doc_id", "score", "position"]], ["doc_id"])
    assert all(line == f"{d}\t{s!r}" or float(line.split("\t")[1]) == s for d, s, line in zip(actual.doc_id, actual.score, actual.line))
    docs = T.documents_search(spark, path).toPandas()
    assert_same_rows(docs, con.sql(TS.DOCUMENTS_SEARCH_SQL).df()[list(docs.columns)], ["doc_id"])


def test_top_pages(spark, tables):
    path, con = tables
    actual = L.top_pages(spark, path).toPandas()
    assert_same_rows(actual, con.sql(LS.TOP_PAGES_SQL).df()[list(actual.columns)], ["title"])
