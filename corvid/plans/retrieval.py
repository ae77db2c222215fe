"""Text retrieval jobs: corpus reading, counting, TF-IDF indexing and search.

The file corpus is the ``corpus_files`` listing joined to ``corpus_lines``;
a document is a file's base name, hidden names ('.' or '_' first) are skipped,
and repeated line deliveries count once. The ``documents`` table is a second
corpus with one document per row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import text as T
from corvid.operators.ranked_search import best_documents, posting_blocks
from corvid.session import checkpoint_dir, work_dir
from corvid.sources.tables import read_corpus, read_table, spread, visible_files
from corvid.sources.text_files import (
    corpus_file_count,
    parse_term_scores,
    read_corpus_files,
    read_lines,
    score_lines,
    write_term_scores,
)

# Query terms used when a search job is given none.
DEFAULT_TERMS = ["the", "que", "des", "Straße", "2026"]
DEFAULT_DOCUMENT_TERMS = ["this", "que", "des"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir if out_dir else work_dir(spark, name)


# ---------------------------------------------------------------- corpus

def corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, line_no, doc_id, line) of every visible file's distinct lines."""
    return read_corpus(spark, tables_dir)


def corpus_n(spark: SparkSession, tables_dir: str) -> int:
    """N: distinct visible base names in the listing, files without lines included."""
    return T.corpus_size_value(visible_files(read_table(spark, tables_dir, "corpus_files")))


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row (n) with the number of documents of the file corpus."""
    return T.corpus_size(visible_files(read_table(spark, tables_dir, "corpus_files")))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, line_no, ordinal, doc_id, term): every token of every corpus line."""
    toks = T.tokenize(read_corpus(spark, tables_dir), "line", ["file_id", "line_no", "doc_id"])
    return toks.select("file_id", "line_no", "ordinal", "doc_id", "term")


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, doc_id, cnt) over the file corpus."""
    return T.doc_word_count(read_corpus(spark, tables_dir))


def doc_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store per-document token counts as ``term#####doc_id<TAB>cnt`` text and return them.

    Writing fails on a doc id that cannot be stored (leading '#', a tab, a
    line break or '#####'). The result is read back from the stored text.
    """
    path = _out(spark, out_dir, "doc_word_count")
    write_term_scores(corpus_counts(spark, tables_dir), path, "cnt")
    back = parse_term_scores(read_lines(spark, path), value_col="cnt")
    return back.select("term", "doc_id", F.col("cnt").cast("bigint").alias("cnt"))


def term_frequency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store ``term#####doc_id<TAB>tf`` lines (tf = 1 + log10(cnt)) and return them."""
    path = _out(spark, out_dir, "term_frequency")
    write_term_scores(T.term_frequency(corpus_counts(spark, tables_dir)), path, "tf")
    return parse_term_scores(read_lines(spark, path), value_col="tf")


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, df) over the file corpus."""
    return T.document_frequency(corpus_counts(spark, tables_dir))


def inverse_document_frequency(spark: SparkSession, tables_dir: str, idf: str = "floor") -> DataFrame:
    """(term, df, idf) over the file corpus."""
    return T.inverse_document_frequency(document_frequency(spark, tables_dir), corpus_n(spark, tables_dir), idf)


def corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, total, df, idf) over the file corpus."""
    return T.vocabulary(corpus_counts(spark, tables_dir), corpus_n(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, postings) with postings sorted by doc_id."""
    return T.inverted_index(corpus_counts(spark, tables_dir))


def corpus_tfidf(spark: SparkSession, tables_dir: str, idf: str = "floor") -> DataFrame:
    """(term, doc_id, tfidf) over the file corpus, computed lazily."""
    return T.weight_terms(corpus_counts(spark, tables_dir), corpus_n(spark, tables_dir), idf)


def store_index(index: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Store an index as Parquet range-partitioned and sorted by term; return the stored table.

    Sorted files give tight per-row-group term statistics, so a term lookup
    reads only the row groups that can hold the term.
    """
    spark = index.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    index.repartitionByRange(n, "term", "doc_id").sortWithinPartitions("term", "doc_id").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def tfidf_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None, idf: str = "floor") -> DataFrame:
    """Build and store the TF-IDF index: Parquet sorted by term, plus a text export.

    Writes ``<out>/index`` (Parquet) and ``<out>/text`` (``term#####doc_id<TAB>tfidf``)
    and returns the stored Parquet index.
    """
    out = _out(spark, out_dir, "tfidf_index")
    stored = store_index(corpus_tfidf(spark, tables_dir, idf), os.path.join(out, "index"))
    write_term_scores(stored, os.path.join(out, "text"), "tfidf")
    return stored


def tfidf_index_plain_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, doc_id, tfidf) with idf = log10(N / df)."""
    return corpus_tfidf(spark, tables_dir, "plain")


def match_terms(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Index rows of the file corpus whose term is one of ``terms``.

    Other terms are dropped before anything is counted: a term's weights need only its own occurrences.
    """
    counts = T.match_terms(corpus_counts(spark, tables_dir), DEFAULT_TERMS if terms is None else terms)
    return T.weight_terms(counts, corpus_n(spark, tables_dir), store=False)


def corpus_search(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """(doc_id, score) of the file corpus for ``terms``."""
    return T.sum_weights(match_terms(spark, tables_dir, terms))


def document_keywords_top5(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(doc_id, term, tfidf, position): each document's ``k`` highest-weighted terms."""
    ranked = T.top_k_per_group(corpus_tfidf(spark, tables_dir), ["doc_id"], [F.desc("tfidf"), F.asc("term")], k)
    return ranked.select("doc_id", "term", "tfidf", "position")


def requested_tfidf(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """(term, doc_id, tfidf) of the terms that ``requests`` name, the only ones that are counted and weighted."""
    terms = requests.select(F.explode("terms").alias("term")).distinct()
    return T.weight_terms(T.count_requested(read_corpus(spark, tables_dir), terms), corpus_n(spark, tables_dir))


def batch_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, doc_id, score) for every logged request against the corpus index."""
    requests = read_table(spark, tables_dir, "search_requests")
    return T.batch_search(requested_tfidf(spark, tables_dir, requests), requests)


def stored_blocks(spark: SparkSession, tables_dir: str, requests: DataFrame, path: str) -> DataFrame:
    """The index of the terms that ``requests`` name in blocks of documents, stored in ``path``."""
    posting_blocks(requested_tfidf(spark, tables_dir, requests)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def batch_search_top10(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """(request_id, doc_id, score, position): the ``k`` best documents per request.

    The index is stored in blocks of documents, most of which a search never opens.
    """
    requests = read_table(spark, tables_dir, "search_requests")
    return best_documents(stored_blocks(spark, tables_dir, requests, _out(spark, out_dir, "posting_blocks")), requests, k)


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, doc_id, hits): for every logged request, the documents that hold all its terms, words of a term side by side."""
    return T.phrase_search(read_corpus(spark, tables_dir), read_table(spark, tables_dir, "search_requests"))


def batch_search_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(client, requests, mean_matches): who sends requests, and how many documents they match on average."""
    requests = read_table(spark, tables_dir, "search_requests")
    checkpoint_dir(spark)
    asked = T.request_sets(requests).checkpoint()
    wanted = asked.where("request_id = set_id").select("set_id", F.explode("terms").alias("term"))
    pairs = T.count_requested(read_corpus(spark, tables_dir), wanted.select("term").distinct()).select("term", "doc_id").checkpoint()
    clients = requests.groupBy("request_id").agg(F.first("client").alias("client"))
    matches = asked.select("request_id", "set_id").join(T.matching_documents(pairs, wanted), "set_id", "left")
    counted = clients.join(matches, "request_id").groupBy("client")
    return counted.agg(F.count("*").alias("requests"), (F.sum(F.coalesce("matches", F.lit(0))) / F.count("*")).alias("mean_matches"))


def search_quality(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """(request_id, returned, relevant_found, precision_at_10, recall_at_10) of every judged request.

    Only judged requests are searched. Results are ordered by score, rounded so that ties do
    not hang on the order of sums. Their mean precision is stored as ``<out_dir>/mean``.
    """
    judged = read_table(spark, tables_dir, "relevance_judgments").where("relevant is not null").distinct()
    requests = read_table(spark, tables_dir, "search_requests").join(judged, "request_id", "left_semi")
    path = _out(spark, out_dir, "search_quality")
    best = best_documents(stored_blocks(spark, tables_dir, requests, os.path.join(path, "posting_blocks")), requests, k, decimals=9)
    found = best.join(judged, ["request_id", "doc_id"], "left").groupBy("request_id")
    found = found.agg(F.count("*").alias("returned"), F.count_if("relevant").alias("relevant_found"))
    wanted = judged.groupBy("request_id").agg(F.count_if("relevant").alias("relevant"))
    both = requests.select("request_id").distinct().join(wanted, "request_id").join(found, "request_id", "left").na.fill(0)
    quality = both.select(
        "request_id",
        F.col("returned").cast("int").alias("returned"),
        F.col("relevant_found").cast("int").alias("relevant_found"),
        (F.col("relevant_found") / F.lit(k)).alias("precision_at_10"),
        F.when(F.col("relevant") > 0, F.col("relevant_found") / F.col("relevant")).alias("recall_at_10"),
    )
    quality.write.mode("errorifexists").parquet(os.path.join(path, "requests"))
    stored = spark.read.parquet(os.path.join(path, "requests"))
    stored.agg(F.avg("precision_at_10").alias("mean_precision"), F.count("*").alias("requests")).write.mode("errorifexists").parquet(os.path.join(path, "mean"))
    return stored


def similar_documents(spark: SparkSession, tables_dir: str, doc_id: str = "all-proceedings.txt") -> DataFrame:
    """(doc_id, similarity) of all corpus documents that share a term with ``doc_id``."""
    checkpoint_dir(spark)
    return T.similar_documents(corpus_tfidf(spark, tables_dir).checkpoint(), doc_id)


# ---------------------------------------------------------------- folders of text files

def text_folder_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(term, doc_id, cnt) over a folder of text files and its subfolders."""
    return T.doc_word_count(read_corpus_files(spark, folder))


def index_text_folder(spark: SparkSession, folder: str, index_dir: str) -> DataFrame:
    """Index a folder of text files by TF-IDF and store the index; empty files count as documents."""
    return store_index(T.weight_terms(text_folder_counts(spark, folder), corpus_file_count(spark, folder)), index_dir)


def search_index(spark: SparkSession, index_dir: str, terms: list[str] | None = None) -> DataFrame:
    """(doc_id, score) for ``terms`` from a stored index, of which only the parts with these terms are read."""
    return T.search(spark.read.parquet(index_dir), DEFAULT_TERMS if terms is None else terms)


# ---------------------------------------------------------------- stored index

def saved_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(shard, term, doc_id, value) parsed from stored index lines."""
    return parse_term_scores(read_table(spark, tables_dir, "saved_index"), keep=["shard"])


def saved_index_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_index(spark, tables_dir).select("shard", "term", "doc_id", "value")


def keyword_search(spark: SparkSession, tables_dir: str, terms: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Search the stored text index; store ``doc_id<TAB>score`` lines and return the scores."""
    scores = T.search(saved_index(spark, tables_dir), DEFAULT_TERMS if terms is None else terms, "value")
    path = _out(spark, out_dir, "keyword_search")
    scores.select(score_lines(scores, "doc_id", "score").alias("value")).write.mode("errorifexists").text(path)
    back = read_lines(spark, path)
    return back.select(
        F.substring_index("line", "\t", 1).alias("doc_id"),
        F.substring_index("line", "\t", -1).cast("double").alias("score"),
    )


def search_scores_export(spark: SparkSession, tables_dir: str, terms: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Ranked search scores of the stored index, also written as text in position order.

    Returns (doc_id, score, position, line); the text files hold ``line``
    values ordered by position across and within part files.
    """
    scores = T.search(saved_index(spark, tables_dir), DEFAULT_TERMS if terms is None else terms, "value")
    numbered = T.number_by(scores, [F.desc("score"), F.asc("doc_id")])
    lined = numbered.select("doc_id", "score", "position", score_lines(numbered, "doc_id", "score").alias("line"))
    path = _out(spark, out_dir, "search_scores_export")
    lined.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    stored.orderBy("position").select(F.col("line").alias("value")).write.mode("errorifexists").text(path + "-text")
    return stored


def saved_index_batch_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, doc_id, score) for every logged request against the stored text index."""
    requests = read_table(spark, tables_dir, "search_requests")
    return T.batch_search(saved_index(spark, tables_dir), requests, "value").select("request_id", "doc_id", "score")


def index_text_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the corpus TF-IDF index as text and read it back: (term, doc_id, tfidf)."""
    path = _out(spark, out_dir, "index_text")
    write_term_scores(corpus_tfidf(spark, tables_dir), path, "tfidf")
    return parse_term_scores(read_lines(spark, path), value_col="tfidf")


# ---------------------------------------------------------------- documents table

def documents_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return T.doc_word_count(docs, "text")


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, doc_id, cnt) over the documents table, one document per row."""
    return documents_counts(spark, tables_dir)


def documents_n(spark: SparkSession, tables_dir: str) -> int:
    return read_table(spark, tables_dir, "documents").select("doc_id").count()


def documents_tfidf(spark: SparkSession, tables_dir: str, idf: str = "floor") -> DataFrame:
    """(term, doc_id, tfidf) over the documents table; N counts every row."""
    return T.weight_terms(documents_counts(spark, tables_dir), documents_n(spark, tables_dir), idf)


def documents_search(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """(doc_id, score, position) of the documents table for ``terms``, best first."""
    counts = T.match_terms(documents_counts(spark, tables_dir), DEFAULT_DOCUMENT_TERMS if terms is None else terms)
    scores = T.sum_weights(T.weight_terms(counts, documents_n(spark, tables_dir), store=False))
    return T.number_by(scores, [F.desc("score"), F.asc("doc_id")]).select("doc_id", "score", "position")


# ---------------------------------------------------------------- approximate statistics

def approx_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, df_estimate) in one pass over the tokens, a bounded sketch per term."""
    return T.approx_document_frequency(T.terms_of(read_corpus(spark, tables_dir)))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """(term, count_estimate) of the ``k`` most frequent corpus terms."""
    return T.approx_top_terms(T.terms_of(read_corpus(spark, tables_dir)), k)
