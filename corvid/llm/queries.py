"""The operators applied to whole tables of a folder, each as a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.contamination import find_benchmark_passages
from corvid.llm.embedding_dedup import near_duplicate_vectors
from corvid.llm.language_id import identify_languages, learn_languages
from corvid.llm.language_model import score_texts
from corvid.llm.nearest_neighbours import nearest_neighbours
from corvid.llm.ngram_jaccard import similar_documents
from corvid.llm.packing import pack_documents
from corvid.llm.personal_data import find_personal_data
from corvid.llm.repeated_passages import remove_repeated_passages
from corvid.llm.source_divergence import source_divergence
from corvid.llm.source_mixing import mix_sources
from corvid.llm.url_filter import hosts_with_terms, judge_urls
from corvid.sources.tables import read_table


#: Longest fit first: these rules judge their hosts and all subdomains.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
#: Words of host names that put a host on the block list if no list is given.
UNWANTED_HOSTS = ["casino", "bets", "pills", "adult", "spam", "ads-track"]


def held_out(folds: int) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its id is divisible by ``folds``; so is one without id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    filters = learn_languages(docs.where(~held_out(5)))
    predicted = identify_languages(docs.select("doc_id", "text", "source"), filters)
    return predicted.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score", "source")


def page_verdicts(spark: SparkSession, tables_dir: str, blocked_hosts: DataFrame | None = None) -> DataFrame:
    """Whether each page's url is allowed: the longest fitting rule decides, else the block list of hosts.

    ``blocked_hosts``: a table of (host), such as a published list read from a file.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    blocked = hosts_with_terms(pages, UNWANTED_HOSTS) if blocked_hosts is None else blocked_hosts
    return judge_urls(pages, URL_RULES, blocked).select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, IPs, card and phone numbers in every document, disguised ones included, with their positions."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document: five-word shingles, similarity of at least 0.8."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes: weights 5, 2, 1, at most three epochs."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens, like ones together."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the same label: a cosine of at least 0.98."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings of largest inner product for every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of nine tenths of them, beside that by word counts alone."""
    scores = score_texts(read_table(spark, tables_dir, "documents"), ~held_out(10))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 100 bytes that occur earlier in the corpus, as sizes and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the words that mark each source."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in ten consecutive words of a benchmark text, and in which ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    hit = F.expr("aggregate(spans, cast(0 as bigint), (n, at) -> at - n)")
    found = found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"))
    return found.withColumn("contaminated", F.col("n_hit") > 0)
