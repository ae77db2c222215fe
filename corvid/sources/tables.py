"""Typed readers for the input tables.

Each table is read with an explicit schema, so a scan never infers types and the
columns a job does not select are pruned at the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.text import base_name, is_hidden_name

SCHEMAS = {
    "corpus_files": "file_id bigint, path string, modified_at timestamp, landed_at timestamp",
    "corpus_lines": "file_id bigint, line_no bigint, line string, landed_at timestamp",
    "wiki_pages": "line_id bigint, dump string, line string, fetched_at timestamp",
    "observations": "dataset string, line_no bigint, line string",
    "saved_index": "shard string, line string",
    "rank_state": "iteration int, line string",
    "search_requests": (
        "request_id bigint, submitted_at timestamp, received_at timestamp, client string, terms array<string>"
    ),
    "relevance_judgments": "request_id bigint, doc_id string, relevant boolean",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than there are cores.

    A small input stored as one Parquet row group is read by a single task, which
    would then do all of the per-row regex work alone. Large inputs have many
    splits and pass through unchanged, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def visible_files(files: DataFrame) -> DataFrame:
    """File listing rows of documents: (file_id, doc_id), hidden base names removed."""
    named = files.select("file_id", base_name(F.col("path")).alias("doc_id"))
    return named.where(~is_hidden_name(F.col("doc_id")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Corpus lines with repeated deliveries removed.

    A (file_id, line_no) pair names one line and later copies are exact
    repeats, so a plain DISTINCT keeps one row per pair. It runs as a hash
    aggregate (a keyed dropDuplicates would sort to pick a first value), and
    its shuffle spreads even a file holding a large share of the corpus over
    all tasks.
    """
    return lines.select("file_id", "line_no", "line").distinct()


def corpus_documents(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines tagged with their document: (file_id, line_no, doc_id, line).

    A document is a file's base name; files sharing a base name merge into one
    document. Lines of hidden files, and of files missing from the listing, are
    dropped by the inner join. The listing is one row per file and much
    smaller than the lines; the planner broadcasts it when its measured size
    allows and otherwise shuffles both sides, splitting a hot file's share of
    lines across tasks (adaptive skew join).
    """
    return distinct_lines(lines).join(visible_files(files), "file_id", "inner").select(
        "file_id", "line_no", "doc_id", "line"
    )


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file corpus of ``tables_dir`` as (file_id, line_no, doc_id, line)."""
    return corpus_documents(read_table(spark, tables_dir, "corpus_files"), read_table(spark, tables_dir, "corpus_lines"))
