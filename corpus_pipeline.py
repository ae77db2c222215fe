"""From raw documents to packed training sequences: five stages over the documents table.

Every stage works on all that its predecessor kept, and writes its result to the shared
work folder before the next one starts. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from corvid.llm.ngram_jaccard import BROADCAST_ROWS, similar_documents
from corvid.llm.packing import pack_documents
from corvid.llm.personal_data import find_personal_data
from corvid.llm.queries import held_out
from corvid.llm.source_mixing import mix_sources
from corvid.llm.storage import stored
from corvid.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language; those without one (no text, no letters) go. Missing labels are filled in."""
    found = identify_languages(docs, learn_languages(docs.where(~held_out(5))))
    kept = found.where(F.col("lang_pred") != UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near duplicates.

    Rows are told apart by a number of their own, so different texts stay even if they
    share a doc_id or have none.
    """
    row = F.monotonically_increasing_id().alias("doc_id")
    numbered = stored(docs.select(row, F.struct(*docs.columns).alias("document")), "numbered-documents")
    classes = similar_documents(numbered.select("doc_id", "document.text"))
    # Rows are numbered without gaps within a partition, so a bit for each tells which ones stay.
    # That table is small enough to be sent to the texts, which are then not shuffled.
    first = classes.where("doc_id = component_id").groupBy(F.expr("doc_id div 64").alias("block"))
    kept = stored(first.agg(F.expr("bit_or(shiftleft(1L, cast(doc_id % 64 as int)))").alias("bits")), "kept-documents")
    known = F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept
    met = numbered.join(known, F.expr("doc_id div 64 = block"))
    return met.where("bit_get(bits, cast(doc_id % 64 as int)) = 1").select("document.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    found = find_personal_data(docs, keep_text=True)
    return found.withColumns({"text": F.col("masked"), "n_chars": F.length("masked").cast("bigint")}).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 5, 2, 1 and are repeated three times at most."""
    repeated = mix_sources(docs).withColumn("copy", F.explode(F.expr("array_repeat(1, cast(repeats as int))")))
    return repeated.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language ID", with_language),
    ("near duplicates", one_of_each_class),
    ("personal data", without_personal_data),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
