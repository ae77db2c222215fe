"""Merge of newly landed corpus lines into a stored term-count table, day by day.

The store holds two tables in buckets (see ``corvid.sources.bucketed``): ``keys``, the
(file_id, line_no) merged so far, by file, and ``counts``, the occurrences of each term in
each document, by document. A merge counts only lines that are new, so repeated deliveries
count once, and reads only the buckets of the files and documents that got new lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import text as T
from corvid.session import work_dir
from corvid.sources import bucketed
from corvid.sources.tables import read_table, visible_files

KEYS_SCHEMA = "file_id bigint, line_no bigint"
COUNTS_SCHEMA = "term string, doc_id string, cnt bigint"


def day_number(ts) -> F.Column:
    """Days since 1970-01-01 of a UTC timestamp."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))


def merge_lines(lines: DataFrame, files: DataFrame, store: str, version: int) -> None:
    """Add the counts of all ``lines`` that the store does not hold yet, as its version ``version``.

    Versions must ascend; one that is committed already is left as it is, so a merge can
    be run again after any failure.
    """
    spark = lines.sparkSession
    keys_dir, counts_dir = os.path.join(store, "keys"), os.path.join(store, "counts")
    last = bucketed.newest(spark, keys_dir)
    if last is not None and last >= version:
        return
    landed = lines.select("file_id", "line_no", "line").distinct().persist()
    known = bucketed.read(spark, keys_dir, KEYS_SCHEMA, bucketed.buckets_in(landed, "file_id"))
    fresh = landed.join(known, ["file_id", "line_no"], "left_anti").persist()
    # The counts are committed first: a merge that ends in between finds them and adds only the keys.
    if (bucketed.newest(spark, counts_dir) or -1) < version:
        delta = T.doc_word_count(fresh.join(visible_files(files), "file_id")).persist()
        before = bucketed.read(spark, counts_dir, COUNTS_SCHEMA, bucketed.buckets_in(delta, "doc_id"))
        merged = before.union(delta).groupBy("term", "doc_id").agg(F.sum("cnt").alias("cnt"))
        bucketed.write(merged, counts_dir, version, "doc_id")
        delta.unpersist()
    bucketed.write(known.union(fresh.select("file_id", "line_no")), keys_dir, version, "file_id")
    fresh.unpersist()
    landed.unpersist()


def merge_day(lines: DataFrame, files: DataFrame, store: str, day: int) -> None:
    """Merge the lines that landed on ``day`` (days since 1970-01-01, UTC); days must come in order."""
    merge_lines(lines.where(day_number(F.col("landed_at")) == day), files, store, day)


def stored_counts(spark: SparkSession, store: str) -> DataFrame:
    return bucketed.read(spark, os.path.join(store, "counts"), COUNTS_SCHEMA)


def landing_days(lines: DataFrame) -> list[int]:
    """The distinct landing days, ascending (one row per day)."""
    return [r[0] for r in lines.select(day_number(F.col("landed_at")).alias("d")).distinct().orderBy("d").collect()]


def incremental_index_merge(spark: SparkSession, tables_dir: str, store: str | None = None, recent_days: int = 3) -> DataFrame:
    """Load the corpus's history into a stored count table, merge its last days one by one, and return the table.

    With a ``store`` that holds earlier days, only later ones are merged.
    """
    path = store or work_dir(spark, "term_counts")
    lines, files = read_table(spark, tables_dir, "corpus_lines"), read_table(spark, tables_dir, "corpus_files")
    days = landing_days(lines)
    history = days[: max(0, len(days) - recent_days)]
    if history and bucketed.newest(spark, os.path.join(path, "keys")) is None:
        merge_lines(lines.where(day_number(F.col("landed_at")) <= history[-1]), files, path, history[-1])
    for day in days:
        merge_day(lines, files, path, day)
    return stored_counts(spark, path)
