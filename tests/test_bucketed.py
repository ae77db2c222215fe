"""Tables in buckets: what a merge reads and writes, and what a failed one leaves."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corvid.plans import incremental as I
from corvid.sources import bucketed as B

SCHEMA = "name string, n bigint"


def rows(spark, names, n):
    return spark.createDataFrame([(x, n) for x in names], SCHEMA)


def content(df):
    return {r.name: r.n for r in df.collect()}


def test_a_merge_replaces_only_its_buckets(spark, tmp_path):
    path = str(tmp_path / "table")
    assert B.read(spark, path, SCHEMA).collect() == [] and B.newest(spark, path) is None
    names = [f"k{i}" for i in range(500)]
    B.write(rows(spark, names, 1), path, 1, "name")
    before = set(B.read(spark, path, SCHEMA).inputFiles())
    changed = B.buckets_in(rows(spark, ["k7"], 2), "name")
    assert len(changed) == 1
    held = B.read(spark, path, SCHEMA, changed)
    assert len(held.inputFiles()) == 1 < len(before) / 50
    B.write(held.withColumn("n", F.when(F.col("name") == "k7", 2).otherwise(F.col("n")).cast("bigint")), path, 2, "name")
    after = set(B.read(spark, path, SCHEMA).inputFiles())
    assert len(after) == len(before) and len(after - before) == 1
    assert content(B.read(spark, path, SCHEMA)) == {x: 1 + (x == "k7") for x in names}


def test_an_uncommitted_version_is_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    B.write(rows(spark, ["a", "b"], 1), path, 1, "name")
    rows(spark, ["a", "c"], 5).withColumn("bucket", B.bucket_of("name")).write.partitionBy("bucket").parquet(os.path.join(path, "rows", "version=2"))
    assert content(B.read(spark, path, SCHEMA)) == {"a": 1, "b": 1}
    B.write(rows(spark, ["c"], 3), path, 2, "name")
    assert content(B.read(spark, path, SCHEMA))["c"] == 3


def test_merge_goes_on_where_it_was_interrupted(spark, tmp_path, monkeypatch):
    files = spark.createDataFrame([(1, "/a/one.txt"), (2, "/a/two.txt")], "file_id bigint, path string")
    lines = spark.createDataFrame([(1, 1, "cat dog"), (2, 1, "dog")], "file_id bigint, line_no bigint, line string")
    store, write = str(tmp_path / "store"), B.write

    def fails_on_keys(df, path, *rest):
        if path.endswith("keys"):
            raise OSError("the disk is full")
        write(df, path, *rest)

    monkeypatch.setattr(B, "write", fails_on_keys)
    try:
        I.merge_lines(lines, files, store, 1)
    except OSError:
        pass
    monkeypatch.setattr(B, "write", write)
    I.merge_lines(lines, files, store, 1)
    I.merge_lines(lines, files, store, 2)
    assert {(r.term, r.doc_id, r.cnt) for r in I.stored_counts(spark, store).collect()} == {("cat", "one.txt", 1), ("dog", "one.txt", 1), ("dog", "two.txt", 1)}
