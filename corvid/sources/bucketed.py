"""Stored tables that are merged into bucket by bucket.

A table's rows lie in buckets by the hash of one column. A merge reads the buckets that it
changes and writes them anew under its own version; all others stay as they are. Every
version ends with a list of the version in which each bucket was last written, so a read
opens each bucket once, however many merges there were. That list also commits the version:
a merge that failed before it left no trace, and one that runs again finds it and does nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corvid.sources import changelog

BUCKETS = 64
LAYOUT_SCHEMA = "bucket int, written int"


def bucket_of(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int")


def buckets_in(df: DataFrame, column: str) -> list[int]:
    """The buckets that the rows of ``df`` fall into, BUCKETS numbers at most."""
    return [r[0] for r in df.select(bucket_of(column)).distinct().collect()]


def newest(spark: SparkSession, path: str) -> int | None:
    """The last committed version, or None."""
    layouts = os.path.join(path, "layout")
    done = [v for v in changelog.versions(spark, layouts) if changelog.committed(spark, layouts, v)]
    return done[-1] if done else None


def layout(spark: SparkSession, path: str) -> dict[int, int]:
    """For each bucket that holds rows the version in which it was last written."""
    version = newest(spark, path)
    if version is None:
        return {}
    rows = spark.read.schema(LAYOUT_SCHEMA).parquet(changelog.version_path(os.path.join(path, "layout"), version)).collect()
    return {r.bucket: r.written for r in rows}


def read(spark: SparkSession, path: str, schema: str, buckets: list[int] | None = None) -> DataFrame:
    """The table's rows, or those of some buckets alone; empty if nothing was written."""
    folders = [
        os.path.join(changelog.version_path(os.path.join(path, "rows"), version), f"bucket={bucket}")
        for bucket, version in layout(spark, path).items()
        if buckets is None or bucket in buckets
    ]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], StructType.fromDDL(schema))


def write(df: DataFrame, path: str, version: int, column: str) -> None:
    """Replace the buckets that ``df`` has rows of; it must hold all their rows."""
    spark = df.sparkSession
    before = layout(spark, path)
    target = changelog.version_path(os.path.join(path, "rows"), version)
    placed = df.withColumn("bucket", bucket_of(column))
    placed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
    written = {b: version for b in changelog.numbered_folders(spark, target, "bucket=")}
    rows = spark.createDataFrame(sorted((before | written).items()), LAYOUT_SCHEMA)
    changelog.write_version(rows.coalesce(1), os.path.join(path, "layout"), version)
