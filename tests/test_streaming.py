"""Streaming jobs: results equal the batch jobs, copies count once, restarts resume."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from corvid.operators import text as T
from corvid.plans import incremental as I
from corvid.sources.tables import corpus_documents
from corvid.streaming.common import run_until_done

from .conftest import assert_same_rows


def _drop(folder, name, table: pa.Table, order: int):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    os.utime(path, (2_000_000 + order, 2_000_000 + order))


FILES = [(1, "/c/a.txt"), (2, "/c/b.txt"), (3, "/d/a.txt"), (4, "/c/_hidden.txt"), (5, "/c/empty.txt")]
LINES = [
    (1, 1, "cat cat dog"),
    (1, 2, "Cat, dog!"),
    (2, 1, "cat fish"),
    (3, 1, "dog"),
    (4, 1, "secret words"),
]


def _files_table(rows):
    ts = pa.array([0] * len(rows), pa.timestamp("us"))
    return pa.table({"file_id": [r[0] for r in rows], "path": [r[1] for r in rows], "modified_at": ts, "landed_at": ts})


def _lines_table(rows):
    ts = pa.array([0] * len(rows), pa.timestamp("us"))
    return pa.table({"file_id": [r[0] for r in rows], "line_no": [r[1] for r in rows], "line": [r[2] for r in rows], "landed_at": ts})


def test_day_by_day_merge_equals_one_pass_and_reruns_change_nothing(spark, tmp_path):
    day = 86_400_000_000
    rows = [(1, 1, "cat dog", 0), (1, 2, "dog", day), (2, 1, "cat", day), (1, 1, "cat dog", 2 * day), (3, 1, "fish", 2 * day)]
    lines = spark.createDataFrame(
        [(f, n, t, ts) for f, n, t, ts in rows], "file_id bigint, line_no bigint, line string, landed_us bigint"
    ).select("file_id", "line_no", "line", F.timestamp_micros("landed_us").alias("landed_at"))
    files = spark.createDataFrame(FILES, "file_id bigint, path string")
    stepwise, one_pass = str(tmp_path / "steps"), str(tmp_path / "once")
    days = I.landing_days(lines)
    for d in days:
        I.merge_day(lines, files, stepwise, d)
    stored = sorted(I.stored_counts(spark, stepwise).inputFiles())
    I.merge_day(lines, files, stepwise, days[1])
    assert sorted(I.stored_counts(spark, stepwise).inputFiles()) == stored
    I.merge_lines(lines, files, one_pass, days[-1])
    a = I.stored_counts(spark, stepwise).toPandas()
    b = I.stored_counts(spark, one_pass).toPandas()[list(a.columns)]
    expected = T.doc_word_count(corpus_documents(files, lines)).toPandas()[list(a.columns)]
    assert_same_rows(a, expected, ["term", "doc_id"])
    assert_same_rows(b, expected, ["term", "doc_id"])
