"""Least squares from reduced triangles, validation and failure cases."""

import numpy as np
import pandas as pd
import pytest
from corvid.plans.regression import csv_regression, embeddings_regression, linear_regression, regression_by_dataset, regression_cross_validation
from corvid.sources.tables import read_table


def _obs(spark, rows, dataset="d"):
    return spark.createDataFrame([(dataset, i + 1, line) for i, line in enumerate(rows)], "dataset string, line_no bigint, line string")


def _numpy_fit(x, y):
    """Slopes and intercept from centred columns."""
    x, y = np.asarray(x, dtype="float64"), np.asarray(y, dtype="float64")
    slopes = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)[0]
    return [y.mean() - slopes @ x.mean(axis=0), *slopes]


def test_cross_validation_matches_a_loop_over_folds(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(83, 3)) + 1e6
    y = x @ [1, -2, 0.5] + rng.normal(size=83)
    lines = [("good", i + 1, ",".join(map(repr, map(float, [b, *a])))) for i, (a, b) in enumerate(zip(x, y))]
    lines += [("bad", 1, "1,2"), ("bad", 2, "x,2"), ("short", 1, "1,2"), ("short", 2, "2,3"), ("one fold", 5, "1"), ("one fold", 10, "2"), ("means", 1, "1"), ("means", 2, "4")]
    spark.createDataFrame([*lines, lines[0]], "dataset string, line_no bigint, line string").write.parquet(str(tmp_path / "observations.parquet"))
    got = {r.dataset: r[1:] for r in regression_cross_validation(spark, str(tmp_path)).collect()}
    off, off_mean = [], []
    for fold in range(5):
        held = np.arange(1, 84) % 5 == fold
        intercept, *slopes = _numpy_fit(x[~held] - 1e6, y[~held])
        off += list(y[held] - intercept - (x[held] - 1e6) @ slopes)
        off_mean += list(y[held] - y[~held].mean())
    assert got == {
        "good": ("ok", 83, pytest.approx(np.sqrt(np.mean(np.square(off)))), pytest.approx(np.sqrt(np.mean(np.square(off_mean))))),
        "bad": ("invalid", None, None, None),
        "short": ("singular", None, None, None),
        "one fold": ("singular", None, None, None),
        "means": ("ok", 2, 3.0, 3.0),
    }


def test_csv_file_fit(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(b"1,0\r\n3, 1\n2,2\r5,3\n")
    assert [r.beta for r in csv_regression(spark, str(tmp_path / "good.csv")).orderBy("i").collect()] == pytest.approx([1.1, 1.1])


def test_jobs_match_numpy(spark, sf0001):
    lines = {(r.dataset, r.line_no): r.line for r in read_table(spark, sf0001, "observations").where("dataset = 'fleet-telemetry'").collect()}
    v = np.array([[float(f) for f in line.split(",")] for line in lines.values()])
    expected = np.linalg.lstsq(np.column_stack([np.ones(len(v)), v[:, 1:]]), v[:, 0], rcond=None)[0]
    one = linear_regression(spark, sf0001).orderBy("i").collect()
    assert [r.beta for r in one] == pytest.approx(expected.tolist(), rel=1e-7, abs=1e-9)
    every = regression_by_dataset(spark, sf0001).where("dataset = 'fleet-telemetry'").orderBy("i").collect()
    assert [r.beta for r in every] == pytest.approx(expected.tolist(), rel=1e-7, abs=1e-9)
    rows = read_table(spark, sf0001, "embeddings").collect()
    x = np.array([r.embedding for r in rows], dtype="float64")
    wide = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), np.array([float(r.label) for r in rows]), rcond=None)[0]
    got = embeddings_regression(spark, sf0001).orderBy("i").collect()
    assert [r.beta for r in got] == pytest.approx(wide.tolist(), rel=1e-6, abs=1e-9)
