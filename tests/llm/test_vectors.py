"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from corvid.llm.embedding_dedup import near_duplicate_vectors
from corvid.llm.nearest_neighbours import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int, n string, grp int"
ODD = [(9001, None, 1), (9002, [0.0] * 32, 1), (9003, [float("nan")] * 32, 1), (9004, [None] * 32, 1), (9005, [1.0, 2.0], 1), (9006, [], None)]


def table(spark, vectors, labels):
    rows = [(i, [float(x) for x in v], int(lab) if lab >= 0 else None, "x", 1) for i, (v, lab) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows + [(*r, "x", 1) for r in ODD], SCHEMA).repartition(4)


def test_near_duplicates(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((400, 32))
    copies = np.repeat(base[:60], 5, axis=0) + rng.standard_normal((300, 32)) * rng.choice([0, 0.05, 0.12], 300)[:, None]
    hot = np.repeat(base[:1], 700, axis=0) + rng.standard_normal((700, 32)) * 0.05
    vectors = np.concatenate([base, copies, hot]).astype(np.float32).astype(float)
    labels = rng.integers(-1, 2, len(vectors))
    labels[700:] = 1
    result = near_duplicate_vectors(table(spark, vectors, labels)).toPandas().set_index("vec_id").sort_index()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    found = result.n_links.reindex(range(len(vectors))).to_numpy()
    assert (found <= linked.sum(axis=1)).all()
    assert found.sum() >= 0.98 * linked.sum()
    assert (result.kept == (result.component_id == result.index)).all()
    assert (result.loc[9001:].n_links == 0).all() and len(result) == len(vectors) + len(ODD)
    assert result.component_id[700:1400].nunique() <= 3


def test_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6000, 32)).astype(np.float32).astype(float)
    vectors[100:160] = vectors[0]
    df = table(spark, vectors, np.zeros(len(vectors)))
    result = nearest_neighbours(df, F.col("vec_id") % 20 == 0).toPandas().sort_values(["query_id", "rank"])
    queries = np.arange(0, 6000, 20)
    assert result.groupby("query_id").size().to_dict() == {q: 20 for q in queries}
    scores = vectors[queries] @ vectors.T
    hits = 0
    for q, own in zip(queries, scores):
        best = pd.DataFrame({"s": -own.round(9), "v": np.arange(6000)}).drop(q).sort_values(["s", "v"]).v[:20]
        mine = result[result.query_id == q]
        hits += len(set(best) & set(mine.vec_id))
        np.testing.assert_allclose(mine.score, own[mine.vec_id], atol=1e-9)
    assert hits >= 0.95 * 20 * len(queries)


def test_few_or_no_vectors(spark):
    df = table(spark, np.eye(32)[:3], np.zeros(3))
    result = nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in result] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0)]
    assert nearest_neighbours(df.limit(0), F.col("vec_id") == 0).collect() == []
    assert near_duplicate_vectors(df.limit(0)).collect() == []
    assert near_duplicate_vectors(df.where("vec_id > 9000")).count() == len(ODD)
