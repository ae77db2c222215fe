"""The corpus pipeline and its stages on small rows, odd ones included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(seed: int, words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "min", "tes", "ur", "ba"], k=3)) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "aa", s, None if t is None else len(t)) for i, t, s in rows], SCHEMA)


def test_stages_keep_the_columns_and_take_empty_tables(spark):
    for name, stage in P.STAGES[:-1]:
        assert stage(spark, table(spark, []), "").columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert stage(spark, table(spark, []), "").count() == 0, name


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [sentence(i) for i in range(3)]
    rows = [(None, texts[0], "a"), (7, texts[1], "a"), (7, texts[2], "b"), (8, texts[2] + " ka", "b"), (9, texts[0], None), (10, None, "a"), (11, "", "a")]
    kept = P.one_of_each_class(spark, table(spark, rows), "").collect()
    assert len(kept) == 5
    assert {r.text for r in kept} - {texts[2] + " ka", texts[2]} == {texts[0], texts[1], None, ""}


def test_texts_are_not_shuffled_to_the_kept_documents(spark):
    docs = table(spark, [(i, sentence(i % 300), "a") for i in range(400)]).repartition(3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64")
    try:
        kept = P.one_of_each_class(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.text for r in kept.collect()) == sorted(sentence(i) for i in range(300))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_documents_without_letters_go_and_missing_languages_are_filled_in(spark):
    docs = table(spark, [(i, sentence(i), "a") for i in range(20)] + [(20, None, "a"), (21, "123 !", "a")])
    docs = docs.withColumn("lang", F.expr("if(doc_id = 3, null, lang)"))
    kept = P.with_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(20))
    assert {r.lang for r in kept} == {"aa"}


def test_personal_data_is_masked(spark):
    # The address is made up for the test.
    kept = P.without_personal_data(spark, table(spark, [(1, "write to jane.doe@example.com today", "a"), (1, None, None)]), "").collect()
    assert "example.com" not in kept[0].text and kept[0].n_chars == len(kept[0].text)
    assert len(kept) == 2


def test_small_sources_are_repeated(spark):
    docs = table(spark, [(i, sentence(i), "a" if i % 10 else "b") for i in range(100)])
    counts = {r.source: r["count"] for r in P.mixed(spark, docs, "").groupBy("source").count().collect()}
    assert counts["b"] > 10 and 50 < counts["a"] <= 100


@pytest.mark.parametrize("rows", [0, 60])
def test_whole_pipeline(spark, tmp_path, rows):
    docs = table(spark, [(i, sentence(i % 50), ["a", "b", None][i % 3]) for i in range(rows)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = P.run(spark, str(tmp_path)).collect()
    assert bool(pieces) == bool(rows)
    assert {p.doc_id for p in pieces} <= set(range(rows))
    assert all(p.offset + p.length <= 4096 for p in pieces)
