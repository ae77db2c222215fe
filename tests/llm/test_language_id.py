"""Language identification: accuracy on held-out texts of invented languages, and odd rows."""

from __future__ import annotations

import random

from corvid.llm.language_id import identify_languages, learn_languages

SYLLABLES = {"aa": ["ka", "lo", "min", "tes", "ur"], "bb": ["ka", "schu", "ben", "lich", "ur"], "cc": ["éa", "lo", "ñon", "tes", "ix"]}


def text_in(rng: random.Random, language: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words)).capitalize()


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, text_in(rng, lang, rng.choice([8, 30, 200])), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), [6, 2, 1], k=900))]
    train = spark.createDataFrame(rows[:600], "doc_id bigint, text string, lang string")
    test = spark.createDataFrame(rows[600:], "doc_id bigint, text string, lang string")
    result = identify_languages(test, learn_languages(train)).collect()
    assert sum(r.lang == r.lang_pred for r in result) >= 0.99 * len(result) == 297
    assert all(0 <= r.score <= 1 for r in result)


def test_odd_texts_and_clashing_columns(spark):
    rows = [(1, "kalo mintes ur", "aa")] * 3 + [(2, None, "aa"), (3, "", None), (4, "123 ... \U0001f600", None), (None, "日本語", None), (5, "x", "bb")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id bigint, text string, lang string, score string")
    result = identify_languages(docs, learn_languages(docs))
    assert [r.lang_pred for r in result.collect()] == ["aa"] * 3 + ["und", "und", "und", "aa", "aa"]
    assert identify_languages(docs.limit(0), learn_languages(docs)).collect() == []
    unlearned = identify_languages(docs, learn_languages(docs.limit(0)))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}
