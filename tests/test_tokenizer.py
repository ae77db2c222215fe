"""Token rules: words of letters, digits, '_' and combining marks; every other run is a token."""

import pytest
from pyspark.sql import functions as F

from corvid.functions.text import tokens

CASES = [
    ("Hello, world!", ["Hello", ",", "world", "!"]),
    ("don't stop", ["don", "'", "t", "stop"]),
    ("3.14 a_b", ["3", ".", "14", "a_b"]),
    ("Cat cat", ["Cat", "cat"]),
    ("café niño", ["café", "niño"]),
    ("C# x", ["C", "#", "x"]),
    ("a. (b)", ["a", ". (", "b", ")"]),
    ("a.\n(b", ["a", ".", "(", "b"]),
    ("a\r\nb", ["a", "b"]),
    ("  - x", ["  -", "x"]),
    ("end. ", ["end", ". "]),
    ("   ", ["   "]),
    ("", []),
    # a decomposed accent (e + U+0301) stays inside its word
    ("café au", ["café", "au"]),
    # Cyrillic, Greek and CJK letters are word characters; emoji are not
    ("Привет мир", ["Привет", "мир"]),
    ("λόγος, ἔργον", ["λόγος", ",", "ἔργον"]),
    ("東京 2026", ["東京", "2026"]),
    ("ok 🙂 fine", ["ok", "🙂", "fine"]),
    # tab, vertical tab and form feed touching a word are dropped
    ("a\tb\x0bc\x0cd", ["a", "b", "c", "d"]),
    # a zero-width space is no word character and no blank
    ("a​b", ["a", "​", "b"]),
    ("#####", ["#####"]),
    ("x_́y", ["x_́y"]),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_tokens(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(tokens(F.col("text")).alias("t")).first()["t"] == expected


def test_null_text_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "text string")
    got = df.select(F.explode(tokens(F.col("text")))).count()
    assert got == 0


def test_long_token_is_handled(spark):
    long = "a_" * 50000 + "a"
    df = spark.createDataFrame([(long + " end",)], "text string")
    assert df.select(tokens(F.col("text")).alias("t")).first()["t"] == [long, "end"]
