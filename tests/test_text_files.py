"""Text formats: stored indexes, scores, adjacency and rank states read back unchanged."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from corvid.sources import text_files as X


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_term_scores_round_trip_with_awkward_terms(spark, out_dir):
    rows = [
        ("#", "my file.txt", 0.5),
        ("#####", "a=b.txt", 1.25e-7),
        ("tab\tterm", "d.txt", -0.0),
        ("ab#", "d.txt", float("nan")),
        ("x", "é.txt", float("inf")),
        ("y", "d.txt", 0.1 + 0.2),
    ]
    df = spark.createDataFrame(rows, "term string, doc_id string, tfidf double")
    X.write_term_scores(df, out_dir, "tfidf")
    back = X.read_term_scores(spark, out_dir, "tfidf").collect()
    got = sorted((r.term, r.doc_id, repr(r.tfidf)) for r in back)
    assert got == sorted((t, d, repr(v)) for t, d, v in rows)


@pytest.mark.parametrize("doc", ["#lead.txt", "tab\there", "new\nline", "a#####b"])
def test_term_scores_reject_unstorable_doc_ids(spark, tmp_path, doc):
    df = spark.createDataFrame([("t", doc, 1.0)], "term string, doc_id string, tfidf double")
    with pytest.raises(PySparkException):
        X.write_term_scores(df, str(tmp_path / "bad"), "tfidf")


def test_parse_term_scores_rules(spark):
    # made-up stored lines, several deliberately malformed
    lines = _lines(
        spark,
        [
            "ab######d.txt\t0.5",
            "x\ty#####d\t1",
            "t#####d\tn/a",
            "t#####d\t 0.5 ",
            "t#####d\t1.2.3",
            "t#####d\t0.4O1",
            "t#####d\tNaN",
            "t#####d\t-Infinity",
            "t#####d\t1e3",
            "t#####d\t",
            "no delimiter\t1",
            "t#####d\t1\t2",
        ],
    )
    got = [(r.term, r.doc_id, r.value) for r in X.parse_term_scores(lines).collect()]
    assert got[0] == ("ab#", "d.txt", 0.5)
    assert got[1] == ("x\ty", "d", 1.0)
    values = [v for _, _, v in got[2:]]
    assert values[:3] == [0.0, 0.5, 0.0]
    assert values[3] == 0.0
    assert values[4] != values[4]
    assert values[5:] == [float("-inf"), 1000.0, 0.0]
    assert len(got) == 10


def test_rank_state_parse_examples(spark):
    lines = _lines(spark, ["A\t0.5#####B*#*#*#C", "A\tx#####", "B\t0.25", "no tab", "C\t1.5E-01#####*#*#*#D*#*#*#"])
    got = [(r.title, r.rank, r.links) for r in X.parse_rank_state(lines).collect()]
    assert got == [("A", 0.5, ["B", "C"]), ("A", 0.0, []), ("B", 0.25, []), ("C", 0.15, ["D"])]


def test_rank_state_round_trip(spark, out_dir):
    rows = [("A", 1 / 7, ["B", "B", "C"]), ("B", 0.15000000000000002, []), ("C d", 1e-300, ["tab\tlink", "#x"])]
    df = spark.createDataFrame(rows, "title string, rank double, links array<string>")
    X.write_rank_state(df, out_dir)
    back = sorted((r.title, r.rank, r.links) for r in X.read_rank_state(spark, out_dir).collect())
    assert back == sorted(rows)


@pytest.mark.parametrize("title,links", [("A\tB", ["x"]), ("A\nB", ["x"]), ("A", ["x*#*#*#y"]), ("A", ["x\ny"]), ("A", ["a*#", "b"]), ("A", ["", "b"])])
def test_adjacency_rejects_what_cannot_be_read_back(spark, tmp_path, title, links):
    df = spark.createDataFrame([(title, links)], "title string, links array<string>")
    with pytest.raises(PySparkException):
        X.write_adjacency(df, str(tmp_path / "bad"))
    with pytest.raises(PySparkException):
        X.write_rank_state(df.select("title", F.lit(0.5).alias("rank"), "links"), str(tmp_path / "bad2"))


@pytest.mark.parametrize("title", ["#A", "A#####B", "A*#*#*#B"])
def test_strict_titles(spark, tmp_path, title):
    df = spark.createDataFrame([(title, ["x"])], "title string, links array<string>")
    with pytest.raises(PySparkException):
        X.write_adjacency(df, str(tmp_path / "strict"), strict=True)
    X.write_adjacency(df, str(tmp_path / "lenient"))
    assert [(r.title, r.links) for r in X.read_adjacency(spark, str(tmp_path / "lenient")).collect()] == [(title, ["x"])]


def test_adjacency_round_trip(spark, out_dir):
    rows = [("A", ["B", "B", "C", "X"]), ("D", []), ("E", [" A ", "tab\tlink"]), ("F", ["a", "b*#"]), ("G", ["a*", "#*#*#b"])]
    df = spark.createDataFrame(rows, "title string, links array<string>")
    X.write_adjacency(df, out_dir)
    assert sorted((r.title, r.links) for r in X.read_adjacency(spark, out_dir).collect()) == sorted(rows)


def test_scores_written_in_order(spark, out_dir):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("c", 1.0)], "doc_id string, score double")
    X.write_scores(df, out_dir, "doc_id", "score", [F.desc("score"), F.asc("doc_id")])
    files = sorted(f for f in os.listdir(out_dir) if f.startswith("part-"))
    text = "".join(open(os.path.join(out_dir, f), encoding="utf-8").read() for f in files)
    assert text.splitlines() == ["a\t2.0", "b\t1.0", "c\t1.0"]


def test_file_corpus_reader(spark, tmp_path):
    root = tmp_path / "corpus"
    (root / "sub").mkdir(parents=True)
    (root / "my file.txt").write_text("cat dog\ncat\n", encoding="utf-8")
    (root / "sub" / "my file.txt").write_text("fish\n", encoding="utf-8")
    (root / "a+b.txt").write_text("x\n", encoding="utf-8")
    (root / "empty.txt").write_text("", encoding="utf-8")
    (root / "_SUCCESS").write_text("", encoding="utf-8")
    (root / ".hidden").write_text("secret\n", encoding="utf-8")
    docs = X.read_corpus_files(spark, str(root))
    got = sorted((r.doc_id, r.line) for r in docs.collect())
    assert got == [("a+b.txt", "x"), ("my file.txt", "cat"), ("my file.txt", "cat dog"), ("my file.txt", "fish")]
    assert X.corpus_file_count(spark, str(root)) == 3
