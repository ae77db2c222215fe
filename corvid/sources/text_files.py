"""Delimited text formats: readers and writers for stored indexes, graphs and ranks.

Formats, one record per line:

- term scores   ``term#####doc_id<TAB>value``
- scores        ``key<TAB>value``
- adjacency     ``title<TAB>link*#*#*#link...``
- rank state    ``title<TAB>rank#####link*#*#*#link...``

Readers take a DataFrame with a ``line`` column (a text file read with
``spark.read.text`` or a table of stored lines) so the same parsing serves both.
Writers validate keys inside the write itself: a value that would not read back
makes the Spark job fail with a clear error instead of writing a corrupt file.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.text import base_name, double_text, is_hidden_name, lenient_double

TERM_DOC_SEP = "#####"
LINK_SEP = "*#*#*#"
LINK_SEP_PATTERN = r"\*#\*#\*#"

# TERM#####DOC<TAB>VALUE, TERM as long as possible, no tab in DOC or VALUE.
TERM_SCORE_PATTERN = r"(?s)^(.*)#####([^\t]*)\t([^\t]*)$"


# ---------------------------------------------------------------- readers

def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files as rows of ``line``."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_corpus_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files under ``paths`` as (doc_id, line): each line tagged with its file's base name.

    One row per line keeps large files splittable. Subfolders are read too; files whose
    names start with '.' or '_' are skipped, and a byte order mark at the start of a file is
    no text. Files with equal names are one document.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(paths).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("name"))
    decoded = F.url_decode(F.replace(F.col("name"), F.lit("+"), F.lit("%2B")))
    return raw.select(base_name(decoded).alias("doc_id"), "line").where(~is_hidden_name(F.col("doc_id")))


def corpus_file_count(spark: SparkSession, paths: str | list[str]) -> int:
    """Number of distinct document names under ``paths``, empty files included.

    Spark's readers pass over empty files, so the names come from the listing that Spark
    keeps of any folder it reads.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(paths).inputFiles()
    return len({name for name in (unquote(f.rsplit("/", 1)[-1]) for f in files) if name[0] not in "._"})


def parse_term_scores(lines: DataFrame, keep: list[str] | None = None, value_col: str = "value") -> DataFrame:
    """(keep..., term, doc_id, value) from stored ``term#####doc<TAB>value`` lines.

    Lines of another shape are skipped. The value is read leniently: a trimmed
    decimal, NaN or Infinity, anything else 0.0. Repeated lines stay repeated.
    """
    keep = keep or []
    line = F.col("line")
    parsed = lines.where(line.rlike(TERM_SCORE_PATTERN)).select(
        *keep,
        F.regexp_extract(line, TERM_SCORE_PATTERN, 1).alias("term"),
        F.regexp_extract(line, TERM_SCORE_PATTERN, 2).alias("doc_id"),
        lenient_double(F.regexp_extract(line, TERM_SCORE_PATTERN, 3)).alias(value_col),
    )
    return parsed


def _after_first_tab(line: Column) -> Column:
    return F.substr(line, F.instr(line, "\t") + 1)


def _split_links(text: Column) -> Column:
    return F.filter(F.split(text, LINK_SEP_PATTERN), lambda x: x != "")


def parse_adjacency(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(keep..., title, links) from ``title<TAB>a*#*#*#b`` lines; lines without a tab are skipped."""
    keep = keep or []
    line = F.col("line")
    return lines.where(F.instr(line, "\t") > 0).select(
        *keep, F.substring_index(line, "\t", 1).alias("title"), _split_links(_after_first_tab(line)).alias("links")
    )


def parse_rank_state(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(keep..., title, rank, links) from ``title<TAB>rank#####links`` lines.

    The title ends at the first tab, the rank text at the first '#####'; links
    follow it (none without '#####'). An unreadable rank is 0.0. Lines without
    a tab are skipped.
    """
    keep = keep or []
    line = F.col("line")
    rest = _after_first_tab(line)
    sep_at = F.instr(rest, TERM_DOC_SEP)
    links_text = F.when(sep_at > 0, F.substr(rest, sep_at + len(TERM_DOC_SEP))).otherwise(F.lit(""))
    return lines.where(F.instr(line, "\t") > 0).select(
        *keep,
        F.substring_index(line, "\t", 1).alias("title"),
        lenient_double(F.substring_index(rest, TERM_DOC_SEP, 1)).alias("rank"),
        _split_links(links_text).alias("links"),
    )


def read_term_scores(spark: SparkSession, paths: str | list[str], value_col: str = "value") -> DataFrame:
    return parse_term_scores(read_lines(spark, paths), value_col=value_col)


def read_adjacency(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return parse_adjacency(read_lines(spark, paths))


def read_rank_state(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return parse_rank_state(read_lines(spark, paths))


# ---------------------------------------------------------------- writers

def _checked(value: Column, bad: Column, message: str) -> Column:
    """``value``, or a job failure carrying ``message`` where ``bad`` holds."""
    return F.when(bad, F.raise_error(F.concat(F.lit(message), F.coalesce(value.cast("string"), F.lit("null"))))).otherwise(value)


def _has_break(c: Column) -> Column:
    return c.contains("\t") | c.contains("\n") | c.contains("\r")


def term_score_lines(df: DataFrame, value_col: str, doc_col: str = "doc_id") -> DataFrame:
    """``term#####doc<TAB>value`` lines; fails on doc ids that would not read back."""
    doc = F.col(doc_col).cast("string")
    bad_doc = doc.isNull() | doc.startswith("#") | _has_break(doc) | doc.contains(TERM_DOC_SEP)
    bad_term = F.col("term").isNull()
    value = F.col(value_col)
    value_text = double_text(value) if dict(df.dtypes)[value_col] in ("double", "float") else value.cast("string")
    line = F.concat(
        _checked(F.col("term"), bad_term, "null term: "),
        F.lit(TERM_DOC_SEP),
        _checked(doc, bad_doc, "doc id cannot be stored as text: "),
        F.lit("\t"),
        F.coalesce(value_text, F.lit("NaN")),
    )
    return df.sortWithinPartitions("term", doc_col).select(line.alias("value"))


def write_term_scores(df: DataFrame, path: str, value_col: str, doc_col: str = "doc_id", mode: str = "errorifexists") -> None:
    """Store (term, doc_id, value) rows as ``term#####doc<TAB>value`` text."""
    term_score_lines(df, value_col, doc_col).write.mode(mode).text(path)


def score_lines(df: DataFrame, key_col: str, value_col: str) -> Column:
    """``key<TAB>value`` as a column; fails on keys holding a tab or line break."""
    key = F.col(key_col).cast("string")
    bad = key.isNull() | _has_break(key)
    value = F.col(value_col)
    value_text = double_text(value) if dict(df.dtypes)[value_col] in ("double", "float") else value.cast("string")
    return F.concat(_checked(key, bad, "key cannot be stored as text: "), F.lit("\t"), value_text)


def write_scores(df: DataFrame, path: str, key_col: str, value_col: str, order: list[Column] | None = None, mode: str = "errorifexists") -> None:
    """Store ``key<TAB>value`` lines, globally ordered by ``order`` when given.

    The total order comes from a range-partitioned sort: part files follow the
    order and each is sorted, with no single task holding all rows.
    """
    out = df.orderBy(*order) if order else df
    out.select(score_lines(df, key_col, value_col).alias("value")).write.mode(mode).text(path)


def _bad_title(title: Column, strict: bool = False) -> Column:
    """Titles that would not read back: null, or holding a tab or line break.

    A title ends at the first tab, so '#' and '#####' inside it are harmless;
    ``strict`` rejects them too, along with the link delimiter.
    """
    bad = title.isNull() | _has_break(title)
    if strict:
        bad = bad | title.startswith("#") | title.contains(TERM_DOC_SEP) | title.contains(LINK_SEP)
    return bad


def _links_text(links: Column, title: Column) -> Column:
    """``links`` as one text; fails exactly where they would not read back.

    Such links are null or empty, hold a line break or the delimiter, or end so that they
    form one together with the delimiter. A tab is allowed: readers split at the first tab only.
    """
    text = F.array_join(links, LINK_SEP)
    kept = _split_links(text).eqNullSafe(links) & ~text.contains("\n") & ~text.contains("\r")
    return F.when(kept, text).otherwise(F.raise_error(F.concat(F.lit("links cannot be stored as text for "), title)))


def adjacency_lines(df: DataFrame, strict: bool = False) -> DataFrame:
    title = _checked(F.col("title"), _bad_title(F.col("title"), strict), "title cannot be stored as text: ")
    links = _links_text(F.col("links"), F.col("title"))
    return df.sortWithinPartitions("title").select(F.concat(title, F.lit("\t"), links).alias("value"))


def write_adjacency(df: DataFrame, path: str, mode: str = "errorifexists", strict: bool = False) -> None:
    """Store (title, links) rows as ``title<TAB>a*#*#*#b`` text."""
    adjacency_lines(df, strict).write.mode(mode).text(path)


def rank_state_lines(df: DataFrame, strict: bool = False) -> DataFrame:
    title = _checked(F.col("title"), _bad_title(F.col("title"), strict), "title cannot be stored as text: ")
    links = _links_text(F.col("links"), F.col("title"))
    line = F.concat(title, F.lit("\t"), double_text(F.col("rank")), F.lit(TERM_DOC_SEP), links)
    return df.sortWithinPartitions("title").select(line.alias("value"))


def write_rank_state(df: DataFrame, path: str, mode: str = "errorifexists", strict: bool = False) -> None:
    """Store (title, rank, links) rows as ``title<TAB>rank#####a*#*#*#b`` text."""
    rank_state_lines(df, strict).write.mode(mode).text(path)


def stored_rounds(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the rounds stored completely as ``<path>/iteration-<n>``, ascending (a listing of names)."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/iteration-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(int(f.getPath().getParent().getName().removeprefix("iteration-")) for f in found)
