"""Text retrieval operators: tokens, counts, TF, DF, IDF, TF-IDF and search.

All operators take and return DataFrames and are lazy. The corpus is expected
as rows of (doc_id, text) plus any carried key columns; doc_id keeps the
caller's type (string base names for file corpora, bigint for tables).

Weights follow these definitions:

- ``tf  = 1 + log10(cnt)``, cnt the occurrences of a term in a document
- ``idf = log10(1 + floor(N / df))`` (``idf="floor"``, integer division), or the
  textbook ``log10(N / df)`` (``idf="plain"``)
- ``tfidf = tf * idf``, with no length normalisation
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.text import tokens
from corvid.operators.block_search import answer_in_blocks, number_of_matches, with_all_terms
from corvid.session import checkpoint_dir

IDF_MODES = ("floor", "plain")
#: Documents whose phrases, or whose numbers, one task holds together.
PHRASE_BLOCK, COUNT_BLOCK = 1 << 12, 1 << 15


def tokenize(docs: DataFrame, text_col: str = "line", keys: Iterable[str] = ("doc_id",)) -> DataFrame:
    """One row per token occurrence: ``keys``, ordinal (1-based within its text) and term."""
    keys = list(keys)
    exploded = docs.select(*keys, F.posexplode(tokens(F.col(text_col))).alias("pos", "term"))
    return exploded.select(*keys, (F.col("pos") + 1).cast("int").alias("ordinal"), "term")


def terms_of(docs: DataFrame, text_col: str = "line", doc_col: str = "doc_id") -> DataFrame:
    """(term, doc_id) per token occurrence, without ordinals."""
    return docs.select(F.explode(tokens(F.col(text_col))).alias("term"), F.col(doc_col).alias("doc_id"))


def doc_word_count(docs: DataFrame, text_col: str = "line", doc_col: str = "doc_id") -> DataFrame:
    """(term, doc_id, cnt): occurrences of each term in each document.

    Counted as a partial aggregate in every task before the shuffle, so a common
    term contributes one row per task and document, not one per occurrence.
    """
    return terms_of(docs, text_col, doc_col).groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("cnt"))


def term_frequency(counts: DataFrame) -> DataFrame:
    """(term, doc_id, tf) with tf = 1 + log10(cnt)."""
    return counts.select("term", "doc_id", (F.lit(1.0) + F.log10(F.col("cnt"))).alias("tf"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """(term, df): number of documents holding each term.

    Counted as postings with a positive ``cnt`` (all of them). Referring to
    ``cnt`` keeps this branch's input identical to the TF side's, so both read
    one shared shuffle of the counts instead of tokenizing the corpus twice.
    """
    return counts.groupBy("term").agg(F.sum(F.signum("cnt")).cast("bigint").alias("df"))


def corpus_size(files_or_docs: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """One row (n): the number of distinct documents, empty ones included."""
    return files_or_docs.agg(F.count_distinct(F.col(doc_col)).cast("bigint").alias("n"))


def corpus_size_value(files_or_docs: DataFrame, doc_col: str = "doc_id") -> int:
    """The number of distinct documents as a Python int (a one-row aggregate)."""
    return int(corpus_size(files_or_docs, doc_col).first()["n"])


def idf_expr(n: int | Column, df: Column, idf: str = "floor") -> Column:
    """IDF of a term found in ``df`` of ``n`` documents.

    ``floor``: log10(1 + floor(n / df)) with integer division, so a term found
    in every document still weighs log10(2). ``plain``: log10(n / df).
    """
    n_col = (n if isinstance(n, Column) else F.lit(int(n))).cast("bigint")
    df = df.cast("bigint")
    if idf == "floor":
        quotient = ((n_col - F.pmod(n_col, df)) / df).cast("bigint")
        return F.log10(F.lit(1) + quotient)
    if idf == "plain":
        return F.log10(n_col.cast("double") / df.cast("double"))
    raise ValueError(f"idf must be one of {IDF_MODES}, not {idf!r}")


def inverse_document_frequency(dfs: DataFrame, n: int, idf: str = "floor") -> DataFrame:
    """(term, df, idf) from (term, df) and the corpus size ``n``."""
    return dfs.select("term", "df", idf_expr(n, F.col("df"), idf).alias("idf"))


def broadcast_limit(spark) -> int:
    """Largest table, in bytes, that jobs broadcast: the session's join threshold."""
    value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30}
    text = value.strip().lower().removesuffix("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def small_side(df: DataFrame, text_col: str) -> bool:
    """Whether ``df``, a key column of text and a few numbers, is within the broadcast limit; it is measured, not estimated."""
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(text_col)).alias("chars")).first()
    limit = broadcast_limit(df.sparkSession)
    return 0 < limit and (size["rows"] or 0) * 32 + (size["chars"] or 0) <= limit


def count_requested(docs: DataFrame, terms: DataFrame, text_col: str = "line", doc_col: str = "doc_id") -> DataFrame:
    """(term, doc_id, cnt) of the terms in ``terms`` (term, distinct) alone.

    All other tokens are dropped before they are counted if the terms are few enough to be
    broadcast, else right after.
    """
    if not small_side(terms, "term"):
        return doc_word_count(docs, text_col, doc_col).join(terms, "term", "left_semi")
    asked = terms_of(docs, text_col, doc_col).join(F.broadcast(terms), "term", "left_semi")
    return asked.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("cnt"))


def weight_terms(counts: DataFrame, n: int, idf: str = "floor", store: bool = True) -> DataFrame:
    """(term, doc_id, tfidf) from (term, doc_id, cnt) and the corpus size ``n``.

    Document frequencies are a per-term aggregate joined back on term. The
    counts are checkpointed, so that both sides read them without counting again
    and no cache is left behind. The per-term table is measured before the join: when its exact
    byte size is within the broadcast threshold it is broadcast, and the
    postings keep their (term, doc_id) spread with no shuffle by term;
    otherwise it is a shuffle join whose hot terms (a term in nearly every
    document) the adaptive skew join splits over several tasks. A window over
    the term would instead put all postings of a term in one task.

    With ``store=False`` nothing is stored (for few terms, or callers that build
    many indexes in one session); the per-term side is then planned by adaptive
    execution from its measured size.
    """
    if not store:
        joined = counts.join(document_frequency(counts), "term", "inner")
        tf = F.lit(1.0) + F.log10(F.col("cnt"))
        return joined.select("term", "doc_id", (tf * idf_expr(n, F.col("df"), idf)).alias("tfidf"))
    checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    dfs = document_frequency(counts).checkpoint()
    side = F.broadcast(dfs) if small_side(dfs, "term") else dfs
    joined = counts.join(side, "term", "inner")
    tf = F.lit(1.0) + F.log10(F.col("cnt"))
    return joined.select("term", "doc_id", (tf * idf_expr(n, F.col("df"), idf)).alias("tfidf"))


def tfidf(docs: DataFrame, n: int, idf: str = "floor", text_col: str = "line", doc_col: str = "doc_id") -> DataFrame:
    """The TF-IDF index (term, doc_id, tfidf) of a corpus of ``n`` documents."""
    return weight_terms(doc_word_count(docs, text_col, doc_col), n, idf)


def inverted_index(counts: DataFrame) -> DataFrame:
    """(term, postings): per term, array of (doc_id, tf) sorted by doc_id in byte order.

    Each posting list is one output value, so the longest list (a term found in
    nearly every document) must fit in one task; lists are built by partial
    aggregation, so only merging happens in that task.
    """
    tf = term_frequency(counts)
    postings = F.sort_array(F.collect_list(F.struct("doc_id", "tf")))
    return tf.groupBy("term").agg(postings.alias("postings"))


def vocabulary(counts: DataFrame, n: int, idf: str = "floor") -> DataFrame:
    """(term, total, df, idf): corpus-wide occurrences, document frequency and IDF."""
    stats = counts.groupBy("term").agg(F.sum("cnt").cast("bigint").alias("total"), F.sum(F.signum("cnt")).cast("bigint").alias("df"))
    return stats.select("term", "total", "df", idf_expr(n, F.col("df"), idf).alias("idf"))


def _distinct_terms(terms: Iterable[str]) -> list[str]:
    seen: dict[str, None] = {}
    for t in terms:
        if t is None:
            raise ValueError("query terms must not be null")
        seen.setdefault(t, None)
    return list(seen)


def match_terms(index: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Index rows whose term equals one of ``terms`` exactly (no tokenizing, case kept).

    The predicate is a plain IN list, so it is pushed below joins and
    aggregates and, on a stored index sorted by term, into the Parquet scan.
    """
    wanted = _distinct_terms(terms)
    if not wanted:
        return index.where(F.lit(False))
    return index.where(F.col("term").isin(wanted))


def search(index: DataFrame, terms: Iterable[str], weight_col: str = "tfidf") -> DataFrame:
    """(doc_id, score): OR query, summing the weights of matching index rows per document.

    Documents without a match are absent; no terms gives no rows.
    """
    return sum_weights(match_terms(index, terms), weight_col)


def sum_weights(matched: DataFrame, weight_col: str = "tfidf") -> DataFrame:
    """(doc_id, score): the summed weights of each document's rows."""
    return matched.groupBy("doc_id").agg(F.sum(weight_col).alias("score"))


def request_sets(requests: DataFrame) -> DataFrame:
    """(request_id, set_id, terms): each request once, with its distinct terms in order.

    Requests for the same terms share a set_id, the smallest request_id among them.
    Redelivered requests carry the same id and the same terms, so one copy is kept.
    """
    once = requests.select("request_id", F.array_sort(F.array_distinct("terms")).alias("terms")).distinct()
    return once.join(once.groupBy("terms").agg(F.min("request_id").alias("set_id")), "terms").select("request_id", "set_id", "terms")


def batch_search(index: DataFrame, requests: DataFrame, weight_col: str = "tfidf") -> DataFrame:
    """(request_id, doc_id, score) for every request and every document matching it.

    Each distinct set of terms is scored once and its scores serve all requests for it.
    If the requests are few enough to be broadcast, only the index is shuffled, by
    document, and all scores are summed where its rows lie. Else requests and index meet
    by term; both can hold a hot term, so that join relies on the adaptive skew split.
    """
    checkpoint_dir(requests.sparkSession)
    asked = request_sets(requests).checkpoint()
    wanted = asked.where(F.col("request_id") == F.col("set_id")).select("set_id", F.explode("terms").alias("term"))
    named, index = asked.select("request_id", "set_id"), index.select("term", "doc_id", weight_col)
    if small_side(asked.select(F.array_join("terms", " ").alias("terms")), "terms"):
        wanted, named, index = F.broadcast(wanted), F.broadcast(named), index.repartition("doc_id")
    scores = index.join(wanted, "term").groupBy("set_id", "doc_id").agg(F.sum(weight_col).alias("score"))
    return scores.join(named, "set_id").select("request_id", "doc_id", "score")


def request_phrases(requests: DataFrame) -> DataFrame:
    """(request_id, phrases): each request once, with its distinct phrases in order; a phrase is a term's array of tokens.

    Terms without tokens are dropped, and requests of which nothing is left.
    """
    phrases = F.filter(F.transform("terms", tokens), lambda p: F.size(p) > 0)
    return requests.select("request_id", F.array_sort(F.array_distinct(phrases)).alias("terms")).distinct().where(F.size("terms") > 0)


def phrase_counts(docs: DataFrame, phrases: DataFrame, text_col: str = "line") -> DataFrame:
    """(term, doc_id, hits): how often each phrase of ``phrases`` (term, distinct) stands in the lines of each document.

    Lines are read once. At each place, runs of tokens are formed only of the lengths that
    phrases starting with its token have; a place where none starts is dropped before that.
    """
    starts = phrases.groupBy(F.col("term")[0].alias("first")).agg(F.collect_set(F.size("term")).alias("lengths"))
    words = docs.select("doc_id", tokens(F.col(text_col)).alias("words"))
    few = small_side(phrases.select(F.array_join("term", " ").alias("text")), "text")
    known = F.broadcast if few else lambda df: df
    # The longest phrase bounds what a place takes along of its line.
    longest = phrases.agg(F.max(F.size("term"))).first()[0] or 1
    places = words.select("doc_id", F.explode(F.transform("words", lambda _, i: F.slice("words", i + 1, F.lit(longest)))).alias("next"))
    started = places.withColumn("first", F.col("next")[0]).join(known(starts), "first")
    runs = started.select("doc_id", F.explode(F.transform(F.filter("lengths", lambda n: n <= F.size("next")), lambda n: F.slice("next", 1, n))).alias("term"))
    return runs.join(known(phrases), "term", "left_semi").groupBy("term", "doc_id").agg(F.count("*").alias("hits"))


def phrase_search(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, doc_id, hits) of the documents that hold every phrase of a request; hits are summed over its phrases.

    Equal requests are answered once, where the phrases of a block of documents lie.
    """
    checkpoint_dir(requests.sparkSession)
    asked = request_phrases(requests)
    asked = asked.join(asked.groupBy("terms").agg(F.min("request_id").alias("set_id")), "terms").checkpoint()
    once = asked.where("request_id = set_id")
    counts = phrase_counts(docs, once.select(F.explode("terms").alias("term")).distinct().checkpoint()).checkpoint()
    blocks = counts.select("doc_id").distinct().count() // PHRASE_BLOCK + 1
    # Tokens hold no line breaks, so that phrases joined by them stay different.
    block, phrase = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"), lambda t: F.array_join(t, "\n")
    lists = counts.groupBy(block.alias("block"), phrase("term").alias("term")).agg(F.collect_list(F.struct("doc_id", F.col("hits").alias("weight"))).alias("postings"))
    searches = once.select("set_id", F.transform("terms", phrase).alias("terms"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    held = answer_in_blocks(searches, lists.checkpoint(), with_all_terms)
    named = asked.select("request_id", "set_id")
    few = small_side(named.select(F.col("request_id").cast("string")), "request_id")
    return held.join(F.broadcast(named) if few else named, "set_id").select("request_id", "doc_id", F.col("value").cast("bigint").alias("hits"))


def similar_documents(index: DataFrame, doc_id: str, weight_col: str = "tfidf") -> DataFrame:
    """(doc_id, similarity): how much each other document's weights are like those of ``doc_id``, from 0 to 1.

    The similarity is the cosine of both lists of weights. Documents without a common term,
    and all if ``doc_id`` is not in the index, give no rows. The index is read twice, so it
    should be stored.
    """
    weight = F.col(weight_col)
    given = index.where(F.col("doc_id") == doc_id).select("term", weight.alias("given"))
    lengths = index.groupBy("doc_id").agg(F.sqrt(F.sum(weight * weight)).alias("length"))
    own = given.agg(F.sqrt(F.sum(F.col("given") * F.col("given"))).alias("own"))
    shared = index.where(F.col("doc_id") != doc_id).join(given, "term").groupBy("doc_id").agg(F.sum(weight * F.col("given")).alias("dot"))
    # One row, the length of the given document.
    return shared.join(lengths, "doc_id").join(F.broadcast(own)).select("doc_id", (F.col("dot") / F.col("length") / F.col("own")).alias("similarity"))


def matching_documents(pairs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, matches): how many documents hold at least one term of each set; sets without a match are absent.

    ``pairs`` are the different (term, doc_id), ``wanted`` the (set_id, term). Matches are
    counted where the terms of a block of numbered documents lie, and are never listed.
    """
    numbers = number_by(pairs.select("doc_id").distinct(), [F.asc("doc_id")], "number")
    posting = F.struct(F.pmod("number", F.lit(COUNT_BLOCK)).alias("doc_id"), F.lit(1).cast("tinyint").alias("weight"))
    placed = pairs.join(numbers, "doc_id").select(F.floor(F.col("number") / COUNT_BLOCK).cast("int").alias("block"), "term", posting.alias("posting"))
    lists = placed.groupBy("block", "term").agg(F.collect_list("posting").alias("postings")).checkpoint()
    last = lists.agg(F.max("block")).first()[0] or 0
    sets = wanted.groupBy("set_id").agg(F.collect_list("term").alias("terms")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
    return answer_in_blocks(sets, lists, number_of_matches, together=1 << 19).groupBy("set_id").agg(F.sum("value").cast("bigint").alias("matches"))


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    Written as a row_number filter, which the optimizer turns into a per-task
    group limit before the shuffle, so a large group never reaches one task whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(position_col, F.row_number().over(w))
    return ranked.where(F.col(position_col) <= k).withColumn(position_col, F.col(position_col).cast("int"))


def number_by(df: DataFrame, order: list[Column], position_col: str = "position", buckets: int | None = None) -> DataFrame:
    """Number all rows from 1 in the total order ``order`` (a distributed global rank).

    A window without a partition would move every row into one task. Instead
    the rows are range-partitioned by the order into ``buckets`` slices, each
    slice is numbered on its own, and the slice sizes (one row per slice, a
    bound fixed by ``buckets``) give each slice its offset. ``order`` must be
    a total order (break ties with a unique column) for positions to be stable.
    The ranged rows are checkpointed, as a second pass could cut the slices elsewhere.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_bucket", "inner")
    position = (F.col("_offset") + F.col("_local")).cast("int").alias(position_col)
    return numbered.select(*df.columns, position)


def approx_top_terms(terms: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms with their counts, ties in order of the terms.

    Counts are exact: terms are counted in every task before the shuffle, and only the
    first ``k`` of each task meet. All terms come back if there are fewer.
    """
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("count_estimate"))
    return counted.orderBy(F.desc("count_estimate"), F.asc("term")).limit(k)


def approx_document_frequency(pairs: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """(term, df_estimate) from (term, doc_id) occurrences, one theta sketch per term.

    A sketch is exact while a term is in fewer than 2^lg_config_k documents and keeps that
    many hashes after that (relative error about 1 / 2^(lg_k/2)), so memory per term is
    bounded and no (term, document) pair is shuffled.
    """
    sketch = F.theta_sketch_agg(F.col("doc_id").cast("string"), lg_config_k)
    return pairs.groupBy("term").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("df_estimate"))
