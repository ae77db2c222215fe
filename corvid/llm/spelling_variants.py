"""Spelling variants of a corpus's words, by sorted rotations.

A word with a terminator, written as a ring, can be read from any place. If the words
``a x b`` and ``a y b`` are read from behind the letter that differs, both begin with
``b $ a``, and so does ``a b`` when read from the same place. Sorted rotations therefore
put all words that differ in one letter next to each other. A run of equal beginnings
holds one word for each letter at most, so it is short whatever the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.storage import stored

#: Letters of the Latin alphabets of Western Europe.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
TERMINATOR = "$"
#: Different words that a task counts before it hands the counts on.
HELD_WORDS = 200_000


def _count(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def handed_on() -> pa.RecordBatch:
        rows = {w: n for w, n in counts.items() if len(w) >= least_length}
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.string()), pa.array(rows.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            # Lower-casing bytes leaves all but A-Z as they are.
            lowered = (text.as_py() or "").encode().lower().decode()
            counts.update(match[0] for match in LETTERS.finditer(lowered))
            if len(counts) > HELD_WORDS:
                yield handed_on()
    yield handed_on()


def frequent_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """(word, n): the runs of letters in the texts, A-Z lower-cased, that are long and frequent enough."""
    counted = docs.select(F.col("text").cast("string")).mapInArrow(lambda batches: _count(batches, least_length), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """(word, n, start, skips, counts): each word's rotations, whole ones and ones that skip their last letter.

    Where a letter is repeated, skipping any of its copies gives the same shorter word;
    ``counts`` marks the first copy, so that such a word is counted once.
    """
    whole = F.expr(f"transform(sequence(0, size), i -> struct(substr(word, i + 1) || '{TERMINATOR}' || substr(word, 1, i) as start, false as skips, true as counts))")
    skipping = F.expr(
        f"transform(sequence(1, size), i -> struct(substr(word, i + 1) || '{TERMINATOR}' || substr(word, 1, i - 1) as start, true as skips, "
        "i = 1 or substr(word, i, 1) <> substr(word, i - 1, 1) as counts))"
    )
    return words.withColumn("size", F.length("word")).select("word", "n", F.inline(F.concat(whole, skipping)))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n, n_near, best): how many words differ from each by one letter, and the most frequent of them."""
    run = Window.partitionBy("start")
    ranked = run.orderBy(F.desc("n"), "word")
    both = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = F.struct((-F.col("n")).alias("less"), F.col("word").alias("form"))
    scanned = rotations(words).select(
        "word",
        "n",
        F.when(F.col("skips"), F.count_if("skips").over(run) - 1 + F.when(F.col("counts"), F.count_if(~F.col("skips")).over(run)).otherwise(0))
        .otherwise(F.count_if(F.col("skips") & F.col("counts")).over(run))
        .alias("n_near"),
        F.when(F.row_number().over(ranked) == 1, F.nth_value(found, 2).over(both)).otherwise(F.first(found).over(both)).alias("best"),
    )
    alone = words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("struct<less:bigint,form:string>").alias("best"))
    return scanned.where("best is not null").union(alone).groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every (word, form): where the forms of forms end. Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while roots.where("moved").limit(1).count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Groups the words of ``docs`` by spelling: (word, form, root, n, n_near, form_n).

    Words are runs of letters with A-Z lower-cased, of ``least_length`` letters and
    ``least_count`` occurrences at least. Two are near if one inserted, deleted or replaced
    letter makes them equal. A word's form is its most frequent near word (ties: the first
    in the alphabet) if that occurs ``ratio`` times as often, else null; ``root`` is where
    the forms of forms end, the word itself without one. ``n_near`` counts near words.

    Only ``text`` is read. Null and empty texts hold no words, repeated rows count as often
    as they occur, and a table without frequent words gives no rows.
    """
    words = stored(frequent_words(docs, least_length, least_count), "frequent-words")
    near = neighbours(words).withColumn("kept", -F.col("best.less") >= ratio * F.col("n"))
    near = stored(near.select("word", "n", "n_near", F.expr("if(kept, best.form, null)").alias("form"), F.expr("if(kept, -best.less, null)").alias("form_n")), "near-words")
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
