"""Spelling variants: rare words one letter away from a much more frequent one.

Words that differ by one inserted, deleted or replaced letter are found through grams of
variable length. A dictionary lists the grams that many words hold; at each place of a word
its gram grows until it leaves the dictionary, so that grams are short where a word is
unusual and longer where it is not. An edit changes only the grams that cover its place.
Each word therefore knows how many of its grams one edit can affect at most, and listing it
under one more of its grams, the rarest first, is enough: near words share one of them, at
the same distance from their start or from their end. Words that meet in a list are
verified there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lohcohort.llm.storage import drop, keep

#: Runs of Latin letters, accented ones included.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Letters and occurrences that make a word worth comparing; shorter words have too many neighbours of their own.
MIN_LETTERS, MIN_COUNT = 6, 5
#: Shortest and longest gram. No edit may affect all grams of a word, so none is longer than the shortest word.
SHORTEST, LONGEST = 2, 5
#: Grams in fewer words than this are rare; a larger vocabulary raises it, so that the dictionary keeps its size limit.
RARE, DICTIONARY = 20, 200_000
#: How many times as frequent as its variant a form must be.
TIMES = 5
START, END = "\x02", "\x03"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters of at least ``MIN_LETTERS``, A-Z in lower case; a null text has none."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    long_run = LETTERS.replace("+", f"{{{MIN_LETTERS},}}")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(long_run), F.lit(0))).alias("word"))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """How many times words hold each gram that is not rare; at most ``DICTIONARY`` grams."""
    padded = F.concat(F.lit(START), "word", F.lit(END))
    places = words.select(F.sum(F.length(padded))).first()[0] or 0
    rare = max(RARE, places * (LONGEST - SHORTEST + 1) // DICTIONARY)
    grams = lambda size: F.transform(F.sequence(F.lit(1), F.length(padded) - size + 1), lambda at: F.substring(padded, at, F.lit(size)))
    every = F.concat(*[grams(size) for size in range(SHORTEST, LONGEST + 1)])
    counts = words.select(F.explode(every).alias("gram")).groupBy("gram").count().filter(F.col("count") > rare)
    return {row["gram"]: row["count"] for row in counts.collect()}


def listed_grams(word: str, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The grams, with their places, that a word is listed under; places are counted from the start and, below zero, from the end."""
    text = START + word + END
    grams, cover = [], [0] * (len(text) + 1)
    for start in range(len(text) - SHORTEST + 1):
        end = start + SHORTEST
        while end < min(start + LONGEST, len(text)) and text[start:end] in frequent:
            end += 1
        gram = text[start:end]
        grams.append((frequent.get(gram, 0), gram, start))
        cover[start] += 1
        cover[end] -= 1
    affected = over = 0
    for change in cover:
        over += change
        affected = max(affected, over)
    return [key for _, gram, start in sorted(grams)[: affected + 1] for key in ((gram, start), (gram, start - len(text)))]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for each two words one edit apart, in both directions.

    ``words`` has each ``word``, of at least ``MIN_LETTERS`` letters, once, with its ``n``.
    """
    frequent = frequent_grams(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = [(i, *key) for i, word in enumerate(batch.column(0).to_pylist()) for key in listed_grams(word, frequent)]
            at, grams, places = zip(*listed, strict=True) if listed else ((), (), ())
            own = batch.take(pa.array(at, pa.int64()))
            yield pa.record_batch([*own.columns, pa.array(grams, pa.string()), pa.array(places, pa.int32())], names=["word", "n", "gram", "place"])

    lists = keep(words.select("word", "n").mapInArrow(run, "word string, n long, gram string, place int"))
    other = lists.select("gram", "place", F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    found = lists.join(other, ["gram", "place"]).filter((F.col("word") < F.col("near")) & one_edit)
    pairs = keep(found.select("word", "n", "near", "near_n").distinct())
    drop(lists)
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, for each row of ``word`` and ``form``.

    Every round doubles the steps taken. Counts grow from form to form, so there are no circles.
    """
    reached = keep(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = keep(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        drop(reached)
        reached = moved
        if moved.filter("moved").isEmpty():
            return moved.select("word", "root")


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """The words that occur often enough, each with the form it is probably a variant of.

    ``occurrences`` has a row for each occurrence of a ``word``. Returned are ``word``,
    ``form``, ``root``, its count ``n``, the number of words one edit away ``n_near``, and
    the form's count ``form_n``. The form is the most frequent near word, of equal ones the
    first in code-point order, if it is ``TIMES`` as frequent as the word; else null. ``root``
    follows the forms to the last. Null words do not count, further columns are ignored, and
    an empty table gives an empty result.
    """
    counted = occurrences.filter(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    words = keep(counted.filter(F.col("n") >= MIN_COUNT))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = words.join(near, "word", "left").withColumn("best", F.when(-F.col("best.n") >= TIMES * F.col("n"), F.col("best")))
    formed = keep(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))
    drop(words)
    ends = roots(formed.filter("form is not null"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
