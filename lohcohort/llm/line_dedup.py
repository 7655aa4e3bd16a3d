"""Removal of lines that repeat, exactly or with one word changed, anywhere in the corpus.

Two lines are copies when their words are equal, near copies when one word inserted,
removed or replaced turns one into the other. The earliest line, by ``doc_id`` and line
number, stays.

Near copies are found through deletion neighbourhoods: a line emits a hashed key for its
words and for its words without each single one of them, and near copies share a key. As
one edit leaves the first or the last half of the words untouched, and all but one eighth
of them, only lines that share such parts with another line emit their neighbourhood; no
near copy is lost.
Each key keeps its earliest line alone, so a key that a third of the corpus shares costs
one row a line, never a pair of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.llm.columns import lines, words
from lohcohort.llm.storage import drop, keep

#: Shorter lines ("Yes.", a heading) recur in unrelated texts and stay.
MIN_WORDS = 5
#: One edit in fewer words than this changes what a line says.
NEAR_WORDS = 10


def outer_parts(w: Column, blocks: int) -> Column:
    """Keys of a word list without each of its ``blocks`` equal parts in turn.

    One edit lies inside one part, so near copies share a key. Parts are measured on the
    shorter of two lines: the keys are given for partners with as many words or one more,
    and again for partners with one word fewer.
    """
    keys = []
    for shorter in (0, 1):
        size = F.size(w) - shorter
        cut = [F.floor(size * b / blocks).cast("int") for b in range(blocks + 1)]
        for b in range(blocks):
            after = size - cut[b + 1]
            keys.append(F.xxhash64(F.lit(b), size, F.slice(w, F.lit(1), cut[b]), F.slice(w, F.size(w) - after + 1, after)))
    return F.array(*keys)


def sharing_lines(lines_with_parts: DataFrame) -> DataFrame:
    """Hashes of the lines that share one of their ``parts`` with another line."""
    parts = lines_with_parts.select("line", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a <> b").select("part")
    return parts.join(shared, "part", "left_semi").select("line").distinct()


def line_table(docs: DataFrame) -> DataFrame:
    """``place`` (doc_id, line number), ``line`` hash and keys of both halves of each line that takes part."""
    # Words are cut before the lines are spread, as a filter on them would else cut them again.
    exploded = docs.select("doc_id", F.posexplode(F.transform(lines(F.col("text")), words)).alias("line_no", "w"))
    parts = exploded.filter(F.size("w") >= MIN_WORDS)
    halves = F.when(F.size("w") >= NEAR_WORDS, outer_parts(F.col("w"), 2))
    return parts.select(F.struct("doc_id", "line_no").alias("place"), F.xxhash64("w").alias("line"), halves.alias("parts"))


def neighbourhood(w: Column) -> Column:
    """Hashed keys of a word list: itself, and without each word in turn.

    ``kind`` 0 is the whole list and 1 the list without a word, which meet when a word was
    inserted; ``kind`` 2 also hashes the place of the missing word, for replaced words.
    """
    key = lambda hashed, kind: F.struct(hashed.alias("key"), F.lit(kind).alias("kind"))
    both = lambda a, b: a.bitwiseXOR(b)
    whole = lambda words: F.aggregate(F.transform(words, lambda word, i: F.xxhash64(word, i)), F.lit(0).cast("long"), both)
    # A list's key combines the hashes of its words and their places, so that moving the gap
    # on by one word takes one step.
    first_gap = whole(F.slice(w, F.lit(2), F.size(w)))
    steps = F.transform(F.sequence(F.lit(0), F.size(w) - 2), lambda i: both(F.xxhash64(F.get(w, i), i), F.xxhash64(F.get(w, i + 1), i)))
    gaps = F.aggregate(steps, F.array(first_gap), lambda found, step: F.concat(found, F.array(both(F.element_at(found, -1), step))))
    shorter = F.transform(gaps, lambda hashed, i: F.array(key(hashed, 1), key(F.xxhash64(hashed, i), 2)))
    return F.concat(F.array(key(whole(w), 0)), F.flatten(shorter))


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether at most one word inserted, removed or replaced turns ``a`` into ``b``."""

    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: F.coalesce(p == q, F.lit(False))), False)
        return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(x), F.size(y)))

    longer = F.greatest(F.size(a), F.size(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (common(a, b) + common(F.reverse(a), F.reverse(b)) >= longer - 1)


def near_copies(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Hashes of distinct lines that have an earlier near copy.

    ``distinct`` has one row for each different line with its earliest ``place``.
    """
    maybe = distinct.join(sharing_lines(distinct), "line", "left_semi").select("line", "place")
    by_doc = maybe.groupBy(F.col("place.doc_id").alias("of_doc")).agg(F.collect_list(F.struct("line", "place")).alias("found"))
    texts = keep(
        docs.select("doc_id", "text")
        .join(by_doc, F.col("doc_id") == F.col("of_doc"))
        .select(lines(F.col("text")).alias("all"), F.explode("found").alias("x"))
        .select("x.line", "x.place", words(F.get("all", F.col("x.place.line_no"))).alias("w"))
        .withColumn("parts", outer_parts(F.col("w"), 8))
    )
    near_texts = texts.join(sharing_lines(texts), "line", "left_semi")
    keys = keep(near_texts.select("line", "place", F.explode(neighbourhood(F.col("w"))).alias("k")).select("line", "place", "k.*"))
    whole = F.col("kind") == 0
    earliest = (
        keys.groupBy("key")
        .agg(F.min(F.when(whole, F.col("place"))).alias("whole"), F.min(F.when(~whole, F.col("place"))).alias("part"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    partner = F.when(F.col("kind") == 1, F.col("whole")).otherwise(F.col("part"))
    pairs = keys.join(earliest, "key").select("line", partner.alias("earlier"), "place").filter("earlier < place").distinct()
    sides = pairs.join(texts.select("line", "w"), "line").join(
        texts.select(F.col("place").alias("earlier"), F.col("w").alias("v")), "earlier"
    )
    near = keep(sides.filter(within_one_edit(F.col("w"), F.col("v"))).select("line").distinct())
    drop(texts, keys)
    return near


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed``, the numbers (from 0) of its lines that have an earlier copy."""
    table = keep(line_table(docs))
    earliest = table.groupBy("line").agg(F.min("place").alias("place"), F.count("*").alias("n"), F.first("parts").alias("parts"))
    distinct = keep(earliest)
    near = near_copies(docs, distinct)
    copied = distinct.join(near.withColumn("near", F.lit(True)), "line", "left").filter("near or n > 1").select("line", F.col("place").alias("first"), "near")
    extra = table.select("line", "place").join(copied, "line").filter("near or place > first")
    removed = keep(extra.groupBy(F.col("place.doc_id").alias("of_doc")).agg(F.collect_list("place.line_no").alias("removed")))
    drop(table, distinct, near)
    return removed


def counted_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs``, its text without repeated lines, as ``row``, and how many it lost as ``n_removed``."""
    removed = repeated_lines(docs)
    text = F.col("row.text")
    kept = F.filter(lines(text), lambda line, i: ~F.array_contains("removed", i))
    cut = F.when(F.col("removed").isNull(), text).otherwise(F.array_join(kept, "\n"))
    # Both sides grow with the corpus: never broadcast, however small one may be today.
    # The row is kept apart, so that no column of it clashes with the columns joined to it.
    rows = docs.select(F.col("doc_id").alias("of_doc"), F.struct(*docs.columns).alias("row"))
    joined = rows.join(removed.hint("merge"), "of_doc", "left")
    return joined.select(F.col("row").withField("text", cut).alias("row"), F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and how many as ``n_removed``.

    ``doc_id`` must name one row; rows repeated under one id lose the same lines. Null
    texts stay null, other columns stay as they are, but for one named ``n_removed``, which
    is replaced. Lines without words always stay, and an empty table gives an empty result.
    """
    others = [c for c in docs.columns if c != "n_removed"]
    return counted_rows(docs).select(*[F.col("row").getField(c).alias(c) for c in others], "n_removed")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's id, remaining text and number of removed lines."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without repeated lines; those with nothing left, being copies, go.

    ``n_chars`` is the length of the text that remains.
    """
    text = F.col("row.text")
    some_left = (F.col("n_removed") == 0) | (F.size(words(text)) > 0)
    kept = counted_rows(docs).filter(some_left)
    return kept.select(F.col("row").withField("n_chars", F.char_length(text).cast("long")).alias("row")).select([F.col("row").getField(c).alias(c) for c in docs.columns])
