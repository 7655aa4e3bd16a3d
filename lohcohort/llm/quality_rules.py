"""Quality rules whose verdict depends on the host a document comes from.

Every document is measured on its whole text. Two base rules always reject: fewer than 50
words, or more than half of the words inside repeated three-word windows. The remaining
rules are soft, since each also hits good pages (tables, poems, code). Two things decide
whether a soft failure is believed, and they add up: how far the document itself breaks
the rule, and how often its host does. Host rates are shrunk towards the corpus with a
beta prior fitted to all hosts, so that a host with three documents is judged mostly by
the prior and a large one by its own record. Extreme documents are so rejected on any
host, and mild ones only on hosts that break the rule habitually; a document that breaks
no rule is always kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.llm.columns import SPACE_CLASS, bind, lines, words
from lohcohort.llm.storage import keep

MIN_WORDS = 50
#: Soft rules: each names a failure that is judged by the host's record.
SOFT_RULES = ("symbols", "line_copies", "word_length")
SYMBOLS = "#*$%&|<>"


def repeated_window_words(w: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once.

    Windows are compared by a 64-bit hash. Only texts with some repeated window are sorted:
    equal windows become neighbours, and the words they cover are counted from the sorted
    start positions, each start adding at most the three words up to the next start.
    """
    hashes = F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)),
    )

    def repeated_starts(h: Column, bits: Column) -> Column:
        keys = F.transform(h, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long")))
        window = lambda key: F.call_function("shiftright", key, bits)
        repeated = lambda s: F.filter(s, lambda x, k: (window(x) == window(F.get(s, k + 1))) | (window(x) == window(F.get(s, k - 1))))
        place = lambda key: key - F.call_function("shiftleft", window(key), bits)
        return F.sort_array(F.transform(bind(F.sort_array(keys), repeated), lambda x: place(x).cast("int")))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.coalesce(F.get(starts, k + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    # Enough bits for a start position; the rest of 64 holds the hash.
    repeated = lambda h: bind(bind(F.length(F.bin(F.size(h))), lambda bits: repeated_starts(h, bits)), covered)
    none = F.lit(0).cast("long")
    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(repeated(h)))


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: id, host and the counts the rules use; null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda line: line.rlike(f"[^{SPACE_CLASS}]")
    stats = bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )
    line_stats = bind(
        F.filter(lines(text), has_word),
        lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")),
    )
    return docs.select(
        "doc_id",
        F.col("source").alias("host"),
        F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        # A match runs to the end of its word, so each word counts once.
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]{{3}}[^{SPACE_CLASS}]*")).cast("long").alias("n_run_words"),
        stats.alias("w"),
        line_stats.alias("l"),
    ).select("doc_id", "host", "n_symbols", "n_run_words", "w.*", "l.*")


def rule_failures(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and one boolean ``<rule>_failed`` per soft rule."""
    n = F.col("n_words")
    return measured.withColumns(
        {
            "base_failed": (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * n),
            "symbols_failed": 10 * F.col("n_symbols") > n,
            "line_copies_failed": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
            "word_length_failed": (F.col("word_chars") < 3 * n) | (F.col("word_chars") > 12 * n),
        }
    )


def extremity(rule: str) -> Column:
    """How far a document that fails a soft rule breaks it: from 0, just so, to 1, beyond what good pages do.

    Tables, code and tags set single symbols between or beside words; runs of three in a
    fifth of the words, or three quarters of all characters, are extreme. So are three
    quarters of the lines being copies, and words of 1.5 or of 36 characters on average.
    """
    share = lambda count, total: F.coalesce(F.try_divide(count, total), F.lit(0.0))  # texts without words have none
    length = share("word_chars", "n_words")
    far = {
        "symbols": F.greatest(5 * share("n_run_words", "n_words"), 4 * share("n_symbols", "word_chars") - 2),
        "line_copies": (share("n_dup_lines", "n_lines") - 0.3) / 0.45,
        "word_length": F.greatest((3 - length) / 1.5, (length - 12) / 24),
    }
    return F.least(F.greatest(far[rule], F.lit(0.0)), F.lit(1.0))


def host_rates(failures: DataFrame) -> DataFrame:
    """Per host the shrunk failure rate of each soft rule, and the rate expected of any host.

    The prior beta(a, b) has the mean and variance of the hosts' raw rates, weighted by
    their documents. With one host, or hosts that all agree, the variance is zero and the
    prior is as heavy as ``MAX_PRIOR`` documents.
    """
    counts = failures.groupBy("host").agg(
        F.count("*").alias("n"), *[F.sum(F.col(f"{r}_failed").cast("long")).alias(f"{r}_k") for r in SOFT_RULES]
    )
    n = F.col("n")
    moments = counts.agg(
        F.sum("n").alias("docs"),
        *[F.sum(f"{r}_k").alias(f"{r}_sum") for r in SOFT_RULES],
        *[F.sum(F.col(f"{r}_k") * F.col(f"{r}_k") / n).alias(f"{r}_sq") for r in SOFT_RULES],
    )
    prior = moments.select(*[c for r in SOFT_RULES for c in _prior(r)])
    rates = counts.join(F.broadcast(prior))  # the prior is a single row
    return rates.select(
        "host",
        *[((F.col(f"{r}_k") + F.col(f"{r}_mean") * F.col(f"{r}_weight")) / (n + F.col(f"{r}_weight"))).alias(f"{r}_rate") for r in SOFT_RULES],
    )


MAX_PRIOR = 1000.0


def _prior(rule: str) -> list[Column]:
    mean = F.col(f"{rule}_sum") / F.col("docs")
    variance = F.greatest(F.col(f"{rule}_sq") / F.col("docs") - mean * mean, F.lit(0.0))
    weight = F.when(variance > 0, mean * (1 - mean) / variance - 1).otherwise(MAX_PRIOR)
    return [mean.alias(f"{rule}_mean"), F.least(F.greatest(weight, F.lit(1.0)), F.lit(MAX_PRIOR)).alias(f"{rule}_weight")]


def judge(docs: DataFrame, habitual: float = 0.3) -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` of every document (``doc_id``, ``text``, ``source``).

    A soft failure counts when the host's shrunk rate of that rule, as a share of
    ``habitual``, and the document's ``extremity`` add up to 1.
    Documents without a source share one host. Repeated rows are judged alike and each kept
    as a row; an empty table gives an empty result; further columns are ignored.
    """
    failures = keep(rule_failures(measure(docs)))
    rates = host_rates(failures).withColumnRenamed("host", "rated_host")
    believed = [F.col(f"{r}_failed") & (F.col(f"{r}_rate") / habitual + extremity(r) >= 1) for r in SOFT_RULES]
    rejected = believed[0] | believed[1] | believed[2]
    return failures.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(rejected, F.lit(False))).alias("kept"),
        *[f"{r}_rate" for r in SOFT_RULES],
    )


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdict and measures of every document."""
    return judge(spark.read.parquet(f"{tables}/documents.parquet"))


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged.

    Rows are matched by all that a verdict rests on, so that those without an id, or with
    one id, are each kept or rejected on their own text.
    """
    number = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("source").isNull(), "source", "text")
    kept = judge(docs.select(number.alias("doc_id"), "text", "source")).filter("kept").select(F.col("doc_id").alias("number"))
    # The row is kept apart, so that no column of it clashes with the number.
    numbered = docs.select(number.alias("number"), F.struct(*docs.columns).alias("row"))
    return numbered.join(kept, "number", "left_semi").select("row.*")
