"""Automated outlier curation: drop site purities beyond the box whiskers until stable.

A reviewer looks at the purity box plot, deletes the points beyond the whiskers and
looks again. Here every pair is curated at once: each round is one grouped
aggregation (quartiles per pair) and one join, and the loop runs until no pair
loses a value. The state is stored under the shared checkpoint folder every
round, so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lohcohort.functions.stats import hundredths
from lohcohort.operators.loh import is_informative
from lohcohort.session import materialize

WHISKER_IQR = 1.5


def iterative_outlier_curation(analyzed: DataFrame, pairs: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Per pair: values at start and end, rounds that removed something, final purity.

    Values are kept as ``(pair, value, count)`` so repeated purities are one row;
    quartiles interpolate at position ``1 + (n-1)q`` using those counts.
    """
    start = (
        analyzed.filter(is_informative() & F.col("purity_pct").isNotNull())
        .groupBy("pair_id", "purity_pct")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("active", F.lit(True))
    )
    changed_per_round = []
    state = start
    if checkpoint:
        state = materialize(state, "curation")
    while True:
        live = state.filter("active")
        quart = live.groupBy("pair_id").agg(F.percentile("purity_pct", [0.25, 0.75], F.col("cnt")).alias("_q"))
        iqr = F.col("_q")[1] - F.col("_q")[0]
        fences = quart.select(
            "pair_id",
            (F.col("_q")[0] - F.lit(WHISKER_IQR) * iqr).alias("low"),
            (F.col("_q")[1] + F.lit(WHISKER_IQR) * iqr).alias("high"),
        )
        flagged = state.join(fences, "pair_id", "left").withColumn(
            "out",
            F.col("active")
            & F.coalesce((F.col("purity_pct") < F.col("low")) | (F.col("purity_pct") > F.col("high")), F.lit(False)),
        )
        if checkpoint:
            flagged = materialize(flagged, "curation")
        changed = flagged.filter("out").select("pair_id").distinct()
        if changed.isEmpty():
            break
        changed_per_round.append(changed)
        state = flagged.select("pair_id", "purity_pct", "cnt", (F.col("active") & ~F.col("out")).alias("active"))
    cents = hundredths("purity_pct") * F.col("cnt")
    final = state.groupBy("pair_id").agg(
        F.sum("cnt").alias("n_start"),
        F.sum(F.when(F.col("active"), F.col("cnt"))).alias("n_final"),
        F.try_divide(
            F.sum(F.when(F.col("active"), cents)).cast("double"),
            (F.sum(F.when(F.col("active"), F.col("cnt"))) * 100).cast("double"),
        ).alias("purity_pct"),
    )
    all_pairs = pairs.select("pair_id").distinct()
    if changed_per_round:
        hits = changed_per_round[0]
        for more in changed_per_round[1:]:
            hits = hits.unionByName(more)
        counted = hits.groupBy("pair_id").agg(F.count(F.lit(1)).alias("rounds"))
        rounds = all_pairs.join(counted, "pair_id", "left").fillna(0, ["rounds"])
    else:
        rounds = all_pairs.withColumn("rounds", F.lit(0))
    joined = rounds.join(final, "pair_id", "left")
    zero = F.lit(0)
    return joined.select(
        "pair_id",
        F.coalesce("n_start", zero).cast("long").alias("n_start"),
        F.coalesce("n_final", zero).cast("long").alias("n_final"),
        F.col("rounds").cast("int").alias("rounds"),
        "purity_pct",
    )
