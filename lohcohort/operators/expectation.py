"""Measured frequencies set against what a purity would show: a fit over all sites, and ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lohcohort.operators.summary import VAF_LIMITS, unpivot_expected_vaf, with_categories

#: Frequencies and misfits closer than this count as equal.
TOLERANCE = 1e-9


def purity_fit(analyzed: DataFrame, pairs: DataFrame) -> DataFrame:
    """The whole-number purity whose expected frequencies lie nearest to all of a pair's sites.

    At ``p`` percent a site shows ``(100-p)/(200-p)`` if its variant was on the lost copy,
    ``100/(200-p)`` if on the kept one and 0.5 without loss; the nearest of the three counts.
    Of purities with equal misfit the lowest wins. Pairs without a measured site get nulls.

    Rows are spread by pair once. Counting equal frequencies, the misfit of each purity and
    the choice of the best all keep that partitioning.
    """
    v, p = F.col("vaf_tumor_norm"), F.col("p")
    values = analyzed.filter(v.isNotNull()).repartition("pair_id").groupBy("pair_id", "vaf_tumor_norm").agg(F.count("*").alias("n"))
    tried = values.withColumn("p", F.explode(F.sequence(F.lit(0), F.lit(100))))
    distance = F.least(F.abs(v - (100 - p) / (200 - p)), F.abs(v - F.lit(100) / (200 - p)), F.abs(v - 0.5))
    misfits = tried.groupBy("pair_id", "p").agg(F.sum(F.col("n") * distance * distance).alias("misfit"), F.sum("n").alias("n_sites"))
    least = F.min("misfit").over(Window.partitionBy("pair_id"))
    best = misfits.withColumn("least", least).filter(F.col("misfit") <= F.col("least") + TOLERANCE)
    fitted = best.groupBy("pair_id").agg(F.min(F.struct("p", "misfit", "n_sites")).alias("fit"))
    return pairs.join(fitted, "pair_id", "left").select(
        "pair_id",
        F.col("fit.p").alias("fit_pct"),
        F.sqrt(F.col("fit.misfit") / F.col("fit.n_sites")).alias("rms"),
        F.coalesce("fit.n_sites", F.lit(0).cast("long")).alias("n_sites"),
    )


def expected_rank(candidates: DataFrame, analyzed: DataFrame) -> DataFrame:
    """How many of its pair's expected frequencies each variant exceeds, per category.

    Variants and expected frequencies are sorted together once per pair and category, and
    running counts give each variant its place; no variant is joined to the values.
    """
    kind = lambda df, source, vaf: df.select("pair_id", F.lit(source).alias("source"), "rank", "locus", F.col(vaf).alias("vaf"))
    variants = with_categories(kind(candidates, "candidates", "vaf_tumor").unionByName(kind(analyzed, "analyzed", "vaf_tumor_norm")))
    expected = unpivot_expected_vaf(analyzed, ("pair_id",)).filter(F.col("vaf").between(*VAF_LIMITS))
    together = variants.withColumn("counts", F.lit(0)).unionByName(expected.withColumn("counts", F.lit(1)), allowMissingColumns=True)

    def counted(frame: str) -> Column:
        return F.expr(f"sum(counts) over (partition by pair_id, category order by vaf range between unbounded preceding and {frame})")

    known = F.col("vaf").isNotNull()
    placed = together.withColumns({
        "below": counted(f"{TOLERANCE}D preceding"),
        "up_to": counted(f"{TOLERANCE}D following"),
        "n_values": counted("unbounded following"),
    }).filter("source is not null")
    below = F.when(known, F.coalesce("below", F.lit(0).cast("long")))
    ranked = placed.withColumn("n_below", below).withColumn("n_equal", F.when(known, F.col("up_to") - below))
    share = F.try_divide(F.col("n_below") + F.col("n_equal") / 2, F.col("n_values"))
    return ranked.select("pair_id", "source", "rank", "category", "locus", "vaf", "n_values", "n_below", "n_equal", share.alias("share_below"))
