"""Allele-loss arithmetic per paired site.

``c`` is the normal frequency and ``t`` the tumor frequency, both fractions. The
operations keep this exact order in doubles with no epsilon, because results
land exactly on the thresholds (``0.4/0.5`` and ``0.6/0.5``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lohcohort.functions.exprs import round2
from lohcohort.functions.stats import mean_of_hundredths

# Ratio of normalized tumor to normal frequency at or above which the site is TRANS
# (variant on the kept copy) and at or below which it is CIS (on the lost copy).
TRANS_RATIO = 1.2
CIS_RATIO = 0.8

# Normal frequencies strictly inside this range are rescaled as if they were 0.5.
NORMALIZE_RANGE = (0.4, 0.6)


def normalized_tumor_vaf(c: Column, t: Column) -> Column:
    rescaled = F.try_divide(t * 0.5, c)
    inside = (c > NORMALIZE_RANGE[0]) & (c < NORMALIZE_RANGE[1])
    return round2(F.when(inside, rescaled).otherwise(t))


def normalize_vaf(df: DataFrame) -> DataFrame:
    """``vaf_tumor_norm``: tumor frequency rescaled to a 0.5 normal, then ``round2``."""
    return df.withColumn("vaf_tumor_norm", normalized_tumor_vaf(F.col("vaf_normal"), F.col("vaf_tumor")))


def loh_class(v: Column, c: Column, trans: float = TRANS_RATIO, cis: float = CIS_RATIO) -> Column:
    ratio = F.try_divide(v, c)
    return F.when(ratio >= trans, F.lit("TRANS")).when(ratio <= cis, F.lit("CIS")).otherwise(F.lit(""))


def classify_loh(df: DataFrame, trans: float = TRANS_RATIO, cis: float = CIS_RATIO) -> DataFrame:
    """``loh``: TRANS, CIS or '' from ``vaf_tumor_norm / vaf_normal``; never null."""
    return df.withColumn("loh", loh_class(F.col("vaf_tumor_norm"), F.col("vaf_normal"), trans, cis))


def site_purity(loh: Column, v: Column) -> Column:
    numerator = v * 200 - 100
    return (
        F.when(loh == "CIS", F.try_divide(numerator, v - 1))
        .when(loh == "TRANS", F.try_divide(numerator, v))
    )


def estimate_site_purity(df: DataFrame) -> DataFrame:
    """Tumor-cell percentage per classified site, unclamped.

    ``purity_raw`` is kept unrounded for the expected frequencies; ``purity_pct`` is
    its ``round2``.
    """
    raw = site_purity(F.col("loh"), F.col("vaf_tumor_norm"))
    return df.withColumn("purity_raw", raw).withColumn("purity_pct", round2("purity_raw"))


def expected_somatic_vaf(df: DataFrame, purity: str = "purity_raw") -> DataFrame:
    """Frequency of a somatic variant at the site's purity, with and without allele loss."""
    p = F.col(purity)
    return df.withColumns(
        {
            "vaf_exp_loh": F.try_divide(p, p + (100 - p) * 2),
            "vaf_exp_no_loh": F.try_divide(p, p * 2 + (100 - p) * 2),
        }
    )


def germline_vaf(loh: Column, p: Column) -> Column:
    """Germline frequency implied by a class and purity: the inverse of :func:`site_purity`."""
    return (
        F.when(loh == "CIS", F.try_divide(100 - p, 200 - p))
        .when(loh == "TRANS", F.try_divide(F.lit(100.0), 200 - p))
    )


def expected_germline_vaf(df: DataFrame, purity: str = "purity_raw") -> DataFrame:
    return df.withColumn("vaf_expected", germline_vaf(F.col("loh"), F.col(purity)))


def is_informative(loh: str | Column = "loh") -> Column:
    col = F.col(loh) if isinstance(loh, str) else loh
    return col.isin("CIS", "TRANS")


def germline_vaf_from_mean(analyzed: DataFrame) -> DataFrame:
    """Expected germline frequency per site from the pair's mean purity.

    The mean is an aggregate per pair joined back, so a large pair is combined map
    side instead of buffered whole in one window task.
    """
    informative = analyzed.filter(is_informative())
    means = informative.groupBy("pair_id").agg(mean_of_hundredths("purity_pct").alias("mean_purity"))
    joined = analyzed.join(means, "pair_id", "left")
    return joined.withColumn("vaf_expected", germline_vaf(F.col("loh"), F.col("mean_purity")))
