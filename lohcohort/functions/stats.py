"""Aggregate building blocks: exact means of two-decimal values and box statistics.

Means of two-decimal purities are computed from integer hundredths so that the
result does not depend on how rows are split across partitions or summed: the sum
of integers is exact and one final division rounds once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lohcohort.functions.exprs import col_of

BOX_COLUMNS = ["n_box", "lower_whisker", "q25", "median", "q75", "upper_whisker", "n_outliers"]


def hundredths(x: str | Column) -> Column:
    """A two-decimal double as an exact integer count of hundredths."""
    return F.round(col_of(x) * 100).cast("long")


def mean_of_hundredths(x: str | Column) -> Column:
    """Aggregate: exact mean of two-decimal values (null when there are none)."""
    cents = hundredths(x)
    return F.try_divide(F.sum(cents).cast("double"), (F.count(cents) * 100).cast("double"))


def sd_of_hundredths(x: str | Column) -> Column:
    """Aggregate: sample standard deviation (n-1) of two-decimal values; null for n < 2.

    The numerator ``n*sum(k^2) - sum(k)^2`` is formed in exact decimal arithmetic.
    """
    k = hundredths(x).cast("decimal(38,0)")
    n = F.count(k).cast("decimal(38,0)")
    s1 = F.sum(k)
    s2 = F.sum(k * k)
    numerator = (n * s2 - s1 * s1).cast("double")
    denominator = (n * (n - 1)).cast("double")
    return F.when(F.count(k) >= 2, F.sqrt(numerator / denominator) / 100)


def box_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    limits: tuple[float, float] | None,
    around_box: bool = False,
) -> DataFrame:
    """Box-plot statistics per group, as a table.

    Values outside ``limits`` (inclusive) are dropped first, as a plot axis does.
    Quartiles interpolate linearly at position ``1 + (n-1)q`` of the sorted kept
    values. Whiskers are the smallest and largest kept values within 1.5 IQR of the
    box; ``n_outliers`` counts the kept values beyond them. A quartile between two values
    can lie beyond the last value that is no outlier; with ``around_box`` the whisker then
    ends at the quartile, so that whiskers never end inside the box. Groups with no kept
    value are absent; callers left-join and treat a missing row as ``n_box = 0``.

    Identical values are collapsed to ``(value, count)`` before the quartiles, so each
    group's buffer holds distinct values only, and both aggregations combine
    partially on the map side.
    """
    keys = list(keys)
    v = F.col(value)
    kept = df.filter(v.isNotNull())
    if limits is not None:
        kept = kept.filter(v.between(F.lit(limits[0]), F.lit(limits[1])))
    freq = kept.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    quart = freq.groupBy(*keys).agg(
        F.percentile(v, [0.25, 0.5, 0.75], F.col("_cnt")).alias("_q"),
    )
    quart = quart.select(
        *keys,
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
    )
    iqr = F.col("q75") - F.col("q25")
    low_fence = F.col("q25") - F.lit(1.5) * iqr
    high_fence = F.col("q75") + F.lit(1.5) * iqr
    inside = (v >= low_fence) & (v <= high_fence)
    joined = freq.join(quart, keys, "inner")
    lower, upper = F.min(F.when(inside, v)), F.max(F.when(inside, v))
    stats = joined.groupBy(*keys, "q25", "median", "q75").agg(
        F.sum("_cnt").alias("n_box"),
        (F.least(lower, F.col("q25")) if around_box else lower).alias("lower_whisker"),
        (F.greatest(upper, F.col("q75")) if around_box else upper).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("_cnt")).otherwise(F.lit(0))).alias("n_outliers"),
    )
    return stats.select(*keys, *BOX_COLUMNS)


def fill_box_defaults(df: DataFrame) -> DataFrame:
    """After a left join to ``box_stats``: a group with no kept value has ``n_box = 0``."""
    return df.withColumn("n_box", F.coalesce(F.col("n_box"), F.lit(0)).cast("long")).withColumn(
        "n_outliers", F.when(F.col("n_box") > 0, F.col("n_outliers").cast("long"))
    )
