"""Cohort-wide views across pairs: purity distribution, replicates, shared normals.

The exact quartiles of the cohort are found without gathering all values in one
task: values are cut into ranges by approximate quantiles, ranges are counted in
parallel, and only the few ranges holding the wanted ranks are ordered exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lohcohort.operators.summary import exact_mean

COHORT_QUANTILES = (0.25, 0.5, 0.75)
APPROX_QUANTILES = (0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95)


def exact_quantiles(values: DataFrame, column: str, probs: Sequence[float], splits: int = 1024) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``1 + (n-1)q`` (1-based).

    Returns one row ``(q, value)`` per probability, none when there are no values.
    Identical values are first collapsed to ``(value, count)``. Approximate
    quantiles then cut the value range into ``splits`` buckets (a fixed number of
    bounds, so that table is safely small); cumulative bucket counts locate each
    wanted rank, and only the buckets holding a wanted rank are ordered.
    """
    v = F.col(column)
    freq = values.filter(v.isNotNull() & ~F.isnan(v)).groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))
    grid = [i / splits for i in range(1, splits)]
    bounds = freq.agg(F.percentile_approx(v, grid, 10 * splits).alias("b")).select(
        F.array_distinct(F.array_sort(F.col("b"))).alias("b")
    )
    # Bucket of a value: number of bounds strictly below it. The bounds are one
    # small array, attached as a scalar subquery.
    bucketed = freq.withColumn("b", bounds.scalar()).select(
        column,
        "cnt",
        F.size(F.filter(F.col("b"), lambda b: b < v)).alias("bucket"),
    )
    per_bucket = bucketed.groupBy("bucket").agg(F.sum("cnt").alias("bucket_cnt"))
    cumulative = per_bucket.withColumn(
        "before",
        F.coalesce(
            F.sum("bucket_cnt").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    total = per_bucket.agg(F.sum("bucket_cnt").alias("n"))
    targets = total.filter(F.col("n") > 0).select(
        "n", F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("q")
    )
    h = F.lit(1.0) + (F.col("n") - 1).cast("double") * F.col("q")
    targets = targets.select("q", "n", h.alias("h")).withColumns(
        {"lo": F.floor("h").cast("long"), "hi": F.ceil("h").cast("long")}
    )
    wanted = targets.select("q", "h", F.explode(F.array("lo", "hi")).alias("pos")).distinct()
    located = wanted.join(
        cumulative,
        (F.col("pos") > F.col("before")) & (F.col("pos") <= F.col("before") + F.col("bucket_cnt")),
    )
    needed = located.select("bucket").distinct()
    in_needed = bucketed.join(needed, "bucket", "left_semi")
    ordered = in_needed.withColumn(
        "upto",
        F.sum("cnt").over(Window.partitionBy("bucket").orderBy(column).rowsBetween(Window.unboundedPreceding, 0)),
    ).join(cumulative.select("bucket", "before"), "bucket")
    ordered = ordered.withColumns(
        {"first_pos": F.col("before") + F.col("upto") - F.col("cnt") + 1, "last_pos": F.col("before") + F.col("upto")}
    )
    picked = located.select("q", "h", "pos").join(
        ordered,
        (F.col("pos") >= F.col("first_pos")) & (F.col("pos") <= F.col("last_pos")),
    )
    at = picked.groupBy("q", "h").agg(
        F.min(F.struct("pos", F.col(column).alias("x"))).alias("lo_v"),
        F.max(F.struct("pos", F.col(column).alias("x"))).alias("hi_v"),
    )
    frac = F.col("h") - F.floor("h")
    lo_x = F.col("lo_v.x")
    hi_x = F.col("hi_v.x")
    value = F.when(F.col("lo_v.pos") == F.col("hi_v.pos"), lo_x).otherwise((1 - frac) * lo_x + frac * hi_x)
    return at.select(F.col("q"), value.alias("value"))


def cohort_purity_distribution(purity: DataFrame) -> DataFrame:
    """One row: pair counts, mean, extremes and exact quartiles of pair purity."""
    p = F.col("purity_pct")
    moments = purity.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(p).alias("n_estimated"),
        exact_mean(p).alias("mean"),
        F.min(p).alias("min"),
        F.max(p).alias("max"),
    )
    quant = exact_quantiles(purity, "purity_pct", COHORT_QUANTILES)
    # All three quartiles travel in one struct, so the quantile plan runs once.
    quartiles = quant.agg(
        F.struct(
            *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name) for q, name in
              zip(COHORT_QUANTILES, ("q25", "median", "q75"), strict=True)]
        )
    ).scalar()
    return moments.withColumn("_q", quartiles).select(
        F.col("n_pairs").cast("long"),
        F.col("n_estimated").cast("long"),
        "mean",
        "min",
        F.col("_q.q25").alias("q25"),
        F.col("_q.median").alias("median"),
        F.col("_q.q75").alias("q75"),
        "max",
    )


def approx_quantiles(purity: DataFrame, probs: Sequence[float] = APPROX_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of pair purity in one pass with a fixed-size sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary whose rank error is at
    most ``n / accuracy`` and returns input values; 10,000 is far inside a 1% error.
    """
    p = F.col("purity_pct")
    sketch = purity.filter(p.isNotNull()).agg(
        F.percentile_approx(p, list(probs), accuracy).alias("v"), F.count(F.lit(1)).alias("n")
    )
    rows = sketch.filter(F.col("n") > 0).select(
        F.posexplode(F.col("v")).alias("i", "value")
    )
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return rows.select(qs[F.col("i")].alias("q"), F.col("value").cast("double"))


def shared_normal_files(manifest: DataFrame) -> DataFrame:
    """Normal files listed for two or more pairs, with the sorted pair ids."""
    normals = manifest.filter(F.col("role") == "normal").select("file_path", "pair_id").distinct()
    grouped = normals.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.array_sort(F.collect_list("pair_id")).alias("pair_ids")
    )
    return grouped.filter(F.col("n_pairs") >= 2)


def replicate_purity_spread(used_normals: DataFrame, purity: DataFrame) -> DataFrame:
    """Spread of purity across pairs sharing one normal file.

    ``used_normals`` holds ``pair_id, file_path`` of the normal file each pair uses.
    """
    joined = used_normals.join(purity, "pair_id", "left")
    p = F.col("purity_pct")
    grouped = joined.groupBy(F.col("file_path").alias("normal_file")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(p).alias("n_estimated"),
        F.min(p).alias("min_purity"),
        F.max(p).alias("max_purity"),
        exact_mean(p).alias("mean_purity"),
        F.stddev_samp(p).alias("sd_purity"),
    )
    return grouped.filter(F.col("n_pairs") >= 2).select(
        "normal_file",
        F.col("n_pairs").cast("long"),
        F.col("n_estimated").cast("long"),
        "min_purity",
        "max_purity",
        "mean_purity",
        F.when(F.col("n_estimated") >= 2, F.col("sd_purity")).alias("sd_purity"),
    )
