"""Aggregates over analyzed sites: purity per class, box statistics, labels, reports.

All are grouped aggregations keyed by ``pair_id`` (plus class or category), so
Spark combines partial results map side before the shuffle; a large pair never
has to fit in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lohcohort.functions.exprs import chromosome_of, round2, shortest_decimal
from lohcohort.functions.stats import (
    BOX_COLUMNS,
    box_stats,
    fill_box_defaults,
    mean_of_hundredths,
    sd_of_hundredths,
)
from lohcohort.operators.loh import is_informative

# Category labels of the expected somatic frequency with and without allele loss.
CATEGORY_LOH = "LOH TRANS"
CATEGORY_NO_LOH = "PAS DE LOH"

PURITY_LIMITS = (0.0, 100.0)
VAF_LIMITS = (0.0, 1.0)


def exact_mean(x: str | Column) -> Column:
    """Aggregate: mean of doubles summed in exact decimal arithmetic, order independent."""
    col = F.col(x) if isinstance(x, str) else x
    return F.avg(col.cast("decimal(38,18)")).cast("double")


def purity_by_class(analyzed: DataFrame) -> DataFrame:
    """Mean and sample SD of site purity per pair and class (SD null for one site)."""
    rows = analyzed.filter(F.col("purity_pct").isNotNull())
    return rows.groupBy("pair_id", "loh").agg(
        F.count(F.lit(1)).alias("n"),
        mean_of_hundredths("purity_pct").alias("mean_pct"),
        sd_of_hundredths("purity_pct").alias("sd_pct"),
    )


def list_genes(analyzed: DataFrame) -> DataFrame:
    """Distinct genes of informative sites per pair, in order of first appearance."""
    genes = analyzed.filter(is_informative()).groupBy("pair_id", "gene").agg(F.min("rank").alias("first_rank"))
    window = Window.partitionBy("pair_id").orderBy(F.col("first_rank").asc())
    return genes.withColumn("gene_order", F.row_number().over(window).cast("long"))


def purity_box_stats(analyzed: DataFrame, limits: tuple[float, float] | None = PURITY_LIMITS) -> DataFrame:
    """Box-plot numbers of site purity per pair and class.

    ``n``, mean and SD use all values; the box uses only values within ``limits``.
    """
    rows = analyzed.filter(F.col("purity_pct").isNotNull()).select("pair_id", "loh", "purity_pct")
    moments = rows.groupBy("pair_id", "loh").agg(
        F.count(F.lit(1)).alias("n"),
        mean_of_hundredths("purity_pct").alias("mean_pct"),
        sd_of_hundredths("purity_pct").alias("sd_pct"),
    )
    box = box_stats(rows, ["pair_id", "loh"], "purity_pct", limits, around_box=True)
    joined = fill_box_defaults(moments.join(box, ["pair_id", "loh"], "left"))
    return joined.select(
        "pair_id",
        "loh",
        "n",
        "mean_pct",
        "sd_pct",
        F.sqrt(F.col("n_box").cast("double")).alias("width"),
        *BOX_COLUMNS,
    )


def unpivot_expected_vaf(analyzed: DataFrame, keep: tuple[str, ...] = ("pair_id", "rank", "gene")) -> DataFrame:
    """Two rows per site with both expected frequencies: ``(category, vaf)``."""
    both = analyzed.filter(F.col("vaf_exp_loh").isNotNull() & F.col("vaf_exp_no_loh").isNotNull())
    long = both.select(*keep, "vaf_exp_loh", "vaf_exp_no_loh").unpivot(
        list(keep), ["vaf_exp_loh", "vaf_exp_no_loh"], "_which", "vaf"
    )
    category = F.when(F.col("_which") == "vaf_exp_loh", F.lit(CATEGORY_LOH)).otherwise(F.lit(CATEGORY_NO_LOH))
    return long.select(*keep, category.alias("category"), "vaf")


def expected_vaf_box_stats(analyzed: DataFrame, limits: tuple[float, float] | None = VAF_LIMITS) -> DataFrame:
    """Box-plot numbers of expected somatic frequencies per pair and category."""
    values = unpivot_expected_vaf(analyzed, ("pair_id",))
    counts = values.groupBy("pair_id", "category").agg(F.count(F.lit(1)).alias("n"))
    box = box_stats(values, ["pair_id", "category"], "vaf", limits)
    joined = fill_box_defaults(counts.join(box, ["pair_id", "category"], "left"))
    return joined.select("pair_id", "category", "n", *BOX_COLUMNS)


def expected_box_by_pair(
    analyzed: DataFrame, limits: tuple[float, float] | None = VAF_LIMITS, around_box: bool = False
) -> DataFrame:
    """Per pair and category, box statistics of the expected frequencies (kept values only)."""
    values = unpivot_expected_vaf(analyzed, ("pair_id",))
    return box_stats(values, ["pair_id", "category"], "vaf", limits, around_box)


def with_categories(df: DataFrame) -> DataFrame:
    """Each row twice, once per expected-frequency category."""
    return df.withColumn("category", F.explode(F.array(F.lit(CATEGORY_LOH), F.lit(CATEGORY_NO_LOH))))


def compare_to_expected(
    variants: DataFrame, analyzed: DataFrame, vaf: str = "vaf_tumor", around_box: bool = False
) -> DataFrame:
    """Each variant's frequency beside its pair's expected-frequency box statistics.

    Two rows per variant (one per category); gives numbers, not a verdict.
    """
    rows = with_categories(variants.select("pair_id", "rank", "locus", F.col(vaf).alias("vaf")))
    box = expected_box_by_pair(analyzed, around_box=around_box)
    joined = fill_box_defaults(rows.join(box, ["pair_id", "category"], "left"))
    return joined.select("pair_id", "rank", "locus", "vaf", "category", *BOX_COLUMNS)


def sample_expected_vaf(purity: DataFrame) -> DataFrame:
    """From each pair's mean purity: germline CIS frequency and somatic frequency under LOH."""
    m = F.col("purity_pct")
    return purity.select(
        "pair_id",
        "purity_pct",
        round2(F.try_divide(100 - m, 200 - m)).alias("germline_cis"),
        F.try_divide(m, m + (100 - m) * 2).alias("somatic_loh"),
    )


def add_summary_labels(by_class: DataFrame, purity: DataFrame) -> DataFrame:
    """Display labels: ``45.84%`` for the pair, ``Mean: 49.41 ± 8`` per class."""
    overall = purity.select(
        "pair_id",
        F.lit("ALL").alias("group"),
        F.when(F.col("purity_pct").isNotNull(), F.concat(shortest_decimal("purity_pct"), F.lit("%"))).alias("label"),
    )
    sd_text = F.when(F.col("sd_pct").isNull(), F.lit("NA")).otherwise(shortest_decimal("sd_pct"))
    classes = by_class.filter(is_informative()).select(
        "pair_id",
        F.col("loh").alias("group"),
        F.concat(F.lit("Mean: "), shortest_decimal("mean_pct"), F.lit(" ± "), sd_text).alias("label"),
    )
    return overall.unionByName(classes)


def purity_report(analyzed: DataFrame) -> DataFrame:
    """Per-site report with the class mean and SD and the pair's purity alongside."""
    by_class = purity_by_class(analyzed).filter(is_informative()).select(
        "pair_id", "loh", F.col("mean_pct").alias("class_mean"), F.col("sd_pct").alias("class_sd")
    )
    overall = analyzed.filter(is_informative()).groupBy("pair_id").agg(
        mean_of_hundredths("purity_pct").alias("sample_purity")
    )
    joined = analyzed.join(by_class, ["pair_id", "loh"], "left").join(overall, "pair_id", "left")
    return joined.select(
        "pair_id",
        "rank",
        "locus",
        "gene",
        "vaf_normal",
        "vaf_tumor_norm",
        "loh",
        "purity_pct",
        "class_mean",
        "class_sd",
        "sample_purity",
    )


def loh_by_chromosome(analyzed: DataFrame) -> DataFrame:
    """Classified-site counts and mean purity per pair and chromosome."""
    rows = analyzed.filter(F.col("locus").isNotNull()).withColumn("chromosome", chromosome_of("locus"))
    informative = is_informative()
    return rows.groupBy("pair_id", "chromosome").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count(F.when(F.col("loh") == "CIS", F.lit(1))).alias("n_cis"),
        F.count(F.when(F.col("loh") == "TRANS", F.lit(1))).alias("n_trans"),
        mean_of_hundredths(F.when(informative, F.col("purity_pct"))).alias("mean_purity"),
    )


# Two-sided 95% normal quantile for the interval of a pair's mean purity.
Z_95 = 1.959963984540054


def purity_confidence(analyzed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each pair's purity with its standard error and a normal 95% interval.

    Over the CIS and TRANS site purities: ``se = sd / sqrt(n)``; the interval is
    ``purity_pct -/+ 1.96 se``. SD, error and interval are null below two sites.
    """
    informative = analyzed.filter(is_informative())
    moments = informative.groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("n_used"),
        mean_of_hundredths("purity_pct").alias("purity_pct"),
        sd_of_hundredths("purity_pct").alias("sd_pct"),
    )
    se = F.col("sd_pct") / F.sqrt(F.col("n_used").cast("double"))
    joined = pairs.join(moments.withColumn("se_pct", se), "pair_id", "left")
    return joined.select(
        "pair_id",
        F.coalesce(F.col("n_used"), F.lit(0)).cast("long").alias("n_used"),
        "purity_pct",
        "sd_pct",
        "se_pct",
        (F.col("purity_pct") - F.lit(Z_95) * F.col("se_pct")).alias("ci_low"),
        (F.col("purity_pct") + F.lit(Z_95) * F.col("se_pct")).alias("ci_high"),
    )


# Gap between the CIS and TRANS mean purities of a pair, in percentage points, beyond
# which the pair is flagged.
CLASS_GAP_POINTS = 20.0


def class_disagreement(analyzed: DataFrame, margin: float = CLASS_GAP_POINTS) -> DataFrame:
    """Pairs whose CIS and TRANS sites disagree on purity by more than ``margin`` points.

    Loss of one copy predicts the same tumor fraction from both classes; a large gap
    points to copy-number change, a subclonal loss or a mismatched pair.
    """
    by_class = purity_by_class(analyzed)
    cis = by_class.filter(F.col("loh") == "CIS").select(
        "pair_id", F.col("n").alias("n_cis"), F.col("mean_pct").alias("cis_mean")
    )
    trans = by_class.filter(F.col("loh") == "TRANS").select(
        "pair_id", F.col("n").alias("n_trans"), F.col("mean_pct").alias("trans_mean")
    )
    both = cis.join(trans, "pair_id", "inner").withColumn("gap", F.col("trans_mean") - F.col("cis_mean"))
    return both.filter(F.abs(F.col("gap")) > margin).select(
        "pair_id",
        F.col("n_cis").cast("long"),
        "cis_mean",
        F.col("n_trans").cast("long"),
        "trans_mean",
        "gap",
    )
