"""Quality-control views of a cohort: where lines went, odd inputs, re-exports.

Each is a grouped aggregation or a join keyed by pair (and role or file), so the
work splits across the cluster by pair and combines partially before shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lohcohort.functions.exprs import locus_of, vaf_from_coverage
from lohcohort.functions.stats import mean_of_hundredths
from lohcohort.operators import variants
from lohcohort.operators.exports import clean_field, unique_lines
from lohcohort.operators.variants import EXCLUDED_GENES, HETEROZYGOUS_RANGE

TOP_RECURRENT = 20
RECURRENT_SHARE = 0.005


def row_drop_audit(lines: DataFrame) -> DataFrame:
    """Per pair and role: lines read and why lines were dropped before analysis."""
    gene, coverage = F.col("gene"), F.col("coverage")
    excluded = gene.isNotNull() & gene.isin(list(EXCLUDED_GENES))
    cnv = ~excluded & coverage.isNotNull() & coverage.contains("CNV")
    vaf = vaf_from_coverage("coverage")
    lo, hi = HETEROZYGOUS_RANGE
    out_of_range = (
        ~excluded & ~cnv & (F.col("role") == "normal") & (vaf.isNull() | ~vaf.between(F.lit(lo), F.lit(hi)))
    )
    grouped = lines.groupBy("pair_id", "role").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(excluded, F.lit(1))).alias("n_excluded_gene"),
        F.count(F.when(cnv, F.lit(1))).alias("n_cnv"),
        F.count(F.when(out_of_range, F.lit(1))).alias("n_out_of_range"),
    )
    return grouped.select(
        "pair_id",
        "role",
        *[F.col(c).cast("long").alias(c) for c in ("n_lines", "n_excluded_gene", "n_cnv", "n_out_of_range")],
        (F.col("n_lines") - F.col("n_excluded_gene") - F.col("n_cnv") - F.col("n_out_of_range"))
        .cast("long")
        .alias("n_kept"),
    )


def duplicate_position_report(clean_lines: DataFrame) -> DataFrame:
    """Raw positions on two or more cleaned lines of one pair and role."""
    grouped = clean_lines.groupBy("pair_id", "role", "pos_raw").agg(
        F.count(F.lit(1)).alias("n_lines"),
        # (is null, text) sorts texts ascending with nulls last; collect_list alone would skip nulls.
        F.collect_list(F.struct(F.col("coverage").isNull().alias("k"), "coverage")).alias("_c"),
    )
    repeated = grouped.filter(F.col("n_lines") >= 2)
    return repeated.select(
        "pair_id",
        "role",
        "pos_raw",
        F.col("n_lines").cast("long"),
        F.transform(F.sort_array(F.col("_c")), lambda s: s["coverage"]).alias("coverages"),
    )


def unparseable_coverage_report(clean_lines: DataFrame) -> DataFrame:
    """Lines whose coverage gives no allele frequency: missing or unparseable text."""
    bad = clean_lines.filter(vaf_from_coverage("coverage").isNull())
    reason = F.when(F.col("coverage").isNull(), F.lit("missing")).otherwise(F.lit("unparseable"))
    return bad.select("pair_id", "role", "line_no", "coverage", reason.alias("reason"))


def pair_qc_summary(
    lines: DataFrame,
    analyzed_full: DataFrame,
    candidates: DataFrame,
    used_files: DataFrame,
    pairs: DataFrame,
) -> DataFrame:
    """One row per pair: lines, sites, classes, unmatched, over-100, candidates, purity."""
    line_counts = lines.groupBy("pair_id").agg(
        F.count(F.when(F.col("role") == "normal", F.lit(1))).alias("n_normal_lines"),
        F.count(F.when(F.col("role") == "tumor", F.lit(1))).alias("n_tumor_lines"),
    )
    loh = F.col("loh")
    informative = loh.isin("CIS", "TRANS")
    sites = analyzed_full.groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count(F.when(loh == "CIS", F.lit(1))).alias("n_cis"),
        F.count(F.when(loh == "TRANS", F.lit(1))).alias("n_trans"),
        F.count(F.when(loh == "", F.lit(1))).alias("n_unclassified"),
        F.count(F.when(~F.col("matched"), F.lit(1))).alias("n_unmatched"),
        F.count(F.when(F.col("purity_pct") > 100, F.lit(1))).alias("n_over_100"),
        mean_of_hundredths(F.when(informative, F.col("purity_pct"))).alias("purity_pct"),
    )
    cands = candidates.groupBy("pair_id").agg(F.count(F.lit(1)).alias("n_candidates"))
    tumors = used_files.filter(F.col("role") == "tumor").select("pair_id", F.lit(True).alias("has_tumor")).distinct()
    joined = (
        pairs.join(line_counts, "pair_id", "left")
        .join(sites, "pair_id", "left")
        .join(cands, "pair_id", "left")
        .join(tumors, "pair_id", "left")
    )
    zero = F.lit(0)
    counts = [
        "n_normal_lines",
        "n_tumor_lines",
        "n_sites",
        "n_cis",
        "n_trans",
        "n_unclassified",
        "n_unmatched",
        "n_over_100",
        "n_candidates",
    ]
    return joined.select(
        "pair_id",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in counts],
        "purity_pct",
        F.coalesce(F.col("has_tumor"), F.lit(False)).alias("has_tumor"),
    )


def reexport_differences(manifest: DataFrame, calls: DataFrame) -> DataFrame:
    """Positions whose frequency changed between a superseded and the used tumor export."""
    tumor_files = manifest.filter(F.col("role") == "tumor").groupBy("pair_id", "file_path").agg(
        F.max("uploaded_at").alias("uploaded_at")
    )
    newest = Window.partitionBy("pair_id").orderBy(F.col("uploaded_at").desc(), F.col("file_path").desc())
    ranked = tumor_files.withColumn("k", F.row_number().over(newest)).withColumn(
        "n_files", F.count(F.lit(1)).over(Window.partitionBy("pair_id"))
    )
    ranked = ranked.filter(F.col("n_files") >= 2)
    used = ranked.filter(F.col("k") == 1).select("pair_id", F.col("file_path").alias("new_file"))
    older = ranked.filter(F.col("k") > 1).select("pair_id", F.col("file_path").alias("old_file"))
    files = older.join(used, "pair_id")

    wanted = files.select("old_file").union(files.select("new_file")).distinct().withColumnRenamed("old_file", "file_path")
    lines = unique_lines(calls, ["gene", "pos_raw", "coverage"]).join(wanted, "file_path", "left_semi").select(
        "file_path", *[clean_field(c).alias(c) for c in ("gene", "pos_raw", "coverage")]
    )
    lines = variants.clean_calls(lines).withColumn("vaf", vaf_from_coverage("coverage"))
    old_lines = files.join(lines, F.col("old_file") == F.col("file_path")).select(
        "pair_id", "old_file", F.col("pos_raw").alias("pos_old"), F.col("vaf").alias("vaf_old")
    )
    new_lines = files.join(lines, F.col("new_file") == F.col("file_path")).select(
        F.col("pair_id").alias("pair_n"),
        F.col("old_file").alias("old_n"),
        F.col("pos_raw").alias("pos_new"),
        F.col("vaf").alias("vaf_new"),
        F.lit(True).alias("on_new"),
    )
    old_lines = old_lines.withColumn("on_old", F.lit(True))
    cond = (
        (F.col("pair_id") == F.col("pair_n"))
        & (F.col("old_file") == F.col("old_n"))
        & F.col("pos_old").eqNullSafe(F.col("pos_new"))
    )
    both = old_lines.join(new_lines, cond, "full_outer")
    one_side = F.col("on_old").isNull() | F.col("on_new").isNull()
    differs = one_side | ~F.col("vaf_old").eqNullSafe(F.col("vaf_new"))
    return both.filter(differs).select(
        F.coalesce("pair_id", "pair_n").alias("pair_id"),
        F.coalesce("old_file", "old_n").alias("old_file"),
        F.coalesce("pos_old", "pos_new").alias("pos_raw"),
        "vaf_old",
        "vaf_new",
    )


def recurrent_candidate_loci(candidates: DataFrame, top: int = TOP_RECURRENT) -> DataFrame:
    """The ``top`` tumor-only loci found in the most pairs (a top-k report)."""
    rows = candidates.filter(F.col("locus").isNotNull())
    per_locus = rows.groupBy("locus").agg(
        F.count_distinct("pair_id").alias("n_pairs"), F.count_distinct("gene").alias("n_genes")
    )
    order = [F.col("n_pairs").desc(), F.col("locus").asc()]
    best = per_locus.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "locus",
        F.col("n_pairs").cast("long"),
        F.col("n_genes").cast("long"),
    )


def recurrent_candidates(candidates: DataFrame, pairs: DataFrame, share: float = RECURRENT_SHARE) -> DataFrame:
    """Tumor-only loci found in at least ``share`` of the cohort's pairs.

    One aggregation pass: each (locus, pair) is counted once with map-side partial
    counts, so a locus shared by a large part of the cohort is summed in pieces.
    The counts are exact, which meets any error bound on the estimate.
    """
    n_pairs = pairs.agg(F.count(F.lit(1)).alias("n")).scalar()
    per_locus = (
        candidates.filter(F.col("locus").isNotNull())
        .select("locus", "pair_id")
        .distinct()
        .groupBy("locus")
        .agg(F.count(F.lit(1)).alias("n_pairs_est"))
    )
    return per_locus.filter(F.col("n_pairs_est") >= F.lit(share) * n_pairs).select(
        "locus", F.col("n_pairs_est").cast("long")
    )


def approx_distinct_loci_per_gene(lines: DataFrame) -> DataFrame:
    """Distinct loci per gene, in one pass for every gene.

    Repeats of a locus are removed where they are read and then by (gene, locus), so a
    gene with a tenth of all lines is spread over tasks. The counts are exact, which meets
    any error bound on an estimate.
    """
    rows = lines.filter(F.col("gene").isNotNull()).select("gene", locus_of("pos_raw").alias("locus"))
    distinct = rows.filter(F.col("locus").isNotNull()).distinct()
    return distinct.groupBy("gene").agg(F.count(F.lit(1)).alias("n_loci_est"))
