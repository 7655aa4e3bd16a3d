"""Findings that join several results of a pair, or the same gene and position across pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lohcohort.functions.exprs import vaf_from_coverage
from lohcohort.functions.stats import mean_of_hundredths
from lohcohort.operators.loh import is_informative
from lohcohort.operators.variants import add_locus


def list_all_genes(analyzed: DataFrame) -> DataFrame:
    """Distinct genes of all analyzed sites per pair, in order of first appearance."""
    genes = analyzed.groupBy("pair_id", "gene").agg(F.min("rank").alias("first_rank"))
    window = Window.partitionBy("pair_id").orderBy("first_rank")
    return genes.withColumn("gene_order", F.row_number().over(window).cast("long"))


def gene_loh_frequency(analyzed: DataFrame) -> DataFrame:
    """Per gene the pairs measured there, those with allele loss, and their share."""
    rows = analyzed.filter("gene is not null and vaf_tumor_norm is not null")
    by_pair = rows.groupBy("gene", "pair_id").agg(F.max(is_informative().cast("int")).alias("lost"))
    counts = by_pair.groupBy("gene").agg(F.count("*").alias("n_pairs"), F.sum("lost").alias("n_pairs_loh"))
    return counts.withColumn("loh_share", F.col("n_pairs_loh") / F.col("n_pairs"))


def second_hit_genes(candidates: DataFrame, analyzed: DataFrame) -> DataFrame:
    """Genes with both a tumor-only variant and allele loss in one pair."""
    variants = candidates.filter("gene is not null").groupBy("pair_id", "gene").agg(
        F.count("*").alias("n_candidates"), F.max("vaf_tumor").alias("max_vaf_tumor")
    )
    sites = analyzed.groupBy("pair_id", "gene").agg(F.count("*").alias("n_sites"), F.count_if(is_informative()).alias("n_loh_sites"))
    return variants.join(sites.filter("n_loh_sites > 0"), ["pair_id", "gene"])


def measured_positions(analyzed: DataFrame) -> DataFrame:
    """Chromosome and position of every site measured in the tumor; purity where it has loss."""
    return analyzed.filter("locus is not null and vaf_tumor_norm is not null").select(
        "pair_id",
        F.regexp_extract("locus", r"chr([^:]+):", 1).alias("chromosome"),
        F.regexp_extract("locus", r":g\.(\d+)", 1).cast("long").alias("position"),
        F.when(is_informative(), F.round(F.col("purity_pct") * 100).cast("long")).alias("hundredths"),
    )


def loh_segments(analyzed: DataFrame) -> DataFrame:
    """Unbroken runs of neighbouring positions with allele loss, per pair and chromosome."""
    rows = measured_positions(analyzed)
    chromosome = ["pair_id", "chromosome"]
    sites = rows.groupBy(*chromosome, "position").agg(F.sum("hundredths").alias("total"), F.count("hundredths").alias("n"))
    # Positions without loss seen so far: the same number all along a segment.
    gaps = F.count_if(F.col("n") == 0).over(Window.partitionBy(*chromosome).orderBy("position"))
    runs = sites.withColumn("gaps", gaps).filter("n > 0").groupBy(*chromosome, "gaps")
    return runs.agg(
        F.min("position").alias("start_pos"),
        F.max("position").alias("end_pos"),
        F.count("*").alias("n_positions"),
        (F.sum("total").cast("double") / (F.sum("n") * 100)).alias("mean_purity"),
    ).drop("gaps")


def cohort_loss_map(analyzed: DataFrame) -> DataFrame:
    """How many pairs are measured, and how many have lost an allele, along each chromosome.

    A pair counts as measured from its first to its last site. Each stretch adds one at its
    start and takes one away behind its end. These changes are summed per position before
    the running totals, so a chromosome's window holds the panel's positions, not the pairs.
    """
    span = [F.min("position").alias("start_pos"), F.max("position").alias("end_pos")]
    measured = measured_positions(analyzed).groupBy("pair_id", "chromosome").agg(*span).withColumn("lost", F.lit(0))
    lost = loh_segments(analyzed).select(*measured.columns[:-1], F.lit(1).alias("lost"))
    change = lambda at, by: F.struct(at.alias("start_pos"), F.lit(by).alias("by"))
    ends = F.explode(F.array(change(F.col("start_pos"), 1), change(F.col("end_pos") + 1, -1)))
    changes = measured.unionByName(lost).select("chromosome", "lost", ends.alias("e")).select("chromosome", "lost", "e.*")
    sums = changes.groupBy("chromosome", "start_pos").agg(
        F.sum(F.when(F.col("lost") == 0, F.col("by")).otherwise(0)).alias("pairs"), F.sum(F.col("lost") * F.col("by")).alias("losses")
    )
    along = Window.partitionBy("chromosome").orderBy("start_pos")
    runs = sums.filter("pairs != 0 or losses != 0").select(
        "chromosome",
        "start_pos",
        (F.lead("start_pos").over(along) - 1).alias("end_pos"),
        F.sum("pairs").over(along).alias("n_pairs"),
        F.sum("losses").over(along).alias("n_pairs_loh"),
    )
    return runs.filter("n_pairs > 0").withColumn("loh_share", F.col("n_pairs_loh") / F.col("n_pairs"))


def copy_gain_effect(lines: DataFrame, analyzed: DataFrame, purity: DataFrame) -> DataFrame:
    """Each pair's purity with and without the sites of genes whose copies its tumor gained.

    A gene is gained if a copy-number line of the tumor states more than 100 percent.
    ``lines`` must still hold the copy-number lines. Sites without a gene stay.
    """
    gain = F.col("coverage").contains("CNV") & (vaf_from_coverage("coverage") > 1)
    gained = lines.filter((F.col("role") == "tumor") & F.col("gene").isNotNull() & gain).select("pair_id", "gene").distinct()
    sites = analyzed.join(gained.withColumn("gained", F.lit(True)), ["pair_id", "gene"], "left")
    stays = F.col("gained").isNull()
    after = sites.groupBy("pair_id").agg(
        F.count("gained").alias("n_removed"), mean_of_hundredths(F.when(is_informative() & stays, F.col("purity_pct"))).alias("purity_after")
    )
    counts = gained.groupBy("pair_id").agg(F.count("*").alias("n_gained_genes"))
    rows = purity.withColumnRenamed("purity_pct", "purity_before").join(counts, "pair_id", "left").join(after, "pair_id", "left")
    return rows.fillna(0, ["n_gained_genes", "n_removed"]).select("pair_id", "n_gained_genes", "n_removed", "purity_before", "purity_after")


def panel_of_normals_screen(candidates: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """How many other normal files show each candidate's locus, and their share of the panel."""
    normals = clean_lines.filter("role = 'normal'")
    panel = normals.select("file_path").distinct()
    own = normals.select("pair_id", "file_path").distinct().groupBy("pair_id").agg(F.count("*").alias("own_files"))
    seen = add_locus(normals).filter("locus is not null").select("file_path", "locus").distinct()
    by_locus = seen.groupBy("locus").agg(F.count("*").alias("n_files"))
    own_seen = (
        add_locus(normals).filter("locus is not null").select("pair_id", "locus", "file_path").distinct()
        .groupBy("pair_id", "locus").agg(F.count("*").alias("n_own"))
    )
    rows = candidates.join(by_locus, "locus", "left").join(own_seen, ["pair_id", "locus"], "left").join(own, "pair_id", "left")
    others = panel.agg(F.count("*")).scalar() - F.coalesce("own_files", F.lit(0))
    found = F.when(F.col("locus").isNotNull(), F.coalesce("n_files", F.lit(0)) - F.coalesce("n_own", F.lit(0)))
    return rows.withColumn("n_normals", found).select(
        "pair_id", "rank", "locus", "gene", "vaf_tumor", "n_normals",
        F.when(others > 0, F.col("n_normals") / others).alias("normal_share"),
    )
