"""Replicate tumors: pairs that share one normal file, compared two by two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lohcohort.operators.exports import resolve_manifest
from lohcohort.operators.loh import is_informative


def replicate_pairs(manifest: DataFrame) -> DataFrame:
    """``pair_a`` and ``pair_b`` of every two pairs that use the same normal file."""
    normals = resolve_manifest(manifest).filter("valid and role = 'normal'")
    one, other = (normals.select("file_path", F.col("pair_id").alias(name)) for name in ("pair_a", "pair_b"))
    return one.join(other, "file_path").filter("pair_a < pair_b").select("pair_a", "pair_b")


def _shared(replicates: DataFrame, loci: DataFrame, *counts: Column) -> DataFrame:
    """Aggregates over the loci that both pairs have; ``lost`` becomes ``lost_a`` and ``lost_b``."""
    a, b = (loci.select(F.col("pair_id").alias(f"pair_{x}"), "locus", F.col("lost").alias(f"lost_{x}")) for x in "ab")
    return replicates.join(a, "pair_a").join(b, ["pair_b", "locus"]).groupBy("pair_a", "pair_b").agg(*counts)


def replicate_concordance(manifest: DataFrame, analyzed: DataFrame, candidates: DataFrame, purity: DataFrame) -> DataFrame:
    """How far the allele losses and tumor-only candidates of replicate tumors agree.

    Only loci measured in both tumors are compared; counts are 0 where nothing qualifies.
    """
    replicates = replicate_pairs(manifest)
    measured = analyzed.filter("locus is not null and vaf_tumor_norm is not null").groupBy("pair_id", "locus").agg(F.max(is_informative()).alias("lost"))
    listed = candidates.filter("locus is not null").select("pair_id", "locus", F.lit(False).alias("lost")).distinct()
    losses = _shared(
        replicates, measured,
        F.count("*").alias("n_loci"),
        F.count_if("lost_a").alias("n_loss_a"),
        F.count_if("lost_b").alias("n_loss_b"),
        F.count_if(F.col("lost_a") & F.col("lost_b")).alias("n_loss_both"),
    )
    common = _shared(replicates, listed, F.count("*").alias("n_candidates_both"))
    per_pair = purity.select("pair_id", "purity_pct").join(listed.groupBy("pair_id").agg(F.count("*").alias("n")), "pair_id", "left")
    rows = replicates.join(losses, ["pair_a", "pair_b"], "left").join(common, ["pair_a", "pair_b"], "left")
    for x in "ab":
        own = per_pair.select(F.col("pair_id").alias(f"pair_{x}"), F.col("n").alias(f"n_candidates_{x}"), F.col("purity_pct").alias(f"purity_{x}"))
        rows = rows.join(own, f"pair_{x}", "left")
    counts = ["n_loci", "n_loss_a", "n_loss_b", "n_loss_both", "n_candidates_a", "n_candidates_b", "n_candidates_both"]
    return rows.fillna(0, counts).select("pair_a", "pair_b", *counts, "purity_a", "purity_b")
