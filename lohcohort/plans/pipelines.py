"""The analysis as composed plans: manifest and lines in, cohort tables out.

Each function returns a lazy DataFrame; nothing runs until a caller writes or
collects. Every join, aggregate and window is keyed by ``pair_id`` so pairs never
affect each other, and Catalyst pushes the role, gene and coverage filters below
the joins.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lohcohort.functions.ordering import asc_last, rank_within
from lohcohort.functions.stats import mean_of_hundredths
from lohcohort.operators import exports, loh, variants
from lohcohort.session import materialize, stored
from lohcohort.sources.tables import CohortTables

ANALYZED_COLUMNS = [
    "pair_id",
    "locus",
    "gene",
    "hgvs_c",
    "vaf_normal",
    "vaf_tumor_norm",
    "loh",
    "purity_pct",
    "vaf_exp_loh",
    "vaf_exp_no_loh",
    "rank",
]

# Analyzed columns after the position keys, used as tie-breakers of the display order.
ANALYZED_TIE_BREAK = [
    "gene",
    "hgvs_c",
    "vaf_normal",
    "vaf_tumor_norm",
    "loh",
    "purity_pct",
    "vaf_exp_loh",
    "vaf_exp_no_loh",
    "vaf_tumor",
]

CANDIDATE_RANKED_COLUMNS = ["pair_id", "locus", "gene", "hgvs_c", "vaf_tumor", "rank"]


def genomic_order() -> list:
    """Display order of analyzed sites: chromosome number, then locus text descending.

    X, Y and null loci have no chromosome number and come last, in descending text.
    """
    return [F.col("chrom_num").asc_nulls_last(), F.col("locus").desc_nulls_last(), *asc_last(*ANALYZED_TIE_BREAK)]


def candidate_order() -> list:
    """Order of candidate lists: locus text ascending (byte order), nulls last."""
    return asc_last("locus", "gene", "hgvs_c", "vaf_tumor")


def build_paired_sites(clean_lines: DataFrame) -> DataFrame:
    """Heterozygous normal sites joined to their tumor lines (with ``matched``)."""
    return variants.paired_join(clean_lines).transform(variants.keep_heterozygous)


def analyze_sites(paired: DataFrame, ranked: bool = True) -> DataFrame:
    """Normalize, classify and estimate purity for every paired site, with a rank.

    ``ranked=False`` leaves out the display rank, for callers that only aggregate.

    Keeps helper columns (``vaf_tumor``, ``purity_raw``, ``chrom_num``, ``pos_num``,
    ``matched``) next to the published ones; callers select what they need.
    """
    # A ranked pair comes together before its frequencies are derived: those are most of a site.
    together = paired.repartition("pair_id") if ranked else paired
    sites = together.select(
        "pair_id",
        "locus",
        F.col("gene_normal").alias("gene"),
        F.col("hgvs_c_normal").alias("hgvs_c"),
        "vaf_normal",
        "vaf_tumor",
        "chrom_num",
        "pos_num",
        *(["matched"] if "matched" in paired.columns else []),
    )
    sites = (
        sites.transform(loh.normalize_vaf)
        .transform(loh.classify_loh)
        .transform(loh.estimate_site_purity)
        .transform(loh.expected_somatic_vaf)
    )
    return rank_within(sites, genomic_order()) if ranked else sites


def rank_candidates(candidates: DataFrame) -> DataFrame:
    """Distinct candidate rows with their per-pair rank in locus text order."""
    distinct = candidates.select(*variants.CANDIDATE_COLUMNS).repartition("pair_id").distinct()
    return rank_within(distinct, candidate_order())


def somatic_candidates(clean_lines: DataFrame, rescue: bool = False, paired_all: DataFrame | None = None) -> DataFrame:
    """Tumor-only calls per pair, optionally with rescued faint-normal calls, ranked."""
    found = variants.tumor_only_candidates(clean_lines)
    if rescue:
        paired_all = paired_all if paired_all is not None else variants.paired_join(clean_lines)
        found = variants.merge_candidates(found, variants.rescue_low_normal(paired_all))
    return rank_candidates(found)


def pair_ids(manifest: DataFrame) -> DataFrame:
    """Every distinct pair of the manifest, whether or not it produced any line."""
    return manifest.select("pair_id").distinct()


def sample_purity(analyzed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each pair's purity: mean site purity over CIS and TRANS rows, null when none."""
    informative = analyzed.filter(loh.is_informative())
    per_pair = informative.groupBy("pair_id").agg(
        mean_of_hundredths("purity_pct").alias("purity_pct"),
        F.count(F.lit(1)).alias("n_used"),
    )
    joined = pairs.join(per_pair, "pair_id", "left")
    return joined.select("pair_id", "purity_pct", F.coalesce("n_used", F.lit(0)).cast("long").alias("n_used"))


def cohort_summary(analyzed: DataFrame, candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per pair: purity, analyzed-site and class counts, candidate count."""
    is_cis = F.col("loh") == "CIS"
    is_trans = F.col("loh") == "TRANS"
    sites = analyzed.groupBy("pair_id").agg(
        mean_of_hundredths(F.when(is_cis | is_trans, F.col("purity_pct"))).alias("purity_pct"),
        F.count(F.lit(1)).alias("n_sites"),
        F.count(F.when(is_cis, F.lit(1))).alias("n_cis"),
        F.count(F.when(is_trans, F.lit(1))).alias("n_trans"),
    )
    cands = candidates.groupBy("pair_id").agg(F.count(F.lit(1)).alias("n_candidates"))
    joined = pairs.join(sites, "pair_id", "left").join(cands, "pair_id", "left")
    zero = F.lit(0)
    return joined.select(
        "pair_id",
        "purity_pct",
        F.coalesce("n_sites", zero).cast("long").alias("n_sites"),
        F.coalesce("n_cis", zero).cast("long").alias("n_cis"),
        F.coalesce("n_trans", zero).cast("long").alias("n_trans"),
        F.coalesce("n_candidates", zero).cast("long").alias("n_candidates"),
    )


@dataclass
class Cohort:
    """The analysis of one cohort, built lazily from its manifest and export lines.

    With a ``stage_folder``, the stage tables (cleaned lines, the pairing join,
    analyzed sites, candidate lists) are written there once and read by every later
    use; the folder must be specific to the inputs and the code that built it.
    Without one, only the analyzed sites are stored, in a fresh folder, and with
    ``keep_calls`` also the measured calls, for callers that run the whole analysis at once.
    """

    manifest: DataFrame
    calls: DataFrame
    stage_folder: str | None = None
    keep_calls: bool = False

    @classmethod
    def from_tables(cls, tables: CohortTables, stage_folder: str | None = None) -> Cohort:
        return cls(tables.manifest, tables.calls, stage_folder)

    def _stage(self, name: str, build, always: bool = False) -> DataFrame:
        spark = self.manifest.sparkSession
        if self.stage_folder is not None:
            return stored(spark, os.path.join(self.stage_folder, name), build)
        return materialize(build(), name) if always else build()

    @cached_property
    def lines(self) -> DataFrame:
        """Cleaned lines of the used, valid files (see ``ingest_variant_exports``)."""
        return self._stage("lines", lambda: exports.ingest_variant_exports(self.manifest, self.calls))

    @cached_property
    def quarantine(self) -> DataFrame:
        return exports.quarantined_files(self.manifest)

    @cached_property
    def clean_lines(self) -> DataFrame:
        return variants.clean_calls(self.lines)

    @cached_property
    def measured_calls(self) -> DataFrame:
        """The cleaned lines with their parsed frequency and only the fields that pairing needs.

        Both sides of the pairing and of the candidate lists read them, each with filters of
        its own; stored, the export lines are parsed and moved a single time.
        """
        return self._stage("measured_calls", lambda: variants.measured_calls(exports.used_files(self.manifest), self.calls), always=self.keep_calls)

    @cached_property
    def paired_all(self) -> DataFrame:
        """The pairing join before the heterozygous filter."""
        return self._stage("paired_all", lambda: variants.paired_join(self.measured_calls))

    @cached_property
    def paired(self) -> DataFrame:
        return self.paired_all.transform(variants.keep_heterozygous)

    @cached_property
    def analyzed_full(self) -> DataFrame:
        """Analyzed sites with helper columns, stored once as a stage boundary.

        Downstream aggregates then plan against a stored table instead of inlining
        the per-site arithmetic into their pushed-down filters, and a lost
        executor recomputes from here rather than from the raw lines. They are paired
        here and not read from ``paired_all``: only heterozygous normal lines and no tumor
        fields but the frequency have to move.
        """
        return self._stage("analyzed", lambda: analyze_sites(build_paired_sites(self.measured_calls)), always=True)

    @cached_property
    def analyzed(self) -> DataFrame:
        return self.analyzed_full.select(*ANALYZED_COLUMNS)

    @cached_property
    def candidates(self) -> DataFrame:
        return self._stage(
            "candidates", lambda: somatic_candidates(self.measured_calls).select(*CANDIDATE_RANKED_COLUMNS)
        )

    @cached_property
    def candidates_rescued(self) -> DataFrame:
        return self._stage(
            "candidates_rescued",
            lambda: somatic_candidates(self.measured_calls, rescue=True, paired_all=self.paired_all).select(
                *CANDIDATE_RANKED_COLUMNS
            ),
        )

    @cached_property
    def pairs(self) -> DataFrame:
        return pair_ids(self.manifest)

    @cached_property
    def sample_purity(self) -> DataFrame:
        return sample_purity(self.analyzed, self.pairs)

    @cached_property
    def candidate_rows(self) -> DataFrame:
        """Distinct tumor-only candidates without their display rank."""
        if self.stage_folder is not None:
            return self.candidates.select(*variants.CANDIDATE_COLUMNS)
        return variants.tumor_only_candidates(self.measured_calls).select(*variants.CANDIDATE_COLUMNS).distinct()

    @cached_property
    def summary(self) -> DataFrame:
        """One row per pair. Counts need no display order, so without stored stages the
        sites and candidates are aggregated unranked."""
        if self.stage_folder is not None:
            return cohort_summary(self.analyzed, self.candidates, self.pairs)
        return cohort_summary(analyze_sites(self.paired, ranked=False), self.candidate_rows, self.pairs)
