"""Reviewer actions as table operations: gene picks, locus exclusions, variant picks.

Each action log is a table, and every action of every pair is applied in one job
with joins keyed by ``pair_id``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lohcohort.functions.exprs import DECIMAL_NUMBER, clean_field
from lohcohort.functions.stats import BOX_COLUMNS, fill_box_defaults, hundredths, mean_of_hundredths
from lohcohort.operators.genes import panel_of_normals_screen
from lohcohort.operators.loh import is_informative
from lohcohort.operators.summary import expected_box_by_pair, with_categories
from lohcohort.operators.variants import tumor_only_candidates

# The gene pick that means "all genes"; it wins over any other pick of the pair.
ALL_GENES = "(all)"


def keep_informative(analyzed: DataFrame) -> DataFrame:
    """Sites classified CIS or TRANS, the ones that carry a purity estimate."""
    return analyzed.filter(is_informative())


def select_genes(analyzed: DataFrame, gene_picks: DataFrame) -> DataFrame:
    """Restrict each pair's sites to its picked genes.

    Pairs without picks, or with the all-genes pick, keep every site. Otherwise a
    site stays when its gene equals a pick exactly; null genes then drop out.
    """
    picks = gene_picks.select("pair_id", "gene").distinct()
    per_pair = picks.groupBy("pair_id").agg(F.max(F.col("gene") == ALL_GENES).alias("has_all"))
    restricted = per_pair.filter(~F.col("has_all")).select("pair_id")
    unrestricted_rows = analyzed.join(restricted, "pair_id", "left_anti")
    restricted_picks = picks.join(restricted, "pair_id", "left_semi")
    picked_rows = analyzed.join(restricted_picks, ["pair_id", "gene"], "left_semi")
    return unrestricted_rows.unionByName(picked_rows)


def purity_of(sites: DataFrame, pairs: DataFrame, count_name: str) -> DataFrame:
    """Mean purity of the informative rows of ``sites`` for every pair of ``pairs``."""
    per_pair = sites.filter(is_informative()).groupBy("pair_id").agg(
        mean_of_hundredths("purity_pct").alias("purity_pct"), F.count(F.lit(1)).alias(count_name)
    )
    joined = pairs.join(per_pair, "pair_id", "left")
    return joined.select(
        "pair_id", "purity_pct", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
    )


def exclusion_keys(exclusions: DataFrame) -> DataFrame:
    """Distinct ``(pair_id, locus)`` a reviewer rejected; repeats change nothing."""
    return exclusions.select("pair_id", "locus").distinct()


def exclude_loci(analyzed: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Remove every row sharing a rejected locus of its pair (null matches null)."""
    keys = exclusion_keys(exclusions).select(F.col("pair_id").alias("x_pair"), F.col("locus").alias("x_locus"))
    cond = (F.col("pair_id") == F.col("x_pair")) & F.col("locus").eqNullSafe(F.col("x_locus"))
    return analyzed.join(keys, cond, "left_anti")


def removed_loci(analyzed: DataFrame, exclusions: DataFrame) -> DataFrame:
    """The rows :func:`exclude_loci` removes."""
    keys = exclusion_keys(exclusions).select(F.col("pair_id").alias("x_pair"), F.col("locus").alias("x_locus"))
    cond = (F.col("pair_id") == F.col("x_pair")) & F.col("locus").eqNullSafe(F.col("x_locus"))
    return analyzed.join(keys, cond, "left_semi")


def curated_purity(analyzed: DataFrame, exclusions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Purity per pair after all exclusions, with the number of rows removed."""
    remaining = exclude_loci(analyzed, exclusions)
    purity = purity_of(remaining, pairs, "n_informative")
    removed = removed_loci(analyzed, exclusions).groupBy("pair_id").agg(F.count(F.lit(1)).alias("n_removed"))
    joined = purity.join(removed, "pair_id", "left")
    return joined.select(
        "pair_id",
        "purity_pct",
        "n_informative",
        F.coalesce(F.col("n_removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def curation_effect(before: DataFrame, after: DataFrame) -> DataFrame:
    """Purity before and after exclusions per pair, with the change."""
    joined = before.select("pair_id", F.col("purity_pct").alias("purity_before")).join(
        after.select("pair_id", F.col("purity_pct").alias("purity_after"), "n_removed"), "pair_id", "left"
    )
    return joined.select(
        "pair_id",
        "purity_before",
        "purity_after",
        (F.col("purity_after") - F.col("purity_before")).alias("delta"),
        F.coalesce(F.col("n_removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def purity_by_exclusion(analyzed: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Each exclusion that removed sites, in order, with the pair's purity before and after it.

    Entries apply by time, then id. Only the first entry for a locus of a pair removes
    anything, so each locus is matched once and running totals give what remains.
    """
    first = exclusions.groupBy("pair_id", "locus").agg(F.min(F.struct("excluded_at", "entry_id")).alias("entry"))
    value = F.when(is_informative(), hundredths("purity_pct"))
    totals = [F.count("*").alias("n_removed"), F.sum(value).alias("total"), F.count(value).alias("n")]
    by_locus = analyzed.groupBy("pair_id", "locus").agg(*totals).withColumnsRenamed({"pair_id": "of_pair", "locus": "of_locus"})
    same = (F.col("pair_id") == F.col("of_pair")) & F.col("locus").eqNullSafe(F.col("of_locus"))
    whole = analyzed.groupBy("pair_id").agg(F.sum(value).alias("all_total"), F.count(value).alias("all_n"))
    steps = first.join(by_locus, same).select("pair_id", "locus", "entry.*", "n_removed", F.coalesce("total", F.lit(0)).alias("total"), "n")
    order = Window.partitionBy("pair_id").orderBy("excluded_at", "entry_id", "locus")
    left = {name: F.col(f"all_{name}") - F.sum(name).over(order) for name in ("total", "n")}
    rows = steps.join(whole, "pair_id").withColumns({"step": F.row_number().over(order).cast("long"), "total_left": left["total"], "n_left": left["n"]})
    mean = lambda total, n: F.try_divide(total.cast("double"), (n * 100).cast("double"))
    return rows.select(
        "entry_id", "pair_id", "step", "locus", "excluded_at", "n_removed",
        mean(F.col("total_left") + F.col("total"), F.col("n_left") + F.col("n")).alias("purity_before"),
        mean(F.col("total_left"), F.col("n_left")).alias("purity_after"),
        F.col("n_left").alias("n_informative"),
    )


def candidate_sheet(candidates: DataFrame, analyzed: DataFrame, clean_lines: DataFrame, calls: DataFrame, purity: DataFrame) -> DataFrame:
    """Every tumor-only candidate with what a reviewer weighs to keep or reject it.

    Known classes and population frequency come from the export lines behind a candidate,
    recurrence and the panel of normals from the cohort, allele loss in its gene and the
    expected frequencies from its own pair. One row per candidate, none removed.
    """
    key = ["pair_id", "locus", "gene", "hgvs_c", "vaf_tumor"]
    behind = tumor_only_candidates(clean_lines, "file_path", "line_no")
    stated = calls.select("file_path", "line_no", clean_field("gnomad_af").alias("frequency"), clean_field("mutdb_class").alias("known"))
    number = F.when(F.col("frequency").rlike(DECIMAL_NUMBER), F.col("frequency").try_cast("double"))
    notes = behind.join(stated, ["file_path", "line_no"]).groupBy(*key).agg(
        F.max(number).alias("gnomad_af"), F.array_sort(F.collect_set("known")).alias("mutdb_classes")
    )
    pairs_at = candidates.filter("locus is not null").select("pair_id", "locus").distinct().groupBy("locus").agg(F.count("*").alias("n_pairs"))
    sites = analyzed.filter("gene is not null").groupBy("pair_id", "gene").agg(F.count("*").alias("n_sites"), F.count_if(is_informative()).alias("n_loh_sites"))
    normals = panel_of_normals_screen(candidates, clean_lines).select("pair_id", "rank", "n_normals")
    m = F.col("purity_pct")
    expected = purity.select("pair_id", (m / (m + 2 * (100 - m))).alias("vaf_exp_loh"), (m / 200).alias("vaf_exp_no_loh"))
    c, n = candidates.alias("c"), notes.alias("n")
    same = reduce(and_, (F.col(f"c.{k}").eqNullSafe(F.col(f"n.{k}")) for k in key))
    rows = c.join(n, same, "left").select("c.*", "gnomad_af", "mutdb_classes")
    rows = rows.join(normals, ["pair_id", "rank"], "left").join(pairs_at, "locus", "left").join(sites, ["pair_id", "gene"], "left")
    return rows.join(expected, "pair_id", "left").fillna(0, ["n_sites", "n_loh_sites"]).select(
        "pair_id", "rank", "locus", "gene", "hgvs_c", "vaf_tumor", "gnomad_af", "mutdb_classes",
        "n_normals", "n_pairs", "n_sites", "n_loh_sites", "vaf_exp_loh", "vaf_exp_no_loh",
    )


def merged_exclusions(entries: DataFrame) -> DataFrame:
    """One row per (pair, locus) of applied entries, each entry counted once."""
    distinct = entries.dropDuplicates(["entry_id"])
    return distinct.groupBy("pair_id", "locus").agg(
        F.min("excluded_at").alias("first_excluded_at"),
        F.max("excluded_at").alias("last_excluded_at"),
        F.count_distinct("entry_id").alias("n_entries"),
        F.array_sort(F.collect_set("reviewer")).alias("reviewers"),
    )


def review_picks(
    picks: DataFrame,
    candidates: DataFrame,
    analyzed: DataFrame,
    gene_picks: DataFrame,
) -> DataFrame:
    """Each picked variant beside its pair's expected frequencies, per category.

    A pick from the candidate list takes ``vaf_tumor``; any other pick takes the
    normalized tumor frequency of the analyzed site. Expected frequencies come from
    the pair's sites restricted to its picked genes.
    """
    unique = picks.dropDuplicates(["pick_id"]).select("pick_id", "pair_id", "locus", "source", "verdict")
    from_candidates = candidates.select(
        F.col("pair_id").alias("c_pair"), F.col("locus").alias("c_locus"), F.col("vaf_tumor").alias("c_vaf")
    )
    from_analyzed = analyzed.select(
        F.col("pair_id").alias("a_pair"), F.col("locus").alias("a_locus"), F.col("vaf_tumor_norm").alias("a_vaf")
    )
    is_cand = F.col("source") == "candidates"
    cand_side = unique.filter(is_cand).join(
        from_candidates,
        (F.col("pair_id") == F.col("c_pair")) & F.col("locus").eqNullSafe(F.col("c_locus")),
        "left",
    ).select("pick_id", "pair_id", "locus", "source", "verdict", F.col("c_vaf").alias("vaf"))
    other = unique.filter(~is_cand | F.col("source").isNull())
    site_side = other.join(
        from_analyzed,
        (F.col("pair_id") == F.col("a_pair")) & F.col("locus").eqNullSafe(F.col("a_locus")),
        "left",
    ).select("pick_id", "pair_id", "locus", "source", "verdict", F.col("a_vaf").alias("vaf"))
    matched = with_categories(cand_side.unionByName(site_side))
    box = expected_box_by_pair(select_genes(analyzed, gene_picks), around_box=True)
    joined = fill_box_defaults(matched.join(box, ["pair_id", "category"], "left"))
    return joined.select("pick_id", "pair_id", "locus", "source", "verdict", "category", "vaf", *BOX_COLUMNS)
