"""Physical plans: no Python evaluation, no Cartesian products, per-pair windows, pruned scans."""

from __future__ import annotations

import pytest

from lohcohort.jobs import core, quality, review, sites, summaries
from lohcohort.jobs.common import cohort
from lohcohort.operators import exports, variants
from lohcohort.plans import pipelines
from lohcohort.plans.pipelines import Cohort
from lohcohort.sources.tables import CohortTables

PER_PAIR_JOBS = [
    core.build_paired_sites,
    core.build_somatic_candidates_rescued,
    core.pair_variants,
    core.tumor_only_calls,
    sites.sort_genomic,
    sites.sort_genomic_numeric,
    sites.search_variants,
    sites.germline_vaf_from_mean,
    summaries.sample_purity,
    summaries.purity_box_stats,
    summaries.compare_to_expected,
    summaries.list_genes,
    review.select_genes,
    review.exclude_loci,
    review.candidate_expected_vaf_review,
    quality.pair_qc_summary,
    quality.duplicate_position_report,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PER_PAIR_JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, small_tables, job):
    if job is core.build_paired_sites:
        df = cohort(spark, small_tables).paired
    elif job is core.build_somatic_candidates_rescued:
        df = cohort(spark, small_tables).candidates_rescued
    else:
        df = job(spark, small_tables)
    plan = plan_text(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, small_tables):
    lazy = Cohort.from_tables(CohortTables(spark, small_tables))
    plan = plan_text(variants.pair_variants(lazy.clean_lines))
    scans = [line for line in plan.splitlines() if "variant_calls.parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "annotation" not in schema and "mut_effect" not in schema


def test_role_filter_pushed_to_manifest_scan(spark, small_tables):
    lazy = Cohort.from_tables(CohortTables(spark, small_tables))
    plan = plan_text(variants.tumor_only_calls(lazy.clean_lines))
    assert "PushedFilters" in plan


def test_export_lines_move_once_by_file(spark, small_tables):
    t = CohortTables(spark, small_tables)
    for read in (exports.read_variant_exports, exports.ingest_variant_exports):
        plan = plan_text(read(t.manifest, t.calls))
        moves = [step for step in plan.splitlines() if "Exchange hashpartitioning(" in step]
        assert any("hashpartitioning(file_path" in step for step in moves)
        assert not any("line_no" in step for step in moves)


def test_calls_move_without_the_fields_that_pairing_ignores(spark, small_tables):
    lazy = Cohort.from_tables(CohortTables(spark, small_tables))
    expected = variants.add_vaf(lazy.clean_lines).select(*lazy.measured_calls.columns)
    assert lazy.measured_calls.count() == expected.count()
    assert lazy.measured_calls.exceptAll(expected).isEmpty()
    for branch in (lazy.paired_all, lazy.candidate_rows):
        read = [scan.split("ReadSchema:")[1] for scan in plan_text(branch).splitlines() if "variant_calls.parquet" in scan]
        assert read and not any("nuc_change" in columns for columns in read)


def test_stored_calls_give_the_same_summary_without_reading_the_exports_again(spark, small_tables):
    t = CohortTables(spark, small_tables)
    kept = Cohort(t.manifest, t.calls, keep_calls=True).summary
    assert "variant_calls.parquet" not in plan_text(kept)
    assert sorted(kept.collect()) == sorted(Cohort(t.manifest, t.calls).summary.collect())


def test_analyzed_sites_do_not_need_the_whole_pairing(spark, small_tables, tmp_path):
    t = CohortTables(spark, small_tables)
    analyzed = Cohort(t.manifest, t.calls, str(tmp_path)).analyzed
    assert not (tmp_path / "paired_all").exists()
    assert analyzed.count() == variants.keep_heterozygous(Cohort(t.manifest, t.calls).paired_all).count()


def test_sites_move_before_their_frequencies_are_derived(spark, small_tables):
    paired = cohort(spark, small_tables).paired
    plan = plan_text(pipelines.analyze_sites(paired))
    assert "vaf_exp_loh" in plan and "vaf_exp_loh" not in plan.split("Exchange hashpartitioning(pair_id", 1)[1]


def test_candidates_move_once_to_be_ranked(spark):
    found = spark.createDataFrame([("p", "chr1:g.5", "G", "c.1A>T", 0.2)] * 2 + [("p", None, None, None, 0.0)], variants.CANDIDATE_COLUMNS)
    ranked = pipelines.rank_candidates(found)
    assert plan_text(ranked).count("Exchange ") == 1
    assert sorted((r["rank"], r["locus"]) for r in ranked.collect()) == [(1, "chr1:g.5"), (2, None)]
