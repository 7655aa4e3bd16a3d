"""Every job with a SQL statement of its result agrees with that statement.

The statements (``<JOB>_SQL`` beside each job) are run by DuckDB over the same
input tables; rows are compared as unordered sets with a small float tolerance.
"""

from __future__ import annotations

import os

import pytest

from lohcohort.jobs import core, findings, incremental, quality, review, sites, summaries
from tests.conftest import duck_over
from tests.frames import assert_same_rows

MODULES = [core, findings, sites, summaries, review, quality, incremental]
SLOW = {"upsert_pair_results"}


def jobs_with_sql():
    found = []
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    found.append(pytest.param(job, value, id=job.__name__))
    return found


CORE = {
    "ingest_variant_exports",
    "build_paired_sites",
    "build_somatic_candidates",
    "build_somatic_candidates_rescued",
    "build_analyzed_sites",
    "cohort_purity_run",
    "sample_purity",
    "purity_box_stats",
    "curated_sample_purity",
    "pair_qc_summary",
    "row_drop_audit",
    "select_genes",
    "compare_to_expected",
    "gene_loh_frequency",
    "second_hit_genes",
    "loh_segments",
    "panel_of_normals_screen",
    "pair_purity_fit",
    "variant_expected_rank",
    "cohort_loss_map",
    "replicate_concordance",
    "copy_gain_effect",
    "purity_by_exclusion",
    "candidate_review_sheet",
    "purity_revisions",
    "candidate_change_log",
}


def check(spark, folder, job, sql):
    actual = job(spark, folder).toPandas()
    expected = duck_over(folder).execute(sql).df()
    assert_same_rows(actual, expected, list(actual.columns))


@pytest.mark.parametrize("job, sql", jobs_with_sql())
def test_small_tables(spark, small_tables, job, sql):
    if job.__name__ in SLOW:
        pytest.skip("covered by the incremental tests")
    check(spark, small_tables, job, sql)


@pytest.mark.parametrize("job, sql", [p for p in jobs_with_sql() if p.id in CORE])
def test_odd_tables(spark, data_root, job, sql):
    check(spark, os.path.join(data_root, "odd"), job, sql)
