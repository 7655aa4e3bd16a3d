"""The edge-case pair: classes, purities, orders, candidates and box statistics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lohcohort.functions.stats import box_stats
from lohcohort.operators import display, summary
from lohcohort.plans.pipelines import Cohort
from tests import edge_pair

EXPECTED_SITES = {
    1: ("CIS", 66.67),
    2: ("TRANS", 66.67),
    3: ("", None),
    4: ("CIS", 33.33),
    5: ("TRANS", 33.33),
    6: ("", None),
    7: ("TRANS", 109.91),
    8: ("CIS", 63.01),
    9: ("CIS", 100.0),
    10: ("", None),
    13: ("CIS", 57.14),
}


@pytest.fixture(scope="module")
def cohort(spark):
    return Cohort(edge_pair.manifest(spark), edge_pair.calls(spark))


def test_analyzed_sites(cohort):
    rows = cohort.analyzed.collect()
    assert len(rows) == 13
    by_case = {}
    for r in rows:
        by_case.setdefault(edge_pair.case_of(r["hgvs_c"]), []).append((r["loh"], r["purity_pct"]))
    for case, expected in EXPECTED_SITES.items():
        assert by_case[case] == [expected], case
    assert sorted(by_case[12]) == [("CIS", 75.0), ("TRANS", 75.0)]
    classes = [r["loh"] for r in rows]
    assert (classes.count("CIS"), classes.count("TRANS"), classes.count("")) == (6, 4, 3)


def test_sample_purity_and_label(cohort):
    purity = cohort.sample_purity.first()
    assert purity["purity_pct"] == pytest.approx(68.006)
    assert purity["n_used"] == 10
    labels = summary.add_summary_labels(summary.purity_by_class(cohort.analyzed), cohort.sample_purity)
    assert {r["group"]: r["label"] for r in labels.collect()}["ALL"] == "68.01%"


def test_default_order(cohort):
    ordered = cohort.analyzed.orderBy("rank").collect()
    assert [edge_pair.case_of(r["hgvs_c"]) for r in ordered] == [2, 1, 5, 4, 3, 10, 12, 12, 13, 7, 6, 9, 8]


def test_numeric_order(cohort):
    ordered = display.sort_genomic_numeric(cohort.analyzed).orderBy("rank").collect()
    assert [edge_pair.case_of(r["hgvs_c"]) for r in ordered] == [2, 1, 3, 4, 5, 10, 12, 12, 13, 6, 7, 8, 9]


def test_candidates(cohort):
    plain = cohort.candidates.orderBy("rank").collect()
    assert [edge_pair.case_of(r["hgvs_c"]) for r in plain] == [17, 18, 16, 20]
    assert [r["vaf_tumor"] for r in plain] == pytest.approx([0.31, 0.0, 0.35, 0.12])
    assert plain[-1]["locus"] is None
    rescued = cohort.candidates_rescued.orderBy("rank").collect()
    assert [edge_pair.case_of(r["hgvs_c"]) for r in rescued] == [17, 19, 18, 16, 20]


def test_expected_somatic_vaf(cohort):
    sites = {edge_pair.case_of(r["hgvs_c"]): r for r in cohort.analyzed.collect()}
    assert sites[1]["vaf_exp_loh"] == pytest.approx(0.5, abs=1e-6)
    assert sites[1]["vaf_exp_no_loh"] == pytest.approx(0.333333, abs=1e-6)
    assert sites[7]["vaf_exp_loh"] == pytest.approx(1.22, abs=5e-3)
    assert sites[7]["vaf_exp_no_loh"] == pytest.approx(0.54955, abs=1e-5)


def test_purity_box_stats(cohort):
    stats = {r["loh"]: r for r in summary.purity_box_stats(cohort.analyzed).collect()}
    cis, trans = stats["CIS"], stats["TRANS"]
    expected_cis = (6, 65.858333, 21.872801, 6, 57.14, 58.6075, 64.84, 72.9175, 75.0, 2)
    expected_trans = (4, 71.2275, 31.451332, 3, 33.33, 50.0, 66.67, 70.835, 75.0, 0)
    fields = ["n", "mean_pct", "sd_pct", "n_box", "lower_whisker", "q25", "median", "q75", "upper_whisker",
              "n_outliers"]
    for row, expected in ((cis, expected_cis), (trans, expected_trans)):
        assert [row[f] for f in fields] == pytest.approx(list(expected), abs=1e-6)
    assert trans["width"] == pytest.approx(3 ** 0.5)


def test_whiskers_beside_an_outlier(spark):
    # Sorted values 0, 50, 50, 60: quartiles 37.5 and 52.5, so 0 is an outlier and 50 the next value.
    values = spark.createDataFrame([("a", v) for v in (50.0, 0.0, 60.0, 50.0, None)], "key string, value double")
    at_values = box_stats(values, ["key"], "value", None).first()
    around_box = box_stats(values, ["key"], "value", None, around_box=True).first()
    assert tuple(at_values)[1:] == (4, 50.0, 37.5, 50.0, 52.5, 60.0, 1)
    assert tuple(around_box)[1:] == (4, 37.5, 37.5, 50.0, 52.5, 60.0, 1)


def test_null_position_lines_pair_up(spark):
    # Made-up lines: a null position on both sides joins, as equal missing values do.
    calls = edge_pair.calls(spark).limit(0).unionByName(
        edge_pair.calls(spark).filter(F.col("line_no") == 1).withColumn("pos_raw", F.lit(None).cast("string"))
    )
    paired = Cohort(edge_pair.manifest(spark), calls).paired_all.collect()
    assert len(paired) == 1 and paired[0]["matched"]


def test_pair_without_classified_site_has_null_purity(spark):
    calls = edge_pair.calls(spark).filter(F.col("hgvs_c") == "c.3A>G")
    purity = Cohort(edge_pair.manifest(spark), calls).sample_purity.first()
    assert purity["purity_pct"] is None and purity["n_used"] == 0


def test_empty_inputs(spark):
    cohort = Cohort(edge_pair.manifest(spark), edge_pair.calls(spark).limit(0))
    assert cohort.analyzed.count() == 0
    assert cohort.summary.first()["n_sites"] == 0


def test_paging_with_search_and_order(cohort):
    from lohcohort.operators import display

    pages = display.page_variants(cohort.analyzed, page=1, size=3, order_by=[F.col("purity_pct").desc_nulls_last()])
    assert [r["purity_pct"] for r in pages.orderBy("page_rank").collect()] == [109.91, 100.0, 75.0]
    found = display.page_variants(cohort.analyzed, page=1, size=50, search="CHR1:")
    assert {edge_pair.case_of(r["hgvs_c"]) for r in found.collect()} == {1, 2}
