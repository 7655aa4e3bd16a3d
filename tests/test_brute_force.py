"""Queries without a SQL statement, checked against brute-force Python on small tables."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lohcohort.jobs import quality, review, summaries
from lohcohort.jobs.common import cohort
from lohcohort.operators import cohort as cohort_ops
from lohcohort.operators import verdict_model
from lohcohort.operators.exports import REQUIRED_HEADERS
from tests.frames import assert_same_rows


def test_exact_quantiles_against_numpy(spark):
    rng = np.random.default_rng(3)
    # Made-up values with heavy ties, so buckets and counts are exercised.
    values = np.concatenate([rng.normal(50, 20, 4000).round(1), np.full(500, 42.0)])
    df = spark.createDataFrame([(float(v),) for v in values], "purity_pct double")
    got = {r["q"]: r["value"] for r in cohort_ops.exact_quantiles(df, "purity_pct", [0.25, 0.5, 0.75], 64).collect()}
    for q in (0.25, 0.5, 0.75):
        assert got[q] == pytest.approx(float(np.quantile(values, q)), abs=1e-9)


def test_approx_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    purity = [r["purity_pct"] for r in summaries.sample_purity(spark, folder).collect() if r["purity_pct"] is not None]
    n = len(purity)
    rows = summaries.approx_cohort_purity_quantiles(spark, folder).orderBy("q").collect()
    assert [r["q"] for r in rows] == [0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95]
    values = [r["value"] for r in rows]
    assert values == sorted(values)
    for r in rows:
        below = sum(v < r["value"] for v in purity)
        at_or_below = sum(v <= r["value"] for v in purity)
        assert r["value"] in purity
        assert below <= r["q"] * n + 0.01 * n
        assert at_or_below >= r["q"] * n - 0.01 * n


def test_approx_distinct_loci_per_gene(spark, data_root):
    folder = os.path.join(data_root, "odd")
    lines = cohort(spark, folder).lines.select("gene", "pos_raw").toPandas()
    lines["locus"] = lines["pos_raw"].str.extract(r"(chr[XY0-9]+:g\.[0-9]+)", expand=False)
    exact = lines.dropna(subset=["gene", "locus"]).groupby("gene")["locus"].nunique().to_dict()
    got = {r["gene"]: r["n_loci_est"] for r in quality.approx_distinct_loci_per_gene(spark, folder).collect()}
    assert set(got) == set(exact)
    for gene, count in exact.items():
        if count < 100:
            assert got[gene] == count
        else:
            assert abs(got[gene] - count) <= 0.05 * count


def test_approx_recurrent_candidates_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    c = cohort(spark, folder)
    n = c.pairs.count()
    cands = c.candidates.filter(F.col("locus").isNotNull()).select("pair_id", "locus").distinct().toPandas()
    counts = cands.groupby("locus")["pair_id"].nunique().to_dict()
    got = {r["locus"]: r["n_pairs_est"] for r in quality.approx_recurrent_candidates(spark, folder).collect()}
    for locus, count in counts.items():
        if count >= 0.005 * n:
            assert locus in got
        if count < 0.004 * n:
            assert locus not in got
    for locus, est in got.items():
        assert counts[locus] - 0.001 * n <= est <= counts[locus]


def test_select_variant_columns_against_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    manifest = spark.read.parquet(os.path.join(folder, "sample_manifest.parquet")).toPandas()
    got = {r["file_path"]: (r["valid"], r["missing"]) for r in quality_module_select(spark, folder)}
    for path, header in manifest[["file_path", "header_line"]].drop_duplicates().itertuples(index=False):
        fields = header.split("\t")
        missing = [h for h in REQUIRED_HEADERS if h not in fields]
        assert got[path] == (not missing, missing)


def quality_module_select(spark, folder):
    from lohcohort.jobs import core

    return core.select_variant_columns(spark, folder).collect()


def test_reexport_differences_against_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = quality.reexport_differences(spark, folder).toPandas()
    manifest = spark.read.parquet(os.path.join(folder, "sample_manifest.parquet")).toPandas()
    tumors = manifest[manifest.role == "tumor"].drop_duplicates(["pair_id", "file_path"])
    multi = tumors.groupby("pair_id").file_path.nunique()
    assert set(got.pair_id) <= set(multi[multi >= 2].index)
    assert got.old_file.notna().all()
    assert (got.vaf_old.isna() | got.vaf_new.isna() | (got.vaf_old != got.vaf_new)).all()


def test_iterative_outlier_curation_against_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    analyzed = cohort(spark, folder).analyzed.filter(F.col("loh").isin("CIS", "TRANS")).toPandas()
    got = {r["pair_id"]: r for r in review.iterative_outlier_curation(spark, folder).collect()}
    for pair, group in analyzed.groupby("pair_id"):
        values = sorted(group.purity_pct.tolist())
        rounds = 0
        while True:
            q25, q75 = np.quantile(values, 0.25), np.quantile(values, 0.75)
            lo, hi = q25 - 1.5 * (q75 - q25), q75 + 1.5 * (q75 - q25)
            kept = [v for v in values if lo <= v <= hi]
            if len(kept) == len(values):
                break
            values, rounds = kept, rounds + 1
        row = got[pair]
        assert (row["n_start"], row["n_final"], row["rounds"]) == (len(group), len(values), rounds)
        assert row["purity_pct"] == pytest.approx(sum(values) / len(values) if values else math.nan, nan_ok=True)


def test_verdict_model_held_out_accuracy(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(600):
        m = float(rng.uniform(20, 90))
        loh = bool(rng.random() < 0.5)
        expected = m / (m + 2 * (100 - m)) if loh else m / 200
        vaf = float(np.clip(expected + rng.normal(0, 0.03), 0, 1))
        # Made-up reviewer picks whose calls follow the nearer expected frequency.
        rows.append((i, f"P{i}", f"chr1:g.{i}", "candidates", "LOH" if loh else "no LOH", vaf, m))
    df = spark.createDataFrame(rows, "pick_id long, pair_id string, locus string, source string, verdict string, "
                                     "vaf double, purity_pct double")
    m = F.col("purity_pct")
    feats = df.withColumns(
        {
            "vaf_exp_loh": m / (m + (100 - m) * 2),
            "vaf_exp_no_loh": m / (m * 2 + (100 - m) * 2),
        }
    ).withColumns(
        {
            "vaf_f": F.col("vaf"),
            "purity_f": m / 100,
            "gap_loh": F.abs(F.col("vaf") - F.col("vaf_exp_loh")),
            "gap_no_loh": F.abs(F.col("vaf") - F.col("vaf_exp_no_loh")),
            "from_candidates": F.lit(1.0),
            "has_vaf": F.lit(1.0),
            "label": F.when(F.col("verdict") == "LOH", 1.0).otherwise(0.0),
        }
    )
    train = feats.filter(F.col("pick_id") % 4 != 0)
    test = feats.filter(F.col("pick_id") % 4 == 0)
    model = verdict_model.fit_verdict_model(train)
    scored = verdict_model.predict_verdicts(test, model).toPandas()
    accuracy = (scored.predicted_verdict == scored.verdict).mean()
    # The nearer-expectation rule is close to the best any model can do on this noise.
    nearer = verdict_model.predict_verdicts(test, None).toPandas()
    rule_accuracy = (nearer.predicted_verdict == nearer.verdict).mean()
    assert accuracy >= 0.75
    assert accuracy >= rule_accuracy - 0.02


def test_verdict_model_job_runs(spark, small_tables):
    rows = review.loh_verdict_model(spark, small_tables).toPandas()
    picks = spark.read.parquet(os.path.join(small_tables, "variant_picks.parquet")).select("pick_id").distinct()
    assert len(rows) == picks.count()
    assert set(rows.predicted_verdict.dropna()) <= {"LOH", "no LOH"}


def test_candidate_review_shape(spark, small_tables):
    rows = review.candidate_expected_vaf_review(spark, small_tables).toPandas()
    assert set(rows.category) <= {"LOH TRANS", "PAS DE LOH"}
    per_pick = rows.groupby(["pick_id", "category"]).size()
    assert (per_pick >= 1).all()
    assert rows.groupby("pick_id").category.nunique().eq(2).all()


def _clean_text(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    text = value.strip(" \t\n\r\f\v")
    if len(text) >= 2 and text[0] == '"' and text[-1] == '"':
        text = text[1:-1]
    return text or None


def _vaf(text):
    if text is None:
        return None
    head = text.split("%", 1)[0].strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", head):
        return None
    return float(head) / 100


def test_reexport_differences_exact(spark, data_root):
    folder = os.path.join(data_root, "odd")
    manifest = spark.read.parquet(os.path.join(folder, "sample_manifest.parquet")).toPandas()
    calls = spark.read.parquet(os.path.join(folder, "variant_calls.parquet")).select(
        "file_path", "line_no", "gene", "pos_raw", "coverage"
    ).toPandas().drop_duplicates(["file_path", "line_no"])
    excluded = {"CYP2D6", "CYP1A2", "CYP2C19", "CYP3A4", "CYP3A5", "PMS2", "SDHA"}
    lines = {}
    for row in calls.itertuples(index=False):
        gene, pos, cov = _clean_text(row.gene), _clean_text(row.pos_raw), _clean_text(row.coverage)
        if gene in excluded or (cov is not None and "CNV" in cov):
            continue
        lines.setdefault(row.file_path, []).append((pos, _vaf(cov)))
    expected = []
    tumors = manifest[manifest.role == "tumor"].groupby(["pair_id", "file_path"]).uploaded_at.max().reset_index()
    for pair, group in tumors.groupby("pair_id"):
        if len(group) < 2:
            continue
        ordered = group.sort_values(["uploaded_at", "file_path"], ascending=False)
        new_file, older = ordered.file_path.iloc[0], ordered.file_path.iloc[1:]
        new_lines = lines.get(new_file, [])
        for old_file in older:
            old_lines = lines.get(old_file, [])
            matched_new = set()
            for pos_old, vaf_old in old_lines:
                hits = [(i, v) for i, (p, v) in enumerate(new_lines) if p == pos_old]
                if not hits:
                    expected.append((pair, old_file, pos_old, vaf_old, None))
                for i, vaf_new in hits:
                    matched_new.add(i)
                    if vaf_old != vaf_new:
                        expected.append((pair, old_file, pos_old, vaf_old, vaf_new))
            for i, (pos_new, vaf_new) in enumerate(new_lines):
                if i not in matched_new:
                    expected.append((pair, old_file, pos_new, None, vaf_new))
    got = quality.reexport_differences(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(expected, columns=["pair_id", "old_file", "pos_raw", "vaf_old", "vaf_new"]))


def _fmt(x):
    lo, hi = math.floor(x * 100) / 100, math.ceil(x * 100) / 100
    if x - lo < hi - x:
        r = lo
    elif x - lo > hi - x:
        r = hi
    else:
        r = lo if math.floor(x * 100) % 2 == 0 else hi
    return f"{r:.2f}".rstrip("0").rstrip(".")


def test_summary_labels_against_python(spark, small_tables):
    c = cohort(spark, small_tables)
    got = {(r["pair_id"], r["group"]): r["label"] for r in summaries.add_summary_labels(spark, small_tables).collect()}
    for r in c.sample_purity.collect():
        expected = None if r["purity_pct"] is None else _fmt(r["purity_pct"]) + "%"
        assert got.pop((r["pair_id"], "ALL")) == expected
    by_class = summaries.purity_by_class(spark, small_tables).collect()
    for r in by_class:
        sd = "NA" if r["sd_pct"] is None else _fmt(r["sd_pct"])
        assert got.pop((r["pair_id"], r["loh"])) == f"Mean: {_fmt(r['mean_pct'])} ± {sd}"
    assert not got
