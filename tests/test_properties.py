"""Properties that must hold whatever the data: independence, determinism, inverses."""

from __future__ import annotations

import math
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lohcohort.functions.exprs import round2
from lohcohort.jobs.common import cohort
from lohcohort.operators import loh, review
from lohcohort.plans.pipelines import Cohort
from tests.frames import assert_same_rows


def test_pairs_do_not_affect_each_other(spark, data_root):
    folder = os.path.join(data_root, "odd")
    full = cohort(spark, folder)
    some = full.pairs.filter(F.xxhash64("pair_id") % 2 == 0)
    part = Cohort(full.manifest.join(some, "pair_id", "left_semi"), full.calls)
    for name in ("analyzed", "candidates", "summary"):
        expected = getattr(full, name).join(some, "pair_id", "left_semi").toPandas()
        assert_same_rows(getattr(part, name).toPandas(), expected)


def test_partitioning_does_not_change_results(spark, small_tables):
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        c = cohort(spark, small_tables)
        results.append(sorted(tuple(r) for r in c.summary.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def test_germline_formula_inverts_site_purity(spark, small_tables):
    sites = loh.expected_germline_vaf(cohort(spark, small_tables).analyzed_full)
    back = sites.withColumn(
        "back", loh.site_purity(F.col("loh"), F.col("vaf_expected"))
    ).filter(F.col("purity_raw").isNotNull())
    for row in back.select("purity_raw", "back").collect():
        assert math.isclose(row["purity_raw"], row["back"], rel_tol=1e-9, abs_tol=1e-9)


def test_exclusions_are_idempotent(spark, small_tables):
    c = cohort(spark, small_tables)
    exclusions = spark.read.parquet(os.path.join(small_tables, "locus_exclusions.parquet"))
    once = review.exclude_loci(c.analyzed, exclusions)
    twice = review.exclude_loci(once, exclusions.unionByName(exclusions))
    assert_same_rows(twice.toPandas(), once.toPandas())


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=1, max_size=40))
def test_round2_picks_the_nearer_candidate(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for x, y in df.select("x", round2("x").alias("y")).collect():
        lo, hi = math.floor(x * 100) / 100, math.ceil(x * 100) / 100
        assert y in (lo, hi)
        if x - lo < hi - x:
            assert y == lo
        elif x - lo > hi - x:
            assert y == hi
        else:
            assert y == (lo if math.floor(x * 100) % 2 == 0 else hi)
