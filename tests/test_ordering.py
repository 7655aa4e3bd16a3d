"""Per-pair ranks follow the stated keys and start no job of their own."""

from __future__ import annotations

from pyspark.sql import functions as F

from lohcohort.functions.ordering import rank_within
from lohcohort.plans import pipelines
from lohcohort.plans.pipelines import Cohort
from tests import edge_pair


def test_rank_within_each_pair(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("b", 5)], "pair_id string, k int")
    assert sorted(tuple(r) for r in rank_within(df, [F.col("k").asc()]).collect()) == [("a", 1, 1), ("a", 2, 2), ("b", 5, 1)]


def test_edge_pair_genomic_order(spark):
    cohort = Cohort(edge_pair.manifest(spark), edge_pair.calls(spark))
    sites = pipelines.analyze_sites(cohort.paired).drop("rank")
    ranked = rank_within(sites, pipelines.genomic_order()).orderBy("rank").collect()
    assert [edge_pair.case_of(r["hgvs_c"]) for r in ranked] == [2, 1, 5, 4, 3, 10, 12, 12, 13, 7, 6, 9, 8]
