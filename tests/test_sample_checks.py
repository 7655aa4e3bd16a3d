"""Swapped samples and bootstrap intervals, on small made-up cohorts, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from lohcohort.operators.intervals import purity_bootstrap


def made_up_files() -> dict[tuple[str, str], set[str]]:
    """Loci of the files of 20 pairs: two tumors are swapped, some files are copies, two lack loci."""
    rng = random.Random(1)
    common = [f"chr1:g.{i}" for i in range(60)]
    files = {}
    for pair in range(20):
        normal = set(rng.sample(common, 25)) | {f"chr2:g.{pair}{i}" for i in range(rng.randint(0, 5))}
        tumor = set(rng.sample(sorted(normal), len(normal) - rng.randint(0, 12))) | {f"chr3:g.{pair}{i}" for i in range(rng.randint(0, 8))}
        files[f"p{pair:02}", "normal"], files[f"p{pair:02}", "tumor"] = normal, tumor
    files["p03", "tumor"], files["p04", "tumor"] = files["p04", "tumor"], files["p03", "tumor"]
    files["p06", "normal"] = files["p07", "normal"] = files["p05", "normal"]
    files["p06", "tumor"] = files["p07", "tumor"] = files["p05", "tumor"]
    files["p08", "normal"] = set()
    files["p09", "tumor"] = set()
    return files


def below(values: list[int], bound: float, including: bool) -> float:
    """The exact share of resampled means below a bound, from the distribution of the total."""
    one = np.bincount(values) / len(values)
    total = np.ones(1)
    for _ in values:
        total = np.convolve(total, one)
    last = bound * 100 * len(values) + (1e-6 if including else -1e-6)
    return total[: int(np.floor(last)) + 1].sum()


def test_bounds_hold_the_stated_share_of_means(spark):
    sites = {"few": [1000, 4000], "one": [5025], "equal": [333] * 9, "outlier": [3000] * 19 + [9999], "many": [100 + 37 * i % 901 for i in range(60)]}
    rows = [(pair, "CIS" if i % 2 else "TRANS", v / 100, "x") for pair, values in sites.items() for i, v in enumerate(values)]
    rows += [("none", "", None, "x"), ("few", "", None, "x")]
    schema = "pair_id string, loh string, purity_pct double, value string"
    pairs = spark.createDataFrame([(p,) for p in [*sites, "none"]], "pair_id string")
    got = {r["pair_id"]: r for r in purity_bootstrap(spark.createDataFrame(rows, schema), pairs).collect()}
    assert tuple(got["none"])[1:] == (0, None, None, None)
    for pair, values in sites.items():
        row = got[pair]
        assert row["n_used"] == len(values) and row["purity_pct"] == pytest.approx(sum(values) / len(values) / 100)
        assert below(values, row["lower_pct"], False) <= 0.04 and below(values, row["lower_pct"], True) >= 0.01
        assert below(values, row["upper_pct"], False) <= 0.99 and below(values, row["upper_pct"], True) >= 0.96
    alone = purity_bootstrap(spark.createDataFrame(rows[::-1], schema).filter("pair_id = 'many'"), pairs.filter("pair_id = 'many'"))
    assert alone.first() == got["many"]
