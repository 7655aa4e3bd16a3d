"""Vector operators against numpy, on made-up vectors with odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lohcohort.llm import graph_search, whitening

ROWS = "vec_id long, vector array<float>, shard long, ids string"


def odd_rows(vectors: np.ndarray) -> list[tuple]:
    """The vectors under ids from 0, then copies of the first, a repeated row and rows that take no part."""
    n, width = vectors.shape
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(vectors)]
    rows += [(n + i, vectors[0].tolist(), 0, "x") for i in range(40)] + [rows[1]]
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [0.0] * width, [1.0] * (width + 1), [None] + [1.0] * (width - 1), [nan] * width, [-inf] + [1.0] * (width - 1)]
    return rows + [(10_000 + i, v, None, None) for i, v in enumerate(bad)] + [(None, vectors[0].tolist(), 0, "x")]


def nearest_by_force(ids: np.ndarray, x: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    distance = np.sqrt(((x - x[ids == query][0]) ** 2).sum(1))
    order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:k]
    return [(int(ids[i]), float(distance[i])) for i in order]


@pytest.mark.parametrize("clustered", [False, True])
def test_most_nearest_vectors_are_found(spark, monkeypatch, clustered):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 16)) + (20 * rng.normal(size=(12, 16))[rng.integers(0, 12, 1500)] if clustered else 0)
    monkeypatch.setattr(graph_search, "shard_size", lambda n: 600)
    rows = odd_rows(x.astype(np.float32))
    got = graph_search.near_vectors(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 20 == 0).toPandas()
    used = {r[0]: r[1] for r in rows if r[0] is not None and r[0] < 10_000}
    ids, x = np.array(list(used)), np.array(list(used.values()))
    found = 0
    queries = [i for i in used if i % 20 == 0]
    assert set(got["query_id"]) == set(queries)
    for query in queries:
        own = got[got["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert own[["score", "vec_id"]].apply(tuple, axis=1).is_monotonic_increasing
        expected = dict(nearest_by_force(ids, x, query, 10))
        found += len(expected.keys() & set(own["vec_id"]))
        exact = {i: np.sqrt(((np.array(used[i]) - np.array(used[query])) ** 2).sum()) for i in own["vec_id"]}
        assert own["score"].to_numpy() == pytest.approx([exact[i] for i in own["vec_id"]], rel=1e-12)
    assert found >= 0.95 * 10 * len(queries)


def test_few_vectors_are_all_found(spark):
    rows = [(i, [float(i % 4), 1.0], 0, "x") for i in range(6)]
    got = graph_search.near_vectors(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 0).orderBy("rank")
    assert [(r["vec_id"], r["score"]) for r in got.collect()] == [(4, 0.0), (1, 1.0), (5, 1.0), (2, 2.0), (3, 3.0)]
    assert graph_search.near_vectors(spark.createDataFrame([], ROWS), F.col("vec_id") == 0).count() == 0


def whole_rows(x: np.ndarray) -> list[tuple]:
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(x)]
    return rows + [rows[3], (None, x[0].tolist(), 1, "x"), (900, None, 1, "x"), (901, [], 1, "x"), (902, [None] * x.shape[1], 1, "x"), (903, [1], 1, "x")]


@pytest.mark.parametrize("offset", [0, 10**9])
def test_whitened_values_match_numpy(spark, offset):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(300, 7)) @ np.diag([90, 60, 40, 20, 9, 5, 3])).astype(np.int64)
    x = np.r_[x, x[:5], np.repeat(x[:1], 200, 0)] + offset
    got = whitening.whiten(spark.createDataFrame(whole_rows(x), "vec_id long, x array<long>, n long, at string").repartition(3)).toPandas()
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs((x - total / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert len(got) == 4 * (len(x) + 2) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-6
    for component in range(4):
        own = got[(got["component"] == component + 1) & got["vec_id"].notna()].drop_duplicates("vec_id").sort_values("vec_id")
        assert np.abs(own["whitened"].to_numpy()) == pytest.approx(expected[:, component], abs=1e-6)
        assert own["explained"].iloc[0] == pytest.approx(values[::-1][component] / values.sum(), rel=1e-6)
        assert own["deviation"].tolist() == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total, strict=True)) for row in x]


def test_equal_vectors_have_no_components(spark):
    rows = "vec_id long, x array<long>"
    assert whitening.whiten(spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], rows)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], rows)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [0, 0]), (2, [2, 2])], rows)).collect()
    assert sorted(r["component"] for r in line) == [1, 1] and sorted(r["whitened"] for r in line) == pytest.approx([-1, 1])


@pytest.mark.parametrize("width", [1, 2, 5, 40])
def test_components_rebuild_the_covariance(width):
    a = np.random.default_rng(width).normal(size=(width, width)) * np.logspace(0, 6, width)
    values, vectors = whitening.principal_components(a.T @ a)
    assert (vectors * values) @ vectors.T == pytest.approx(a.T @ a, rel=1e-9, abs=1e-12 * values[0])
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-9)
    assert all(values[:-1] >= values[1:])
