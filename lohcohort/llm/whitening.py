"""Whitening: vectors projected on their principal components, each with unit variance.

Tasks add up products of whole-number vectors, centred first, so that the sums are exact
while they stay below 2^53. The scatter matrix, whose size depends on the number of
components alone, is then factored by a pivoted Cholesky decomposition V = L L'. One-sided
Jacobi rotations make the columns of L orthogonal: their squared lengths are the
eigenvalues of V, to high relative accuracy, and their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.llm.storage import keep
from lohcohort.llm.vectors import common_width, is_finite, matrix


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """``L`` with ``v = L L'``: lower triangular but for the order of its rows, a column for each unit of rank."""
    rest, columns = v.copy(), []
    smallest = len(v) * np.finfo(float).eps * max(np.diag(v).max(initial=0), 0)
    for _ in range(len(v)):
        pivot = np.diag(rest).argmax()
        if rest[pivot, pivot] <= smallest:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot] = rest[:, pivot] = 0
    return np.stack(columns, 1) if columns else np.empty((len(v), 0))


def orthogonal_columns(a: np.ndarray) -> np.ndarray:
    """``a`` times a rotation that makes its columns orthogonal, by one-sided Jacobi sweeps.

    Each step rotates disjoint pairs of columns at once; a sweep meets every pair.
    """
    a = np.pad(a, ((0, 0), (0, a.shape[1] % 2)))
    order = np.arange(a.shape[1])
    half = len(order) // 2
    rotated = half > 0
    while rotated:
        rotated = False
        for _ in range(len(order) - 1):
            i, j = order[:half], order[half:][::-1]
            x, y = a[:, i], a[:, j]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > len(a) * np.finfo(float).eps * np.sqrt(xx * yy)
            if turn.any():
                rotated = True
                i, j, x, y = i[turn], j[turn], x[:, turn], y[:, turn]
                zeta = (yy[turn] - xx[turn]) / (2 * xy[turn])
                t = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
                c = 1 / np.hypot(1, t)
                a[:, i], a[:, j] = c * (x - t * y), c * (t * x + y)
            order = np.r_[order[0], order[-1], order[1:-1]]
    return a


def principal_components(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero of a covariance matrix, largest first, and unit eigenvectors as columns.

    The largest entry of each is positive, so that a rerun gives the same signs.
    """
    columns = orthogonal_columns(pivoted_cholesky(v))
    values = (columns**2).sum(0)
    order = np.argsort(-values, kind="stable")[: np.count_nonzero(values)]
    vectors = columns[:, order] / np.sqrt(values[order])
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))])
    return values[order], vectors * signs


def total(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(x)`` over blocks ``x`` of the column ``x``: each task adds up its own, Spark the rest.

    ``part`` returns a vector whose length does not depend on the number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column(0)))
                own = found if own is None else own + found
        if own is not None:
            yield pa.record_batch([pa.array(np.arange(len(own))), pa.array(own)], names=["at", "value"])

    kind = "long" if part(np.zeros((1, width), np.int64)).dtype == np.int64 else "double"
    sums = rows.select("x").mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("at")["value"].to_numpy()


def covariance(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix, divisor ``n``, of whole-number vectors with the given ``sums``."""
    width = len(sums)
    middle = np.array([round(int(s) / n) for s in sums], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - middle).astype(np.float64)
        return (near.T @ near).ravel()

    scatter = total(fit, width, products).reshape(width, width)
    # The means lie off the middle by less than one; whole numbers of any length correct for that.
    off = np.array([int(s) - n * int(m) for s, m in zip(sums, middle, strict=True)], object)
    whole = np.array([int(x) for x in scatter.ravel()], object).reshape(width, width)
    return ((n * whole - np.outer(off, off)) / (n * n)).astype(np.float64)


def whiten(vectors: DataFrame, k: int = 4) -> DataFrame:
    """Each row's whitened value on the first ``k`` principal components, one row a component.

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers. Means and covariances are
    those of the different vectors, ``n`` of them, so copies carry no weight. ``deviation`` is
    the row's squared distance from the mean times ``n`` squared (null if it does not fit a
    long), ``explained`` the component's share of the variance, and ``identity_error`` how far
    the whitened covariance is from the identity at most.

    Vectors that are null, empty, hold nulls or have another length than most take no part;
    repeated rows each return their own. There are fewer than ``k`` components where the
    vectors do not vary in so many directions, and so no rows at all where all are equal or
    the table is empty.
    """
    usable = vectors.filter((F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull())).select("vec_id", "x")
    width, _ = common_width(usable.withColumnRenamed("x", "vector"))
    rows = usable.filter(F.size("x") == width)
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = keep(rows.select("x").distinct())
    n = fit.count()
    if not n:
        return vectors.sparkSession.createDataFrame([], result)
    sums = total(fit, width, lambda x: x.sum(0))
    v = covariance(fit, n, sums)
    values, components = principal_components(v)
    values, components = values[:k], components[:, :k]
    explained = values / np.trace(v)
    scaled = components / np.sqrt(values)

    def projected(x: np.ndarray) -> np.ndarray:
        # n x - S is exact in whole numbers, unlike x - S / n.
        return ((n * x - sums) / n) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        white = projected(x)
        return np.r_[white.sum(0), (white.T @ white).ravel()]

    found = total(fit, width, moments) / n
    means, squares = found[: len(values)], found[len(values) :].reshape(len(values), len(values))
    error = float(np.abs(squares - np.outer(means, means) - np.eye(len(values))).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1)) if batch.num_rows else np.empty((0, width), np.int64)
            away = n * x - sums
            # Sums of whole numbers are right modulo 2^64, so right if the true sum is below 2^63.
            deviation = pa.array((away**2).sum(1), mask=(away.astype(np.float64) ** 2).sum(1) >= 2.0**63)
            white = projected(x)
            for c in range(len(values)):
                same = lambda value, kind: pa.array(np.full(len(x), value), kind)
                columns = [batch.column(0), same(c + 1, pa.int32()), same(n, pa.int64()), deviation, pa.array(white[:, c])]
                yield pa.record_batch([*columns, same(explained[c], pa.float64()), same(error, pa.float64())], names=[f.split()[0] for f in result.split(", ")])

    return rows.mapInArrow(run, result)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding, in whole 256ths, on the four components along which embeddings vary most."""
    raw = spark.read.parquet(f"{tables}/embeddings.parquet").filter(is_finite(F.col("embedding")))
    return whiten(raw.select("vec_id", F.transform("embedding", lambda c: F.floor(256 * c.cast("double"))).alias("x")))
