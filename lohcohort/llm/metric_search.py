"""Exact search for the vectors with the highest inner product, over trees of metric nodes.

Vectors near one pivot are stored together, in trees of bounded size whose nodes are pages
with a centre, a covering radius and the distance to their parent's centre. A block of
queries descends a tree best first. As q.x = q.c + q.(x - c), no vector of a node exceeds
q.c + |q| radius, and the parent's product with the stored distance bounds q.c before it is
computed; nodes that cannot reach a query's current k-th score are passed over for it. The
stated queries meet every tree once, in blocks, and each tree returns at most k candidates
a query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lohcohort.llm.storage import keep
from lohcohort.llm.vectors import common_width, is_finite

PAGE, FANOUT = 64, 8
#: Vectors in a tree at most, and queries in a block, on average.
TREE, BLOCK = 4096, 1024
#: Query blocks that one task searches in its tree.
BLOCKS_A_TASK = 16
#: Rows that pivots are chosen from; they also give each query its first lower bound.
SAMPLE = 2048
PIVOTS = 64


def build(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A tree over the vectors: rows in page order, and per node its rows, children and bounds."""
    order = np.arange(len(ids))
    centres, radii, to_parent, spans, children = [], [], [], [], []

    def add(start: int, end: int, parent: np.ndarray | None) -> int:
        rows = order[start:end]
        centre = vectors[rows].mean(0)
        distance = np.sqrt(((vectors[rows] - centre) ** 2).sum(1))
        node = len(centres)
        centres.append(centre)
        radii.append(distance.max())
        to_parent.append(0.0 if parent is None else np.sqrt(((centre - parent) ** 2).sum()))
        spans.append((start, end))
        children.append(())
        if end - start > PAGE:
            picked = rows[np.argsort(distance, kind="stable")[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
            nearest = (((vectors[rows, None] - vectors[None, picked]) ** 2).sum(2)).argmin(1)
            by_pivot = np.argsort(nearest, kind="stable")
            order[start:end] = rows[by_pivot]
            cuts = np.flatnonzero(np.diff(nearest[by_pivot])) + 1
            if not len(cuts):  # all alike: cut evenly
                cuts = np.arange(PAGE, end - start, PAGE)
            bounds = [0, *cuts.tolist(), end - start]
            children[node] = tuple(add(start + a, start + b, centre) for a, b in zip(bounds, bounds[1:], strict=False))
        return node

    add(0, len(ids), None)
    last = np.cumsum([len(c) for c in children])
    return {
        "ids": ids[order], "vectors": vectors[order], "centres": np.array(centres), "radii": np.array(radii), "to_parent": np.array(to_parent),
        "spans": np.array(spans), "children": np.array([x for c in children for x in c], np.int64), "last_child": last,
    }


def search(tree: dict[str, np.ndarray], query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query place, vector id and score of each query's k best rows that reach its ``floor``."""
    norms = np.sqrt((queries**2).sum(1))
    floor, best = floor.copy(), np.full((len(queries), k), -np.inf)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    slack = 1e-6 * (1 + norms)  # bounds are rounded, scores are not
    everyone = np.arange(len(queries))
    heap = [(0.0, 0, everyone, queries @ tree["centres"][0])]
    while heap:
        _, node, who, product = heapq.heappop(heap)
        open_ = product + norms[who] * tree["radii"][node] + slack[who] >= floor[who]
        who, product = who[open_], product[open_]
        if not len(who):
            continue
        first = tree["last_child"][node - 1] if node else 0
        own = tree["children"][first : tree["last_child"][node]]
        for child in own:
            near = product + norms[who] * (tree["to_parent"][child] + tree["radii"][child]) + slack[who] >= floor[who]
            if near.any():
                exact = queries[who[near]] @ tree["centres"][child]
                bound = exact + norms[who[near]] * tree["radii"][child]
                heapq.heappush(heap, (-float(bound.max()), int(child), who[near], exact))
        if len(own):
            continue
        start, end = tree["spans"][node]
        ids = tree["ids"][start:end]
        scores = queries[who] @ tree["vectors"][start:end].T
        scores[query_ids[who][:, None] == ids[None, :]] = -np.inf
        row, column = np.nonzero((scores >= floor[who][:, None]) & np.isfinite(scores))
        found.append((who[row], ids[column], scores[row, column]))
        best[who] = -np.partition(-np.concatenate([best[who], scores], 1), k - 1, 1)[:, :k]
        floor[who] = np.maximum(floor[who], best[who].min(1))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    who, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, -scores, who))
    who, ids, scores = who[order], ids[order], scores[order]
    place = np.arange(len(who)) - np.searchsorted(who, who)
    return who[place < k], ids[place < k], scores[place < k]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best other rows.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers as doubles; ties go to the
    smaller id. Null and empty vectors, those with null or infinite components and those of
    another length than most take no part. Repeated rows under one id count as one; an empty
    table gives an empty result.
    """
    usable = keep(vectors.filter(F.col("vector").isNotNull() & is_finite(F.col("vector"))).select("vec_id", "vector").dropDuplicates(["vec_id"]))
    width, n = common_width(usable)
    rows = usable.filter(F.size("vector") == width)
    result = "query_id long, rank int, vec_id long, score long"
    if not n:
        return vectors.sparkSession.createDataFrame([], result)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    sample_ids, sampled = sample["vec_id"].to_numpy(), _matrix(sample["vector"])
    pivots = np.unique(sampled, axis=0)
    pivots = pivots[np.linspace(0, len(pivots) - 1, min(PIVOTS, len(pivots))).astype(int)]

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            found = ((pivots**2).sum(1)[None, :] - 2 * _matrix(rows["vector"]) @ pivots.T).argmin(1)
            yield rows.assign(region=found)

    # Regions larger than a tree, such as many equal vectors, are spread over several.
    placed = keep(rows.mapInPandas(nearest, "vec_id long, vector array<double>, region long"))
    trees = placed.groupBy("region").agg((F.floor(F.count("*") * 2 / F.lit(TREE)) + 1).alias("parts"))
    first = trees.select("region", "parts", (F.sum("parts").over(Window.orderBy("region")) - F.col("parts")).alias("first"))
    tree = F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")
    stored = placed.join(first, "region").select(tree.cast("long").alias("tree"), "vec_id", "vector")
    n_trees = trees.agg(F.sum("parts")).first()[0]

    asking = rows.filter(is_query)
    blocks = asking.count() // BLOCK + 1
    queries = asking.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "vector")

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        own = _matrix(frame["vector"])
        small = np.abs(own).max() <= 2**24  # whole numbers that 4 bytes hold exactly
        ids = frame["vec_id"].to_numpy()
        scores = own @ sampled.T
        scores[ids[:, None] == sample_ids[None, :]] = -np.inf
        floor = np.sort(scores, 1)[:, -k] if len(sample_ids) >= k else np.full(len(ids), -np.inf)
        return pd.DataFrame({"block": [frame["block"].iloc[0]], "ids": [ids.tobytes()], "queries": [own.astype(np.float32 if small else np.float64).tobytes()], "floor": [floor.tobytes()]})

    packed = queries.groupBy("block").applyInPandas(pack, "block long, ids binary, queries binary, floor binary")
    up_to = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))
    spread = packed.withColumn("range", F.floor(F.col("block") / BLOCKS_A_TASK)).withColumn("tree", up_to(n_trees - 1))
    # Each range of blocks meets a copy of the tree, so that no task holds more queries in a larger table.
    stored = stored.withColumn("range", up_to((blocks - 1) // BLOCKS_A_TASK))

    def answer(key: tuple, stored_rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(stored_rows) and len(asked):
            built = build(stored_rows["vec_id"].to_numpy(), _matrix(stored_rows["vector"]))
            for ids, own, floor in zip(asked["ids"], asked["queries"], asked["floor"], strict=True):
                query_ids = np.frombuffer(ids, np.int64)
                small = len(own) == 4 * width * len(query_ids)
                matrix = np.frombuffer(own, np.float32 if small else np.float64).astype(np.float64).reshape(len(query_ids), width)
                who, found, scores = search(built, query_ids, matrix, np.frombuffer(floor), k)
                parts.append(pd.DataFrame({"query_id": query_ids[who], "vec_id": found, "score": scores.astype(np.int64)}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    candidates = stored.groupBy("tree", "range").cogroup(spread.groupBy("tree", "range")).applyInPandas(answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """For every twentieth embedding, in whole 64ths, the 20 others with the highest product."""
    raw = spark.read.parquet(f"{tables}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(64 * x.cast("double")).cast("double")))
    return top_products(raw.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)
