"""Approximate nearest neighbours over hierarchical navigable small-world graphs.

The different vectors are dealt into shards by a hash, and each shard gets a graph of its
own: every vector lies in the lowest layer, one in ``LINKS`` of a layer also in the next.
A vector is linked to the nearest ones before it, unless they are closer to a link it has
already, and those after it link back. Early vectors so keep long links and late ones short
links, as if inserted one by one, but the nearest ones are found by products of whole blocks.
Graphs are stored as flat arrays of neighbours, one row a shard.

A query enters each graph at the top and walks down towards itself; in the lowest layer it
keeps the ``BEAM`` nearest vectors seen and follows their links until none is new. The
shards' results are measured again in double precision and merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lohcohort.llm.storage import keep
from lohcohort.llm.vectors import common_width, is_finite, matrix

#: Links that a vector chooses itself; as many may link back to it.
LINKS = 16
#: Nearest earlier vectors that links are chosen from.
CANDIDATES = 48
#: Vectors a query keeps in the lowest layer, and those it follows at a time.
BEAM, STEP = 48, 4
#: Queries in a block on average, and blocks that one task searches in its graph.
BLOCK, BLOCKS_A_TASK = 1024, 16
#: Numbers that a temporary matrix of a task may hold.
CELLS = 1 << 22


def shard_size(n: int) -> int:
    """Vectors in a shard of a table of ``n``.

    Building takes time in proportion to the size of a shard, searching to their number, so
    the size grows with the square root of the table, up to what a task's memory holds.
    """
    return min(max(4096, 18 * math.isqrt(n)), 1 << 16)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)[None, :]


def spread_out(near: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Which of each row's candidates, sorted by distance, are closer to it than to any chosen before."""
    between = (near * near).sum(2)[:, :, None] - 2 * np.matmul(near, near.transpose(0, 2, 1)) + (near * near).sum(2)[:, None, :]
    chosen, closed = np.zeros(distance.shape, bool), ~np.isfinite(distance)
    for j in range(distance.shape[1]):
        chosen[:, j] = ~closed[:, j] & (chosen.sum(1) < LINKS)
        closed |= chosen[:, j, None] & (between[:, j] <= distance)
    return chosen


def link(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each vector in one layer, own links before those back; -1 fills the rest."""
    n = len(vectors)
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    rows = max(CELLS // n, 64)
    for start in range(0, n if n > 1 else 0, rows):
        end = min(start + rows, n)
        distance = squared_distances(vectors[start:end], vectors[:end])
        distance[np.arange(end)[None, :] >= np.arange(start, end)[:, None]] = np.inf
        count = min(CANDIDATES, end - 1)
        near = np.argpartition(distance, count - 1, 1)[:, :count]
        distance = np.take_along_axis(distance, near, 1)
        order = np.argsort(distance, 1)
        near, distance = np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)
        row, column = np.nonzero(spread_out(vectors[near], distance))
        parts.append((row + start, near[row, column], distance[row, column]))
    later, earlier, distance = (np.concatenate(x) for x in zip(*parts, strict=True))
    source, target = np.r_[later, earlier], np.r_[earlier, later]
    back = np.repeat([False, True], len(later))
    order = np.lexsort((np.r_[distance, distance], back, source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    neighbours = np.full((n, 2 * LINKS), -1, np.int32)
    fits = place < 2 * LINKS
    neighbours[source[fits], place[fits]] = target[fits]
    return neighbours


def build(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The layers of a graph, lowest first: their members and these members' neighbours.

    Neighbours are places in ``vectors``; rows of ``vectors`` should be in random order.
    """
    members, layers = np.arange(len(vectors), dtype=np.int32), []
    while True:
        places = link(vectors[members])
        layers.append((members, np.where(places >= 0, members[places], -1).astype(np.int32)))
        if len(members) <= LINKS:
            return layers
        members = members[::LINKS]


def walk(vectors: np.ndarray, queries: np.ndarray, neighbours: np.ndarray, start: np.ndarray, width: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors, with squared distances, that each query meets in one layer."""
    row = np.arange(len(queries))[:, None]
    seen = np.full((len(queries), len(vectors)), -1, np.int16)
    seen[row, start] = 0
    found = np.full((len(queries), width), -1, np.int64)
    distance, followed = np.full(found.shape, np.inf, queries.dtype), np.ones(found.shape, bool)
    found[:, : start.shape[1]], followed[:, : start.shape[1]] = start, False
    distance[:, : start.shape[1]] = ((vectors[start] - queries[:, None]) ** 2).sum(2)
    while not followed.all():
        next_ = np.argpartition(np.where(followed, np.inf, distance), step - 1, 1)[:, :step]
        from_ = np.where(np.take_along_axis(followed, next_, 1), -1, np.take_along_axis(found, next_, 1))
        np.put_along_axis(followed, next_, True, 1)
        met = np.where(from_[:, :, None] >= 0, neighbours[from_], -1).reshape(len(queries), -1)
        who, at = np.nonzero((met >= 0) & (seen[row, met] < 0))
        seen[who, met[who, at]] = at
        once = seen[who, met[who, at]] == at  # two vectors followed may share a neighbour
        who, at = who[once], at[once]
        away = vectors[met[who, at]] - queries[who]
        new = np.full(met.shape, np.inf, queries.dtype)
        new[who, at] = np.einsum("ij,ij->i", away, away)
        distances = np.concatenate([distance, new], 1)
        nearest = np.argpartition(distances, width - 1, 1)[:, :width]
        distance = np.take_along_axis(distances, nearest, 1)
        found = np.take_along_axis(np.concatenate([found, met], 1), nearest, 1)
        followed = np.take_along_axis(np.concatenate([followed, np.isinf(new)], 1), nearest, 1)
    return found, distance


def search(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray) -> np.ndarray:
    """Places in ``vectors`` of the nearest ones found for each query, in any order; -1 fills the rest."""
    if len(vectors) <= BEAM:
        return np.tile(np.arange(len(vectors)), (len(queries), 1))
    at = np.full((len(queries), 1), layers[-1][0][0], np.int64)
    for members, neighbours in layers[:0:-1]:
        spread = np.full((len(vectors), neighbours.shape[1]), -1, np.int32)
        spread[members] = neighbours
        found, distance = walk(vectors, queries, spread, at, width=8, step=2)
        at = np.take_along_axis(found, distance.argmin(1)[:, None], 1)
    return walk(vectors, queries, layers[0][1], at, BEAM, STEP)[0]


def build_graphs(vectors: DataFrame, shards: int) -> DataFrame:
    """One row a shard: its vectors, the ids of each, and its graph, all as flat arrays.

    ``vectors`` has ``ids`` and ``vector``, each different vector once.
    """

    def store(shard: pa.Table) -> pa.Table:
        first_ids = pc.list_element(shard["ids"], 0).to_numpy()
        shard = shard.take(np.argsort(first_ids)[np.random.default_rng(0).permutation(len(shard))])
        ids = shard["ids"].combine_chunks()
        x = matrix(shard["vector"])
        members, neighbours = zip(*build(x.astype(np.float32)), strict=True)
        flat = lambda arrays: pa.array([[a.tobytes() for a in arrays]], pa.list_(pa.binary()))
        ends = np.cumsum(ids.value_lengths().to_numpy()).astype(np.int64)
        row = [shard["shard"][:1].combine_chunks(), flat([ids.flatten().to_numpy(), ends]), flat([x.astype(np.float64)]), flat(members), flat(neighbours)]
        return pa.table(row, names=["shard", "ids", "vectors", "members", "neighbours"])

    placed = vectors.select(F.pmod(F.xxhash64(F.get("ids", F.lit(0))), F.lit(shards)).alias("shard"), "ids", "vector")
    flat = "array<binary>"
    return placed.groupBy("shard").applyInArrow(store, f"shard long, ids {flat}, vectors {flat}, members {flat}, neighbours {flat}")


def nearest(queries: np.ndarray, own: np.ndarray, graph: dict[str, list[bytes]], k: int) -> pd.DataFrame:
    """The ``k`` nearest rows found in one graph for each query but itself, measured in double precision."""
    vectors = np.frombuffer(graph["vectors"][0]).reshape(-1, queries.shape[1])
    ids, ends = (np.frombuffer(x, np.int64) for x in graph["ids"])
    members = [np.frombuffer(x, np.int32) for x in graph["members"]]
    layers = [(m, np.frombuffer(x, np.int32).reshape(len(m), -1)) for m, x in zip(members, graph["neighbours"], strict=True)]
    light = vectors.astype(np.float32)
    parts = []
    rows = max(8 * CELLS // max(len(vectors), 8 * BEAM * queries.shape[1]), 16)
    for start in range(0, len(queries), rows):
        asked = queries[start : start + rows]
        found = search(light, layers, asked.astype(np.float32))
        who, at = np.nonzero(found >= 0)
        node = found[who, at]
        score = np.sqrt(((vectors[node] - asked[who]) ** 2).sum(1))
        copies = ends[node] - np.where(node > 0, ends[node - 1], 0)
        who, node, score = (np.repeat(a, copies) for a in (who, node, score))
        place = np.arange(len(node)) - np.repeat(np.cumsum(copies) - copies, copies)
        vec_id = ids[ends[node] - 1 - place]
        other = vec_id != own[start + who]
        who, vec_id, score = who[other], vec_id[other], score[other]
        order = np.lexsort((vec_id, score, who))
        who, vec_id, score = who[order], vec_id[order], score[order]
        best = np.arange(len(who)) - np.searchsorted(who, who) < k
        parts.append(pd.DataFrame({"query_id": own[start + who[best]], "vec_id": vec_id[best], "score": score[best]}))
    return pd.concat(parts)


def near_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest other rows found for each query.

    ``vectors`` has ``vec_id`` and ``vector``; ``is_query`` chooses the queries by ``vec_id``.
    ``score`` is the Euclidean distance; ties go to the smaller id. Rows without an id, and
    vectors that are null, empty or zero, hold null or non-finite components or have another
    length than most, take no part. Of rows repeated under one id the least vector counts. An
    empty table gives an empty result.
    """
    usable = vectors.filter(F.col("vec_id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    rows = keep(usable.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    width, n = common_width(rows)
    rows = rows.filter(F.size("vector") == width)
    shards = -(-n // shard_size(n)) or 1
    # Of equal vectors, only the k + 1 with the least ids can be among the nearest of any query.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    different = rows.withColumn("copy", copy).filter(F.col("copy") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    graphs = keep(build_graphs(different, shards))

    asking = rows.filter(is_query)
    blocks = asking.count() // BLOCK + 1

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        asked = np.stack(block["vector"].to_numpy()).astype(np.float64)
        return pd.DataFrame({"block": block["block"].iloc[:1], "own": [block["vec_id"].to_numpy().tobytes()], "queries": [asked.tobytes()]})

    packed = asking.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("block").applyInPandas(pack, "block long, own binary, queries binary")
    up_to = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))
    # Each graph meets the queries in ranges of blocks, so that a task holds one graph and a bounded number of queries.
    asked = packed.withColumn("range", F.floor(F.col("block") / BLOCKS_A_TASK)).withColumn("shard", up_to(shards - 1))
    stored = graphs.withColumn("range", up_to((blocks - 1) // BLOCKS_A_TASK))

    def answer(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for own, queries in zip(asked["own"], asked["queries"], strict=True) if len(graph) else ():
            ids = np.frombuffer(own, np.int64)
            parts.append(nearest(np.frombuffer(queries).reshape(len(ids), -1), ids, graph.iloc[0].to_dict(), k))
        return pd.concat(parts[1:] or parts)

    found = stored.groupBy("shard", "range").cogroup(asked.groupBy("shard", "range")).applyInPandas(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """For every hundredth embedding, its 10 nearest others."""
    raw = spark.read.parquet(f"{tables}/embeddings.parquet")
    return near_vectors(raw.select("vec_id", F.col("embedding").alias("vector")), F.col("vec_id") % 100 == 0)
