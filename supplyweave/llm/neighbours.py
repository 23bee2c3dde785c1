"""Nearest neighbours by cosine, with one navigable small-world graph per shard.

Vectors are dealt out to shards of bounded size.  Each shard gets a hierarchy of
graphs: every layer holds a fraction of the nodes of the layer below, and links
nodes to near but mutually distant neighbours.  A search walks greedily down the
layers and then explores the lowest one with a list of the best nodes so far.
Graphs are stored as flat arrays, one row per shard, and read again for any
number of queries; the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyweave.llm.common import stash

#: Links per node, share of nodes that reach the next layer, and nearest nodes looked at for links.
LINKS, LAYER_SHARE, CANDIDATES = 32, 16, 48
#: Best nodes that a search keeps, and how many of them it expands at a time.
BREADTH, EXPANDED = 320, 8
#: Vectors per shard, and queries that a task searches side by side.
SHARD_VECTORS, QUERY_BATCH = 16_384, 128


@dataclass
class Graph:
    """A shard's vectors (unit length, as float32) and, per layer, ``links[node, i]`` (-1: none).

    Layer n holds the first ``len(layers[n])`` nodes.
    """

    units: np.ndarray
    layers: list[np.ndarray]


def _nearest(units: np.ndarray, count: int) -> np.ndarray:
    """For each node, its nearest nodes and the nearest of those before it (long links), nearest first."""
    n = len(units)
    near = np.full((n, 2 * count), -1, dtype=np.int32)
    for start in range(0, n, 1024):
        block = units[start : start + 1024] @ units.T
        rows = np.arange(len(block))
        block[rows, rows + start] = -2
        for at, known in ((0, block), (count, np.where(np.arange(n) < (rows + start)[:, None], block, -2))):
            k = min(count if at == 0 else -(-count // 4), n)
            top = np.argpartition(known, n - k, axis=1)[:, n - k :]
            sims = np.take_along_axis(known, top, axis=1)
            near[start : start + 1024, at : at + k] = np.where(sims > -2, top, -1)
    return near


def _diverse(units: np.ndarray, near: np.ndarray, links: int) -> np.ndarray:
    """Keep a candidate if it is nearer to the node than to every candidate kept before it."""
    out = np.full((len(near), links), -1, dtype=np.int32)
    for start in range(0, len(near), 512):
        ids = near[start : start + 512]
        vectors = units[ids]
        sims = np.where(ids >= 0, np.einsum("nd,ncd->nc", units[start : start + len(ids)], vectors), -2)
        order = np.argsort(-sims, axis=1, kind="stable")
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        vectors = units[ids]
        between = vectors @ vectors.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, dtype=bool)
        for c in range(ids.shape[1]):
            blocked = (kept[:, :c] & ((between[:, c, :c] > sims[:, c, None]) | (ids[:, :c] == ids[:, c, None]))).any(axis=1)
            kept[:, c] = (ids[:, c] >= 0) & ~blocked & (kept.sum(axis=1) < links)
        row, col = np.nonzero(kept)
        out[start + row, (np.cumsum(kept, axis=1) - 1)[row, col]] = ids[row, col]
    return out


def _both_ways(links: np.ndarray, width: int) -> np.ndarray:
    """Add the reverse of each link while the other node has room."""
    source, place = np.nonzero(links >= 0)
    target = links[source, place]
    ends = np.r_[source, target], np.r_[target, source], np.r_[place, place + links.shape[1]]
    order = np.lexsort((ends[2], ends[1], ends[0]))
    a, b, rank = (e[order] for e in ends)
    pair = a.astype(np.int64) * len(links) + b
    fresh = np.r_[True, pair[1:] != pair[:-1]][: len(pair)]  # a lone node has no links
    a, b, rank = a[fresh], b[fresh], rank[fresh]
    order = np.lexsort((rank, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    out = np.full((len(links), width), -1, dtype=np.int32)
    out[a[place < width], place[place < width]] = b[place < width]
    return out


def build_graph(units: np.ndarray) -> Graph:
    layers, size = [], len(units)
    while True:
        near = _nearest(units[:size], min(CANDIDATES, max(size - 1, 1)))
        layers.append(_both_ways(_diverse(units, near, LINKS // 2), LINKS))
        if size <= LAYER_SHARE:
            return Graph(units, layers)
        size = -(-size // LAYER_SHARE)


def search_graph(graph: Graph, queries: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
    """For each query (unit length), the nodes found, best first; -1 where there are fewer than ``breadth``."""
    units, rows = graph.units, np.arange(len(queries))
    at = np.zeros(len(queries), dtype=np.int64)
    best = np.einsum("qd,qd->q", queries, units[at])
    for links in reversed(graph.layers[1:]):
        moving = rows
        while len(moving):
            ids = links[at[moving]]
            sims = np.where(ids >= 0, np.einsum("qd,qcd->qc", queries[moving], units[ids]), -2)
            top = sims.argmax(axis=1)
            better = sims[np.arange(len(moving)), top] > best[moving]
            moving, top, ids, sims = moving[better], top[better], ids[better], sims[better]
            at[moving], best[moving] = ids[np.arange(len(moving)), top], sims[np.arange(len(moving)), top]

    seen = np.zeros((len(queries), len(units) + 1), dtype=bool)  # the last column stands for missing links
    seen[:, -1] = True
    seen[rows, at] = True
    found = np.full((len(queries), breadth), -1, dtype=np.int64)
    sims = np.full((len(queries), breadth), -2, dtype=np.float32)
    waiting = np.full((len(queries), breadth), -2, dtype=np.float32)  # similarity of nodes not expanded yet
    found[:, 0], sims[:, 0], waiting[:, 0] = at, best, best
    step = min(EXPANDED, breadth)
    active = rows
    while len(active):
        w = waiting[active]
        pick = np.argpartition(-w, step - 1, axis=1)[:, :step]
        chosen = np.take_along_axis(w, pick, 1) > -2
        active, pick, chosen = active[chosen.any(axis=1)], pick[chosen.any(axis=1)], chosen[chosen.any(axis=1)]
        if not len(active):
            break
        waiting[active[:, None], pick] = -2
        nodes = np.where(chosen, found[active[:, None], pick], -1)
        ids = np.where((nodes >= 0)[:, :, None], graph.layers[0][nodes], -1).reshape(len(active), -1)
        ids = np.sort(ids, axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        ids[seen[active[:, None], ids]] = -1
        seen[active[:, None], ids] = True
        new = np.full(ids.shape, -2, dtype=np.float32)
        r, c = np.nonzero(ids >= 0)
        new[r, c] = np.einsum("nd,nd->n", queries[active[r]], units[ids[r, c]])
        all_sims = np.concatenate([sims[active], new], axis=1)
        keep = np.argpartition(-all_sims, breadth - 1, axis=1)[:, :breadth]
        sims[active] = np.take_along_axis(all_sims, keep, 1)
        found[active] = np.take_along_axis(np.concatenate([found[active], ids], axis=1), keep, 1)
        waiting[active] = np.take_along_axis(np.concatenate([waiting[active], new], axis=1), keep, 1)
    order = np.argsort(-sims, axis=1, kind="stable")
    return np.take_along_axis(np.where(sims > -2, found, -1), order, 1)


def _usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector by a power of two, so that its largest component is near one: squares neither overflow nor vanish."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponent)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = _scaled(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


INDEX = "shard int, width int, ids array<long>, vectors array<double>, sizes array<int>, links array<int>"


def build_index(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard of distinct ``(vec_id, vector)`` rows: ids, vectors and flat neighbour arrays.

    Vectors of different lengths never share a shard.
    """
    sizes = vectors.groupBy(F.size("vector").alias("width")).count().collect()  # one row per vector length
    parts = vectors.sparkSession.createDataFrame([(r.width, -(-r["count"] // shard_vectors)) for r in sizes], "width int, parts int")
    dealt = vectors.withColumn("width", F.size("vector")).join(F.broadcast(parts), "width")
    shard = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("order")
        flat = _matrix(table["vector"].combine_chunks())
        graph = build_graph(_unit(flat))
        row = dict(
            shard=[table["shard"][0].as_py()], width=[flat.shape[1]], ids=[table["vec_id"].to_numpy()], vectors=[flat.ravel()],
            sizes=[np.array([len(x) for x in graph.layers], dtype=np.int32)], links=[np.concatenate(graph.layers).ravel()],
        )
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
        return pa.table({k: pa.array(v, kind) for (k, v), kind in zip(row.items(), kinds)})

    return (
        dealt.select("width", shard.alias("shard"), "vec_id", "vector", F.xxhash64(F.lit(1), "vec_id").alias("order"))
        .groupBy("width", "shard").applyInArrow(build, INDEX)
    )


def search_index(index: DataFrame, queries: DataFrame, k: int, breadth: int = BREADTH) -> DataFrame:
    """The ``k`` best vectors per shard for each row of ``queries(query_id, vector)``: ``(query_id, vec_id, score)``.

    A task reads one shard's graph, then streams the queries past it, so neither
    the number of queries nor that of shards bounds the other.
    """
    shards = index.select("shard", "width")
    asked = (
        queries.withColumn("width", F.size("vector")).join(F.broadcast(shards), "width")
        .select("shard", "width", F.lit(1).alias("turn"), F.array("query_id").alias("ids"), F.col("vector").alias("vectors"), F.lit(None).cast("array<int>").alias("sizes"), F.lit(None).cast("array<int>").alias("links"))
    )
    graphs = index.select("shard", "width", F.lit(0).alias("turn"), "ids", "vectors", "sizes", "links")
    spark = index.sparkSession
    parts = max(1, shards.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = ids = vectors = norms = None
        for batch in batches:
            turns = batch.column(2).to_numpy()
            bounds = np.flatnonzero(np.r_[True, (turns[1:] == 0) | (turns[:-1] == 0), True])
            for start, end in zip(bounds[:-1], bounds[1:]):
                if turns[start] == 0:
                    row = batch.slice(start, 1)
                    ids = row.column(3).flatten().to_numpy()
                    vectors = _scaled(row.column(4).flatten().to_numpy().reshape(len(ids), -1))
                    norms = np.linalg.norm(vectors, axis=1)
                    flat = row.column(6).flatten().to_numpy().reshape(-1, LINKS)
                    graph = Graph(_unit(vectors), np.split(flat, np.cumsum(row.column(5).flatten().to_numpy())[:-1]))
                    continue
                for at in range(start, end, QUERY_BATCH):
                    part = batch.slice(at, min(QUERY_BATCH, end - at))
                    asked = _scaled(_matrix(part.column(4)))
                    nodes = search_graph(graph, _unit(asked), max(breadth, k))[:, : 2 * k + 8]
                    exact = np.einsum("qd,qcd->qc", asked, vectors[nodes]) / (np.linalg.norm(asked, axis=1)[:, None] * norms[nodes])
                    exact = np.where(nodes >= 0, exact, -np.inf)
                    top = np.lexsort((ids[nodes], -exact), axis=1)[:, :k]
                    score, found = np.take_along_axis(exact, top, 1), ids[np.take_along_axis(nodes, top, 1)]
                    query = np.repeat(part.column(3).flatten().to_numpy(), top.shape[1])
                    there = np.isfinite(score.ravel())
                    yield pa.RecordBatch.from_arrays([pa.array(x[there]) for x in (query, found.ravel(), score.ravel())], ["query_id", "vec_id", "score"])

    both = graphs.unionByName(asked).repartition(parts, "width", "shard").sortWithinPartitions("width", "shard", "turn")
    return both.mapInArrow(run, "query_id long, vec_id long, score double")


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 5, shard_vectors: int = SHARD_VECTORS, breadth: int = BREADTH
) -> DataFrame:
    """The ``k`` nearest other rows of each query row, by cosine: ``(query_id, rank, vec_id, score)``.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` picks the query
    rows.  Rows without an id, and vectors that are null, zero or hold null or
    non-finite components, take no part.  Rows that repeat an id and its vector
    count once; of different vectors with the same id, the first by value is
    searched.  Ties go to the smaller id.

    Equal vectors are one node of the graph, which stands for the ``k + 1``
    smallest of their ids; no query can need more of them.
    """
    usable = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & _usable(F.col("vector"))
    )
    same = F.struct(F.xxhash64(F.lit(1), "vector").alias("a"), F.xxhash64(F.lit(2), "vector").alias("b"))
    marked = stash(usable.select("vec_id", "vector", same.alias("same"), "asks"), "vectors")
    rank = F.dense_rank().over(Window.partitionBy("same").orderBy("vec_id"))
    few = marked.select("same", "vec_id", rank.alias("rank")).where(F.col("rank") <= k + 1)
    copies = few.groupBy("same").agg(F.sort_array(F.collect_set("vec_id")).alias("copies")).select("copies", F.col("copies")[0].alias("node"))
    first = marked.join(copies.select(F.col("node").alias("vec_id")), "vec_id", "left_semi").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    index = stash(build_index(first, shard_vectors), "vector-index")
    queries = marked.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumnRenamed("vec_id", "query_id")
    hits = search_index(index, queries, k + 1, breadth)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    nodes = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    return (
        nodes.join(copies, nodes.vec_id == copies.node).select("query_id", "score", F.explode("copies").alias("vec_id"))
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
