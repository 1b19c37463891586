"""Approximate nearest neighbours by inner product: one navigable small-world graph per shard.

Equal vectors are one point of the index with all their ids kept beside it.  The points are dealt
to shards by hash.  Each shard gets a hierarchical graph: every point is on layer 0, and each higher
layer holds a random 1/16 of the one below.  A layer is stored as flat arrays: the points on it
and a fixed number of neighbour places for each.  A search descends greedily from the top layer,
then widens on layer 0.  Whole blocks of points are inserted, and whole blocks of queries
searched, in step with each other.

The graphs are written to the shared folder; every block of queries visits every shard, and the
shards' results are merged.  One more component is added to the vectors so that all have
the same length: the nearest by angle is then the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from price_ledger.llm.shared import stage

LINKS = 12
#: Candidates kept while inserting and while searching.
BUILD_WIDTH, SEARCH_WIDTH = 64, 96
INSERT_BLOCK, QUERY_BLOCK = 256, 256
#: Shards at least, and points of a shard at most.
SHARDS, SHARD_POINTS = 12, 50_000
#: Queries that travel to the shards in one row.
QUERIES_PER_ROW = 1024
#: Such rows that one task searches for in one shard.
ROWS_PER_TASK = 64


def _beam(vectors, links, queries, entry, width) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best points found from ``entry`` for each query, best first (-1: none)."""
    n, q = len(vectors), np.arange(len(queries))
    ids = np.full((len(queries), width), -1)
    near = np.full((len(queries), width), -np.inf, np.float32)
    ids[:, 0], near[:, 0] = entry, np.einsum("qd,qd->q", vectors[entry], queries)
    seen = np.zeros((len(queries), n), bool)
    seen[q, entry] = True
    waiting = ids >= 0
    while True:
        score = np.where(waiting, near, -np.inf)
        best = score.argmax(1)
        act = np.flatnonzero(score[q, best] > -np.inf)
        if not len(act):
            return ids, near
        waiting[act, best[act]] = False
        around = links[ids[act, best[act]]]
        new = (around >= 0) & ~seen[act[:, None], around]
        row, at = np.nonzero(new)
        seen[act[row], around[row, at]] = True
        value = np.full(around.shape, -np.inf, np.float32)
        value[row, at] = np.einsum("kd,kd->k", vectors[around[row, at]], queries[act[row]])
        all_near = np.concatenate([near[act], value], 1)
        top = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        near[act] = np.take_along_axis(all_near, top, 1)
        ids[act] = np.take_along_axis(np.concatenate([ids[act], np.where(new, around, -1)], 1), top, 1)
        waiting[act] = np.take_along_axis(np.concatenate([waiting[act], new], 1), top, 1)


def _spread(vectors, points, candidates, room) -> np.ndarray:
    """Up to ``room`` links of each point: near ones, but none closer to a chosen link than to the point.

    Places left over go to the nearest of the others.
    """
    given = candidates >= 0
    own = vectors[candidates]
    near = np.where(given, np.einsum("kcd,kd->kc", own, vectors[points]), -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    own = np.take_along_axis(own, order[:, :, None], 1)
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        closest = np.where(chosen, between[:, j], -np.inf).max(1)
        chosen[:, j] = (near[:, j] > closest) & (near[:, j] > -np.inf) & (chosen.sum(1) < room)
    rank = np.argsort(np.where(chosen, 0, 1) + np.where(near > -np.inf, 0, 2), axis=1, kind="stable")[:, :room]
    return np.where(np.take_along_axis(near, rank, 1) > -np.inf, np.take_along_axis(candidates, rank, 1), -1)


def _layer(vectors: np.ndarray, room: int) -> np.ndarray:
    """Neighbour places of one layer, built by inserting block after block."""
    n, done = len(vectors), 0
    links = np.full((n, room), -1, np.int32)
    while done < n:
        size = min(n - done, max(16, min(INSERT_BLOCK, done)))
        new = np.arange(done, done + size)
        among = vectors[new] @ vectors[new].T
        np.fill_diagonal(among, -np.inf)
        k = min(room, size - 1)
        found = new[np.argsort(-among, axis=1)[:, :k]]  # neighbours within the block are found exactly
        if done:
            old, _ = _beam(vectors[:done], links[:done], vectors[new], np.zeros(size, int), BUILD_WIDTH)
            found = np.concatenate([old, found], 1)
        if found.shape[1]:
            links[new, :] = -1
            picked = _spread(vectors, new, found, min(LINKS, room))
            links[new, : picked.shape[1]] = picked
            # Back links: the places of the points linked to are dealt anew.
            source, target = np.repeat(new, picked.shape[1]), picked.ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.lexsort((-np.einsum("kd,kd->k", vectors[source], vectors[target]), target))
            source, target = source[order], target[order]
            points, first, sizes = np.unique(target, return_index=True, return_counts=True)
            rank = np.arange(len(target)) - np.repeat(first, sizes)
            back = np.full((len(points), min(int(sizes.max(initial=1)), room)), -1)
            fits = rank < back.shape[1]
            back[np.repeat(np.arange(len(points)), sizes)[fits], rank[fits]] = source[fits]
            old = links[points]
            back[(back[:, :, None] == old[:, None, :]).any(2)] = -1
            all_links = np.concatenate([old, back], 1)
            for i in range(0, len(points), 1024):
                links[points[i : i + 1024]] = _spread(vectors, points[i : i + 1024], all_links[i : i + 1024], room)
        done += size
    return links


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top: the points on the layer and their links (places within the layer)."""
    order = np.random.default_rng(7).permutation(len(vectors)).astype(np.int32)
    sizes = [len(vectors)]
    while sizes[-1] > 16 * LINKS:
        sizes.append(sizes[-1] // 16)
    return [(order[:n], _layer(vectors[order[:n]], 2 * LINKS if n == len(vectors) else LINKS)) for n in sizes[::-1]]


def search_graph(vectors, layers, queries, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Points and their nearness for each query, best first."""
    entry = np.zeros(len(queries), int)  # a layer starts with the points of the one above
    for points, links in layers[:-1]:
        entry = _beam(vectors[points], links, queries, entry, 4)[0][:, 0]
    points, links = layers[-1]
    ids, near = _beam(vectors[points], links, queries, entry, width)
    return np.where(ids >= 0, points[ids], -1), near


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components that are not all zero."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long"), v.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0)
    )


_INDEX = "dims int, shard int, vectors binary, members array<array<long>>, layers array<struct<points:binary,links:binary>>"


def _build(group: pd.DataFrame) -> pd.DataFrame:
    exact = np.stack(group.embedding.to_numpy())
    length = (exact**2).sum(1)
    full = np.append(exact, np.sqrt(np.maximum(length.max() - length, 0))[:, None], 1).astype(np.float32)
    layers = [{"points": p.tobytes(), "links": l.tobytes()} for p, l in build_graph(full)]
    row = (exact.shape[1], int(group.shard.iloc[0]), exact.tobytes(), group.members.tolist(), layers)
    return pd.DataFrame([row], columns=["dims", "shard", "vectors", "members", "layers"])


def build_index(vectors: DataFrame, nearest: int) -> DataFrame:
    """One row per shard with its vectors, their ids and the layers of its graph.

    Of equal vectors, the ``nearest`` + 1 smallest ids are kept: no other can be in a result.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points = (
        _usable(vectors).withColumn("place", F.row_number().over(same)).where(F.col("place") <= nearest + 1)
        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("members"))
    )
    points = stage(points.withColumn("dims", F.size("embedding")), "points")
    shards = max(SHARDS, -(-points.count() // SHARD_POINTS))
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    return stage(dealt.groupBy("dims", "shard").applyInPandas(_build, _INDEX), "graphs")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, nearest: int = 20, width: int = SEARCH_WIDTH
) -> DataFrame:
    """query_id, rank, vec_id, score: the ``nearest`` vectors found for each query, its own left out.

    Both tables have vec_id and embedding.  The score is the inner product of the original vectors
    in double precision; equal scores are ranked by vec_id.  Vectors that are null, zero, or
    hold a null or non-finite component take no part; vectors meet only vectors of their length.
    """
    index = build_index(vectors, nearest)
    asked = stage(_usable(queries).withColumn("dims", F.size("embedding")), "queries")
    n = max(1, asked.count() // QUERIES_PER_ROW)
    blocks = asked.groupBy("dims", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            exact = np.frombuffer(row["vectors"]).reshape(-1, row["dims"])
            length = (exact**2).sum(1)
            full = np.append(exact, np.sqrt(np.maximum(length.max() - length, 0))[:, None], 1).astype(np.float32)
            layers = []
            for layer in row["layers"]:
                points = np.frombuffer(layer["points"], np.int32)
                layers.append((points, np.frombuffer(layer["links"], np.int32).reshape(len(points), -1)))
            for i in range(0, len(row["queries"]), QUERY_BLOCK):
                part = row["queries"][i : i + QUERY_BLOCK]
                asked = np.array([p["embedding"] for p in part])
                found, _ = search_graph(
                    full, layers, np.append(asked, np.zeros((len(part), 1)), 1).astype(np.float32), max(width, nearest + 1)
                )
                out = []
                for p, vector, ids in zip(part, asked, found):
                    ids = ids[ids >= 0]
                    scores = (exact[ids] * vector).sum(1)
                    hits = [
                        (-s, v) for s, j in zip(scores.tolist(), ids.tolist())
                        for v in row["members"][j] if v != p["vec_id"]
                    ]
                    out += [(p["vec_id"], v, -s) for s, v in sorted(hits)[:nearest]]
                columns = list(zip(*out)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "vec_id", "score"],
                )

    # Each shard meets the blocks part by part, under a key of their own, so that no key is hot and a
    # graph travels once for many blocks.  The list of shards has a row for thousands of vectors.
    parts = F.sequence(F.lit(0), F.lit((n - 1) // ROWS_PER_TASK))
    blocks = blocks.withColumn("part", F.floor(F.col("block") / ROWS_PER_TASK).cast("int")).drop("block")
    asked_of = blocks.join(F.broadcast(index.select("dims", "shard")), "dims")
    pairs = index.withColumn("part", F.explode(parts)).join(asked_of.hint("merge"), ["dims", "shard", "part"])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )
