"""Approximate nearest neighbours by inner product, on pruned graphs.

The distinct vectors are dealt to shards. In each shard a directed graph links
every vector to a few others: greedy searches propose them, and pruning drops one
that a closer neighbour already leads to, so that long links survive. A search walks each
shard's graph with a beam, and the shards' best are merged. Found vectors are
ranked by their exact inner products.

Inner products become distances by one more dimension, which gives all indexed
vectors the same norm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.worktables import saved

#: Distinct vectors per shard, links per vector, and beam widths.
SHARD_SIZE = 4096
LINKS = 24
BUILD_BEAM = 64
SEARCH_BEAM = 128
#: How much farther a neighbour may be than a detour before it is pruned.
RELAXED = 1.2
#: Queries that search a shard together.
QUERY_BLOCK = 4096
_TOGETHER = 256


def _distances(vectors: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances between each point and its row of ids; -1 is infinitely far."""
    out = np.einsum("bkd,bkd->bk", (gap := vectors[ids] - points[:, None]), gap)
    out[ids < 0] = np.inf
    return out


def beam_search(vectors: np.ndarray, links: np.ndarray, points: np.ndarray, entries: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the ``width`` nearest vectors met, nearest
    first, for all points at once; -1 fills up."""
    n, rows = len(points), np.arange(len(points))[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column takes the -1
    seen[:, -1] = True
    ids = np.full((n, width), -1)
    ids[:, :len(entries)] = entries[:width]
    far = _distances(vectors, ids, points)
    seen[rows, ids] = True
    order = np.argsort(far, axis=1)
    ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
    done = ids < 0
    live = np.arange(n)
    while len(live):
        at = np.argmin(done[live], axis=1)
        open_ = ~done[live, at]
        live, at = live[open_], at[open_]
        if not len(live):
            break
        done[live, at] = True
        near = links[ids[live, at]]
        near = np.where(seen[live[:, None], near], -1, near)
        seen[live[:, None], near] = True
        more = np.concatenate([far[live], _distances(vectors, near, points[live])], axis=1)
        order = np.argsort(more, axis=1, kind="stable")[:, :width]
        far[live] = np.take_along_axis(more, order, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], near], axis=1), order, 1)
        done[live] = np.take_along_axis(np.concatenate([done[live], near < 0], axis=1), order, 1)
    return ids, far


def robust_prune(vectors: np.ndarray, owners: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` diverse neighbours for each owner among its row of ids."""
    ids = np.where(ids == owners[:, None], -1, ids)
    far = _distances(vectors, ids, vectors[owners])
    order = np.argsort(far, axis=1, kind="stable")
    ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
    out, rows = np.full((len(owners), LINKS), -1), np.arange(len(owners))
    left = np.isfinite(far)
    for k in range(LINKS):
        at = np.argmax(left, axis=1)
        some = left[rows, at]
        if not some.any():
            break
        chosen = np.where(some, ids[rows, at], -1)
        out[:, k] = chosen
        left &= ~((RELAXED**2 * _distances(vectors, ids, vectors[chosen]) <= far) & some[:, None])
        left[rows, at] = False
    return out


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Links of every vector. Growing batches search the graph so far for their
    neighbours, which then link back."""
    n, start, size = len(vectors), 0, 32
    links = np.full((n, LINKS), -1)
    while start < n:
        batch = np.arange(start, min(n, start + size))
        if start == 0:
            found = np.tile(batch, (len(batch), 1))
        else:
            found, _ = beam_search(vectors[:start], links[:start], vectors[batch], _entries(start), BUILD_BEAM)
        links[batch] = robust_prune(vectors, batch, found)
        source, target = np.repeat(batch, LINKS), links[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        owners, first, counts = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(owners), min(int(counts.max(initial=0)), 4 * LINKS)), -1)
        place = np.arange(len(target)) - np.repeat(first, counts)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(owners)), counts)[fits], place[fits]] = source[fits]
        if len(owners):
            back = np.where((back[:, :, None] == links[owners][:, None, :]).any(axis=2), -1, back)
            links[owners] = robust_prune(vectors, owners, np.concatenate([links[owners], back], axis=1))
        start, size = start + len(batch), min(2 * size, _TOGETHER)
    return links


def _entries(n: int) -> np.ndarray:
    return np.arange(min(n, 8))


def _indexed(norm: float):
    """A group of (vector, ids) rows as one row: the shard's vectors and graph."""

    def build(group: pa.Table) -> pa.Table:
        own = np.stack(group.column("vector").to_pylist()).astype(np.float32)
        extra = np.sqrt(np.maximum(0.0, norm - (own.astype(float)**2).sum(axis=1))).astype(np.float32)
        links = build_graph(np.column_stack([own, extra]))
        ids = group.column("ids").to_pylist()
        return pa.table({"shard": group.column("shard")[:1], "n": pa.array([len(own)], pa.int32()),
                         "vectors": pa.array([np.column_stack([own, extra]).tobytes()], pa.binary()),
                         "links": pa.array([links.astype(np.int32).tobytes()], pa.binary()), "ids": pa.array([ids], pa.list_(pa.list_(pa.int64())))})

    return build


def _searched(top: int):
    """(shard, block of query vectors) rows to the best ids of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                n = row["n"].as_py()
                vectors = np.frombuffer(row["vectors"].as_py(), np.float32).reshape(n, -1)
                links = np.frombuffer(row["links"].as_py(), np.int32).reshape(n, -1)
                ids, keys = row["ids"].as_py(), np.array(row["keys"].as_py())
                queries = np.stack(row["queries"].as_py()).astype(np.float32)
                for at in range(0, len(queries), _TOGETHER):
                    part = queries[at:at + _TOGETHER]
                    points = np.column_stack([part, np.zeros(len(part), np.float32)])
                    found, _ = beam_search(vectors, links, points, _entries(n), max(SEARCH_BEAM, top))
                    scores = (vectors[found, :-1].astype(float) * part[:, None].astype(float)).sum(axis=2)
                    out = [(key, name, score) for key, near, line in zip(keys[at:at + _TOGETHER].tolist(), found.tolist(), scores.tolist())
                           for score, name in sorted(((s, x) for v, s in zip(near, line) if v >= 0 for x in ids[v]),
                                                     key=lambda hit: (-hit[0], hit[1]))[:top]]
                    yield pa.record_batch([pa.array([x[j] for x in out], t) for j, t in
                                           enumerate((pa.int64(), pa.int64(), pa.float64()))], ["key", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``top`` nearest other rows of each row for which ``is_query`` holds:
    query_id, rank (from 1), vec_id and score (inner product in double precision),
    ties by smaller id; fewer if there are no more.

    Rows without an id, and vectors that are NULL, zero, of another length than most,
    or hold NULL or non-finite components take no part. Equal vectors are
    indexed once, with the smallest ids that a result can need. Rows of a repeated
    id count as one row per distinct vector.
    """
    spark = vectors.sparkSession
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & usable).withColumn("norm", norm).where("norm > 0"))
    sizes = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.max("norm").alias("norm"), F.count_if("asks").alias("asks"))
    usual = sizes.orderBy(F.desc("n"), "length").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == usual["length"]).withColumn("key", F.xxhash64("vector"))
    n_shards = math.ceil(usual["n"] / SHARD_SIZE)
    smallest = F.row_number().over(Window.partitionBy("key", "vector").orderBy("id"))
    distinct = (rows.select("key", "vector", "id").withColumn("n", smallest).where(F.col("n") <= top + 1)
                .groupBy("key", "vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    index = saved(distinct.select(F.pmod("key", F.lit(n_shards)).alias("shard"), "vector", "ids").groupBy("shard")
                  .applyInArrow(_indexed(usual["norm"]), "shard long, n int, vectors binary, links binary, ids array<array<long>>"), "vector-graphs")
    n_blocks = max(1, math.ceil(usual["asks"] / QUERY_BLOCK))
    asked = rows.where("asks").select("key", "vector").distinct()
    blocks = (asked.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_blocks)).alias("block"))
              .agg(F.collect_list(F.struct("key", "vector")).alias("rows"))
              .select("block", "rows.key", "rows.vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))))
              .toDF("block", "keys", "queries", "shard"))
    found = (blocks.join(index, "shard").repartition(n_blocks * n_shards, "shard", "block")
             .mapInArrow(_searched(top + 1), "key long, vec_id long, score double"))
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= top + 1).drop("n")
    answers = rows.where("asks").select(F.col("id").alias("query_id"), "key").distinct().join(best, "key").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
