"""Approximate nearest neighbours by small-world graphs.

Vectors are dealt into shards of bounded size and of similar lengths, as a much
longer vector would drown the differences between the others.  Each shard gets a hierarchical
navigable small-world graph: layer 0 links all of its vectors, every next layer
a sixteenth of the one below, and a search walks greedily down the layers
before it spreads out over layer 0.  A shard's graph is one row of flat arrays,
so an index is a Parquet table.  Queries go to every shard in blocks, and the
shards' results are merged.

Nearness is the inner product.  An extra component gives all vectors of a shard
the same length, which turns the largest inner product into the least distance
that graph search needs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm._tables import in_small_batches, stored

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
LINKS = 16            # chosen for each vector; layer 0 holds twice as many with those that point back
BEAM = 128

_INDEX = "size int, shard long, ids binary, first binary, vectors binary, layers array<binary>"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector")))


def _scale(vector: Column) -> Column:
    """The power of 16 that is nearest to a vector's length."""
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    held = F.greatest(F.least(square, F.lit(1e300)), F.lit(1e-300))  # squares may leave the range of doubles
    return F.round(F.ln(held) / (2 * math.log(16))).cast("long")


def build_index(embeddings: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Index ``embeddings`` (``vec_id``, ``embedding``): one row per shard.

    Rows without an id take no part, nor do vectors that are null, all zero or
    hold a null or non-finite component.  Of rows that repeat an id, the least
    vector by its components counts.  Only vectors with equally many components
    are ever compared.
    """
    rows = _vectors(embeddings)
    shards = (rows.groupBy("size", _scale(F.col("vector")).alias("scale"))
              .agg(F.ceil(F.count("*") / shard_vectors).alias("shards")))  # a row per scale
    once = rows.groupBy("vec_id", "size").agg(F.min("vector").alias("vector")).withColumn("scale", _scale(F.col("vector")))
    number = F.col("scale") * (1 << 32) + F.pmod(F.xxhash64("vec_id"), F.col("shards"))
    dealt = once.join(F.broadcast(shards), ["size", "scale"]).select("vec_id", "vector", "size", number.alias("shard"))
    return stored(dealt.groupBy("size", "shard").applyInArrow(_built, _INDEX), "vector-index")


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; equal scores are in order of ``vec_id``.  A
    query's own id is never among them.  Unusable queries have no rows.
    """
    asked = _vectors(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    shards = index.groupBy("size").agg(F.collect_list("shard").alias("shards"))
    packed = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
              .groupBy("size", "block").applyInArrow(_block, "size int, asked binary, queries binary")
              .join(shards, "size").withColumn("shard", F.explode("shards")).drop("shards"))
    found = in_small_batches(index).join(packed, ["size", "shard"]).mapInArrow(
        lambda batches: _found(batches, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending and once each, and their vectors."""
    ids = table.column("vec_id").to_numpy()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[::-1], ids))
    order = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[order], vectors[order]


def _block(key: tuple, table: pa.Table) -> pa.Table:
    ids, vectors = _matrix(table)
    return pa.table({"size": pa.array([vectors.shape[1]], pa.int32()), "asked": [ids.tobytes()], "queries": [vectors.tobytes()]})


def _levelled(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled together into the range of single precision, with one
    more component, which makes them equally long."""
    vectors = vectors / np.abs(vectors).max()
    square = (vectors ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(square.max() - square, 0))]).astype(np.float32)


def _built(key: tuple, table: pa.Table) -> pa.Table:
    ids, vectors = _matrix(table)
    # Equal vectors would only link to each other: the graph has them once, with all of their ids.
    order = np.lexsort((ids, *vectors.T[::-1]))
    ids, vectors = ids[order], vectors[order]
    first = np.flatnonzero(np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1)))
    vectors = vectors[first]
    # In random order, the first vectors are a sample of all: they form the upper layers.
    mixed = np.random.Generator(np.random.PCG64(3)).permutation(len(first))
    sizes = np.diff(np.append(first, len(ids)))[mixed]
    starts = np.append(0, np.cumsum(sizes))
    ids = ids[np.repeat(first[mixed] - starts[:-1], sizes) + np.arange(len(ids))]
    vectors = vectors[mixed]
    points, layers, count = _levelled(vectors), [], len(first)
    while count:
        layers.append(_linked(points[:count]).tobytes())
        count = count // LINKS if count > LINKS else 0
    return pa.table({"size": pa.array([vectors.shape[1]], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int64()),
                     "ids": [ids.tobytes()], "first": [starts.tobytes()], "vectors": [vectors.tobytes()],
                     "layers": pa.array([layers], pa.list_(pa.binary()))})


def _linked(points: np.ndarray) -> np.ndarray:
    """Neighbours of each point, -1 where there are fewer than ``2 * LINKS``.

    Of the nearest points, one is linked only if it is nearer to the point than
    to every neighbour linked before, so links lead in all directions.
    """
    n, near = len(points), min(3 * LINKS, len(points) - 1)
    out = np.full((n, 2 * LINKS), -1, np.int32)
    if near < 1:
        return out
    held = np.zeros(n, np.int64)
    pairs = []
    for start in range(0, n, 512):
        rows = np.arange(start, min(n, start + 512))
        score = points[rows] @ points.T
        score[rows - start, rows] = -np.inf
        close = np.argpartition(-score, near - 1, axis=1)[:, :near]
        own = np.take_along_axis(score, close, axis=1)
        order = np.argsort(-own, axis=1, kind="stable")
        close, own = np.take_along_axis(close, order, axis=1), np.take_along_axis(own, order, axis=1)
        among = points[close] @ points[close].transpose(0, 2, 1)
        chosen = np.zeros(close.shape, bool)
        for k in range(near):
            hidden = (chosen & (among[:, k] > own[:, k, None])).any(axis=1)
            chosen[:, k] = ~hidden & (chosen.sum(axis=1) < LINKS)
        row, column = np.nonzero(chosen)
        pairs.append(np.stack([rows[row], close[row, column]]))
    a, b = np.concatenate(pairs, axis=1)
    for source, target in ((a, b), (b, a)):  # links point back as long as there is room
        order = np.argsort(source, kind="stable")
        source, target = source[order], target[order]
        new = ~(out[source] == target[:, None]).any(axis=1)
        source, target = source[new], target[new]
        place = np.arange(len(source)) - np.searchsorted(source, source) + held[source]
        fits = place < out.shape[1]
        out[source[fits], place[fits]] = target[fits]
        held = (out >= 0).sum(axis=1)
    return out


def _descend(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` nearest points that the graph leads to, -1 where there are fewer."""
    rows = np.arange(len(queries))
    at = np.zeros(len(queries), np.int64)
    score = queries @ points[0]
    for links in layers[:0:-1]:
        moving = rows
        while len(moving):
            near = links[at[moving]]
            own = np.where(near >= 0, np.einsum("qkd,qd->qk", points[near], queries[moving]), -np.inf)
            best = own.argmax(axis=1)
            better = own[np.arange(len(moving)), best] > score[moving]
            moving, near, own, best = moving[better], near[better], own[better], best[better]
            pick = np.arange(len(moving))
            at[moving], score[moving] = near[pick, best], own[pick, best]
    seen = np.zeros((len(queries), len(points) + 1), bool)  # the last one stands for no point
    seen[:, -1] = True
    seen[rows, at] = True
    held = np.full((len(queries), beam), -1, np.int64)
    value = np.full((len(queries), beam), -np.inf, np.float32)
    fresh = np.zeros((len(queries), beam), bool)
    held[:, 0], value[:, 0], fresh[:, 0] = at, score, True
    live = rows
    while len(live):
        # Spread out from the four best points that haven't been looked at.
        some = np.argsort(np.where(fresh[live], -value[live], np.inf), axis=1, kind="stable")[:, :4]
        open_ = np.take_along_axis(fresh[live], some, axis=1)
        near = np.where(open_[:, :, None], layers[0][np.take_along_axis(held[live], some, axis=1)], -1).reshape(len(live), -1)
        fresh[live[:, None], some] = False
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[live[:, None], near]] = -1
        seen[live[:, None], near] = True
        own = np.where(near >= 0, np.einsum("qkd,qd->qk", points[near], queries[live]), -np.inf)
        ids, scores = np.hstack([held[live], near]), np.hstack([value[live], own])
        order = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        held[live], value[live] = np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)
        fresh[live] = np.take_along_axis(np.hstack([fresh[live], near >= 0]), order, axis=1)
        live = live[fresh[live].any(axis=1)]
    return held


def _found(batches, k: int):
    for batch in batches:
        for row in batch.to_pylist():
            size = row["size"]
            ids, first = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["first"], np.int64)
            vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, size)
            asked, queries = np.frombuffer(row["asked"], np.int64), np.frombuffer(row["queries"], np.float64).reshape(-1, size)
            layers = [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in row["layers"]]
            beam = max(BEAM, 2 * k + 2)
            wanted = queries / np.abs(queries).max(axis=1, keepdims=True)
            near = _descend(_levelled(vectors), layers, np.column_stack([wanted, np.zeros(len(wanted))]).astype(np.float32), beam)
            which, column = np.nonzero(near >= 0)
            point = near[which, column]
            score = np.einsum("nd,nd->n", vectors[point], queries[which])
            # Of equal vectors, the k + 1 least ids are enough, as one may be the query's own.
            count = np.minimum(first[point + 1] - first[point], k + 1)
            which, score = np.repeat(which, count), np.repeat(score, count)
            vec = ids[np.repeat(first[point] - np.cumsum(count) + count, count) + np.arange(len(which))]
            other = vec != asked[which]
            which, score, vec = which[other], score[other], vec[other]
            order = np.lexsort((vec, -score, which))
            which, score, vec = which[order], score[order], vec[order]
            best = np.arange(len(which)) - np.searchsorted(which, which) < k
            yield pa.RecordBatch.from_arrays([pa.array(asked[which[best]]), pa.array(vec[best]), pa.array(score[best])],
                                             names=["query_id", "vec_id", "score"])
