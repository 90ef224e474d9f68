"""Groups of embeddings that point in nearly the same direction.

Links are found by descent in a neighbour graph.  Every vector keeps a short list
of its nearest ones.  Sorting all vectors by which side of random planes they lie on
puts near ones side by side and gives the first lists.  Then neighbours of
neighbours are compared, since they are often near each other too, and better ones
replace worse ones.  Only an eighth of each double-precision vector travels along.

An audit compares a sample with all vectors.  If the graph misses too many of its
links, the search goes on with new planes.

A list with nothing but links is saturated: it may hide more.  Saturated vectors
look on, outside of the clusters that they are already in, until nothing new turns
up.  Then their lists are enlarged to their whole clusters, in blocks, and only
counts and a spanning forest of the links are kept.

Every link counted has been confirmed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm._tables import in_small_batches, sized, stored
from faresight.llm.components import connected_components
from faresight.llm.neighbours import usable

THRESHOLD = 0.95
RECALL = 0.98
AUDITED = 2048

_TREES = 8
_LEAF = 512           # vectors side by side that are compared with each other
_A_TREE = 4           # neighbours that one tree adds to a list
_NEIGHBOURS = 8
_ROUNDS = 2           # of neighbours of neighbours, for each set of trees
_HUB = 64             # vectors that meet at a common neighbour; more are dealt into parts
_BLOCK = 1024
_MARGIN = 0.02        # what rounding to bytes may take from a cosine

_LINKS = "a long, b long, score float"


@dataclass(frozen=True)
class Audit:
    """How many links of the sampled vectors there are, and how many were found."""

    links: int
    found: int

    @property
    def recall(self) -> float:
        return self.found / self.links if self.links else 1.0


def similar_vectors(embeddings: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Link vectors of ``embeddings`` (``vec_id``, ``embedding``) whose cosine reaches ``threshold``.

    Returns a row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the least ``vec_id`` that links lead to) and ``kept``, true for the
    row with that id.  Vectors that are null, all zero or hold a null or non-finite
    component are linked with nothing, nor are rows without an id or vectors of
    different length.  Rows that repeat an id are vectors of their own.
    """
    kind = embeddings.schema["embedding"].dataType.simpleString()
    vector = F.col("embedding").cast(kind if kind == "array<float>" else "array<double>")
    name = [F.xxhash64("vector").alias("name_a"), F.xxhash64(F.lit(1), "vector").alias("name_b")]
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    named = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select("vec_id", "vector", *name)
    # Equal vectors are one point of the graph.
    points = stored(named.groupBy("name_a", "name_b")
                    .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.min("vector").alias("vector"))
                    .withColumn("point", F.monotonically_increasing_id()), "vector-points")
    found = _linked_points(points, threshold, recall)
    known = (points.drop("vector").join(found, "point", "left").where("links is not null or copies > 1")
             .select("name_a", "name_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "first_id").alias("component")))
    known = stored(known, "vector-components")
    able = F.col("vec_id").isNotNull() & usable(F.col("vector"))
    return (rows.select("vec_id", *[F.when(able, c).alias(n) for c, n in zip(name, ("name_a", "name_b"))])
            .join(sized(known), ["name_a", "name_b"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _linked_points(points: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``point``, ``links`` and ``component`` of the points that are linked."""
    near = threshold - _MARGIN
    codes = stored(in_small_batches(points).select("point", "vector").mapInArrow(_coded, "point long, size int, code binary"), "vector-codes")
    searched = codes.withColumn("cluster", F.col("point"))
    graph, seed = _descended(searched, None, 0), 1
    while audit(points, graph, threshold).recall < recall:
        before = graph.where(F.col("score") >= near).count()
        graph, seed = _descended(searched, graph, seed), seed + 1
        if graph.where(F.col("score") >= near).count() == before:
            break
    close = graph.where(F.col("score") >= near)
    full = stored(_saturated(close), "vector-saturated")
    clusters = None if full.isEmpty() else _clusters(codes, close, full, near, seed)
    # Pairs with an unsaturated end are complete in the lists.
    single = close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    single = (single.join(full.select(F.col("point").alias("a"), F.lit(True).alias("full_a")), "a", "left")
              .join(full.select(F.col("point").alias("b"), F.lit(True).alias("full_b")), "b", "left")
              .where("full_a is null or full_b is null"))
    end = lambda e: points.select(F.col("point").alias(e), F.col("vector").alias(f"vector_{e}"), F.col("copies").alias(f"copies_{e}"))
    single = stored(in_small_batches(single).select("a", "b").join(end("a"), "a").join(end("b"), "b")
                    .mapInArrow(lambda batches: _confirmed(batches, threshold), "a long, b long, copies_a long, copies_b long"), "vector-links")
    links = (single.select(F.col("a").alias("point"), F.col("copies_b").alias("links"))
             .unionByName(single.select(F.col("b").alias("point"), F.col("copies_a").alias("links"))))
    edges = single.select("a", "b")
    if clusters is not None:
        counted = stored(_in_clusters(points, clusters, threshold), "vector-cluster-links")
        links = links.unionByName(counted.select("point", "links"))
        edges = edges.unionByName(counted.select(F.col("point").alias("a"), F.col("label").alias("b")))
    joined = connected_components(edges).join(points.select(F.col("point").alias("node"), "first_id"), "node")
    least = joined.groupBy("component").agg(F.min("first_id").alias("least"))
    return (links.groupBy("point").agg(F.sum("links").alias("links")).where("links > 0")
            .join(joined.join(least, "component").select(F.col("node").alias("point"), F.col("least").alias("component")), "point"))


def _clusters(codes: DataFrame, close: DataFrame, full: DataFrame, near: float, seed: int) -> DataFrame:
    """``point`` and ``cluster`` of saturated points that links may connect."""
    end = lambda e: full.select(F.col("point").alias(e))
    pairs = stored(close.join(end("a"), "a", "left_semi").join(end("b"), "b", "left_semi").select("a", "b"), "vector-pairs")
    while True:
        clusters = stored(connected_components(pairs).select(F.col("node").alias("point"), F.col("component").alias("cluster")), "vector-clusters")
        outside = codes.join(full, "point").join(clusters, "point", "left").withColumn("cluster", F.coalesce("cluster", "point"))
        more = _descended(stored(outside, "vector-seeking"), None, seed).where(F.col("score") >= near)
        if more.isEmpty():
            return clusters
        pairs, seed = stored(pairs.unionByName(more.select("a", "b")), "vector-pairs"), seed + 1


def audit(points: DataFrame, graph: DataFrame, threshold: float, sample: int = AUDITED) -> Audit:
    """Compare ``sample`` points with all others.  Points with a full list don't count."""
    asked = points.select("point", "vector").orderBy(F.xxhash64("point")).limit(sample).toArrow()
    if not len(asked):
        return Audit(0, 0)
    pairs = in_small_batches(points).select("point", "vector").mapInArrow(lambda batches: _compared(batches, asked, threshold), "a long, b long")
    held = graph.select("a", "b").unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    full = _saturated(graph.where(F.col("score") >= threshold - _MARGIN)).withColumnRenamed("point", "a")
    return Audit(*pairs.join(full, "a", "left_anti").join(held.withColumn("held", F.lit(1)), ["a", "b"], "left")
                 .agg(F.count("*"), F.count("held")).first())


def _saturated(close: DataFrame) -> DataFrame:
    """Points whose whole list is near enough for links."""
    return close.groupBy(F.col("a").alias("point")).count().where(F.col("count") >= _NEIGHBOURS).select("point")


# ---------------------------------------------------------------------------
# the neighbour graph


def _descended(codes: DataFrame, graph: DataFrame | None, seed: int) -> DataFrame:
    """A graph (``a``, ``b``, ``score``, ``fresh``) with each point's nearest ones in
    other clusters, found by new trees and by neighbours of neighbours."""
    found = _planted(codes, seed)
    graph = stored(_nearest(found, graph), "vector-graph")
    for _ in range(_ROUNDS):
        graph = stored(_nearest(_introduced(codes, graph), graph.withColumn("fresh", F.lit(False))), "vector-graph")
    return graph


def _nearest(found: DataFrame, graph: DataFrame | None) -> DataFrame:
    """The best of the links found and those held; new ones are fresh."""
    found = found.withColumn("fresh", F.lit(True))
    every = found if graph is None else found.unionByName(graph.select(*found.columns))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "b"))
    return (every.groupBy("a", "b").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
            .withColumn("place", place).where(F.col("place") <= _NEIGHBOURS).drop("place"))


def _planted(codes: DataFrame, seed: int) -> DataFrame:
    """Links between vectors that lie on the same sides of random planes."""
    order = ["tree", "size", "side", "point"]
    sides = in_small_batches(codes).select("point", "size", "cluster", "code").mapInArrow(
        lambda batches: _sides(batches, seed), "tree int, side long, point long, size int, cluster long, code binary")
    return sides.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_leaves, _LINKS)


def _introduced(codes: DataFrame, graph: DataFrame) -> DataFrame:
    """Links between neighbours of a common point, one of them fresh."""
    once = (graph.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("fresh").alias("fresh")))
    ends = once.select(F.inline(F.array(F.struct(F.col("a").alias("point"), F.col("b").alias("centre"), "fresh"),
                                        F.struct(F.col("b").alias("point"), F.col("a").alias("centre"), "fresh"))))
    parts = ends.groupBy("centre").agg(F.ceil(F.count("*") / _HUB).alias("parts"), F.max("fresh").alias("any")).where("any").drop("any")
    worst = graph.groupBy(F.col("a").alias("point")).agg(F.when(F.count("*") == _NEIGHBOURS, F.min("score")).otherwise(-2.0).cast("float").alias("worst"))
    guest = F.struct("point", "fresh", "worst", "cluster", "code")
    return (in_small_batches(ends).join(parts, "centre").withColumn("part", F.pmod(F.xxhash64("point"), F.col("parts")))
            .join(codes.join(worst, "point"), "point")
            .groupBy("centre", "part", "size").agg(F.collect_list(guest).alias("guests")).select("size", "guests").mapInArrow(_met, _LINKS))


def _matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    """Equally long vectors or codes as the rows of a matrix."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(kind)
    return column.flatten().to_numpy().reshape(len(column), -1).astype(kind)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, as squares may leave the range of doubles."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _by_size(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Rows with equally long vectors; ``column`` holds vectors or their sizes."""
    sizes = batch.column(column)
    sizes = np.asarray(sizes if pa.types.is_integer(sizes.type) else sizes.value_lengths())
    for size in np.unique(sizes):
        yield batch if (sizes == size).all() else batch.filter(pa.array(sizes == size))


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _by_size(batch, "vector"):
            vectors = _matrix(rows.column("vector"))
            code = np.rint(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))).astype(np.int8)
            yield pa.RecordBatch.from_arrays([rows.column("point"), pa.array(np.full(len(code), code.shape[1], np.int32)),
                                              pa.array([c.tobytes() for c in code], pa.binary())], names=["point", "size", "code"])


def _sides(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _by_size(batch, "size"):
            points = _matrix(rows.column("code"), np.float32)
            size = points.shape[1]
            for tree in range(_TREES):
                planes = np.random.Generator(np.random.PCG64([seed, tree, size])).standard_normal((size, 62), np.float32)
                side = (points @ planes > 0) @ (1 << np.arange(61, -1, -1))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(side), tree, np.int32)), pa.array(side), *(
                    rows.column(c) for c in ("point", "size", "cluster", "code"))], names=["tree", "side", "point", "size", "cluster", "code"])


def _links(a: np.ndarray, b: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(score.astype(np.float32))], names=["a", "b", "score"])


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare vectors that are side by side in one tree."""
    held = None

    def linked(rows: pa.Table) -> pa.RecordBatch:
        points = _units(_matrix(rows.column("code").combine_chunks(), np.float32))
        ids, cluster = rows.column("point").to_numpy(), rows.column("cluster").to_numpy()
        score = np.where(cluster[:, None] == cluster, -np.inf, points @ points.T)
        near = min(_A_TREE, len(ids) - 1)
        best = np.argpartition(-score, near - 1, axis=1)[:, :near] if near else np.zeros((len(ids), 0), np.int64)
        own = np.take_along_axis(score, best, axis=1)
        row, column = np.nonzero(own > -np.inf)
        return _links(ids[row], ids[best[row, column]], own[row, column])

    def trees(rows: pa.Table) -> list[pa.Table]:
        tree = rows.column("tree").to_numpy().astype(np.int64) << 32 | rows.column("size").to_numpy()
        cuts = np.append(0, np.flatnonzero(np.diff(tree)) + 1).tolist()
        return [rows.slice(s, e - s) for s, e in zip(cuts, [*cuts[1:], len(rows)])]

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        *done, held = trees(rows if held is None else pa.concat_tables([held, rows]))
        for part in done:
            yield from (linked(part.slice(k, _LEAF)) for k in range(0, len(part), _LEAF))
        whole = len(held) // _LEAF * _LEAF
        yield from (linked(held.slice(k, _LEAF)) for k in range(0, whole, _LEAF))
        held = held.slice(whole) if whole < len(held) else None
    if held is not None:
        yield linked(held)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the guests of each common neighbour with each other."""
    for rows in (rows for batch in batches for rows in _by_size(batch, "size")):
        for start in range(0, rows.num_rows, 256):
            lists = rows.column("guests").slice(start, 256)
            guests, counts = lists.flatten(), np.asarray(lists.value_lengths())
            row = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            codes = _units(_matrix(guests.field("code"), np.float32))
            shape = len(counts), int(counts.max())
            points = np.zeros((*shape, codes.shape[1]), np.float32)
            points[row, place] = codes
            ids, cluster = np.full(shape, -1), np.full(shape, -1)
            fresh, worst = np.zeros(shape, bool), np.full(shape, np.inf, np.float32)
            for table, field in ((ids, "point"), (cluster, "cluster"), (fresh, "fresh"), (worst, "worst")):
                table[row, place] = guests.field(field).to_numpy(zero_copy_only=False)
            score = points @ points.transpose(0, 2, 1)
            better = ((score > worst[:, :, None]) & (cluster[:, :, None] != cluster[:, None]) & (ids[:, None] >= 0)
                      & (fresh[:, :, None] | fresh[:, None]))
            k, a, b = np.nonzero(better)
            yield _links(ids[k, a], ids[k, b], score[k, a, b])


# ---------------------------------------------------------------------------
# links in double precision


def _compared(batches: Iterator[pa.RecordBatch], asked: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    asked = asked.combine_chunks().to_batches()[0]
    samples = {len(s.column("vector")[0]): s for s in _by_size(asked, "vector")}
    samples = {size: (s.column("point").to_numpy(), _units(_matrix(s.column("vector")))) for size, s in samples.items()}
    for batch in batches:
        for rows in _by_size(batch, "vector"):
            size = len(rows.column("vector")[0]) if rows.num_rows else 0
            if size in samples:
                ids, points = samples[size]
                own = rows.column("point").to_numpy()
                for k in range(0, len(own), _BLOCK):
                    a, b = np.nonzero(points @ _units(_matrix(rows.column("vector").slice(k, _BLOCK))).T >= threshold)
                    other = ids[a] != own[k + b]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a[other]]), pa.array(own[k + b[other]])], names=["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _by_size(batch, "vector_a"):
            if rows.num_rows:
                a, b = (_units(_matrix(rows.column(c))) for c in ("vector_a", "vector_b"))
                links = pa.array((a * b).sum(axis=1) >= threshold)
                yield rows.select(["a", "b", "copies_a", "copies_b"]).filter(links)


def _in_clusters(points: DataFrame, clusters: DataFrame, threshold: float) -> DataFrame:
    """Compare the members of every cluster, two blocks at a time: ``point``,
    ``links``, and ``label``, a point that links lead to."""
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    own, other = F.col("block"), F.col("other")
    dealt = (clusters.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("point"), F.col("blocks")))
             .join(points.select("point", "copies", "vector"), "point")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("cluster", F.least(own, other).alias("left"), F.greatest(own, other).alias("right"), "block", "point", "copies", "vector"))
    return dealt.groupBy("cluster", "left", "right").applyInArrow(
        lambda key, rows: _block_links(key, rows, threshold), "point long, links long, label long")


def _block_links(key: tuple, rows: pa.Table, threshold: float) -> pa.Table:
    rows = rows.combine_chunks()
    ids, copies, block = (rows.column(c).to_numpy() for c in ("point", "copies", "block"))
    points = _units(_matrix(rows.column("vector").combine_chunks()))
    linked = points @ points.T >= threshold
    linked &= (block[:, None] != block) if key[1] != key[2] else ~np.eye(len(ids), dtype=bool)
    links = linked @ copies
    label = ids
    while True:  # the least id spreads along the links
        least = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(axis=1))
        if (least == label).all():
            return pa.table({"point": ids, "links": links, "label": label})
        label = least
