"""A Merkle manifest of a dataset, with a proof for every row.

The rows of a group are the leaves of a tree: every ``FANOUT`` consecutive nodes
are hashed to their parent until one node, the group's subroot, remains.  The
subroots, in order of their groups, form one more tree, whose top node is the root.

Trees are computed by time-forward processing.  A node's label is its level and
place, and a priority queue ordered by label delivers digests from children to
parents: when a label comes up, all it needs has arrived.  A reversed sweep
delivers to every node the part of the proof that lies above it.  Trees are cut
into blocks of ``_LEVELS`` levels.  Within a block the queue is a heap; from
block to block it is a shuffle, so neither a large group nor a large dataset has
to fit into one task.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.llm._tables import running_totals, sized, stored

FANOUT = 3
_LEVELS = 7
_BLOCK = FANOUT ** _LEVELS

# A number from monotonically_increasing_id: partition, then row.
_ROW_BITS = 33


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row's values, each preceded by its length in bytes so that
    no two rows read the same; ``-`` stands for null."""
    def item(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[item(c.cast("string")) for c in columns]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by a proof from :func:`prove_rows`."""
    steps = F.filter(F.split(proof, ";"), lambda s: s != "")
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit("*"), digest), 256))


def siblings(proof: Column) -> Column:
    """The digests that a proof holds, from the leaf to the root, in one text."""
    return F.translate(proof, "*;", "")


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Prove every row's place in the dataset.

    ``leaf`` names the column with each row's digest (hexadecimal text), ``group``
    and ``order`` those that order the leaves, null first; rows equal in both are
    in order of their digests.  All columns travel along, so texts should stay out.

    Returns ``row`` (a struct of the given columns), ``subroot``, ``root`` and
    ``proof``: a step for each level up to the root, separated by ``;``, that holds
    the siblings' digests with ``*`` in the place of the digest from below.  The
    only row of a dataset has an empty proof.
    """
    leaves = _numbered(rows, group, order, leaf)
    groups = _climbed(leaves)
    subroots = stored(groups[-1].select("tree", F.col("digest").alias("subroot")), "manifest-subroots")
    top = _climbed(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(subroots.count()).alias("size"),
                                   F.col("subroot").alias("digest")))
    root = top[-1].first()
    start = rows.sparkSession.createDataFrame([(0, 0, "")], "tree long, place long, path string")
    above = _descended(top, start).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "path")
    return (_descended(groups, above).join(sized(subroots), "tree")
            .select("row", "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), F.col("path").alias("proof")))


def _numbered(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Leaves with ``tree`` (the number of their group), ``place`` in it and its ``size``.

    Sorted rows are numbered within their partitions; sums over partitions, a row
    for each, turn these numbers into places."""
    keys = [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest")]
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    rows = rows.select("row", *[F.col(f"row.`{c}`").alias(name) for c, name in ((group, "group"), (order, "order"), (leaf, "digest"))])
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("order")
                    .withColumn("number", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("number", _ROW_BITS)
    parts = running_totals(ranged.groupBy(part.alias("part")).agg(F.count("*").alias("held")), "part", "part", "held")
    numbered = ranged.withColumn("part", part).join(F.broadcast(parts.select("part", "before")), "part").withColumn(
        "at", F.col("before") + F.col("number").bitwiseAND((1 << _ROW_BITS) - 1))
    trees = stored(numbered.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("size"), F.min("part").alias("part"))
                   .withColumn("one", F.lit(1)), "manifest-groups")
    trees = running_totals(trees, "part", "first", "one").select(
        F.col("group").alias("own"), F.col("before").alias("tree"), "first", "size")
    return numbered.join(sized(stored(trees, "manifest-trees")), F.col("group").eqNullSafe(F.col("own"))).select(
        "tree", (F.col("at") - F.col("first")).alias("place"), "size", "digest", "row")


def _block() -> Column:
    return F.floor(F.col("place") / _BLOCK).alias("block")


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """The nodes at the foot of each layer of blocks, from the leaves to the top nodes."""
    layers = [nodes]
    while (layers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        up = (layers[-1].select("tree", "place", "size", "digest").groupBy("tree", _block())
              .applyInArrow(_top, "tree long, place long, size long, digest string"))
        layers.append(stored(up, "manifest-nodes"))
    return layers


def _descended(layers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Add ``path`` to the leaves, given the paths of the top nodes."""
    for nodes in layers[-2::-1]:
        out = T.StructType(nodes.schema.fields + [T.StructField("path", T.StringType())])
        above = paths.select("tree", F.col("place").alias("block"), "path")
        paths = nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "block")).applyInArrow(_handed_down, out)
    return paths if len(layers) > 1 else layers[0].join(paths, ["tree", "place"])


def _swept(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of one block, level by level.  ``size`` is how many nodes the tree
    has on the block's lowest level: the last block of a tree ends with one node."""
    height = 0
    while FANOUT ** height < min(size, _BLOCK):
        height += 1
    levels: list[list[str]] = [digests] + [[] for _ in range(height)]
    # Messages: the receiver's label, the sender's place and digest.  In order, they are a heap.
    queue = [(1, k // FANOUT, k, d) for k, d in enumerate(digests)] if height else []
    while queue:
        level, place = queue[0][:2]
        received = sha256()
        while queue and queue[0][:2] == (level, place):
            received.update(heapq.heappop(queue)[3].encode())
        levels[level].append(received.hexdigest())
        if level < height:
            heapq.heappush(queue, (level + 1, place // FANOUT, place, levels[level][-1]))
    return levels


def _in_order(block: pa.Table) -> tuple[pa.Table, list[str], int]:
    block = block.sort_by("place")
    return block, block.column("digest").to_pylist(), block.column("size")[0].as_py()


def _top(key: tuple, block: pa.Table) -> pa.Table:
    _, digests, size = _in_order(block)
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // _BLOCK)],
                     "digest": [_swept(digests, size)[-1][0]]})


def _handed_down(key: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
    block, digests, size = _in_order(block)
    paths = above.column("path").to_pylist()
    for level in _swept(digests, size)[-2::-1]:
        below = []
        for k in range(len(level)):
            first = k - k % FANOUT
            step = "".join(level[first:k]) + "*" + "".join(level[k + 1:first + FANOUT])
            parent = paths[k // FANOUT]
            below.append(f"{step};{parent}" if parent else step)
        paths = below
    return block.append_column("path", pa.array(paths, pa.string()))
