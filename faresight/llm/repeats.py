"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a string of ``min_bytes`` bytes that also starts
somewhere else, in the same or another text, is removed.  The search compares
ranks of growing prefixes, as prefix doubling does, and drops a position as
soon as its rank is unique:

1. In every window of ``min_bytes`` bytes, the 32-byte string with the least
   hash is the window's anchor.  Equal windows have equal anchors at equal
   distances, so neighbouring windows with one anchor form a *cell* and are
   ranked together by the string that all of them share.
2. A cell whose shared string is unique has no repeated window and is dropped.
   A cell whose whole stretch occurs elsewhere has only repeated windows.
3. The few cells in between lie at the edges of repeated passages; each of
   their windows is ranked by all of its bytes, together with the windows of
   one covered cell for each content that they could match.

Ranks are 64-bit hashes, so Spark groups them instead of sorting every
position of the corpus.  A rank held by a third of all rows is counted before
the shuffle, and its rows are dealt over many tasks when they are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm._bytes import SubstringHashes, flat, mix, slices, sliding_minimum
from faresight.llm._tables import in_small_batches, row_key, sized, stored

MIN_BYTES = 400
_ANCHOR_BYTES = 32
_CELL = 64

# A rank on more than one in so many of the repeated rows is split over tasks.
# No more than that many ranks can be that common, so all executors can know them.
_COMMON = 50_000
_LEAST_COMMON = 1_000

_CELLS = "key long, first int, last int, shared long, whole long"


def strip_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated passages from ``docs`` (``doc_id``, ``text``, any others).

    Returns one row per input row: ``row`` (a struct of the columns other than
    ``text``), ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs).  A null text counts as empty; texts
    shorter than ``min_bytes`` stay whole; a repeated row is a repeated text,
    so its text goes if it is long enough.  Cuts may fall inside a character,
    which is why ``kept`` is binary.
    """
    keyed = in_small_batches(docs).select(row_key("doc_id", "text").alias("key"), "text")
    cells = keyed.mapInArrow(lambda batches: _cells(batches, min_bytes), _CELLS)
    hits = stored(_looked_up(cells, _repeated(cells, "shared"), "shared").where("found").drop("found"), "repeat-cells")
    judged = stored(_looked_up(hits, _repeated(hits, "whole"), "whole").withColumnRenamed("found", "covered"), "repeat-judged")

    edges = judged.where("not covered")
    # Their windows may repeat inside covered cells too, of which one for each content will do.
    # Equal cells share the same bytes, so they are grouped before they are looked up.
    others = (judged.where("covered").groupBy("whole").agg(F.min(F.struct("key", "first", "last", "shared")).alias("cell"))
              .select("cell.*").join(edges.select("shared").distinct(), "shared", "left_semi").select("key", "first", "last"))
    edges = stored(edges.select("key", "first", "last").unionByName(others).groupBy("key")
                   .agg(F.collect_set(F.struct("first", "last")).alias("cells")), "repeat-edges")
    windows = stored(keyed.join(sized(edges), "key")
                     .mapInArrow(lambda batches: _windows(batches, min_bytes), "key long, first int, name long"),
                     "repeat-windows")
    repeated = _looked_up(windows, _repeated(windows, "name"), "name").where("found")

    spans = stored(judged.where("covered").select("key", "first", "last")
                   .unionByName(repeated.select("key", "first", F.col("first").alias("last")))
                   .groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("cells"))
                   .mapInArrow(lambda batches: _merged(batches, min_bytes), "key long, starts array<int>, ends array<int>"),
                   "repeat-spans")
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    return (docs.select(row_key("doc_id", "text").alias("key"), "text", rest)
            .join(sized(spans), "key", "left")
            .select("row", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes"), "starts", "ends")
            .select("row", _kept(F.col("bytes"), F.col("starts"), F.col("ends")).alias("kept"),
                    F.octet_length("bytes").cast("long").alias("n_bytes"),
                    F.coalesce(F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0), lambda a, x: a + x),
                               F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce(F.array_size("starts"), F.lit(0)).cast("long").alias("n_spans")))


def _repeated(rows: DataFrame, name: str) -> DataFrame:
    """The values of ``name`` on two rows or more with their counts, taken
    before the shuffle."""
    return stored(rows.groupBy(name).agg(F.count("*").alias("n")).where("n > 1"), "repeat-ranks")


def _looked_up(rows: DataFrame, repeated: DataFrame, name: str) -> DataFrame:
    """Add to ``rows`` whether their ``name`` is ``found`` among the repeated ones.

    The rows of a very common name are split into parts that each meet a copy
    of it, so no task gets more of them than of the names that are just not common.
    """
    limit = max(_LEAST_COMMON, (repeated.agg(F.sum("n")).first()[0] or 0) // _COMMON)
    parts = F.ceil(F.col("n") / limit).cast("int")
    common = F.broadcast(repeated.where(F.col("n") > limit).select(name, parts.alias("parts")))
    copies = repeated.select(name, F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(True).alias("found"))
    part = F.coalesce(F.pmod(F.xxhash64("key", "first"), "parts"), F.lit(0)).cast("int")
    return (rows.join(common, name, "left").withColumn("part", part).join(copies, [name, "part"], "left")
            .withColumn("found", F.coalesce("found", F.lit(False))).drop("part", "parts"))


def _kept(data, starts, ends):
    """The bytes outside of the ascending spans, put together."""
    after = F.concat(F.array(F.lit(0)), ends)
    until = F.concat(starts, F.array(F.octet_length(data)))
    parts = F.zip_with(after, until, lambda a, b: F.substring(data, a + 1, b - a))
    return F.when(starts.isNull(), data).otherwise(
        F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part)))


def _cells(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, at = flat(part.column("text"))
            if len(data) < size:
                continue
            hashes = SubstringHashes(data)
            width = min(_ANCHOR_BYTES, size)
            # The low bits hold the position, so the first of equal strings wins.
            low = np.uint64(len(data).bit_length())
            named = hashes.windows(width) >> low << low
            named |= np.arange(len(named), dtype=np.uint64)
            anchor = (sliding_minimum(named, size - width + 1) & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
            doc = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(anchor)]
            first = np.flatnonzero(np.arange(len(anchor)) + size <= at[1:][doc])
            if not len(first):
                continue
            anchor, doc = anchor[first], doc[first]
            cell = (anchor - first) // _CELL
            new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(cell, prepend=-1) != 0)
                                 | (np.diff(doc, prepend=-1) != 0))
            last = first[np.append(new[1:], len(first)) - 1]
            first, anchor, cell, doc = first[new], anchor[new], cell[new], doc[new]
            # What all windows of a full cell share, whether or not all of them exist here.
            inner = anchor - cell * _CELL
            shared = hashes.of(inner, np.maximum(inner, inner - _CELL + 1 + size)) ^ mix(cell.astype(np.uint64) + np.uint64(1))
            whole = hashes.of(first, last + size) ^ mix((anchor - first).astype(np.uint64) + np.uint64(1 << 20))
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(doc)), pa.array((first - at[doc]).astype(np.int32)),
                 pa.array((last - at[doc]).astype(np.int32)), pa.array(shared.view(np.int64)), pa.array(whole.view(np.int64))],
                names=["key", "first", "last", "shared", "whole"])


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``count`` values each."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Every window of the cells at the edges, named by all of its bytes."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, at = flat(part.column("text"))
            lists = part.column("cells")
            held, counts = lists.flatten(), np.asarray(lists.value_lengths())
            first, last = (held.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            doc = np.repeat(np.arange(len(counts)), counts)
            sizes = last - first + 1
            doc, start = np.repeat(doc, sizes), _ranges(first, sizes)
            name = SubstringHashes(data).of(at[doc] + start, at[doc] + start + size)
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(doc)), pa.array(start.astype(np.int32)), pa.array(name.view(np.int64))],
                names=["key", "first", "name"])


def _merged(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The cells' windows as disjoint spans of bytes, in ascending order."""
    for batch in batches:
        lists = batch.column("cells")
        held, counts = lists.flatten(), np.asarray(lists.value_lengths())
        first, last = (held.field(i).to_numpy().astype(np.int64) for i in (0, 1))
        doc = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((first, doc))
        doc, first, end = doc[order], first[order], last[order] + size
        # Far apart, so that one running maximum serves all texts.
        shift = doc * (1 << 32)
        reach = np.maximum.accumulate(end + shift)
        new = np.flatnonzero(np.append(True, (first + shift)[1:] > reach[:-1]))
        ends = (reach - shift)[np.append(new[1:], len(doc)) - 1]
        at = pa.array(np.searchsorted(doc[new], np.arange(len(counts) + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.ListArray.from_arrays(at, pa.array(first[new].astype(np.int32))),
             pa.ListArray.from_arrays(at, pa.array(ends.astype(np.int32)))], names=["key", "starts", "ends"])
