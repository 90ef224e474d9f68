"""Documents that share most of their word n-grams.

Texts are sets of n-grams of ``n`` words; two are linked if the Jaccard
similarity of their full sets reaches a threshold.

1. Texts with equal sets form one *variant*, so copies are compared once.
2. MinHash signatures are cut into bands, and variants that agree on a band
   meet in a bucket.  Band and row counts follow from the recall wanted.
3. In each bucket, pairs whose signatures can't belong to similar sets are
   ruled out; the others connect variants to *clusters*.  A cluster holds all
   links of its variants, so each full set travels once, to its cluster.
4. The full sets of a cluster are compared.  Tasks return counts of links and
   a spanning forest, never the pairs.

Large buckets and clusters are dealt out in blocks, and each pair of blocks is
compared on its own: no group has to fit into one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm._bytes import SubstringHashes, flat, mix, slices
from faresight.llm._tables import in_small_batches, sized, stored
from faresight.llm.components import connected_components

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 128
# Variants of a block; two blocks are compared at once.
BLOCK = 256
# How far below the threshold a signature may put a similar pair, in standard deviations.
_DEVIATIONS = 5

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def bands_and_rows(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The bands and the hashes in each that find a pair at ``threshold`` with
    probability ``recall``.  Longer bands have fewer false candidates, so the
    longest that ``max_hashes`` allow are taken."""
    best = None
    for rows in range(1, max_hashes + 1):
        hit = threshold ** rows
        bands = 1 if hit >= recall else math.ceil(math.log(1 - recall) / math.log(1 - hit))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"recall {recall} at {threshold} needs more than {max_hashes} hashes")
    return best


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's distinct word n-grams, ascending, and where each
    text's begin.  Words are runs of letters, digits and characters beyond
    ASCII, in lower case; a text with fewer than ``words`` words is one n-gram."""
    data, at = flat(pc.utf8_lower(texts.cast(pa.large_string())))
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _WORD[data]
    edge = np.diff(inside)
    edge_at = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    edge_at = np.unique(edge_at[(inside[edge_at] == 1) & (inside[edge_at + 1] == 1)])  # words that meet at a text's end
    starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), edge_at]))
    ends = np.sort(np.concatenate([np.flatnonzero(edge == -1), edge_at]))
    word = SubstringHashes(data).of(starts, ends)
    first = np.searchsorted(starts, at)
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    gram, last = np.zeros(len(word), np.uint64), first[1:][doc]
    place = np.arange(len(word))
    for k in range(words):
        there = place + k < last
        gram[there] = mix(gram[there] + word[place[there] + k] + np.uint64(k))
    whole = (place + words <= last) | (place == first[:-1][doc])
    gram, doc = gram[whole], doc[whole]
    order = np.lexsort((gram, doc))
    gram, doc = gram[order], doc[order]
    new = np.append(True, (gram[1:] != gram[:-1]) | (doc[1:] != doc[:-1]))[:len(gram)]
    gram, doc = gram[new], doc[new]
    return gram, np.searchsorted(doc, np.arange(len(counts) + 1))


def _names(gram: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit names of each set that isn't empty; equal sets have equal names."""
    return [np.add.reduceat(mix(gram + np.uint64(s)), at).view(np.int64) if len(at) else np.zeros(0, np.int64) for s in (1, 2)]


def _signatures(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Each text's names, band hashes and sketch, a byte of every MinHash; null without words."""
    seeds = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, bands * rows, dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        for part in slices(batch, "text"):
            gram, at = shingles(part.column("text"), words)
            full = np.flatnonzero(np.diff(at))
            band = np.zeros((len(full), bands), np.uint64)
            sketch = np.zeros((len(full), len(seeds)), np.uint8)
            for k, seed in enumerate(seeds if len(full) else []):
                least = mix(np.minimum.reduceat((gram ^ seed) * seed, at[full]))
                band[:, k // rows] = mix(band[:, k // rows] + least)
                sketch[:, k] = least.astype(np.uint8)
            place = np.full(len(at) - 1, -1)
            place[full] = np.arange(len(full))
            place = pa.array(place, mask=place < 0)
            columns = [*map(pa.array, _names(gram, at[full])),
                       pa.FixedSizeListArray.from_arrays(pa.array(band.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64())),
                       pa.array([row.tobytes() for row in sketch], pa.binary())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(c.take(place) for c in columns)],
                                             names=["doc_id", "name_a", "name_b", "bands", "sketch"])


def near_duplicate_classes(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD,
                           recall: float = RECALL) -> DataFrame:
    """The class of near duplicates of every document in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``class_id`` (the least ``doc_id`` among the documents
    connected by links) and ``links`` (how many other documents it is linked to
    directly, copies included), a row per input row.  A text without words, null
    included, is linked to nothing and its own class.  Rows that repeat an id are
    documents of their own.  A null id stays null, and a class of null ids only
    has a null ``class_id``.
    """
    bands, rows = bands_and_rows(threshold, recall)
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(lambda batches: _signatures(batches, words, bands, rows),
                                    "doc_id long, name_a long, name_b long, bands array<long>, sketch binary"), "near-signatures")
    names = ["name_a", "name_b"]
    with_words = signed.where("name_a is not null")
    variants = (with_words.groupBy(*names).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
                .withColumn("variant", F.monotonically_increasing_id()))
    variants = stored(variants, "near-variants")
    clusters = connected_components(_candidates(with_words, variants, bands * rows, threshold))

    wanted = stored(variants.join(clusters, F.col("variant") == F.col("node")).select(*names, "variant", "copies", "first_id", "component"),
                    "near-wanted")
    holders = stored(wanted.select(F.col("first_id").alias("doc_id")).distinct(), "near-holders")
    texts = docs.alias("d").join(sized(holders).alias("h"), F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")), "left_semi")
    sets = (texts.select("text").mapInArrow(lambda batches: _sets(batches, words), "name_a long, name_b long, grams array<long>")
            .join(wanted.drop("first_id"), names))
    compared = stored(_dealt(sets, wanted, ["component"]).select("component", "low", "high", "block", "variant", "copies", "grams")
                      .mapInArrow(lambda batches: _links(batches, threshold), "variant long, links long, partner long"), "near-links")

    classes = connected_components(compared.select(F.col("variant").alias("a"), F.col("partner").alias("b")))
    links = compared.groupBy("variant").agg(F.sum("links").alias("links"))
    members = stored(variants.join(classes, F.col("variant") == F.col("node"), "left").join(links, "variant", "left")
                     .select(*names, "first_id", F.coalesce("component", "variant").alias("class"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "near-members")
    least = members.groupBy("class").agg(F.min("first_id").alias("class_id"))
    alone = signed.where("name_a is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return (with_words.select("doc_id", *names).join(members.join(least, "class").select(*names, "class_id", "links"), names)
            .select("doc_id", "class_id", "links").unionByName(alone))


def _dealt(rows: DataFrame, counted: DataFrame, group: list[str]) -> DataFrame:
    """Deal the variants of every group into blocks, repeat them for each pair of
    blocks, and bring each pair together, in order."""
    blocks = counted.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("variant"), F.col("blocks"))
    dealt = (rows.join(blocks, group).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    pair = [*group, "low", "high"]
    return dealt.repartition(*pair).sortWithinPartitions(*pair, "variant")


def _candidates(signed: DataFrame, variants: DataFrame, hashes: int, threshold: float) -> DataFrame:
    """Edges ``a``, ``b`` that connect all variants which share a band and may be similar."""
    names, bucket = ["name_a", "name_b"], ["band", "hash"]
    lone = (signed.select(*names, "bands", "sketch").dropDuplicates(names)
            .join(variants.select(*names, "variant"), names).select("variant", "bands", "sketch"))
    lone = stored(lone, "near-sketches")
    spread = lone.select("variant", F.posexplode("bands").alias("band", "hash"))
    shared = spread.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1").select(*bucket)
    met = stored(spread.join(shared, bucket), "near-buckets")
    least = threshold - _DEVIATIONS * math.sqrt(threshold * (1 - threshold) / hashes)
    return (_dealt(met.join(lone.select("variant", "sketch"), "variant"), met, bucket)
            .select(*bucket, "low", "high", "variant", "sketch")
            .mapInArrow(lambda batches: _alike(batches, least), "a long, b long"))


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Whole groups of rows that agree in the first ``keys`` columns, many at a
    time; the rows come in order."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([c.to_numpy() for c in batch.columns[:keys]])
        new = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        if held and any(held[-1].column(k)[-1].as_py() != key[k, 0] for k in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        if len(new):
            yield pa.Table.from_batches([*held, batch.slice(0, new[-1])])
            held = []
        held.append(batch.slice(new[-1] if len(new) else 0))
    if held:
        yield pa.Table.from_batches(held)


def _starts(table: pa.Table, keys: int) -> np.ndarray:
    """Where each group of rows begins, with the end of the last one."""
    key = np.stack([c.to_numpy() for c in table.columns[:keys]])
    return np.concatenate([[0], np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1, [table.num_rows]])


def _alike(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Connect the rows of each bucket whose sketches agree in a share ``least`` of bytes."""
    for table in _groups(batches, 4):
        variant = table.column("variant").to_numpy()
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(variant), -1)
        starts = _starts(table, 4)
        ends = np.repeat(starts[1:], np.diff(starts))
        label, row, shift = np.arange(len(variant)), np.arange(len(variant)), 1
        pairs = []
        while len(row := row[row + shift < ends[row]]):
            for some in np.array_split(row, -(-len(row) // 65536)):
                alike = some[(sketch[some] == sketch[some + shift]).mean(axis=1) >= least]
                pairs.append(np.stack([alike, alike + shift]))
            shift += 1
        if pairs:
            low, high = np.concatenate(pairs, axis=1)
            while (label[low] != label[high]).any():
                both = np.minimum(label[low], label[high])
                np.minimum.at(label, low, both)
                np.minimum.at(label, high, both)
        tied = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays([pa.array(variant[tied]), pa.array(variant[label[tied]])], names=["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            gram, at = shingles(part.column("text"), words)
            full = at[:-1][np.diff(at) > 0]
            lists = pa.ListArray.from_arrays(pa.array(np.append(full, len(gram)).astype(np.int32)), pa.array(gram.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*map(pa.array, _names(gram, full)), lists], names=["name_a", "name_b", "grams"])


def _links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Per variant and pair of blocks: the documents it is linked to, and the
    first variant that links connect it with there."""
    for table in _groups(batches, 3):
        starts, out = _starts(table, 3), []
        low, high, block, variant, copies = (table.column(c).to_numpy() for c in ("low", "high", "block", "variant", "copies"))
        grams = table.column("grams").combine_chunks()
        grams = grams.chunk(0) if isinstance(grams, pa.ChunkedArray) else grams
        for start, end in zip(starts, starts[1:]):
            # A row that repeats a document brings its variant again.
            rows = start + np.unique(variant[start:end], return_index=True)[1]
            linked = _similar([grams[int(r)].values.to_numpy() for r in rows], threshold)
            if low[start] != high[start]:
                linked &= block[rows][:, None] != block[rows]
            np.fill_diagonal(linked, False)
            label = np.arange(len(rows))
            while True:
                near = np.minimum(label, np.where(linked, label, len(rows)).min(axis=1))
                if (near == label).all():
                    break
                label = near
            out.append((variant[rows], linked @ copies[rows], variant[rows][label]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["variant", "links", "partner"])


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each two sets reach the threshold, from the exact sizes of their intersections."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    held, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[number] > 1
    owner, number = owner[shared], (np.cumsum(times > 1) - 1)[number[shared]]
    common = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    width = 4096
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], number[a:b] - first] = 1
        common += has @ has.T
    return common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
