"""How far the sources of a corpus differ in their vocabulary.

Documents belong to groups, one for each source of a language.  Every term that
is common in a language gets a smoothed share in each of its groups, and two
groups differ by the sum of the differences of these shares.

Groups are kept as sorted arrays of term ids and counts, and few terms occur in
any one group.  So a pair is priced from its arrays alone: terms of both, terms of
only one, and, in one step, the terms that neither has.  Large vocabularies are
cut into blocks of terms and many sources into buckets; a task gets the arrays of
two buckets for one block, so its memory doesn't grow with the corpus.

All shares are integers, in billionths, and exact up to 9e13 words in a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm._bytes import flat, slices
from faresight.llm._tables import in_small_batches, sized, stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
_SMOOTHING = 5

# Text bytes counted at once, terms in a block, sources in a bucket.
_COUNTED_BYTES = 1 << 21
_BLOCK = 1 << 16
_BUCKET = 16
_GALLOP = 256

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each group of ``docs`` (``text``, ``lang``, ``source``).

    Returns ``lang``, ``source``, ``term``, ``n`` and ``documents`` (that hold it).
    Terms are runs of ASCII letters, in lower case, and characters beyond ASCII.
    Null texts, languages and sources count as empty texts."""
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    return (in_small_batches(docs).select(*columns)
            .mapInArrow(_counted, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare every source with the other sources of its language, and with the language.

    Only terms in at least ``least_documents`` documents of a language count.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In the
    part ``pair``, ``item`` is another source and ``value`` its distance; in ``term``,
    ``item`` is a term that the source uses more than its language does, and
    ``value`` by how much, for the ``top_terms`` first.  The highest values come
    first, equal ones in order of ``item``."""
    counts = stored(term_counts(docs), "term-counts")
    common = (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
              .where(F.col("documents") >= least_documents).drop("documents"))
    common = stored(common, "common-terms")
    langs = stored(common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")), "term-languages")
    blocks = F.ceil(F.col("terms") / _BLOCK)
    # Ids count up within a block, which holds about as many terms as planned.
    common = (common.join(sized(langs), "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks))
              .repartition("lang", "block").withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term"))))
    kept = stored(counts.select("lang", "source", "term", "n").join(common, ["lang", "term"]), "kept-terms")

    found = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = (found.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs.select("lang", "terms"), "lang", "left").fillna(0, ["total", "terms"]))
    groups = stored(groups, "term-groups")
    return _ranked(_terms(kept, groups), "term").where(F.col("rank") <= top_terms).unionByName(_ranked(_pairs(kept, groups), "pair"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10**9 * (n + 5) / (total + 5 * terms))``, in two steps so that no product leaves 64 bits."""
    whole, held = F.greatest(total + _SMOOTHING * terms, F.lit(1)), (n + _SMOOTHING) * 100_000
    return 1 + F.call_function("div", held, whole) * 10_000 + F.call_function("div", held % whole * 10_000, whole)


def _ranked(values: DataFrame, part: str) -> DataFrame:
    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(place).alias("rank"))


def _terms(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms that each group uses more than its language does."""
    own = _share(F.col("n"), F.col("total"), F.col("terms"))
    all_ = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    return (kept.join(groups.select("lang", "source", "total"), ["lang", "source"])
            .select("lang", "source", F.col("term").alias("item"), (own - all_).alias("value")).where("value > 0"))


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of every source from every other one of its language."""
    entry = F.struct(F.col("id"), _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"))
    arrays = (kept.join(groups.select("lang", "source", "total"), ["lang", "source"])
              .groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(entry)).alias("held")))
    buckets = groups.groupBy("lang").agg(F.ceil(F.count("*") / _BUCKET).alias("buckets"))
    last = F.greatest(F.ceil(F.col("terms") / _BLOCK), F.lit(1)) - 1
    own, other = F.col("bucket"), F.col("other")
    dealt = (groups.join(buckets, "lang").withColumn("none", _share(F.lit(0), F.col("total"), F.col("terms")))
             .withColumn("bucket", F.pmod(F.xxhash64("source"), F.col("buckets")))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
             .join(arrays, ["lang", "source", "block"], "left")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)))
             .select("lang", "block", F.least(own, other).alias("left"), F.greatest(own, other).alias("right"), "bucket",
                     "source", "none", "terms", "held"))
    priced = (in_small_batches(dealt).groupBy("lang", "block", "left", "right")
              .applyInArrow(_priced, "lang string, a string, b string, priced long, met long, apart long, terms long"))
    totals = (priced.groupBy("lang", "a", "b")
              .agg(F.sum("priced").alias("priced"), F.sum("met").alias("met"), F.max("apart").alias("apart"), F.max("terms").alias("terms"))
              .withColumn("value", F.col("priced") + (F.col("terms") - F.col("met")) * F.col("apart")))
    return totals.select("lang", F.inline(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item"), F.col("value")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item"), F.col("value")))))


def _places(few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Where each of ``few`` ascending ids belongs among ``many``: steps of double
    length find the stretch that the next ids lie in, and bisection their places."""
    places, low = [], 0
    for start in range(0, len(few), _GALLOP):
        wanted, step = few[start:start + _GALLOP], _GALLOP
        while low + step < len(many) and many[low + step] < wanted[-1]:
            step *= 2
        places.append(low + np.searchsorted(many[low:low + step + 1], wanted))
        low = int(places[-1][-1])
    return np.concatenate(places) if places else np.zeros(0, np.int64)


def _distance(a: tuple, b: tuple) -> tuple[int, int]:
    """The summed differences over the terms of two groups (ids, shares, share of
    an absent term), and how many terms these are."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    place = _places(a[0], b[0])
    both = np.append(b[0], -1)[place] == a[0]
    alone = np.ones(len(b[0]), bool)
    alone[place[both]] = False
    total = (np.abs(a[1][both] - b[1][place[both]]).sum() + np.abs(a[1][~both] - b[2]).sum() + np.abs(b[1][alone] - a[2]).sum())
    return int(total), len(a[0]) + int(alone.sum())


def _priced(key: tuple, rows: pa.Table) -> pa.Table:
    """All pairs of a source in one bucket with a source in the other, over one block of terms."""
    lang, _, left, right = (k.as_py() for k in key)
    rows = rows.sort_by("source")
    held = rows.column("held").combine_chunks()
    at = np.append(0, np.cumsum(pc.fill_null(held.value_lengths(), 0).to_numpy()))
    ids, shares = (held.flatten().field(name).to_numpy() for name in ("id", "share"))
    names, buckets, none, terms = (rows.column(c).to_pylist() for c in ("source", "bucket", "none", "terms"))
    groups = [(ids[s:e], shares[s:e], n) for s, e, n in zip(at[:-1], at[1:], none)]
    found = []
    for a in range(len(groups)):
        for b in range(a + 1, len(groups)):
            if left == right or buckets[a] != buckets[b]:
                found.append((lang, names[a], names[b], *_distance(groups[a], groups[b]), abs(none[a] - none[b]), terms[a]))
    kinds = [pa.string()] * 3 + [pa.int64()] * 4
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*found) if found else [[]] * 7, kinds)],
                    names=["lang", "a", "b", "priced", "met", "apart", "terms"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text", _COUNTED_BYTES):
            data, at = flat(rows.column("text"))
            data = _LOWER[data]
            letter = _LETTER[data]
            begins = letter.copy()
            begins[1:] &= ~letter[:-1]
            first = at[:-1][np.diff(at) > 0]
            begins[first] = letter[first]  # terms don't run on into the next text
            starts = np.flatnonzero(begins)
            if not len(starts):
                continue
            # Letters alone, put together, are the terms in a row.
            ends = np.append(0, np.cumsum(letter))
            words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(ends[starts], ends[-1])),
                                                     pa.py_buffer(data[letter])).dictionary_encode()
            size = len(words.dictionary)
            doc = np.searchsorted(at, starts, "right") - 1
            held, n = np.unique(doc * size + words.indices.to_numpy(), return_counts=True)
            pair = pa.StructArray.from_arrays([rows.column("lang"), rows.column("source")], names=["lang", "source"])
            names, group = np.unique([f"{len(p['lang'])}:{p['lang']}{p['source']}" for p in pair.to_pylist()], return_inverse=True)
            some = np.zeros(len(names), np.int64)
            some[group] = np.arange(len(group))  # a row of each group
            key, place = np.unique(group[held // size] * size + held % size, return_inverse=True)
            of = pa.array(some[key // size])
            yield pa.RecordBatch.from_arrays(
                [rows.column("lang").take(of), rows.column("source").take(of), words.dictionary.take(pa.array(key % size)).cast(pa.string()),
                 pa.array(np.bincount(place, n).astype(np.int64)), pa.array(np.bincount(place))],
                names=["lang", "source", "term", "n", "documents"])
