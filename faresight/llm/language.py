"""The languages of whole documents, as mixtures.

Every language is a distribution over letter trigrams.  A document is a
mixture of languages: expectation-maximisation estimates which share of its
words each language wrote.  Languages are let in one after another, the
likeliest first, as long as the likelihood gains more than a penalty for the
extra share, so a document gets no more languages than its text supports.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faresight.llm._tables import in_small_batches
from faresight.llm._bytes import flat, slices

# Labelled documents that each language is learned from, at most.
SAMPLE_DOCUMENTS = 2_000
UNDETERMINED = "und"

_SLOT_BITS = 10
_BUCKETS = 1 << 15
_ROUNDS = 6
_SMOOTHING = 0.1

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of trigram buckets, a column per language; ``even`` is
    that of a bucket if all buckets seen were equally likely."""

    languages: list[str]
    logs: np.ndarray
    even: float


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, where words start among
    them, and the text of each letter and word."""
    data, at = flat(pc.utf8_lower(texts.cast(pa.large_string())))
    letter = _LETTER[data]
    held = np.zeros(len(data) + 2, np.uint32)
    held[1:-1] = np.where(letter, data, 0)
    before, after = held[:-2].copy(), held[2:].copy()
    some = np.diff(at) > 0
    first = at[:-1][some]
    before[first] = after[at[1:][some] - 1] = 0  # no trigram reaches into another text
    gram = before << np.uint32(16) | held[1:-1] << np.uint32(8) | after
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    starts[first] = letter[first]
    place = np.flatnonzero(letter)
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))[place]
    bucket = (gram[place] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)
    words = np.flatnonzero(starts[place])
    return bucket, words, doc, doc[words]


def learn_languages(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``; rows without a
    language or text are left out).

    Of each language, the ``sample`` documents whose ids have the least hashes
    are read, whole; trigrams are counted on the cluster.
    """
    labelled = in_small_batches(labelled).where("lang is not null and text is not null").select("doc_id", "lang", "text")
    # Slots are ranges of hashes.  Those after the first ``sample`` documents of a
    # language hold none of its sample, so no task ranks all documents of a common one.
    chosen = labelled.select("doc_id", "lang").distinct().withColumn("slot", F.shiftright(F.xxhash64("doc_id"), 64 - _SLOT_BITS))
    earlier = Window.partitionBy("lang").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (chosen.groupBy("lang", "slot").agg(F.count("*").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where(F.col("before") < sample))
    chosen = chosen.join(F.broadcast(slots.select("lang", "slot")), ["lang", "slot"])
    for group in ["lang", "slot"], ["lang"]:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= sample).drop("rank")
    chosen = chosen.drop("slot")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                bucket, _, doc, _ = _trigrams(rows.column("text"))
                both, n = np.unique(doc * _BUCKETS + bucket, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("lang").take(pa.array(both // _BUCKETS)), pa.array((both % _BUCKETS).astype(np.int32)), pa.array(n)],
                    names=["lang", "bucket", "n"])

    # At most 32,768 rows a language come back.
    counts = (labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
              .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((_BUCKETS, len(languages)), _SMOOTHING)
    if languages:
        table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    seen = max(1, counts["bucket"].nunique())
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32), -float(np.log(seen)))


def mixtures(likely: np.ndarray, doc: np.ndarray, texts: int) -> np.ndarray:
    """Each text's shares of languages, from every word's likelihoods (relative
    to its likeliest language) and its text, in order.

    A text's shares don't depend on the other texts.  More languages are tried
    for it until no number of them could gain any more.
    """
    shares = np.zeros((texts, likely.shape[1]))
    if not len(doc):
        return shares
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    text, n = doc[first], np.diff(np.append(first, len(doc)))
    index = np.repeat(np.arange(len(first)), n)

    def fitted(own: np.ndarray, rounds: int) -> np.ndarray:
        for _ in range(rounds):
            part = likely * own[index]
            part /= part.sum(axis=1, keepdims=True)
            own = np.add.reduceat(part, first) / n[:, None]
        return own

    def fit(own: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.log((likely * own[index]).sum(axis=1) + 1e-30), first)

    every = fitted(np.full((len(first), likely.shape[1]), 1 / likely.shape[1], np.float32), _ROUNDS)
    order = np.argsort(-every, axis=1, kind="stable")
    # The likelihood is concave in the shares: its slopes at any shares limit
    # what it can reach.  The last term is for rounding.
    slopes = np.add.reduceat(likely / (likely * every[index]).sum(axis=1, keepdims=True), first) / n[:, None]
    limit = fit(every) + n * np.log(slopes.max(axis=1)) + 1e-3 * n
    value = np.full(len(first), -np.inf)
    for size in range(1, likely.shape[1] + 1):
        able = limit - size * np.log(n + 1) > value
        if not able.all():
            likely = likely[able[index]]
            text, n, every, order, limit, value = (x[able] for x in (text, n, every, order, limit, value))
            if not len(n):
                break
            first, index = np.cumsum(n) - n, np.repeat(np.arange(len(n)), n)
        allowed = np.zeros(every.shape, bool)
        np.put_along_axis(allowed, order[:, :size], True, axis=1)
        own = np.where(allowed, every + 1e-6, 0).astype(np.float32)
        own = fitted(own / own.sum(axis=1, keepdims=True), 0 if size == 1 else _ROUNDS // 2)
        now = fit(own) - size * np.log(n + 1)
        better = now > value
        shares[text[better]], value = own[better], np.where(better, now, value)
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, carry: bool = False) -> DataFrame:
    """The languages of every row in ``docs`` (``doc_id``, ``text``, any others).

    Returns ``doc_id``, ``lang_pred`` (the language with the largest share),
    ``score`` (that share), ``languages`` (all languages let in with their
    shares), ``unknown`` (the share of words that no language explains better
    than chance) and, to ``carry`` the documents on, ``text`` and ``row``, a
    struct of their other columns.  A text that is null or has no
    letters is ``und`` with score 0, and so is every text if nothing was learned.
    """
    names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                text = rows.column("text")
                shares, unknown = np.zeros((len(text), len(model.languages))), np.ones(len(text))
                bucket, words, _, doc = _trigrams(text)
                if len(words) and model.languages:
                    logs = np.add.reduceat(model.logs[bucket], words)
                    top = logs.max(axis=1)
                    # A word keeps some likelihood in every language, however long it is.
                    shares = mixtures(np.exp(np.maximum(logs - top[:, None], -60)), doc, len(text))
                    chance = top < model.even * np.diff(np.append(words, len(bucket)))
                    held = np.bincount(doc, minlength=len(text))
                    unknown = np.where(held > 0, np.bincount(doc, chance, len(text)) / np.maximum(held, 1), 1.0)
                letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                known = letters & (shares.sum(axis=1) > 0)
                best = np.where(known, shares.argmax(axis=1) if model.languages else 0, len(model.languages))
                score = np.where(known, shares.max(axis=1, initial=0), 0.0)
                which = np.where(known[:, None], shares, 0) > 0
                ends = pa.array(np.append(0, np.cumsum(which.sum(axis=1))).astype(np.int32))
                mixed = pa.MapArray.from_arrays(ends, names.take(pa.array(np.nonzero(which)[1])), pa.array(shares[which]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), names.take(pa.array(best)), pa.array(np.clip(score, 0, 1)), mixed,
                     pa.array(np.where(known, unknown, 1.0)), *rows.columns[1:][:2 * carry]],
                    names=["doc_id", "lang_pred", "score", "languages", "unknown", *["text", "row"][:2 * carry]])

    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    packed = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[rest][:carry])
    schema = StructType.fromDDL("doc_id long, lang_pred string, score double, languages map<string, double>, unknown double")
    return packed.mapInArrow(identify, StructType(schema.fields + packed.schema.fields[1:][:2 * carry]))
