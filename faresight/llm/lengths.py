"""Token counts of a corpus for every context limit.

Documents are encoded once and counted by length.  The histogram is exact and
has one row for each length that occurs, however many documents there are;
sums over its tail answer how much of the corpus a context limit keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm._bytes import slices
from faresight.llm._tables import in_small_batches, running_totals, stored
from faresight.llm.encode import ENCODED_BYTES, encoder

# Lengths summed together before the sums are put in order.
_PART = 1024


def length_histogram(docs: DataFrame, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """``length`` and ``documents``: how many whole texts of ``docs`` (``text``)
    have that many tokens.  A null text counts as empty; ``end_id`` counts."""
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, end_id)
        for batch in batches:
            for rows in slices(batch, "text", ENCODED_BYTES):
                length, n = np.unique(np.diff(encode.encode(rows.column("text"))[1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(n)], names=["length", "documents"])

    return (in_small_batches(docs).select("text").mapInArrow(lengths, "length long, documents long")
            .groupBy("length").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps of a corpus.

    One row per length that occurs, taken as the limit: ``documents`` of that
    length, ``documents_up_to`` and ``documents_over`` it, ``tokens_up_to`` (in
    documents that fit), ``tokens_kept`` (if longer ones are cut at the limit)
    and ``tokens_total``.  Between two lengths that occur, ``tokens_kept`` grows
    by ``documents_over`` with each token of the limit.
    """
    counted = stored(histogram.withColumn("tokens", F.col("length") * F.col("documents"))
                     .withColumn("part", F.floor(F.col("length") / _PART)), "length-histogram")
    total = counted.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("tokens_total"))
    fewer = running_totals(counted.select("part", "length", "documents"), "part", "length", "documents")
    shorter = running_totals(counted.select("part", "length", "tokens"), "part", "length", "tokens")
    return (fewer.join(shorter.select("length", "tokens", F.col("before").alias("tokens_before")), "length")
            .crossJoin(F.broadcast(total))  # one row
            .select("length", "documents", (F.col("before") + F.col("documents")).alias("documents_up_to"),
                    (F.col("all_documents") - F.col("before") - F.col("documents")).alias("documents_over"),
                    (F.col("tokens_before") + F.col("tokens")).alias("tokens_up_to"), "tokens_total")
            .withColumn("tokens_kept", F.col("tokens_up_to") + F.col("documents_over") * F.col("length")))


def length_quantiles(limits: DataFrame, shares: list[float]) -> DataFrame:
    """The exact length that at least each ``share`` of documents stays within."""
    asked = limits.sparkSession.createDataFrame([(float(s),) for s in shares], "share double")
    count = F.col("documents_up_to") + F.col("documents_over")
    return (limits.join(F.broadcast(asked), F.col("documents_up_to") >= F.col("share") * count)
            .groupBy("share").agg(F.min("length").alias("length")))


def tokens_within(limits: DataFrame, limit: int) -> DataFrame:
    """Tokens of the corpus if every document is cut at ``limit``: one row, ``tokens``."""
    last = F.max_by(F.struct("tokens_kept", "documents_over", "length"), "length").alias("last")
    shortest = F.struct(F.lit(0).alias("tokens_kept"), F.sum("documents").alias("documents_over"), F.lit(0).alias("length"))
    below = limits.where(F.col("length") <= limit).agg(last)
    return (below.crossJoin(limits.agg(shortest.alias("none")))
            .select(F.coalesce(F.col("last.tokens_kept"), F.lit(0)).alias("kept"),
                    F.coalesce("last.documents_over", "none.documents_over", F.lit(0)).alias("over"),
                    F.coalesce(F.col("last.length"), F.lit(0)).alias("length"))
            .select((F.col("kept") + F.col("over") * (limit - F.col("length"))).alias("tokens")))
