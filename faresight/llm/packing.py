"""Packing of examples into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that
bear loss.  That makes packing a vector problem: an example's demands and a
sequence's free room are vectors, as shares of the limits, and the sequence
takes the fitting example whose demand has the largest dot product with its
free room.  It so prefers large examples that use what there is plenty of.

Each task packs the examples it reads, from a pool of bounded size, so packing
shuffles nothing and leaves at most one unfilled sequence a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm._bytes import slices
from faresight.llm._tables import in_small_batches
from faresight.llm.encode import encoder

# Examples among which the next one is chosen.
POOL = 2048
# Text bytes encoded at once: fewer than elsewhere, as the pool needs memory too.
_ENCODED_BYTES = 1 << 20
_SEQUENCES_A_BATCH = 256

_PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass(frozen=True)
class Piece:
    """A run of one document's ids, from ``start``; ``loss`` of them bear loss."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray
    loss: int


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int | None = None, limits: Limits = Limits()) -> DataFrame:
    """Encode and pack ``docs`` (``doc_id``, ``text``), cutting them freely.

    Returns a row per piece: ``doc_id``, ``start`` (its document's tokens before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence) and ``ids`` (little-endian unsigned 32-bit).  All tokens bear
    loss.  A null text counts as empty, and a document without any token has no
    piece.  Sequences are full, but for those that reach the limit of segments
    and the last one of a task: they are cut into powers of two, which need no
    padding.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = encoder(tokenizer, end_id)
        for batch in batches:
            for rows in slices(batch, "text", _ENCODED_BYTES):
                ids, at = encode.encode(rows.column("text"))
                for k, doc in enumerate(rows.column("doc_id").to_pylist()):
                    own = ids[at[k]:at[k + 1]]
                    for start in range(0, len(own), min(limits.tokens, limits.loss_tokens)):
                        # A copy, or a piece in the pool would keep the ids of its whole slice.
                        cut = own[start:start + min(limits.tokens, limits.loss_tokens)].copy()
                        yield Piece(doc, start, len(own), cut, len(cut))

    return (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(lambda batches: _rows(_packed(pieces(batches), limits, True)), _PIECES))


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack encoded examples (``doc_id``, ``ids`` array of int, ``loss_tokens``)
    whole, as instruction data needs it; the result is that of
    :func:`pack_documents`.  An example beyond a limit gets a sequence of its own."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc, ids, loss in zip(*(column.to_pylist() for column in batch.columns)):
                if ids:
                    yield Piece(doc, 0, len(ids), np.array(ids, "<u4"), loss or 0)

    return (in_small_batches(examples).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<long>").alias("ids"),
                            F.col("loss_tokens").cast("long").alias("loss_tokens"))
            .mapInArrow(lambda batches: _rows(_packed(pieces(batches), limits, False)), _PIECES))


def _packed(pieces: Iterator[Piece], limits: Limits, cut: bool) -> Iterator[list[Piece]]:
    """Sequences of pieces."""
    room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    pool: list[Piece] = []
    for piece in pieces:
        if cut and len(piece.ids) == limits.tokens and piece.loss <= limits.loss_tokens:
            yield [piece]
            continue
        pool.append(piece)
        if len(pool) >= 2 * POOL:
            pool = yield from _filled(pool, room, cut, POOL)
    yield from _filled(pool, room, cut, 0)


def _filled(pool: list[Piece], room: np.ndarray, cut: bool, keep: int) -> Iterator[list[Piece]]:
    """Fill sequences from the pool until ``keep`` pieces are left; return them."""
    # A row for each limit, as NumPy is faster along rows than across them.
    demand = np.ascontiguousarray((np.array([[len(p.ids), 1, p.loss] for p in pool], float).reshape(-1, 3) / room).T)
    left = np.ones(len(pool), bool)
    while (count := int(left.sum())) > keep:
        free, sequence = np.ones(3), []
        while count:
            fits = left & (demand <= free[:, None] + 1e-9).all(axis=0)
            best = int(np.argmax(np.where(fits, free @ demand, -1.0)))
            if fits[best]:
                sequence.append(pool[best])
                free = free - demand[:, best]
                left[best], count = False, count - 1
                continue
            gap = round(min(free[0] * room[0], free[2] * room[2]))
            if cut and gap > 0 and free[1] * room[1] > 0.5:  # every piece left is longer than the gap
                best = int(np.argmax(np.where(left, demand[0], -1.0)))
                head, pool[best] = _split(pool[best], gap)
                sequence.append(head)
                demand[:, best] = np.array([len(pool[best].ids), 1, pool[best].loss]) / room
            elif not sequence:
                best = int(np.argmax(left))
                sequence.append(pool[best])
                left[best] = False
            break
        yield from _powers_of_two(sequence, int(room[0])) if cut else [sequence]
    return [p for p, stays in zip(pool, left) if stays]


def _split(piece: Piece, size: int) -> tuple[Piece, Piece]:
    """Cut a piece whose ids all bear loss."""
    return (Piece(piece.doc_id, piece.start, piece.doc_tokens, piece.ids[:size], size),
            Piece(piece.doc_id, piece.start + size, piece.doc_tokens, piece.ids[size:], len(piece.ids) - size))


def _powers_of_two(sequence: list[Piece], full: int) -> Iterator[list[Piece]]:
    """The sequence if it is full, else the same pieces in shorter sequences."""
    total = sum(len(p.ids) for p in sequence)
    rest = sequence[::-1]
    while total:
        size = full if total >= full else 1 << (total.bit_length() - 1)
        part, held = [], 0
        while held < size:
            piece = rest.pop()
            if held + len(piece.ids) > size:
                piece, tail = _split(piece, size - held)
                rest.append(tail)
            part.append(piece)
            held += len(piece.ids)
        yield part
        total -= size


def _rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
    first, rows, number = TaskContext.get().partitionId() << 40, [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 6 + [pa.binary()])],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    for number, sequence in enumerate(sequences):
        offset = 0
        for p in sequence:
            rows.append((p.doc_id, p.start, len(p.ids), p.doc_tokens, first + number, offset, p.ids.astype("<u4").tobytes()))
            offset += len(p.ids)
        if number % _SEQUENCES_A_BATCH == _SEQUENCES_A_BATCH - 1:
            yield batch()
            rows = []
    if rows:
        yield batch()
