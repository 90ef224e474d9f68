"""Token files that give any token without decoding its neighbours.

Ids are stored as directly addressable codes.  Level 0 holds the low eight
bits of every id and a bitmap that says which ids go on; level 1 holds the next
eight bits of those only, and so forth.  A directory with the number of set
bits before every 512th position turns "which entry of the next level is mine"
into one lookup and one count, so a token costs the same wherever it lies.

A token file is a Parquet table of segments.  Each segment holds the codes of
some whole documents, with their ids and lengths; ``part`` and ``segment``
order the segments, and with them the documents, by ascending ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm._bytes import slices
from faresight.llm._tables import in_small_batches, running_totals, sized, stored
from faresight.llm.encode import ENCODED_BYTES, encoder, ids_crc32

# A segment is closed by the document that brings it to this many tokens.
SEGMENT_TOKENS = 1 << 18
_BLOCK = 512

_SEGMENTS = "part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, codes binary"


def encode_codes(ids: np.ndarray) -> bytes:
    """Pack ids below 2**32.  Each level: its number of entries (8 bytes, little
    endian), entries, bitmap (whole blocks), directory; no entries end the codes."""
    ids, out = np.asarray(ids, np.uint32), []
    while len(ids):
        more = ids > 255
        bits = np.zeros(-(-len(ids) // _BLOCK) * _BLOCK, bool)
        bits[:len(ids)] = more
        before = np.cumsum(bits.reshape(-1, _BLOCK).sum(axis=1)) - bits.reshape(-1, _BLOCK).sum(axis=1)
        out += [len(ids).to_bytes(8, "little"), ids.astype(np.uint8).tobytes(),
                np.packbits(bits, bitorder="little").tobytes(), before.astype("<u8").tobytes()]
        ids = ids[more] >> 8
    return b"".join(out) + bytes(8)


class Codes:
    """Packed ids, read in place."""

    def __init__(self, data: bytes):
        self.levels, at = [], 0
        while size := int.from_bytes(data[at:at + 8], "little"):
            blocks = -(-size // _BLOCK)
            entries = np.frombuffer(data, np.uint8, size, at + 8)
            bitmap = np.frombuffer(data, np.uint8, blocks * _BLOCK // 8, at + 8 + size)
            directory = np.frombuffer(data, "<u8", blocks, at + 8 + size + blocks * _BLOCK // 8)
            self.levels.append((entries, bitmap, directory))
            at += 8 + size + blocks * (_BLOCK // 8 + 8)

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, position: int) -> int:
        """One id, by one lookup in each of its levels."""
        return int(self.read(position, position + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is outside of {len(self)} tokens")
        ids = np.zeros(stop - start, np.uint32)
        here = np.arange(stop - start)
        for level, (entries, bitmap, directory) in enumerate(self.levels):
            if start == stop:
                break
            ids[here] |= entries[start:stop].astype(np.uint32) << np.uint32(8 * level)
            block = start // _BLOCK
            bits = np.unpackbits(bitmap[block * _BLOCK // 8:-(-stop // 8)], bitorder="little").astype(bool)
            more = bits[start - block * _BLOCK:stop - block * _BLOCK]
            here = here[more]
            start = int(directory[block]) + int(bits[:start - block * _BLOCK].sum())
            stop = start + len(here)
        return ids


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None) -> None:
    """Encode the whole texts of ``docs`` (``doc_id``, ``text``) to a token file.

    Documents are ordered by ``doc_id``, null first, and rows that repeat an id
    follow each other.  A null text counts as empty and holds only ``end_id``.
    """
    (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .mapInArrow(lambda batches: _segments(batches, tokenizer, end_id), _SEGMENTS)
     .write.parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token file with ``start``, the number of tokens before each."""
    segments = spark.read.schema(_SEGMENTS).parquet(path)
    before = running_totals(segments.select("part", "segment", "n_tokens"), "part", "segment", "n_tokens")
    before = stored(before.select("part", "segment", F.col("before").alias("start")), "segment-starts")
    return segments.join(sized(before), ["part", "segment"])


def document_digests(segments: DataFrame) -> DataFrame:
    """Per document of a token file: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32``, from the stored codes."""
    return (in_small_batches(segments).select("start", "doc_ids", "doc_tokens", "codes")
            .mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _segments(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int | None) -> Iterator[pa.RecordBatch]:
    encode, part, number = encoder(tokenizer, end_id), TaskContext.get().partitionId(), 0
    docs, sizes, ids, held = [], [], [], 0

    def segment() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "part": part, "segment": number, "n_tokens": held, "doc_ids": docs, "doc_tokens": sizes,
            "codes": encode_codes(np.concatenate(ids))}], schema=_ARROW)

    for batch in batches:
        for rows in slices(batch, "text", ENCODED_BYTES):
            found, at = encode.encode(rows.column("text"))
            for k, doc in enumerate(rows.column("doc_id").to_pylist()):
                docs.append(doc)
                sizes.append(int(at[k + 1] - at[k]))
                ids.append(found[at[k]:at[k + 1]])
                held += sizes[-1]
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    docs, sizes, ids, held, number = [], [], [], 0, number + 1
    if docs:
        yield segment()


_ARROW = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("codes", pa.binary())])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, docs, sizes, data = (column[row].as_py() for column in batch.columns)
            ends = np.cumsum(sizes)
            codes = Codes(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes, pa.int64()),
                 pa.array([ids_crc32(codes.read(e - n, e)) for e, n in zip(ends.tolist(), sizes)], pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])
