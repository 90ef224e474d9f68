"""Encoding, token files, packing and length counts against the tokenizer itself."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from faresight.llm.encode import Encoder
from faresight.llm.lengths import context_limits, length_histogram, length_quantiles, tokens_within
from faresight.llm.packing import Limits, pack_documents, pack_examples
from faresight.llm.token_files import Codes, document_digests, encode_codes, read_token_file, write_token_file

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json")]
TEXTS = ["The cat sat.\nIt's 12 o'clock", None, "", "  two  spaces ", "the " * 3000, "Ünïcode – 中文", "same", "same"]


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, length int")


def _ids(file, texts):
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return [e.ids + [1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("file", FILES)
def test_pieces_give_the_same_ids(file):
    rng = random.Random(1)
    parts = ["a", "B", "é", "×", "İ", " ", "  ", "\n", "\n\n", "\t", "'", "'s", "don't", "12", ".", "..", "”", "中文", "ΑΣ.Α", "́",
             "<|endoftext|>", "\x85", "\u2003", "word", "_", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(20_000)] + TEXTS
    ids, at = Encoder(file, 1).encode(pa.array(texts))
    assert all(ids[a:b].tolist() == e for a, b, e in zip(at, at[1:], _ids(file, texts)))


def test_codes_give_any_token():
    ids = np.random.default_rng(2).choice([0, 7, 255, 256, 49_000, 70_000, 2**32 - 1], 3000).astype(np.uint32)
    codes = Codes(encode_codes(ids))
    assert (codes.read(0, 3000) == ids).all() and all(codes[k] == ids[k] for k in (0, 511, 512, 513, 2999))
    assert (codes.read(700, 1900) == ids[700:1900]).all() and len(Codes(encode_codes(ids[:0]))) == 0


def test_token_file_round_trip(spark, tmp_dir):
    import zlib

    write_token_file(_docs(spark, TEXTS), f"{tmp_dir}/t", FILES[0], 1)
    rows = sorted(tuple(r) for r in document_digests(read_token_file(spark, f"{tmp_dir}/t")).collect())
    start = 0
    for k, (row, ids) in enumerate(zip(rows, _ids(FILES[0], TEXTS), strict=True)):
        assert row == (k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    write_token_file(_docs(spark, []), f"{tmp_dir}/u", FILES[0], 1)
    assert document_digests(read_token_file(spark, f"{tmp_dir}/u")).count() == 0


def test_packing_keeps_every_token_within_the_limits(spark):
    texts = TEXTS + [" ".join(["word"] * n) for n in range(0, 900, 7)]
    limits = Limits(tokens=256, segments=4, loss_tokens=256)
    rows = pack_documents(_docs(spark, texts), FILES[1], 1, limits).collect()
    ids, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, own in enumerate(_ids(FILES[1], texts)):
        assert np.concatenate([ids[k][s] for s in sorted(ids[k])]).tolist() == own
    for pieces in sequences.values():
        pieces.sort()
        total = sum(n for _, n in pieces)
        assert len(pieces) <= 4 and total <= 256 and total & (total - 1) == 0
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]


def test_instruction_examples_stay_whole(spark):
    rng = random.Random(3)
    rows = [(k, [5] * n, min(n, rng.randint(0, 40))) for k, n in enumerate([rng.randint(0, 90) for _ in range(300)] + [500])]
    limits = Limits(tokens=128, segments=5, loss_tokens=48)
    found = pack_examples(spark.createDataFrame(rows, "doc_id long, ids array<int>, loss_tokens int"), limits).collect()
    assert sorted(r.doc_id for r in found) == [k for k, ids, _ in rows if ids]
    held = defaultdict(list)
    for r in found:
        held[r.sequence_id].append((r.length, rows[r.doc_id][2]))
    for own in held.values():
        assert len(own) == 1 or (sum(n for n, _ in own) <= 128 and len(own) <= 5 and sum(x for _, x in own) <= 48)


def test_context_limits_are_exact(spark):
    lengths = sorted(len(i) for i in _ids(FILES[1], TEXTS))
    limits = context_limits(length_histogram(_docs(spark, TEXTS), FILES[1], 1))
    for r in limits.collect():
        assert r.documents == lengths.count(r.length) and r.tokens_kept == sum(min(n, r.length) for n in lengths)
        assert r.documents_over == sum(n > r.length for n in lengths) and r.tokens_total == sum(lengths)
    for limit in (0, 2, 5, 1000, 10**6):
        assert tokens_within(limits, limit).first().tokens == sum(min(n, limit) for n in lengths)
    assert {r.share: r.length for r in length_quantiles(limits, [0.5, 1.0]).collect()} == {0.5: lengths[3], 1.0: lengths[-1]}
    assert context_limits(length_histogram(_docs(spark, []), FILES[1])).count() == 0
