"""Benchmark items against plain edit distances, long items, and passages that
very many documents share.  All texts are made up by the tests."""

from __future__ import annotations

import random

import pyarrow as pa

from faresight.llm import repeats
from faresight.llm._bytes import flat
from faresight.llm.decontaminate import EDITS, PART_BYTES, RECALL, Items, contaminations


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnoprst", k=rng.randint(2, 8))) for _ in range(n))


def _edited(rng, text, edits):
    chars = list(text)
    for place in rng.sample(range(1, len(chars) - 1), edits):
        chars[place] = rng.choice(["", "x", chars[place] + "y"])
    return "".join(chars)


def _least_distance(item: str, text: str) -> int:
    """The edits between ``item`` and the stretch of ``text`` nearest to it."""
    row = [0] * (len(text) + 1)
    for k, char in enumerate(item, 1):
        new = [k]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (char != other)))
        row = new
    return min(row)


def test_benchmark_items_like_plain_edit_distance(spark):
    rng = random.Random(21)
    items = [_words(rng, 12) for _ in range(6)]
    texts = [f"{_words(rng, 9)} {_edited(rng, items[k % 6], k // 6)} {_words(rng, 9)}" for k in range(48)]
    wanted = {(d, i): n for d, text in enumerate(texts) for i, item in enumerate(items)
              if (n := _least_distance(item, text)) <= int(EDITS * len(item))}
    assert 20 < len(wanted) < 48
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    rows = contaminations(docs, spark.createDataFrame(enumerate(items), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.distance for r in rows} == wanted


def test_long_benchmark_items(spark):
    rng = random.Random(22)
    longest, long = _words(rng, 180_000), _words(rng, 3_000)
    assert len(longest) > 1 << 20
    texts = [f"{_words(rng, 20)} {longest} {_words(rng, 20)}", longest[:len(longest) // 2], _words(rng, 180_000),
             f"{_words(rng, 20)} {_edited(rng, long, 300)} {_words(rng, 20)}", long[:9_000]]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    rows = contaminations(docs, spark.createDataFrame([(0, longest), (1, long)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 0), (3, 1)]
    assert [texts[0][r.start:r.end] == longest for r in rows if r.doc_id == 0] == [True]
    assert {0 < r.distance <= 300 for r in rows if r.doc_id == 3} == {True}


def test_tables_do_not_grow_with_the_longest_item():
    rng = random.Random(23)
    short, long = (Items([0], [_words(rng, n)], EDITS, RECALL) for n in (600, 12_000))
    assert len(short.owner) > 1 and short.part_sizes.max() <= PART_BYTES >= long.part_sizes.max()
    assert long.steps.nbytes <= long.walks * PART_BYTES * 256
    data, at = flat(pa.array(long.strings))
    part, start = long.windows(data, at)
    assert set(long.owner[part]) == {0} and long.candidates(data, part, start).any()


def test_very_common_passages_are_split_and_removed_alike(spark, monkeypatch):
    rng = random.Random(24)
    passage = _words(rng, 60)
    texts = [f"{_words(rng, 5)} {passage if k % 3 else ''} {_words(rng, 30)}" for k in range(120)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")

    def kept():
        rows = repeats.strip_repeats(docs, 100).select("row.doc_id", "kept", "n_removed").collect()
        return sorted((r.doc_id, bytes(r.kept), r.n_removed) for r in rows)

    whole = kept()
    assert all((removed >= len(passage)) == (doc % 3 > 0) for doc, _, removed in whole)
    monkeypatch.setattr(repeats, "_LEAST_COMMON", 3)
    assert kept() == whole
