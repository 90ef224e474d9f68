"""Operators on whole documents against brute-force versions.  All texts are
made up by the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from faresight.llm.components import connected_components
from faresight.llm.decontaminate import contaminations
from faresight.llm.language import identify_languages, learn_languages, mixtures
from faresight.llm.near_duplicates import bands_and_rows, near_duplicate_classes
from faresight.llm.neighbours import build_index, search
from faresight.llm.queries import document_languages
from faresight.llm.repeats import strip_repeats
from faresight.llm.stages import in_known_languages, one_of_each, without_benchmarks, without_repeats

SCHEMA = "doc_id long, text string, lang string, key string"


def _words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def _docs(spark, texts, lang=None):
    return spark.createDataFrame([(k, t, lang, "x") for k, t in enumerate(texts)], SCHEMA)


def test_repeated_passages(spark):
    rng = random.Random(1)
    passage, other = _words(rng, 60), _words(rng, 30)
    texts = [None, "", "a" * 150, passage, _words(rng, 9) + passage + _words(rng, 9), passage[:250] + other, other * 3,
             _words(rng, 70), "é" * 80, passage[100:330] + _words(rng, 5)] + [_words(rng, 40)] * 2
    size = 100
    seen = Counter(d[p:p + size] for t in texts for d in [(t or "").encode()] for p in range(len(d) - size + 1))
    rows = strip_repeats(_docs(spark, texts), size).select("row.doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert len(rows) == len(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - size + 1):
            if seen[data[p:p + size]] > 1:
                gone[p:p + size] = b"\1" * size
        assert bytes(r.kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]))
    assert strip_repeats(_docs(spark, [])).count() == 0


def test_near_duplicates(spark):
    rng = random.Random(2)
    texts: list = [None, "", "...", "one two", "One, two!", "one two three"]
    for _ in range(12):
        base = _words(rng, 120).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "zz"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall("[a-z0-9]+", (t or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    linked = [[a != b and bool(x) and len(x & y) >= 0.8 * len(x | y) for b, y in enumerate(sets)] for a, x in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[a]] + [label[b] for b, x in enumerate(linked[a]) if x]) for a in range(len(texts))]
    found = near_duplicate_classes(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in found} == {k: (label[k], sum(linked[k])) for k in range(len(texts))}
    assert near_duplicate_classes(_docs(spark, [])).count() == 0
    bands, rows = bands_and_rows(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_components(spark):
    rng = random.Random(3)
    edges = [(k, k + 1) for k in range(40)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)] + [(7, 7)]
    label = {v: v for e in edges for v in e if e[0] != e[1]}
    for _ in label:
        for a, b in edges:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == label and len(found) == len(label)


def test_benchmark_items_with_edits(spark):
    rng = random.Random(4)
    items = [_words(rng, 30, "abcdefghijklmnoprst") for _ in range(40)]
    texts, wanted = [None, ""], set()
    for k, item in enumerate(items * 5):
        copy = list(item)
        for _ in range(int(0.06 * len(item)) if k % 5 else 0):
            copy[rng.randrange(len(copy))] = rng.choice("xyz")
        wanted.add((len(texts), k % 40))
        texts.append(f"{_words(rng, 50)}. {''.join(copy).upper()}\n{_words(rng, 50)}")
    texts += [_words(rng, 200) for _ in range(50)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "short")], "item_id long, text string")
    rows = contaminations(_docs(spark, texts), benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert found <= wanted and len(found) >= 0.98 * len(wanted)
    assert all(texts[r.doc_id][r.start:r.end].lower()[:4] == items[r.item_id][:4] for r in rows if r.distance == 0)
    assert contaminations(_docs(spark, texts), benchmark.limit(0)).count() == 0
    assert without_benchmarks(_docs(spark, texts), benchmark).count() == len(texts) - len({d for d, _ in found})


def test_benchmark_items_in_capitals(spark):
    rng = random.Random(8)
    items = [_words(rng, 30, letters) for letters in ("aàbcçdeéèêo", "абвгдежзий", "αβγδέςσήο", "aıißğşeöü", "aⱥbcdẞef")]
    texts = [f"ȺİÉ {_words(rng, 20)}: {item.upper()}. Ⱥİ" for item in items] + [item.upper() for item in items]
    rows = contaminations(_docs(spark, texts), spark.createDataFrame(enumerate(items), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in rows) == [(k, k % 5, 0) for k in range(10)]
    assert all(texts[r.doc_id].encode()[r.start:r.end].decode() == items[r.item_id].upper() for r in rows)


def test_short_benchmark_items(spark):
    items = ["What is 2 + 2?", "Où est Élise?", "Blue", "blue!", "?!", "Is it so", "中国的首都是哪里"]
    texts = ["Q: WHAT IS 2+2? A: 4", "what is 2 + 25", "somewhat is 2 2", "what is 2", "2", "(où est élise)", "The sky is blue.\nSo is it", "Sky:\n - Blue.\n\nSea",
             "blue", "blue\nsky blue", None, "", "is it", "so", "Is it so? Is it so?", "one\r\n中国的首都是哪里\r\ntwo", "\nblue sky", "what is 2\n2"]
    wanted = {(0, 0), (5, 1), (7, 2), (7, 3), (8, 2), (8, 3), (9, 2), (9, 3), (14, 5), (15, 6), (17, 0)}
    for more in ([], ["a long item " * 9]):
        rows = contaminations(_docs(spark, texts).coalesce(1), spark.createDataFrame(enumerate(items + more), "item_id long, text string")).collect()
        assert sorted((r.doc_id, r.item_id) for r in rows) == sorted(wanted) and {r.distance for r in rows} == {0}
        assert {texts[7].encode()[r.start:r.end] for r in rows if r.doc_id == 7} == {b"Blue"}


def test_languages(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdefgh", "bb": "hijklmno", "cc": "opqrstéu"}
    rows = [(k, _words(rng, 60, letters[lang]), lang, "x") for k, lang in enumerate(list(letters) * 30)]
    model = learn_languages(spark.createDataFrame(rows, SCHEMA))
    asked = _docs(spark, [_words(rng, 40, letters["bb"]), None, "", "12 -- 3", _words(rng, 60, letters["aa"]) + " " + _words(rng, 30, letters["cc"]),
                          _words(rng, 50, "vwxyz")])
    found = {r.doc_id: r for r in identify_languages(asked, model).collect()}
    assert found[0].lang_pred == "bb" and found[0].score > 0.95 and list(found[0].languages) == ["bb"]
    assert {(found[k].lang_pred, found[k].score) for k in (1, 2, 3)} == {("und", 0.0)}
    assert set(found[4].languages) == {"aa", "cc"} and abs(found[4].languages["aa"] - 2 / 3) < 0.05
    assert found[5].unknown > 0.9 > 0.1 > found[0].unknown
    nothing = learn_languages(asked)
    assert {r.lang_pred for r in identify_languages(asked, nothing).collect()} == {"und"}
    mixed = spark.createDataFrame([*rows, (900, "123", "aa", "x"), (901, _words(rng, 50, "vwxyz"), None, "x")], SCHEMA)
    assert in_known_languages(mixed).count() == len(rows)


def test_languages_do_not_depend_on_other_texts(spark):
    rng = random.Random(10)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}
    rows = [(k, _words(rng, 60, letters[lang]), lang, "x") for k, lang in enumerate(list(letters) * 20)]
    model = learn_languages(spark.createDataFrame(rows, SCHEMA))
    asked = _docs(spark, [_words(rng, 5, "".join(letters.values())) for _ in range(40)])
    together, alone = ({r.doc_id: r[1:] for r in identify_languages(asked.repartition(n, "doc_id"), model).collect()} for n in (1, 40))
    assert together == alone

    likely = np.random.default_rng(11).uniform(size=(20_000, 6)).astype(np.float32) ** 12
    likely /= likely.max(axis=1, keepdims=True)
    doc = np.repeat(np.arange(500), 40)
    shares = mixtures(likely, doc, 500)
    assert all((mixtures(likely[doc == k], doc[doc == k] * 0, 1) == shares[k]).all() for k in range(500))


def test_vector_search(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[500:900] = vectors[500]  # a common vector
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(9000, None, ""), (9001, [0.0] * 16, ""), (9002, [float("nan")] * 16, ""), (9003, [None] + [1.0] * 15, ""), (None, [1.0] * 16, ""), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string")
    found = defaultdict(list)
    for r in search(build_index(table, 1000), table.where("vec_id % 50 = 0"), 10).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    hits = 0
    for query in range(0, 3000, 50):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(3000), -score.round(9)))[:10]
        own = sorted(found[query])
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(abs(s - score[v]) < 1e-9 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 600
    assert search(build_index(table.limit(0)), table.limit(0), 10).count() == 0


def test_vector_search_among_very_different_lengths(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(6000, 24))
    vectors[:3] *= 1e4
    vectors[3:6] *= 1e25
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(100, (abs(vectors[100]) * 1e6).tolist())]  # the lesser one counts
    vectors[100] = min(rows[100][1], rows[-1][1])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in search(build_index(table), table.where("vec_id % 60 = 7"), 20).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for query in range(7, 6000, 60):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(found[query] & set(np.argsort(-score)[:20].tolist()))
    assert hits >= 0.9 * 20 * 100


def test_steps_keep_columns_and_take_odd_rows(spark):
    rng = random.Random(7)
    text, passage = _words(rng, 100), _words(rng, 90)
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (2, text + " more", "en", "b"), (None, text, None, "c"), (None, None, None, None),
            (3, _words(rng, 30) + passage, "en", "d"), (4, passage + _words(rng, 30), "en", "e")]
    docs = spark.createDataFrame(rows, SCHEMA)
    once = one_of_each(docs)
    assert once.columns == docs.columns and once.count() == 4
    kept = without_repeats(once)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {3, 4}
    assert all(len(r.text) < 300 for r in kept.where("doc_id in (3, 4)").collect())


def test_shared_passages_of_fifty_short_words_go(spark):
    rng = random.Random(8)
    passage = " ".join("".join(rng.choices("abcdefgh", k=4 + k % 2)) for k in range(51))
    assert len(passage) < 300
    texts = [_words(rng, 40) + f" {passage} " + _words(rng, 40) for _ in range(3)] + [_words(rng, 80)]
    kept = {r.doc_id: r.text for r in without_repeats(_docs(spark, texts)).collect()}
    assert kept[3] == texts[3]
    assert all(passage[:40] not in kept[k] and passage[-40:] not in kept[k] and kept[k].startswith(texts[k][:60]) for k in range(3))


def test_languages_are_learned_from_the_least_hashes(spark):
    """With more documents than the sample, the model equals one of exactly the sampled ones."""
    rng = random.Random(12)
    letters = {"aa": "abcdefgh", "bb": "efghijkl"}
    rows = [(k, _words(rng, 20, letters[lang]), lang, "x") for k, lang in enumerate(["aa"] * 900 + ["bb"] * 30)]
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA)
    order = [r.doc_id for r in docs.selectExpr("doc_id", "xxhash64(doc_id) h").distinct().orderBy("h").collect()]
    sampled = [k for k in order if k < 900][:50] + list(range(900, 930))
    twice = [rows[0]] * (0 in sampled)
    model, wanted = learn_languages(docs, 50), learn_languages(spark.createDataFrame([rows[k] for k in sampled] + twice, SCHEMA))
    assert model.languages == wanted.languages == ["aa", "bb"] and np.array_equal(model.logs, wanted.logs)


def test_mixtures_equal_a_plain_search(spark):
    """Expectation-maximisation and the penalised choice, against a fine grid of shares."""
    rng = np.random.default_rng(13)
    grid = np.array([(a, b, 20 - a - b) for a in range(21) for b in range(21 - a)]) / 20
    for k in range(30):
        true = [(1, 0, 0), (0.5, 0.5, 0), (0.4, 0.3, 0.3)][k % 3]
        wrote = rng.choice(3, 300, p=true)
        likely = np.full((300, 3), 0.02, np.float32)
        likely[np.arange(300), wrote] = 1
        value = np.log(likely @ grid.T + 1e-30).sum(axis=0) - (grid > 0).sum(axis=1) * np.log(301)
        best, own = grid[value.argmax()], mixtures(likely, np.zeros(300, int), 1)[0]
        assert ((own > 0) == (best > 0)).all() and np.abs(own - best).max() < 0.06


def test_held_out_documents_teach_nothing(spark, tmp_dir):
    """A language that only held-out documents are labelled with is never predicted."""
    rng = random.Random(14)
    held = {k for k in range(120) if zlib.crc32(str(k).encode()) % 4 == 2}
    rows = [(k, _words(rng, 40, "opqrstuv" if k in held else "abcdefgh"), "bb" if k in held else "aa", "x") for k in range(120)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    found = document_languages(spark, tmp_dir).collect()
    assert {r.doc_id for r in found if r.held_out} == held and len(found) == 120
    assert {r.lang_pred for r in found} == {"aa"}
