"""Manifest proofs and source differences against plain versions.  All rows are
made up by the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from faresight.llm.divergence import _places, source_divergence
from faresight.llm.manifest import folded, prove_rows, row_digest, siblings


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves):
    """The top node, and the siblings of each leaf level by level."""
    nodes, beside = [(leaf, [k]) for k, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, own) in enumerate(run):
                for leaf in own:
                    beside[leaf].append("".join(d for j, (d, _) in enumerate(run) if j != k))
        nodes = [(_hash("".join(d for d, _ in run)), [leaf for _, own in run for leaf in own]) for run in runs]
    return nodes[0][0], beside


def test_row_digest_keeps_columns_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "", "ab"), (None, "a", "b")], "a long, b string, c string")
    found = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [_hash("1:12:é-"), _hash("-0:2:ab"), _hash("-1:a1:b")]


def test_every_row_is_proven(spark):
    sizes = {None: 1, "": 3, "a": 4, "b": 2188, "z": 2, "é": 10}  # in order
    rows = [(k, g, _hash(f"{g}{k}")) for g, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    data = spark.createDataFrame(rows, "place long, tree string, digest string")  # names that the operator uses itself
    proven = prove_rows(data, "tree", "place", "digest")
    found = proven.select("row.*", "subroot", "root", siblings(F.col("proof")).alias("beside"),
                          folded(F.col("row.digest"), F.col("proof")).alias("folded"), folded(F.lit("0"), F.col("proof")).alias("other")).collect()
    assert len(found) == len(rows)
    trees = {g: _tree([_hash(f"{g}{k}") for k in range(n)]) for g, n in sizes.items()}
    root, above = _tree([trees[g][0] for g in sizes])
    for r in found:
        assert r.subroot == trees[r.tree][0] and r.root == root == r.folded != r.other
        assert r.beside == "".join(trees[r.tree][1][r.place] + above[list(sizes).index(r.tree)])


def test_small_and_repeated_rows_are_proven(spark):
    one = spark.createDataFrame([("g", None, "d")], "g string, o long, d string")
    assert [tuple(r)[1:] for r in prove_rows(one, "g", "o", "d").collect()] == [("d", "d", "")]
    assert prove_rows(one.limit(0), "g", "o", "d").count() == 0
    same = spark.createDataFrame([("g", 1, "d")] * 5, "g string, o long, d string")
    assert {r.folded == r.root for r in prove_rows(same, "g", "o", "d").select("root", folded(F.lit("d"), F.col("proof")).alias("folded")).collect()} == {True}


def _plain_divergence(docs, least, top):
    words = [(lang or "", source or "", [w for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))])
             for text, lang, source in docs]
    n, documents, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, found in words:
        n[lang, source].update(found)
        documents[lang].update(set(found))
    for lang, common in documents.items():
        kept = [t for t, c in common.items() if c >= least]
        own = {g[1]: c for g, c in n.items() if g[0] == lang}

        def shares(count):
            return {t: 1 + 10**9 * (count[t] + 5) // (sum(count[t] for t in kept) + 5 * len(kept)) for t in kept}
        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


def test_source_divergence(spark):
    rng = random.Random(2)
    terms = [*"abcdefghij", "É", "é", "中文", "Word", "wORD", "x1y", "it's"]
    docs = [(" ".join(rng.choices(terms, k=rng.randint(0, 30))), rng.choice(["en", "fr"]), f"s{int(rng.random() ** 2 * 20)}") for _ in range(300)]
    docs += [(None, "en", None), ("", None, "s1"), ("one two", "de", "s1"), ("", "de", "s2"), ("A" * 70_000, "en", "s3")] + [docs[0]] * 9
    rows = source_divergence(spark.createDataFrame(docs, "text string, lang string, source string").withColumn("term", F.lit(1)), 5, 4)
    assert {tuple(r) for r in rows.select("lang", "source", "part", "item", "value", "rank").collect()} == _plain_divergence(docs, 5, 4)
    assert rows.limit(0).count() == source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_galloping_finds_every_place():
    rng = np.random.default_rng(3)
    for few, many in ((5, 9000), (3000, 9000), (700, 0), (0, 7), (2000, 3)):
        few, many = (np.unique(rng.integers(0, 30_000, n)) for n in (few, many))
        assert (_places(few, many) == np.searchsorted(many, few)).all()
