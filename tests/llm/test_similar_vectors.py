"""Linked vectors against a comparison of all pairs.  All vectors are made up."""

from __future__ import annotations

import numpy as np

from faresight.llm.similar_vectors import similar_vectors


def _near(rng, vector, cosine, count):
    """Vectors at one angle from ``vector``, in random directions."""
    unit = vector / np.linalg.norm(vector)
    aside = rng.standard_normal((count, len(vector)))
    aside -= np.outer(aside @ unit, unit)
    return cosine * unit + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1)[:, None]


def _plain(rows, threshold):
    able = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    units = [v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for _, v in able]
    linked = np.array([[a is not b and len(a) == len(b) and a @ b >= threshold for b in units] for a in units])
    label = np.array([i for i, _ in able])
    for _ in able:
        label = np.minimum(label, np.where(linked, label, label.max()).min(axis=1))
    found = {i: (0, i) for i, _ in rows}
    return found | {i: (int(n), int(c)) for (i, _), n, c in zip(able, linked.sum(axis=1), label)}


def _check(spark, rows, threshold=0.95):
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), threshold).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == _plain(rows, threshold)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_links_of_odd_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((120, 16))
    vectors = [*base, *(v * 3 for v in base[:20]), *base[:10], *np.concatenate([_near(rng, v, 0.97, 2) for v in base[20:40]])]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [1e-200] * 16, [1e200] * 16]
    _check(spark, rows + [(1000 - k, v) for k, v in enumerate(odd)] + [(None, [1.0] * 16)])
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_full_lists_hide_no_link(spark):
    """Tight clusters fill every neighbour list, but lie within reach of each other."""
    rng = np.random.default_rng(2)
    middle = rng.standard_normal(24)
    groups = [_near(rng, centre, 0.99999, 30) for centre in _near(rng, middle, 0.985, 5)]
    rows = [(k, v.tolist()) for k, v in enumerate([*rng.standard_normal((400, 24)), *np.concatenate(groups)])]
    _check(spark, rows)
