"""Linked vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from clinspark.llm import embedding_dedup
from clinspark.llm.embedding_dedup import lattice_cells, link_vectors, nearest_e8


def made_up_vectors():
    rng = np.random.default_rng(4)
    rows, i = [], 0
    for group in range(30):
        centre = rng.normal(size=24)
        for _ in range(group % 7 + 1):
            rows.append([i, (centre + rng.normal(size=24) * 0.12 * rng.random()).tolist(), group % 3])
            i += 1
    v = rows[0][1]
    odd = [v, v, [2 * x for x in v], None, [], [0.0] * 24, [float("nan"), *v[1:]], [float("inf"), *v[1:]], [None, *v[1:]], v[:5], [5.0]]
    rows += [[i + k, x, 0] for k, x in enumerate(odd)]
    return [*rows, [i + 20, v, None], [i + 21, v, 1]]


@pytest.mark.parametrize("block", [1500, 3])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rows = made_up_vectors()

    def linked(a, b):
        x, y = a[1], b[1]
        if a[2] is None or a[2] != b[2] or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        x, y = np.array(x), np.array(y)
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return bool(np.isfinite(size) and size > 0 and x @ y / size >= 0.98)

    links = {a[0]: [b[0] for b in rows if a is not b and linked(a, b)] for a in rows}
    low = {i: i for i in links}
    for _ in rows:
        low = {i: min([low[i], *(low[k] for k in links[i])]) for i in links}
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, label int, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()}
    assert got == {i: (len(links[i]), low[i]) for i in links}
    assert link_vectors(df.limit(0)).count() == 0


def test_nearest_lattice_point_beats_all_neighbours():
    x = np.random.default_rng(0).normal(size=(500, 8)) * 3
    near = nearest_e8(x)
    assert ((near * 2 % 2).std(1) == 0).all() and (near.sum(1) % 2 == 0).all()
    others = near[:, None] + embedding_dedup._neighbours()
    assert (((x - near) ** 2).sum(1)[:, None] <= ((x[:, None] - others) ** 2).sum(2) + 1e-9).all()


def test_pairs_at_the_limit_share_a_cell():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    keys = [lattice_cells(x).reshape(len(x), -1) for x in (a, 0.98 * a + np.sqrt(1 - 0.98**2) * b)]
    assert (keys[0][:, :, None] == keys[1][:, None]).any((1, 2)).mean() > 0.999


def test_unrelated_vectors_rarely_meet_at_any_size():
    x = np.random.default_rng(2).normal(size=(200_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    keys = np.concatenate([lattice_cells(part).reshape(len(part), -1) for part in np.split(x, 40)])
    for n in (10_000, 200_000):
        _, rows = np.unique(keys[:n], return_counts=True)
        assert (rows * (rows - 1) // 2).sum() / n < 1
