"""Whitened embeddings against numpy, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, index string, x int"


def vectors(n: int, width: int, seed: int = 3) -> list[tuple]:
    r = np.random.default_rng(seed)
    mixed = r.normal(size=(n, width)) @ r.normal(size=(width, width)) * 0.3 + r.normal(size=width)
    return [(i, [float(np.float32(c)) for c in v], "a", 1) for i, v in enumerate(mixed)]


@pytest.mark.parametrize("n, width, blocks", [(300, 12, 1), (3000, 5, 2)])
def test_against_numpy(spark, monkeypatch, n, width, blocks):
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", blocks)
    good = vectors(n, width) + vectors(n, width)[:3]  # repeated rows count twice
    nan = float("nan")
    odd = [(-1, None, "a", 1), (-2, [None] * width, "a", 1), (-3, [nan] * width, "a", 1), (-4, [float("inf")] * width, "a", 1), (-5, [1.0], "a", 1), (-6, [], "a", 1)]
    rows = whitening.whiten(spark.createDataFrame(good + odd, SCHEMA).repartition(7)).toPandas()
    x = np.floor(np.array([v for _, v, _, _ in good]) * 1024).astype(np.int64) + 100_000
    total, sums = len(x), x.sum(0)
    variance, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    variance, directions = variance[::-1], directions[:, ::-1]
    want = (x - x.mean(0)) @ directions / np.sqrt(variance)
    k = min(8, width)
    assert len(rows) == total * k and (rows.n == total).all() and rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-8
    for c in range(k):
        got = rows[rows.component == c + 1].sort_values(["vec_id", "whitened"])
        exact = {i: sum((total * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for (i, *_), v in zip(good, x)}
        assert all(int(d) == exact[i] for i, d in zip(got.vec_id, got.deviation))
        one = {i: v for (i, *_), v in zip(good, want[:, c])}
        same = np.array([one[i] for i in got.vec_id])
        assert np.allclose(got.whitened, same * np.sign(same @ got.whitened), atol=1e-6)
        assert np.allclose(got.explained, variance[c] / variance.sum())


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0], "a", 1)], [(i, [0.5, 1.0], "a", 1) for i in range(4)], [(1, None, "a", 1)], [(1, [], "a", 1)]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_flat_dimensions_give_no_component(spark):
    rows = [(i, [i / 8, 1.0, -i / 8], "a", 1) for i in range(20)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(found.component) == {1} and np.isclose(found.explained, 1).all() and len(found) == 20
