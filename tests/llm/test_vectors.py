"""Whitening and hard negatives against plain numpy, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import hard_negatives
from starledger.llm.whitening import principal_directions, whiten


def covariance(kind: str) -> np.ndarray:
    rng = np.random.default_rng(3)
    if kind == "twins":  # two equal eigenvalues, and one that is almost equal
        q, _ = np.linalg.qr(rng.standard_normal((8, 8)))
        return q @ np.diag([5, 5, 5 - 1e-9, 3, 2, 1, 1e-6, 0]) @ q.T
    x = rng.standard_normal((200, 40)) * (10.0 ** np.linspace(0, -7, 40) if kind == "steep" else 1)
    return np.cov(x.T, bias=True)


@pytest.mark.parametrize("kind", ["plain", "steep", "twins"])
def test_directions_are_eigenvectors(kind):
    c = covariance(kind)
    values, vectors = principal_directions(c)
    assert np.allclose(values, np.linalg.eigvalsh(c)[::-1], atol=1e-14 * np.linalg.norm(c) * len(c))
    assert np.abs(vectors.T @ vectors - np.eye(len(c))).max() < 1e-13
    assert np.abs(c @ vectors - vectors * values).max() < 1e-13 * np.linalg.norm(c)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, x array<long>, component string, id string").repartition(3)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((60, 5)) @ rng.standard_normal((5, 5)) * 50).astype(int) + 1_000_000
    rows = [(i, 0, v.tolist(), "c", "i") for i, v in enumerate(x)] + [(100 + i, 0, x[0].tolist(), None, None) for i in range(30)]
    odd = [(200, 0, None, None, None), (201, 0, [], None, None), (202, 0, [1, None, 1, 1, 1], None, None), (203, 0, [1, 2], None, None)]
    found = whiten(vectors(spark, rows + odd)).toPandas()
    assert len(found) == 90 * 5 and (found["n"] == len(np.unique(x, axis=0))).all()
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()[:60]
    distinct = wide[np.unique(x, axis=0, return_index=True)[1]]
    assert np.abs(np.cov(distinct.T, bias=True) - np.eye(5)).max() < 1e-9 > found["identity_error"].max()
    assert abs(found[found["vec_id"] == 0]["explained"].sum() - 1) < 1e-12
    first = np.unique(x, axis=0).astype(object)
    exact = sum((len(first) * a - s) ** 2 for a, s in zip(x[7].tolist(), first.sum(0)))
    assert found[found["vec_id"] == 7]["deviation"].unique().tolist() == [exact]


def test_vectors_without_variance_give_no_components(spark):
    assert whiten(vectors(spark, [(i, 0, [3, 4], None, None) for i in range(5)])).count() == 0
    assert whiten(vectors(spark, [])).count() == whiten(vectors(spark, [(1, 0, None, None, None)])).count() == 0


@pytest.mark.parametrize("spread", [3, 400])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, spread):
    """Many ties and copies (small spread), small tiles and boxes."""
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(spread)
    x = rng.integers(-spread, spread + 1, (400, 4))
    x[:130] = x[0]  # a third of the rows are copies
    label = rng.integers(0, 3, 400)
    rows = [(i, int(label[i]), x[i].tolist(), "c", "i") for i in range(400)]
    odd = [(500, None, [1, 1, 1, 1], None, None), (510, 1, None, None, None), (520, 1, [1, None, 1, 1], None, None), (None, 1, [1, 1, 1, 1], None, None)]
    found = hard_negatives.mine_hard_negatives(vectors(spark, rows + odd), F.col("vec_id") % 10 == 0, 4, 6)
    expected = set()
    for a in range(0, 400, 10):
        score = x @ x[a]
        order = np.lexsort((np.arange(400), -score))
        for p in [i for i in order if label[i] == label[a] and i != a][:4]:
            fits = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:6]
            expected |= {(a, int(p), n + 1, int(i), int(score[p]), int(score[i])) for n, i in enumerate(fits)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and expected


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives.mine_hard_negatives(vectors(spark, []), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors(spark, [(1, 1, [2], None, None)]), F.lit(True)).count() == 0
