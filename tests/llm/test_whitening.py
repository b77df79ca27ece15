"""Whitening: eigenvectors against a direct solver, and figures against plain numpy. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shopledger.llm.whitening import eigenvectors, polar_factor, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


def _with_spectrum(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    a = q @ np.diag(values) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [
    np.arange(1.0, 65), np.geomspace(1e-9, 1e3, 40), np.r_[5.0, 5, 5, 2, 2, 1], np.full(7, 3.0), np.r_[1e6, np.full(20, 1e-3)], np.zeros(4), np.r_[2.0],
    np.r_[4.0, 4 + 1e-9, 1, 0, 0]], ids=["even", "steep", "repeated", "equal", "one large", "zero", "single", "close"])
def test_eigenvectors(values):
    a = _with_spectrum(values)
    found, vectors = eigenvectors(a)
    size = max(np.abs(a).max(), 1e-300)
    assert np.allclose(found, np.linalg.eigvalsh(a)[::-1], atol=1e-13 * size, rtol=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * size * len(a)


def test_polar_factor_is_the_sign():
    a = _with_spectrum(np.r_[3.0, 1, 1e-8, -1e-8, -2])
    u = polar_factor(a)
    assert np.abs(u @ u - np.eye(5)).max() < 1e-13 and round(np.trace(u)) == 1


def _rows():
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(400, 6)) * [3, 2, 1, 0.5, 0.25, 0.1]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    good = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(data)] + [(5, [float(np.float32(c)) for c in data[5]])]
    bad = [(900, None), (901, [1.0, None, 0.0]), (902, [math.nan] * 6), (903, [math.inf] + [0.0] * 5), (904, []), (905, [1.0, 2.0]), (906, [1e30] * 6)]
    return good, bad


def test_figures(spark):
    good, bad = _rows()
    rows = whitened_embeddings(spark.createDataFrame([(i, v, 0, "x") for i, v in good + bad], SCHEMA).repartition(3), components=4).collect()
    assert len(rows) == 4 * len(good)
    x = np.floor(64 * np.array([v for _, v in good])) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    whitened = centred @ vectors[:, ::-1] / np.sqrt(values[::-1])
    place = {i: k for k, (i, _) in enumerate(good)}
    found = np.zeros((n, 4))
    for r in rows:
        k, c = place[r["vec_id"]], r["component"] - 1
        found[k, c] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[k], x.sum(0)))
        assert r["explained"] == pytest.approx(values[::-1][c] / values.sum())
    signs = np.sign((found * whitened[:, :4])[place[7]])
    found[5] = found[place[5]]
    assert np.allclose(found, whitened[:, :4] * signs, atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None, 0, "x")], [(1, [1.0, 2.0], 0, "x"), (2, [1.0, 2.0], 0, "x")]], ids=["none", "null", "equal"])
def test_nothing_to_whiten(spark, rows):
    assert whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect() == []
