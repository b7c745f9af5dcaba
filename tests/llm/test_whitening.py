"""Whitened embeddings against a standard eigenvalue decomposition."""

import math

import numpy as np
import pytest

from scorewright.llm import whitening
from tests.conftest import ODD_DIR


def check(rows, kept):
    """``rows`` returned for the vectors ``kept`` (id, entries), by definition."""
    x = {i: np.array([math.floor(64 * c) + 1_000_000 for c in v]) for i, v in kept}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    z = fit - fit.mean(axis=0)
    spread = z.T @ z / n
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(rows) == len(kept) * min(16, (values > 1e-9).sum())
    signs = {}
    for r in rows:
        k = r.component - 1
        own = (x[r.vec_id] - sums / n) @ vectors[:, k] / math.sqrt(values[k])
        if abs(own) > 1e-6:
            assert signs.setdefault(k, np.sign(own * r.whitened)) == np.sign(own * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(own), abs=1e-6)
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums)))
        assert r.explained == pytest.approx(values[k] / np.trace(spread), rel=1e-6)
        assert r.identity_error < 1e-8


def test_embeddings_with_gaps_and_repeats(spark):
    rows = spark.read.parquet(f"{ODD_DIR}/embeddings.parquet")
    kept = [(r.vec_id, r.embedding) for r in rows.collect() if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    assert len(kept) < rows.count()
    check(whitening.whiten(rows).collect(), kept)


def test_flat_and_odd_vectors(spark):
    # Made-up vectors: one constant entry, one that follows another, and rows that can't take part.
    rng = np.random.default_rng(3)
    good = [(i, [float(a), float(b), 2.0, float(2 * a)]) for i, (a, b) in enumerate(rng.integers(-9, 9, (60, 2)))]
    bad = [(100, None), (101, []), (102, [1.0, None, 2.0, 3.0]), (103, [1.0, float("nan"), 2.0, 3.0]), (104, [1.0, float("-inf"), 2.0, 3.0]), (105, [1.0])]
    df = spark.createDataFrame([(*r, "n") for r in good + bad], "vec_id long, embedding array<double>, n string")
    check(whitening.whiten(df).collect(), good)
    assert whitening.whiten(df.limit(0)).count() == 0
    assert whitening.whiten(df.where("vec_id >= 100")).count() == 0
    assert whitening.whiten(df.where("vec_id = 1")).count() == 0  # a single vector has no variance


@pytest.mark.parametrize("values", [[3, 3, 3, 1, 1], [1, 1, 1], [5], [0, 0], 10.0 ** -np.arange(12), [1 + 1e-15, 1, 1 - 1e-15, 0.5], [1, 0, 0, 0]])
def test_components_of_known_spectra(values):
    values = np.sort(np.array(values, float))[::-1]
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    a = (basis * values) @ basis.T
    found, vectors = whitening.leading_components((a + a.T) / 2, len(values))
    size = max(values[0], 1e-300)
    assert np.abs(found - values).max() <= 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-14 * size
