"""Whitening of embeddings on their principal components.

Components come from spectral divide and conquer: the polar factor of the
covariance less a shift has eigenvalues of 1 above the shift and -1 below it, so
it gives a projector onto each side. Both sides are smaller problems of the same
kind, split further until single components are left. Polar factors are found by
dynamically weighted Halley iterations, which take six steps for any matrix.

Spark reduces the vectors to sums and a covariance of their width; only these
reach the driver. The components then go to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.batches import stored

SCALE, ORIGIN = 64, 1_000_000  # entries are counted in 64ths from a million below zero
EPS = np.finfo(float).eps
SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix."""
    x, least, one = a / np.abs(a).sum(axis=0).max(), EPS, np.eye(len(a))
    while abs(1 - least) > 4 * EPS:
        d = np.cbrt(4 * (1 - least**2) / least**4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - least**2) / (least**2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        if r > 100:  # far from orthogonal: the stable form
            top, below = np.split(np.linalg.qr(np.vstack((np.sqrt(r) * x, one)))[0], 2)
            x = q / r * x + (p - q / r) / np.sqrt(r) * top @ below.T
        else:
            x = q / r * x + (p - q / r) * np.linalg.solve(one + r * x.T @ x, x.T).T
        x, least = (x + x.T) / 2, min(least * (p + q * least**2) / (1 + r * least**2), 1.0)
    return x


def split(a: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, the one with the larger
    eigenvalues first; null if all eigenvalues are equal to within rounding."""
    m, rng = len(a), np.random.default_rng(len(a))
    mean, best = np.trace(a) / m, None
    spread = np.linalg.norm(a - mean * np.eye(m)) / np.sqrt(m)
    if spread <= EPS * size:
        return None
    # A shift next to an eigenvalue parts badly, so others stand by. The mean always has eigenvalues on both sides.
    for shift in (np.median(np.diag(a)), mean, mean + spread / 3, mean - spread / 3, mean + spread / 7, mean - spread / 7):
        projector = (polar_factor(a - shift * np.eye(m)) + np.eye(m)) / 2
        upper = int(np.rint(np.trace(projector)))
        if not 0 < upper < m:
            continue
        basis = np.linalg.qr(projector @ rng.standard_normal((m, upper)))[0]
        basis = np.linalg.qr(projector @ basis, mode="complete")[0]
        loose = np.linalg.norm(basis[:, :upper].T @ a @ basis[:, upper:])
        if best is None or loose < best[0]:
            best = loose, basis[:, :upper], basis[:, upper:]
        if loose <= 8 * m * EPS * size:
            break
    return best and best[1:]


def leading_components(a: np.ndarray, wanted: int, size: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and
    their unit eigenvectors as columns."""
    size = size if size is not None else np.linalg.norm(a)
    parts = split(a, size) if len(a) > 1 else None
    if parts is None:
        wanted = min(wanted, len(a))
        return np.diag(a)[:wanted].copy(), np.eye(len(a))[:, :wanted]
    values, vectors = np.empty(0), np.empty((len(a), 0))
    for basis in parts:
        if len(values) < wanted:
            inner = basis.T @ a @ basis
            some, within = leading_components((inner + inner.T) / 2, wanted - len(values), size)
            values, vectors = np.append(values, some), np.column_stack((vectors, basis @ within))
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """Size ``n`` and ``sums`` of the vectors fitted on, eigenvalues and
    eigenvectors, each component's share of the variance, and how far the
    covariance of the whitened vectors is from the identity."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums) @ self.vectors / np.sqrt(self.values)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x less the mean, rounded once."""
    return (n * x - sums) / n


def block(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, measure) -> np.ndarray:
    """The sum of ``measure(block)`` over all blocks of vectors. Each task adds
    up its own, so what is shuffled depends on the width only."""
    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.ravel(measure(block(batch)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    kind = "long" if measure(np.zeros((1, len(vectors.first().x)), np.int64)).dtype == np.int64 else "double"
    rows = vectors.select("x").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return rows.column("value").to_numpy()[np.argsort(rows.column("place").to_numpy())]


def covariance(vectors: DataFrame, n: int, measure) -> np.ndarray:
    """Covariance of ``measure(block)``, divisor n, centred before multiplying."""
    mean = summed(vectors, lambda x: measure(x).sum(axis=0)) / n

    def products(x):
        z = measure(x) - mean
        return z.T @ z

    return summed(vectors, products).reshape(len(mean), -1) / n


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): entries as whole numbers. Vectors that are null, empty or hold a
    null or an entry that is not finite are left out, and so are those whose
    length is not the most common one (of equally common ones, the longest)."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(finite & (F.size("embedding") > 0))
    width = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size("embedding") == (width.width if width else 0))
    return rows.select("vec_id", F.transform("embedding", lambda c: F.floor(SCALE * c) + ORIGIN).alias("x"))


def fit(scaled: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from the distinct vectors of ``scaled_vectors``. Components
    without variance can't be whitened and are left out; null if none has any."""
    distinct = stored(scaled.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return None
    sums = summed(distinct, lambda x: x.sum(axis=0))
    spread = covariance(distinct, n, lambda x: centred(x, n, sums))
    values, vectors = leading_components(spread, components)
    kept = values > len(spread) * EPS * max(values[0], 0)
    if not kept.any():
        return None
    model = Whitening(n, sums, values[kept], vectors[:, kept], values[kept] / np.trace(spread))
    model.identity_error = float(np.abs(covariance(distinct, n, model.apply) - np.eye(kept.sum())).max())
    return model


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened values of all vectors (vec_id, embedding), one row per vector
    and component.

    ``deviation`` is the exact squared distance from the mean, times n squared, in
    64ths; null if it exceeds a long. Repeated rows all get their values, but
    count once in the fit. Which vectors are left out, see ``scaled_vectors``.
    Other columns are not read.
    """
    scaled = scaled_vectors(vectors)
    model = fit(scaled, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], SCHEMA)

    def apply(batches):
        k = len(model.values)
        for batch in batches:
            x = block(batch) if batch.num_rows else np.empty((0, len(model.sums)), np.int64)
            far = np.square(model.n * x.astype(float) - model.sums).sum(axis=1) >= 2.0**63
            deviation = pa.array(np.square(model.n * x - model.sums).sum(axis=1), mask=far)
            rows = len(x)
            row = pa.array(np.repeat(np.arange(rows), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * k, model.n)), deviation.take(row), pa.array(model.apply(x).ravel()),
                 pa.array(np.tile(model.explained, rows)), pa.array(np.full(rows * k, model.identity_error))],
                [f.split()[0] for f in SCHEMA.split(", ")])

    return scaled.mapInArrow(apply, SCHEMA)
