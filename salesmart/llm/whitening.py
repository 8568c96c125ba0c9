"""Whitening of embeddings: decorrelated components of unit variance.

The covariance is summed by Spark over the distinct vectors; only this square matrix, whose size is
that of one vector squared, reaches the Spark driver. There, spectral divide and conquer finds its
eigenvectors: the polar factor of the covariance minus a shift (by dynamically weighted Halley steps)
is +1 on the directions of larger variance and -1 on the others, which gives a projector onto each
group. Both halves are split again until every subspace is a single component. The components are
broadcast, and each row is whitened where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import stored

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix without zero eigenvalues.

    Each step maps every singular value s to s(a + b s²)/(1 + c s²), with weights chosen from a lower
    bound of the smallest one so that all approach 1; six to eight steps do, whatever the condition.
    """
    size = len(a)
    x = a / np.linalg.norm(a)  # no singular value above 1
    low = max(0.9 * np.linalg.norm(x, -2), EPS)  # just below the smallest singular value
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        wa = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(size)]))  # stable for any condition
        step = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        moved, x = np.linalg.norm(step - x), (step + step.T) / 2
        low = min(low * (wa + wb * low**2) / (1 + wc * low**2), 1 - EPS)
        if moved < 1e-9 * np.sqrt(size):  # steps converge cubically: the next would change nothing
            break
    return x


def _bases(projector: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the range of a projector of known rank, and of the rest."""
    inside, _ = np.linalg.qr(projector @ np.random.default_rng(0).standard_normal((len(projector), rank)))
    q, _ = np.linalg.qr(projector @ inside, mode="complete")
    return q[:, :rank], q[:, rank:]


def eigen_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from high to low, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(a)

    def split(block: np.ndarray, basis: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        size, diagonal = len(block), np.diag(block)
        if size == 1 or np.linalg.norm(block - np.diag(diagonal)) <= EPS * scale:
            yield from zip(diagonal, basis.T)
            return
        # A shift that leaves no direction on one side splits nothing: try others between the bounds.
        spread = np.linalg.norm(block - np.eye(size) * diagonal.mean())
        for shift in [np.median(diagonal), diagonal.mean(), *(diagonal.mean() + spread * np.linspace(-1, 1, 64))]:
            factor = polar_factor(block - shift * np.eye(size))
            rank = round((size + np.trace(factor)) / 2)
            if 0 < rank < size:
                high, low = _bases((factor + np.eye(size)) / 2, rank)
                if np.linalg.norm(high.T @ block @ low) <= 1e3 * EPS * scale:
                    break
        else:
            yield from zip(diagonal, basis.T)  # equal to rounding: any directions serve
            return
        for half in (high, low):
            inner = half.T @ block @ half
            yield from split((inner + inner.T) / 2, basis @ half)

    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    found = sorted(split(a, np.eye(len(a))), key=lambda pair: -pair[0])
    return np.array([value for value, _ in found]), np.stack([vector for _, vector in found], axis=1)


@dataclass
class Whitening:
    """What ``fit_whitening`` learned from ``count`` distinct vectors."""

    count: int
    sums: list
    values: np.ndarray  # variances of the components, high to low
    axes: np.ndarray  # unit directions, one column per component
    total: float  # variance in all directions
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.count for s in self.sums])
        return (vectors - mean) @ self.axes / np.sqrt(self.values)


def _products(vectors: DataFrame, vector: str, prepare, size: int) -> np.ndarray:
    """The sum of v vᵀ over all rows, v being ``prepare`` of the row's vector."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = prepare(np.stack(batch[vector].to_numpy()))
                total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    sums = vectors.select(vector).mapInPandas(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value"))
    found = sums.toPandas().to_numpy()
    out = np.zeros((size, size))
    i, j = found[:, 0].astype(int), found[:, 1].astype(int)
    out[i, j] = out[j, i] = found[:, 2]
    return out


def usable(vector: str) -> F.Column:
    """Whether a row has a vector without null or non-finite entries."""
    entry = lambda v: v.isNotNull() & (F.abs(v) < float("inf"))  # NaN counts as larger than infinity
    return F.coalesce(F.forall(vector, entry), F.lit(False))


def fit_whitening(vectors: DataFrame, *, vector: str = "embedding", components: int = 16) -> Whitening | None:
    """The ``components`` directions of largest variance of the distinct vectors.

    Copies of a vector count once. Rows without a usable vector are ignored; no usable rows give None.
    Directions without variance (constant or dependent entries) are left out, so fewer components
    may come back. All vectors must have one length.
    """
    distinct = stored(vectors.where(usable(vector)).select(F.col(vector).alias("v")).distinct())
    sizes = distinct.agg(F.count("*"), F.min(F.size("v")), F.max(F.size("v"))).first()
    count, size = sizes[0], sizes[1]
    if not count or not size:
        return None
    if size != sizes[2]:
        raise ValueError(f"vectors of {size} and of {sizes[2]} entries")
    sums = list(distinct.agg(*[F.sum(F.col("v")[i]) for i in range(size)]).first())
    mean = np.array([s / count for s in sums])
    covariance = _products(distinct, "v", lambda rows: rows - mean, size) / count
    values, axes = eigen_components(covariance)
    kept = np.flatnonzero(values > size * EPS * max(values[0], 0) * 10)[:components]
    found = Whitening(count, sums, values[kept], axes[:, kept], float(np.trace(covariance)), 0.0)
    if len(kept):
        whitened = _products(distinct, "v", found.whiten, len(kept)) / count
        found.identity_error = float(np.abs(whitened - np.eye(len(kept))).max())
    return found


def whiten(rows: DataFrame, fitted: Whitening | None, *, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """``rows`` that have a usable vector, with its whitened components as an array column ``into``.

    Repeated rows stay. Without a fit (no usable vectors) there are no rows.
    """
    shared = rows.sparkSession.sparkContext.broadcast(fitted)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.whiten(np.stack(vectors.to_numpy()))) if len(vectors) else [], dtype=object)

    kept = rows.where(usable(vector) if fitted else F.lit(False))
    return kept.withColumn(into, project(F.col(vector)))
