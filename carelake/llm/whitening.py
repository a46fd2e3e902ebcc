"""Whitening of vectors by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix X.  Each pass sums the Gram
matrix of its rows over the whole table, and the Cholesky factor of that sum
orthogonalises the columns further by a triangular solve in every task.  The first
factor is taken with a small shift, so that it exists even if columns nearly depend
on each other; later passes remove what the shift and rounding left.  The product of
the factors is the R of X = QR, and its singular value decomposition gives the
principal components and their variances.  Only matrices as wide as the vectors
reach the driver.

Vectors hold whole numbers, so that counts, sums and distances from the mean are
exact.  Rows without a vector, and those whose length is not the most common one, are
left out; so are components without variance.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.frames import store
from carelake.llm.vectors import matrix, of_common_length, sum_over_rows

PASSES = 5
# A factor from a Gram matrix so close to the identity leaves only rounding errors.
CLOSE = 1e-8
# Standard deviations below this share of the largest count as none.
LEAST_SPREAD = 1e-10


class Whitening(NamedTuple):
    """A fitted whitening of ``n`` vectors with the given sums; components are columns, largest variance first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean; the whole part of the mean is taken off exactly."""
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Rows projected on the components, each divided by its standard deviation."""
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact sum of (n * x - sums) squared for each row, and whether it lies within 64 bits.

        Whole numbers wrap around at 64 bits, so a sum that fits comes out right.
        """
        d = x * self.n - self.sums
        about = (self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2
        return (d * d).sum(axis=1), about < 2.0**63 * (1 - 1e-9)


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper factor of a Gram matrix plus a shift of its diagonal, which grows until the factor exists."""
    eye = np.eye(len(gram))
    while True:
        try:
            return np.linalg.cholesky(gram + shift * eye).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram), 1e-200)


def fit(vectors: DataFrame, vector_col: str, width: int, n: int, components: int) -> Whitening:
    """Fit on ``n`` rows whose vectors all hold ``width`` whole numbers."""
    sums = sum_over_rows(vectors, lambda b: matrix(b[vector_col], width).sum(axis=0), width, int)
    start = Whitening(n, sums, np.eye(width), np.ones(width), np.zeros(width))
    factors: list[np.ndarray] = []

    def gram(batch: pa.RecordBatch) -> np.ndarray:
        q = start.centred(matrix(batch[vector_col], width)).T
        for factor in factors:
            q = np.linalg.solve(factor.T, q)
        return (q @ q.T).ravel()

    total = 0.0
    while len(factors) < PASSES:
        found = sum_over_rows(vectors, gram, width * width, float).reshape(width, width)
        if not factors:
            total = float(np.trace(found))
        shift = 0.0 if factors else 11 * width * (width + 1) * np.finfo(float).eps * total
        close = np.abs(found - np.eye(width)).max() < CLOSE
        factors.append(cholesky(found, shift))
        if close:
            break
    r = np.eye(width)
    for factor in factors:
        r = factor @ r
    _, spread, axes = np.linalg.svd(r)
    spread = spread[:components]
    kept = spread > max(LEAST_SPREAD * spread[0], 1e-90) if total else np.zeros(len(spread), bool)
    squares = spread[kept] ** 2
    return Whitening(n, sums, axes[:components][kept].T, squares / n, squares / (total or 1.0))


def identity_error(vectors: DataFrame, vector_col: str, width: int, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    k = len(model.variances)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        z = model.whiten(matrix(batch[vector_col], width))
        return (z.T @ z).ravel()

    covariance = sum_over_rows(vectors, products, k * k, float).reshape(k, k) / model.n
    return float(np.abs(covariance - np.eye(k)).max(initial=0.0))


def whiten(rows: DataFrame, id_col: str, vector_col: str, components: int = 32) -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling variance.

    Returns ``id_col``, ``component``, ``n`` (vectors fitted on), ``deviation`` (exact
    sum of (n * x - sum) squared; null beyond 64 bits), ``whitened``, ``explained``
    (share of the total variance) and ``identity_error`` (how far the covariance of all
    whitened vectors is from the identity).
    """
    id_type = rows.schema[id_col].dataType.simpleString()
    named = rows.select(rows[id_col].alias("id"), rows[vector_col].alias("x"))
    vectors, width, n = of_common_length(store(named.where("x IS NOT NULL"), "vectors"), "x")
    schema = (
        f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, "
        "identity_error double"
    )
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    model = fit(vectors, "x", width, n, components)
    k, error = len(model.variances), identity_error(vectors, "x", width, model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], width)
            deviation, fits = model.deviation(x)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)),
                pa.array(deviation[each], mask=~fits[each]),
                pa.array(model.whiten(x).ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(each), error)),
            ], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
