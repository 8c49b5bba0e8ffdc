"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

For the matrix X of centred rows, right vectors v and left vectors u are built in turn from the
products Xv and X'u.  In these bases X is a small bidiagonal matrix, whose singular values and
vectors soon agree with the largest ones of X.  The rows stay in Spark, and each step is one pass
over them.  A left vector has an entry per row, so it isn't stored: it lies in the span of the Xv,
and each task works out its own entries from the weights of that combination.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.llm.vectors import matrix, total


@dataclass
class Whitening:
    """A fitted transformation.

    ``sums`` are the sums of the ``n`` fitted rows, ``components`` the unit eigenvectors of their
    covariance as columns, ``variances`` its eigenvalues in falling order, and ``explained`` their
    shares of the whole variance.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ self.components / np.sqrt(self.variances)

    def transform(self, vector: Column) -> Column:
        """The whitened coordinates of a vector column, one for each component."""
        @F.arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            return pa.array(list(self.project(matrix(vectors))), pa.list_(pa.float64()))

        return whitened(vector)

    def identity_error(self, rows: DataFrame, vector_col: str) -> float:
        """The largest difference between the covariance of the whitened rows and the identity."""
        def products(block: np.ndarray) -> np.ndarray:
            projected = self.project(block)
            return (projected.T @ projected).ravel()

        size = len(self.variances)
        if not size:
            return 0.0
        return float(np.abs(total(rows, vector_col, products).reshape(size, size) / self.n - np.eye(size)).max())


def orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What is left of ``vector`` outside the orthonormal columns of ``basis``; the second pass removes rounding errors."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def fit(rows: DataFrame, vector_col: str, k: int = 4, tolerance: float = 1e-14) -> Whitening:
    """Fit the ``k`` components of largest variance to all rows of a table of finite vectors of one length.

    Components without variance are left out, so there may be fewer than ``k``; a table without rows
    has none.  Store the table first: it is read once per step, and there are at most as many steps
    as a vector has numbers.
    """
    counts = total(rows, vector_col, lambda block: np.append(block.sum(axis=0), len(block)))
    if not len(counts):
        return Whitening(0, counts, np.zeros((0, 0)), counts, counts)
    n, sums = int(counts[-1]), counts[:-1]
    width, mean = len(sums), sums / n
    spread = total(rows, vector_col, lambda block: np.array([((block - mean) ** 2).sum()]))[0]
    negligible = np.sqrt(spread) * 1e-13

    rng = np.random.default_rng(1)
    right, weights, images = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    small = np.zeros((width, width))
    values, turned = np.zeros(0), np.zeros((0, 0))
    v, link = rng.normal(size=width), 0.0
    v /= np.linalg.norm(v)
    for step in range(width if spread > 0 else 0):
        new = v - link * weights[:, -1] if link else v

        def products(block: np.ndarray, new=new, weights=weights) -> np.ndarray:
            centred = block - mean
            u = centred @ new
            return np.concatenate([u @ centred, u @ (centred @ weights), [u @ u]])

        found = total(rows, vector_col, products)
        image, overlap = found[:width], found[width:-1]
        length = np.sqrt(max(found[-1] - overlap @ overlap, 0.0))
        right = np.column_stack([right, v])
        if length > negligible:
            u, image = (new - weights @ overlap) / length, (image - images @ overlap) / length
        else:
            length, u, image = 0.0, np.zeros(width), np.zeros(width)
        weights, images = np.column_stack([weights, u]), np.column_stack([images, image])
        small[step, step] = length
        left, values, turned = np.linalg.svd(small[:step + 1, :step + 1])
        if step + 1 == width:
            break
        rest = orthogonal(image, right)
        link = np.linalg.norm(rest)
        if link > negligible:
            if step + 1 >= k and (link * np.abs(left[-1, :k]) <= tolerance * values[0]).all():
                break
            small[step, step + 1] = link
        else:
            # These vectors span a space of their own; the rest of the variance lies outside it.
            rest, link = orthogonal(rng.normal(size=width), right), 0.0
        v = orthogonal(rest / np.linalg.norm(rest), right)
        v /= np.linalg.norm(v)
    kept = int((values[:k] > negligible).sum())
    variances = values[:kept] ** 2 / n
    return Whitening(n, sums, right @ turned[:kept].T, variances, variances * n / spread if kept else variances)
