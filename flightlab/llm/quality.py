"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  For good and for bad documents the
mean and the covariance are estimated from labelled rows; the covariance is shrunk towards its
diagonal and factored once.  The score is the probability of the good class from the difference
of the two log densities.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Statistics per text, in the order of the vector.
STATISTICS = ["length", "word_length", "symbol_share", "capital_share", "stop_share", "distinct_share", "stutter_share",
              "loose_marks"]
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))
SYMBOLS = b"#*$%&|<>{}[]=\\^~@_+"
STOPS = b".,;:"
#: Every byte by kind: marks, white space, and anything else; quotes and brackets often touch other marks and don't count.
KINDS = bytes(ord(" ") if b in b" \t\n\r\v\f" else ord(".") if b in b"!#$%&*+,-./:;<=>?@\\^_|~" else ord("a") for b in range(256))


def statistics(text: str) -> list[float]:
    """The vector of one text; finite for every text, the empty one included.

    Shares are taken of ten more words, or fifty more letters, than there are, so that one mark in
    a very short text does not count as much as a habit in a long one.
    """
    data = text.encode()
    words = text.split()
    count = lambda chars: len(data) - len(data.translate(None, chars))
    kinds = data.translate(KINDS)
    n = len(words) + 10
    return [
        math.log1p(len(words)),
        math.log1p((sum(map(len, words)) + 50) / n),
        math.log1p(10 * count(SYMBOLS) / n),
        math.log1p(10 * count(CAPITALS) / (count(LETTERS) + 50)),
        math.log1p(10 * count(STOPS) / n),
        math.log(len(set(words)) + 10) / math.log(n),
        math.log1p(20 * sum(map(str.__eq__, words, words[1:])) / n),
        math.log1p(20 * (kinds.count(b" . ") + kinds.count(b"..")) / n),
    ]


def text_vector(text: Column) -> Column:
    """The statistics of a text column as an array of double; null counts as empty."""

    @F.arrow_udf("array<double>")
    def vector_of(texts: pa.Array) -> pa.Array:
        flat = np.array([statistics(t.as_py() or "") for t in texts], dtype=np.float64).reshape(-1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(STATISTICS), pa.int32()), pa.array(flat))

    return vector_of(text)


class Discriminant(NamedTuple):
    """Per class (bad, good): log prior, mean and inverse Cholesky factor of the covariance."""

    log_priors: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def score(self, vector: Column) -> Column:
        """The probability of the good class, between 0 and 1."""
        densities = []
        for prior, mean, factor in zip(self.log_priors, self.means, self.factors):
            centred = [vector[i] - float(m) for i, m in enumerate(mean)]
            rows = [sum((float(factor[i, j]) * centred[j] for j in range(i)), float(factor[i, i]) * centred[i])
                    for i in range(len(mean))]
            squares = sum((r * r for r in rows[1:]), rows[0] * rows[0])
            densities.append(F.lit(prior + float(np.log(np.diag(factor)).sum())) - 0.5 * squares)
        gap = F.greatest(F.least(densities[0] - densities[1], F.lit(700.0)), F.lit(-700.0))
        return 1 / (1 + F.exp(gap))


def fit(rows: DataFrame, vector_col: str = "vector", label_col: str = "quality", shrinkage: float = 0.1,
        least_spread: float = 0.05) -> Discriminant:
    """Fit from labelled vectors with one aggregate; rows with a null label are ignored.

    ``shrinkage`` moves each covariance towards its diagonal, and ``least_spread`` is added to
    every standard deviation.  A class without rows takes the other's shape, a table without any
    label gives even odds everywhere.
    """
    n = len(STATISTICS)
    x = [F.col(vector_col)[i] for i in range(n)]
    found = {r["label"]: r for r in (
        rows.where(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).cast("int").alias("label"))
        .agg(F.count("*").alias("n"), *(F.avg(c).alias(f"m{i}") for i, c in enumerate(x)),
             *(F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(n) for j in range(i + 1))).collect())}
    if not found:
        return Discriminant([0.0, 0.0], [np.zeros(n)] * 2, [np.eye(n)] * 2)
    total = sum(r["n"] for r in found.values())
    priors, means, factors = [], [], []
    for label in (0, 1):
        r = found.get(label) or found[1 - label]
        covariance = np.array([[r[f"c{max(i, j)}_{min(i, j)}"] for j in range(n)] for i in range(n)])
        spread = np.diag(np.diag(covariance))
        covariance = (1 - shrinkage) * covariance + shrinkage * spread + least_spread ** 2 * np.eye(n)
        priors.append(math.log((found[label]["n"] if label in found else 0) + 1) - math.log(total + 2))
        means.append(np.array([r[f"m{i}"] for i in range(n)]))
        factors.append(np.linalg.inv(np.linalg.cholesky(covariance)))
    return Discriminant(priors, means, factors)
