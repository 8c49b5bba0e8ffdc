"""Logistic models for many points in time at once, each fitted on everything before it.

All models are fitted together by Newton's method.  An example takes part in the model of every later
month, and one aggregate over the examples gives the gradients and curvatures of all models.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.models.logistic import CANCEL_THRESHOLD, FEATURES, Weights, probability

#: Mean gradient, per standard deviation of a feature, at which a model counts as fitted.
TOLERANCE = 1e-7


@dataclass
class MonthModel:
    """A model for one month while it is being fitted; its weights refer to features of mean 0 and deviation 1."""

    month: int
    n: int
    mean: np.ndarray
    deviation: np.ndarray
    point: np.ndarray
    step: np.ndarray
    loss: float = np.inf
    fitted: bool = False

    def weights(self) -> Weights:
        slopes = self.point[1:] / self.deviation
        return Weights(float(self.point[0] - slopes @ self.mean), *map(float, slopes))

    def update(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Move to the next point, or halfway back if the last step made the fit worse."""
        if loss > self.loss + 1e-12 * abs(self.loss):
            self.step = self.step / 2
            self.point = self.point - self.step
            self.fitted = bool(np.abs(self.step).max() < 1e-12)
            return
        self.loss = loss
        if np.abs(gradient).max() <= TOLERANCE * self.n:
            self.fitted = True
            return
        self.step = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
        self.point = self.point + self.step


def starting_models(examples: DataFrame) -> list[MonthModel]:
    """A model for every month with examples but the first, scaled by the examples before it."""
    sums = [F.sum(F.col(c) ** power) for c in FEATURES for power in (1, 2)]
    months = sorted(tuple(r) for r in examples.groupBy("month").agg(F.count("*"), *sums).collect())
    totals = np.cumsum(np.array([m[1:] for m in months], dtype=float).reshape(len(months), 1 + len(sums)), axis=0)
    models = []
    for (month, *_), (n, *before) in zip(months[1:], totals):
        mean, squares = np.array(before).reshape(-1, 2).T / n
        deviation = np.sqrt(np.maximum(squares - mean * mean, 0))
        size = len(FEATURES) + 1
        models.append(MonthModel(month, int(n), mean, np.where(deviation > 0, deviation, 1.0), np.zeros(size), np.zeros(size)))
    return models


def later_models(models: list[MonthModel]) -> Column:
    """The models of later months than a row's, as an array of structs."""
    packed = [F.struct(F.lit(i).alias("model"), F.lit(m.month).alias("month"), *(
        F.array(*(F.lit(float(x)) for x in values)).alias(name) for name, values in
        (("mean", m.mean), ("deviation", m.deviation), ("point", m.point)))) for i, m in enumerate(models)]
    return F.filter(F.array(*packed), lambda m: m["month"] > F.col("month"))


def fit_months(examples: DataFrame, max_steps: int = 60) -> dict[int, tuple[int, Weights]]:
    """Unpenalised logistic weights for each month but the first, with the number of examples before it.

    ``examples`` has a month number, a label of 0 or 1, and the features.  A month's weights depend on
    earlier months alone.  Where no finite best weights exist, those of the last step are returned.
    """
    models = starting_models(examples)
    size = len(FEATURES) + 1
    for _ in range(max_steps):
        open_models = [m for m in models if not m.fitted]
        if not open_models:
            break
        rows = examples.select("label", *FEATURES, F.explode(later_models(open_models)).alias("m"))
        scaled = [(F.col(c) - F.col("m.mean")[i]) / F.col("m.deviation")[i] for i, c in enumerate(FEATURES)]
        rows = rows.select("label", F.col("m.model").alias("model"), F.col("m.point").alias("point"), F.lit(1.0).alias("x0"),
                           *(x.alias(f"x{i + 1}") for i, x in enumerate(scaled)))
        score = sum((F.col("point")[i] * F.col(f"x{i}") for i in range(size)), F.lit(0.0))
        rows = rows.withColumn("z", score).withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
        # log(1 + exp(z)) - label * z, in a form that no large score overflows.
        loss = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))) - F.col("label") * F.col("z")
        pairs = [(i, j) for i in range(size) for j in range(i, size)]
        sums = rows.groupBy("model").agg(
            F.sum(loss), *(F.sum((F.col("label") - F.col("p")) * F.col(f"x{i}")) for i in range(size)),
            *(F.sum(F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs)).collect()
        for model, total, *values in sums:
            curvature = np.zeros((size, size))
            for (i, j), value in zip(pairs, values[size:]):
                curvature[i, j] = curvature[j, i] = value
            open_models[model].update(total, np.array(values[:size]), curvature)
    return {m.month: (m.n, m.weights()) for m in models}


def evaluate_months(examples: DataFrame, threshold: float = CANCEL_THRESHOLD) -> DataFrame:
    """Fit a model for each month on all earlier ones and evaluate its decisions on that month.

    ``examples`` has ``month`` (its first day), ``label`` and the features.  The result has a row for
    every month with examples but the first.
    """
    spark = examples.sparkSession
    number = F.year("month") * 12 + F.month("month")
    numbered = examples.select(number.alias("month"), F.col("month").alias("first_day"), "label", *(F.col(c).cast("double") for c in FEATURES))
    numbered = numbered.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit_months(numbered)
        names = ["intercept", "w_dep_delay", "w_taxi_out", "w_distance"]
        table = spark.createDataFrame([(month, n, *w.as_row()) for month, (n, w) in fitted.items()],
                                      "month int, n_train long, " + ", ".join(f"{n} double" for n in names))
        features = F.array(*FEATURES)
        joined = numbered.join(F.broadcast(table), "month")
        p = probability(Weights(*(F.col(n) for n in names)), features)
        cancel, good = p < threshold, F.col("label") == 1
        counts = joined.groupBy("first_day", "n_train", *names).agg(
            F.count("*").alias("n_test"), F.count_if(cancel).alias("total_cancel"), F.count_if(cancel & ~good).alias("cancel_ok"),
            F.count_if(~cancel).alias("total_noncancel"), F.count_if(~cancel & good).alias("go_ok")).collect()
    finally:
        numbered.unpersist()
    rows = [(r["first_day"], r["n_train"], r["n_test"], *(r[n] for n in names), r["total_cancel"], r["cancel_ok"] / max(r["total_cancel"], 1),
             r["total_noncancel"], r["go_ok"] / max(r["total_noncancel"], 1)) for r in counts]
    return spark.createDataFrame(sorted(rows), "month date, n_train long, n_test long, " + ", ".join(f"{n} double" for n in names)
                                 + ", total_cancel long, correct_cancel double, total_noncancel long, correct_noncancel double")
