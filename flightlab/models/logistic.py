"""The three-feature logistic on-time model: examples, fitting, scoring and evaluation.

Fitting uses MLlib's L-BFGS logistic regression (distributed gradient
aggregation).  Scoring with known weights is a column expression, and every
evaluation is a single aggregate over the scored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.operators import filters as flt
from flightlab.operators.joins import day_flag_join

FEATURES = ["dep_delay", "taxi_out", "distance"]
CANCEL_THRESHOLD = 0.7


@dataclass(frozen=True)
class Weights:
    intercept: float
    w_dep_delay: float
    w_taxi_out: float
    w_distance: float

    def as_row(self) -> tuple:
        return (self.intercept, self.w_dep_delay, self.w_taxi_out, self.w_distance)


# Example weights of a model fitted on training days, used where a job takes given weights.
EXAMPLE_WEIGHTS = Weights(9.4594, -0.29780, -0.30413, 0.00048775)


def complete_flights(flights: DataFrame, traindays: DataFrame, days: str = "train") -> DataFrame:
    """Completed flights of training or held-out days that have an arrival delay and all three features."""
    if days not in ("train", "holdout"):
        raise ValueError("days must be 'train' or 'holdout'")
    return with_outcome_and_features(flt.completed(day_flag_join(flights, traindays, days == "train")))


def with_outcome_and_features(rows: DataFrame) -> DataFrame:
    for name in ("arr_delay", *FEATURES):
        rows = rows.where(F.col(name).isNotNull())
    return rows


def labeled_features(flights: DataFrame, traindays: DataFrame, days: str = "train",
                     late: float = flt.LATE_MINUTES) -> DataFrame:
    """(flight_id, label, features[dep_delay, taxi_out, distance]) of completed flights."""
    return complete_flights(flights, traindays, days).select(
        "flight_id", F.when(F.col("arr_delay") < F.lit(late), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"))


def probability(weights: Weights, features: Column | str = "features") -> Column:
    """Sigmoid of the linear score of the three features."""
    x = F.col(features) if isinstance(features, str) else features
    z = (F.lit(weights.intercept) + F.lit(weights.w_dep_delay) * x[0]
         + F.lit(weights.w_taxi_out) * x[1] + F.lit(weights.w_distance) * x[2])
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def predict_probability(labeled: DataFrame, weights: Weights = EXAMPLE_WEIGHTS) -> DataFrame:
    return labeled.select("flight_id", "label", probability(weights).alias("p"))


def predict_class(labeled: DataFrame, weights: Weights = EXAMPLE_WEIGHTS, threshold: float = 0.5) -> DataFrame:
    p = probability(weights)
    return labeled.select("flight_id", "label", F.when(p > F.lit(threshold), 1).otherwise(0).alias("predicted"))


def threshold_evaluation(scored: DataFrame, threshold: float = CANCEL_THRESHOLD) -> DataFrame:
    """Counts and correct shares of cancel (p < t) and go (p >= t) decisions, in one aggregate."""
    cancel = F.col("p") < F.lit(threshold)
    go = F.col("p") >= F.lit(threshold)
    agg = scored.agg(
        F.count_if(cancel).alias("total_cancel"),
        F.count_if(cancel & (F.col("label") == 0)).alias("cancel_ok"),
        F.count_if(go).alias("total_noncancel"),
        F.count_if(go & (F.col("label") == 1)).alias("go_ok"))
    return agg.select(
        F.col("total_cancel").cast("long"),
        (F.col("cancel_ok") / F.greatest(F.col("total_cancel"), F.lit(1))).cast("double").alias("correct_cancel"),
        F.col("total_noncancel").cast("long"),
        (F.col("go_ok") / F.greatest(F.col("total_noncancel"), F.lit(1))).cast("double").alias("correct_noncancel"))


def accuracy(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    hit = (F.when(F.col("p") > F.lit(cut), 1.0).otherwise(0.0) == F.col("label")).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def log_loss(scored: DataFrame, eps: float = 1e-7) -> DataFrame:
    q = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col("label")
    term = -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("log_loss"))


def rmse(scored: DataFrame) -> DataFrame:
    d = F.col("p") - F.col("label")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(d * d)).alias("rmse"))


def fit_logistic(labeled: DataFrame, max_iter: int = 100, tol: float = 1e-6) -> LogisticRegressionModel:
    """Unpenalised logistic regression with intercept (MLlib L-BFGS, distributed)."""
    data = labeled.select("label", array_to_vector("features").alias("features"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LogisticRegression(maxIter=max_iter, tol=tol, regParam=0.0, elasticNetParam=0.0,
                                fitIntercept=True, standardization=True, family="binomial")
        return lr.fit(data)
    finally:
        data.unpersist()


def model_weights(model: LogisticRegressionModel) -> Weights:
    c = model.coefficients.toArray()
    return Weights(float(model.intercept), float(c[0]), float(c[1]), float(c[2]))


def model_probability(model: LogisticRegressionModel, labeled: DataFrame, name: str = "p") -> DataFrame:
    """Score with a fitted MLlib model; keeps the input columns and adds ``name``."""
    data = labeled.withColumn("_fv", array_to_vector("features"))
    model = model.copy()
    model.setFeaturesCol("_fv").setProbabilityCol("_prob").setRawPredictionCol("_raw") \
        .setPredictionCol("_pred")
    out = model.transform(data)
    return (out.withColumn(name, vector_to_array("_prob")[1])
            .drop("_fv", "_prob", "_raw", "_pred"))
