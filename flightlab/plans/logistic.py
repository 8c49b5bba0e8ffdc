"""Logistic on-time model jobs: examples, scoring, evaluation, fitting and the whole job."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import tables
from flightlab.models import logistic as lg
from flightlab.models.walk_forward import evaluate_months
from flightlab.operators import filters as flt
from flightlab.session import scratch_path
from flightlab.sources.sinks import write_json_document

log = logging.getLogger(__name__)

_W = lg.EXAMPLE_WEIGHTS
_P_SQL = (f"1.0 / (1.0 + exp(-({_W.intercept!r} + ({_W.w_dep_delay!r}) * dep_delay + ({_W.w_taxi_out!r}) * taxi_out"
          f" + ({_W.w_distance!r}) * distance)))")


def _labeled_sql(flag: str) -> str:
    return f"""
SELECT f.flight_id, CASE WHEN f.arr_delay < 15 THEN 1.0 ELSE 0.0 END AS label,
       f.dep_delay, f.taxi_out, f.distance
FROM flights f JOIN traindays t ON f.fl_date = t.fl_date
WHERE t.is_train_day = {flag} AND f.cancelled = 0 AND f.diverted = 0 AND f.arr_delay IS NOT NULL
  AND f.dep_delay IS NOT NULL AND f.taxi_out IS NOT NULL AND f.distance IS NOT NULL
"""


LABELED_FEATURES_SQL = ("SELECT flight_id, label, [dep_delay, taxi_out, distance] AS features FROM ("
                        + _labeled_sql("TRUE") + ")")
PREDICT_PROBABILITY_SQL = f"SELECT flight_id, label, {_P_SQL} AS p FROM ({_labeled_sql('TRUE')})"
PREDICT_CLASS_SQL = (f"SELECT flight_id, label, CASE WHEN {_P_SQL} > 0.5 THEN 1 ELSE 0 END AS predicted "
                     f"FROM ({_labeled_sql('TRUE')})")
HOLDOUT_PROBABILITY_SQL = f"(SELECT label, {_P_SQL} AS p FROM ({_labeled_sql('FALSE')}))"
_TRAIN_P = f"(SELECT label, {_P_SQL} AS p FROM ({_labeled_sql('TRUE')}))"
THRESHOLD_EVALUATION_SQL = f"""
SELECT count(*) FILTER (WHERE p < 0.7) AS total_cancel,
       CAST(count(*) FILTER (WHERE p < 0.7 AND label = 0) AS DOUBLE) / greatest(count(*) FILTER (WHERE p < 0.7), 1) AS correct_cancel,
       count(*) FILTER (WHERE p >= 0.7) AS total_noncancel,
       CAST(count(*) FILTER (WHERE p >= 0.7 AND label = 1) AS DOUBLE) / greatest(count(*) FILTER (WHERE p >= 0.7), 1) AS correct_noncancel
FROM {HOLDOUT_PROBABILITY_SQL}
"""
ACCURACY_SQL = f"""SELECT count(*) AS n, avg(CASE WHEN (CASE WHEN p > 0.5 THEN 1.0 ELSE 0.0 END) = label
                   THEN 1.0 ELSE 0.0 END) AS accuracy FROM {_TRAIN_P}"""
LOG_LOSS_SQL = f"""SELECT count(*) AS n, avg(-(label * ln(least(greatest(p, 1e-7), 1 - 1e-7))
                   + (1 - label) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7)))) AS log_loss FROM {_TRAIN_P}"""
RMSE_SQL = f"SELECT count(*) AS n, sqrt(avg((p - label) * (p - label))) AS rmse FROM {_TRAIN_P}"
CANCEL_DECISION_SQL = f"""
SELECT flight_id, {_P_SQL} AS p,
       CASE WHEN {_P_SQL} IS NULL THEN NULL WHEN {_P_SQL} < 0.7 THEN 'cancel' ELSE 'go' END AS decision
FROM flights
"""


def _labeled(spark, sf_dir, days="train"):
    return lg.labeled_features(tables.flights(spark, sf_dir), tables.traindays(spark, sf_dir), days)


def labeled_features(spark: SparkSession, sf_dir: str, days: str = "train") -> DataFrame:
    return _labeled(spark, sf_dir, days)


def predict_probability(spark: SparkSession, sf_dir: str, weights: lg.Weights = lg.EXAMPLE_WEIGHTS) -> DataFrame:
    return lg.predict_probability(_labeled(spark, sf_dir), weights)


def predict_class(spark: SparkSession, sf_dir: str, weights: lg.Weights = lg.EXAMPLE_WEIGHTS,
                  threshold: float = 0.5) -> DataFrame:
    return lg.predict_class(_labeled(spark, sf_dir), weights, threshold)


def _holdout_scored(spark, sf_dir, weights):
    return lg.predict_probability(_labeled(spark, sf_dir, "holdout"), weights)


def threshold_evaluation(spark: SparkSession, sf_dir: str, weights: lg.Weights = lg.EXAMPLE_WEIGHTS,
                         out_path: str | None = None) -> DataFrame:
    """The four evaluation figures on held-out days, also written as one JSON object."""
    result = lg.threshold_evaluation(_holdout_scored(spark, sf_dir, weights))
    row = result.first()
    write_json_document(spark, row.asDict(), out_path or scratch_path(spark, "evaluation"))
    return spark.createDataFrame([tuple(row)], result.schema)


def _scored(spark, sf_dir, weights, days):
    return lg.predict_probability(_labeled(spark, sf_dir, days), weights)


def accuracy(spark: SparkSession, sf_dir: str, weights: lg.Weights = lg.EXAMPLE_WEIGHTS,
             days: str = "train") -> DataFrame:
    return lg.accuracy(_scored(spark, sf_dir, weights, days))


def log_loss(spark: SparkSession, sf_dir: str, weights: lg.Weights = lg.EXAMPLE_WEIGHTS,
             days: str = "train") -> DataFrame:
    return lg.log_loss(_scored(spark, sf_dir, weights, days))


def rmse(spark: SparkSession, sf_dir: str, weights: lg.Weights = lg.EXAMPLE_WEIGHTS,
         days: str = "train") -> DataFrame:
    return lg.rmse(_scored(spark, sf_dir, weights, days))


def cancel_decision(spark: SparkSession, sf_dir: str, weights: lg.Weights = lg.EXAMPLE_WEIGHTS,
                    threshold: float = lg.CANCEL_THRESHOLD) -> DataFrame:
    """A meeting decision for every flight; NULL when a feature is missing."""
    f = tables.flights(spark, sf_dir)
    p = lg.probability(weights, F.array("dep_delay", "taxi_out", "distance"))
    return flt.cancel_decision(f.select("flight_id", p.alias("p")), threshold)


def _weights_frame(spark: SparkSession, w: lg.Weights) -> DataFrame:
    return spark.createDataFrame([w.as_row()], "intercept double, w_dep_delay double, w_taxi_out double, "
                                               "w_distance double")


def logistic_fit(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit on training days, save the model folder, return intercept and weights."""
    model = lg.fit_logistic(_labeled(spark, sf_dir, "train"))
    model.write().overwrite().save(model_path or scratch_path(spark, "logistic-model"))
    return _weights_frame(spark, lg.model_weights(model))


def model_roundtrip(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Score held-out rows with the fitted model, save it, load it in a new session, score again."""
    model = lg.fit_logistic(_labeled(spark, sf_dir, "train"))
    model_path = model_path or scratch_path(spark, "logistic-model")
    model.write().overwrite().save(model_path)
    other = spark.newSession()
    loaded = LogisticRegressionModel.read().session(other).load(model_path)
    if lg.model_weights(loaded) != lg.model_weights(model):
        raise AssertionError("loaded model parameters differ from the saved ones")
    holdout = lg.labeled_features(tables.flights(other, sf_dir), tables.traindays(other, sf_dir), "holdout")
    before = lg.model_probability(model, holdout, "p_before")
    both = lg.model_probability(loaded, before, "p_after")
    return both.select("flight_id", "p_before", "p_after")


def logistic_train_evaluate(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Whole job: fit on training days, save, evaluate the reported weights on held-out days."""
    out_path = out_path or scratch_path(spark, "logistic-job")
    model = lg.fit_logistic(_labeled(spark, sf_dir, "train"))
    model.write().overwrite().save(out_path + "/model")
    w = lg.model_weights(model)
    evaluation = lg.threshold_evaluation(_holdout_scored(spark, sf_dir, w)).first()
    write_json_document(spark, evaluation.asDict(), out_path + "/evaluation")
    log.info("logistic model %s evaluation %s", w, evaluation.asDict())
    row = w.as_row() + tuple(evaluation)
    return spark.createDataFrame(
        [row], "intercept double, w_dep_delay double, w_taxi_out double, w_distance double, "
               "total_cancel bigint, correct_cancel double, total_noncancel bigint, correct_noncancel double")


def response_curve(spark: SparkSession, sf_dir: str, dep_delay: float = 20.0, taxi_out: float = 10.0,
                   distances: tuple = (10, 2000, 10)) -> DataFrame:
    """On-time probability of the model fitted on training days along a distance grid.

    Delay and taxi-out are held fixed; the grid is start, stop (exclusive) and step in miles.
    """
    w = lg.model_weights(lg.fit_logistic(_labeled(spark, sf_dir, "train")))
    start, stop, step = distances
    grid = spark.range(start, stop, step).select(F.col("id").cast("double").alias("distance"))
    feats = F.array(F.lit(float(dep_delay)), F.lit(float(taxi_out)), F.col("distance"))
    return grid.select("distance", lg.probability(w, feats).alias("p"))


def walk_forward_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the model would have decided in each month, had it been fitted on all months before."""
    rows = flt.completed(tables.flights(spark, sf_dir)).dropna(subset=["fl_date", "arr_delay", *lg.FEATURES])
    return evaluate_months(rows.select(F.trunc("fl_date", "month").alias("month"),
                                       (F.col("arr_delay") < flt.LATE_MINUTES).cast("double").alias("label"), *lg.FEATURES))
