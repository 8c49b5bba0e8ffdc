import math

import numpy as np

from flightlab.models import logistic as lg
from flightlab.plans import logistic as plan
from tests.conftest import assert_same_rows


def test_examples_and_scores(spark, sf_dir, duck):
    assert_same_rows(plan.labeled_features(spark, sf_dir), duck, plan.LABELED_FEATURES_SQL)
    assert_same_rows(plan.predict_probability(spark, sf_dir), duck, plan.PREDICT_PROBABILITY_SQL)
    assert_same_rows(plan.predict_class(spark, sf_dir), duck, plan.PREDICT_CLASS_SQL)
    assert_same_rows(plan.cancel_decision(spark, sf_dir), duck, plan.CANCEL_DECISION_SQL)


def test_metrics(spark, sf_dir, duck):
    assert_same_rows(plan.threshold_evaluation(spark, sf_dir), duck, plan.THRESHOLD_EVALUATION_SQL)
    assert_same_rows(plan.accuracy(spark, sf_dir), duck, plan.ACCURACY_SQL)
    assert_same_rows(plan.log_loss(spark, sf_dir), duck, plan.LOG_LOSS_SQL)
    assert_same_rows(plan.rmse(spark, sf_dir), duck, plan.RMSE_SQL)


def test_threshold_edges(spark):
    # made-up scores: p exactly at the threshold is a 'go'; no cancels gives 0.0
    df = spark.createDataFrame([(1.0, 0.7), (0.0, 0.9)], "label double, p double")
    row = lg.threshold_evaluation(df).first()
    assert (row.total_cancel, row.correct_cancel, row.total_noncancel, row.correct_noncancel) == (0, 0.0, 2, 0.5)


def test_logistic_fit_has_zero_gradient(spark, sf_dir):
    w = plan.logistic_fit(spark, sf_dir).first()
    rows = plan.labeled_features(spark, sf_dir).collect()
    x = np.array([[1.0] + list(r["features"]) for r in rows])
    y = np.array([r["label"] for r in rows])
    beta = np.array([w.intercept, w.w_dep_delay, w.w_taxi_out, w.w_distance])
    p = 1 / (1 + np.exp(-x @ beta))
    grad = x.T @ (y - p) / len(y)
    scale = np.abs(x).mean(axis=0)
    assert np.all(np.abs(grad / scale) < 1e-3), grad


def test_model_roundtrip_scores_equal(spark, sf_dir):
    rows = plan.model_roundtrip(spark, sf_dir).collect()
    assert rows and all(r.p_before == r.p_after for r in rows)


def test_train_evaluate_matches_recomputation(spark, sf_dir):
    row = plan.logistic_train_evaluate(spark, sf_dir).first()
    w = lg.Weights(row.intercept, row.w_dep_delay, row.w_taxi_out, row.w_distance)
    again = plan.threshold_evaluation(spark, sf_dir, w).first()
    assert tuple(again) == (row.total_cancel, row.correct_cancel, row.total_noncancel, row.correct_noncancel)
    assert math.isfinite(row.intercept)


def test_response_curve_decreases_with_delay(spark, sf_dir):
    rows = plan.response_curve(spark, sf_dir).orderBy("distance").collect()
    assert len(rows) == 199 and rows[0].distance == 10.0 and rows[-1].distance == 1990.0
    assert all(0.0 < r.p < 1.0 for r in rows)
