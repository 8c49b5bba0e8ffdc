"""Decisions, probabilities and models judged on held-out days."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np

from flightlab.models import judging
from flightlab.models.logistic import FEATURES, Weights
from flightlab.operators import connections
from flightlab.plans import airports, evaluation
from tests.conftest import assert_same_rows


def test_table_evaluation_and_calibration_match_sql(spark, sf_dir, duck, tmp_path):
    out = str(tmp_path / "job")
    assert_same_rows(evaluation.decision_table_evaluate(spark, sf_dir, out), duck, evaluation.DECISION_TABLE_EVALUATE_SQL)
    assert spark.read.option("header", True).csv(out + "/table").count() > 0 and spark.read.json(out + "/evaluation").count() == 1
    assert_same_rows(evaluation.probability_calibration(spark, sf_dir), duck, evaluation.PROBABILITY_CALIBRATION_SQL)


def test_bands_at_their_limits(spark):
    # Made-up probabilities: exact limits, the number just below one, 0 and 1.
    below = float(np.nextafter(0.6, 0))
    rows = spark.createDataFrame([(p, 1.0) for p in (0.0, 0.3, below, 0.6, 0.7, 0.9, 1.0)], "p double, label double")
    found = {r["band"]: r["n"] for r in judging.calibration(rows).collect()}
    assert found == {0: 1, 3: 1, 5: 1, 6: 1, 7: 1, 9: 2}
    assert judging.calibration(rows.limit(0)).count() == 0


def test_comparison_follows_from_the_reported_weights(spark, sf_dir, tmp_path):
    row = evaluation.decision_comparison(spark, sf_dir, str(tmp_path / "a")).first()
    data = evaluation.decided_holdout(spark, sf_dir, str(tmp_path / "b")).where("decision is not null").select(
        "fl_date", "decision", "arr_delay", *FEATURES).toPandas()
    z = row["intercept"] + data[FEATURES].to_numpy() @ np.array([row[f"w_{c}"] for c in FEATURES])
    late = data["arr_delay"] >= 15
    table, model = (data["decision"] == "cancel") == late, (1 / (1 + np.exp(-z)) < 0.7) == late
    gain = model.mean() - table.mean()
    days = (model.astype(float) - table.astype(float) - gain).groupby(data["fl_date"]).sum()
    assert row["n"] == len(data) > 0
    assert np.allclose([row["table_right"], row["model_right"], row["gain"], row["std_error"]],
                       [table.mean(), model.mean(), gain, np.sqrt((days ** 2).sum()) / len(data)], atol=1e-12)


def test_comparison_without_flights(spark):
    empty = spark.createDataFrame([], "fl_date date, decision string, arr_delay double, dep_delay double, taxi_out double, distance double")
    assert judging.compare_decisions(empty, Weights(0.0, 0.0, 0.0, 0.0)) == {
        "n": 0, "table_right": None, "model_right": None, "gain": None, "std_error": None}


def test_recent_delay_models_are_fitted_and_saved(spark, sf_dir, tmp_path):
    out = str(tmp_path / "models")
    found = {r["model"]: r for r in evaluation.recent_delay_train_evaluate(spark, sf_dir, out).collect()}
    data = evaluation.recent_delay_examples(spark, sf_dir).toPandas()
    x, label = np.array(data["features"].tolist()), data["label"].to_numpy()
    train = data["is_train_day"].to_numpy(dtype=bool)
    names = [*FEATURES, "avg_dep_delay", "avg_arr_delay"]
    for model, size in (("base", 3), ("recent", 5)):
        row = found[model]
        p = 1 / (1 + np.exp(-row["intercept"] - x[:, :size] @ np.array([row[f"w_{c}"] for c in names[:size]])))
        error = (label - p)[train]
        assert abs(error.mean()) < 1e-3
        assert (np.abs((error[:, None] * x[train, :size]).mean(axis=0) / x[train, :size].std(axis=0)) < 1e-3).all()
        q = np.clip(p[~train], 1e-7, 1 - 1e-7)
        assert np.isclose(row["log_loss"], -(label[~train] * np.log(q) + (1 - label[~train]) * np.log(1 - q)).mean())
        assert (row["n_train"], row["n_test"], row["total_cancel"]) == (train.sum(), (~train).sum(), (p[~train] < 0.7).sum())
        assert spark.read.parquet(f"{out}/{model}/data").count() == 1
    assert found["base"]["w_avg_dep_delay"] is None and spark.read.json(out + "/evaluation").count() == 1


def test_connection_risk_matches_sql(spark, sf_dir, duck):
    assert_same_rows(airports.connection_risk(spark, sf_dir), duck, airports.CONNECTION_RISK_SQL)


def test_connections_equal_brute_force_without_pairing_flights(spark):
    # Made-up flights between two airports, early and late ones, at times with fractions of a minute.
    rng, start = random.Random(4), dt.datetime(2015, 3, 1)
    later = lambda at, minutes: at + dt.timedelta(minutes=minutes)
    rows = []
    for i in range(300):
        leaves, delay, late = later(start, rng.randrange(600)), rng.choice([-40.0, -5.0, 0.0, 12.5, 90.0]), rng.choice([None, -20.0, 0.0, 7.5, 130.0])
        rows.append(("ab"[i % 2], "ba"[i % 2], leaves, later(leaves, int(delay)), later(leaves, int(delay) + rng.randrange(40, 90)), delay, late, 0, int(i % 50 == 0)))
    found = connections.connection_risk(spark.createDataFrame(
        rows, "origin_airport_seq_id string, dest_airport_seq_id string, crs_dep_time timestamp_ntz, dep_time timestamp_ntz, arr_time timestamp_ntz, "
              "dep_delay double, arr_delay double, cancelled int, diverted int"), least=40, most=130)
    expected = defaultdict(lambda: [0, 0])
    flown = [(o, d, s, later(s, delay), later(s, delay) + (a - t), late) for o, d, s, t, a, delay, late, _, diverted in rows if not diverted]
    for _, airport, _, _, arrived, late in flown:
        for origin, _, leaves, left, _, _ in flown if late is not None else []:
            transfer = (leaves - later(arrived, -late)) / dt.timedelta(minutes=1)
            if origin == airport and 40 <= transfer < 130:
                count = expected[airport, int(transfer // 30 * 30)]
                count[0] += 1
                count[1] += left < later(arrived, 40)
    assert {(r[0], r[1]): [r[2], r[3]] for r in found.collect()} == expected
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
