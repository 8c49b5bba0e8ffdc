"""The punctuality report and the walk-forward evaluation."""

import numpy as np
from pyspark.sql import functions as F

from flightlab.models.logistic import FEATURES
from flightlab.models.walk_forward import evaluate_months
from flightlab.plans import logistic, reports
from tests.conftest import assert_same_rows


def test_punctuality_report_matches_sql(spark, sf_dir, duck):
    assert_same_rows(reports.punctuality_report(spark, sf_dir), duck, reports.PUNCTUALITY_REPORT_SQL)


def test_percentile_is_the_smallest_delay_that_nine_tenths_do_not_exceed(spark):
    # Made-up flights: delays 1 to 10, a cancelled one, and a carrier that only had cancellations.
    rows = [("2015-01-03", " aa", "X", 0, 0, float(d)) for d in range(1, 11)] + [("2015-01-04", "AA", "X", 1, 0, None), ("2015-01-04", "BB", "X", 1, 0, None)]
    flights = spark.createDataFrame(rows, "day string, carrier string, origin string, cancelled int, diverted int, arr_delay double")
    found = {(r["carrier"], r["origin"]): tuple(r)[3:] for r in reports.punctuality(flights.withColumn("fl_date", F.to_date("day"))).collect()}
    assert found[("AA", "X")] == (11, 1, 0, 1.0, 5.5, 9.0) == found[("AA", None)]
    assert found[("BB", "X")] == (1, 1, 0, None, None, None)
    assert found[(None, None)] == found[(None, "X")] == (12, 2, 0, 1.0, 5.5, 9.0)


def test_each_month_is_fitted_on_the_months_before(spark, sf_dir):
    found = {r["month"]: r for r in logistic.walk_forward_evaluation(spark, sf_dir).collect()}
    rows = spark.read.parquet(f"{sf_dir}/flights.parquet").where("cancelled = 0 and diverted = 0").dropna(subset=["arr_delay", *FEATURES])
    data = rows.select(F.trunc("fl_date", "month").alias("month"), (F.col("arr_delay") < 15).cast("double").alias("label"), *FEATURES).toPandas()
    months = sorted(data["month"].unique())
    assert sorted(found) == months[1:]
    for month in months[1:]:
        row, before, own = found[month], data[data["month"] < month], data[data["month"] == month]
        weights = np.array([row[f"w_{c}"] for c in FEATURES])
        p = lambda part: 1 / (1 + np.exp(-(row["intercept"] + part[FEATURES].to_numpy() @ weights)))
        error = before["label"].to_numpy() - p(before)
        assert abs(error.mean()) < 1e-3
        assert (np.abs((error[:, None] * before[FEATURES].to_numpy()).mean(axis=0) / before[FEATURES].std().to_numpy()) < 1e-3).all()
        cancel = p(own) < 0.7
        assert (row["n_train"], row["n_test"], row["total_cancel"]) == (len(before), len(own), cancel.sum())
        assert np.isclose(row["correct_cancel"], (own["label"][cancel] == 0).mean())


def test_weights_do_not_depend_on_later_months(spark):
    # Made-up examples; the third month has just one label and would lead any fit astray.
    rng = np.random.default_rng(0)
    rows = [(f"2015-0{m}-01", float(m == 3 or rng.random() < 0.5), *map(float, rng.normal(size=3))) for m in (1, 2, 3) for _ in range(60)]
    table = spark.createDataFrame(rows, "day string, label double, dep_delay double, taxi_out double, distance double").withColumn("month", F.to_date("day"))
    short, full = (sorted(map(tuple, evaluate_months(t).collect())) for t in (table.where("month < '2015-03-01'"), table))
    assert len(short) == 1 and len(full) == 2 and np.allclose(short[0][1:], full[0][1:])
    assert evaluate_months(table.where("month = '2015-01-01'")).count() == evaluate_months(table.limit(0)).count() == 0
