"""Jobs that judge the decision table and the on-time models on held-out days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import tables
from flightlab.models import judging
from flightlab.models import logistic as lg
from flightlab.operators import filters as flt
from flightlab.operators.decision import build_decision_table
from flightlab.operators.decision_apply import with_decisions
from flightlab.operators.records import latest_records
from flightlab.plans.airports import recent_delay_features
from flightlab.plans.decision import DECISION_TABLE_SQL
from flightlab.plans.logistic import HOLDOUT_PROBABILITY_SQL
from flightlab.session import cut_lineage, scratch_path, sized_broadcast
from flightlab.sources.sinks import write_csv, write_json_document

#: Fits that are compared with each other go closer to the optimum than a single one needs.
CLOSE_FIT = 1e-10

DECISION_TABLE_EVALUATE_SQL = DECISION_TABLE_SQL + """,
best AS (SELECT dist_thresh, delay_thresh FROM scored WHERE rk = 1),
judged AS (
  SELECT f.arr_delay < 15 AS ontime, f.dep_delay > best.delay_thresh AS cancel
  FROM flights f JOIN traindays t ON f.fl_date = t.fl_date AND NOT t.is_train_day
  LEFT JOIN bins ON f.distance >= bins.lo AND f.distance < bins.hi
  LEFT JOIN best ON best.dist_thresh = bins.lo
  WHERE f.cancelled = 0 AND f.diverted = 0 AND f.arr_delay IS NOT NULL AND f.dep_delay IS NOT NULL
    AND f.taxi_out IS NOT NULL AND f.distance IS NOT NULL
)
SELECT count(*) FILTER (WHERE cancel) AS total_cancel,
       count(*) FILTER (WHERE cancel AND NOT ontime) / greatest(count(*) FILTER (WHERE cancel), 1) AS correct_cancel,
       count(*) FILTER (WHERE NOT cancel) AS total_noncancel,
       count(*) FILTER (WHERE NOT cancel AND ontime) / greatest(count(*) FILTER (WHERE NOT cancel), 1) AS correct_noncancel,
       count(*) FILTER (WHERE cancel IS NULL) AS undecided
FROM judged
"""

PROBABILITY_CALIBRATION_SQL = f"""
SELECT CAST(least(floor(p * 10), 9) AS INTEGER) AS band, count(*) AS n, avg(p) AS mean_p, avg(label) AS ontime_share
FROM {HOLDOUT_PROBABILITY_SQL} GROUP BY 1
"""


def decided_holdout(spark: SparkSession, sf_dir: str, table_path: str) -> DataFrame:
    """Complete held-out flights with the decision of the table built on training days, which is also written as CSV."""
    flights, days = tables.flights(spark, sf_dir), tables.traindays(spark, sf_dir)
    built = build_decision_table(flights, days)
    table = cut_lineage(built.table)
    write_csv(table, table_path, single_file=True)
    return with_decisions(lg.complete_flights(flights, days, "holdout"), table, built.edges)


def decision_table_evaluate(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the decision table on training days and count its right decisions on held-out days."""
    out_path = out_path or scratch_path(spark, "decision-table-job")
    result = judging.decision_evaluation(decided_holdout(spark, sf_dir, out_path + "/table"))
    row = result.first()
    write_json_document(spark, row.asDict(), out_path + "/evaluation")
    return spark.createDataFrame([tuple(row)], result.schema)


def probability_calibration(spark: SparkSession, sf_dir: str, weights: lg.Weights = lg.EXAMPLE_WEIGHTS) -> DataFrame:
    """Whether the probabilities of given weights come true on held-out days."""
    examples = lg.labeled_features(tables.flights(spark, sf_dir), tables.traindays(spark, sf_dir), "holdout")
    return judging.calibration(lg.predict_probability(examples, weights))


def decision_comparison(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """The decision table against the logistic model, both from training days, on the same held-out flights."""
    out_path = out_path or scratch_path(spark, "decision-comparison")
    training = lg.labeled_features(tables.flights(spark, sf_dir), tables.traindays(spark, sf_dir), "train")
    weights = lg.model_weights(lg.fit_logistic(training, tol=CLOSE_FIT))
    decided = decided_holdout(spark, sf_dir, out_path + "/table").where("decision is not null")
    found = judging.compare_decisions(decided, weights)
    return spark.createDataFrame([weights.as_row() + tuple(found.values())],
                                 "intercept double, w_dep_delay double, w_taxi_out double, w_distance double, n bigint, "
                                 "table_right double, model_right double, gain double, std_error double")


def recent_delay_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled current flights with the three features and the recent delays at both airports, and their kind of day.

    Without a flight in the hour before, the recent delay counts as 0.
    """
    names = ["flight_id", "fl_date", "arr_delay", "cancelled", "diverted", *lg.FEATURES, "archive_year", "archive_month"]
    current = lg.with_outcome_and_features(flt.completed(latest_records(tables.flights(spark, sf_dir).select(*names))))
    days = tables.traindays(spark, sf_dir).where("is_train_day is not null").select("fl_date", "is_train_day")
    recent = [F.coalesce(c, F.lit(0.0)) for c in ("avg_dep_delay", "avg_arr_delay")]
    return (current.join(recent_delay_features(spark, sf_dir), "flight_id").join(sized_broadcast(days), "fl_date")
            .select("is_train_day", (F.col("arr_delay") < flt.LATE_MINUTES).cast("double").alias("label"),
                    F.array(*(F.col(c).cast("double") for c in lg.FEATURES), *recent).alias("features")))


def recent_delay_train_evaluate(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit the model with and without the recent delays and evaluate both on held-out days.

    Both models, and the evaluation as one JSON object, are written below ``out_path``.
    """
    out_path = out_path or scratch_path(spark, "recent-delay-models")
    examples = cut_lineage(recent_delay_examples(spark, sf_dir))
    n_train, n_test = examples.agg(F.count_if("is_train_day"), F.count_if(~F.col("is_train_day"))).first()
    rows = []
    for name, size in (("base", len(lg.FEATURES)), ("recent", len(lg.FEATURES) + 2)):
        used = examples.withColumn("features", F.slice("features", 1, size))
        model = lg.fit_logistic(used.where("is_train_day"), tol=CLOSE_FIT)
        model.write().overwrite().save(f"{out_path}/{name}")
        scored = used.where(~F.col("is_train_day")).select("label", judging.fitted_probability(model).alias("p"))
        weights = [float(w) for w in model.coefficients.toArray()] + [None] * (len(lg.FEATURES) + 2 - size)
        rows.append((name, n_train, n_test, float(model.intercept), *weights, lg.log_loss(scored).first()["log_loss"],
                     *lg.threshold_evaluation(scored).first()))
    result = spark.createDataFrame(
        rows, "model string, n_train bigint, n_test bigint, intercept double, w_dep_delay double, w_taxi_out double, "
              "w_distance double, w_avg_dep_delay double, w_avg_arr_delay double, log_loss double, total_cancel bigint, "
              "correct_cancel double, total_noncancel bigint, correct_noncancel double")
    write_json_document(spark, {r[0]: dict(zip(result.columns[1:], r[1:])) for r in rows}, out_path + "/evaluation")
    return result
