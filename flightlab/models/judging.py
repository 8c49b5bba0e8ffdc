"""Judging on-time models and decision rules on flights that they were not made from.

Every figure is an aggregate over flights, so only a few numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.models.logistic import CANCEL_THRESHOLD, FEATURES, Weights, probability
from flightlab.operators.filters import LATE_MINUTES
from flightlab.session import cut_lineage

BANDS = 10


def linear_probability(intercept: float, weights: Sequence[float], features: str = "features") -> Column:
    """On-time probability under a logistic model with any number of features."""
    score = sum((F.lit(float(w)) * F.col(features)[i] for i, w in enumerate(weights)), F.lit(float(intercept)))
    return 1 / (1 + F.exp(-score))


def fitted_probability(model: LogisticRegressionModel) -> Column:
    return linear_probability(model.intercept, model.coefficients.toArray())


def decision_evaluation(decided: DataFrame) -> DataFrame:
    """Counts and correct shares of 'cancel' and 'go' decisions, and how many flights got no decision.

    A 'cancel' is correct when the flight was not on time, a 'go' when it was.  A share over no flights is 0.
    """
    cancel, go = F.col("decision") == "cancel", F.col("decision") == "go"
    ontime = F.col("arr_delay") < LATE_MINUTES
    counts = decided.agg(F.count_if(cancel).alias("total_cancel"), F.count_if(cancel & ~ontime).alias("cancel_ok"),
                         F.count_if(go).alias("total_noncancel"), F.count_if(go & ontime).alias("go_ok"),
                         F.count_if(F.col("decision").isNull()).alias("undecided"))
    return counts.select("total_cancel", (F.col("cancel_ok") / F.greatest("total_cancel", F.lit(1))).alias("correct_cancel"),
                         "total_noncancel", (F.col("go_ok") / F.greatest("total_noncancel", F.lit(1))).alias("correct_noncancel"),
                         "undecided")


def calibration(scored: DataFrame) -> DataFrame:
    """Per tenth of probability: how many examples, their mean probability and the share that was on time.

    A band includes its lower limit; the last one includes 1 too.  Bands without examples are left out.
    """
    # Comparing with each limit keeps a probability just below one in its band; multiplying would round it up.
    band = sum(((F.col("p") >= b / BANDS).cast("int") for b in range(1, BANDS)), F.lit(0))
    return scored.groupBy(band.alias("band")).agg(
        F.count("*").alias("n"), F.avg("p").alias("mean_p"), F.avg("label").alias("ontime_share"))


def compare_decisions(decided: DataFrame, weights: Weights) -> dict:
    """How often the decision table and the logistic model decide right on the same flights, and how sure the difference is.

    Flights of one day share their weather and their delays, so whole days are the unit of chance: the
    standard error comes from the scatter of each day's difference, not from single flights.  Without
    flights all figures but ``n`` are None.
    """
    p = probability(weights, F.array(*(F.col(c).cast("double") for c in FEATURES)))
    late = F.col("arr_delay") >= LATE_MINUTES
    table_right = (F.col("decision") == "cancel") == late
    model_right = (p < CANCEL_THRESHOLD) == late
    days = cut_lineage(decided.groupBy("fl_date").agg(
        F.count("*").alias("n"), F.count_if(table_right).alias("table_right"), F.count_if(model_right).alias("model_right")))
    n, by_table, by_model = days.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("table_right"), F.sum("model_right")).first()
    if not n:
        return {"n": 0, "table_right": None, "model_right": None, "gain": None, "std_error": None}
    gain = (by_model - by_table) / n
    excess = F.col("model_right") - F.col("table_right") - gain * F.col("n")
    return {"n": n, "table_right": by_table / n, "model_right": by_model / n, "gain": gain,
            "std_error": days.agg(F.sqrt(F.sum(excess * excess))).first()[0] / n}
