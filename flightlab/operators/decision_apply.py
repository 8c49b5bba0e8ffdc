"""Applying a decision table to flights.

The distance bin of each flight is computed from the (five) edge values as a
CASE expression, so attaching the table is a broadcast equi-join on the bin's
lower edge rather than a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.operators.decision import bin_lower_edge
from flightlab.operators.filters import departed


def with_decisions(flights: DataFrame, table: DataFrame, edges: list[float]) -> DataFrame:
    """Departed flights with dist_thresh, delay_thresh and decision; NULL where the table has no row for the distance.

    The decision is to cancel when the departure delay exceeds the cut-off of the flight's distance bin.
    """
    bins = table.select(F.col("dist_thresh").alias("_bin"), F.col("dist_thresh"),
                        F.col("delay_thresh").cast("double").alias("delay_thresh"))
    rows = departed(flights).withColumn("_bin", bin_lower_edge(F.col("distance"), [float(e) for e in edges])
                                        .cast("double"))
    decision = (F.when(F.col("delay_thresh").isNull(), F.lit(None).cast("string"))
                .when(F.col("dep_delay") > F.col("delay_thresh"), F.lit("cancel"))
                .otherwise(F.lit("go")))
    return rows.join(F.broadcast(bins), "_bin", "left").withColumn("decision", decision).drop("_bin")


def apply_decision_table(flights: DataFrame, table: DataFrame, edges: list[float]) -> DataFrame:
    """The decision for every departed flight, with the cut-off that it rests on."""
    return with_decisions(flights, table, edges).select(
        "flight_id", "distance", "dep_delay", "dist_thresh", "delay_thresh", "decision")
