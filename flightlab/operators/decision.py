"""The meeting decision table: on-time share by distance bin and departure delay.

The plan makes one pass over the flights.  Departed training-day flights are
reduced to a compact histogram keyed by (distance, delay bin) with row and
on-time counts; the histogram is small (distinct distances x delay bins) and
is checkpointed, and both the exact distance quantiles and the grid are
computed from it.  The grid has at most bins x delay bins rows, so picking the
best cell per bin is a window over a handful of rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlab.operators.filters import departed, ontime_flag
from flightlab.operators.joins import train_day_join
from flightlab.operators.quantiles import (approx_quantiles, exact_quantiles_from_histogram)
from flightlab.session import cut_lineage

log = logging.getLogger(__name__)

DISTANCE_PROBS = [0.0, 0.2, 0.4, 0.6, 0.8]
DELAY_EDGES = list(range(10, 20))   # delay bins [10, 11) ... [18, 19)
TARGET = 0.7


def decision_rows(flights: DataFrame, traindays: DataFrame) -> DataFrame:
    """Departed flights on training days, with the on-time flag."""
    rows = departed(train_day_join(flights, traindays))
    return rows.select("distance", "dep_delay", ontime_flag("arr_delay").alias("ontime"))


def bin_index(value: Column, edges: list[float]) -> Column:
    """Index m of the half-open bin [edges[m], edges[m+1]) holding value, else NULL."""
    expr = None
    for m in range(len(edges) - 1):
        cond = (value >= F.lit(edges[m])) & (value < F.lit(edges[m + 1]))
        expr = F.when(cond, F.lit(m)) if expr is None else expr.when(cond, F.lit(m))
    return expr if expr is not None else F.lit(None).cast("int")


def bin_lower_edge(value: Column, edges: list) -> Column:
    """Lower edge of the half-open bin holding value (first matching bin), else NULL."""
    expr = None
    for m in range(len(edges) - 1):
        cond = (value >= F.lit(edges[m])) & (value < F.lit(edges[m + 1]))
        expr = (F.when(cond, F.lit(edges[m])) if expr is None
                else expr.when(cond, F.lit(edges[m])))
    return expr if expr is not None else F.lit(None)


def delay_histogram(rows: DataFrame, delay_edges: list = DELAY_EDGES) -> DataFrame:
    """(distance, delay_thresh) -> n, n_ontime; delay_thresh NULL outside the delay bins.

    Keeping out-of-range delays as a NULL bin keeps their distances in the
    histogram, which the distance quantiles need.
    """
    return (rows
            .withColumn("delay_thresh", bin_lower_edge(F.col("dep_delay"), delay_edges).cast("int"))
            .groupBy("distance", "delay_thresh")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("ontime").cast("long").alias("n_ontime")))


def distance_edges_exact(hist: DataFrame, probs: list = DISTANCE_PROBS) -> list:
    per_distance = hist.groupBy("distance").agg(F.sum("n").alias("n"))
    return exact_quantiles_from_histogram(per_distance, "distance", "n", probs)


def grid_from_histogram(hist: DataFrame, dist_edges: list) -> DataFrame:
    """Non-empty cells of distance bins x delay bins with counts and on-time share."""
    edges = [float(e) for e in dist_edges]
    cells = (hist.where(F.col("delay_thresh").isNotNull())
             .withColumn("dist_thresh", bin_lower_edge(F.col("distance"), edges).cast("double"))
             .where(F.col("dist_thresh").isNotNull())
             .groupBy("dist_thresh", "delay_thresh")
             .agg(F.sum("n").cast("long").alias("n"), F.sum("n_ontime").cast("long").alias("n_ontime")))
    return cells.where(F.col("n") > 0).select(
        "dist_thresh", "delay_thresh", "n",
        (F.col("n_ontime") / F.col("n")).alias("frac_ontime"))


def target_score(grid: DataFrame, target: float = TARGET) -> DataFrame:
    return grid.withColumn("score", F.abs(F.col("frac_ontime") - F.lit(target)))


def best_cells(scored: DataFrame) -> DataFrame:
    """Per distance bin, the cell with the lowest score; the lower delay wins ties."""
    w = Window.partitionBy("dist_thresh").orderBy(F.col("score").asc(), F.col("delay_thresh").asc())
    return (scored.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select("dist_thresh", "delay_thresh", "frac_ontime", "score"))


def ontime_cell(rows: DataFrame, d0: float, d1: float, l0: float, l1: float) -> DataFrame:
    """On-time share of rows inside [d0, d1) x [l0, l1); NULL share when empty."""
    cell = rows.where((F.col("distance") >= d0) & (F.col("distance") < d1)
                      & (F.col("dep_delay") >= l0) & (F.col("dep_delay") < l1))
    agg = cell.agg(F.count(F.lit(1)).alias("n"),
                   F.coalesce(F.sum("ontime"), F.lit(0)).cast("long").alias("n_ontime"))
    return agg.select("n", "n_ontime",
                      F.when(F.col("n") > 0, F.col("n_ontime") / F.col("n")).alias("frac_ontime"))


class DecisionTable:
    """Result of a decision-table build: the table, the grid and the distance edges."""

    def __init__(self, table: DataFrame, grid: DataFrame, edges: list):
        self.table = table
        self.grid = grid
        self.edges = edges


def build_decision_table(flights: DataFrame, traindays: DataFrame, *,
                         probs: list = DISTANCE_PROBS, delay_edges: list = DELAY_EDGES,
                         target: float = TARGET, approximate: bool = False,
                         relative_error: float = 0.02) -> DecisionTable:
    """Build the decision table.

    ``approximate=False`` uses exact distance quantiles from the histogram (one
    pass over flights); ``approximate=True`` uses ``percentile_approx`` with the
    given relative error (a second pass over the rows).
    """
    rows = decision_rows(flights, traindays)
    hist = cut_lineage(delay_histogram(rows, delay_edges))
    if approximate:
        edges = approx_quantiles(rows, "distance", probs, relative_error)
    else:
        edges = distance_edges_exact(hist, probs)
    edges = [float(e) for e in edges if e is not None]
    log.info("decision table distance edges: %s", edges)
    if len(edges) < 2:
        empty = hist.sparkSession.createDataFrame(
            [], "dist_thresh double, delay_thresh int, n bigint, frac_ontime double")
        grid = empty
    else:
        grid = grid_from_histogram(hist, edges)
    table = best_cells(target_score(grid, target))
    return DecisionTable(table, grid, edges)
