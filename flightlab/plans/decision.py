"""Decision-table jobs over a dataset folder (flights and traindays tables)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from flightlab import tables
from flightlab.operators import decision as dec
from flightlab.session import scratch_path
from flightlab.sources.sinks import write_csv, write_json_document

log = logging.getLogger(__name__)

# Exact distance edges and the decision table, as DuckDB SQL over views
# named flights and traindays (used to check the Spark job).
DECISION_TABLE_SQL = """
WITH r AS (
  SELECT f.distance, f.dep_delay, CASE WHEN f.arr_delay < 15 THEN 1 ELSE 0 END AS ontime
  FROM flights f JOIN traindays t ON f.fl_date = t.fl_date
  WHERE t.is_train_day AND f.dep_delay IS NOT NULL
),
total AS (SELECT count(*) AS n FROM r),
cum AS (SELECT distance, sum(count(*)) OVER (ORDER BY distance) AS c FROM r GROUP BY distance),
probs(i, p) AS (VALUES (0, 0.0), (1, 0.2), (2, 0.4), (3, 0.6), (4, 0.8)),
edges AS (
  SELECT probs.i, (SELECT min(cum.distance) FROM cum, total WHERE cum.c >= probs.p * total.n) AS e
  FROM probs
),
bins AS (SELECT a.e AS lo, b.e AS hi FROM edges a JOIN edges b ON b.i = a.i + 1),
cells AS (
  SELECT bins.lo AS dist_thresh, CAST(floor(r.dep_delay) AS INTEGER) AS delay_thresh,
         count(*) AS n, sum(r.ontime) / count(*) AS frac_ontime
  FROM r JOIN bins ON r.distance >= bins.lo AND r.distance < bins.hi
  WHERE r.dep_delay >= 10 AND r.dep_delay < 19
  GROUP BY 1, 2
),
scored AS (
  SELECT dist_thresh, delay_thresh, n, frac_ontime, abs(frac_ontime - 0.7) AS score,
         row_number() OVER (PARTITION BY dist_thresh ORDER BY abs(frac_ontime - 0.7), delay_thresh) AS rk
  FROM cells
)
"""

ONTIME_GRID_SQL = DECISION_TABLE_SQL + """
SELECT CAST(dist_thresh AS DOUBLE) AS dist_thresh, delay_thresh, n, frac_ontime FROM scored
"""

TARGET_SCORE_SQL = DECISION_TABLE_SQL + """
SELECT CAST(dist_thresh AS DOUBLE) AS dist_thresh, delay_thresh, frac_ontime, score FROM scored
"""

BEST_CELLS_SQL = DECISION_TABLE_SQL + """
SELECT CAST(dist_thresh AS DOUBLE) AS dist_thresh, delay_thresh, frac_ontime, score
FROM scored WHERE rk = 1
"""

# One cell, [500, 1000) miles by [10, 15) minutes.
ONTIME_CELL_SQL = """
WITH r AS (
  SELECT f.distance, f.dep_delay, CASE WHEN f.arr_delay < 15 THEN 1 ELSE 0 END AS ontime
  FROM flights f JOIN traindays t ON f.fl_date = t.fl_date
  WHERE t.is_train_day AND f.dep_delay IS NOT NULL
)
SELECT count(*) AS n, coalesce(sum(ontime), 0) AS n_ontime,
       CASE WHEN count(*) > 0 THEN sum(ontime) / count(*) END AS frac_ontime
FROM r WHERE distance >= 500 AND distance < 1000 AND dep_delay >= 10 AND dep_delay < 15
"""


def _build(spark: SparkSession, sf_dir: str, **kw) -> dec.DecisionTable:
    return dec.build_decision_table(tables.flights(spark, sf_dir), tables.traindays(spark, sf_dir), **kw)


def decision_table(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Exact-edge decision table, written as a headered CSV file."""
    built = _build(spark, sf_dir)
    out_path = out_path or scratch_path(spark, "decision-table")
    write_csv(built.table, out_path, single_file=True)
    return built.table


def approx_decision_table(spark: SparkSession, sf_dir: str, out_path: str | None = None,
                          relative_error: float = 0.02) -> DataFrame:
    """Decision table on approximate distance edges; the edges are logged and saved beside it."""
    built = _build(spark, sf_dir, approximate=True, relative_error=relative_error)
    out_path = out_path or scratch_path(spark, "approx-decision-table")
    write_csv(built.table, out_path + "/table", single_file=True)
    write_json_document(spark, {"distance_edges": built.edges}, out_path + "/edges")
    log.info("approximate decision table edges: %s", built.edges)
    return built.table


def ontime_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _build(spark, sf_dir).grid


def target_score(spark: SparkSession, sf_dir: str, target: float = dec.TARGET) -> DataFrame:
    grid = _build(spark, sf_dir).grid
    return dec.target_score(grid, target).select("dist_thresh", "delay_thresh", "frac_ontime", "score")


def ontime_cell(spark: SparkSession, sf_dir: str, d0: float = 500.0, d1: float = 1000.0,
                l0: float = 10.0, l1: float = 15.0) -> DataFrame:
    rows = dec.decision_rows(tables.flights(spark, sf_dir), tables.traindays(spark, sf_dir))
    return dec.ontime_cell(rows, d0, d1, l0, l1)



def apply_decision_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the exact decision table, then decide for every departed flight."""
    from flightlab.operators.decision_apply import apply_decision_table as apply_table

    built = _build(spark, sf_dir)
    return apply_table(tables.flights(spark, sf_dir), built.table, built.edges)


APPLY_DECISION_TABLE_SQL = DECISION_TABLE_SQL + """,
best AS (SELECT dist_thresh, delay_thresh FROM scored WHERE rk = 1),
binned AS (
  SELECT f.flight_id, f.distance, f.dep_delay,
         (SELECT max(lo) FROM bins WHERE f.distance >= bins.lo AND f.distance < bins.hi) AS bin
  FROM flights f WHERE f.dep_delay IS NOT NULL
)
SELECT b.flight_id, b.distance, b.dep_delay, CAST(best.dist_thresh AS DOUBLE) AS dist_thresh,
       CAST(best.delay_thresh AS DOUBLE) AS delay_thresh,
       CASE WHEN best.delay_thresh IS NULL THEN NULL WHEN b.dep_delay > best.delay_thresh THEN 'cancel' ELSE 'go' END
         AS decision
FROM binned b LEFT JOIN best ON b.bin = best.dist_thresh
"""
