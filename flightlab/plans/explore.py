"""Exploration jobs over flights and training days: filters, joins, orderings, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlab import tables
from flightlab.operators import aggregates as agg
from flightlab.operators import filters as flt
from flightlab.operators import joins
from flightlab.session import sized_broadcast

DAY_JOIN_COLUMNS = ["flight_id", "fl_date", "dep_delay", "taxi_out", "arr_delay", "distance",
                    "cancelled", "diverted", "is_train_day"]
BASIC_COLUMNS = ["flight_id", "fl_date", "distance", "dep_delay", "arr_delay"]

# Source query of the decision-table job, written against views named flights and traindays.
DECISION_SOURCE_SQL = """
SELECT f.FL_DATE AS date, f.DISTANCE AS distance, f.DEP_DELAY AS dep_delay, f.ARR_DELAY AS arr_delay,
       IF(f.ARR_DELAY < 15, 1, 0) AS ontime
FROM flights f JOIN traindays t ON f.FL_DATE = t.FL_DATE
WHERE t.is_train_day = TRUE AND f.DEP_DELAY IS NOT NULL
ORDER BY f.DEP_DELAY DESC, f.FLIGHT_ID, f.ARCHIVE_YEAR, f.ARCHIVE_MONTH
"""

TRAIN_DAY_JOIN_SQL = """
SELECT f.flight_id, f.fl_date, f.dep_delay, f.taxi_out, f.arr_delay, f.distance, f.cancelled, f.diverted,
       t.is_train_day
FROM flights f JOIN traindays t ON f.fl_date = t.fl_date WHERE t.is_train_day
"""
HOLDOUT_DAY_JOIN_SQL = TRAIN_DAY_JOIN_SQL.replace("WHERE t.is_train_day", "WHERE NOT t.is_train_day")
RANGE_FILTER_SQL = ("SELECT flight_id, fl_date, distance, dep_delay, arr_delay FROM flights "
                    "WHERE dep_delay > -20 AND distance < 2000")
ANALYSIS_FILTER_SQL = ("SELECT flight_id, fl_date, distance, dep_delay, arr_delay FROM flights "
                       "WHERE distance < 2000 AND dep_delay > -20 AND dep_delay < 30")
DEPARTED_FILTER_SQL = ("SELECT flight_id, fl_date, distance, dep_delay, arr_delay FROM flights "
                       "WHERE dep_delay IS NOT NULL")
COMPLETED_FLIGHTS_SQL = ("SELECT flight_id, dep_delay, taxi_out, arr_delay, distance FROM flights "
                         "WHERE cancelled = 0 AND diverted = 0")
ONTIME_LABEL_SQL = ("SELECT flight_id, fl_date AS date, distance, dep_delay, arr_delay, "
                    "CASE WHEN arr_delay < 15 THEN 1 ELSE 0 END AS ontime FROM flights")
_DEPARTED_TRAIN = """
SELECT f.*, CASE WHEN f.arr_delay < 15 THEN 1 ELSE 0 END AS ontime
FROM flights f JOIN traindays t ON f.fl_date = t.fl_date WHERE t.is_train_day AND f.dep_delay IS NOT NULL
"""
ORDER_BY_DELAY_SQL = ("SELECT flight_id, fl_date AS date, distance, dep_delay, arr_delay, ontime FROM ("
                      + _DEPARTED_TRAIN + ") ORDER BY dep_delay DESC")
SQL_OVER_VIEWS_SQL = ("SELECT fl_date AS date, distance, dep_delay, arr_delay, ontime FROM ("
                      + _DEPARTED_TRAIN + ")")
TOP_DELAYS_SQL = ("SELECT CAST(row_number() OVER (ORDER BY dep_delay DESC, flight_id, archive_year, archive_month) "
                  "AS INTEGER) AS rank, flight_id, fl_date AS date, distance, dep_delay, arr_delay, ontime FROM ("
                  + _DEPARTED_TRAIN + ") ORDER BY dep_delay DESC, flight_id, archive_year, archive_month LIMIT 5")
PREVIEW_LIMIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flight_id, archive_year, archive_month) AS INTEGER) AS row_no,
       flight_id, fl_date, carrier, origin, dest, dep_delay, arr_delay, distance, archive_year, archive_month
FROM flights ORDER BY flight_id, archive_year, archive_month LIMIT 5
"""
ROW_COUNTS_SQL = """
SELECT 'raw' AS stage, count(*) AS n FROM flights
UNION ALL SELECT 'train_joined', count(*) FROM flights f JOIN traindays t ON f.fl_date = t.fl_date WHERE t.is_train_day
UNION ALL SELECT 'train_departed', count(*) FROM flights f JOIN traindays t ON f.fl_date = t.fl_date
          WHERE t.is_train_day AND f.dep_delay IS NOT NULL
UNION ALL SELECT 'completed', count(*) FROM flights WHERE cancelled = 0 AND diverted = 0
"""
DESCRIBE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value FROM flights"
    for c in agg.SUMMARY_FEATURES)
_ANALYSIS = "(SELECT * FROM flights WHERE distance < 2000 AND dep_delay > -20 AND dep_delay < 30)"
HEXBIN_DENSITY_SQL = """
WITH r AS """ + _ANALYSIS + """,
b AS (SELECT min(distance) AS x0, max(distance) AS x1, min(dep_delay) AS y0, max(dep_delay) AS y1 FROM r),
s AS (SELECT (distance - x0) / ((x1 - x0) / 20) AS x, (dep_delay - y0) / ((y1 - y0) / 11) AS y,
             x0, y0, (x1 - x0) / 20 AS sx, (y1 - y0) / 11 AS sy FROM r, b),
c AS (SELECT *, round_even(x, 0) AS ia, round_even(y, 0) AS ja, floor(x) AS ib, floor(y) AS jb FROM s),
d AS (SELECT *, (x - ia) * (x - ia) + 3 * (y - ja) * (y - ja) < (x - ib - 0.5) * (x - ib - 0.5) + 3 * (y - jb - 0.5) * (y - jb - 0.5) AS use_a FROM c)
SELECT CASE WHEN use_a THEN 'a' ELSE 'b' END AS lattice,
       CAST(CASE WHEN use_a THEN ia ELSE ib END AS INTEGER) AS i,
       CAST(CASE WHEN use_a THEN ja ELSE jb END AS INTEGER) AS j,
       any_value(x0 + (CASE WHEN use_a THEN ia ELSE ib + 0.5 END) * sx) AS centre_distance,
       any_value(y0 + (CASE WHEN use_a THEN ja ELSE jb + 0.5 END) * sy) AS centre_delay,
       count(*) AS n
FROM d GROUP BY 1, 2, 3
"""
DELAY_HISTOGRAMS_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS measure, bin, any_value(lo + (bin - 1) * w) AS bin_lo,
       any_value(CASE WHEN bin = 20 THEN hi ELSE lo + bin * w END) AS bin_hi, count(*) AS n
FROM (SELECT CAST(least(floor(({m} - lo) / w) + 1, 20) AS INTEGER) AS bin, lo, hi, w
      FROM {_ANALYSIS} r, (SELECT min({m}) AS lo, max({m}) AS hi, (max({m}) - min({m})) / 20 AS w FROM {_ANALYSIS} q))
GROUP BY bin""" for m in ["distance", "dep_delay"])


def _flights(spark, sf_dir):
    return tables.flights(spark, sf_dir)


def _days(spark, sf_dir):
    return tables.traindays(spark, sf_dir)


def train_day_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    return joins.train_day_join(_flights(spark, sf_dir), _days(spark, sf_dir)).select(*DAY_JOIN_COLUMNS)


def holdout_day_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    return joins.holdout_day_join(_flights(spark, sf_dir), _days(spark, sf_dir)).select(*DAY_JOIN_COLUMNS)


def range_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flt.range_filter(_flights(spark, sf_dir)).select(*BASIC_COLUMNS)


def analysis_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flt.analysis_filter(_flights(spark, sf_dir)).select(*BASIC_COLUMNS)


def departed_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flt.departed(_flights(spark, sf_dir)).select(*BASIC_COLUMNS)


def completed_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flt.completed(_flights(spark, sf_dir)).select("flight_id", "dep_delay", "taxi_out",
                                                         "arr_delay", "distance")


def ontime_label(spark: SparkSession, sf_dir: str, late: float = flt.LATE_MINUTES) -> DataFrame:
    return _flights(spark, sf_dir).select("flight_id", F.col("fl_date").alias("date"), "distance",
                                          "dep_delay", "arr_delay", flt.ontime_flag("arr_delay", late).alias("ontime"))


def _departed_training(spark, sf_dir) -> DataFrame:
    rows = flt.departed(joins.train_day_join(_flights(spark, sf_dir), _days(spark, sf_dir)))
    return rows.withColumn("ontime", flt.ontime_flag("arr_delay"))


def order_by_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Departed training-day flights, largest departure delay first (a range-partitioned sort).

    Equal delays are common (a few values hold a large share of flights), so the
    flight key and archive month follow as tie-breakers: range partitioning can
    then split a popular delay value over several tasks instead of one.
    """
    rows = _departed_training(spark, sf_dir).orderBy(
        F.col("dep_delay").desc(), "flight_id", "archive_year", "archive_month")
    return rows.select("flight_id", F.col("fl_date").alias("date"), "distance", "dep_delay", "arr_delay",
                       "ontime")


def top_delays(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The k largest departure delays (a per-partition top-k, then one small merge)."""
    order = [F.col("dep_delay").desc(), F.col("flight_id").asc(), F.col("archive_year").asc(),
             F.col("archive_month").asc()]
    top = _departed_training(spark, sf_dir).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "flight_id",
                      F.col("fl_date").alias("date"), "distance", "dep_delay", "arr_delay", "ontime")


def preview_limit(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    order = [F.col("flight_id"), F.col("archive_year"), F.col("archive_month")]
    top = _flights(spark, sf_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"),
                      "flight_id", "fl_date", "carrier", "origin", "dest", "dep_delay", "arr_delay",
                      "distance", "archive_year", "archive_month")


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage counts in one pass over flights.

    Each flight is joined (broadcast, left) to the number of TRUE flags of its
    date, which is how many rows it contributes to the inner day join; the four
    counts are then one aggregate.
    """
    f = _flights(spark, sf_dir)
    days = (_days(spark, sf_dir).where(F.col("is_train_day") == F.lit(True))
            .groupBy("fl_date").agg(F.count(F.lit(1)).alias("_k")))
    k = F.coalesce(F.col("_k"), F.lit(0))
    counts = f.join(sized_broadcast(days), "fl_date", "left").agg(
        F.count(F.lit(1)).alias("raw"),
        F.sum(k).alias("train_joined"),
        F.sum(F.when(F.col("dep_delay").isNotNull(), k).otherwise(F.lit(0))).alias("train_departed"),
        F.count_if((F.col("cancelled") == 0) & (F.col("diverted") == 0)).alias("completed"))
    stages = ["raw", "train_joined", "train_departed", "completed"]
    return counts.select(F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0))
                                                     .cast("long").alias("n")) for s in stages])))


def describe_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return agg.describe_features(_flights(spark, sf_dir))


QUANTILE_PROBS = [0.0, 0.2, 0.4, 0.6, 0.8]


def quantile_thresholds(spark: SparkSession, sf_dir: str, relative_error: float = 0.02) -> DataFrame:
    """Approximate quantiles of distance and departure delay in one pass over the rows."""
    rows = _departed_training(spark, sf_dir)
    accuracy = int(round(1.0 / relative_error))
    q = rows.agg(F.percentile_approx("distance", QUANTILE_PROBS, accuracy).alias("distance"),
                 F.percentile_approx("dep_delay", QUANTILE_PROBS, accuracy).alias("dep_delay"))
    items = []
    for name in ["distance", "dep_delay"]:
        for i, p in enumerate(QUANTILE_PROBS):
            items.append(F.struct(F.lit(name).alias("column_name"), F.lit(p).alias("p"),
                                  F.col(name)[i].cast("double").alias("value")))
    return q.select(F.inline(F.array(*items)))


def hexbin_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    return agg.hexbin_density(flt.analysis_filter(_flights(spark, sf_dir)))


def delay_histograms(spark: SparkSession, sf_dir: str, bins: int = 20) -> DataFrame:
    return agg.marginal_histograms(flt.analysis_filter(_flights(spark, sf_dir)), bins=bins)


def sql_over_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register flights and traindays as views and run the decision-table source query."""
    _flights(spark, sf_dir).createOrReplaceTempView("flights")
    _days(spark, sf_dir).createOrReplaceTempView("traindays")
    return spark.sql(DECISION_SOURCE_SQL)


def bernoulli_sample(spark: SparkSession, sf_dir: str, fraction: float = 0.02, seed: int = 20) -> DataFrame:
    return flt.bernoulli_sample(_flights(spark, sf_dir), fraction, seed).select(*BASIC_COLUMNS)

