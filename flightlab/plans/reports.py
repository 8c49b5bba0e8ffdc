"""Punctuality reports over the current flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlab import tables
from flightlab.operators.records import latest_records
from flightlab.plans.ingest import LATEST_FLIGHT_RECORDS_SQL

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

PUNCTUALITY_REPORT_SQL = f"""
WITH current AS ({LATEST_FLIGHT_RECORDS_SQL}),
named AS (
  SELECT CAST(date_trunc('month', fl_date) AS DATE) AS month, translate(trim(carrier), '{LOWER}', '{UPPER}') AS carrier, origin,
         cancelled, diverted, CASE WHEN cancelled = 0 AND diverted = 0 THEN arr_delay END AS delay
  FROM current
)
SELECT month, carrier, origin, count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE diverted = 1) AS diverted,
       CAST(count(*) FILTER (WHERE delay < 15) AS DOUBLE) / nullif(count(delay), 0) AS ontime_share, avg(delay) AS avg_arr_delay,
       list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[CAST((count(delay) * 9 + 9) // 10 AS BIGINT)] AS p90_arr_delay
FROM named GROUP BY GROUPING SETS ((month, carrier, origin), (month, carrier), (month, origin), (month))
"""


def punctuality(flights: DataFrame, late: float = 15.0) -> DataFrame:
    """Monthly figures by carrier and origin with all subtotals, from one row per flight.

    The flights are first reduced to counts of each delay.  These add up to the counts of every
    subtotal, and the percentile is read from their running sum, exact and without sorting flights.
    A subtotal has NULL in place of what it sums over.
    """
    flown = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    counts = flights.select(F.trunc("fl_date", "month").alias("month"), F.translate(F.trim("carrier"), LOWER, UPPER).alias("carrier"), "origin",
                            F.when(flown, F.col("arr_delay")).alias("delay"), (F.col("cancelled") == 1).cast("long").alias("cancelled"),
                            (F.col("diverted") == 1).cast("long").alias("diverted"))
    counts = counts.groupBy("month", "carrier", "origin", "delay").agg(
        F.count("*").alias("n"), F.sum("cancelled").alias("cancelled"), F.sum("diverted").alias("diverted"))
    sets = [["month", *group, "delay"] for group in (["carrier", "origin"], ["carrier"], ["origin"], [])]
    totals = counts.groupingSets([[F.col(c) for c in s] for s in sets], "month", "carrier", "origin", "delay").agg(
        F.grouping_id().alias("summed"), F.sum("n").alias("n"), F.sum("cancelled").alias("cancelled"), F.sum("diverted").alias("diverted"))
    group = Window.partitionBy("month", "carrier", "origin", "summed")
    known = F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    ranked = totals.withColumns({"known": known, "all_known": F.sum(known).over(group),
                                 "below": F.sum(known).over(group.orderBy(F.col("delay").asc_nulls_first()))})
    share = lambda value: F.sum(value) / F.nullif(F.sum("known"), F.lit(0))
    return ranked.groupBy("month", "carrier", "origin", "summed").agg(
        F.sum("n").alias("flights"), F.sum("cancelled").alias("cancelled"), F.sum("diverted").alias("diverted"),
        share(F.when(F.col("delay") < late, F.col("n")).otherwise(0)).alias("ontime_share"),
        share(F.col("delay") * F.col("n")).alias("avg_arr_delay"),
        F.min(F.when(F.col("below") * 10 >= F.col("all_known") * 9, F.col("delay"))).alias("p90_arr_delay")).drop("summed")


def punctuality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The punctuality report over the current record of every flight."""
    return punctuality(latest_records(tables.flights(spark, sf_dir).select(*tables.FLIGHT_COLUMNS)))
