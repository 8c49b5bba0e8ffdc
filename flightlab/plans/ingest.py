"""Ingest jobs: archive addresses, ZIP extraction, typed monthly ingest and current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import tables
from flightlab.session import scratch_path
from flightlab.sources import archives as arc
from flightlab.sources.current_table import CurrentTable

DEFAULT_ARCHIVE_BASE = "https://example.org/ontime/On_Time_Performance"

ARCHIVE_URL_SQL = f"""
SELECT DISTINCT archive_year, archive_month,
       '{DEFAULT_ARCHIVE_BASE}' || '_' || lpad(CAST(archive_year AS VARCHAR), 4, '0') || '_' || CAST(archive_month AS VARCHAR) || '.zip' AS url
FROM flight_archives
"""

LATEST_FLIGHT_RECORDS_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY archive_year DESC, archive_month DESC) AS rk
  FROM flights) WHERE rk = 1
"""

CURRENT_FLIGHTS_REFRESH_SQL = """
WITH delivered AS (SELECT DISTINCT * FROM flights),
compared AS (
  SELECT *, lag(delivered) OVER (PARTITION BY flight_id ORDER BY archive_year, archive_month) AS earlier
  FROM (SELECT flight_id, archive_year, archive_month,
               CAST(struct_pack(* COLUMNS(* EXCLUDE (flight_id, archive_year, archive_month))) AS VARCHAR) AS delivered FROM delivered)
),
counted AS (
  SELECT archive_year, archive_month, count(*) AS delivered, count(*) FILTER (WHERE earlier IS NULL) AS inserted,
         count(*) FILTER (WHERE earlier <> delivered) AS updated, count(*) FILTER (WHERE earlier = delivered) AS unchanged
  FROM compared GROUP BY ALL
)
SELECT *, CAST(sum(inserted) OVER (ORDER BY archive_year, archive_month) AS BIGINT) AS stored FROM counted
"""


def archive_url(spark: SparkSession, sf_dir: str, base: str = DEFAULT_ARCHIVE_BASE) -> DataFrame:
    return arc.archive_url(tables.read_table(spark, sf_dir, "flight_archives"), base)


def zip_csv_scan(spark: SparkSession, sf_dir: str, rejects_path: str | None = None) -> DataFrame:
    good, bad = arc.zip_csv_scan(tables.read_table(spark, sf_dir, "flight_archives"))
    bad.write.mode("overwrite").json(rejects_path or scratch_path(spark, "archive-rejects"))
    return good


def monthly_ingest(spark: SparkSession, sf_dir: str, table_path: str | None = None) -> DataFrame:
    """Ingest every archive into a month-partitioned table and return the table as written."""
    table_path = table_path or scratch_path(spark, "flights-ingested")
    arc.monthly_ingest(tables.read_table(spark, sf_dir, "flight_archives"), table_path,
                       rejects_path=table_path + "-rejects")
    return spark.read.parquet(table_path).select(
        "archive_id", "line_no", "archive_year", "archive_month", *[n for n, _h, _t in arc.INGEST_FIELDS])


def current_table(spark: SparkSession, flights: DataFrame, table_path: str | None) -> CurrentTable:
    return CurrentTable(spark, table_path or scratch_path(spark, "flights-current"), flights.schema)


def latest_flight_records(spark: SparkSession, sf_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the delivered flights into the stored table of current flights and return it.

    Without a path a new table is begun.
    """
    flights = tables.flights(spark, sf_dir).select(*tables.FLIGHT_COLUMNS)
    table = current_table(spark, flights, table_path)
    table.merge(flights, "all")
    return table.read()


def current_flights_refresh(spark: SparkSession, sf_dir: str, table_path: str | None = None) -> DataFrame:
    """Apply the monthly deliveries to the stored table in order and return what each one changed.

    Each flight's records are applied in the order of the deliveries, in one pass over the table.
    Deliveries that the table already has are skipped, so a run that failed midway is simply repeated.
    """
    flights = tables.flights(spark, sf_dir).select(*tables.FLIGHT_COLUMNS)
    table = current_table(spark, flights, table_path)
    done = {r["delivery"] for r in table.versions().select("delivery").collect()}
    found = sorted(map(tuple, flights.select("archive_year", "archive_month").distinct().collect()))
    table.merge_in_order(flights, [(year, month) for year, month in found if f"{year}-{month}" not in done])
    part = lambda i: F.split("delivery", "-")[i].cast("int")
    return table.versions().select(part(0).alias("archive_year"), part(1).alias("archive_month"), "delivered", "inserted", "updated",
                                   "unchanged", "stored")
