"""Reading the raw tables of a dataset folder.

A dataset folder holds one Parquet file or folder per table, named
``<table>.parquet``.  Readers only name columns; Catalyst prunes the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FLIGHT_COLUMNS = [
    "flight_id", "fl_date", "carrier", "fl_num", "origin_airport_seq_id", "origin",
    "dest_airport_seq_id", "dest", "crs_dep_time", "dep_time", "dep_delay", "taxi_out",
    "wheels_off", "wheels_on", "taxi_in", "crs_arr_time", "arr_time", "arr_delay",
    "cancelled", "diverted", "distance", "archive_year", "archive_month",
]

AIRPORT_COLUMNS = [
    "airport_seq_id", "airport_id", "airport", "display_airport_name",
    "display_city_market_name_full", "airport_state_code", "airport_country_name",
    "latitude", "longitude", "airport_start_date", "airport_thru_date", "airport_is_latest",
]

# The six hhmm clock fields, origin side first, in the order used for error reports.
CLOCK_FIELDS = ["crs_dep_time", "dep_time", "wheels_off", "wheels_on", "crs_arr_time", "arr_time"]
ORIGIN_CLOCKS = ["crs_dep_time", "dep_time", "wheels_off"]
DEST_CLOCKS = ["wheels_on", "crs_arr_time", "arr_time"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flights")


def traindays(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "traindays")


def airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "airports")


def tz_polygons(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tz_polygons")
