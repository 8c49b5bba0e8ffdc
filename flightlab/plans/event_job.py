"""The batch event job: airports (gzip CSV) + JSON-line flight records -> UTC events as JSON lines."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import tables
from flightlab.operators import airports as ap
from flightlab.operators import events as ev
from flightlab.operators import timecorrect as tc
from flightlab.session import cut_lineage, ensure_parallelism, scratch_path
from flightlab.sources import jsonl
from flightlab.sources.csvfiles import read_airport_csv
from flightlab.sources.sinks import write_json_lines

log = logging.getLogger(__name__)

BATCH_EVENT_COLUMNS = [
    "line_id", "flight_id", "event_type", "event_time", "fl_date", "carrier", "origin_airport_seq_id",
    "dest_airport_seq_id", "crs_dep_time", "dep_time", "wheels_off", "wheels_on", "crs_arr_time", "arr_time",
    "dep_delay", "arr_delay", "taxi_out", "taxi_in", "distance", "dep_airport_tzoffset", "arr_airport_tzoffset",
]


def airport_dimension_from_csv(spark: SparkSession, airports_csv: str, polygons: DataFrame) -> DataFrame:
    return cut_lineage(ap.airport_timezones(read_airport_csv(spark, airports_csv), polygons))


def events_from_lines(scanned: DataFrame, dimension: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(events with line_id, rejected flights, quarantined lines) from the rows of ``jsonl.scanned_lines``."""
    records, quarantine = jsonl.split_lines(scanned)
    good, rejects = tc.timezone_correct(records, dimension, keep=["line_id"])
    return ev.flight_events(good), rejects, quarantine


def event_json(events: DataFrame) -> DataFrame:
    """Events under upper-case names, ready for the JSON-lines sink (NULL fields left out)."""
    return events.select(*[F.col(c).alias(c.upper()) for c in events.columns])


def write_events(lines: DataFrame, dimension: DataFrame, out_path: str) -> None:
    """Write the events, rejected flights and quarantined lines of JSON-line records below ``out_path``.

    All three are written from the parsed lines, so each line is parsed once.
    """
    write_outputs(lines, dimension, *(f"{out_path}/{name}" for name in ("events", "rejected", "quarantine")))


def write_outputs(lines: DataFrame, dimension: DataFrame, events_path: str, rejected_path: str, quarantine_path: str) -> None:
    scanned = jsonl.scanned_lines(ensure_parallelism(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        events, rejects, quarantine = events_from_lines(scanned, dimension)
        write_json_lines(event_json(events), events_path)
        rejects.write.mode("overwrite").json(rejected_path)
        quarantine.write.mode("overwrite").json(quarantine_path)
    finally:
        scanned.unpersist()


def run_event_batch(spark: SparkSession, airports_csv: str, polygons: DataFrame, lines: DataFrame,
                    out_path: str) -> DataFrame:
    """Write events, rejected flights and quarantined lines below ``out_path``; return the events."""
    write_events(lines, airport_dimension_from_csv(spark, airports_csv, polygons), out_path)
    return read_events(spark, out_path)


def line_outcomes(lines: DataFrame, out_path: str) -> DataFrame:
    """How the lines of each file fared in the event job that wrote ``out_path``, and the events they gave.

    Every line has one outcome: 'empty', 'bad json', the reason why its flight was rejected, or
    'corrected'.  A corrected flight may have no event, if it never left.
    """
    spark = lines.sparkSession
    events = spark.read.schema("LINE_ID bigint").json(out_path + "/events").groupBy(F.col("LINE_ID").alias("line_id")).agg(
        F.lit("corrected").alias("outcome"), F.count("*").alias("events"))
    rejected = spark.read.schema("line_id bigint, reject_reason string").json(out_path + "/rejected").select(
        "line_id", F.col("reject_reason").alias("outcome"), F.lit(0).alias("events"))
    bad = spark.read.schema("line_id bigint").json(out_path + "/quarantine").select(
        "line_id", F.lit("bad json").alias("outcome"), F.lit(0).alias("events"))
    known = events.unionAll(rejected).unionAll(bad)
    otherwise = F.when(jsonl.is_blank_line(F.col("line")), "empty").otherwise("corrected")
    return (lines.select("line_id", "file_name", otherwise.alias("otherwise")).join(known, "line_id", "left")
            .groupBy("file_name", F.coalesce("outcome", "otherwise").alias("outcome"))
            .agg(F.count("*").alias("lines"), F.coalesce(F.sum("events"), F.lit(0)).alias("events")))


def intake_audit(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the event job on the flight lines and account for every line of every file."""
    out_path = out_path or scratch_path(spark, "intake")
    lines = tables.read_table(spark, sf_dir, "flight_lines")
    dimension = cut_lineage(ap.airport_timezones(tables.airports(spark, sf_dir), tables.tz_polygons(spark, sf_dir)))
    write_events(lines, dimension, out_path)
    return line_outcomes(lines, out_path)


EVENT_JSON_SCHEMA = (
    "LINE_ID bigint, FLIGHT_ID bigint, EVENT_TYPE string, EVENT_TIME string, FL_DATE string, CARRIER string, "
    "FL_NUM int, ORIGIN_AIRPORT_SEQ_ID string, ORIGIN string, DEST_AIRPORT_SEQ_ID string, DEST string, "
    "CRS_DEP_TIME string, DEP_TIME string, DEP_DELAY double, TAXI_OUT double, WHEELS_OFF string, "
    "WHEELS_ON string, TAXI_IN double, CRS_ARR_TIME string, ARR_TIME string, ARR_DELAY double, "
    "CANCELLED int, DIVERTED int, DISTANCE double, DEP_AIRPORT_TZOFFSET double, ARR_AIRPORT_TZOFFSET double")

TIMESTAMP_FIELDS = ["event_time", "crs_dep_time", "dep_time", "wheels_off", "wheels_on", "crs_arr_time", "arr_time"]


def read_events(spark: SparkSession, out_path: str) -> DataFrame:
    """Events written as JSON lines below ``out_path``/events, typed back to the job's columns."""
    raw = spark.read.schema(EVENT_JSON_SCHEMA).json(f"{out_path}/events")
    cols = []
    for c in BATCH_EVENT_COLUMNS:
        src = F.col(c.upper())
        if c in TIMESTAMP_FIELDS:
            src = src.try_cast("timestamp_ntz")
        elif c == "fl_date":
            src = src.try_cast("date")
        cols.append(src.alias(c))
    return raw.select(*cols)
