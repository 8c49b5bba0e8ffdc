"""Event jobs: flight events, topic routing, message stamping, slicing and replay batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import tables
from flightlab.operators import events as ev
from flightlab.plans.airports import TIMEZONE_CORRECT_SQL, corrected_flights
from flightlab.session import scratch_path
from flightlab.sources import jsonl
from flightlab.sources.sinks import TEXT_OPTIONS, read_text_lines, write_json_lines

EVENT_COLUMNS = [
    "flight_id", "event_type", "event_time", "fl_date", "carrier", "fl_num", "origin_airport_seq_id",
    "origin", "dest_airport_seq_id", "dest", "crs_dep_time", "dep_time", "dep_delay", "taxi_out",
    "wheels_off", "wheels_on", "taxi_in", "crs_arr_time", "arr_time", "arr_delay", "cancelled",
    "diverted", "distance", "archive_year", "archive_month", "dep_airport_tzoffset", "arr_airport_tzoffset",
]

# Replay parameters used by the registered slice and batch jobs (instants in UTC).
SLICE_START = dt.datetime(2015, 3, 1, tzinfo=dt.timezone.utc)
SLICE_END = dt.datetime(2015, 9, 1, tzinfo=dt.timezone.utc)
REPLAY_START = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
REPLAY_SPAN_SECONDS = 60

FLIGHT_EVENTS_SQL = "WITH c AS (" + TIMEZONE_CORRECT_SQL + """)
SELECT flight_id, 'departed' AS event_type, dep_time AS event_time, fl_date, carrier, fl_num,
       origin_airport_seq_id, origin, dest_airport_seq_id, dest, crs_dep_time, dep_time, dep_delay,
       NULL AS taxi_out, NULL AS wheels_off, NULL AS wheels_on, NULL AS taxi_in, crs_arr_time,
       NULL AS arr_time, NULL AS arr_delay, cancelled, diverted, NULL AS distance, archive_year,
       archive_month, dep_airport_tzoffset, arr_airport_tzoffset
FROM c WHERE dep_time IS NOT NULL
UNION ALL
SELECT flight_id, 'wheelsoff', wheels_off, fl_date, carrier, fl_num, origin_airport_seq_id, origin,
       dest_airport_seq_id, dest, crs_dep_time, dep_time, dep_delay, taxi_out, wheels_off, NULL, NULL,
       crs_arr_time, NULL, NULL, cancelled, diverted, NULL, archive_year, archive_month,
       dep_airport_tzoffset, arr_airport_tzoffset
FROM c WHERE wheels_off IS NOT NULL
UNION ALL
SELECT flight_id, 'arrived', arr_time, fl_date, carrier, fl_num, origin_airport_seq_id, origin,
       dest_airport_seq_id, dest, crs_dep_time, dep_time, dep_delay, taxi_out, wheels_off, wheels_on,
       taxi_in, crs_arr_time, arr_time, arr_delay, cancelled, diverted, distance, archive_year,
       archive_month, dep_airport_tzoffset, arr_airport_tzoffset
FROM c WHERE arr_time IS NOT NULL
"""

PUBLISH_TIMESTAMP_SQL = """
SELECT message_id, topic, event_data, strftime(publish_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS event_timestamp
FROM event_messages
"""

EVENT_TIME_SLICE_SQL = """
SELECT message_id, topic, event_type, notify_time, publish_time, event_data FROM event_messages
WHERE notify_time >= TIMESTAMPTZ '2015-03-01 00:00:00+00' AND notify_time < TIMESTAMPTZ '2015-09-01 00:00:00+00'
"""

EVENT_BATCHES_SQL = """
WITH d AS (SELECT DISTINCT message_id, event_type, notify_time FROM event_messages
           WHERE notify_time >= TIMESTAMPTZ '2015-01-01 00:00:00+00')
SELECT to_timestamp(epoch(TIMESTAMPTZ '2015-01-01 00:00:00+00')
                    + floor((epoch(notify_time) - epoch(TIMESTAMPTZ '2015-01-01 00:00:00+00')) / 60) * 60)
         AS window_start, event_type, count(*) AS n
FROM d GROUP BY 1, 2
"""

TIMESTAMP_TEXT_SQL = """
WITH p AS (
  SELECT message_id, regexp_replace(json_extract_string(event_data, '$.EVENT_TIME'), ' UTC$', '') AS t
  FROM event_messages
), q AS (
  SELECT message_id, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                          THEN TRY_CAST(t AS TIMESTAMP) END AS event_time FROM p
)
SELECT message_id, event_time, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS plain_text,
       strftime(event_time, '%Y-%m-%d %H:%M:%S') || ' UTC' AS utc_text FROM q
"""


def flight_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    good, _rejects = corrected_flights(spark, sf_dir)
    return ev.flight_events(good).select(*EVENT_COLUMNS)


def route_by_type(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Events as (topic, JSON value), written as one folder per topic."""
    routed = ev.route_by_type(flight_events(spark, sf_dir))
    out_path = out_path or scratch_path(spark, "topics")
    routed.write.mode("overwrite").options(**TEXT_OPTIONS).partitionBy("topic").text(out_path)
    return spark.read.text(out_path).select("topic", "value")


def publish_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.publish_timestamp(tables.read_table(spark, sf_dir, "event_messages"))


def event_time_slice(spark: SparkSession, sf_dir: str, start=SLICE_START, end=SLICE_END) -> DataFrame:
    return ev.event_time_slice(tables.read_table(spark, sf_dir, "event_messages"), start, end)


def event_batches(spark: SparkSession, sf_dir: str, start=REPLAY_START,
                  span_seconds: int = REPLAY_SPAN_SECONDS) -> DataFrame:
    return ev.event_batches(tables.read_table(spark, sf_dir, "event_messages"), start, span_seconds)


def timestamp_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.parse_event_time(tables.read_table(spark, sf_dir, "event_messages"))


def json_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jsonl.json_roundtrip(tables.read_table(spark, sf_dir, "flight_lines"))


def jsonl_scan(spark: SparkSession, sf_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed flight rows; lines that are no JSON object are written to ``rejects_path``."""
    good, quarantine = jsonl.jsonl_scan(tables.read_table(spark, sf_dir, "flight_lines"))
    quarantine.write.json(rejects_path or scratch_path(spark, "line-quarantine"))
    return good


def jsonl_sink(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Write flight events as sharded JSON-line files and return the lines read back."""
    events = flight_events(spark, sf_dir)
    out_path = out_path or scratch_path(spark, "events-jsonl")
    upper = events.select(*[F.col(c).alias(c.upper()) for c in events.columns])
    write_json_lines(upper, out_path)
    return read_text_lines(spark, out_path)
