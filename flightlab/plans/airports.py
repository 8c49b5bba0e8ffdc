"""Airport-dimension and time-correction jobs over a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import tables
from flightlab.functions import clock
from flightlab.functions.casts import text_to_double
from flightlab.operators import airports as ap
from flightlab.operators import connections, recent_delays
from flightlab.operators import timecorrect as tc
from flightlab.operators.records import latest_records
from flightlab.plans.ingest import LATEST_FLIGHT_RECORDS_SQL
from flightlab.session import cut_lineage, ensure_parallelism, scratch_path, sized_broadcast
from flightlab.tables import CLOCK_FIELDS

# Even-odd point-in-polygon test in DuckDB: zone per parsed airport point.
_POINT_ZONES_SQL = """
parsed AS (
  SELECT *, CASE WHEN lat_ IS NOT NULL AND lng_ IS NOT NULL THEN lat_ END AS plat,
            CASE WHEN lat_ IS NOT NULL AND lng_ IS NOT NULL THEN lng_ END AS plng
  FROM (SELECT *, TRY_CAST(CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                                THEN trim(latitude) END AS DOUBLE) AS lat_,
                  TRY_CAST(CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                                THEN trim(longitude) END AS DOUBLE) AS lng_
        FROM src)
),
pts AS (SELECT DISTINCT plng, plat FROM parsed WHERE plat IS NOT NULL),
edges AS (
  SELECT p.zone, p.polygon_id, p.ring[k].lng AS x1, p.ring[k].lat AS y1,
         p.ring[k + 1].lng AS x2, p.ring[k + 1].lat AS y2
  FROM tz_polygons p, range(1, len(p.ring)) r(k)
),
crossings AS (
  SELECT pts.plng, pts.plat, e.zone, e.polygon_id,
         sum(CASE WHEN ((e.y1 > pts.plat) != (e.y2 > pts.plat))
                   AND pts.plng < (e.x2 - e.x1) * (pts.plat - e.y1) / (e.y2 - e.y1) + e.x1
                  THEN 1 ELSE 0 END) AS c
  FROM pts, edges e GROUP BY ALL
),
zones AS (SELECT plng, plat, min(zone) AS zone FROM crossings WHERE c % 2 = 1 GROUP BY ALL)
"""

TIMEZONE_LOOKUP_SQL = ("WITH src AS (SELECT * FROM airports), " + _POINT_ZONES_SQL + """
SELECT parsed.airport_seq_id, parsed.plat AS latitude, parsed.plng AS longitude,
       CASE WHEN parsed.plat IS NULL THEN 'N/A' ELSE zones.zone END AS zone
FROM parsed LEFT JOIN zones ON parsed.plat = zones.plat AND parsed.plng = zones.plng
""")

AIRPORT_TIMEZONES_SQL = ("""WITH src AS (
  SELECT * FROM airports a
  WHERE list_contains([a.airport_seq_id, a.airport_id, a.airport, a.display_airport_name,
                       a.display_city_market_name_full, a.airport_state_code, a.airport_country_name,
                       a.latitude, a.longitude, CAST(a.airport_start_date AS VARCHAR),
                       CAST(a.airport_thru_date AS VARCHAR), CAST(a.airport_is_latest AS VARCHAR)],
                      'United States')
), """ + _POINT_ZONES_SQL + """,
one AS (
  SELECT airport_seq_id, plat, plng FROM (
    SELECT airport_seq_id, plat, plng,
           row_number() OVER (PARTITION BY airport_seq_id ORDER BY plat NULLS LAST, plng NULLS LAST) AS rk
    FROM parsed) WHERE rk = 1
)
SELECT one.airport_seq_id, one.plat AS latitude, one.plng AS longitude,
       CASE WHEN one.plat IS NULL THEN 'N/A' ELSE zones.zone END AS zone
FROM one LEFT JOIN zones ON one.plat = zones.plat AND one.plng = zones.plng
""")

US_AIRPORTS_SQL = """
SELECT * FROM airports a
WHERE list_contains([a.airport_seq_id, a.airport_id, a.airport, a.display_airport_name,
                     a.display_city_market_name_full, a.airport_state_code, a.airport_country_name,
                     a.latitude, a.longitude, CAST(a.airport_start_date AS VARCHAR),
                     CAST(a.airport_thru_date AS VARCHAR), CAST(a.airport_is_latest AS VARCHAR)],
                    'United States')
"""

AIRPORT_PROJECTION_SQL = "SELECT airport_seq_id, latitude, longitude FROM airports"

NUMERIC_CASTS_SQL = """
SELECT airport_seq_id,
  TRY_CAST(CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
           THEN trim(latitude) END AS DOUBLE) AS latitude,
  TRY_CAST(CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
           THEN trim(longitude) END AS DOUBLE) AS longitude
FROM airports
"""

PARSE_HHMM_SQL = "SELECT flight_id, " + ", ".join(
    f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}') THEN CAST(substr({c}, 1, 2) AS INTEGER) * 60 "
    f"+ CAST(substr({c}, 3, 2) AS INTEGER) END AS {m}"
    for c, m in zip(CLOCK_FIELDS, ["crs_dep_min", "dep_min", "wheels_off_min", "wheels_on_min",
                                   "crs_arr_min", "arr_min"])) + ", " + " + ".join(
    f"CASE WHEN {c} IS NOT NULL AND {c} <> '' AND NOT regexp_full_match({c}, '[0-9]{{4}}') THEN 1 ELSE 0 END"
    for c in CLOCK_FIELDS) + " AS n_malformed FROM flights"

REJECT_MALFORMED_SQL = "SELECT flight_id, archive_year, archive_month, field, value FROM (SELECT *, " + \
    "CASE " + " ".join(
        f"WHEN {c} IS NOT NULL AND {c} <> '' AND NOT regexp_full_match({c}, '[0-9]{{4}}') THEN '{c}'"
        for c in CLOCK_FIELDS) + " END AS field, CASE " + " ".join(
        f"WHEN {c} IS NOT NULL AND {c} <> '' AND NOT regexp_full_match({c}, '[0-9]{{4}}') THEN {c}"
        for c in CLOCK_FIELDS) + " END AS value FROM flights) WHERE field IS NOT NULL"


_DIMENSIONS: dict = {}


def _input_stamp(path: str):
    """Modification times of a table's files, so a rewritten table gets a new dimension."""
    if not os.path.exists(path):
        return None
    if os.path.isfile(path):
        return (path, os.path.getmtime(path))
    return tuple(sorted((os.path.join(r, f), os.path.getmtime(os.path.join(r, f)))
                        for r, _d, fs in os.walk(path) for f in fs))


def _airport_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The airport dimension, materialised once per application and input version.

    It holds one row per airport (thousands at most); it is checkpointed in the
    shared folder and reused by every job of the application that reads the
    same airports and polygon files.
    """
    airports_path = tables.table_path(sf_dir, "airports")
    polygons_path = tables.table_path(sf_dir, "tz_polygons")
    key = (spark.sparkContext.applicationId, _input_stamp(airports_path), _input_stamp(polygons_path))
    if key[1] is None or key not in _DIMENSIONS:
        dim = cut_lineage(ap.airport_timezones(tables.airports(spark, sf_dir), tables.tz_polygons(spark, sf_dir)))
        if key[1] is None:
            return dim
        _DIMENSIONS[key] = dim
    return _DIMENSIONS[key]


def us_airports(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ap.us_airports(tables.airports(spark, sf_dir)).select(*tables.AIRPORT_COLUMNS)


def airport_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ap.airport_projection(tables.airports(spark, sf_dir))


def numeric_casts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.airports(spark, sf_dir).select(
        "airport_seq_id", text_to_double("latitude").alias("latitude"),
        text_to_double("longitude").alias("longitude"))


def timezone_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ap.timezone_lookup(tables.airports(spark, sf_dir), tables.tz_polygons(spark, sf_dir)) \
        .select("airport_seq_id", "latitude", "longitude", "zone")


def airport_timezones(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ap.airport_timezones(tables.airports(spark, sf_dir), tables.tz_polygons(spark, sf_dir))


def airport_lookup_join(spark: SparkSession, sf_dir: str, log_path: str | None = None) -> DataFrame:
    """Flights with both airports looked up; those with an unknown airport are also logged to ``log_path``."""
    looked = tc.airport_lookup_join(tables.flights(spark, sf_dir), _airport_dimension(spark, sf_dir))
    (looked.where(F.col("reject_reason").isNotNull())
     .select("flight_id", "origin_airport_seq_id", "dest_airport_seq_id", "reject_reason")
     .write.json(log_path or scratch_path(spark, "unknown-airports")))
    return looked.select("flight_id", "origin_airport_seq_id", "dest_airport_seq_id",
                         "origin_lat", "origin_lng", "origin_zone", "dest_lat", "dest_lng", "dest_zone",
                         "reject_reason")


def parse_hhmm(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = tables.flights(spark, sf_dir)
    names = ["crs_dep_min", "dep_min", "wheels_off_min", "wheels_on_min", "crs_arr_min", "arr_min"]
    bad = sum((F.when(clock.is_malformed(c), 1).otherwise(0) for c in CLOCK_FIELDS), F.lit(0))
    return f.select("flight_id", *[clock.hhmm_minutes(c).alias(n) for c, n in zip(CLOCK_FIELDS, names)],
                    bad.cast("int").alias("n_malformed"))


def reject_malformed(spark: SparkSession, sf_dir: str, clean_path: str | None = None) -> DataFrame:
    """The log of malformed flights; the clean rows are written to ``clean_path``."""
    clean, logged = tc.reject_malformed(tables.flights(spark, sf_dir))
    clean.write.parquet(clean_path or scratch_path(spark, "well-formed-flights"))
    return logged


def _real_zones(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("zone").isNotNull() & (F.col("zone") != F.lit(ap.BAD_COORDINATES)))


def local_to_utc(spark: SparkSession, sf_dir: str, dst: str = "midnight") -> DataFrame:
    dim = sized_broadcast(_real_zones(_airport_dimension(spark, sf_dir))
                          .select(F.col("airport_seq_id").alias("origin_airport_seq_id"), "zone"))
    f = tables.flights(spark, sf_dir).join(dim, "origin_airport_seq_id", "inner")
    z = F.col("zone")
    return f.select("flight_id", "zone",
                    clock.to_utc("fl_date", clock.hhmm_minutes("crs_dep_time"), z, dst).alias("crs_dep_utc"),
                    clock.to_utc("fl_date", clock.hhmm_minutes("dep_time"), z, dst).alias("dep_utc"))


def utc_offset(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = tables.flights(spark, sf_dir)
    # Both airports of a flight from one scan; (airport, date) pairs shrink map-side before the join.
    ends = f.select("fl_date", F.explode(F.array("origin_airport_seq_id", "dest_airport_seq_id"))
                    .alias("airport_seq_id")).distinct()
    dim = sized_broadcast(_real_zones(_airport_dimension(spark, sf_dir)).select("airport_seq_id", "zone"))
    pairs = ends.join(dim, "airport_seq_id", "inner").select("zone", "fl_date").distinct()
    return pairs.select("zone", "fl_date", clock.utc_offset_seconds("fl_date", F.col("zone")).alias("offset_seconds"))


CORRECTED_COLUMNS = [
    "flight_id", "fl_date", "carrier", "fl_num", "origin_airport_seq_id", "origin", "dest_airport_seq_id",
    "dest", "crs_dep_time", "dep_time", "dep_delay", "taxi_out", "wheels_off", "wheels_on", "taxi_in",
    "crs_arr_time", "arr_time", "arr_delay", "cancelled", "diverted", "distance", "archive_year",
    "archive_month", "dep_airport_tzoffset", "arr_airport_tzoffset",
]


def corrected_flights(spark: SparkSession, sf_dir: str, rollover: bool = True):
    flights = ensure_parallelism(tables.flights(spark, sf_dir))
    return tc.timezone_correct(flights, _airport_dimension(spark, sf_dir), rollover=rollover)


def timezone_correct(spark: SparkSession, sf_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Flights with times in UTC; those that cannot be corrected are written to ``rejects_path`` with a reason."""
    good, rejects = corrected_flights(spark, sf_dir)
    rejects.write.json(rejects_path or scratch_path(spark, "uncorrected-flights"))
    return good.select(*CORRECTED_COLUMNS)


def timezone_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    _good, rejects = corrected_flights(spark, sf_dir)
    return rejects


def overnight_rollover(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw, _ = corrected_flights(spark, sf_dir, rollover=False)
    rolled = {f: clock.roll_over(F.col(f), F.col("dep_time")) for f in tc.ROLLED_FIELDS}
    changed = sum((F.when(F.col(f).isNotNull() & (F.col(f) != rolled[f]), 1).otherwise(0)
                   for f in tc.ROLLED_FIELDS), F.lit(0))
    return raw.select("flight_id", "dep_time", *[rolled[f].alias(f) for f in tc.ROLLED_FIELDS],
                      changed.cast("int").alias("n_rolled"))


def _duck_minutes(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}') THEN CAST(substr({c}, 1, 2) AS INTEGER) * 60 "
            f"+ CAST(substr({c}, 3, 2) AS INTEGER) END")


def _duck_malformed(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND NOT regexp_full_match({c}, '[0-9]{{4}}'))"


def _duck_has_clock(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


def _duck_utc(c: str, zone: str) -> str:
    return (f"CASE WHEN {zone} IS NOT NULL AND {zone} <> 'N/A' AND {_duck_minutes(c)} IS NOT NULL THEN "
            f"timezone('UTC', timezone({zone}, CAST(fl_date AS TIMESTAMP))) + to_minutes({_duck_minutes(c)}) END")


def _duck_offset(zone: str) -> str:
    return (f"CAST(epoch(CAST(fl_date AS TIMESTAMP)) - epoch(timezone('UTC', timezone({zone}, "
            f"CAST(fl_date AS TIMESTAMP)))) AS DOUBLE)")


# Time-zone correction in DuckDB: lookup, rejects, conversion, rollover and offsets.
TIMEZONE_CORRECT_SQL = "WITH dim AS (" + AIRPORT_TIMEZONES_SQL + """),
j AS (
  SELECT f.*, o.zone AS oz, d.zone AS dz, o.airport_seq_id IS NOT NULL AS ok_o, d.airport_seq_id IS NOT NULL AS ok_d
  FROM flights f LEFT JOIN dim o ON f.origin_airport_seq_id = o.airport_seq_id
                 LEFT JOIN dim d ON f.dest_airport_seq_id = d.airport_seq_id
),
tagged AS (
  SELECT *, CASE WHEN NOT (ok_o AND ok_d) THEN 'unknown airport'
                 WHEN """ + " OR ".join(_duck_malformed(c) for c in CLOCK_FIELDS) + """ THEN 'malformed time'
                 WHEN (oz = 'N/A' AND (""" + " OR ".join(_duck_has_clock(c) for c in CLOCK_FIELDS[:3]) + """))
                   OR (dz = 'N/A' AND (""" + " OR ".join(_duck_has_clock(c) for c in CLOCK_FIELDS[3:]) + """))
                 THEN 'bad coordinates' END AS reject_reason
  FROM j
),
conv AS (
  SELECT flight_id, fl_date, carrier, fl_num, origin_airport_seq_id, origin, dest_airport_seq_id, dest,
    """ + ",\n    ".join(f"{_duck_utc(c, 'oz')} AS {c}" for c in CLOCK_FIELDS[:3]) + """,
    """ + ",\n    ".join(f"{_duck_utc(c, 'dz')} AS {c}" for c in CLOCK_FIELDS[3:]) + """,
    dep_delay, taxi_out, taxi_in, arr_delay, cancelled, diverted, distance, archive_year, archive_month, oz, dz
  FROM tagged WHERE reject_reason IS NULL
),
rolled AS (
  SELECT * REPLACE (
    """ + ",\n    ".join(
        f"CASE WHEN {c} IS NOT NULL AND dep_time IS NOT NULL AND {c} < dep_time "
        f"THEN {c} + INTERVAL 24 HOUR ELSE {c} END AS {c}" for c in ["wheels_off", "wheels_on", "crs_arr_time", "arr_time"]) + """)
  FROM conv
)
SELECT flight_id, fl_date, carrier, fl_num, origin_airport_seq_id, origin, dest_airport_seq_id, dest,
       crs_dep_time, dep_time, dep_delay, taxi_out, wheels_off, wheels_on, taxi_in, crs_arr_time, arr_time,
       arr_delay, cancelled, diverted, distance, archive_year, archive_month,
       CASE WHEN wheels_off IS NOT NULL THEN """ + _duck_offset("oz") + """ ELSE 0.0 END AS dep_airport_tzoffset,
       CASE WHEN arr_time IS NOT NULL THEN """ + _duck_offset("dz") + """ ELSE 0.0 END AS arr_airport_tzoffset
FROM rolled
"""

TIMEZONE_REJECTS_SQL = TIMEZONE_CORRECT_SQL.split("\nconv AS (")[0].rstrip().rstrip(",") + """
SELECT flight_id, reject_reason FROM tagged WHERE reject_reason IS NOT NULL
"""


_DIM_SQL = "WITH dim AS (" + AIRPORT_TIMEZONES_SQL + ")"

AIRPORT_LOOKUP_JOIN_SQL = _DIM_SQL + """
SELECT f.flight_id, f.origin_airport_seq_id, f.dest_airport_seq_id, o.latitude AS origin_lat,
       o.longitude AS origin_lng, o.zone AS origin_zone, d.latitude AS dest_lat, d.longitude AS dest_lng,
       d.zone AS dest_zone,
       CASE WHEN o.airport_seq_id IS NULL OR d.airport_seq_id IS NULL THEN 'unknown airport' END AS reject_reason
FROM flights f LEFT JOIN dim o ON f.origin_airport_seq_id = o.airport_seq_id
               LEFT JOIN dim d ON f.dest_airport_seq_id = d.airport_seq_id
"""

LOCAL_TO_UTC_SQL = _DIM_SQL + """
SELECT flight_id, zone, """ + _duck_utc("crs_dep_time", "zone") + """ AS crs_dep_utc,
       """ + _duck_utc("dep_time", "zone") + """ AS dep_utc
FROM flights f JOIN dim ON f.origin_airport_seq_id = dim.airport_seq_id
WHERE dim.zone IS NOT NULL AND dim.zone <> 'N/A'
"""

UTC_OFFSET_SQL = _DIM_SQL + """,
pairs AS (
  SELECT DISTINCT dim.zone, e.fl_date FROM (
    SELECT fl_date, origin_airport_seq_id AS id FROM flights
    UNION ALL SELECT fl_date, dest_airport_seq_id FROM flights) e
  JOIN dim ON e.id = dim.airport_seq_id WHERE dim.zone IS NOT NULL AND dim.zone <> 'N/A'
)
SELECT zone, fl_date, """ + _duck_offset("zone") + """ AS offset_seconds FROM pairs
"""

OVERNIGHT_ROLLOVER_SQL = TIMEZONE_CORRECT_SQL.split("\nrolled AS (")[0].rstrip().rstrip(",") + """
SELECT flight_id, dep_time, """ + ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND dep_time IS NOT NULL AND {c} < dep_time THEN {c} + INTERVAL 24 HOUR "
    f"ELSE {c} END AS {c}" for c in ["wheels_off", "wheels_on", "crs_arr_time", "arr_time"]) + """,
       CAST(""" + " + ".join(
    f"CASE WHEN {c} IS NOT NULL AND dep_time IS NOT NULL AND {c} < dep_time THEN 1 ELSE 0 END"
    for c in ["wheels_off", "wheels_on", "crs_arr_time", "arr_time"]) + """ AS INTEGER) AS n_rolled
FROM conv
"""


RECENT_DELAY_FEATURES_SQL = "WITH corrected AS (" + TIMEZONE_CORRECT_SQL.replace("FROM flights f ", f"FROM ({LATEST_FLIGHT_RECORDS_SQL}) f ") + """),
f AS (
  SELECT *, left_at + (arr_time - dep_time) AS arrived_at
  FROM (SELECT *, crs_dep_time + to_microseconds(CAST(dep_delay * 60000000 AS BIGINT)) AS left_at FROM corrected)
  WHERE left_at IS NOT NULL
),
departed AS (
  SELECT a.flight_id, count(*) AS n, avg(b.dep_delay) AS mean
  FROM f a JOIN f b ON a.origin_airport_seq_id = b.origin_airport_seq_id
   AND b.left_at >= a.left_at - INTERVAL 60 MINUTE AND b.left_at < a.left_at GROUP BY 1
),
arrived AS (
  SELECT a.flight_id, count(*) AS n, avg(b.arr_delay) AS mean
  FROM f a JOIN f b ON a.dest_airport_seq_id = b.dest_airport_seq_id AND b.arr_delay IS NOT NULL
   AND b.arrived_at >= a.left_at - INTERVAL 60 MINUTE AND b.arrived_at < a.left_at GROUP BY 1
)
SELECT f.flight_id, f.left_at, coalesce(departed.n, 0) AS n_origin, departed.mean AS avg_dep_delay,
       coalesce(arrived.n, 0) AS n_dest, arrived.mean AS avg_arr_delay
FROM f LEFT JOIN departed USING (flight_id) LEFT JOIN arrived USING (flight_id)
"""


def _corrected_current_flights(spark: SparkSession, sf_dir: str, columns: list[str] = tables.FLIGHT_COLUMNS) -> DataFrame:
    current = latest_records(ensure_parallelism(tables.flights(spark, sf_dir).select(*columns)))
    corrected, _rejects = tc.timezone_correct(current, _airport_dimension(spark, sf_dir))
    return corrected


def recent_delay_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every flight, the delays of the hour before it left at both of its airports."""
    return recent_delays.recent_delay_features(_corrected_current_flights(spark, sf_dir))


CONNECTION_RISK_SQL = RECENT_DELAY_FEATURES_SQL.split("\ndeparted AS (")[0].rstrip().rstrip(",") + """,
flown AS (SELECT *, arrived_at - to_microseconds(CAST(arr_delay * 60000000 AS BIGINT)) AS due FROM f WHERE cancelled = 0 AND diverted = 0),
pairs AS (
  SELECT a.dest_airport_seq_id AS airport_seq_id, date_diff('microsecond', a.due, b.crs_dep_time) // 60000000 AS transfer,
         b.left_at < a.arrived_at + INTERVAL 30 MINUTE AS missed
  FROM flown a JOIN flown b ON a.dest_airport_seq_id = b.origin_airport_seq_id
   AND b.crs_dep_time >= a.due + INTERVAL 30 MINUTE AND b.crs_dep_time < a.due + INTERVAL 180 MINUTE
)
SELECT airport_seq_id, CAST(transfer // 30 * 30 AS INTEGER) AS transfer_min, count(*) AS connections,
       count(*) FILTER (WHERE missed) AS missed, count(*) FILTER (WHERE missed) / count(*) AS missed_share
FROM pairs GROUP BY 1, 2
"""


def connection_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often a change of planes fails at each airport, by scheduled transfer time."""
    columns = ["flight_id", "archive_year", "archive_month", "fl_date", "origin_airport_seq_id", "dest_airport_seq_id",
               *CLOCK_FIELDS, "dep_delay", "arr_delay", "cancelled", "diverted"]
    return connections.connection_risk(_corrected_current_flights(spark, sf_dir, columns))
