"""The airport dimension: country filter, coordinates and time zones.

Zones are found once per distinct point, not per flight.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.functions.casts import text_to_double
from flightlab.operators.zones import zones_of_points
from flightlab.session import sized_broadcast

COUNTRY = "United States"
BAD_COORDINATES = "N/A"


def us_airports(airports: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Rows in which some field, compared as text, equals ``country`` exactly."""
    fields = [F.col(c).cast("string") == F.lit(country) for c in airports.columns]
    any_match = reduce(lambda a, b: a | b, [F.coalesce(f, F.lit(False)) for f in fields])
    return airports.where(any_match)


def airport_projection(airports: DataFrame) -> DataFrame:
    return airports.select("airport_seq_id", "latitude", "longitude")


def parse_coordinates(airports: DataFrame) -> DataFrame:
    """latitude / longitude text -> double; both NULL when either does not read."""
    lat = text_to_double("latitude")
    lng = text_to_double("longitude")
    ok = lat.isNotNull() & lng.isNotNull()
    return (airports
            .withColumn("_lat", F.when(ok, lat))
            .withColumn("_lng", F.when(ok, lng))
            .drop("latitude", "longitude")
            .withColumnRenamed("_lat", "latitude")
            .withColumnRenamed("_lng", "longitude"))


def timezone_lookup(airports: DataFrame, polygons: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Every airport row with parsed coordinates and its zone ('N/A' for unreadable coordinates)."""
    parsed = parse_coordinates(airports)
    points = parsed.where(F.col("latitude").isNotNull()).select("longitude", "latitude").distinct()
    zoned = zones_of_points(points, polygons, cell_degrees)
    joined = parsed.join(sized_broadcast(zoned), ["longitude", "latitude"], "left")
    return joined.withColumn(
        "zone", F.when(F.col("latitude").isNull(), F.lit(BAD_COORDINATES)).otherwise(F.col("zone")))


def airport_timezones(airports: DataFrame, polygons: DataFrame, country: str = COUNTRY,
                      cell_degrees: float = 1.0) -> DataFrame:
    """The airport dimension: one row per US airport_seq_id with coordinates and zone.

    When an id has rows with different coordinates, the smallest latitude, then
    the smallest longitude, wins (unreadable coordinates come last).
    """
    parsed = parse_coordinates(us_airports(airports, country))
    key = F.struct(F.col("latitude").isNull().alias("a"), F.col("latitude").alias("b"),
                   F.col("longitude").isNull().alias("c"), F.col("longitude").alias("d"))
    one = (parsed.groupBy("airport_seq_id")
           .agg(F.min(key).alias("k"))
           .select("airport_seq_id", F.col("k.b").alias("latitude"), F.col("k.d").alias("longitude")))
    points = one.where(F.col("latitude").isNotNull()).select("longitude", "latitude").distinct()
    zoned = zones_of_points(points, polygons, cell_degrees)
    dim = one.join(zoned, ["longitude", "latitude"], "left")
    return dim.select(
        "airport_seq_id", "latitude", "longitude",
        F.when(F.col("latitude").isNull(), F.lit(BAD_COORDINATES)).otherwise(F.col("zone")).alias("zone"))
