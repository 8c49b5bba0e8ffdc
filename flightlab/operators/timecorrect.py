"""Time-zone correction of flight records.

Both airports of every flight are looked up in the airport dimension with two
broadcast hash joins (the dimension is bounded by the airport list and its
size is checked), then the six clock fields are converted with column
expressions.  Flights are never shuffled: the whole plan is one scan stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.functions import clock
from flightlab.operators.airports import BAD_COORDINATES
from flightlab.session import sized_broadcast
from flightlab.tables import CLOCK_FIELDS, DEST_CLOCKS, ORIGIN_CLOCKS

UNKNOWN_AIRPORT = "unknown airport"
MALFORMED_TIME = "malformed time"
BAD_COORDS = "bad coordinates"

ROLLED_FIELDS = ["wheels_off", "wheels_on", "crs_arr_time", "arr_time"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def airport_lookup_join(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach origin_* and dest_* coordinates and zones; flag unknown airports.

    ``dimension`` has one row per airport_seq_id (latitude, longitude, zone).
    """
    dim = sized_broadcast(dimension.select("airport_seq_id", "latitude", "longitude", "zone"))
    origin = dim.select(F.col("airport_seq_id").alias("origin_airport_seq_id"),
                        F.col("latitude").alias("origin_lat"), F.col("longitude").alias("origin_lng"),
                        F.col("zone").alias("origin_zone"), F.lit(True).alias("_origin_known"))
    dest = dim.select(F.col("airport_seq_id").alias("dest_airport_seq_id"),
                      F.col("latitude").alias("dest_lat"), F.col("longitude").alias("dest_lng"),
                      F.col("zone").alias("dest_zone"), F.lit(True).alias("_dest_known"))
    joined = (flights.join(origin, "origin_airport_seq_id", "left")
              .join(dest, "dest_airport_seq_id", "left"))
    unknown = F.col("_origin_known").isNull() | F.col("_dest_known").isNull()
    return (joined.withColumn("reject_reason", F.when(unknown, F.lit(UNKNOWN_AIRPORT)))
            .drop("_origin_known", "_dest_known"))


def malformed_field(fields: list[str] = CLOCK_FIELDS) -> tuple[Column, Column]:
    """(name, text) of the first malformed clock field, NULL when all are well formed."""
    name = None
    value = None
    for f in fields:
        bad = clock.is_malformed(f)
        name = F.when(bad, F.lit(f)) if name is None else name.when(bad, F.lit(f))
        value = F.when(bad, F.col(f)) if value is None else value.when(bad, F.col(f))
    return name, value


def reject_malformed(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flights into (clean, log); the log names the first malformed clock field."""
    name, value = malformed_field()
    tagged = flights.withColumn("_bad_field", name).withColumn("_bad_value", value)
    clean = tagged.where(F.col("_bad_field").isNull()).drop("_bad_field", "_bad_value")
    logged = tagged.where(F.col("_bad_field").isNotNull()).select(
        "flight_id", "archive_year", "archive_month",
        F.col("_bad_field").alias("field"), F.col("_bad_value").alias("value"))
    return clean, logged


def _real_zone(zone: str) -> Column:
    return F.when(F.col(zone) != F.lit(BAD_COORDINATES), F.col(zone))


def tag_rejects(looked_up: DataFrame) -> DataFrame:
    """Set reject_reason to the first that applies: unknown airport, malformed time, bad coordinates."""
    malformed = _any([clock.is_malformed(f) for f in CLOCK_FIELDS])
    origin_clock = _any([~clock.is_blank(f) for f in ORIGIN_CLOCKS])
    dest_clock = _any([~clock.is_blank(f) for f in DEST_CLOCKS])
    bad = (((F.col("origin_zone") == F.lit(BAD_COORDINATES)) & origin_clock)
           | ((F.col("dest_zone") == F.lit(BAD_COORDINATES)) & dest_clock))
    reason = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
              .when(malformed, F.lit(MALFORMED_TIME))
              .when(bad, F.lit(BAD_COORDS)))
    return looked_up.withColumn("reject_reason", reason)


MIDNIGHT_COLUMNS = {"origin": "_origin_utc_midnight", "dest": "_dest_utc_midnight"}


def convert_clocks(df: DataFrame, dst: str = "midnight") -> DataFrame:
    """Replace the six hhmm fields by UTC timestamp_ntz values (no rollover yet).

    The UTC instant of local midnight is computed once per row and side; each
    clock value is then that instant plus its minutes, so the zone rules are
    consulted twice per flight rather than once per field.
    """
    origin_zone = _real_zone("origin_zone")
    dest_zone = _real_zone("dest_zone")
    midnight = clock.local_midnight("fl_date")
    df = df.withColumns({
        MIDNIGHT_COLUMNS["origin"]: F.when(origin_zone.isNotNull(), clock.utc_of_local(origin_zone, midnight)),
        MIDNIGHT_COLUMNS["dest"]: F.when(dest_zone.isNotNull(), clock.utc_of_local(dest_zone, midnight)),
        **{f"_min_{f}": clock.hhmm_minutes(f) for f in CLOCK_FIELDS}})
    conv = {}
    for side, fields, zone in (("origin", ORIGIN_CLOCKS, origin_zone), ("dest", DEST_CLOCKS, dest_zone)):
        for f in fields:
            minutes = F.col(f"_min_{f}")
            if dst == "midnight":
                value = clock.add_minutes(F.col(MIDNIGHT_COLUMNS[side]), minutes)
            else:
                value = clock.to_utc("fl_date", minutes, zone, dst)
            conv[f] = F.when(F.col(MIDNIGHT_COLUMNS[side]).isNotNull() & minutes.isNotNull(), value)
    return df.withColumns(conv).drop(*[f"_min_{f}" for f in CLOCK_FIELDS])


def apply_rollover(df: DataFrame) -> DataFrame:
    """Later-stage times that fall before the actual departure gain 24 hours once."""
    return df.withColumns({f: clock.roll_over(F.col(f), F.col("dep_time")) for f in ROLLED_FIELDS})


def add_offsets(df: DataFrame) -> DataFrame:
    """Zone offsets in seconds at local midnight; 0 when wheels_off / arr_time is missing."""
    midnight = clock.local_midnight("fl_date")

    def offset(side):
        return F.timestamp_diff("SECOND", F.col(MIDNIGHT_COLUMNS[side]), midnight).cast("double")
    dep = F.when(F.col("wheels_off").isNotNull(), offset("origin"))
    arr = F.when(F.col("arr_time").isNotNull(), offset("dest"))
    return df.withColumns({"dep_airport_tzoffset": F.coalesce(dep, F.lit(0.0)),
                           "arr_airport_tzoffset": F.coalesce(arr, F.lit(0.0))})


LOOKUP_COLUMNS = ["origin_lat", "origin_lng", "origin_zone", "dest_lat", "dest_lng", "dest_zone",
                  *MIDNIGHT_COLUMNS.values()]


def timezone_correct(flights: DataFrame, dimension: DataFrame, dst: str = "midnight",
                     rollover: bool = True, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Return (corrected flights, rejects with flight_id and reject_reason).

    Corrected rows keep every input column (clock fields now UTC timestamps)
    plus dep_airport_tzoffset and arr_airport_tzoffset; rejects carry the
    ``keep`` columns (such as a line id) ahead of flight_id and reject_reason.
    """
    tagged = tag_rejects(airport_lookup_join(flights, dimension))
    rejects = tagged.where(F.col("reject_reason").isNotNull()).select(*(keep or []), "flight_id",
                                                                         "reject_reason")
    good = convert_clocks(tagged.where(F.col("reject_reason").isNull()), dst)
    if rollover:
        good = apply_rollover(good)
    good = add_offsets(good).drop("reject_reason", *LOOKUP_COLUMNS)
    return good, rejects
