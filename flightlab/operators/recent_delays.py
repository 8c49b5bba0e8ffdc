"""Delays known when a flight leaves: trailing means over the departures and arrivals at its airports.

Departures and arrivals form two timelines for each airport.  A flight asks both for the sum over the
span before it left.  A running sum answers all of them in one pass: each delay is added when it
becomes known and taken off again once it is older than the span.  The timelines are cut into slices
as long as the span, so a delay matters in two slices at most, and a busy airport is as many groups
as it has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000
#: Order at one instant: a delay that becomes known or too old then counts only for later flights.
ASKED, CHANGED = 0, 1


def instant(value: Column) -> Column:
    """Microseconds from 1970 to a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), value)


def slice_start(at: Column, span: int) -> Column:
    return at - F.pmod(at, F.lit(span))


def known_delays(airport: str, at: Column, delay: Column, span: int) -> list[Column]:
    """The changes of an airport's running sum that one flight's delay causes, null if it has none."""
    known = at.isNotNull() & delay.isNotNull()
    own_slice = slice_start(at, span)

    def change(when: Column, slice_at: Column, sign: int) -> Column:
        return F.when(known, F.struct(F.col(airport).alias("airport"), slice_at.alias("slice"), when.alias("at"),
                                      F.lit(CHANGED).alias("turn"), F.lit(sign).cast("long").alias("n"), (delay * sign).alias("delay"),
                                      F.lit(None).cast("long").alias("flight_id")))

    # The next slice starts with the delay and drops it when the span is over.
    return [change(at, own_slice, 1), change(own_slice + span - 1, own_slice + span, 1), change(at + span, own_slice + span, -1)]


def actual_times(corrected: DataFrame) -> DataFrame:
    """Flights with the microseconds at which they ``left`` and ``arrived``, null if not known.

    A flight left ``dep_delay`` minutes after its scheduled departure, and arrived as much later as its
    arrival time follows its departure time.
    """
    left = instant(F.col("crs_dep_time")) + F.round(F.col("dep_delay") * MINUTE).cast("long")
    return corrected.withColumn("left", left).withColumn(
        "arrived", F.col("left") + instant(F.col("arr_time")) - instant(F.col("dep_time")))


def recent_delay_features(corrected: DataFrame, span_minutes: int = 60) -> DataFrame:
    """Per flight: left_at, and count and mean of the delays at both airports in the span before it.

    ``corrected`` has one row per flight with UTC times.  Flights without a departure are left out.
    The span includes its start and excludes ``left_at`` itself, so no flight counts for itself.
    """
    span = span_minutes * MINUTE
    flights = actual_times(corrected).where("left is not null")

    def timeline(side: str, airport: str, at: str, delay: str) -> DataFrame:
        asked = F.struct(F.col(airport).alias("airport"), slice_start(F.col("left"), span).alias("slice"), F.col("left").alias("at"),
                         F.lit(ASKED).alias("turn"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("delay"), "flight_id")
        changes = known_delays(airport, F.col(at), F.col(delay), span)
        return flights.select(F.lit(side).alias("side"), F.inline(F.filter(F.array(asked, *changes), lambda e: e.isNotNull())))

    events = timeline("origin", "origin_airport_seq_id", "left", "dep_delay").unionAll(
        timeline("dest", "dest_airport_seq_id", "arrived", "arr_delay"))
    so_far = Window.partitionBy("side", "airport", "slice").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = events.select("side", "flight_id", "at", F.sum("n").over(so_far).alias("n"), F.sum("delay").over(so_far).alias("delay"))
    answers = answers.where("flight_id is not null")

    def of(side: str, value: Column) -> Column:
        return F.max(F.when(F.col("side") == side, value))

    mean = F.when(F.col("n") > 0, F.col("delay") / F.col("n"))
    return answers.groupBy("flight_id").agg(
        F.timestamp_add("MICROSECOND", F.max("at"), F.lit("1970-01-01").cast("timestamp_ntz")).alias("left_at"),
        of("origin", F.col("n")).alias("n_origin"), of("origin", mean).alias("avg_dep_delay"),
        of("dest", F.col("n")).alias("n_dest"), of("dest", mean).alias("avg_arr_delay"))
