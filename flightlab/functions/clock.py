"""Clock-time expressions: hhmm text -> minutes -> UTC timestamps.

All results are ``timestamp_ntz`` values holding UTC wall time, so the session
time zone cannot change them.  Zones are IANA names held in a column; callers
pass only validated zone names (NULL otherwise), because an unknown zone name
raises inside ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HHMM_PATTERN = r"\A[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """NULL or empty text: a missing clock value."""
    t = _col(text)
    return t.isNull() | (t == F.lit(""))


def is_malformed(text: Column | str) -> Column:
    """Non-blank text that is not exactly four ASCII digits."""
    t = _col(text)
    return (~is_blank(t)) & (~t.rlike(HHMM_PATTERN))


def hhmm_minutes(text: Column | str) -> Column:
    """60*HH + MM for exactly four ASCII digits, without a range check; else NULL.

    '0830' -> 510, '2400' -> 1440 (next midnight), '2575' -> 1575.
    """
    t = _col(text)
    ok = t.rlike(HHMM_PATTERN)
    minutes = (F.substring(t, 1, 2).cast("int") * F.lit(60) + F.substring(t, 3, 2).cast("int"))
    return F.when(ok, minutes).cast("int")


def local_midnight(day: Column | str) -> Column:
    """The flight date at 00:00 as a local wall time (timestamp_ntz)."""
    return _col(day).cast("timestamp_ntz")


def utc_of_local(zone: Column, local_ntz: Column) -> Column:
    """UTC wall time of a local wall time in ``zone`` (gaps move forward, overlaps take the earlier)."""
    return F.convert_timezone(zone, F.lit("UTC"), local_ntz)


def add_minutes(ts: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, ts)


def to_utc(day: Column | str, minutes: Column, zone: Column, dst: str = "midnight") -> Column:
    """UTC instant of a clock time on a flight date.

    ``dst='midnight'`` takes the zone offset in force at local midnight and adds
    the clock minutes (the offset at midnight applies all day).  ``dst='exact'``
    converts the local wall time itself with the offset then in force.
    """
    midnight = local_midnight(day)
    if dst == "midnight":
        out = add_minutes(utc_of_local(zone, midnight), minutes)
    elif dst == "exact":
        out = utc_of_local(zone, add_minutes(midnight, minutes))
    else:
        raise ValueError("dst must be 'midnight' or 'exact'")
    return F.when(zone.isNotNull() & minutes.isNotNull(), out)


def utc_offset_seconds(day: Column | str, zone: Column) -> Column:
    """Local midnight minus the UTC instant of that midnight, in seconds (-18000 for New York in winter)."""
    midnight = local_midnight(day)
    return F.when(zone.isNotNull(),
                  F.timestamp_diff("SECOND", utc_of_local(zone, midnight), midnight).cast("double"))


def roll_over(later: Column, departure: Column) -> Column:
    """Add 24 hours once when a later-stage time falls before the departure time."""
    return F.when(later.isNotNull() & departure.isNotNull() & (later < departure),
                  F.timestamp_add("HOUR", F.lit(24), later)).otherwise(later)
