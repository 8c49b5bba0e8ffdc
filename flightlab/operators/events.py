"""Flight events and event messages.

A corrected flight becomes up to three events with ``inline`` over a filtered
array of structs (a generator inside the scan stage, no shuffle).  Messages are
routed to topics as JSON text with upper-case keys and NULL fields left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

DEPARTED, WHEELSOFF, ARRIVED = "departed", "wheelsoff", "arrived"

# Fields not yet known at each event, hidden from that event.
HIDDEN_AT = {
    DEPARTED: ["taxi_out", "wheels_off", "wheels_on", "taxi_in", "arr_time", "arr_delay", "distance"],
    WHEELSOFF: ["wheels_on", "taxi_in", "arr_time", "arr_delay", "distance"],
}

EVENT_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
PUBLISH_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def flight_events(corrected: DataFrame) -> DataFrame:
    """departed / wheelsoff / arrived rows with event_type and event_time first."""
    candidates = F.array(
        F.struct(F.lit(DEPARTED).alias("event_type"), F.col("dep_time").alias("event_time")),
        F.struct(F.lit(WHEELSOFF).alias("event_type"), F.col("wheels_off").alias("event_time")),
        F.struct(F.lit(ARRIVED).alias("event_type"), F.col("arr_time").alias("event_time")))
    present = F.filter(candidates, lambda e: e["event_time"].isNotNull())
    cols = [c for c in corrected.columns]
    exploded = corrected.select(*cols, F.inline(present))
    masked = {}
    for c in set(HIDDEN_AT[DEPARTED]) | set(HIDDEN_AT[WHEELSOFF]):
        if c not in cols:
            continue
        hide = None
        for etype, hidden in HIDDEN_AT.items():
            if c in hidden:
                cond = F.col("event_type") == F.lit(etype)
                hide = cond if hide is None else (hide | cond)
        masked[c] = F.when(hide, F.lit(None).cast(corrected.schema[c].dataType)).otherwise(F.col(c))
    out = exploded.withColumns(masked)
    first = [c for c in ["flight_id"] if c in cols]
    return out.select(*first, "event_type", "event_time", *[c for c in cols if c not in first])


def _text_value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(c, EVENT_TEXT_FORMAT)
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c


def upper_case_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """JSON object text of the given columns under upper-case names; NULL fields omitted."""
    columns = columns or df.columns
    fields = [_text_value(df, c).alias(c.upper()) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def route_by_type(events: DataFrame) -> DataFrame:
    """(topic, value): each event goes to the topic of its type as a JSON message."""
    return events.select(F.col("event_type").alias("topic"), upper_case_json(events).alias("value"))


def utc_wall_time(ts: Column) -> Column:
    """A TIMESTAMP as its UTC wall time (timestamp_ntz), whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def publish_timestamp(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Stamp each message with its publish time as microsecond ISO text in UTC."""
    t = clock if clock is not None else F.col("publish_time")
    return messages.select("message_id", "topic", "event_data",
                           F.date_format(utc_wall_time(t), PUBLISH_TEXT_FORMAT).alias("event_timestamp"))


def event_time_slice(messages: DataFrame, start, end) -> DataFrame:
    """Messages with start <= notify_time < end."""
    return messages.where((F.col("notify_time") >= F.lit(start)) & (F.col("notify_time") < F.lit(end)))


def replay_window_start(t: Column, start, span_seconds: int) -> Column:
    """First instant of the replay window holding t: start + k*span."""
    start_us = F.unix_micros(F.lit(start).cast("timestamp"))
    span_us = F.lit(int(span_seconds) * 1_000_000)
    k = F.floor((F.unix_micros(t) - start_us) / span_us)
    return F.timestamp_micros(start_us + k * span_us)


def event_batches(messages: DataFrame, start, span_seconds: int = 60) -> DataFrame:
    """Distinct messages per replay window and event type, from ``start`` on."""
    distinct = (messages.where(F.col("notify_time") >= F.lit(start).cast("timestamp"))
                .dropDuplicates(["message_id"]))
    return (distinct.withColumn("window_start", replay_window_start(F.col("notify_time"), start, span_seconds))
            .groupBy("window_start", "event_type").agg(F.count(F.lit(1)).alias("n")))


def parse_event_time(messages: DataFrame) -> DataFrame:
    """EVENT_TIME inside event_data, read as UTC, written back in both text forms."""
    raw = F.get_json_object(F.col("event_data"), "$.EVENT_TIME")
    trimmed = F.regexp_replace(raw, r" UTC\z", "")
    ok = trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    t = F.when(ok, trimmed.try_cast("timestamp_ntz"))
    return messages.select(
        "message_id", t.alias("event_time"),
        F.date_format(t, EVENT_TEXT_FORMAT).alias("plain_text"),
        F.concat(F.date_format(t, EVENT_TEXT_FORMAT), F.lit(" UTC")).alias("utc_text"))
