"""Connections between arriving and departing flights, and how often delays break them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.operators.recent_delays import ASKED, CHANGED, MINUTE, actual_times, instant

#: Width of a transfer-time class in minutes.
TRANSFER_STEP = 30


def connection_risk(corrected: DataFrame, least: int = 30, most: int = 180) -> DataFrame:
    """Per airport and scheduled transfer time: connections, and the share missed because of delays.

    ``corrected`` has one row per flight with UTC times, departures scheduled at whole minutes.  A
    connection takes ``least`` to ``most`` minutes by schedule, and is missed when fewer than ``least``
    minutes were left in the end.

    Connections are counted without pairing flights.  Each airport's scheduled departures are cut into
    blocks as long as a transfer-time class.  An arrival asks, at the edge of each class, how many
    departures of the block are scheduled before that edge, in all and among those that left too early
    for it.  Running sums over a block answer this, so the work grows with the flights, not with their pairs.
    """
    edges = [least, *range((least // TRANSFER_STEP + 1) * TRANSFER_STEP, most, TRANSFER_STEP), most]
    minute = lambda at: F.ceil(at / MINUTE)

    def event(airport: str, at, turn: int, scheduled, edge: int | None):
        return F.struct(F.col(airport).alias("airport_seq_id"), F.floor(scheduled / TRANSFER_STEP).alias("block"), at.alias("at"),
                        F.lit(turn).alias("turn"), F.pmod(scheduled, F.lit(TRANSFER_STEP)).cast("int").alias("place"), F.lit(edge).cast("int").alias("edge"))

    flown = actual_times(corrected.where("cancelled = 0 and diverted = 0")).select(
        "origin_airport_seq_id", "dest_airport_seq_id", "left", "arrived", minute(instant(F.col("crs_dep_time"))).alias("leaves"),
        minute(F.col("arrived") - F.round(F.col("arr_delay") * MINUTE).cast("long")).alias("due"))
    departure = F.when(F.col("left").isNotNull(), event("origin_airport_seq_id", F.col("left"), CHANGED, F.col("leaves"), None))
    questions = [F.when(F.col("due").isNotNull(), event("dest_airport_seq_id", F.col("arrived") + least * MINUTE, ASKED, F.col("due") + e, i))
                 for i, e in enumerate(edges)]
    events = flown.select(F.inline(F.filter(F.array(departure, *questions), lambda e: e["airport_seq_id"].isNotNull())))

    block = Window.partitionBy("airport_seq_id", "block").orderBy("at", "turn")
    frames = {"missed": block.rowsBetween(Window.unboundedPreceding, Window.currentRow),
              "connections": block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)}
    before = lambda place: F.count(F.when(F.col("edge").isNull() & (F.col("place") < place), 1))
    sums = {name: F.array(*(before(place).over(frame) for place in range(TRANSFER_STEP + 1))) for name, frame in frames.items()}
    answers = events.select("airport_seq_id", "place", "edge", *(s.alias(name) for name, s in sums.items())).where("edge is not null")

    # A class that reaches into the next block has the rest of its first block and the start of the next.
    widths = F.array(*(F.lit(b - a) for a, b in zip(edges, edges[1:] + edges[-1:])))
    reaches = F.col("place") + F.get(widths, F.col("edge")) >= TRANSFER_STEP
    asked = answers.select("airport_seq_id", "edge", *(column for name in frames for column in (
        F.get(name, F.col("place")).alias(f"{name}_before"), F.when(reaches, F.get(name, F.lit(TRANSFER_STEP))).otherwise(0).alias(f"{name}_block"))))
    totals = asked.groupBy("airport_seq_id", "edge").agg(*(F.sum(f"{name}_{part}").alias(f"{name}_{part}") for name in frames for part in ("before", "block")))
    first = F.struct("edge", *((F.col(f"{name}_block") - F.col(f"{name}_before")).alias(name) for name in frames))
    second = F.struct((F.col("edge") - 1).alias("edge"), *(F.col(f"{name}_before").alias(name) for name in frames))
    classes = totals.select("airport_seq_id", F.inline(F.array(first, second))).where(F.col("edge").between(0, len(edges) - 2))
    starts = F.array(*(F.lit(e // TRANSFER_STEP * TRANSFER_STEP) for e in edges))
    return (classes.groupBy("airport_seq_id", F.get(starts, F.col("edge")).alias("transfer_min"))
            .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed")).where("connections > 0")
            .withColumn("missed_share", F.col("missed") / F.col("connections")))
