"""Replay-window counts of event messages on a stream, with bounded lateness.

Counts are kept in state per (window, event type) and emitted in update
mode; each micro-batch writes its updated rows into a folder named by the
batch id, and the current result is the row of the highest batch per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _epoch_seconds(start: dt.datetime) -> int:
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    return int(start.timestamp())


def start_replay_counts(messages: DataFrame, start: dt.datetime, span_seconds: int, lateness: str,
                        out_path: str, checkpoint: str, trigger: dict | None = None):
    """Distinct messages per replay window and type; messages later than ``lateness`` may be dropped."""
    span = int(span_seconds)
    offset = f"{_epoch_seconds(start) % span} seconds"
    start_ts = F.lit(start).cast("timestamp")
    # Only these columns are shuffled, not the messages' text.
    counted = (messages.select("message_id", "event_type", "notify_time").where(F.col("notify_time") >= start_ts)
               .withWatermark("notify_time", lateness)
               .dropDuplicatesWithinWatermark(["message_id"])
               .groupBy(F.window("notify_time", f"{span} seconds", startTime=offset), "event_type")
               .agg(F.count(F.lit(1)).alias("n"))
               .select(F.col("window.start").alias("window_start"), "event_type", "n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return (counted.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_replay_counts(spark, out_path: str) -> DataFrame:
    rows = spark.read.parquet(out_path)
    w = Window.partitionBy("window_start", "event_type").orderBy(F.col("batch").desc())
    return (rows.withColumn("_rk", F.row_number().over(w)).where("_rk = 1")
            .select("window_start", "event_type", F.col("n").cast("long").alias("n")))
