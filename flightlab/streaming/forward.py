"""Continuous forwarding of published event messages to per-topic outputs.

A redelivered copy is recognised by its message id, however late it arrives,
and no message is dropped for being late.  The state therefore holds every id
seen; give ``dedupe_delay`` to bound it where messages arrive in publish order.
The file sink, split by topic, is exactly-once across restarts through its
checkpoint and log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightlab.streaming.state import state_on_disk


def start_forwarding(messages: DataFrame, out_path: str, checkpoint: str, dedupe_delay: str | None = None,
                     trigger: dict | None = None):
    distinct = (messages.withWatermark("publish_time", dedupe_delay).dropDuplicatesWithinWatermark(["message_id"])
                if dedupe_delay else messages.dropDuplicates(["message_id"]))
    with state_on_disk(messages.sparkSession):
        return (distinct.writeStream.format("parquet").partitionBy("topic")
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 second"}))
                .start(out_path))


def read_forwarded(spark, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select("message_id", "topic", "event_type", "notify_time",
                                               "publish_time", "event_data")
