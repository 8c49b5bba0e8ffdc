"""Overdue arrivals: flights that took off and whose arrival was not published in time.

The state holds the first take-off and arrival message of each flight.  Each micro-batch stores the
flights that its messages changed, and how far the publish times have come.  A flight is overdue as soon
as they pass its limit, so it is reported while its arrival is still unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.sources.jsonl import parsed_object, variant_field
from flightlab.streaming.state import state_on_disk

LIMIT_HOURS = 24


def flight_progress(messages: DataFrame) -> DataFrame:
    """Per flight, its first published take-off and the time its arrival was first published.

    Messages without a readable flight id share one row; they only tell how late it is by now (``seen``).
    """
    data = messages.select("event_type", "publish_time", "message_id", "notify_time", parsed_object(F.col("event_data")).alias("data"))
    # Only the two fields go on to the grouping, not the whole parsed message.
    fields = data.select("event_type", "publish_time", "message_id", "notify_time", variant_field(F.col("data"), "FLIGHT_ID", "bigint").alias("flight_id"),
                         variant_field(F.col("data"), "DEST", "string").alias("dest"))
    took_off = F.struct("publish_time", "message_id", F.col("notify_time").alias("took_off_at"), "dest")
    return fields.groupBy("flight_id").agg(
        F.min(F.when(F.col("event_type") == "wheelsoff", took_off)).alias("off"),
        F.min(F.when(F.col("event_type") == "arrived", F.col("publish_time"))).alias("arrival_published_at"),
        F.max("publish_time").alias("seen"))


def start_overdue_arrivals(messages: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Start following a stream of event messages; a batch that is run again replaces its own output."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    with state_on_disk(messages.sparkSession):
        return (flight_progress(messages).writeStream.outputMode("update").foreachBatch(write_batch)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_overdue_arrivals(spark: SparkSession, out_path: str, limit_hours: int = LIMIT_HOURS) -> DataFrame:
    """The flights overdue so far, with the time their arrival was published if it came after all."""
    written = spark.read.parquet(out_path)
    now = written.agg(F.max("seen").alias("now"))
    latest = written.where("flight_id is not null").groupBy("flight_id").agg(
        F.max_by(F.struct("off", "arrival_published_at"), "batch").alias("f")).select("flight_id", "f.*")
    due = latest.where("off is not null").select(
        "flight_id", "off.took_off_at", "off.dest", F.timestamp_add("HOUR", F.lit(limit_hours), F.col("off.publish_time")).alias("overdue_at"),
        "arrival_published_at")
    # One row with the latest publish time, so the join only adds a constant.
    return due.join(F.broadcast(now), F.col("overdue_at") < F.col("now")).where(
        "arrival_published_at is null or arrival_published_at > overdue_at").drop("now")


OVERDUE_ARRIVALS_SQL = """
WITH fields AS (
  SELECT *, TRY_CAST(d->>'$.FLIGHT_ID' AS BIGINT) AS flight_id
  FROM (SELECT *, CASE WHEN json_valid(event_data) THEN CAST(event_data AS JSON) END AS d FROM event_messages)
),
off AS (
  SELECT flight_id, notify_time AS took_off_at, d->>'$.DEST' AS dest, publish_time + INTERVAL 24 HOUR AS overdue_at
  FROM fields WHERE event_type = 'wheelsoff' AND flight_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY publish_time, message_id) = 1
),
arrived AS (SELECT flight_id, min(publish_time) AS arrival_published_at FROM fields WHERE event_type = 'arrived' GROUP BY 1)
SELECT off.*, arrival_published_at FROM off LEFT JOIN arrived USING (flight_id)
WHERE overdue_at < (SELECT max(publish_time) FROM event_messages) AND (arrival_published_at IS NULL OR arrival_published_at > overdue_at)
"""
