"""Average delays at each airport over overlapping windows, from a stream of flight events.

Each micro-batch adds up its new messages in slots as long as the distance between two windows, and
writes these partial sums.  A window is the sum of its slots over all batches, so the result doesn't
depend on how messages fall into batches, and a late message corrects every window it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.sources.jsonl import number_field, parsed_object, variant_field
from flightlab.streaming.state import state_on_disk

SUMS = ["n_departed", "n_dep_delay", "dep_delay", "n_arrived", "n_arr_delay", "arr_delay"]


def airport_delays(messages: DataFrame, slide_minutes: int) -> DataFrame:
    """The slot, airport and delay of each departure and arrival message."""
    departed, arrived = F.col("event_type") == "departed", F.col("event_type") == "arrived"
    data = messages.where(departed | arrived).select("message_id", "event_type", "notify_time", parsed_object(F.col("event_data")).alias("data"))
    airport = F.when(departed, variant_field(F.col("data"), "ORIGIN_AIRPORT_SEQ_ID", "string")).otherwise(
        variant_field(F.col("data"), "DEST_AIRPORT_SEQ_ID", "string"))
    seconds = F.unix_seconds("notify_time")
    return data.select("message_id", "event_type", (seconds - F.pmod(seconds, F.lit(60 * slide_minutes))).alias("slot"), airport.alias("airport_seq_id"),
                         F.when(departed, number_field(F.col("data"), "DEP_DELAY")).alias("dep_delay"),
                         F.when(arrived, number_field(F.col("data"), "ARR_DELAY")).alias("arr_delay"))


def slot_sums(delays: DataFrame) -> DataFrame:
    """Counts and sums of the departure and arrival delays in each slot at each airport."""
    departed, arrived = F.col("event_type") == "departed", F.col("event_type") == "arrived"
    return delays.where("airport_seq_id is not null").groupBy("slot", "airport_seq_id").agg(
        F.count_if(departed).alias("n_departed"), F.count("dep_delay").alias("n_dep_delay"), F.sum("dep_delay").alias("dep_delay"),
        F.count_if(arrived).alias("n_arrived"), F.count("arr_delay").alias("n_arr_delay"), F.sum("arr_delay").alias("arr_delay"))


def start_delay_windows(messages: DataFrame, out_path: str, checkpoint: str, slide_minutes: int = 5, trigger: dict | None = None):
    """Start adding up a stream of event messages.

    A message counts once, however late and however often it is delivered, so the state holds every
    message id.  A batch that is run again after a failure replaces its own sums.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        slot_sums(batch).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    with state_on_disk(messages.sparkSession):
        # Parsed first, so that only ids and delays are shuffled, not the messages' text.
        return (airport_delays(messages, slide_minutes).dropDuplicates(["message_id"]).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_delay_windows(spark: SparkSession, out_path: str, window_minutes: int = 60, slide_minutes: int = 5) -> DataFrame:
    """The windows so far; ``slide_minutes`` is that of the stream and divides ``window_minutes``."""
    slots = spark.read.parquet(out_path).groupBy("slot", "airport_seq_id").agg(*(F.sum(c).alias(c) for c in SUMS))
    slide = 60 * slide_minutes
    starts = F.explode(F.sequence(F.col("slot") - 60 * window_minutes + slide, F.col("slot"), F.lit(slide).cast("long")))
    windows = slots.withColumn("start", starts).groupBy("start", "airport_seq_id").agg(*(F.sum(c).alias(c) for c in SUMS))
    mean = lambda total, n: F.col(total) / F.nullif(F.col(n), F.lit(0))
    return windows.select(F.timestamp_seconds("start").alias("window_start"), "airport_seq_id", "n_departed",
                          mean("dep_delay", "n_dep_delay").alias("avg_dep_delay"), "n_arrived", mean("arr_delay", "n_arr_delay").alias("avg_arr_delay"))


AIRPORT_DELAY_WINDOWS_SQL = """
WITH once AS (SELECT DISTINCT * FROM event_messages WHERE event_type IN ('departed', 'arrived')),
data AS (SELECT event_type, notify_time, CASE WHEN json_valid(event_data) THEN CAST(event_data AS JSON) END AS d FROM once),
events AS (
  SELECT event_type, notify_time, CASE event_type WHEN 'departed' THEN d->>'$.ORIGIN_AIRPORT_SEQ_ID' ELSE d->>'$.DEST_AIRPORT_SEQ_ID' END AS airport_seq_id,
         CASE WHEN json_type(d, '$.DEP_DELAY') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(d->>'$.DEP_DELAY' AS DOUBLE) END AS dep_delay,
         CASE WHEN json_type(d, '$.ARR_DELAY') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(d->>'$.ARR_DELAY' AS DOUBLE) END AS arr_delay
  FROM data
)
SELECT time_bucket(INTERVAL 5 MINUTE, notify_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') - to_minutes(CAST(5 * k AS BIGINT)) AS window_start, airport_seq_id,
       count(*) FILTER (WHERE event_type = 'departed') AS n_departed, avg(dep_delay) FILTER (WHERE event_type = 'departed') AS avg_dep_delay,
       count(*) FILTER (WHERE event_type = 'arrived') AS n_arrived, avg(arr_delay) FILTER (WHERE event_type = 'arrived') AS avg_arr_delay
FROM events, range(12) r(k) WHERE airport_seq_id IS NOT NULL GROUP BY 1, 2
"""
