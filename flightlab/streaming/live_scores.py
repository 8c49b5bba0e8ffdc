"""Live scores: a flight's on-time probability at wheels-off, completed once it has arrived.

The state holds the decisive take-off and arrival message of each flight.  Each micro-batch writes
the flights that its messages changed, so a score is out before the arrival is known.  A batch that
is run again after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.models.logistic import CANCEL_THRESHOLD, EXAMPLE_WEIGHTS, Weights, probability
from flightlab.operators.filters import LATE_MINUTES
from flightlab.session import cut_lineage, sized_broadcast
from flightlab.sources.jsonl import number_field, parsed_object, variant_field
from flightlab.streaming.state import state_on_disk

COLUMNS = ["flight_id", "event_time", "dep_delay", "taxi_out", "distance", "p", "decision", "arr_delay", "correct"]


def route_distances(flights: DataFrame) -> DataFrame:
    """The smallest distance recorded between two airports, by their sequence ids."""
    return flights.groupBy(F.col("origin_airport_seq_id").alias("from_id"), F.col("dest_airport_seq_id").alias("to_id")).agg(
        F.min("distance").alias("distance"))


def decisive_messages(messages: DataFrame) -> DataFrame:
    """Per flight, its last published take-off and arrival message; of several at once, that with the highest id."""
    data = messages.where(F.col("event_type").isin("wheelsoff", "arrived")).select(
        "event_type", "publish_time", "message_id", "notify_time", parsed_object(F.col("event_data")).alias("data"))
    number = lambda key, name: number_field(F.col("data"), key).alias(name)
    text = lambda key, name: variant_field(F.col("data"), key, "string").alias(name)
    # Only these fields go on to the grouping, not the whole parsed message.
    fields = data.select("event_type", "publish_time", "message_id", "notify_time", variant_field(F.col("data"), "FLIGHT_ID", "bigint").alias("flight_id"),
                         number("DEP_DELAY", "dep_delay"), number("TAXI_OUT", "taxi_out"), number("ARR_DELAY", "arr_delay"),
                         text("ORIGIN_AIRPORT_SEQ_ID", "from_id"), text("DEST_AIRPORT_SEQ_ID", "to_id"))

    def last(kind: str, *values: Column) -> Column:
        return F.max(F.when(F.col("event_type") == kind, F.struct("publish_time", "message_id", *values)))

    return fields.where("flight_id is not null").groupBy("flight_id").agg(
        last("wheelsoff", F.col("notify_time").alias("event_time"), F.col("dep_delay"), F.col("taxi_out"), F.col("from_id"), F.col("to_id")).alias("off"),
        last("arrived", F.col("arr_delay")).alias("arrival"))


def score(flights: DataFrame, distances: DataFrame, weights: Weights = EXAMPLE_WEIGHTS, threshold: float = CANCEL_THRESHOLD) -> DataFrame:
    """Probability, meeting decision and, after the arrival, whether that was right, for flights that took off."""
    rows = flights.where("off is not null").select("flight_id", "off.*", "arrival.arr_delay").join(distances, ["from_id", "to_id"], "left")
    rows = rows.withColumn("p", probability(weights, F.array("dep_delay", "taxi_out", "distance")))
    rows = rows.withColumn("decision", F.when(F.col("p") < threshold, "cancel").when(F.col("p") >= threshold, "go"))
    late = F.col("arr_delay") >= LATE_MINUTES
    return rows.withColumn("correct", F.when(F.col("decision") == "cancel", late).when(F.col("decision") == "go", ~late)).select(*COLUMNS)


def start_live_scores(messages: DataFrame, flights: DataFrame, out_path: str, checkpoint: str, weights: Weights = EXAMPLE_WEIGHTS,
                      threshold: float = CANCEL_THRESHOLD, trigger: dict | None = None):
    """Start scoring a stream of event messages; ``flights`` is a static table with the distances of past flights."""
    # Worked out once, before the stream starts, and broadcast only if it is small.
    distances = sized_broadcast(cut_lineage(route_distances(flights)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        score(batch, distances, weights, threshold).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    with state_on_disk(messages.sparkSession):
        return (decisive_messages(messages).writeStream.outputMode("update").foreachBatch(write_batch)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_live_scores(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest score of each flight."""
    latest = spark.read.parquet(out_path).groupBy("flight_id").agg(F.max_by(F.struct(*COLUMNS[1:]), "batch").alias("latest"))
    return latest.select("flight_id", "latest.*")


LIVE_FLIGHT_SCORES_SQL = """
WITH data AS (
  SELECT event_type, publish_time, message_id, notify_time, CASE WHEN json_valid(event_data) THEN CAST(event_data AS JSON) END AS d
  FROM event_messages WHERE event_type IN ('wheelsoff', 'arrived')
),
fields AS (
  SELECT *, TRY_CAST(d->>'$.FLIGHT_ID' AS BIGINT) AS flight_id,
         CASE WHEN json_type(d, '$.DEP_DELAY') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(d->>'$.DEP_DELAY' AS DOUBLE) END AS dep_delay,
         CASE WHEN json_type(d, '$.TAXI_OUT') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(d->>'$.TAXI_OUT' AS DOUBLE) END AS taxi_out,
         CASE WHEN json_type(d, '$.ARR_DELAY') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(d->>'$.ARR_DELAY' AS DOUBLE) END AS arr_delay,
         row_number() OVER (PARTITION BY event_type, TRY_CAST(d->>'$.FLIGHT_ID' AS BIGINT) ORDER BY publish_time DESC, message_id DESC) AS rk
  FROM data
),
routes AS (SELECT origin_airport_seq_id AS a, dest_airport_seq_id AS b, min(distance) AS distance FROM flights GROUP BY ALL),
joined AS (
  SELECT o.flight_id, o.notify_time AS event_time, o.dep_delay, o.taxi_out, routes.distance,
         1 / (1 + exp(-(9.4594 - 0.29780 * o.dep_delay - 0.30413 * o.taxi_out + 0.00048775 * routes.distance))) AS p, arrived.arr_delay
  FROM fields o LEFT JOIN routes ON o.d->>'$.ORIGIN_AIRPORT_SEQ_ID' = a AND o.d->>'$.DEST_AIRPORT_SEQ_ID' = b
  LEFT JOIN fields arrived ON arrived.event_type = 'arrived' AND arrived.rk = 1 AND arrived.flight_id = o.flight_id
  WHERE o.event_type = 'wheelsoff' AND o.rk = 1 AND o.flight_id IS NOT NULL
)
SELECT flight_id, event_time, dep_delay, taxi_out, distance, p, CASE WHEN p < 0.7 THEN 'cancel' WHEN p >= 0.7 THEN 'go' END AS decision,
       arr_delay, CASE WHEN p < 0.7 THEN arr_delay >= 15 WHEN p >= 0.7 THEN arr_delay < 15 END AS correct
FROM joined
"""
