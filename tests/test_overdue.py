"""Flights whose arrival message is overdue."""

from pyspark.sql import functions as F

from flightlab import tables
from flightlab.session import scratch_path
from flightlab.streaming import overdue
from tests.conftest import assert_same_rows


def test_overdue_flights_are_reported_and_completed_later(spark, sf_dir, duck):
    messages = tables.read_table(spark, sf_dir, "event_messages")
    folder, out = scratch_path(spark, "messages"), scratch_path(spark, "overdue")
    middle = messages.agg(F.percentile_approx(F.col("publish_time").cast("double"), 0.5)).first()[0]
    early = F.col("publish_time").cast("double") <= middle

    def run():
        source = spark.readStream.schema(messages.schema).parquet(folder)
        overdue.start_overdue_arrivals(source, out, out + "-checkpoint", trigger={"availableNow": True}).awaitTermination()

    messages.where(early).write.parquet(folder)
    run()
    first = {r["flight_id"]: r["arrival_published_at"] for r in overdue.read_overdue_arrivals(spark, out).collect()}
    assert None in first.values()
    messages.where(~early).write.mode("append").parquet(folder)
    run()
    final = overdue.read_overdue_arrivals(spark, out)
    assert_same_rows(final, duck, overdue.OVERDUE_ARRIVALS_SQL)
    assert set(first) <= {r["flight_id"] for r in final.collect()}
