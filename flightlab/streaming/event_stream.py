"""Streaming event job: JSON-line flight records arriving as a stream -> UTC events.

The job is stateless.  Each micro-batch is joined to the static airport
dimension (broadcast), corrected and fanned out into events exactly as the
batch job does, then written with ``foreachBatch`` into a folder named by the
batch id with overwrite.  A restart from the checkpoint re-runs an
uncommitted batch with the same id and the same input, replacing whatever a
failed attempt left, so no event is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.plans.event_job import read_events as read_batch_events
from flightlab.plans.event_job import write_outputs


def start_event_stream(lines: DataFrame, dimension: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None, query_name: str | None = None):
    """Start the stream; ``lines`` is a streaming DataFrame of (line_id, line)."""
    dim = F.broadcast(dimension)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_outputs(batch, dim, *(f"{out_path}/{name}/batch={batch_id}" for name in ("events", "rejected", "quarantine")))

    writer = (lines.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "1 second"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_events(spark, out_path: str) -> DataFrame:
    """The events written by the stream (all batches), typed back to the batch job's columns."""
    return read_batch_events(spark, out_path)
