"""Streaming scoring of flight requests with a saved categorical model (stateless)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightlab.models.network import Network


def start_scoring(spark, requests: DataFrame, net: Network, out_path: str, checkpoint: str,
                  trigger: dict | None = None):
    """Score each micro-batch with the same code as the batch scorer; the parquet sink is exactly-once."""
    from flightlab.plans.categorical import score_requests

    scored = score_requests(spark, requests, net)
    return (scored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start(out_path))


def read_scores(spark, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select("request_id", "p", "reason")
