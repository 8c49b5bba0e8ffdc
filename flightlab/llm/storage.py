"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.session import scratch_path

#: Keys with at least this share of all rows are broadcast in a skewed join, so there are at most as many as its inverse.
COMMON_SHARE = 1 / 4096
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Later steps read the table, so the shuffle files behind it are removed as soon as it is
    written.  An executor lost later costs nothing; one lost during the write is recomputed.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, label), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(path)


def skewed_join(rows: DataFrame, keys: DataFrame, column: str, n: int) -> DataFrame:
    """``rows`` joined to ``keys``, which has each key of ``column`` once and in ``n`` how many of the ``n`` rows have it.

    Very common keys are broadcast, so their rows stay where they are.  There are few of them: each
    has a fixed share of all rows.
    """
    common = F.broadcast(keys.where(F.col("n") >= n * COMMON_SHARE))
    rare = keys.where(F.col("n") < n * COMMON_SHARE)
    return rows.join(common, column).unionByName(rows.join(common, column, "left_anti").join(rare, column))
