"""Row filters, labels and repeatable key-hash sampling over flight rows.

All of these are narrow transformations: they stay inside one scan stage, are
pushed to the Parquet reader where possible, and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATE_MINUTES = 15.0


def ontime_flag(arr_delay: Column | str = "arr_delay", late: float = LATE_MINUTES) -> Column:
    """1 when the flight arrived less than ``late`` minutes late; 0 otherwise, NULL included."""
    c = F.col(arr_delay) if isinstance(arr_delay, str) else arr_delay
    return F.when(c < F.lit(late), F.lit(1)).otherwise(F.lit(0)).cast("int")


def with_ontime(df: DataFrame, late: float = LATE_MINUTES) -> DataFrame:
    return df.withColumn("ontime", ontime_flag("arr_delay", late))


def departed(df: DataFrame) -> DataFrame:
    """Flights that left the gate: a departure delay is recorded."""
    return df.where(F.col("dep_delay").isNotNull())


def range_filter(df: DataFrame, min_delay: float = -20.0, max_distance: float = 2000.0) -> DataFrame:
    return df.where((F.col("dep_delay") > min_delay) & (F.col("distance") < max_distance))


def analysis_filter(df: DataFrame, min_delay: float = -20.0, max_delay: float = 30.0,
                    max_distance: float = 2000.0) -> DataFrame:
    """The window used for the distance-delay plots: all bounds strict."""
    return df.where((F.col("distance") < max_distance)
                    & (F.col("dep_delay") > min_delay)
                    & (F.col("dep_delay") < max_delay))


def completed(df: DataFrame) -> DataFrame:
    """Flights that were neither cancelled nor diverted."""
    return df.where((F.col("cancelled") == 0) & (F.col("diverted") == 0))


def key_uniform(seed: int, key: Column | str = "flight_id") -> Column:
    """A repeatable uniform number in [0, 1) from a seed and a key.

    It depends only on the seed and the key value, so it is the same in every
    run, partition layout and executor, and rows sharing a key agree.
    """
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), k)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def bernoulli_sample(df: DataFrame, fraction: float = 0.02, seed: int = 20,
                     key: str = "flight_id") -> DataFrame:
    """Keep each key with probability ``fraction``, decided by a hash of (seed, key)."""
    return df.where(key_uniform(seed, key) < F.lit(float(fraction)))


SPLIT_SHARES = (("train", 0.7), ("validation", 0.201), ("test", 0.099))


def assign_split(df: DataFrame, seed: int = 42, key: str = "flight_id",
                 shares=SPLIT_SHARES) -> DataFrame:
    """Add ``split``: train / validation / test by cumulative share of a key hash."""
    u = key_uniform(seed, key)
    expr = None
    cum = 0.0
    for name, share in shares[:-1]:
        cum += share
        expr = (F.when(u < F.lit(cum), F.lit(name)) if expr is None
                else expr.when(u < F.lit(cum), F.lit(name)))
    expr = expr.otherwise(F.lit(shares[-1][0]))
    return df.withColumn("split", expr)


def cancel_decision(df: DataFrame, threshold: float = 0.7, p: str = "p") -> DataFrame:
    """'cancel' when the on-time probability is below the threshold, 'go' otherwise."""
    pc = F.col(p)
    return df.withColumn(
        "decision",
        F.when(pc.isNull(), F.lit(None).cast("string"))
         .when(pc < F.lit(threshold), F.lit("cancel"))
         .otherwise(F.lit("go")))
