"""Exact and approximate quantiles that scale with the data.

Exact quantiles are computed from a value histogram (one row per distinct
value with its row count) by a distributed prefix sum: the histogram is range
partitioned, each partition sums its own counts, and the per-partition totals
(one row per partition) give each partition its starting offset.  No task ever
holds more than one range partition of distinct values.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.session import cut_lineage


def _as_fraction(p: float) -> Fraction:
    return Fraction(str(p)).limit_denominator(1_000_000)


def exact_quantiles_from_histogram(hist: DataFrame, value: str, count: str,
                                   probs: list[float], partitions: int | None = None) -> list:
    """For each p, the smallest value v with at least p*N rows <= v.

    ``hist`` has one row per distinct value of ``value`` with its multiplicity
    in ``count``.  Returns a list aligned with ``probs`` (None if the histogram
    is empty).
    """
    spark = hist.sparkSession
    if partitions is None:
        partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    values = (hist.select(F.col(value).alias("v"), F.col(count).cast("long").alias("c"))
              .where(F.col("v").isNotNull()))
    ranged = values.repartitionByRange(partitions, "v").withColumn("pid", F.spark_partition_id())
    # Range boundaries are drawn anew each time the plan runs; both uses below need the same ones.
    ranged = cut_lineage(ranged)
    within = Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("cum_in", F.sum("c").over(within))
    totals = ranged.groupBy("pid").agg(F.sum("c").alias("part_n"))
    # One row per range partition: the count of all rows in earlier partitions, and the total N.
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select("pid", F.coalesce(F.sum("part_n").over(before), F.lit(0)).alias("off"),
                            F.sum("part_n").over(everything).alias("n_total"))
    cum = ranged.join(F.broadcast(offsets), "pid").withColumn("cum", F.col("cum_in") + F.col("off"))
    aggs = []
    for i, p in enumerate(probs):
        fr = _as_fraction(p)
        cond = F.col("cum") * F.lit(fr.denominator) >= F.lit(fr.numerator) * F.col("n_total")
        aggs.append(F.min(F.when(cond, F.col("v"))).alias(f"q{i}"))
    row = cum.agg(*aggs).first()
    return [row[f"q{i}"] for i in range(len(probs))]


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list:
    """Exact quantiles of one column (rows with NULL are ignored)."""
    hist = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return exact_quantiles_from_histogram(hist, column, "n", probs)


def approx_quantiles(df: DataFrame, column: str, probs: list[float],
                     relative_error: float = 0.02) -> list:
    """Greenwald-Khanna quantiles with rank error at most ``relative_error * N``."""
    accuracy = max(1, int(round(1.0 / relative_error))) if relative_error > 0 else 1_000_000
    row = df.agg(F.percentile_approx(F.col(column), [float(p) for p in probs], accuracy)
                 .alias("q")).first()
    return list(row["q"]) if row["q"] is not None else [None for _ in probs]
