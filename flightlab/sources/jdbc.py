"""Relational tables over JDBC, read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, *, user: str | None = None,
              password: str | None = None, partition_column: str = "flight_id",
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 8, fetch_size: int = 10_000, driver: str | None = None) -> DataFrame:
    """Read a whole table, split into ``num_partitions`` range queries over ``partition_column``.

    The caller passes the full connection URL.  Bounds only shape the ranges:
    the first range also takes values below the lower bound and NULLs, the last
    one values above the upper bound, so every stored row is read exactly once.
    When the bounds are not given they are read from the table first.
    """
    props = {"fetchsize": str(fetch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver:
        props["driver"] = driver
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS LO, MAX({partition_column}) AS HI FROM {table}) B",
            properties=props).first()
        lower_bound = int(bounds[0]) if bounds[0] is not None else 0
        upper_bound = int(bounds[1]) if bounds[1] is not None else 0
    if upper_bound <= lower_bound:
        upper_bound = lower_bound + 1
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower_bound),
                           upperBound=int(upper_bound), numPartitions=int(num_partitions), properties=props)
