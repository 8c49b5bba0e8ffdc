"""The calendar that divides flight dates into training days and held-out days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab import tables
from flightlab.operators.filters import key_uniform
from flightlab.session import scratch_path


def training_days(flights: DataFrame, share: float = 0.7, seed: int = 42) -> DataFrame:
    """One row per flight date; about ``share`` of the dates are training days.

    A date's flag comes from a hash of the date and the seed alone.  So it stays the same when months are
    added or taken away, and no held-out day can slip into the training data later.  Rows without a date
    are left out.
    """
    dates = flights.where("fl_date is not null").select("fl_date").distinct()
    return dates.select("fl_date", (key_uniform(seed, F.date_format("fl_date", "yyyy-MM-dd")) < share).alias("is_train_day"))


def traindays_build(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the calendar as table ``traindays`` of folder ``out_dir``, where the training jobs can read it."""
    out_dir = out_dir or scratch_path(spark, "calendar")
    # A calendar has some hundred rows a year, whatever the number of flights.
    training_days(tables.flights(spark, sf_dir)).coalesce(1).write.mode("overwrite").parquet(tables.table_path(out_dir, "traindays"))
    return tables.traindays(spark, out_dir)
