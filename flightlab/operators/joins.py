"""Joins of flights to their small dimensions.

Every dimension here (days of the calendar, airports, decision-table bins) is
bounded by the calendar or by the airport list, not by the number of flights.
``sized_broadcast`` still counts it before hinting a broadcast, so an
unexpectedly large dimension falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.session import sized_broadcast


def day_flag_join(flights: DataFrame, traindays: DataFrame, train: bool = True) -> DataFrame:
    """Inner join on the flight date, keeping days whose flag equals ``train``.

    A day listed twice with the same flag doubles its flights (inner join, not a
    semi join); missing days and NULL flags drop their flights.
    """
    days = (traindays
            .where(F.col("is_train_day") == F.lit(bool(train)))
            .select("fl_date", "is_train_day"))
    return flights.join(sized_broadcast(days), "fl_date", "inner")


def train_day_join(flights: DataFrame, traindays: DataFrame) -> DataFrame:
    return day_flag_join(flights, traindays, True)


def holdout_day_join(flights: DataFrame, traindays: DataFrame) -> DataFrame:
    return day_flag_join(flights, traindays, False)
