"""Current flight records: one row per flight, the latest archive winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_records(flights: DataFrame, key: str = "flight_id",
                   version: tuple[str, str] = ("archive_year", "archive_month")) -> DataFrame:
    """Keep, per key, the row with the greatest (archive_year, archive_month).

    Expressed as a grouped ``max`` over a struct led by the version columns,
    so Spark combines map-side before the shuffle on the key.  Rows equal in
    key and version are copies, so the choice among them does not matter.
    """
    others = [c for c in flights.columns if c != key and c not in version]
    packed = F.struct(*[F.col(c) for c in version], *[F.col(c) for c in others])
    best = flights.groupBy(key).agg(F.max(packed).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in list(version) + others]) \
        .select(*flights.columns)


def upsert_latest(current: DataFrame, updates: DataFrame, key: str = "flight_id",
                  version: tuple[str, str] = ("archive_year", "archive_month")) -> DataFrame:
    """The current table after applying ``updates``: newer versions replace, older or equal change nothing.

    Applying the same updates twice gives the same table.
    """
    both = current.select(*current.columns).unionByName(updates.select(*current.columns))
    return latest_records(both, key, version)
