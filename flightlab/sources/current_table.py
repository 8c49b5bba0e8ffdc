"""A stored table with one current row per key, kept up to date by deliveries.

Rows lie in hash buckets, each a folder of Parquet files that is never changed.  A delivery rewrites
only the buckets that it has keys of, under new names; deliveries that wait together rewrite them
once.  A version of the table is a list of the folders that hold its buckets, in one small file that
appears at once when the deliveries are complete.
So a reader always sees a whole version, and a run that fails at any point leaves the last one
standing and can be repeated.  One job at a time may write.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlab.operators.records import latest_records

#: Parts of a bucket that different tasks can merge.
PARTS = 64
VERSION_SCHEMA = """version long, delivery string, delivered long, inserted long, updated long, unchanged long, stored long,
    buckets array<struct<bucket: int, folder: string, row_count: long>>"""


@dataclass(frozen=True)
class CurrentTable:
    """The table below ``path``; of two rows with one key, the later by the ``order`` columns is current."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str = "flight_id"
    order: tuple[str, ...] = ("archive_year", "archive_month")
    buckets: int = 16

    def versions(self) -> DataFrame:
        """One row per delivery: what it changed and, for the last of those applied together, where the buckets lie."""
        try:
            return self.spark.read.schema(VERSION_SCHEMA).json(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], VERSION_SCHEMA)

    def latest(self) -> dict:
        found = self.versions().orderBy(F.desc("version")).first()
        return found.asDict(recursive=True) if found else {"version": 0, "stored": 0, "buckets": []}

    def read(self) -> DataFrame:
        """The current rows."""
        return self.rows_of(self.latest()["buckets"])

    def rows_of(self, buckets: list[dict]) -> DataFrame:
        folders = [f"{self.path}/{b['folder']}/bucket={b['bucket']}" for b in buckets]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame, delivery: str) -> dict:
        """Apply one delivery as a new version and return that version's entry.

        Copies in the delivery count once.  A delivered row replaces a stored one unless that is
        later.  Applying a delivery again changes nothing.
        """
        new = latest_records(rows.select(*self.schema.names), self.key, self.order)
        return self._apply(new.withColumn("delivery", F.lit(delivery)), rows, [delivery])[-1]

    def merge_in_order(self, rows: DataFrame, deliveries: list[tuple]) -> list[dict]:
        """Apply several deliveries, each to what the one before it left, and return their entries.

        A delivery is all ``rows`` with the same ``order`` columns; ``deliveries`` lists their values,
        the earliest first.  Each key's rows are applied in that order, so one pass over the table
        serves all deliveries, however many there are.  The table gets its new version when all are
        applied: either every one of them is in it or none.
        """
        names = ["-".join(map(str, d)) for d in deliveries]
        given = rows.select(*self.schema.names).withColumn("delivery", F.concat_ws("-", *self.order)).where(F.col("delivery").isin(names))
        return self._apply(given, given, names) if names else []

    def _apply(self, new: DataFrame, keys: DataFrame, deliveries: list[str]) -> list[dict]:
        """Merge ``new``, where ``delivery`` names the delivery of each row; ``keys`` has at least its keys."""
        last = self.latest()
        names = self.schema.names
        content = F.struct(*(c for c in names if c not in self.order))
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = {r["bucket"] for r in keys.select(bucket.alias("bucket")).distinct().collect()}
        old = self.rows_of([b for b in last["buckets"] if b["bucket"] in touched]).withColumn("delivery", F.lit(None).cast("string"))

        # Dealt once, by parts of buckets, so that more tasks than buckets share the work.  The sort by key
        # also has the order in which the buckets are written.
        part = F.pmod(F.shiftright(F.xxhash64(self.key), 32), F.lit(PARTS)).cast("int")
        rows = old.unionByName(new).withColumns({"bucket": bucket, "part": part}).repartition("bucket", "part")
        given = F.col("delivery").isNotNull()
        history = Window.partitionBy("bucket", "part", self.key).orderBy(*self.order, given, content)
        so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        version = F.struct(*self.order, given.alias("given"))
        rows = rows.withColumn("next", F.lead(version).over(history)).where(~F.col("next").eqNullSafe(version))
        # A delivered row that comes before the stored one is older and changes nothing.
        older = F.max(~given).over(whole) & ~F.max(~given).over(so_far)
        before = F.lag(content).over(history)
        change = (F.when(older, "unchanged").when(F.row_number().over(history) == 1, "inserted")
                  .when(before.eqNullSafe(content), "unchanged").otherwise("updated"))
        rows = rows.withColumn("change", F.when(given, F.struct("delivery", change.alias("change"))))
        rows = rows.withColumns({"changes": F.collect_list("change").over(whole), "after": F.lead(F.lit(1)).over(history)})
        current = rows.where("after is null").select(*names, "changes", "bucket")

        folder = f"data/{uuid4().hex}"
        counts, sizes = {}, {}
        if touched:
            current.write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
            # Counted from the written files, so a task that ran twice can't count twice.
            written = self.spark.read.parquet(f"{self.path}/{folder}")
            sizes = {r["bucket"]: r["count"] for r in written.groupBy("bucket").count().collect()}
            changes = written.select(F.inline("changes")).groupBy("delivery", "change").count().collect()
            counts = {(r["delivery"], r["change"]): r["count"] for r in changes}
        buckets = [b for b in last["buckets"] if b["bucket"] not in touched]
        buckets += [{"bucket": b, "folder": folder, "row_count": sizes[b]} for b in sorted(touched)]
        entries, stored = [], last["stored"]
        for number, delivery in enumerate(deliveries, last["version"] + 1):
            found = {c: counts.get((delivery, c), 0) for c in ("inserted", "updated", "unchanged")}
            stored += found["inserted"]
            entries.append({"version": number, "delivery": delivery, "delivered": sum(found.values()), **found, "stored": stored, "buckets": []})
        entries[-1]["buckets"] = buckets
        lines = F.explode(F.array(*(F.lit(json.dumps(e)) for e in entries)))
        self.spark.range(0, 1, 1, 1).select(lines.alias("value")).write.mode("append").text(f"{self.path}/versions")
        return entries
