"""Categorical model inputs: vocabulary, hash buckets, one-hot and embeddings.

Carrier codes map to positions in a fixed vocabulary; airport codes are
hashed into a fixed number of buckets with a stable text hash (the first
32 bits of MD5), so every run, executor and scorer agrees.  Embedding
tables are small parameter tables (rows = vocabulary or bucket count) joined
by broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.operators import filters as flt

# The carrier vocabulary of the model, position 0 first.
CARRIER_VOCAB = ["9E", "AA", "AS", "B6", "DL", "F9", "WN", "G4", "HA", "MQ", "NK", "YX", "OO", "OH", "UA"]
ORIGIN_BUCKETS = 1000
DEST_BUCKETS = 100
EMBEDDING_DIM = 3
BUCKET_HASH = "md5-first-32-bits-mod-n"

MODEL_COLUMNS = ["dep_delay", "taxi_out", "distance", "carrier", "origin", "dest"]


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def carrier_index(carrier: Column | str = "carrier") -> Column:
    """Position of the exact carrier text in the vocabulary, -1 outside it (NULL included)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in CARRIER_VOCAB]), _col(carrier))
    return F.coalesce(pos - F.lit(1), F.lit(-1)).cast("int")


def hash_bucket(code: Column | str, buckets: int) -> Column:
    """Stable bucket of the exact text: first 32 bits of its MD5, modulo ``buckets``."""
    h = F.conv(F.substring(F.md5(F.coalesce(_col(code), F.lit(""))), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(int(buckets))).cast("int")


def python_hash_bucket(code: str | None, buckets: int) -> int:
    """The same bucket function in plain Python (used by scorers outside Spark)."""
    import hashlib
    digest = hashlib.md5((code or "").encode("utf-8")).hexdigest()
    return int(digest[:8], 16) % buckets


def one_hot(index: Column, size: int = len(CARRIER_VOCAB)) -> Column:
    """size-wide indicator array; an index outside [0, size) gives all zeros."""
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0)))


def model_rows(flights: DataFrame) -> DataFrame:
    """Completed flights with the six model inputs and the on-time label (int)."""
    return flt.completed(flights).select("flight_id", *MODEL_COLUMNS,
                                         flt.ontime_flag("arr_delay").alias("label"))


def with_category_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"carrier_index": carrier_index("carrier"),
                             "origin_bucket": hash_bucket("origin", ORIGIN_BUCKETS),
                             "dest_bucket": hash_bucket("dest", DEST_BUCKETS)})


@dataclass
class EmbeddingTables:
    carrier: np.ndarray   # (15, 3) by vocabulary position
    origin: np.ndarray    # (1000, 3) by bucket
    dest: np.ndarray      # (100, 3) by bucket

    def frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        def frame(table, key):
            return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(table)],
                                         f"{key} int, emb array<double>")
        return (frame(self.carrier, "carrier_index"), frame(self.origin, "origin_bucket"),
                frame(self.dest, "dest_bucket"))


def example_embeddings() -> EmbeddingTables:
    """Fixed embedding tables given by a rule: value(t, r, k) = ((37 r + 11 k + 5 t) mod 101) / 100 - 0.5."""
    def table(t, rows):
        r = np.arange(rows)[:, None]
        k = np.arange(EMBEDDING_DIM)[None, :]
        return ((37 * r + 11 * k + 5 * t) % 101) / 100.0 - 0.5
    return EmbeddingTables(table(0, len(CARRIER_VOCAB)), table(1, ORIGIN_BUCKETS), table(2, DEST_BUCKETS))


def example_embeddings_sql(table_id: int, rows: int, key: str) -> str:
    """The same rule as DuckDB SQL (one row per index, a three-value list)."""
    return (f"SELECT CAST(r AS INTEGER) AS {key}, [((37 * r + 11 * 0 + 5 * {table_id}) % 101) / 100.0 - 0.5, "
            f"((37 * r + 11 * 1 + 5 * {table_id}) % 101) / 100.0 - 0.5, "
            f"((37 * r + 11 * 2 + 5 * {table_id}) % 101) / 100.0 - 0.5] AS emb FROM range({rows}) t(r)")


def embedding_lookup(rows: DataFrame, tables: EmbeddingTables) -> DataFrame:
    """Attach carrier_emb, origin_emb and dest_emb; unknown or NULL carriers get zeros."""
    spark = rows.sparkSession
    carrier_t, origin_t, dest_t = tables.frames(spark)
    keyed = with_category_keys(rows)
    zeros = F.array(*[F.lit(0.0) for _ in range(EMBEDDING_DIM)])
    out = (keyed.join(F.broadcast(carrier_t.withColumnRenamed("emb", "carrier_emb")), "carrier_index", "left")
           .join(F.broadcast(origin_t.withColumnRenamed("emb", "origin_emb")), "origin_bucket", "left")
           .join(F.broadcast(dest_t.withColumnRenamed("emb", "dest_emb")), "dest_bucket", "left"))
    return out.withColumn("carrier_emb", F.coalesce(F.col("carrier_emb"), zeros))


def dense_features(with_embeddings: DataFrame) -> DataFrame:
    """The 12 model inputs in sorted feature-name order; rows with a missing numeric are dropped."""
    ok = (F.col("dep_delay").isNotNull() & F.col("taxi_out").isNotNull() & F.col("distance").isNotNull())
    dense = F.concat(F.col("carrier_emb"), F.array(F.col("dep_delay").cast("double")), F.col("dest_emb"),
                     F.array(F.col("distance").cast("double")), F.col("origin_emb"),
                     F.array(F.col("taxi_out").cast("double")))
    return with_embeddings.where(ok).withColumn("dense", dense)
