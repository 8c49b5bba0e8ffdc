"""Tables of numeric vectors: choosing usable rows, and sums over all rows computed in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: Column) -> DataFrame:
    """The rows whose vector is not null, has only finite numbers, and has the most common length (ties: the shortest)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = rows.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))
    common = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size(vector) == common["width"]) if common else rows


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles; null components become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def total(rows: DataFrame, vector_col: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(block)``, a fixed number of doubles, over blocks that hold every row's vector once.

    Each task sends one value per position, and Spark adds them up, so the driver gets one array
    whatever the number of rows.  Without rows the array is empty.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = None
        for batch in batches:
            if batch.num_rows:
                value = measure(matrix(batch.column(0)))
                added = value if added is None else added + value
        if added is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(added), dtype=np.int32)), pa.array(added)], names=["place", "value"])

    parts = rows.select(vector_col).mapInArrow(sums, "place int, value double")
    return np.array([value for _, value in sorted(map(tuple, parts.groupBy("place").agg(F.sum("value")).collect()))])
