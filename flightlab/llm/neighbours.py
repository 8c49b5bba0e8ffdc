"""Nearest vectors by cosine with a block matrix join.

Queries and candidates are dealt into blocks, and every pair of blocks is one unit of work.  Inside
it, products of vectors rounded to 8 bits give each cosine with a proven error bound.  Only pairs
whose upper bound reaches the k-th best value found so far are computed again from the original
numbers and kept in a heap per query.  The best of all blocks are merged at the end, so the result
is exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE = 2048
#: Products of 8-bit values add up exactly in 32-bit floats over this many components.
EXACT_WIDTH = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows rounded to 8-bit integers, the step of each row and the sum of its absolute values."""
    step = np.maximum(np.abs(unit).max(axis=1), 1e-30) / 127
    return np.rint(unit / step[:, None]).astype(np.int8), step, np.abs(unit).sum(axis=1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` nearest rows of each query as (query id, row id, cosine); a row is no neighbour of its own id."""
    q_norm, r_norm = np.sqrt((queries * queries).sum(axis=1)), np.sqrt((rows * rows).sum(axis=1))
    q8, q_step, q_sum = rounded(queries / q_norm[:, None])
    q8 = q8.astype(np.float32)
    heaps: list[list[tuple]] = [[] for _ in query_ids]
    worst = np.full(len(query_ids), -np.inf)
    for at in range(0, len(ids), TILE):
        part = slice(at, at + TILE)
        r8, r_step, r_sum = rounded(rows[part] / r_norm[part, None])
        r8 = r8.astype(np.float32)
        product = sum(q8[:, c:c + EXACT_WIDTH].astype(np.float32) @ r8[:, c:c + EXACT_WIDTH].T
                      for c in range(0, q8.shape[1], EXACT_WIDTH)).astype(np.float64)
        product *= q_step[:, None] * r_step
        # Each component is off by half a step at most, in either vector.
        bound = 0.5 * (q_step[:, None] * r_sum + r_step * (q_sum[:, None] + 0.5 * q_step[:, None] * q8.shape[1])) + 1e-9
        lower = np.where(query_ids[:, None] == ids[part], -np.inf, product - bound)
        if lower.shape[1] >= k:
            worst = np.maximum(worst, -np.partition(-lower, k - 1, axis=1)[:, k - 1])
        for q in range(len(query_ids)):
            near = np.flatnonzero((product[q] + bound[q] >= worst[q]) & (ids[part] != query_ids[q]))
            if not len(near):
                continue
            exact = (rows[part][near] * queries[q]).sum(axis=1) / (r_norm[part][near] * q_norm[q])
            for score, row in zip(exact.tolist(), ids[part][near].tolist()):
                item = (score, -row)
                if len(heaps[q]) < k:
                    heapq.heappush(heaps[q], item)
                elif item > heaps[q][0]:
                    heapq.heapreplace(heaps[q], item)
            if len(heaps[q]) == k:
                worst[q] = max(worst[q], heaps[q][0][0])
    return [(int(i), -row, score) for i, heap in zip(query_ids, heaps) for score, row in heap]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", query_rows: int = 2048, block_rows: int = 8192) -> DataFrame:
    """The ``k`` candidates with the largest cosine for each query: query_id, rank, ``id_col``, score.

    Equal scores go to the smaller id.  Vectors that are null, zero or hold null or non-finite
    components take no part, and only vectors of equal length are compared.  A candidate with the
    query's own id is skipped.  With fewer than ``k`` candidates all are returned.
    """
    sides = []
    for side in (queries, candidates):
        side = side.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
        sides.append(side.where(usable(F.col("v")) & F.col("id").isNotNull()).withColumn("width", F.size("v")))
    counts = [max(1, math.ceil(side.count() / rows)) for side, rows in zip(sides, (query_rows, block_rows))]
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = sides[0].withColumn("q", block(counts[0])).withColumn("c", every(counts[1]))
    right = sides[1].withColumn("c", block(counts[1])).withColumn("q", every(counts[0]))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = table.column("v").combine_chunks()
        return table.column("id").to_numpy(), vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        found = search_block(*matrix(a), *matrix(b), k) if a.num_rows and b.num_rows else []
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["width", "q", "c"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
