"""Hard negatives from blocks of vectors along a Hilbert curve.

The rows are sorted by label and by their place on a Hilbert curve, and written as Parquet blocks.
Rows in a block are alike, so the smallest and largest value of each dimension (its zone map) say
much about it: interval arithmetic turns them into bounds of the inner product of an anchor with
any row of the block.  An anchor meets only the blocks whose bounds reach one of its score windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlab.llm.storage import stored
from flightlab.llm.vectors import matrix, total, usable_vectors

#: The curve runs through the dimensions that vary most, each cut into 2**CURVE_BITS cells.
CURVE_WIDTH, CURVE_BITS = 15, 4
#: Anchors that are compared with a block at a time, and zone maps that are tested at a time.
TILE, ZONES = 256, 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of cell numbers, below 2**bits, on the Hilbert curve through all cells."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in axes:
            swap = np.where(axis & bit, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(axis & bit, low, swap)
            if axis is not axes[0]:
                axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes ^ turn:
            keys = keys << 1 | axis >> level & 1
    return keys


def curve_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Rows of id, label, vector and anchor, stored as blocks along the curve, with a number for each row and block."""
    sums = total(rows, "vector", lambda block: np.concatenate([block.sum(axis=0), (block * block).sum(axis=0), [len(block)]]))
    n = max(sums[-1] if len(sums) else 1, 1)
    mean, squares = np.split(sums[:-1] / n, 2)
    spread = np.sqrt(np.maximum(squares - mean * mean, 1e-9))
    widest = np.argsort(-spread, kind="stable")[:CURVE_WIDTH]

    @F.arrow_udf("long")
    def key(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.int64())
        scaled = (matrix(vectors)[:, widest] - mean[widest]) / spread[widest]
        half = 1 << CURVE_BITS - 1
        return pa.array(hilbert_keys(np.clip(np.floor(scaled * half / 2) + half, 0, 2 * half - 1), CURVE_BITS))

    order = ["label", "key", "id"]
    placed = rows.withColumn("key", key("vector")).repartitionByRange(math.ceil(n / block_rows), *order).sortWithinPartitions(*order)
    return stored(placed.select("id", "label", "vector", "anchor", F.monotonically_increasing_id().alias("row"),
                                F.spark_partition_id().alias("block")), "vector-blocks")


def zone_maps(blocks: DataFrame) -> DataFrame:
    """The smallest and largest label and value of each dimension; a block may have several zone maps for parts of it."""
    def zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block, label, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2))
                firsts = np.flatnonzero(np.diff(block, prepend=block[0] - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[firsts])] + [pa.array(f.reduceat(label, firsts)) for f in (np.minimum, np.maximum)]
                    + [pa.array(list(f.reduceat(vectors, firsts))) for f in (np.minimum, np.maximum)],
                    names=["block", "low_label", "high_label", "low", "high"])

    return blocks.select("block", "label", "vector").mapInArrow(
        zones, "block int, low_label long, high_label long, low array<double>, high array<double>")


def needed_blocks(anchors: pa.Table, zones: pa.Table, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of anchor and zone whose possible inner products, times 100, reach one of the anchor's score windows."""
    vectors, least, most = (matrix(anchors.column(c).combine_chunks()) for c in ("vector", "least", "most"))
    low, high = (matrix(zones.column(c).combine_chunks()) for c in ("low", "high"))
    above, below = np.maximum(vectors, 0), np.minimum(vectors, 0)
    smallest, largest = 100 * (above @ low.T + below @ high.T), 100 * (above @ high.T + below @ low.T)
    label = anchors.column("label").to_numpy()[:, None]
    first, last = zones.column("low_label").to_numpy(), zones.column("high_label").to_numpy()
    fits = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
    reached = np.zeros_like(fits)
    for w in range(least.shape[1]):
        reached |= (largest >= least[:, w, None]) & (smallest <= most[:, w, None])
    return np.nonzero(fits & reached)


def best_rows(anchors: pa.Table, rows: pa.Table, same_label: bool, k: int) -> dict[str, np.ndarray]:
    """The ``k`` best rows of a block in each score window of each anchor."""
    rows = rows.sort_by([("id", "ascending"), ("row", "ascending")])
    vectors, labels, numbers = matrix(rows.column("vector").combine_chunks()), rows.column("label").to_numpy(), rows.column("row").to_numpy()
    own, least, most = (matrix(anchors.column(c).combine_chunks()) for c in ("vector", "least", "most"))
    own_label, own_row = anchors.column("label").to_numpy(), anchors.column("row").to_numpy()
    size, found = len(labels), [(np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0, int))]
    for at in range(0, len(own), TILE):
        part = slice(at, at + TILE)
        scores = own[part] @ vectors.T
        allowed = ((own_label[part, None] == labels) == same_label) & (own_row[part, None] != numbers)
        # One number orders by score, then by id.
        keys = scores * size - np.arange(size)
        for w in range(least.shape[1]):
            fits = allowed & (100 * scores >= least[part, w, None]) & (100 * scores <= most[part, w, None])
            best = np.where(fits, keys, -np.inf)
            if size > k:
                best = np.partition(best, size - k, axis=1)[:, size - k:]
            anchor, place = np.nonzero(best > -np.inf)
            score = np.ceil(best[anchor, place] / size)
            found.append((anchor + at, np.full(len(anchor), w), score, (score * size - best[anchor, place]).astype(np.int64)))
    anchor, window, score, place = (np.concatenate(c) for c in zip(*found))
    return {"anchor_row": own_row[anchor], "window": window.astype(np.int32), "row": numbers[place],
            "id": rows.column("id").to_numpy()[place], "score": score.astype(np.int64)}


def each(n: int) -> Column:
    """Copies of a row, numbered from 0 to ``n - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def share(column: str, n: int) -> Column:
    """A fixed, even deal of the values of a column into ``n`` parts."""
    return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")


def search(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, same_label: bool, k: int, chunk_rows: int) -> DataFrame:
    """The ``k`` best rows with the anchor's label, or with another one, in each of the anchor's score windows.

    ``least`` and ``most`` hold the ends of the windows, times 100.
    """
    chunks, parts = (max(1, math.ceil(table.count() / size)) for table, size in ((anchors, chunk_rows), (zones, ZONES)))
    anchors = anchors.withColumn("chunk", share("row", chunks))

    def choose(a: pa.Table, z: pa.Table) -> pa.Table:
        anchor, zone = needed_blocks(a, z, same_label) if a.num_rows and z.num_rows else (np.zeros(0, int), np.zeros(0, int))
        return pa.table({"row": a.column("row").to_numpy()[anchor], "chunk": a.column("chunk").to_numpy()[anchor],
                         "block": z.column("block").to_numpy()[zone]})

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        return pa.table(best_rows(a, b, same_label, k))

    meetings = anchors.withColumn("part", each(parts)).groupBy("chunk", "part").cogroup(
        zones.withColumn("part", share("block", parts)).withColumn("chunk", each(chunks)).groupBy("chunk", "part"))
    visits = stored(meetings.applyInArrow(choose, "row long, chunk int, block int").distinct(), "block-visits")
    # The anchors travel to the blocks; a block is copied only if more than one chunk of anchors needs it.
    visitors = anchors.join(visits.select("row", "block"), "row").groupBy("block", "chunk")
    visited = blocks.drop("anchor").join(visits.select("block", "chunk").distinct(), "block").groupBy("block", "chunk")
    found = visitors.cogroup(visited).applyInArrow(compare, "anchor_row long, window int, row long, id long, score long")
    order = Window.partitionBy("anchor_row", "window").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, id_col: str = "vec_id",
         label_col: str = "label", vector_col: str = "embedding", block_rows: int = 16384, chunk_rows: int = 4096) -> DataFrame:
    """Hard negatives for the rows where ``anchor`` is true: anchor_id, positive_id, rank, negative_id and both scores.

    Vectors hold whole numbers, and a score is the exact inner product with the anchor.  An anchor's
    positives are the best other rows of its label.  For each positive, the negatives are the best
    rows of other labels that score at most as much, and at least ``percent`` percent of it.  Equal
    scores go to the smaller id.  Anchors without positives, and positives without negatives, give
    no rows.

    Rows with a null id or label, or a vector that is null, holds nulls or non-finite numbers, or
    has another length than most, take no part.  Repeated ids are rows of their own: each takes part
    and, as an anchor, gives its own results.
    """
    given = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    blocks = curve_blocks(usable_vectors(given.where("id is not null and label is not null"), F.col("vector")), block_rows)
    zones = stored(zone_maps(blocks), "zone-maps")
    anchors = stored(blocks.where("anchor").select("row", "id", "label", "vector"), "anchors")
    anywhere = [F.array(F.lit(float(end))).alias(name) for end, name in (("-inf", "least"), ("inf", "most"))]
    best = stored(search(anchors.select("row", "label", "vector", *anywhere), blocks, zones, True, positives, chunk_rows)
                  .select("anchor_row", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                          F.col("score").alias("positive_score")), "positives")
    scores = F.transform(F.sort_array(F.collect_list(F.struct("window", "positive_score"))), lambda p: p["positive_score"].cast("double"))
    # Missing positives leave null windows, which no score reaches.
    ends = best.groupBy(F.col("anchor_row").alias("row")).agg(scores.alias("s")).select(
        "row", F.slice(F.concat("s", F.array_repeat(F.lit(None).cast("double"), positives)), 1, positives).alias("s"))
    windows = anchors.join(ends, "row").select("row", "label", "vector", F.transform("s", lambda s: s * percent).alias("least"),
                                               F.transform("s", lambda s: s * 100).alias("most"))
    found = search(windows, blocks, zones, False, negatives, chunk_rows)
    names = anchors.select(F.col("row").alias("anchor_row"), F.col("id").alias("anchor_id"))
    return found.join(best, ["anchor_row", "window"]).join(names, "anchor_row").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
