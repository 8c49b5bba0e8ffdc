"""Packing tokenised documents into fixed-length training sequences.

Documents are placed from the longest piece to the shortest.  Each piece goes into the open
sequence whose filling leaves the smallest sum of squares of the number of open sequences per
remaining gap, so that no gap size piles up without partners; a new sequence is opened only when
none has room.  Pieces are packed in groups of bounded size, dealt at random: within such a group
the loss is one partly filled sequence, so the groups run side by side at almost no cost.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm.bpe import codec, text_slices
from flightlab.session import cut_lineage


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Tokenise each document, close it with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Only documents longer than ``capacity`` are cut; the remainder comes first, so that every
    later piece is full.  A null text counts as empty and gives one piece with the closing id.
    Returns ``id_col``, piece (from 0), start, length, ids_crc32 (of the little-endian 32-bit ids)
    and, with ``keep_ids``, the ids themselves.  Other columns of ``docs`` are not carried along.
    """
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    kind = dict(docs.dtypes)[id_col]

    def cut(batches):
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column(1)):
                flat, counts = codec(tokenizer_path, speculate=False).encode(texts)
                closing = np.array([end_id], dtype=np.uint32).tobytes()
                owner, piece, start, length, crc, ids = [], [], [], [], [], []
                at = 0
                for i, n in enumerate(counts.tolist()):
                    data = flat[at:at + n].tobytes() + closing
                    at, a, k = at + n, 0, 0
                    b = (n + 1) % capacity or capacity
                    while a <= n:
                        owner.append(row + i)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(data[4 * a:4 * b]))
                        if keep_ids:
                            ids.append(np.frombuffer(data[4 * a:4 * b], dtype="<i4"))
                        a, b, k = b, b + capacity, k + 1
                row += len(texts)
                columns = [batch.column(0).take(pa.array(owner)), *(pa.array(v, t) for v, (_, t) in
                                                                    zip((piece, start, length, crc), fields))]
                names = [id_col, *(n for n, _ in fields)]
                if keep_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, by the sum-of-squares rule from the longest to the shortest."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1)
    bins, offsets, opened = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by 2 * (counts[g - size] - counts[g] + 1);
        # a full sequence is no longer open and adds nothing.
        after = counts[:capacity + 1 - size].copy()
        after[0] = -0.5
        change = np.where(counts[size:] > 0, after - counts[size:], np.inf)
        best = int(change.argmin())
        if np.isfinite(change[best]):
            gap = size + best
            target = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, target = capacity, opened
            opened += 1
        bins[i], offsets[i] = target, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(target)
            counts[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length", group_rows: int = 50_000) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``capacity`` tokens; offsets leave no gaps.

    Existing columns of those names are replaced.  Sequence ids are unique but not consecutive.
    An empty input gives an empty result.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    groups = max(1, math.ceil(pieces.count() / group_rows))
    names = pieces.columns

    def fill(table: pa.Table) -> pa.Table:
        bins, offsets = place(table.column(length_col).to_numpy(), capacity)
        group = table.column("packing_group")[0].as_py()
        return (table.select(names).append_column("sequence_id", pa.array(bins + (group << 32)))
                .append_column("offset", pa.array(offsets)))

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*pieces.drop("ids").columns), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(fill, schema)
