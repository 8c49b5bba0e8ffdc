"""Removal of passages that repeat across documents, by hashing lines, sentences and runs of words.

Texts are cut into units at line ends and after sentences.  A passage also repeats if it starts or
ends within a sentence, so every run of ``least_words`` words counts as well.  The earliest
occurrence of each unit or run stays.  Later occurrences are removed where they cover enough words
in a row: single short sentences that happen to recur are no repeated passage.

There is a run for each word, too many to compare them all.  Equal runs have the same least digest
among the short word groups in them, and few groups are the least of any run.  So these groups and
the units are compared first, and runs only where their group occurs more than once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm.storage import skewed_join, stored
from flightlab.session import emptied

UNIT_END = re.compile(r"(?<=[.!?])[^\S\n]+|\n")
WORD = re.compile(r"\S+")
#: Words in the groups that are compared first, or fewer if the runs are short.
GROUP_WORDS = 8
FACTOR = 0x9E3779B97F4A7C15
#: Texts that are hashed at a time.
TEXTS = 100


class Spans(NamedTuple):
    """Word spans of several texts: the text's row, the first word's place in it, length, digest and what to compare first."""

    rows: np.ndarray
    places: np.ndarray
    words: np.ndarray
    digests: np.ndarray
    marks: np.ndarray


def digester(words: list[str]) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that gives the 64-bit digests of the word spans with these starts and lengths."""
    hashes = pd.util.hash_array(np.array(words, dtype=object))
    powers, inverses = (np.cumprod(np.full(len(words) + 1, f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    return lambda starts, lengths: (sums[starts + lengths] - sums[starts]) * inverses[starts]


def spans_of(texts: list[str], least_words: int) -> tuple[Spans, Spans]:
    """The units, and the runs of ``least_words`` words, of some texts without regard to case and white space."""
    words, lengths, rows, ends = [], [], [], []
    for row, text in enumerate(texts):
        for unit in UNIT_END.split(text):
            found = unit.lower().split()
            if found:
                words += found
                lengths.append(len(found))
                rows.append(row)
        ends.append(len(words))
    firsts = np.array([0, *ends[:-1]], np.int64)
    of_span = digester(words)
    unit_rows, unit_words = np.array(rows, np.int64), np.array(lengths, np.int64)
    starts = np.cumsum(unit_words) - unit_words
    digests = of_span(starts, unit_words)
    units = Spans(unit_rows, starts - firsts[unit_rows], unit_words, digests, digests)

    size = min(GROUP_WORDS, least_words)
    groups = of_span(np.arange(max(0, len(words) - size + 1)), size)
    least = np.lib.stride_tricks.sliding_window_view(groups, least_words - size + 1).min(axis=1) if len(words) >= least_words else groups[:0]
    row_of = np.repeat(np.arange(len(texts)), np.diff([0, *ends]))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + least_words <= np.array(ends, np.int64)[row_of])
    row_of = row_of[starts]
    return units, Spans(row_of, starts - firsts[row_of], np.full(len(starts), least_words), of_span(starts, least_words), ~least[starts])


def first_marks(runs: Spans, least_words: int) -> np.ndarray:
    """Where a new word group becomes the least of the runs.

    One group is in so many runs at most; if the same digest lasts longer, the group itself recurs.
    """
    at = np.arange(len(runs.rows))
    new = np.ones(len(at), bool)
    new[1:] = (runs.marks[1:] != runs.marks[:-1]) | (runs.rows[1:] != runs.rows[:-1])
    since = at - np.maximum.accumulate(np.where(new, at, 0))
    return since % (least_words - min(GROUP_WORDS, least_words) + 1) == 0


def long_stretches(places: np.ndarray, words: np.ndarray, least_words: int) -> list[dict[str, int]]:
    """The stretches of at least ``least_words`` words that word spans with these places and lengths cover together."""
    order = np.argsort(places, kind="stable")
    firsts = places[order]
    ends = np.maximum.accumulate(firsts + words[order])
    new = np.append(True, firsts[1:] > ends[:-1])
    firsts, ends = firsts[new], ends[np.append(new[1:], True)]
    kept = ends - firsts >= least_words
    return [{"first": a, "end": b} for a, b in zip(firsts[kept].tolist(), ends[kept].tolist())]


def without_words(text: str, stretches: list[dict[str, int]]) -> dict:
    """The text without stretches of words, each with the space up to the next word, and where they were."""
    starts = [*(m.start() for m in WORD.finditer(text)), len(text)]
    removed = [{"start": starts[s["first"]], "end": starts[s["end"]]} for s in stretches]
    cuts = [0, *(r[edge] for r in removed for edge in ("start", "end")), len(text)]
    return {"text": "".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])).rstrip(), "removed": removed}


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 25) -> DataFrame:
    """Every row of ``docs`` with repeated passages cut out of ``text_col`` and their places in ``removed``.

    ``removed`` holds the cut spans as start and end, in characters of the original text; a column
    of that name is replaced.  Documents rank by ``id_col``, places within a document by position.
    Null texts stay null and have nothing removed.  Rows with a null id are not compared.
    """
    kind = dict(docs.dtypes)[id_col]

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Spans, Spans]]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                yield part, *spans_of(part.column(1).to_pylist(), least_words)

    def marks(batches):
        for part, units, runs in slices(batches):
            chosen = first_marks(runs, least_words)
            rows = np.concatenate([units.rows, runs.rows[chosen]])
            found = np.concatenate([units.marks, runs.marks[chosen]]).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), pa.array(found)], names=["id", "mark"])

    def occurrences(batches):
        for part, *both in slices(batches):
            shared = part.column(2).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            kept = [np.isin(spans.marks, shared) for spans in both]
            rows, places, words, digests = (np.concatenate([spans[i][k] for spans, k in zip(both, kept)]) for i in range(4))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), pa.array(places.astype(np.int32)), pa.array(words.astype(np.int32)),
                 pa.array(digests.view(np.int64))], names=["id", "place", "words", "digest"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    found = stored(given.mapInArrow(marks, f"id {kind}, mark long"), "text-marks")
    often = stored(found.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1"), "shared-marks")
    shared = skewed_join(found, often, "mark", found.count()).groupBy("id").agg(F.collect_set("mark").alias("marks"))
    spans = stored(given.join(shared, "id").mapInArrow(occurrences, f"id {kind}, place int, words int, digest long"), "text-spans")
    emptied(found)
    firsts = stored(spans.groupBy("digest").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1"), "first-spans")
    # A span that overlaps its own first occurrence is part of what stays.
    later = skewed_join(spans, firsts, "digest", spans.count()).where("id != first.id or place >= first.place + words")
    @F.arrow_udf("array<struct<first int, end int>>")
    def stretches_of(spans: pa.Array) -> pa.Array:
        places, words = (spans.values.field(name).to_numpy() for name in ("place", "words"))
        offsets = spans.offsets.to_numpy().tolist()
        return pa.array([long_stretches(places[a:b], words[a:b], least_words) for a, b in zip(offsets, offsets[1:])],
                        pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))

    @F.arrow_udf("text string, removed array<struct<start int, end int>>")
    def cut_out(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        return pa.array([without_words(t.as_py(), s.as_py()) if s.is_valid else None for t, s in zip(texts, stretches)], pa.struct([
            ("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    spans_of_text = later.groupBy(F.col("id").alias("repeat_id")).agg(F.collect_list(F.struct("place", "words")).alias("spans"))
    # Filtered after writing: a filter on the stretches would compute them twice, in twice as many Python workers.
    repeats = stored(spans_of_text.select("repeat_id", stretches_of("spans").alias("stretches")), "repeats").where("size(stretches) > 0")
    emptied(spans)

    joined = docs.drop("removed").join(repeats, docs[id_col] == F.col("repeat_id"), "left")
    # Texts that stay whole don't travel to Python.
    touched = F.col("stretches").isNotNull()
    cut = joined.withColumn("cut_text", cut_out(F.when(touched, F.col(text_col)), F.col("stretches")))
    text = F.when(touched, F.col("cut_text.text")).otherwise(F.col(text_col)).alias(text_col)
    nothing = F.array().cast("array<struct<start int, end int>>")
    return cut.select(*(text if c == text_col else F.col(c) for c in docs.drop("removed").columns),
                      F.coalesce("cut_text.removed", nothing).alias("removed"))
