"""Near-duplicate groups by a similarity join over word n-grams.

The global order of n-grams (by hash) is cut into fragments.  Two sets that are similar enough
differ in so few n-grams that they agree completely on at least two fragments; documents that
share such a fragment are candidates.  Within each group of candidates the overlap of every pair
is counted fragment by fragment and summed, and pairs over the threshold are linked.

No similar pair is missed.  Each document leaves out its most common shared fragments, but no more
than two similar documents can do without, see ``spare_marks``.

Documents with equal sets are compared once.  Large candidate groups are split into blocks of
documents, so a task never holds more than two blocks; a group of ``n`` distinct near copies
still costs ``n * n`` comparisons in all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.llm.components import connected_components
from flightlab.llm.hashing import PLACES, mix, shingle_sets, text_slices
from flightlab.llm.storage import COMMON_SHARE, stored

#: Documents, and n-grams, of a block of candidates.
BLOCK, BLOCK_GRAMS = 1024, 1 << 18
#: Bytes of text that are hashed at a time; the arrays behind it are many times as large.
TEXT_BYTES = 500_000
#: Columns of one fragment when overlaps are counted.
FRAGMENT = 2048
#: Sets that can differ in at most so many n-grams count as small.
SMALL = 110
#: The lowest bits of a mark hold its level.
LEVEL_BITS = 8


def size_levels(percent: int, largest: int) -> list[int]:
    """Set sizes at which levels begin: similar sets lie in the same or in neighbouring levels."""
    levels = [1]
    while levels[-1] <= largest:
        levels.append(levels[-1] * 10_000 // percent ** 2 + 1)
    return levels


def differing(level_end: int, percent: int) -> int:
    """The most n-grams in which two similar sets of at most ``level_end`` n-grams can differ."""
    return 2 * level_end * (100 - percent) // (100 + percent)


def fragments_of(level_end: int, percent: int) -> int:
    """Fragments for sets of at most ``level_end`` n-grams: well over the number that differences can spoil.

    Similar small sets agree on half of them at least, large ones on a third.
    """
    differ = differing(level_end, percent)
    if not differ:
        return 0
    return differ + (differ if differ <= SMALL else differ // 2) + 2


def spare_marks(level_end: int, percent: int) -> int:
    """How many of the marks that two similar sets share can always be done without.

    Every difference of two sets spoils one fragment at most.  One mark has to remain, and one more
    may be that of an empty fragment, which ``signatures`` can leave out.  Two documents that leave
    out their most common marks leave out the same ones of those they share.
    """
    return max(0, fragments_of(level_end, percent) - differing(level_end, percent) - 2)


def signatures(grams: np.ndarray, percent: int, levels: list[int]) -> np.ndarray:
    """A mark per fragment of a sorted set, for its own level and, if large enough, for the next.

    A fragment without n-grams says little and is left out, unless there are several: then two
    similar sets might agree on nothing else.
    """
    level = int(np.searchsorted(levels, len(grams), side="right"))
    sums = np.append(np.uint64(0), np.cumsum(grams))
    out = [grams[:0]]
    for upper in (level, level + 1) if 100 * len(grams) >= percent * levels[level] else (level,):
        count = fragments_of(levels[upper] - 1, percent)
        if not count or not len(grams):
            continue
        place = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        cuts = np.searchsorted(place, np.arange(count + 1, dtype=np.uint64))
        filled = cuts[1:] > cuts[:-1]
        marks = mix((sums[cuts[1:]] - sums[cuts[:-1]]) * PLACES[0] + np.arange(count, dtype=np.uint64) * PLACES[1]
                    + PLACES[2:3] * np.uint64(upper))
        marks = (marks >> np.uint64(LEVEL_BITS) << np.uint64(LEVEL_BITS)) | np.uint64(upper)
        out.append(marks if count - filled.sum() > 1 else marks[filled])
    return np.concatenate(out)


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets: each linked set with the first of its component."""
    sizes = np.array([len(s) for s in sets])
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.append(True, grams[1:] != grams[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    column, owner = number[column[keep]], owner[keep]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), FRAGMENT):
        a, b = np.searchsorted(column, [start, start + FRAGMENT])
        part = np.zeros((len(sets), min(FRAGMENT, int(shared.sum()) - start)), dtype=np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        overlap += part @ part.T
    similar = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    links, waiting = [], np.ones(len(sets), dtype=bool)
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first] = False
        frontier = np.array([first])
        while len(frontier):
            frontier = np.flatnonzero(similar[frontier].any(axis=0) & waiting)
            waiting[frontier] = False
            links += [(first, int(i)) for i in frontier]
    return links


def digests(sets: list[np.ndarray]) -> np.ndarray:
    """Two sums per set that are the same for equal sets only, as signed numbers."""
    sums = [(int(s.sum(dtype=np.uint64)), int(mix(s ^ PLACES[3]).sum(dtype=np.uint64))) for s in sets]
    return np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per document: ``id_col``, n_shingles and component_id, the smallest id reachable over links.

    Two documents are linked when their sets of ``size``-word sequences have a Jaccard similarity
    of at least ``percent`` hundredths.  A text with fewer words has one sequence of them all.  Null
    texts and texts without words have no set and are linked with nothing.  Ids must be integers
    and not null.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    levels = size_levels(percent, 1 << 40)

    def profile(batches):
        for ids, sets in hashed(batches):
            sums = digests(sets)
            yield pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]),
                                              pa.array(sums[:, 1])], names=["id", "n", "d1", "d2"])

    def mark(batches):
        for ids, sets in hashed(batches):
            marks = [signatures(s, percent, levels) for s in sets]
            ends = np.cumsum([0, *map(len, marks)])
            values = pa.array(np.concatenate(marks).view(np.int64))
            yield pa.RecordBatch.from_arrays([ids, pa.array(digests(sets)[:, 0]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                                             names=["id", "d1", "marks"])

    def hashed(batches):
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column(1), TEXT_BYTES):
                yield batch.column(0).slice(row, len(texts)), shingle_sets(texts, size)
                row += len(texts)

    profiles = stored(docs.mapInArrow(profile, "id long, n long, d1 long, d2 long"), "set-profiles")
    sets = profiles.where("n > 0").groupBy("d1", "d2", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = profiles.join(sets, ["d1", "d2", "n"]).select("id", "first").distinct()
    # In very large groups of equal sets only the first document is marked; the others would crowd its marks.
    # There are few such groups: each has a fixed share of all documents.
    copied = sets.where(F.col("copies") >= profiles.count() * COMMON_SHARE).groupBy("d1").agg(F.collect_set("first").alias("marked"))
    # Dealt out once: the count of each mark and its documents meet where the marks already are.
    # What would filter only one side of the join (the null test, an uncoalesced ``spare``) would have
    # that side dealt anew.
    marks = (docs.mapInArrow(mark, "id long, d1 long, marks array<long>").join(F.broadcast(copied), "d1", "left")
             .where("marked is null or array_contains(marked, id)").select("id", F.explode("marks").alias("mark")))
    marks = marks.where("id is not null and mark is not null").repartition("mark")
    counts = marks.groupBy("mark").agg(F.count("id").alias("n")).where("n > 1")
    shared = marks.join(counts.hint("merge"), "mark")
    # Similar sets share many marks, so each document can leave out its most common ones: those come
    # from passages that many otherwise different documents contain.
    level = F.col("mark").bitwiseAND((1 << LEVEL_BITS) - 1).cast("int")
    spare = F.array(*(F.lit(spare_marks(end - 1, percent)) for end in levels))
    common_first = Window.partitionBy("id", "level").orderBy(F.desc("n"), "mark")
    shared = (shared.withColumn("level", level).withColumn("rank", F.row_number().over(common_first))
              .where(F.col("rank") > F.coalesce(F.get(spare, F.col("level")), F.lit(0))))
    shared = stored(shared.select("id", "mark"), "shared-fragments")
    hubs = shared.groupBy("mark").agg(F.min("id").alias("hub"))
    stars = shared.join(hubs, "mark").where("id > hub").select("id", "hub").distinct()
    stars = stars.join(firsts.toDF("id", "a"), "id").join(firsts.toDF("hub", "b"), "hub").select("a", "b").where("a != b")
    groups = connected_components(stars)
    groups = groups.union(groups.select("component", "component").distinct())

    # Blocks and packs are bounded by documents and by n-grams, so long texts don't fill a task's memory.
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_GRAMS))
    weighed = groups.join(profiles.select("id", "n"), F.col("node") == F.col("id")).select("node", "component", "n")
    sized = groups.join(weighed.groupBy("component").agg(parts.alias("blocks")), "component")
    packs = max(1, weighed.agg(parts).first()[0] or 1)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # A split group meets itself block by block; whole groups share tasks.
    dealt = sized.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        F.col("node").alias("id"), "component",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component")).alias("pack"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.least(own, "other")).alias("low"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.greatest(own, "other")).alias("high"))

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by("component")
        ids, groups = table.column("id").to_numpy(), table.column("component").to_numpy()
        sets = [s for texts in text_slices(table.column("text").combine_chunks(), TEXT_BYTES) for s in shingle_sets(texts, size)]
        found = []
        cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])).tolist() + [len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                found += [(int(ids[a + i]), int(ids[a + j])) for i, j in links_within(sets[a:b], percent)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    compared = dealt.hint("merge").join(docs, "id").groupBy("pack", "low", "high")
    links = stored(compared.applyInArrow(verify, "a long, b long"), "similar-pairs")
    linked = connected_components(links)
    members = sets.join(linked, sets["first"] == linked["node"], "left").select(
        "d1", "d2", "n", F.coalesce("component", "first").alias("component_id"))
    return (profiles.select("id", "n", "d1", "d2").join(members, ["d1", "d2", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
