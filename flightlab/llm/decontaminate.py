"""Removal of benchmark passages from training text, with column expressions alone.

The word windows of all benchmark items form a hash set that is broadcast.  One scan of the
training texts looks up the hash of each of their windows and compares the words of every hit.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.session import cut_lineage

#: A word is a run of digits, ASCII letters in lower case, and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; a null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """The distinct windows of all items: their words, how many, and the items that have them as text.

    An item of fewer than ``size`` words is one window, and an item without words has none.
    """
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.select("item", F.explode(F.transform(starts, lambda at: F.slice("words", at, size))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")).withColumn("length", F.size("window")))


def window_hashes(length: int) -> Column:
    """The hash of the ``length`` words from each word on, or of those that are left."""
    return F.transform("words", lambda _, i: F.xxhash64(F.slice("words", i + 1, length)))


def hits(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Every occurrence of a window, as id, digest, at (the first word's place, from 1), length and items."""
    words = texts.select("id", "digest", words_of(F.col("text")).alias("words"))
    # One hash per word and window length.  Cut short at the end of a text, a window is just a shorter one.
    hashes = F.concat(*map(window_hashes, lengths))
    found = words.select("id", "digest", "words", F.posexplode(hashes).alias("place", "hash"))
    found = found.withColumn("at", F.col("place") % F.size("words") + 1)
    windows = windows.withColumn("hash", F.xxhash64("window"))
    same = (found["hash"] == windows["hash"]) & (F.slice(found["words"], found["at"], windows["length"]) == windows["window"])
    return found.join(F.broadcast(windows), same).select("id", "digest", "at", "length", "items")


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", size: int = 10, set_rows: int = 500_000) -> DataFrame:
    """Every row of ``docs`` with three more columns; given columns of these names are replaced.

    ``n_words`` counts its words, ``hit_words`` lists the places (from 1) of those inside any
    occurrence of a benchmark window, and ``found_items`` the ids, as text, of the items that occur.

    Null and empty texts have no words and no hits.  Null and repeated document ids are allowed.  An
    item with a null id marks words but isn't listed; items with the same id count as one.  A
    benchmark of more than ``set_rows`` windows is looked up in several sets, one after another.
    """
    windows = cut_lineage(item_windows(items, item_id_col, item_text_col, size))
    lengths = [r["length"] for r in windows.select("length").distinct().orderBy("length").collect()]
    parts = math.ceil(windows.count() / set_rows)
    row = F.struct(*(F.col(c) for c in docs.columns if c not in ("n_words", "hit_words", "found_items")))
    digest = F.xxhash64(F.col(text_col))
    every = docs.select(row.alias("row"), F.col(id_col).alias("own_id"), digest.alias("own_digest"), F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    if not parts:
        return every.select("row.*", "n_words", F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("found_items"))
    texts = docs.select(F.col(id_col).alias("id"), digest.alias("digest"), F.col(text_col).alias("text"))
    sets = [windows.where(F.pmod(F.hash("window"), F.lit(parts)) == part) for part in range(parts)] if parts > 1 else [windows]
    found = reduce(DataFrame.unionAll, [hits(texts, part, lengths) for part in sets])
    spots = found.groupBy("id", "digest").agg(F.collect_set(F.struct("at", "length")).alias("spots"), F.collect_set("items").alias("items"))
    places = F.flatten(F.transform("spots", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1)))
    spots = spots.select("id", "digest", F.array_sort(F.array_distinct(places)).alias("hit_words"),
                         F.array_sort(F.array_distinct(F.flatten("items"))).alias("found_items"))
    joined = every.join(spots, F.col("own_id").eqNullSafe(F.col("id")) & F.col("own_digest").eqNullSafe(F.col("digest")), "left")
    return joined.select("row.*", "n_words", *(F.coalesce(F.col(c), F.array().cast(f"array<{kind}>")).alias(c)
                                               for c, kind in (("hit_words", "int"), ("found_items", "string"))))


def remove_items(found: DataFrame, text_col: str = "text", most_percent: int = 50) -> DataFrame:
    """Cut the hit words out of the texts that ``find_items`` returned.

    Each goes with what follows it up to the next word.  Documents with over ``most_percent`` percent
    of their words hit are dropped whole.
    """
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(rf"{ANY_CASE_WORD}[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    start = F.regexp_extract(F.col(text_col), r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    kept = F.filter(pieces, lambda _, i: ~F.array_contains("hit_words", i + 1))
    cut = F.when(F.size("hit_words") > 0, F.concat(start, F.array_join(kept, ""))).otherwise(F.col(text_col))
    return found.where(100 * F.size("hit_words") <= most_percent * F.col("n_words")).withColumn(text_col, cut)
