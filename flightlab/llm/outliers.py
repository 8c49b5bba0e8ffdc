"""Document statistics and robust multivariate outlier rules, as column expressions throughout.

For every language, and for every source within it, the centre and the covariance of the transformed
statistics are estimated on the three quarters of documents that lie closest together.  Concentration
steps from several starts lead to them, and the start that ends with the least determinant counts.  A
source's shape is blended with its language's, the more so the fewer documents it has.  Documents far
outside the blended shape, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
KEPT_SHARE = 0.75
#: Concentration ends when no shape's log determinant falls by more than this, or after so many steps.
LEAST_GAIN = 0.01
MAX_STEPS = 20
#: Median of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN = 3.3567
#: Documents beyond this squared distance are outliers: the 1 - 1e-6 quantile with four degrees of freedom.
MAX_DISTANCE = 33.4
#: As many documents as this, of a source, weigh as much as its language does.
LANGUAGE_WEIGHT = 200
#: Least standard deviation of each transformed statistic: statistics that are zero almost everywhere vary too little.
LEAST_SPREAD = {"word_length": 0.08, "symbol_share": 0.06, "duplicate_share": 0.08, "repeat_share": 0.05}
FEATURES = list(LEAST_SPREAD)
PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more, given the words' hashes."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda a: F.filter(a, lambda e, k: F.coalesce(
            (F.get(a, k - 1)["h"] == e["h"]) | (F.get(a, k + 1)["h"] == e["h"]),
            F.get(a, k - 1)["h"] == e["h"], F.get(a, k + 1)["h"] == e["h"], F.lit(False))))
        places = F.array_sort(F.transform(twice, lambda e: e["i"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda s, i: F.struct(
            (s["total"] + i + WINDOW - F.greatest(s["end"], i)).alias("total"), (i + WINDOW).alias("end")),
            lambda s: s["total"])

    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0))),
                          lambda h, i: F.xxhash64(F.slice(hashes, i + 1, WINDOW)))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def text_statistics(text: Column) -> Column:
    """Counts over a whole text as a struct: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Words are runs of anything but ASCII white space.  A null text has no words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words, lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.char_length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        let(F.transform(ws, lambda w: F.xxhash64(w)), repeated_words).cast("long").alias("n_repeat_words")))
    return let(of_words, lambda s: F.struct(
        s["n_words"].alias("n_words"), s["word_chars"].alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        s["n_repeat_words"].alias("n_repeat_words")))


def transformed(stats: DataFrame) -> DataFrame:
    """Add the transformed statistics that the distances are measured in; all are finite for every text."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return stats.withColumns({
        "word_length": F.log1p(F.col("word_chars") / words),
        "symbol_share": F.log1p(F.col("n_symbols") / words),
        "duplicate_share": F.log1p(8 * F.col("n_dup_lines") / words),
        "repeat_share": F.col("n_repeat_words") / words,
    })


def distance(row: Callable[[str], Column]) -> Column:
    """Squared Mahalanobis distance by forward substitution with the factor ``l_i_j`` of the covariance."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        value = F.col(name) - row(f"mean_{i}")
        for j in range(i):
            value = value - row(f"l_{i}_{j}") * solved[j]
        solved.append(value / row(f"l_{i}_{i}"))
    return sum((v * v for v in solved[1:]), solved[0] * solved[0])


def factored(shape: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l_i_j`` of the covariances ``c_i_j``, and half the log determinant."""
    for i, j in PAIRS:
        value = F.col(f"c_{i}_{j}")
        for k in range(j):
            value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        # The least spreads are part of the covariance, so only rounding can bring a pivot below them.
        least = LEAST_SPREAD[FEATURES[i]] ** 2
        shape = shape.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(least))) if i == j else value / F.col(f"l_{j}_{j}"))
    return shape.withColumn("size", sum((F.log(f"l_{i}_{i}") for i in range(len(FEATURES))), F.lit(0.0)))


def covariances() -> list[Column]:
    """Covariances of the statistics with the least spreads added, as aggregates."""
    return [(F.covar_pop(FEATURES[i], FEATURES[j]) + (LEAST_SPREAD[FEATURES[i]] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in PAIRS]


def starting_shapes(rows: DataFrame) -> DataFrame:
    """Three starts for every group: narrow around the medians, as wide as all rows around them, and around the means."""
    found = rows.groupBy("lang", "pool").agg(
        F.count("*").alias("n"), *(F.percentile_approx(f, 0.5, 1000).alias(f"median_{i}") for i, f in enumerate(FEATURES)),
        *(F.avg(f).alias(f"average_{i}") for i, f in enumerate(FEATURES)), *covariances())

    def start(number: int, centre: str, narrow: bool) -> Column:
        shape = [F.lit((2 * LEAST_SPREAD[FEATURES[i]]) ** 2 if i == j else 0.0) if narrow else F.col(f"c_{i}_{j}") for i, j in PAIRS]
        return F.struct(F.lit(number).alias("start"), *(F.col(f"{centre}_{i}").alias(f"mean_{i}") for i in range(len(FEATURES))),
                        *(c.alias(f"c_{i}_{j}") for c, (i, j) in zip(shape, PAIRS)))

    return factored(found.select("lang", "pool", "n", F.inline(F.array(
        start(0, "median", True), start(1, "median", False), start(2, "average", False)))))


def concentrated(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """One step for every shape: centre and covariance of the three quarters of its rows that are nearest to it."""
    keys = ["lang", "pool", "start"]
    measured = with_shapes(rows, shapes).select(*keys, "n", "size", *FEATURES, distance(F.col).alias("distance"))
    limits = measured.groupBy(*keys).agg(F.percentile_approx("distance", KEPT_SHARE, 1000).alias("limit"))
    close = with_shapes(measured, limits.withColumnRenamed("start", "of")).where("start = of and distance <= limit")
    return factored(close.groupBy(*keys, "n", F.col("size").alias("size_before")).agg(
        *(F.avg(f).alias(f"mean_{i}") for i, f in enumerate(FEATURES)), *covariances()))


def robust_shapes(stats: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of every ``lang`` and ``pool``, a struct of the source."""
    source = F.struct("source")
    # Each document counts for its source and, with a null pool, for its whole language.
    rows = stats.select("lang", F.explode(F.array(source, F.when(F.lit(False), source))).alias("pool"), *FEATURES)
    shapes = cut_lineage(starting_shapes(rows))
    for _ in range(MAX_STEPS):
        shapes = cut_lineage(concentrated(rows, shapes))
        gain = shapes.agg(F.max(F.col("size_before") - F.col("size"))).first()[0]
        if gain is None or 2 * gain <= LEAST_GAIN:
            break
    best = shapes.groupBy("lang", "pool").agg(F.min_by(F.struct(*(c for c in shapes.columns if c not in ("lang", "pool"))), "size").alias("best"))
    best = cut_lineage(best.select("lang", "pool", "best.*"))
    scales = with_shapes(rows, best).groupBy("lang", "pool").agg(
        F.greatest(F.percentile_approx(distance(F.col), 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return cut_lineage(blended(with_shapes(best, scales)))


def blended(shapes: DataFrame) -> DataFrame:
    """The shape of each source mixed with its language's, as if both had given their share of one group of documents."""
    names = [f"mean_{i}" for i in range(len(FEATURES))] + [f"c_{i}_{j}" for i, j in PAIRS] + ["scale"]
    whole = shapes.where("pool is null").select(F.col("lang").alias("whole_lang"), F.struct(*names).alias("whole"))
    own = shapes.where("pool is not null").select("lang", "pool", "n", F.struct(*names).alias("own"))
    both = own.join(whole, own["lang"].eqNullSafe(whole["whole_lang"]))
    share = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    mix = lambda value: share * value("own") + (1 - share) * value("whole")
    apart = [F.col(f"own.mean_{i}") - F.col(f"whole.mean_{i}") for i in range(len(FEATURES))]
    return factored(both.select(
        "lang", "pool", *(mix(lambda side: F.col(f"{side}.mean_{i}")).alias(f"mean_{i}") for i in range(len(FEATURES))),
        *((mix(lambda side: F.col(f"{side}.c_{i}_{j}") * F.col(f"{side}.scale")) + share * (1 - share) * apart[i] * apart[j]).alias(f"c_{i}_{j}")
          for i, j in PAIRS)))


def with_shapes(rows: DataFrame, shapes: DataFrame, how: str = "inner") -> DataFrame:
    """Join per-group values to rows; null languages and sources match each other."""
    renamed = shapes.withColumnsRenamed({"lang": "shape_lang", "pool": "shape_pool"})
    matches = rows["lang"].eqNullSafe(renamed["shape_lang"]) & rows["pool"].eqNullSafe(renamed["shape_pool"])
    return rows.join(renamed, matches, how).drop("shape_lang", "shape_pool")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """Statistics and verdict of every document: base_failed, distance and kept.

    ``base_failed`` marks texts under 20 words and texts with over 30 percent repeated words; they
    take no part in the estimates.  Null languages and sources form groups of their own.  Null and
    empty texts fail.  Other columns of ``docs`` are not carried along.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       text_statistics(F.col(text_col)).alias("s"))
    stats = cut_lineage(read.select("id", "lang", "source", "s.*").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    stats = transformed(stats)
    shapes = robust_shapes(stats.where(~F.col("base_failed")))
    judged = with_shapes(stats.withColumn("pool", F.struct("source")), shapes, "left")
    far = distance(F.col)
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", far.alias("distance"),
                         (~F.col("base_failed") & F.coalesce(far <= MAX_DISTANCE, F.lit(True))).alias("kept"))
