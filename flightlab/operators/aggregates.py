"""Aggregates over flights: stage counts, feature summaries, density grids.

Each is a single global or grouped ``agg`` so Spark runs it as one job with
map-side partial aggregation; nothing is collected row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_FEATURES = ["dep_delay", "taxi_out", "taxi_in", "arr_delay", "distance"]


def describe_features(df: DataFrame, features: list[str] = SUMMARY_FEATURES) -> DataFrame:
    """count, mean, sample stddev, min, max per feature, typed (unlike DataFrame.describe)."""
    aggs = []
    for f in features:
        c = F.col(f)
        aggs += [F.count(c).alias(f"{f}__n"), F.avg(c).alias(f"{f}__mean"),
                 F.stddev_samp(c).alias(f"{f}__sd"), F.min(c).cast("double").alias(f"{f}__min"),
                 F.max(c).cast("double").alias(f"{f}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"),
                              F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__sd").alias("stddev"),
                              F.col(f"{f}__min").alias("min_value"), F.col(f"{f}__max").alias("max_value"))
                     for f in features])
    return wide.select(F.inline(rows))


def hexbin_density(df: DataFrame, x: str = "distance", y: str = "dep_delay",
                   gridsize: int = 20) -> DataFrame:
    """Counts on a hexagonal grid of ``gridsize`` columns (two offset rectangular lattices).

    The data range is found in one aggregate; each row then goes to the nearer
    of its nearest 'a' (integer) and 'b' (half-offset) lattice centres, in a
    scaled space where the y unit is stretched by sqrt(3).
    """
    bounds = df.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"),
                    F.max(y).alias("y1")).first()
    if bounds["x0"] is None:
        return df.sparkSession.createDataFrame(
            [], "lattice string, i int, j int, centre_distance double, centre_delay double, n bigint")
    x0, x1, y0, y1 = (float(bounds[k]) for k in ("x0", "x1", "y0", "y1"))
    nx = float(gridsize)
    ny = float(int(gridsize / 3 ** 0.5))   # 11 rows of hexagons for 20 columns
    sx = (x1 - x0) / nx if x1 > x0 else 1.0
    sy = (y1 - y0) / ny if y1 > y0 else 1.0
    xs = (F.col(x) - F.lit(x0)) / F.lit(sx)
    ys = (F.col(y) - F.lit(y0)) / F.lit(sy)
    ia = F.bround(xs, 0)
    ja = F.bround(ys, 0)
    ib = F.floor(xs) + F.lit(0.5)
    jb = F.floor(ys) + F.lit(0.5)
    da = (xs - ia) * (xs - ia) + F.lit(3.0) * (ys - ja) * (ys - ja)
    db = (xs - ib) * (xs - ib) + F.lit(3.0) * (ys - jb) * (ys - jb)
    use_a = da < db
    cells = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.when(use_a, F.lit("a")).otherwise(F.lit("b")).alias("lattice"),
        F.when(use_a, ia).otherwise(F.floor(xs)).cast("int").alias("i"),
        F.when(use_a, ja).otherwise(F.floor(ys)).cast("int").alias("j"))
    counted = cells.groupBy("lattice", "i", "j").agg(F.count(F.lit(1)).alias("n"))
    off = F.when(F.col("lattice") == "b", F.lit(0.5)).otherwise(F.lit(0.0))
    return counted.select(
        "lattice", "i", "j",
        (F.lit(x0) + (F.col("i") + off) * F.lit(sx)).alias("centre_distance"),
        (F.lit(y0) + (F.col("j") + off) * F.lit(sy)).alias("centre_delay"),
        "n")


def marginal_histograms(df: DataFrame, measures: list[str] = ("distance", "dep_delay"),
                        bins: int = 20) -> DataFrame:
    """Equal-width histograms of each measure over its [min, max]; the last bin includes max."""
    bounds = df.agg(*[F.min(m).alias(f"{m}__lo") for m in measures],
                    *[F.max(m).alias(f"{m}__hi") for m in measures]).first()
    parts = []
    for m in measures:
        lo, hi = bounds[f"{m}__lo"], bounds[f"{m}__hi"]
        if lo is None:
            continue
        lo, hi = float(lo), float(hi)
        width = (hi - lo) / bins
        if width > 0:
            b = F.least(F.floor((F.col(m) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
        else:
            b = F.lit(1)
        parts.append(F.struct(F.lit(m).alias("measure"), F.when(F.col(m).isNotNull(), b).alias("bin")))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "measure string, bin int, bin_lo double, bin_hi double, n bigint")
    exploded = df.select(F.inline(F.array(*parts))).where(F.col("bin").isNotNull())
    counted = exploded.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("n"))
    lo_expr = None
    hi_expr = None
    for m in measures:
        lo, hi = bounds[f"{m}__lo"], bounds[f"{m}__hi"]
        if lo is None:
            continue
        lo, hi = float(lo), float(hi)
        width = (hi - lo) / bins
        is_m = F.col("measure") == F.lit(m)
        blo = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
        bhi = F.when(F.col("bin") == F.lit(bins), F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width))
        if width <= 0:
            blo, bhi = F.lit(lo), F.lit(hi)
        lo_expr = F.when(is_m, blo) if lo_expr is None else lo_expr.when(is_m, blo)
        hi_expr = F.when(is_m, bhi) if hi_expr is None else hi_expr.when(is_m, bhi)
    return counted.select("measure", "bin", lo_expr.alias("bin_lo"), hi_expr.alias("bin_hi"), "n")
