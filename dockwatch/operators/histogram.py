"""Histograms with automatic breaks, the classic Sturges-plus-pretty rule.

With ``n`` values, ``k = ceil(log2(n) + 1)`` classes and
``cell = (max - min) / k``; the width is ``base`` (a power of ten below
``cell``) times 1, 2, 5 or 10, stepping up when ``cell / base`` exceeds
1.4, 2.8 and 7.  Edges are multiples of the width covering the data; bins
are right-closed, the first also holds its left edge, and edges carry a
tolerance of 1e-7 widths.  Empty bins are reported.

The three statistics are one scalar subquery; binning is a projection and a
partial aggregate, and the bin list is generated from the edge range, so no
step holds the values in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FUZZ = 1e-7


def nice_width(n: Column, lo: Column, hi: Column) -> Column:
    """Bin width for ``n`` values spanning ``lo`` to ``hi`` (null if constant)."""
    k = F.ceil(F.log2(n.cast("double")) + F.lit(1.0))
    cell = (hi - lo) / k
    base = F.pow(F.lit(10.0), F.floor(F.log10(cell)))
    r = cell / base
    mult = F.when(r > 7, 10.0).when(r > 2.8, 5.0).when(r > 1.4, 2.0).otherwise(1.0)
    return F.when(hi > lo, base * mult)


def auto_histogram(df: DataFrame, col: str) -> DataFrame:
    """``lower, upper, count`` per bin of ``col``, empty bins included.

    Nulls are dropped.  Constant input gives one bin with both edges at the
    value; no values give no rows.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.select(
        "n", "lo", "hi", nice_width(F.col("n"), F.col("lo"), F.col("hi")).alias("w"))
    stats = stats.select(
        "n", "lo", "hi", "w",
        F.floor(F.col("lo") / F.col("w") + F.lit(_FUZZ)).cast("long").alias("i0"),
        F.ceil(F.col("hi") / F.col("w") - F.lit(_FUZZ)).cast("long").alias("i1"))
    s = F.struct("n", "lo", "hi", "w", "i0", "i1")
    one = stats.select(s.alias("s")).scalar()
    w, i0, i1 = one["w"], one["i0"], one["i1"]
    idx = F.ceil(F.col("x") / w - F.lit(_FUZZ)).cast("long") - 1
    idx = F.least(F.greatest(idx, i0), i1 - 1)
    counts = vals.where(w.isNotNull()).groupBy(idx.alias("i")).agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(1).select(F.explode(F.sequence(i0, i1 - 1)).alias("i"))
    ranged = (bins.join(counts, "i", "left")
              .select((F.col("i") * w).alias("lower"), ((F.col("i") + 1) * w).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
    flat = (spark.range(1).where(w.isNull() & (one["n"] > 0))
            .select(one["lo"].alias("lower"), one["hi"].alias("upper"), one["n"].cast("long").alias("count")))
    return ranged.unionByName(flat)
