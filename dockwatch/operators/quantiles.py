"""Exact order statistics from value counts.

Spark's exact ``percentile`` gathers every value of a group in memory.  For
a small-domain column such as a station capacity, counting each distinct
value first shrinks the input to a few hundred rows; ranks then come from
running totals over that table, and interpolated quantiles follow exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_summary(df: DataFrame, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75),
                  names: Sequence[str] = ("q1", "median", "q3")) -> DataFrame:
    """One row: ``min``, each quantile, ``mean`` and ``max`` of ``col``.

    Nulls are left out and repeats count.  A quantile at ``p`` is the value at
    position ``1 + p (n - 1)`` of the sorted values, linearly interpolated
    (as R's ``summary`` and SQL ``quantile_cont``).  No values give nulls.
    """
    v = F.col(col)
    counts = df.where(v.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.withColumn("_cum", F.sum("_c").over(w))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy())))
    aggs = [F.min(v).alias("min")]
    for p, name in zip(probs, names):
        pos = F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo = F.min(F.when(F.col("_cum") >= lo, v))
        v_hi = F.min(F.when(F.col("_cum") >= hi, v))
        frac = F.max(pos - lo)
        aggs.append((v_lo + frac * (v_hi - v_lo)).cast("double").alias(name))
    aggs.append((F.sum(v.cast("long") * F.col("_c")) / F.sum("_c")).cast("double").alias("mean"))
    aggs.append(F.max(v).alias("max"))
    out = ranked.agg(*aggs)
    order = ["min", *names[:len(names) // 2 + 1], "mean", *names[len(names) // 2 + 1:], "max"]
    return out.select(*order)
