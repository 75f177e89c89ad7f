"""Spells of constant value in keyed time series, safe under skew.

A *spell* is a maximal stretch of consecutive rows of one key (in a stated
order) that carry the same non-null value; a null value is a spell breaker
of its own.  Examples: a station repeating the same report time across polls,
or reporting the same capacity until it changes.

The series is cut into the same time buckets as run detection
(:mod:`dockwatch.operators.runs`): spells are found per bucket with one
window, then stitched where a bucket opens with the value its predecessor
closed with.  Only one exchange moves the full rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.operators.runs import RunSpec, _order_cols, _with_bucket
from dockwatch.session import dealt, materialize


def constant_spells(df: DataFrame, spec: RunSpec, value: str, time_col: str, split_hot: bool = True,
                    distinct_rows: bool = False) -> DataFrame:
    """One row per spell: ``key, spell_seq, value, rows, first_time, last_time, times``.

    ``times`` counts distinct values of ``time_col`` in the spell; the bucket
    must follow ``time_col`` (it is the first order column), so equal times
    never straddle two buckets.  Spells of a null value are returned too
    (one per row) so callers can see the breaks; most drop them.  With
    ``distinct_rows`` exact repeats count once: when the order covers every
    column, repeats are neighbours in the window and are dropped there,
    without a separate shuffle to remove them.
    """
    k = spec.key
    base = dealt(_with_bucket(df, spec, split_hot), k, "_b")
    w = Window.partitionBy(k, "_b").orderBy(*_order_cols(spec))
    wr = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if distinct_rows:
        same = F.lag(F.lit(1), 1).over(w).isNotNull()
        for c in df.columns:
            same = same & F.lag(c, 1).over(w).eqNullSafe(F.col(c))
        base = base.withColumn("_repeat", same).where(~F.col("_repeat")).drop("_repeat")
    v, pv = F.col(value), F.lag(value, 1).over(w)
    new = F.when(v.isNull() | pv.isNull() | (v != pv), 1).otherwise(0)
    new_time = F.when(F.lag(time_col, 1).over(w).eqNullSafe(F.col(time_col)), 0).otherwise(1)
    rows = base.withColumn("_new", new).withColumn("_newt", new_time).withColumn("_seq", F.sum("_new").over(wr))
    # A new spell that starts at a time already seen in the previous spell
    # would double-count that time; rows are ordered by time first, so a
    # time repeated across a spell boundary is the only such case.
    rows = rows.withColumn("_newt", F.when(F.col("_new") == 1, 1).otherwise(F.col("_newt")))
    pieces = materialize(rows.groupBy(k, "_b", "_seq").agg(
        F.first(value, ignorenulls=False).alias("_v"),
        F.count(F.lit(1)).alias("_n"),
        F.min(time_col).alias("_t0"), F.max(time_col).alias("_t1"),
        F.sum("_newt").alias("_nt")))
    count = pieces.count()
    pieces = dealt(pieces, k, "_b", rows=count)
    bucket = pieces.groupBy(k, "_b").agg(
        F.min_by("_v", F.col("_seq")).alias("_fv"), F.max_by("_v", F.col("_seq")).alias("_lv"),
        F.max("_seq").alias("_ns"))
    wb = Window.partitionBy(k).orderBy("_b")
    wbr = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cont = F.when(F.col("_fv").isNotNull() & F.col("_fv").eqNullSafe(F.lag("_lv", 1).over(wb)), 1).otherwise(0)
    carry = (bucket.withColumn("_cont", cont)
             .withColumn("_true", F.col("_ns") - F.col("_cont"))
             .withColumn("_offset", F.coalesce(F.sum("_true").over(wbr) - F.col("_true"), F.lit(0)))
             .select(k, "_b", "_cont", "_offset"))
    j = pieces.join(carry, [k, "_b"])
    j = j.withColumn("spell_seq", (F.col("_offset") + F.col("_seq") - F.col("_cont")).cast("long"))
    return dealt(j, k, "spell_seq", rows=count).groupBy(k, "spell_seq").agg(
        F.first("_v").alias("value"), F.sum("_n").cast("long").alias("rows"),
        F.min("_t0").alias("first_time"), F.max("_t1").alias("last_time"),
        F.sum("_nt").cast("long").alias("times"))
