"""SQL ``NTILE`` over a global order without moving all rows to one task.

``F.ntile(n).over(Window.orderBy(...))`` has no partition, so Spark sorts
every row in a single task.  Here the rank of a row is built from counts:

* rows are keyed by the leading order column (a small domain such as a
  capacity) and by blocks of the second order column;
* running totals over the small table of block counts give each block's
  first rank;
* ``row_number`` inside a block (at most ``2 ** block_bits`` distinct
  values of the second column) finishes it.

With ``N`` rows, ``q = N div n`` and ``m = N mod n``, the first ``m`` tiles
hold ``q + 1`` rows and the rest ``q``, exactly as SQL ``NTILE`` assigns them.
The block table joins back on the same keys the final window partitions by,
so the rows are exchanged once; Spark's adaptive execution broadcasts the
block table instead when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stands in for a null leading value so that nulls sort last.
_NULL_MAJOR = (1 << 63) - 1


def ntile(df: DataFrame, tiles: int, major: str, minor: str, tie_breakers: Sequence[str] = (),
          out: str = "tile", block_bits: int = 16) -> DataFrame:
    """Add ``out`` = NTILE(``tiles``) over ``major, minor, *tie_breakers``.

    Order is ascending with nulls last on every column.  ``major`` must be
    an integer column with few distinct values; ``minor`` a non-null integer
    column.  Rows still tied after all columns share no guaranteed order.
    """
    keyed = (df.withColumn("_mk", F.coalesce(F.col(major).cast("long"), F.lit(_NULL_MAJOR)))
             .withColumn("_blk", F.shiftright(F.col(minor).cast("long"), block_bits)))
    blocks = keyed.groupBy("_mk", "_blk").agg(F.count(F.lit(1)).alias("_cb"))
    majors = blocks.groupBy("_mk").agg(F.sum("_cb").alias("_cm"))
    # One row per distinct leading value: a handful of rows.
    w_major = Window.orderBy("_mk").rowsBetween(Window.unboundedPreceding, 0)
    majors = (majors.withColumn("_off1", F.sum("_cm").over(w_major) - F.col("_cm"))
              .withColumn("_total", F.sum("_cm").over(Window.partitionBy())).drop("_cm"))
    w_block = Window.partitionBy("_mk").orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0)
    offsets = (blocks.join(majors, "_mk")
               .withColumn("_off", F.col("_off1") + F.sum("_cb").over(w_block) - F.col("_cb"))
               .select("_mk", "_blk", "_off", "_total"))
    j = keyed.join(offsets, ["_mk", "_blk"])
    w_in = Window.partitionBy("_mk", "_blk").orderBy(
        F.col(minor).asc(), *[F.col(c).asc_nulls_last() for c in tie_breakers])
    i = F.col("_off") + F.row_number().over(w_in)
    n = F.col("_total")
    q = (n / F.lit(tiles)).cast("long")
    m = n % F.lit(tiles)
    big = m * (q + 1)
    tile = F.when(i <= big, ((i - 1) / (q + 1)).cast("long") + 1) \
        .otherwise(m + ((i - 1 - big) / F.greatest(q, F.lit(1))).cast("long") + 1)
    return j.withColumn(out, tile.cast("int")).drop("_mk", "_blk", "_off", "_total")
