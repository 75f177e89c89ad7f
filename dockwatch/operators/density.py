"""Fixed-width binned densities per group, as a frequency polygon draws them.

A value ``x`` falls in the bin centred on ``h * ceil(x / h - 0.5)``, so bins
are right-closed and centred on multiples of the width ``h``.  Within each
group, density is the bin's weight over ``h`` times the group's weight, so
every group integrates to one.  All groups share one range of centres,
zero-filled, optionally padded by one empty bin at each end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bin_centre(x, width: int):
    """Centre of the right-closed bin of width ``width`` holding ``x``."""
    col = F.col(x) if isinstance(x, str) else x
    return (F.lit(width) * F.ceil(col / F.lit(float(width)) - F.lit(0.5))).cast("long")


def binned_density(df: DataFrame, value: str, width: int, by: Sequence[str],
                   weight: str | None = None, pad: bool = True) -> DataFrame:
    """``*by, bin_centre, density`` for every group and shared centre.

    ``weight`` names a weight column (null counts 0); without it each row
    weighs 1.  Groups are the distinct values of ``by``, null included;
    only groups with rows appear.  A group of zero weight has null density.
    """
    by = list(by)
    wcol = F.coalesce(F.col(weight).cast("double"), F.lit(0.0)) if weight else F.lit(1.0)
    rows = df.where(F.col(value).isNotNull()).select(*by, bin_centre(value, width).alias("bin_centre"),
                                                     wcol.alias("_w"))
    binned = rows.groupBy(*by, "bin_centre").agg(F.sum("_w").alias("_bw"))
    grp = Window.partitionBy(*by) if by else Window.partitionBy()
    binned = binned.withColumn("_gw", F.sum("_bw").over(grp))
    step = width if pad else 0
    rng = binned.agg((F.min("bin_centre") - step).alias("lo"), (F.max("bin_centre") + step).alias("hi"))
    one = rng.select(F.struct("lo", "hi").alias("s")).scalar()
    groups = binned.select(*by, "_gw").distinct()
    grid = groups.select(*by, "_gw", F.explode(F.sequence(one["lo"], one["hi"], F.lit(width).cast("long")))
                         .alias("bin_centre"))
    g, b = grid.alias("g"), binned.alias("b")
    cond = [F.col(f"g.{c}").eqNullSafe(F.col(f"b.{c}")) for c in by]
    cond.append(F.col("g.bin_centre") == F.col("b.bin_centre"))
    joined = g.join(b, reduce(lambda a, c: a & c, cond), "left")
    dens = F.when(F.col("g._gw") != 0, F.coalesce(F.col("b._bw"), F.lit(0.0)) / (F.lit(float(width)) * F.col("g._gw")))
    return joined.select(*[F.col(f"g.{c}").alias(c) for c in by],
                         F.col("g.bin_centre").alias("bin_centre"), dens.cast("double").alias("density"))
