"""Station dimension and registry-against-feed reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.session import sized_broadcast


def station_postcodes(registry: DataFrame) -> DataFrame:
    """Registry projected to station number and postal code as stored."""
    return registry.select(F.col("number").cast("long").alias("number"), F.col("cp").alias("postal_code"))


def station_dimension(registry: DataFrame, elevated: DataFrame) -> DataFrame:
    """Elevated flags and postal codes, full outer join on station number.

    A number repeated in the registry gives one row per repeat; gaps on
    either side stay null.
    """
    high = elevated.select(F.col("number").cast("long").alias("number"), F.col("station_type"))
    return high.join(station_postcodes(registry), "number", "full").select("number", "station_type", "postal_code")


def with_station(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Inner join to the station dimension; the dimension is broadcast when small."""
    return df.join(sized_broadcast(dimension), "number")


def registry_feed_reconcile(polls: DataFrame, registry: DataFrame, elevated: DataFrame) -> DataFrame:
    """Numbers with an issue between feed, registry and elevated list.

    Issues: ``not_in_registry``, ``never_reported``, ``registry_repeat`` and
    ``elevated_unknown``; one row per number and issue, with its registry
    row count.
    """
    feed = polls.select("number").distinct().withColumn("in_feed", F.lit(True))
    reg = registry.groupBy("number").agg(F.count(F.lit(1)).alias("registry_rows"))
    high = elevated.select("number").distinct().withColumn("in_high", F.lit(True))
    allk = feed.join(reg, "number", "full").join(high, "number", "full")
    in_feed = F.coalesce(F.col("in_feed"), F.lit(False))
    in_reg = F.col("registry_rows").isNotNull()
    in_high = F.coalesce(F.col("in_high"), F.lit(False))
    issues = F.array_compact(F.array(
        F.when(in_feed & ~in_reg, F.lit("not_in_registry")),
        F.when(in_reg & ~in_feed, F.lit("never_reported")),
        F.when(F.col("registry_rows") > 1, F.lit("registry_repeat")),
        F.when(in_high & ~in_feed & ~in_reg, F.lit("elevated_unknown"))))
    return allk.select(F.col("number").cast("long").alias("number"), F.explode(issues).alias("issue"),
                       F.coalesce(F.col("registry_rows"), F.lit(0)).cast("long").alias("registry_rows"))


STATION_DIMENSION_SQL = """
SELECT coalesce(e.number, r.number) AS number, e.station_type, r.cp AS postal_code
FROM elevated_stations e FULL OUTER JOIN station_registry r ON e.number = r.number
"""
