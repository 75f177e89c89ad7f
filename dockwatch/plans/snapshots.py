"""Network snapshots: one poll of every station, keyed by ``download_date``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def capacity_series(polls: DataFrame) -> DataFrame:
    """Per snapshot: its time, row count and mean capacity.

    The mean is null when any capacity of the snapshot is null, as a plain
    mean without dropping missing values would be.
    """
    out = polls.groupBy("download_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("bike_stands").alias("_filled"),
        F.avg("bike_stands").alias("_mean"),
        F.avg("download_date").alias("_mean_time"))
    return out.select(
        F.col("download_date").alias("snapshot_key"),
        F.timestamp_seconds(F.col("_mean_time")).alias("snapshot_ts"),
        F.col("row_count").cast("long").alias("row_count"),
        F.when(F.col("_filled") == F.col("row_count"), F.col("_mean")).cast("double").alias("mean_capacity"))


def distinct_mean_capacity(polls: DataFrame) -> DataFrame:
    """Distinct per-snapshot mean capacities, compared at six decimals."""
    return capacity_series(polls).select(F.round("mean_capacity", 6).alias("mean_capacity")).distinct()


def snapshot_count(polls: DataFrame) -> DataFrame:
    """Number of distinct polls in the table."""
    return polls.agg(F.count_distinct("download_date").cast("long").alias("snapshot_count"))


def first_snapshots(polls: DataFrame, n: int = 72) -> DataFrame:
    """Every row of the first ``n`` polls (by time), repeats kept.

    The poll list has at most ``n`` rows, so it is broadcast to a semi join.
    """
    keys = polls.select("download_date").distinct().orderBy("download_date").limit(n)
    return polls.join(F.broadcast(keys), "download_date", "left_semi").select(*polls.columns)


def preview(live: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` stations of the live export with the lowest numbers."""
    cols = ["number", "name", "position", "status", "bike_stands", "available_bikes"]
    return live.orderBy("number").limit(n).select(*cols)


CAPACITY_SERIES_SQL = """
SELECT download_date AS snapshot_key, make_timestamp(CAST(avg(download_date) * 1000000 AS BIGINT)) AS snapshot_ts,
       count(*) AS row_count,
       CASE WHEN count(bike_stands) = count(*) THEN avg(bike_stands) END AS mean_capacity
FROM station_polls GROUP BY download_date
"""

DISTINCT_MEAN_CAPACITY_SQL = """
SELECT DISTINCT round(CASE WHEN count(bike_stands) = count(*) THEN avg(bike_stands) END, 6) AS mean_capacity
FROM station_polls GROUP BY download_date
"""

SNAPSHOT_COUNT_SQL = "SELECT count(DISTINCT download_date) AS snapshot_count FROM station_polls"

FIRST_SNAPSHOTS_SQL = """
SELECT * FROM station_polls
WHERE download_date IN (SELECT DISTINCT download_date FROM station_polls ORDER BY download_date LIMIT 72)
"""

PREVIEW_SQL = """
SELECT number, name, position, status, bike_stands, available_bikes FROM live_stations ORDER BY number LIMIT 6
"""
