"""The stored table of outage episodes, from which all reports on episodes are made.

Runs are detected once, when the table is written. It is bucketed and sorted by
station, so a report that joins or groups by station reads it without a shuffle.
Spark keeps buckets in its catalog, not beside the files; a session that meets a
table for the first time enters it there.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.plans.episodes import episodes_with_start

COLUMNS = "number BIGINT, episode_seq BIGINT, download_date BIGINT, bike_stands INT, duration_minutes BIGINT"

#: Buckets of a table; it has one file for each.
BUCKETS = 64


def _table(spark: SparkSession, path: str) -> str:
    """The catalog's name for the table at ``path``."""
    name = f"episodes_{sha256(path.encode()).hexdigest()[:32]}"
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({COLUMNS}) USING parquet "
              f"CLUSTERED BY (number) SORTED BY (number, episode_seq) INTO {BUCKETS} BUCKETS LOCATION '{place}'")
    return name


def store_episodes(polls: DataFrame, path: str) -> None:
    """Write the episodes of ``polls`` to a new table at ``path``. A table that holds rows is left as it is, with an error."""
    spark = polls.sparkSession
    episodes = episodes_with_start(polls).withColumn("download_date", F.col("download_date").cast("long"))
    name = _table(spark, path)
    if not spark.table(name).isEmpty():
        raise ValueError(f"there are rows at {path} already")
    episodes.repartition(BUCKETS, "number").select(*spark.table(name).columns).write.insertInto(name)


def stored_episodes(spark: SparkSession, path: str) -> DataFrame:
    """The episodes stored at ``path``: station, sequence, time and capacity of the first row, and duration."""
    return spark.table(_table(spark, path))
