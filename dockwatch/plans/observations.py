"""Projections, filters and flags over stored observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.time import epoch_seconds

# The seven observation fields kept from each feed object, in stored order.
OBSERVATION_COLUMNS = ("number", "status", "bike_stands", "available_bikes",
                       "available_bike_stands", "download_date", "last_update")
POLL_MINUTES = 20
EPISODE_ID_FACTOR = 100_000


def keep_columns(df: DataFrame, keep: Sequence[str] = OBSERVATION_COLUMNS) -> DataFrame:
    """Keep whichever of ``keep`` exist, in input order."""
    wanted = set(keep)
    return df.select(*[c for c in df.columns if c in wanted])


def drop_contract(df: DataFrame) -> DataFrame:
    """Remove the constant network name."""
    return df.drop("contract_name")


def open_only(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``OPEN`` (a null status is not open)."""
    return df.where(F.col("status") == "OPEN")


def empty_only(df: DataFrame) -> DataFrame:
    """Rows with no bikes."""
    return df.where(F.col("available_bikes") == 0)


def with_empty_flags(df: DataFrame) -> DataFrame:
    """``is_empty`` (no bikes) and its complement ``is_stocked``; a null count is stocked."""
    e = F.when(F.col("available_bikes") == 0, 1).otherwise(0).cast("int")
    return df.withColumn("is_empty", e).withColumn("is_stocked", (1 - e).cast("int"))


def episode_id(number: str = "number", seq: str = "episode_seq"):
    """Network-wide episode label: station number times 100000 plus sequence."""
    return (F.col(number).cast("long") * F.lit(EPISODE_ID_FACTOR) + F.col(seq)).cast("long")


def station_series(polls: DataFrame, station: int = 1013) -> DataFrame:
    """Available bikes over time at one station, every row kept."""
    return (polls.where(F.col("number") == station)
            .select(epoch_seconds("download_date").alias("download_ts"), F.col("available_bikes")))


STATION_SERIES_SQL = """
SELECT make_timestamp(download_date * 1000000) AS download_ts, available_bikes FROM station_polls WHERE number = 1013
"""

# DuckDB statements of the single projections and filters above, over the stored polls.
_OBSERVATION_LIST = ", ".join(OBSERVATION_COLUMNS)
KEEP_COLUMNS_SQL = f"SELECT {_OBSERVATION_LIST} FROM station_polls"
DROP_CONTRACT_SQL = "SELECT * EXCLUDE (contract_name) FROM station_polls"
OPEN_ONLY_SQL = "SELECT * FROM station_polls WHERE status = 'OPEN'"
EMPTY_ONLY_SQL = "SELECT * FROM station_polls WHERE available_bikes = 0"
