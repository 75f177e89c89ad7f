"""Delimited station lists: the registry (``;``, decimal comma), the elevated
list (tab-separated) and the live export, plus their typed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.numbers import decimal_comma
from dockwatch.functions.position import split_position


def read_delimited(spark: SparkSession, path: str, sep: str = ";", schema: str | None = None) -> DataFrame:
    """CSV with a header and the given separator, every column as text unless a schema is given.

    A bare empty field is a missing value (null); a quoted empty field
    (``""``) is an empty text, so both survive a round trip.
    Decimal-comma numbers must be read as text and converted with
    :func:`dockwatch.functions.decimal_comma`; a plain double column would
    turn ``1,5`` into null without a word.
    """
    # No null marker: only a bare empty field reads as null.
    reader = (spark.read.option("header", True).option("sep", sep).option("escape", '"')
              .option("nullValue", None))
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_semicolon(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """``;``-separated list, as the station registry is delivered."""
    return read_delimited(spark, path, ";", schema)


def read_comma(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Comma-separated list with a header."""
    return read_delimited(spark, path, ",", schema)


def read_tsv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Tab-separated list, as the elevated-station list is delivered."""
    return read_delimited(spark, path, "\t", schema)


def registry_typed(registry: DataFrame) -> DataFrame:
    """The registry with postal code kept as stored and coordinates as numbers."""
    return registry.select(
        F.col("number").cast("long").alias("number"), "name", F.col("cp").alias("postal_code"),
        decimal_comma("latitude").alias("latitude"), decimal_comma("longitude").alias("longitude"),
        F.col("bike_stands").cast("int").alias("bike_stands"))


def live_positions(live: DataFrame) -> DataFrame:
    """The live export with ``position`` split into numbers and the report time in UTC.

    ``last_update`` carries its own offset (``2026-03-05T09:43:00+01:00``);
    text that does not parse gives null.
    """
    lat, lng = split_position("position")
    ts = F.coalesce(F.try_to_timestamp(F.col("last_update"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
                    F.try_to_timestamp(F.col("last_update"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")))
    return live.select(F.col("number").cast("long").alias("number"), lat.alias("lat"), lng.alias("lng"),
                       "status", F.col("bike_stands").cast("int").alias("bike_stands"),
                       F.col("available_bikes").cast("int").alias("available_bikes"),
                       ts.alias("last_update_ts"))


REGISTRY_LOAD_SQL = """
SELECT number, name, cp AS postal_code,
       TRY_CAST(replace(trim(latitude), ',', '.') AS DOUBLE) AS latitude,
       TRY_CAST(replace(trim(longitude), ',', '.') AS DOUBLE) AS longitude, bike_stands
FROM station_registry
"""

LIVE_POSITIONS_SQL = r"""
SELECT number,
       CASE WHEN regexp_matches(position, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
            THEN CAST(trim(split_part(position, ',', 1)) AS DOUBLE) END AS lat,
       CASE WHEN regexp_matches(position, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
            THEN CAST(trim(split_part(position, ',', 2)) AS DOUBLE) END AS lng,
       status, bike_stands, available_bikes,
       CAST(TRY_CAST(last_update AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_update_ts
FROM live_stations
"""
