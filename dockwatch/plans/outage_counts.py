"""Stored counts of empty observations by postal code and station, corrected by changes instead of counted anew.

What is stored is a log of changes: how many empty rows a batch adds to a
station's poll, or takes from it, and under which postal code. Late polls,
removed repeats and stations that move to another postal code all become such
changes. A poll belongs to one day, so distinct polls can be counted day by day
and added up. A batch therefore works out only the days it touches, at every
level: station, postal code and total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.plans.observations import OBSERVATION_COLUMNS
from dockwatch.session import read_if_present, sized_broadcast
from dockwatch.sources.archive_lines import TOLERANT_READ_SQL
from dockwatch.streaming.state import EpochStore, PartitionedResult

_DAYS = "level INT, postal_code STRING, number BIGINT, empty_rows BIGINT, empty_polls BIGINT, _part BIGINT"


def _poll_day():
    """UTC day number of a poll; rows without a poll time lie on day 0."""
    return F.coalesce(F.floor(F.col("download_date") / 86_400), F.lit(0)).cast("long")


def registry_postcodes(registry: DataFrame) -> DataFrame:
    """One postal code for each station: the lowest one registered."""
    return registry.groupBy("number").agg(F.min("cp").alias("postal_code"))


def address_postcodes(live: DataFrame) -> DataFrame:
    """Stations whose address holds a number of exactly five digits, with the last such number as postal code."""
    codes = F.regexp_extract_all("address", F.lit("(?<![0-9])[0-9]{5}(?![0-9])"), F.lit(0))
    found = live.select("number", F.try_element_at(codes, F.lit(-1)).alias("postal_code")).where("postal_code IS NOT NULL")
    return found.groupBy("number").agg(F.min("postal_code").alias("postal_code"))


def added(rows: DataFrame) -> DataFrame:
    """Changes that count every empty row of ``rows``."""
    return rows.where("number IS NOT NULL AND available_bikes = 0").select("number", "download_date", F.lit(1).alias("n"))


def removed_repeats(rows: DataFrame) -> DataFrame:
    """Changes after which rows that are equal in every observation column count once."""
    empty = rows.where("number IS NOT NULL AND available_bikes = 0")
    same = empty.groupBy(*OBSERVATION_COLUMNS).agg(F.count("*").alias("rows")).where("rows > 1")
    return same.select("number", "download_date", (1 - F.col("rows")).alias("n"))


class OutageCounts:
    """Counts stored under ``path``. Batches are numbered upwards; the same batch again changes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.changes = EpochStore(spark, f"{path.rstrip('/')}/changes", _poll_day)
        self.days = PartitionedResult(spark, f"{path.rstrip('/')}/days")

    def apply(self, changes: DataFrame, postcodes: DataFrame, batch: int) -> None:
        """Take in changes of stations (``number, download_date, n``) that lie in ``postcodes``."""
        by_poll = changes.groupBy("number", "download_date").agg(F.sum("n").alias("n"))
        self._commit(by_poll.join(sized_broadcast(postcodes), "number", "left"), batch)

    def move(self, postcodes: DataFrame, batch: int) -> None:
        """Move stations, with all that was counted for them in earlier batches, to their new postal codes."""
        to = sized_broadcast(postcodes.withColumnRenamed("postal_code", "to"))
        held = self.changes.rows_before(batch).join(to, "number").where(~F.col("postal_code").eqNullSafe(F.col("to")))
        out, into = F.struct("postal_code", (-F.col("n")).alias("n")), F.struct(F.col("to").alias("postal_code"), "n")
        self._commit(held.select("number", "download_date", F.explode(F.array(out, into)).alias("c"))
                     .select("number", "download_date", "c.*"), batch)

    def _commit(self, changes: DataFrame, batch: int) -> None:
        keys = ["number", "postal_code", "download_date"]
        net = changes.groupBy(*keys).agg(F.sum("n").cast("long").alias("n")).where("n <> 0")
        self.changes.add(net, batch)
        days = self.changes.touched_parts(batch)
        if days:
            # A row without a level stands for each day, so that a day left without counts is overwritten too.
            marks = self.spark.createDataFrame([(d,) for d in days], "_part BIGINT")
            self.days.replace(self._count(self.changes.rows_in(days)).unionByName(marks, allowMissingColumns=True))

    @staticmethod
    def _count(changes: DataFrame) -> DataFrame:
        """Rows and distinct polls of each day, for every station, every postal code and in total."""
        none = F.lit(None)
        levels = F.array(
            F.struct(F.lit(0).alias("level"), "postal_code", "number"),
            F.struct(F.lit(1).alias("level"), "postal_code", none.cast("long").alias("number")),
            F.struct(F.lit(2).alias("level"), none.cast("string").alias("postal_code"), none.cast("long").alias("number")))
        group = ["_part", "level", "postal_code", "number"]
        polls = (changes.select("_part", "download_date", "n", F.explode(levels).alias("g"))
                 .select("_part", "download_date", "n", "g.*").groupBy(*group, "download_date").agg(F.sum("n").alias("n")))
        return polls.where("n > 0").groupBy(*group).agg(F.sum("n").alias("empty_rows"), F.count("download_date").alias("empty_polls"))

    def latest(self) -> DataFrame:
        """``postal_code, number, level, empty_rows, empty_polls``; level 0 is a station, 1 a postal code, 2 the total."""
        days = read_if_present(self.spark, self.days.path, _DAYS).where("level IS NOT NULL")
        return days.groupBy("postal_code", "number", "level").agg(
            F.sum("empty_rows").alias("empty_rows"), F.sum("empty_polls").alias("empty_polls"))


# DuckDB statement of a full count after the archive lines are added, repeats removed and stations moved.
CORRECTED_COUNTS_SQL = f"""
WITH parsed AS ({TOLERANT_READ_SQL}), polls AS (
  SELECT {", ".join(OBSERVATION_COLUMNS)} FROM station_polls UNION SELECT {", ".join(OBSERVATION_COLUMNS)} FROM parsed
), registered AS (
  SELECT number, min(cp) AS cp FROM station_registry GROUP BY number
), addressed AS (
  SELECT number, min(list_filter(regexp_extract_all(address, '[0-9]+'), lambda x: length(x) = 5)[-1]) AS cp
  FROM live_stations GROUP BY number
), placed AS (
  SELECT coalesce(a.cp, r.cp) AS postal_code, p.number, download_date
  FROM polls p LEFT JOIN registered r ON p.number = r.number LEFT JOIN addressed a ON p.number = a.number
  WHERE p.number IS NOT NULL AND available_bikes = 0
)
SELECT postal_code, number, CAST(0 AS INT) AS level, count(*) AS empty_rows, count(DISTINCT download_date) AS empty_polls
FROM placed GROUP BY postal_code, number
UNION ALL SELECT postal_code, NULL, 1, count(*), count(DISTINCT download_date) FROM placed GROUP BY postal_code
UNION ALL SELECT NULL, NULL, 2, count(*), count(DISTINCT download_date) FROM placed HAVING count(*) > 0
"""
