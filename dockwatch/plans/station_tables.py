"""Two tables on stations that each load of polls brings up to date: the latest state and the history of capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.plans.observations import OBSERVATION_COLUMNS
from dockwatch.plans.reports import capacity_spells, station_latest_state, with_valid_to
from dockwatch.session import sized_broadcast
from dockwatch.sources.versions import read_latest, write_next


def update_latest_state(polls: DataFrame, path: str) -> DataFrame:
    """Merge ``polls`` into the table of latest states at ``path``; return it, one row per station.

    Polls may come late or again: a station's row changes only for a later one.
    """
    rows = polls.select(*OBSERVATION_COLUMNS)
    stored = read_latest(polls.sparkSession, path)
    return write_next(station_latest_state(rows if stored is None else stored.unionByName(rows)), path)


def update_capacity_history(polls: DataFrame, path: str) -> DataFrame:
    """Continue the history of capacities at ``path`` with ``polls``; return all intervals.

    A station's open interval grows or is closed. Its polls up to the last one
    stored count as known, so loading them again changes nothing; to take in
    polls that came late, build the history anew at another path.
    """
    stored = read_latest(polls.sparkSession, path)
    if stored is None:
        spells = capacity_spells(polls)
    else:
        known = stored.groupBy("number").agg(F.max("last_poll").alias("known_until"), F.max("spell").alias("spells"))
        known = sized_broadcast(known)
        later = polls.join(known, "number", "left").where("known_until is null or download_date > known_until")
        new = capacity_spells(later).join(known, "number", "left")
        new = new.withColumn("spell", F.col("spell") + F.coalesce("spells", F.lit(0))).select(*stored.drop("valid_to").columns)
        spells = _joined(stored.drop("valid_to").unionByName(new))
    table = write_next(with_valid_to(spells), path)
    return table.select("number", "bike_stands", "valid_from", "valid_to", "polls")


def _joined(spells: DataFrame) -> DataFrame:
    """Make one spell of neighbours with equal capacity, as the last stored and the first new one can be."""
    order = Window.partitionBy("number").orderBy("spell")
    starts = (~F.col("bike_stands").eqNullSafe(F.lag("bike_stands").over(order))).cast("long")
    numbered = spells.withColumn("starts", starts).withColumn("spell", F.sum("starts").over(order))
    return numbered.groupBy("number", "spell").agg(
        F.first("bike_stands").alias("bike_stands"), F.min("valid_from").alias("valid_from"),
        F.max("last_poll").alias("last_poll"), F.sum("polls").alias("polls"))
