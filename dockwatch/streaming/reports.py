"""Streaming upkeep of station state, daily counts, the poll timeline and episodes.

Every job reads observations as a stream in any order and batch size, late
rows included, and ends with the same table the batch report would give on
all rows.  No watermark is set, since no lateness bound may drop rows:

* station state and daily counts are streaming aggregations whose state is
  one row per station (or station and day); station state is small and
  rewritten whole, daily counts emit only the station-days a batch changed
  and merge them into a table partitioned by day;
* the poll timeline depends on every row of a poll, so each micro-batch
  stores its raw rows by poll day, recomputes the days it touched from all
  their stored rows, and replaces just those partitions of the result;
* outage episodes are kept by :class:`~dockwatch.plans.incremental.IncrementalEpisodes`,
  which finds runs again for the days of a batch and rewrites the episodes that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.time import utc_day
from dockwatch.plans.episodes import OUTAGE_COLUMNS, with_calendar
from dockwatch.plans.incremental import IncrementalEpisodes
from dockwatch.plans.observations import OBSERVATION_COLUMNS, episode_id
from dockwatch.plans.reports import network_availability_timeline
from dockwatch.plans.stations import with_station
from dockwatch.operators.ntile import ntile
from dockwatch.functions.time import epoch_seconds
from dockwatch.streaming.state import EpochStore, PartitionedResult, VersionedTable, run_to_end


def _empty():
    return F.col("available_bikes") == 0


def _complete(agg: DataFrame, work: str) -> VersionedTable:
    table = VersionedTable(agg.sparkSession, f"{work}/result")
    run_to_end(agg, f"{work}/checkpoint", lambda df, e: table.write(df, e), mode="complete")
    return table


def station_state(stream: DataFrame, work: str) -> DataFrame:
    """Latest row per station: greater poll time wins, then greater report time (null lowest)."""
    lu = F.col("last_update")
    best = F.max(F.struct(F.col("download_date").alias("_dd"), lu.isNotNull().alias("_has"),
                          F.coalesce(lu, F.lit(0)).alias("_lu"), *[F.col(c) for c in OBSERVATION_COLUMNS[1:]]))
    table = _complete(stream.groupBy("number").agg(best.alias("r")), work)
    return table.latest().select("number", *[F.col(f"r.{c}").alias(c) for c in OBSERVATION_COLUMNS[1:]])


def empty_counts(stream: DataFrame, work: str) -> DataFrame:
    """Per station and UTC day with an empty row: all rows and empty rows."""
    agg = stream.groupBy("number", utc_day("download_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(_empty(), 1)).alias("empty_rows"))
    table = PartitionedResult(stream.sparkSession, f"{work}/result")

    def batch(updated: DataFrame, epoch: int) -> None:
        table.merge(updated.withColumn("_part", F.col("day")), ["number", "day"], f"{work}/staging/epoch={epoch}")

    run_to_end(agg, f"{work}/checkpoint", batch, mode="update")
    out = table.latest()
    return out.where(F.col("empty_rows") > 0).select(
        "number", "day", F.col("rows").cast("long").alias("rows"), F.col("empty_rows").cast("long").alias("empty_rows"))


def _recompute_by_part(stream: DataFrame, work: str, part, report) -> PartitionedResult:
    spark = stream.sparkSession
    store = EpochStore(spark, f"{work}/rows", part)
    table = PartitionedResult(spark, f"{work}/result")

    def batch(df: DataFrame, epoch: int) -> None:
        store.add(df, epoch)
        parts = store.touched_parts(epoch)
        if parts:
            table.replace(report(store.rows_in(parts).drop("_part")).withColumn("_part", part()))

    run_to_end(stream, f"{work}/checkpoint", batch)
    return table


def _poll_day():
    return utc_day("download_date")


def network_timeline(stream: DataFrame, work: str) -> DataFrame:
    """Per poll counts of the whole network, each late row updating its poll."""
    return _recompute_by_part(stream, work, _poll_day, network_availability_timeline).latest()


def _incremental_episodes(stream: DataFrame, work: str) -> IncrementalEpisodes:
    kept = IncrementalEpisodes(stream.sparkSession, work)
    run_to_end(stream, f"{work}/checkpoint", kept.add)
    return kept


def outage_episodes(stream: DataFrame, dimension: DataFrame, work: str) -> DataFrame:
    """Outage episodes kept up to date as rows arrive; quartiles over the final set."""
    table = _incremental_episodes(stream, work)
    ep = table.latest().withColumn("episode_id", episode_id())
    ep = with_station(ep, dimension)
    ep = with_calendar(ep.withColumn("download_ts", epoch_seconds("download_date")))
    ep = ntile(ep, 4, "bike_stands", "episode_id", ("postal_code", "station_type"), out="capacity_quartile")
    return ep.select(*OUTAGE_COLUMNS)


def archive_ingest(line_stream: DataFrame, work: str) -> DataFrame:
    """Parse archive lines as they arrive and append observations exactly once."""
    from dockwatch.sources.archive_lines import tolerant_read
    sink = f"{work}/observations"
    run_to_end(tolerant_read(line_stream), f"{work}/checkpoint", sink_path=sink)
    return line_stream.sparkSession.read.parquet(sink)
