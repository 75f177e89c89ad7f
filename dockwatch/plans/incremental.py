"""Stored outage episodes that grow with new observations, late ones included.

Three tables, each partitioned by day, keep what an update needs:

* the observations as they came, one folder for each batch;
* the run *pieces* of every station and day (see :mod:`dockwatch.operators.runs`),
  which say whether a day begins or ends inside a run;
* the episodes, each filed under the day it starts and known by its first piece.
  They carry no running number, since a late one would renumber all that follow;
  numbers are given when the table is read.

A batch finds runs again only for the stations and days it holds rows of. It then
joins the pieces of its stations into episodes, and rewrites only those days
whose episodes came out different. A run that crosses from one batch to the next
stays one episode. The result equals episodes computed over all rows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwatch.operators.runs import DAY_MS, STATION_REPORT_ORDER, bucket_day, detect_runs
from dockwatch.plans.episodes import no_bikes
from dockwatch.plans.observations import POLL_MINUTES, episode_id, open_only
from dockwatch.session import fresh_dir, read_if_present, remove_own_folder, sized_broadcast
from dockwatch.streaming.state import EpochStore, PartitionedResult

_COLS = ["number", "download_date", "last_update", "available_bikes", "available_bike_stands", "bike_stands"]
_FIRST = ("download_date", "bike_stands")
_EPISODES = ("number BIGINT, _b BIGINT, _seq BIGINT, download_date BIGINT, bike_stands INT, duration_minutes BIGINT, "
             "_part BIGINT")


def _order_day():
    """UTC day number of a row's report time, or of its poll time when that is missing."""
    return F.floor(F.coalesce("last_update", F.col("download_date") * 1000, F.lit(0)) / DAY_MS).cast("long")


class IncrementalEpisodes:
    """Outage episodes under the folder ``work``, brought up to date batch by batch.

    Calling :meth:`add` again with the same batch and epoch (a replay after a
    restart) leaves the same tables.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")
        self.store = EpochStore(spark, f"{self.work}/rows", _order_day)
        self.pieces = PartitionedResult(spark, f"{self.work}/pieces")
        self.episodes = PartitionedResult(spark, f"{self.work}/result")

    def add(self, df: DataFrame, epoch: int) -> None:
        """Take in the observations of one batch."""
        self.store.add(df, epoch)
        scratch = f"{self.work}/staging/batch-{epoch}"
        touched = self._written(open_only(self.store.batch(epoch)).select("number", "_part").distinct(), f"{scratch}/touched")
        days = [r[0] for r in touched.select("_part").distinct().collect()]
        if days:
            touched = sized_broadcast(touched)
            rows = open_only(self.store.rows_in(days)).join(touched, ["number", "_part"], "left_semi").select(*_COLS)
            redo = detect_runs(rows, STATION_REPORT_ORDER, no_bikes())
            redo.scratch = scratch
            self.pieces.merge(redo.pieces(_FIRST).withColumn("_part", bucket_day()), ["number", "_part"],
                              f"{self.work}/staging/pieces-{epoch}", days)
            stations = touched.select("number").distinct()
            runs = redo.runs_from_groups(self.pieces.latest().join(stations, "number", "left_semi"), (*_FIRST, "_b", "_seq"))
            found = runs.withColumn("duration_minutes", F.col("run_rows") * POLL_MINUTES).withColumn("_part", bucket_day())
            found = found.select(*[F.col(f.name).cast(f.dataType) for f in self._stored().schema])
            self._replace_changed_days(self._written(found, f"{scratch}/episodes"), stations, epoch)
        remove_own_folder(self.spark, scratch)

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _stored(self) -> DataFrame:
        return read_if_present(self.spark, self.episodes.path, _EPISODES)

    def _replace_changed_days(self, found: DataFrame, stations: DataFrame, epoch: int) -> None:
        """Let the table hold the episodes ``found`` for ``stations``, writing only days on which they differ."""
        stored = self._stored().where(F.col("number").isNotNull())
        before = stored.join(stations, "number", "left_semi").select(*found.columns, F.lit(-1).alias("_n"))
        counts = before.unionByName(found.withColumn("_n", F.lit(1))).groupBy(*found.columns).agg(F.sum("_n").alias("_n"))
        changed = [r[0] for r in counts.where(F.col("_n") != 0).select("_part").distinct().collect()]
        if not changed:
            return
        others = stored.where(F.col("_part").isin(changed)).join(stations, "number", "left_anti")
        # A row without a station stands for each day, so that a day left without episodes is overwritten too.
        days = self.spark.createDataFrame([(d,) for d in changed], "_part BIGINT")
        rows = others.unionByName(found.where(F.col("_part").isin(changed))).unionByName(days, allowMissingColumns=True)
        self.episodes.replace_through(rows, f"{self.work}/staging/episodes-{epoch}")

    def latest(self) -> DataFrame:
        """``number, episode_seq, download_date, bike_stands, duration_minutes`` of every episode so far."""
        in_order = Window.partitionBy("number").orderBy("_b", "_seq")
        return self._stored().where(F.col("number").isNotNull()).select(
            "number", F.row_number().over(in_order).cast("long").alias("episode_seq"), *_FIRST, "duration_minutes")


def extend_episodes(history: DataFrame, new_rows: DataFrame, work: str | None = None) -> DataFrame:
    """Episodes of ``history``, stored under ``work`` and then extended with ``new_rows``.

    Without ``work`` they go to a new folder under the session's checkpoint folder.
    """
    spark = history.sparkSession
    kept = IncrementalEpisodes(spark, work or fresh_dir(spark, "episodes"))
    kept.add(history, 0)
    kept.add(new_rows, 1)
    return kept.latest().select("number", "episode_seq", episode_id().alias("episode_id"), "duration_minutes")
