"""Outage episodes: runs of empty observations per station, and their reports.

An episode is a maximal run of consecutive observations of one open station
with no bikes, in report order (``last_update`` ascending, nulls last, then
``download_date``).  A null bike count ends a run; a missing poll does not.
Closed rows are removed before runs are found, so empty, closed, empty is
one episode.  Duration counts rows: every row stands for one 20-minute poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.time import epoch_seconds, weekday_index, weekday_name, weekend_flag
from dockwatch.operators.ntile import ntile
from dockwatch.operators.runs import STATION_POLL_ORDER, STATION_REPORT_ORDER, Runs, RunSpec, detect_runs
from dockwatch.plans.observations import POLL_MINUTES, episode_id, open_only
from dockwatch.plans.stations import with_station

def no_bikes() -> Column:
    """Observation with no bikes."""
    return F.col("available_bikes") == 0

def no_docks() -> Column:
    """Observation with no free dock."""
    return F.col("available_bike_stands") == 0


OUTAGE_COLUMNS = ("episode_id", "number", "episode_seq", "download_ts", "duration_minutes", "bike_stands",
                  "postal_code", "station_type", "weekday_name", "weekday_index", "is_weekend",
                  "capacity_quartile")


def report_runs(polls: DataFrame, condition: Column | None = None, spec: RunSpec = STATION_REPORT_ORDER,
                split_hot: bool = True) -> Runs:
    """Runs of ``condition`` (default: no bikes) over the open observations, in report order."""
    condition = no_bikes() if condition is None else condition
    cols = ["number", "download_date", "last_update", "available_bikes", "available_bike_stands", "bike_stands"]
    return detect_runs(open_only(polls).select(*cols), spec, condition, split_hot=split_hot)


def episodes_with_start(polls: DataFrame, condition: Column | None = None, split_hot: bool = True,
                        poll_minutes: int = POLL_MINUTES) -> DataFrame:
    """One row per episode: ``number, episode_seq, download_date, bike_stands, duration_minutes``.

    ``download_date`` and ``bike_stands`` come from the episode's first row.
    """
    runs = report_runs(polls, condition, split_hot=split_hot).runs(first=("download_date", "bike_stands"))
    return runs.select(
        F.col("number").cast("long").alias("number"), F.col("run_seq").alias("episode_seq"),
        "download_date", F.col("bike_stands").cast("int").alias("bike_stands"),
        (F.col("run_rows") * poll_minutes).cast("long").alias("duration_minutes"))


def episode_minutes(polls: DataFrame, split_hot: bool = True) -> DataFrame:
    """Length in minutes of every episode at open stations, registry or not."""
    return minutes_of(episodes_with_start(polls, split_hot=split_hot))


def minutes_of(episodes: DataFrame) -> DataFrame:
    """``number, episode_seq, episode_id, duration_minutes`` of an episode table."""
    return episodes.select("number", "episode_seq", episode_id().alias("episode_id"), "duration_minutes")


def with_calendar(df: DataFrame, ts: str = "download_ts") -> DataFrame:
    """Weekday name and index (Monday = 1) and weekend flag of a UTC time."""
    return (df.withColumn("weekday_name", weekday_name(ts))
            .withColumn("weekday_index", weekday_index(ts))
            .withColumn("is_weekend", weekend_flag(ts)))


def outage_episodes(polls: DataFrame, dimension: DataFrame, split_hot: bool = True) -> DataFrame:
    """One row per episode at an open station known to the dimension.

    First-row time and capacity, duration, postal code and elevation flag,
    calendar columns, and ``capacity_quartile``: NTILE(4) over all rows by
    capacity, then episode id (nulls last).  A number repeated in the
    dimension repeats its episodes.
    """
    return outage_episodes_from(episodes_with_start(polls, split_hot=split_hot), dimension)


def outage_episodes_from(episodes: DataFrame, dimension: DataFrame) -> DataFrame:
    """:func:`outage_episodes` from an already computed table of station episodes."""
    ep = episodes.withColumn("episode_id", episode_id())
    ep = with_station(ep, dimension)
    ep = with_calendar(ep.withColumn("download_ts", epoch_seconds("download_date")))
    ep = ntile(ep, 4, "bike_stands", "episode_id", ("postal_code", "station_type"), out="capacity_quartile")
    return ep.select(*OUTAGE_COLUMNS)


def observation_runs(polls: DataFrame, split_hot: bool = True) -> DataFrame:
    """Every open observation with its empty streak, start flag and episode labels."""
    lab = report_runs(polls, split_hot=split_hot).labelled()
    return lab.select(
        F.col("number").cast("long").alias("number"), "download_date", "last_update", "available_bikes",
        "bike_stands", F.col("is_in_run").alias("is_empty"), "streak", "is_start",
        F.col("run_seq").alias("episode_seq"),
        episode_id("number", "run_seq").alias("episode_id"))


def full_station_episodes(polls: DataFrame, split_hot: bool = True) -> DataFrame:
    """Runs of open observations with no free dock (``available_bike_stands = 0``)."""
    ep = episodes_with_start(polls, no_docks(), split_hot=split_hot)
    return ep.select("number", "episode_seq", epoch_seconds("download_date").alias("start_ts"),
                     "duration_minutes", "bike_stands")


def current_outages(polls: DataFrame, split_hot: bool = True) -> DataFrame:
    """Stations empty at the last poll of the data, with the start and length of that outage.

    A station qualifies when its last open row (report order) has no bikes and
    its open rows include the latest ``download_date`` of the whole table.
    """
    runs = report_runs(polls, split_hot=split_hot)
    last_run = (runs.runs(first=("download_date",))
                .groupBy("number").agg(F.max(F.struct("run_seq", "download_date", "run_rows")).alias("r")))
    latest = polls.agg(F.max("download_date")).scalar()
    at_latest = (open_only(polls).groupBy("number").agg(F.max("download_date").alias("_last_poll"))
                 .where(F.col("_last_poll") == latest).select("number"))
    out = last_run.join(runs.key_end().where(F.col("ends_in_run") == 1), "number").join(at_latest, "number")
    return out.select(F.col("number").cast("long").alias("number"),
                      epoch_seconds(F.col("r.download_date")).alias("since_ts"),
                      (F.col("r.run_rows") * POLL_MINUTES).cast("long").alias("duration_minutes"))


def station_episode_hours(polls: DataFrame, station: int = 1013) -> DataFrame:
    """Episode lengths in hours at one station, all statuses, in poll order."""
    one = polls.where(F.col("number") == station).select(
        "number", "download_date", "last_update", "available_bikes", "bike_stands", "available_bike_stands")
    runs = detect_runs(one, STATION_POLL_ORDER, no_bikes()).runs()
    return runs.select(F.col("run_seq").alias("episode_seq"),
                       (F.col("run_rows") / F.lit(3.0)).alias("hours"))


def station_outage_totals(polls: DataFrame, split_hot: bool = True, episodes: DataFrame | None = None) -> DataFrame:
    """Per station with open rows: open and empty rows, episodes, minutes, longest, empty share."""
    counts = open_only(polls).groupBy("number").agg(
        F.count(F.lit(1)).alias("open_rows"),
        F.count(F.when(no_bikes(), 1)).alias("empty_rows"))
    if episodes is None:
        episodes = episodes_with_start(polls, split_hot=split_hot)
    eps = episodes.groupBy("number").agg(
        F.count(F.lit(1)).alias("episodes"), F.max("duration_minutes").alias("longest_minutes"))
    out = counts.join(eps, "number", "left")
    return out.select(
        F.col("number").cast("long").alias("number"), F.col("open_rows").cast("long").alias("open_rows"),
        F.col("empty_rows").cast("long").alias("empty_rows"),
        F.coalesce(F.col("episodes"), F.lit(0)).cast("long").alias("episodes"),
        (F.col("empty_rows") * POLL_MINUTES).cast("long").alias("outage_minutes"),
        F.coalesce(F.col("longest_minutes"), F.lit(0)).cast("long").alias("longest_minutes"),
        (F.col("empty_rows") / F.col("open_rows")).cast("double").alias("empty_share"))


def longest_outages(polls: DataFrame, k: int = 50, split_hot: bool = True) -> DataFrame:
    """The ``k`` longest episodes, ties by lower number then lower sequence."""
    return top_episodes(episodes_with_start(polls, split_hot=split_hot), k)


def top_episodes(ep: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` longest episodes of an episode table, ranked."""
    order = [F.desc("duration_minutes"), F.asc("number"), F.asc("episode_seq")]
    top = ep.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "number", "episode_seq", epoch_seconds("download_date").alias("start_ts"),
                      "duration_minutes")


def top_outage_stations(polls: DataFrame, registry: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stations with the most open empty minutes, with the registry postal code."""
    mins = (open_only(polls).where(no_bikes()).groupBy("number")
            .agg((F.count(F.lit(1)) * POLL_MINUTES).cast("long").alias("outage_minutes")))
    order = [F.desc("outage_minutes"), F.asc("number")]
    top = mins.orderBy(*order).limit(k)
    cp = registry.groupBy("number").agg(F.min("cp").alias("postal_code"))
    ranked = top.select("number", "outage_minutes",
                        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
    return ranked.join(F.broadcast(cp.join(top.select("number"), "number", "left_semi")), "number", "left").select(
        "rank", F.col("number").cast("long").alias("number"), "outage_minutes", "postal_code")


# Brute-force statement of the episode rule, for DuckDB over the same tables:
# one ordered scan per station, as the definition reads.
EPISODE_MINUTES_SQL = """
WITH o AS (
  SELECT number, download_date, last_update, bike_stands, available_bikes, available_bike_stands,
         CASE WHEN available_bikes = 0 THEN 1 ELSE 0 END AS e
  FROM station_polls WHERE status = 'OPEN'
), r AS (
  SELECT *, row_number() OVER w AS rn, lag(e, 1, 0) OVER w AS pe
  FROM o WINDOW w AS (PARTITION BY number ORDER BY last_update ASC NULLS LAST, download_date ASC, available_bikes ASC NULLS LAST,
                                          bike_stands ASC NULLS LAST, available_bike_stands ASC NULLS LAST)
), s AS (
  SELECT *, CASE WHEN e = 1 AND pe = 0 THEN 1 ELSE 0 END AS st,
         sum(CASE WHEN e = 1 AND pe = 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY number ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seq
  FROM r
)
SELECT number, CAST(seq AS BIGINT) AS episode_seq, CAST(number * 100000 + seq AS BIGINT) AS episode_id,
       CAST(20 * count(*) AS BIGINT) AS duration_minutes
FROM s WHERE e = 1 GROUP BY number, seq
"""

# Episodes with first-row attributes, the base of several reports.
_EPISODE_BASE_SQL = """
WITH o AS (
  SELECT number, download_date, last_update, bike_stands, available_bikes, available_bike_stands,
         CASE WHEN available_bikes = 0 THEN 1 ELSE 0 END AS e
  FROM station_polls WHERE status = 'OPEN'
), r AS (
  SELECT *, row_number() OVER w AS rn, lag(e, 1, 0) OVER w AS pe
  FROM o WINDOW w AS (PARTITION BY number ORDER BY last_update ASC NULLS LAST, download_date ASC, available_bikes ASC NULLS LAST,
                                          bike_stands ASC NULLS LAST, available_bike_stands ASC NULLS LAST)
), s AS (
  SELECT *, CASE WHEN e = 1 AND pe = 0 THEN 1 ELSE 0 END AS st,
         sum(CASE WHEN e = 1 AND pe = 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY number ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seq
  FROM r
), ep AS (
  SELECT number, seq AS episode_seq, CAST(20 * count(*) AS BIGINT) AS duration_minutes,
         max(CASE WHEN st = 1 THEN download_date END) AS download_date,
         max(CASE WHEN st = 1 THEN bike_stands END) AS bike_stands
  FROM s WHERE e = 1 GROUP BY number, seq
)
"""

# Outage episodes at known stations, with calendar columns and quartiles.
OUTAGE_EPISODES_SQL = _EPISODE_BASE_SQL + """
, dim AS (
  SELECT coalesce(e.number, r.number) AS number, e.station_type, r.cp AS postal_code
  FROM elevated_stations e FULL OUTER JOIN station_registry r ON e.number = r.number
), j AS (
  SELECT CAST(ep.number * 100000 + ep.episode_seq AS BIGINT) AS episode_id, ep.number,
         CAST(ep.episode_seq AS BIGINT) AS episode_seq, make_timestamp(ep.download_date * 1000000) AS download_ts,
         ep.duration_minutes, ep.bike_stands, dim.postal_code, dim.station_type
  FROM ep JOIN dim ON ep.number = dim.number
)
SELECT episode_id, number, episode_seq, download_ts, duration_minutes, bike_stands, postal_code, station_type,
       (['lundi','mardi','mercredi','jeudi','vendredi','samedi','dimanche'])[isodow(download_ts)] AS weekday_name,
       CAST(isodow(download_ts) AS INT) AS weekday_index,
       CASE WHEN isodow(download_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CAST(ntile(4) OVER (ORDER BY bike_stands ASC NULLS LAST, episode_id ASC,
                           postal_code ASC NULLS LAST, station_type ASC NULLS LAST) AS INT) AS capacity_quartile
FROM j
"""

OBSERVATION_RUNS_SQL = """
WITH o AS (
  SELECT number, download_date, last_update, available_bikes, bike_stands, available_bike_stands,
         CASE WHEN available_bikes = 0 THEN 1 ELSE 0 END AS e
  FROM station_polls WHERE status = 'OPEN'
), r AS (
  SELECT *, row_number() OVER w AS rn, lag(e, 1, 0) OVER w AS pe
  FROM o WINDOW w AS (PARTITION BY number ORDER BY last_update ASC NULLS LAST, download_date ASC, available_bikes ASC NULLS LAST,
                                          bike_stands ASC NULLS LAST, available_bike_stands ASC NULLS LAST)
), s AS (
  SELECT *, CASE WHEN e = 1 AND pe = 0 THEN 1 ELSE 0 END AS st,
         sum(CASE WHEN e = 1 AND pe = 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY number ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seq,
         max(CASE WHEN e = 0 THEN rn ELSE 0 END)
           OVER (PARTITION BY number ORDER BY rn ROWS UNBOUNDED PRECEDING) AS last_off
  FROM r
)
SELECT number, download_date, last_update, available_bikes, bike_stands, CAST(e AS INT) AS is_empty,
       CAST(CASE WHEN e = 1 THEN rn - last_off ELSE 0 END AS BIGINT) AS streak, CAST(st AS INT) AS is_start,
       CAST(seq AS BIGINT) AS episode_seq, CAST(number * 100000 + seq AS BIGINT) AS episode_id
FROM s
"""

FULL_STATION_EPISODES_SQL = _EPISODE_BASE_SQL.replace(
    "available_bikes = 0", "available_bike_stands = 0") + """
SELECT number, CAST(episode_seq AS BIGINT) AS episode_seq, make_timestamp(download_date * 1000000) AS start_ts,
       duration_minutes, bike_stands
FROM ep
"""

LONGEST_OUTAGES_SQL = _EPISODE_BASE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY duration_minutes DESC, number, episode_seq) AS INT) AS rank,
       number, CAST(episode_seq AS BIGINT) AS episode_seq, make_timestamp(download_date * 1000000) AS start_ts,
       duration_minutes
FROM ep ORDER BY duration_minutes DESC, number, episode_seq LIMIT 50
"""

STATION_OUTAGE_TOTALS_SQL = _EPISODE_BASE_SQL + """
, c AS (
  SELECT number, count(*) AS open_rows, count(*) FILTER (WHERE available_bikes = 0) AS empty_rows
  FROM station_polls WHERE status = 'OPEN' GROUP BY number
), e2 AS (
  SELECT number, count(*) AS episodes, max(duration_minutes) AS longest FROM ep GROUP BY number
)
SELECT c.number, c.open_rows, c.empty_rows, coalesce(e2.episodes, 0) AS episodes,
       CAST(20 * c.empty_rows AS BIGINT) AS outage_minutes, CAST(coalesce(e2.longest, 0) AS BIGINT) AS longest_minutes,
       c.empty_rows / c.open_rows AS empty_share
FROM c LEFT JOIN e2 ON c.number = e2.number
"""

CURRENT_OUTAGES_SQL = """
WITH o AS (
  SELECT number, download_date, last_update, available_bikes, bike_stands, available_bike_stands,
         CASE WHEN available_bikes = 0 THEN 1 ELSE 0 END AS e
  FROM station_polls WHERE status = 'OPEN'
), r AS (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY number) AS n
  FROM o WINDOW w AS (PARTITION BY number ORDER BY last_update ASC NULLS LAST, download_date ASC, available_bikes ASC NULLS LAST,
                                          bike_stands ASC NULLS LAST, available_bike_stands ASC NULLS LAST)
), lastoff AS (
  SELECT number, max(CASE WHEN e = 0 THEN rn ELSE 0 END) AS lo, max(n) AS n, max(download_date) AS lp
  FROM r GROUP BY number
)
SELECT r.number, make_timestamp(r.download_date * 1000000) AS since_ts, CAST(20 * (l.n - l.lo) AS BIGINT) AS duration_minutes
FROM r JOIN lastoff l ON r.number = l.number AND r.rn = l.lo + 1
WHERE l.lo < l.n AND l.lp = (SELECT max(download_date) FROM station_polls)
"""

STATION_EPISODE_HOURS_SQL = """
WITH o AS (
  SELECT download_date, last_update, available_bikes, bike_stands, available_bike_stands,
         CASE WHEN available_bikes = 0 THEN 1 ELSE 0 END AS e
  FROM station_polls WHERE number = 1013
), r AS (
  SELECT *, row_number() OVER w AS rn, lag(e, 1, 0) OVER w AS pe
  FROM o WINDOW w AS (ORDER BY download_date ASC, last_update ASC NULLS LAST, available_bikes ASC NULLS LAST,
                     bike_stands ASC NULLS LAST, available_bike_stands ASC NULLS LAST)
), s AS (
  SELECT *, sum(CASE WHEN e = 1 AND pe = 0 THEN 1 ELSE 0 END) OVER (ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seq
  FROM r
)
SELECT CAST(seq AS BIGINT) AS episode_seq, CAST(count(*) AS DOUBLE) / 3 AS hours FROM s WHERE e = 1 GROUP BY seq
"""

TOP_OUTAGE_STATIONS_SQL = """
WITH m AS (
  SELECT number, CAST(20 * count(*) AS BIGINT) AS outage_minutes
  FROM station_polls WHERE status = 'OPEN' AND available_bikes = 0 GROUP BY number
), t AS (
  SELECT CAST(row_number() OVER (ORDER BY outage_minutes DESC, number) AS INT) AS rank, number, outage_minutes
  FROM m ORDER BY outage_minutes DESC, number LIMIT 20
)
SELECT t.rank, t.number, t.outage_minutes, (SELECT min(cp) FROM station_registry r WHERE r.number = t.number) AS postal_code
FROM t
"""
