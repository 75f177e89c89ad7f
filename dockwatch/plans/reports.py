"""Rollups, profiles, timelines and data-quality reports over observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.time import epoch_seconds, month_start, utc_day, utc_hour, weekday_index, weekday_name
from dockwatch.operators.runs import STATION_POLL_ORDER, RunSpec
from dockwatch.operators.spells import constant_spells
from dockwatch.plans.observations import OBSERVATION_COLUMNS, open_only
from dockwatch.session import dealt, sized_broadcast

def _empty() -> Column:
    return F.col("available_bikes") == 0

def _is_open() -> Column:
    return F.col("status") == "OPEN"

STORED_COLUMNS = (*OBSERVATION_COLUMNS, "contract_name")


def empty_by_weekday_station(polls: DataFrame) -> DataFrame:
    """Empty observations by UTC weekday, then station, with subtotals and total.

    Counts are pre-aggregated per station and weekday before the rollup, so
    the rollup's row expansion runs on the small aggregate, not on the rows.
    """
    pre = (polls.where(_empty())
           .groupBy(weekday_name(epoch_seconds("download_date")).alias("weekday_name"), "number")
           .agg(F.count(F.lit(1)).alias("_c")))
    pre = pre.withColumn("station_label", F.col("number").cast("string"))
    out = pre.rollup("weekday_name", "station_label").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("_c").cast("long").alias("empty_count"))
    return out.select("weekday_name", "station_label", "level", "empty_count")


def empty_by_postcode_station(polls: DataFrame, dimension: DataFrame) -> DataFrame:
    """Empty observations and their capacity sum by postal code, then station.

    Stations outside the dimension drop; a number repeated in the dimension
    counts once per repeat.  Aggregated per station before the join.
    """
    pre = polls.where(_empty()).groupBy("number").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("bike_stands").alias("_s"))
    j = pre.join(sized_broadcast(dimension.select("number", "postal_code")), "number")
    j = j.withColumn("station_label", F.col("number").cast("string"))
    out = j.rollup("postal_code", "station_label").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("_c").cast("long").alias("empty_count"),
        F.sum("_s").cast("long").alias("capacity_sum"))
    return out.select("postal_code", "station_label", "level", "empty_count", "capacity_sum")


def outage_by_hour(polls: DataFrame) -> DataFrame:
    """Share of open observations with no bikes, by UTC weekday and hour."""
    rows = open_only(polls).where(F.col("available_bikes").isNotNull())
    ts = epoch_seconds("download_date")
    out = rows.groupBy(weekday_index(ts).alias("weekday_index"), utc_hour("download_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("open_rows"), F.count(F.when(_empty(), 1)).alias("empty_rows"))
    return out.select("weekday_index", "hour", F.col("open_rows").cast("long").alias("open_rows"),
                      F.col("empty_rows").cast("long").alias("empty_rows"),
                      (F.col("empty_rows") / F.col("open_rows")).alias("empty_share"))


def station_hourly_profile(polls: DataFrame) -> DataFrame:
    """Per station, UTC weekday and hour: open rows, mean bikes and empty share."""
    rows = open_only(polls).where(F.col("available_bikes").isNotNull())
    ts = epoch_seconds("download_date")
    out = rows.groupBy("number", weekday_index(ts).alias("weekday_index"),
                       utc_hour("download_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("available_bikes").alias("mean_bikes"),
        F.count(F.when(_empty(), 1)).alias("_e"))
    return out.select("number", "weekday_index", "hour", F.col("rows").cast("long").alias("rows"),
                      F.col("mean_bikes").cast("double").alias("mean_bikes"),
                      (F.col("_e") / F.col("rows")).alias("empty_share"))


def station_daily_summary(polls: DataFrame) -> DataFrame:
    """Per station and UTC day: rows, open and empty rows, range and mean of bikes."""
    out = polls.groupBy("number", utc_day("download_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(_is_open(), 1)).alias("open_rows"),
        F.count(F.when(_is_open() & _empty(), 1)).alias("empty_rows"),
        F.min("available_bikes").alias("min_bikes"), F.max("available_bikes").alias("max_bikes"),
        F.avg("available_bikes").alias("mean_bikes"))
    return out.select("number", "day", *[F.col(c).cast("long").alias(c) for c in ("rows", "open_rows", "empty_rows")],
                      "min_bikes", "max_bikes", F.col("mean_bikes").cast("double").alias("mean_bikes"))


def station_outage_calendar(polls: DataFrame) -> DataFrame:
    """Per station and UTC day with an open poll: minutes spent empty while open, for a calendar heat map.

    Each open poll stands for one poll interval, so a day's empty minutes are
    its empty open polls times the interval; ``empty_share`` is the share of
    the day's open polls that found the station empty.
    """
    from dockwatch.plans.observations import POLL_MINUTES
    out = open_only(polls).groupBy("number", utc_day("download_date").alias("day")).agg(
        F.count(F.lit(1)).alias("open_polls"), F.count(F.when(_empty(), 1)).alias("empty_polls"))
    return out.select(F.col("number").cast("long").alias("number"), "day",
                      (F.weekday("day") + 1).cast("int").alias("weekday_index"),
                      F.col("open_polls").cast("long").alias("open_polls"),
                      F.col("empty_polls").cast("long").alias("empty_polls"),
                      (F.col("empty_polls") * POLL_MINUTES).cast("long").alias("empty_minutes"),
                      (F.col("empty_polls") / F.col("open_polls")).cast("double").alias("empty_share"))


def monthly_outage_by_postcode(episodes: DataFrame) -> DataFrame:
    """Episodes and minutes per UTC month of start and postal code."""
    out = episodes.groupBy(month_start("download_ts").alias("month"), "postal_code").agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("duration_minutes").alias("total_minutes"))
    return out.select("month", "postal_code", F.col("episodes").cast("long").alias("episodes"),
                      F.col("total_minutes").cast("long").alias("total_minutes"),
                      (F.col("total_minutes") / F.col("episodes")).alias("mean_minutes"))


def outage_by_station_type(episodes: DataFrame) -> DataFrame:
    """Episodes of elevated stations against the other known stations."""
    out = episodes.groupBy("station_type").agg(
        F.count(F.lit(1)).alias("episodes"), F.count_distinct("number").alias("stations"),
        F.sum("duration_minutes").alias("total_minutes"), F.count(F.when(F.col("is_weekend") == 1, 1)).alias("_w"))
    return out.select("station_type", F.col("episodes").cast("long").alias("episodes"),
                      F.col("stations").cast("long").alias("stations"),
                      F.col("total_minutes").cast("long").alias("total_minutes"),
                      (F.col("total_minutes") / F.col("episodes")).alias("mean_minutes"),
                      (F.col("_w") / F.col("episodes")).alias("weekend_share"))


def network_availability_timeline(polls: DataFrame) -> DataFrame:
    """Per poll: stations reporting, open, empty and full, and bikes in the network.

    Exact repeats count once.  Three chained aggregations (distinct rows,
    then per poll and station, then per poll) each combine map-side first,
    so repeated rows and a station with many rows per poll collapse before
    any shuffle and no key lands whole in one task.
    """
    distinct = polls.select(*STORED_COLUMNS).distinct()
    per_station = distinct.groupBy("download_date", "number").agg(
        F.sum("available_bikes").alias("_bikes"),
        F.max(_is_open().cast("int")).alias("_open"),
        F.max((_is_open() & _empty()).cast("int")).alias("_empty"),
        F.max((_is_open() & (F.col("available_bike_stands") == 0)).cast("int")).alias("_full"))
    out = per_station.groupBy("download_date").agg(
        F.count(F.lit(1)).alias("stations"), F.sum(F.coalesce("_open", F.lit(0))).alias("open_stations"),
        F.sum(F.coalesce("_empty", F.lit(0))).alias("empty_stations"),
        F.sum(F.coalesce("_full", F.lit(0))).alias("full_stations"), F.sum("_bikes").alias("bikes"))
    return out.select("download_date", epoch_seconds("download_date").alias("poll_ts"),
                      *[F.col(c).cast("long").alias(c) for c in
                        ("stations", "open_stations", "empty_stations", "full_stations", "bikes")])


def quality_checks() -> tuple[tuple[str, Column], ...]:
    """Data-quality checks, in report order: name and failing-row predicate."""
    return (
        ("null_status", F.col("status").isNull()),
        ("unknown_status", F.col("status").isNotNull() & ~F.col("status").isin("OPEN", "CLOSED")),
        ("null_bikes", F.col("available_bikes").isNull()),
        ("null_capacity", F.col("bike_stands").isNull()),
        ("null_last_update", F.col("last_update").isNull()),
        ("bikes_over_capacity", (F.col("available_bikes") + F.col("available_bike_stands")) > F.col("bike_stands")),
        ("negative_count", (F.col("available_bikes") < 0) | (F.col("bike_stands") < 0)
         | (F.col("available_bike_stands") < 0)),
        ("report_after_poll", F.col("last_update") > F.col("download_date") * 1000),
        ("closed_with_bikes", (F.col("status") == "CLOSED") & (F.col("available_bikes") > 0)),
    )


def observation_quality_report(polls: DataFrame) -> DataFrame:
    """One row per check: failing rows and the table's row count.

    All checks run in one pass with map-side partial counts.
    """
    aggs = [F.count(F.when(pred, 1)).alias(name) for name, pred in quality_checks()]
    totals = polls.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    pairs = F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("rows"))
                      for name, _ in quality_checks()])
    return totals.select(F.inline(pairs), F.col("_total").cast("long").alias("total_rows"))


def quality_quarantine(polls: DataFrame) -> DataFrame:
    """Every row failing a check, once per failed check, with the check name."""
    names = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in quality_checks()]))
    return polls.select(F.explode(names).alias("check"), *polls.columns)


def duplicate_observations(polls: DataFrame) -> DataFrame:
    """Rows stored more than once (equal in every column, null equal to null)."""
    out = dealt(polls, "number", "download_date").groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return out.select("number", "download_date", "last_update", F.col("copies").cast("long").alias("copies"))


def station_latest_state(polls: DataFrame) -> DataFrame:
    """Each station's row with the latest poll, then the latest report (null lowest)."""
    lu = F.col("last_update")
    best = F.max(F.struct(F.col("download_date").alias("_dd"), lu.isNotNull().alias("_has"),
                          F.coalesce(lu, F.lit(0)).alias("_lu"), *[F.col(c) for c in OBSERVATION_COLUMNS[1:]]))
    out = polls.groupBy("number").agg(best.alias("r"))
    return out.select("number", *[F.col(f"r.{c}").alias(c) for c in OBSERVATION_COLUMNS[1:]])


def poll_coverage(polls: DataFrame) -> DataFrame:
    """Per station and UTC day: network polls, the station's polls, and polls missed."""
    pairs = polls.select("number", "download_date", utc_day("download_date").alias("day")).distinct()
    per_station = pairs.groupBy("number", "day").agg(F.count(F.lit(1)).alias("station_polls"))
    network = (polls.select("download_date").distinct().groupBy(utc_day("download_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("network_polls")))
    out = per_station.join(sized_broadcast(network), "day")
    return out.select("number", "day", F.col("network_polls").cast("long").alias("network_polls"),
                      F.col("station_polls").cast("long").alias("station_polls"),
                      (F.col("network_polls") - F.col("station_polls")).cast("long").alias("missed"))


# Poll order with the remaining columns as tie-breakers, for spell reports.
POLL_SPELL_ORDER = RunSpec("number", ("download_date", "last_update", "bike_stands", "available_bikes",
                                      "available_bike_stands", "status", "contract_name"), (1000, 1))


def stale_report_runs(polls: DataFrame, m: int = 3, split_hot: bool = True) -> DataFrame:
    """Spells of at least ``m`` polls in which a station repeated one report time."""
    rows = polls.select(*OBSERVATION_COLUMNS, "contract_name")
    spells = constant_spells(rows, POLL_SPELL_ORDER, "last_update", "download_date", split_hot, distinct_rows=True)
    out = spells.where(F.col("value").isNotNull() & (F.col("rows") >= m))
    return out.select("number", F.col("first_time").alias("first_poll"), F.col("last_time").alias("last_poll"),
                      F.col("rows").alias("polls"), F.col("value").alias("last_update"))


def capacity_spells(polls: DataFrame, split_hot: bool = True) -> DataFrame:
    """Each station's stretches of constant capacity, numbered, with their first and last poll."""
    rows = polls.where(F.col("bike_stands").isNotNull()).select(*OBSERVATION_COLUMNS)
    spells = constant_spells(rows, STATION_POLL_ORDER, "bike_stands", "download_date", split_hot)
    return spells.select(
        "number", F.col("spell_seq").alias("spell"), F.col("value").cast("int").alias("bike_stands"),
        F.col("first_time").alias("valid_from"), F.col("last_time").alias("last_poll"), F.col("times").alias("polls"))


def with_valid_to(spells: DataFrame) -> DataFrame:
    """Add the first poll of the station's next spell, null for its last."""
    return spells.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("number").orderBy("spell")))


def capacity_changes(polls: DataFrame, split_hot: bool = True) -> DataFrame:
    """Each station's capacity as intervals of constant value, valid until the next."""
    return with_valid_to(capacity_spells(polls, split_hot)).select("number", "bike_stands", "valid_from", "valid_to", "polls")


EMPTY_BY_WEEKDAY_STATION_SQL = """
WITH e AS (
  SELECT (['lundi','mardi','mercredi','jeudi','vendredi','samedi','dimanche'])[isodow(make_timestamp(download_date * 1000000))] AS weekday_name,
         CAST(number AS VARCHAR) AS station_label
  FROM station_polls WHERE available_bikes = 0
)
SELECT weekday_name, station_label, CAST(grouping(weekday_name, station_label) AS INT) AS level, count(*) AS empty_count
FROM e GROUP BY ROLLUP (weekday_name, station_label)
"""

EMPTY_BY_POSTCODE_STATION_SQL = """
WITH dim AS (
  SELECT coalesce(e.number, r.number) AS number, r.cp AS postal_code
  FROM elevated_stations e FULL OUTER JOIN station_registry r ON e.number = r.number
), e AS (
  SELECT dim.postal_code, CAST(p.number AS VARCHAR) AS station_label, p.bike_stands
  FROM station_polls p JOIN dim ON p.number = dim.number WHERE p.available_bikes = 0
)
SELECT postal_code, station_label, CAST(grouping(postal_code, station_label) AS INT) AS level,
       count(*) AS empty_count, CAST(sum(bike_stands) AS BIGINT) AS capacity_sum
FROM e GROUP BY ROLLUP (postal_code, station_label)
"""

OUTAGE_BY_HOUR_SQL = """
SELECT CAST(isodow(make_timestamp(download_date * 1000000)) AS INT) AS weekday_index,
       CAST(hour(make_timestamp(download_date * 1000000)) AS INT) AS hour,
       count(*) AS open_rows, count(*) FILTER (WHERE available_bikes = 0) AS empty_rows,
       count(*) FILTER (WHERE available_bikes = 0) / count(*) AS empty_share
FROM station_polls WHERE status = 'OPEN' AND available_bikes IS NOT NULL GROUP BY 1, 2
"""

STATION_HOURLY_PROFILE_SQL = """
SELECT number, CAST(isodow(make_timestamp(download_date * 1000000)) AS INT) AS weekday_index,
       CAST(hour(make_timestamp(download_date * 1000000)) AS INT) AS hour,
       count(*) AS rows, avg(available_bikes) AS mean_bikes,
       count(*) FILTER (WHERE available_bikes = 0) / count(*) AS empty_share
FROM station_polls WHERE status = 'OPEN' AND available_bikes IS NOT NULL GROUP BY 1, 2, 3
"""

STATION_DAILY_SUMMARY_SQL = """
SELECT number, CAST(make_timestamp(download_date * 1000000) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE status = 'OPEN') AS open_rows,
       count(*) FILTER (WHERE status = 'OPEN' AND available_bikes = 0) AS empty_rows,
       min(available_bikes) AS min_bikes, max(available_bikes) AS max_bikes, avg(available_bikes) AS mean_bikes
FROM station_polls GROUP BY 1, 2
"""

STATION_OUTAGE_CALENDAR_SQL = """
WITH o AS (
  SELECT number, CAST(make_timestamp(download_date * 1000000) AS DATE) AS day, available_bikes
  FROM station_polls WHERE status = 'OPEN'
)
SELECT number, day, isodow(day) AS weekday_index, count(*) AS open_polls,
       count(*) FILTER (WHERE available_bikes = 0) AS empty_polls,
       20 * count(*) FILTER (WHERE available_bikes = 0) AS empty_minutes,
       count(*) FILTER (WHERE available_bikes = 0) / count(*) AS empty_share
FROM o GROUP BY 1, 2
"""

NETWORK_AVAILABILITY_TIMELINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM station_polls)
SELECT download_date, make_timestamp(download_date * 1000000) AS poll_ts, count(DISTINCT number) AS stations,
       count(DISTINCT number) FILTER (WHERE status = 'OPEN') AS open_stations,
       count(DISTINCT number) FILTER (WHERE status = 'OPEN' AND available_bikes = 0) AS empty_stations,
       count(DISTINCT number) FILTER (WHERE status = 'OPEN' AND available_bike_stands = 0) AS full_stations,
       CAST(sum(available_bikes) AS BIGINT) AS bikes
FROM d GROUP BY download_date
"""

OBSERVATION_QUALITY_REPORT_SQL = """
WITH t AS (SELECT count(*) AS n FROM station_polls),
c AS (
  SELECT 'null_status' AS check, count(*) FILTER (WHERE status IS NULL) AS rows FROM station_polls
  UNION ALL SELECT 'unknown_status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('OPEN', 'CLOSED')) FROM station_polls
  UNION ALL SELECT 'null_bikes', count(*) FILTER (WHERE available_bikes IS NULL) FROM station_polls
  UNION ALL SELECT 'null_capacity', count(*) FILTER (WHERE bike_stands IS NULL) FROM station_polls
  UNION ALL SELECT 'null_last_update', count(*) FILTER (WHERE last_update IS NULL) FROM station_polls
  UNION ALL SELECT 'bikes_over_capacity', count(*) FILTER (WHERE available_bikes + available_bike_stands > bike_stands) FROM station_polls
  UNION ALL SELECT 'negative_count', count(*) FILTER (WHERE available_bikes < 0 OR bike_stands < 0 OR available_bike_stands < 0) FROM station_polls
  UNION ALL SELECT 'report_after_poll', count(*) FILTER (WHERE last_update > 1000 * download_date) FROM station_polls
  UNION ALL SELECT 'closed_with_bikes', count(*) FILTER (WHERE status = 'CLOSED' AND available_bikes > 0) FROM station_polls
)
SELECT c.check, c.rows, t.n AS total_rows FROM c, t
"""

DUPLICATE_OBSERVATIONS_SQL = """
SELECT number, download_date, last_update, count(*) AS copies
FROM station_polls GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY number, status, bike_stands, available_bikes, available_bike_stands, "
            "download_date, last_update, contract_name")

STATION_LATEST_STATE_SQL = """
SELECT number, status, bike_stands, available_bikes, available_bike_stands, download_date, last_update
FROM (SELECT *, row_number() OVER (PARTITION BY number ORDER BY download_date DESC, last_update DESC NULLS LAST,
                                   status DESC NULLS LAST, bike_stands DESC NULLS LAST,
                                   available_bikes DESC NULLS LAST, available_bike_stands DESC NULLS LAST) AS rn
      FROM station_polls)
WHERE rn = 1
"""

POLL_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT number, download_date, CAST(make_timestamp(download_date * 1000000) AS DATE) AS day FROM station_polls),
n AS (SELECT day, count(DISTINCT download_date) AS network_polls FROM p GROUP BY day)
SELECT p.number, p.day, n.network_polls, count(*) AS station_polls, n.network_polls - count(*) AS missed
FROM p JOIN n ON p.day = n.day GROUP BY p.number, p.day, n.network_polls
"""

REGISTRY_FEED_RECONCILE_SQL = """
WITH f AS (SELECT DISTINCT number FROM station_polls),
r AS (SELECT number, count(*) AS k FROM station_registry GROUP BY number),
e AS (SELECT DISTINCT number FROM elevated_stations),
a AS (SELECT number FROM f UNION SELECT number FROM r UNION SELECT number FROM e),
x AS (
  SELECT a.number, f.number IS NOT NULL AS inf, r.k, e.number IS NOT NULL AS ine
  FROM a LEFT JOIN f ON a.number = f.number LEFT JOIN r ON a.number = r.number LEFT JOIN e ON a.number = e.number
)
SELECT number, 'not_in_registry' AS issue, coalesce(k, 0) AS registry_rows FROM x WHERE inf AND k IS NULL
UNION ALL SELECT number, 'never_reported', coalesce(k, 0) FROM x WHERE k IS NOT NULL AND NOT inf
UNION ALL SELECT number, 'registry_repeat', coalesce(k, 0) FROM x WHERE k > 1
UNION ALL SELECT number, 'elevated_unknown', coalesce(k, 0) FROM x WHERE ine AND NOT inf AND k IS NULL
"""

STALE_REPORT_RUNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM station_polls),
r AS (SELECT *, lag(last_update) OVER w AS pl, row_number() OVER w AS rn FROM d
      WINDOW w AS (PARTITION BY number ORDER BY download_date, last_update NULLS LAST, bike_stands NULLS LAST,
                   available_bikes NULLS LAST, available_bike_stands NULLS LAST, status NULLS LAST, contract_name NULLS LAST)),
s AS (SELECT *, sum(CASE WHEN last_update IS NULL OR pl IS NULL OR last_update <> pl THEN 1 ELSE 0 END)
                 OVER (PARTITION BY number ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sp FROM r)
SELECT number, min(download_date) AS first_poll, max(download_date) AS last_poll, count(*) AS polls,
       max(last_update) AS last_update
FROM s WHERE last_update IS NOT NULL GROUP BY number, sp HAVING count(*) >= 3
"""

STREAM_EMPTY_COUNTS_SQL = """
SELECT number, CAST(make_timestamp(download_date * 1000000) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE available_bikes = 0) AS empty_rows
FROM station_polls GROUP BY 1, 2 HAVING count(*) FILTER (WHERE available_bikes = 0) > 0
"""

CAPACITY_CHANGES_SQL = """
WITH d AS (SELECT * FROM station_polls WHERE bike_stands IS NOT NULL),
r AS (SELECT *, lag(bike_stands) OVER w AS pb, row_number() OVER w AS rn FROM d
      WINDOW w AS (PARTITION BY number ORDER BY download_date, last_update NULLS LAST, available_bikes NULLS LAST,
                   bike_stands NULLS LAST, available_bike_stands NULLS LAST)),
s AS (SELECT *, sum(CASE WHEN pb IS NULL OR bike_stands <> pb THEN 1 ELSE 0 END)
                 OVER (PARTITION BY number ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sp FROM r),
i AS (SELECT number, sp, max(bike_stands) AS bike_stands, min(download_date) AS valid_from,
             count(DISTINCT download_date) AS polls FROM s GROUP BY number, sp)
SELECT number, bike_stands, valid_from, lead(valid_from) OVER (PARTITION BY number ORDER BY sp) AS valid_to, polls FROM i
"""


def _episode_report_statements() -> dict[str, str]:
    from dockwatch.plans.episodes import OUTAGE_EPISODES_SQL
    return {
        "MONTHLY_OUTAGE_BY_POSTCODE_SQL": f"""
SELECT CAST(date_trunc('month', download_ts) AS DATE) AS month, postal_code, count(*) AS episodes,
       CAST(sum(duration_minutes) AS BIGINT) AS total_minutes, sum(duration_minutes) / count(*) AS mean_minutes
FROM ({OUTAGE_EPISODES_SQL}) GROUP BY 1, 2""",
        "OUTAGE_BY_STATION_TYPE_SQL": f"""
SELECT station_type, count(*) AS episodes, count(DISTINCT number) AS stations,
       CAST(sum(duration_minutes) AS BIGINT) AS total_minutes, sum(duration_minutes) / count(*) AS mean_minutes,
       count(*) FILTER (WHERE is_weekend = 1) / count(*) AS weekend_share
FROM ({OUTAGE_EPISODES_SQL}) GROUP BY 1""",
    }


# DuckDB statements of the episode-based reports.
globals().update(_episode_report_statements())
