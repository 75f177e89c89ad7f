"""How well the network serves riders: daily streaks, turnover, alternatives nearby, forecasts and usage groups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.time import epoch_seconds, utc_day, utc_hour, weekend_flag
from dockwatch.operators.nearest import nearest_neighbours
from dockwatch.plans.episodes import observation_runs
from dockwatch.plans.observations import POLL_MINUTES, open_only
from dockwatch.session import dealt, materialize, sized_broadcast

WEEK_SECONDS = 604_800


def outage_streaks_by_day(polls: DataFrame) -> DataFrame:
    """Per station and day with an open row, the longest time it stood empty, and the day's rank at its station.

    Episodes are split at midnight, and a poll stored twice counts once.
    """
    rows = dealt(observation_runs(polls).withColumn("day", utc_day("download_date")), "number", "day", rows=polls.count())
    streaks = rows.groupBy("number", "day", F.when(F.col("is_empty") == 1, F.col("episode_seq")).alias("seq")).agg(
        F.count_distinct("download_date").alias("polls"), F.min("download_date").alias("start"))
    length = F.when(F.col("seq").isNotNull(), F.col("polls") * POLL_MINUTES).otherwise(0)
    best = F.max(F.struct(length.alias("minutes"), (-F.when(F.col("seq").isNotNull(), F.col("start"))).alias("start"))).alias("best")
    days = streaks.groupBy("number", "day").agg(best)
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("longest_minutes"), "day"))
    return days.select("number", "day", F.col("best.minutes").alias("longest_minutes"), epoch_seconds(-F.col("best.start")).alias("start_ts")).withColumn("day_rank", rank)


def known_stock(polls: DataFrame) -> DataFrame:
    """(number, download_date, stock) where every open row of a station tells its bikes; repeated rows count once."""
    return (open_only(polls).distinct().groupBy("number", "download_date")
            .agg(F.sum("available_bikes").alias("stock"), F.count_if(F.col("available_bikes").isNull()).alias("unknown"))
            .where("unknown = 0").drop("unknown"))


def bike_turnover(polls: DataFrame) -> DataFrame:
    """Bikes that arrived and left per station and day, by the changes in its stock from poll to poll."""
    stock = known_stock(polls)
    change = F.col("stock") - F.lag("stock").over(Window.partitionBy("number").orderBy("download_date"))
    changes = stock.select("number", utc_day("download_date").alias("day"), change.alias("change")).where("change is not null")
    return changes.groupBy("number", "day").agg(
        F.count("*").alias("changes"), F.sum(F.greatest("change", F.lit(0))).alias("arrivals"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("departures"),
        F.sum("change").alias("net"))


def missed_rides(polls: DataFrame) -> DataFrame:
    """Riders who found no bike, for every station that was ever empty, by its usual departures at that time of the week.

    A time of the week is an hour on working days or on weekends. The usual
    departures are the mean fall in stock from one network poll to the next
    while the station has bikes. Empty polls at times without such a mean are
    counted as unrated and add nothing.
    """
    # One row for each network poll, so a single ordered pass over them is small.
    following = polls.select("download_date").distinct().select(
        "download_date", F.lead("download_date").over(Window.orderBy("download_date")).alias("next_poll"))
    stock = materialize(known_stock(polls))
    later = stock.select("number", F.col("download_date").alias("next_poll"), F.col("stock").alias("next_stock"))
    steps = stock.join(sized_broadcast(following), "download_date").join(later, ["number", "next_poll"], "left")
    fall = F.when((F.col("stock") > 0) & F.col("next_stock").isNotNull(), F.greatest(F.col("stock") - F.col("next_stock"), F.lit(0)))
    time = epoch_seconds("download_date")
    slots = steps.groupBy("number", utc_hour("download_date").alias("hour"), weekend_flag(time).alias("weekend")).agg(
        F.count_if(F.col("stock") == 0).alias("empty"), F.avg(fall).alias("rate"))
    return slots.groupBy("number").agg(
        F.sum("empty").alias("empty_polls"), F.sum(F.when(F.col("rate").isNull(), F.col("empty")).otherwise(0)).alias("unrated_polls"),
        F.coalesce(F.sum(F.col("empty") * F.col("rate")), F.lit(0.0)).alias("missed_rides")).where("empty_polls > 0")


def poll_states(polls: DataFrame) -> DataFrame:
    """(number, download_date, empty, stock) where open rows tell: 0 if the station has a bike, 1 if it has none."""
    state = open_only(polls).groupBy("number", "download_date").agg(F.max("available_bikes").alias("most"))
    return state.where("most >= 0").select("number", "download_date", (F.col("most") <= 0).cast("int").alias("empty"), F.col("most").alias("stock"))


def outages_without_alternative(polls: DataFrame, positions: DataFrame, m: int = 3) -> DataFrame:
    """Per station, the polls at which it was empty, and those at which none of its ``m`` neighbours had a bike."""
    near = materialize(nearest_neighbours(positions, m))
    placed = positions.select("number", "lat", "lng").dropna().select("number").distinct()
    states = materialize(poll_states(polls).join(sized_broadcast(placed), "number", "left_semi").select("number", "download_date", "empty"))
    empty = states.where("empty = 1").select("number", "download_date")
    stocked = states.where("empty = 0").select(F.col("number").alias("neighbour"), "download_date")
    helped = empty.join(sized_broadcast(near), "number").join(stocked, ["neighbour", "download_date"], "left_semi").select("number", "download_date").distinct()
    polls_ = empty.groupBy("number").agg(F.count("*").alias("empty_polls"))
    saved = helped.groupBy("number").agg(F.count("*").alias("helped"))
    stranded = F.col("empty_polls") - F.coalesce("helped", F.lit(0))
    return polls_.join(saved, "number", "left").select("number", "empty_polls", stranded.alias("stranded_polls"), (stranded / F.col("empty_polls")).alias("stranded_share"))


def empty_station_forecast(polls: DataFrame, ahead: int = 3, prior: float = 20.0) -> DataFrame:
    """For every station and poll of the last week, the chance that it is empty ``ahead`` polls later.

    Learned from the weeks before: how often stations with so many bikes at such
    an hour were empty later, moved towards the station's own record as far as
    that goes (``prior`` rows weigh as much as the network).
    """
    order = Window.orderBy("download_date")  # one row per poll of the whole network
    times = polls.select("download_date").distinct().select("download_date", F.lead("download_date", ahead).over(order).alias("later"))
    last = polls.agg(F.max("download_date")).first()[0]
    states = materialize(poll_states(polls))
    after = states.select("number", F.col("download_date").alias("later"), F.col("empty").alias("empty_later"))
    pairs = states.join(sized_broadcast(times), "download_date").join(after, ["number", "later"])
    pairs = pairs.withColumns({"level": F.least("stock", F.lit(8)), "hour": utc_hour("download_date")})
    start = (last or 0) - WEEK_SECONDS
    past = materialize(pairs.where(F.col("later") <= start))
    common = past.groupBy("level", "hour").agg(F.avg("empty_later").alias("common"))
    own = past.groupBy("number", "level").agg(F.sum("empty_later").alias("hits"), F.count("*").alias("n"))
    asked = pairs.where(F.col("download_date") > start).join(sized_broadcast(common), ["level", "hour"], "left").join(sized_broadcast(own), ["number", "level"], "left")
    network = F.coalesce("common", F.col("empty").cast("double"))
    chance = (F.coalesce("hits", F.lit(0)) + prior * network) / (F.coalesce("n", F.lit(0)) + prior)
    return asked.select("number", "download_date", F.col("empty").alias("empty_now"), "empty_later", chance.alias("probability"))


def usage_clusters(polls: DataFrame, k: int = 4, tries: int = 5) -> DataFrame:
    """Stations in at most ``k`` groups by how full they are at each hour of the day, emptiest group first."""
    rows = open_only(polls).where("available_bikes is not null and bike_stands > 0")
    hours = rows.groupBy("number", utc_hour("download_date").alias("hour")).agg(F.avg(F.col("available_bikes") / F.col("bike_stands")).alias("fill"))
    profile = F.sort_array(F.collect_list(F.struct("hour", "fill"))).alias("profile")
    stations = hours.groupBy("number").agg(profile).where(F.size("profile") == 24).select("number", F.col("profile.fill").alias("profile"))
    stations = materialize(stations.withColumn("features", array_to_vector("profile")))
    if stations.isEmpty():
        grouped = stations.withColumn("prediction", F.lit(0))
    else:
        models = [KMeans(k=k, seed=seed, maxIter=300, tol=0.0).fit(stations) for seed in range(tries)] if k > 1 else []
        grouped = min(models, key=lambda x: x.summary.trainingCost).transform(stations) if models else stations.withColumn("prediction", F.lit(0))
    mean = F.aggregate("profile", F.lit(0.0), lambda total, x: total + x) / 24
    grouped = materialize(grouped.select("number", "prediction", "profile", mean.alias("mean_fill")))
    centres = grouped.groupBy("prediction").agg(F.array(*[F.avg(F.get("profile", F.lit(h))) for h in range(24)]).alias("centre"), F.avg("mean_fill").alias("level"))
    centres = centres.withColumn("cluster", F.row_number().over(Window.orderBy("level", "prediction")))  # at most k rows
    squares = F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    return grouped.join(F.broadcast(centres), "prediction").select("number", "cluster", F.sqrt(squares).alias("distance"), "mean_fill")


# DuckDB statement of the riders who found no bike.
MISSED_RIDES_SQL = """
WITH following AS (
  SELECT download_date, lead(download_date) OVER (ORDER BY download_date) AS next_poll
  FROM (SELECT DISTINCT download_date FROM station_polls)
), stock AS (
  SELECT number, download_date, sum(available_bikes) AS stock
  FROM (SELECT DISTINCT * FROM station_polls WHERE status = 'OPEN')
  GROUP BY number, download_date HAVING count(*) = count(available_bikes)
), steps AS (
  SELECT s.number, s.stock, n.stock AS next_stock, hour(make_timestamp(s.download_date * 1000000)) AS hour,
         isodow(make_timestamp(s.download_date * 1000000)) >= 6 AS weekend
  FROM stock s JOIN following f ON s.download_date = f.download_date
  LEFT JOIN stock n ON n.number = s.number AND n.download_date = f.next_poll
), rates AS (
  SELECT number, hour, weekend, avg(greatest(stock - next_stock, 0)) AS rate
  FROM steps WHERE stock > 0 AND next_stock IS NOT NULL GROUP BY ALL
)
SELECT s.number, count(*) AS empty_polls, count(*) - count(rate) AS unrated_polls, coalesce(sum(rate), 0) AS missed_rides
FROM steps s LEFT JOIN rates r ON s.number = r.number AND s.hour = r.hour AND s.weekend = r.weekend
WHERE s.stock = 0 GROUP BY s.number
"""
