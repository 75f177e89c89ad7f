"""Distributions of capacity and outage length: summaries, histograms, densities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.operators.density import binned_density
from dockwatch.operators.histogram import auto_histogram
from dockwatch.operators.quantiles import exact_summary
from dockwatch.plans.observations import open_only

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def capacity_summary(polls: DataFrame) -> DataFrame:
    """Minimum, quartiles, mean and maximum of capacity over open observations."""
    s = exact_summary(open_only(polls), "bike_stands")
    return s.select(F.col("min").cast("int").alias("min"), "q1", "median", "mean", "q3",
                    F.col("max").cast("int").alias("max"))


def approx_capacity_quartiles(polls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (rank error about 1 / ``accuracy``), exact min and max."""
    c = F.col("bike_stands")
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    out = open_only(polls).where(c.isNotNull()).agg(F.min(c).alias("min"), q.alias("q"), F.max(c).alias("max"))
    return out.select(F.col("min").cast("int").alias("min"), F.col("q")[0].cast("int").alias("q1"),
                      F.col("q")[1].cast("int").alias("median"), F.col("q")[2].cast("int").alias("q3"),
                      F.col("max").cast("int").alias("max"))


def approx_quantiles(df: DataFrame, col: str, probs=DECILES, accuracy: int = 10_000) -> DataFrame:
    """``p, value, n``: one approximate quantile per probability, with the exact count."""
    c = F.col(col)
    agg = df.where(c.isNotNull()).agg(F.percentile_approx(c, list(probs), accuracy).alias("q"),
                                      F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("v"))
    return agg.select(F.explode(pairs).alias("z"), "n").select(
        F.col("z.p").alias("p"), F.col("z.v").alias("value"), F.col("n").cast("long").alias("n"))


def approx_distinct_stations_by_day(polls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct stations (HyperLogLog++) and exact rows."""
    day = F.to_date(F.timestamp_seconds("download_date"))
    return polls.groupBy(day.alias("day")).agg(
        F.approx_count_distinct("number", rsd).cast("long").alias("stations"),
        F.count(F.lit(1)).cast("long").alias("rows"))


def histogram(df: DataFrame, col: str) -> DataFrame:
    """Automatic-break histogram of one column."""
    return auto_histogram(df, col)


def weighted_hour_density(episodes: DataFrame, by) -> DataFrame:
    """Capacity-weighted density of episode minutes in one-hour bins, padded."""
    return binned_density(episodes, "duration_minutes", 60, by, weight="bike_stands", pad=True)


def two_minute_density(episodes: DataFrame, by) -> DataFrame:
    """Unweighted density of episode minutes in two-minute bins, unpadded."""
    return binned_density(episodes, "duration_minutes", 2, by, weight=None, pad=False)


CAPACITY_SUMMARY_SQL = """
SELECT min(bike_stands) AS min, quantile_cont(bike_stands, 0.25) AS q1, quantile_cont(bike_stands, 0.5) AS median,
       avg(bike_stands) AS mean, quantile_cont(bike_stands, 0.75) AS q3, max(bike_stands) AS max
FROM station_polls WHERE status = 'OPEN'
"""


def histogram_sql(values_sql: str) -> str:
    """DuckDB statement of the automatic-break histogram over ``SELECT x ...``."""
    return f"""
WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT n, lo, hi, (hi - lo) / ceil(log2(n) + 1) AS cell FROM s WHERE n > 0),
b AS (SELECT *, pow(10, floor(log10(cell))) AS base FROM c WHERE hi > lo),
w AS (SELECT *, base * CASE WHEN cell / base > 7 THEN 10 WHEN cell / base > 2.8 THEN 5
                            WHEN cell / base > 1.4 THEN 2 ELSE 1 END AS w FROM b),
e AS (SELECT w, CAST(floor(lo / w + 1e-7) AS BIGINT) AS i0, CAST(ceil(hi / w - 1e-7) AS BIGINT) AS i1 FROM w),
bins AS (SELECT i, w FROM e, range(i0, i1) t(i)),
cnt AS (SELECT least(greatest(CAST(ceil(x / e.w - 1e-7) AS BIGINT) - 1, e.i0), e.i1 - 1) AS i, count(*) AS k
        FROM v, e GROUP BY 1)
SELECT bins.i * bins.w AS lower, (bins.i + 1) * bins.w AS upper, coalesce(cnt.k, 0) AS count
FROM bins LEFT JOIN cnt ON bins.i = cnt.i
UNION ALL
SELECT lo, hi, n FROM s WHERE n > 0 AND hi = lo
"""


def density_sql(episodes_sql: str, by: list[str], width: int, weighted: bool, pad: bool) -> str:
    """DuckDB statement of the binned density over an episode statement."""
    g = ", ".join(by)
    gb = ", ".join(f"b.{c}" for c in by)
    on = " AND ".join(f"g.{c} IS NOT DISTINCT FROM b.{c}" for c in by)
    wexpr = "coalesce(bike_stands, 0)" if weighted else "1"
    step = width if pad else 0
    return f"""
WITH ep AS ({episodes_sql}),
r AS (SELECT {g}, CAST({width} * ceil(duration_minutes / {width}.0 - 0.5) AS BIGINT) AS bin_centre,
             CAST({wexpr} AS DOUBLE) AS w FROM ep WHERE duration_minutes IS NOT NULL),
b AS (SELECT {g}, bin_centre, sum(w) AS bw FROM r GROUP BY ALL),
gw AS (SELECT {g}, sum(bw) AS gw FROM b GROUP BY ALL),
rng AS (SELECT min(bin_centre) - {step} AS lo, max(bin_centre) + {step} AS hi FROM b),
grid AS (SELECT gw.*, c AS bin_centre FROM gw, rng, range(lo, hi + 1, {width}) t(c))
SELECT {", ".join(f"g.{c}" for c in by)}, g.bin_centre,
       CASE WHEN g.gw <> 0 THEN coalesce(b.bw, 0) / ({width} * g.gw) END AS density
FROM grid g LEFT JOIN b ON {on} AND g.bin_centre = b.bin_centre
""".replace("{gb}", gb)


def _oracle_statements() -> dict[str, str]:
    from dockwatch.plans.episodes import (EPISODE_MINUTES_SQL, OUTAGE_EPISODES_SQL,
                                          STATION_EPISODE_HOURS_SQL)
    from dockwatch.plans.snapshots import CAPACITY_SERIES_SQL
    return {
        "HIST_STATION_HOURS_SQL": histogram_sql(f"SELECT hours AS x FROM ({STATION_EPISODE_HOURS_SQL})"),
        "HIST_EPISODE_MINUTES_SQL": histogram_sql(f"SELECT duration_minutes AS x FROM ({EPISODE_MINUTES_SQL})"),
        "HIST_EPISODE_CAPACITY_SQL": histogram_sql(f"SELECT bike_stands AS x FROM ({OUTAGE_EPISODES_SQL})"),
        "HIST_MEAN_CAPACITY_SQL": histogram_sql(f"SELECT mean_capacity AS x FROM ({CAPACITY_SERIES_SQL})"),
        "DENSITY_BY_POSTCODE_SQL": density_sql(OUTAGE_EPISODES_SQL, ["postal_code"], 60, True, True),
        "DENSITY_BY_WEEKDAY_SQL": density_sql(OUTAGE_EPISODES_SQL, ["weekday_index", "weekday_name"], 60, True, True),
        "DENSITY_BY_WEEKEND_SQL": density_sql(OUTAGE_EPISODES_SQL, ["is_weekend"], 60, True, True),
        "FACETS_BY_WEEKEND_SQL": density_sql(OUTAGE_EPISODES_SQL, ["is_weekend"], 2, False, False),
        "FACETS_BY_QUARTILE_SQL": density_sql(OUTAGE_EPISODES_SQL, ["capacity_quartile"], 2, False, False),
        "FACETS_BY_WEEKEND_QUARTILE_SQL": density_sql(OUTAGE_EPISODES_SQL, ["is_weekend", "capacity_quartile"],
                                                      2, False, False),
    }


# DuckDB statements of the histograms and densities, built from the episode
# statements so that each states its report end to end.
globals().update(_oracle_statements())
