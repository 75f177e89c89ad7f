"""The scheduled refresh: load new files, then rewrite every outage table from all observations.

Everything lies under one folder. New or changed landing files go into ``landing``,
each version once. A run then writes all tables to a version of its own and,
when the last one is complete, appends a summary of them to ``summary``. Readers
take the version that the latest summary names, so a run that was stopped
changes nothing for them and can simply be repeated, and a run over unchanged
inputs gives the same tables again.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.plans import distributions as D
from dockwatch.plans import episodes as E
from dockwatch.plans import reports as R
from dockwatch.plans.observations import OBSERVATION_COLUMNS
from dockwatch.plans.stations import station_dimension
from dockwatch.session import read_if_present
from dockwatch.sources import incremental as INC
from dockwatch.sources import tables as T

# Report writes submitted at once; each is a small job over stored tables.
REPORT_WRITERS = 4

SUMMARY = "output STRING, rows LONG, latest_poll_ts TIMESTAMP, run LONG, version STRING"


def refresh(spark: SparkSession, polls: DataFrame, files: DataFrame, registry: DataFrame, elevated: DataFrame, base: str) -> DataFrame:
    """Refresh the tables under ``base``; return ``output``, ``rows`` and ``latest_poll_ts`` for each.

    Observations are ``polls`` and the rows of all landing files, repeats kept.
    Loaded rows without a station or poll time are stored but enter no report.
    """
    base, version = base.rstrip("/"), uuid.uuid4().hex
    INC.ingest_new_files(spark, files, f"{base}/landing")
    landed = INC.incremental_table(spark, f"{base}/landing").select(*OBSERVATION_COLUMNS)

    def store(name: str, df: DataFrame, *by: str) -> DataFrame:
        df.write.partitionBy(*by).parquet(f"{base}/versions/{version}/{name}")
        return spark.read.parquet(f"{base}/versions/{version}/{name}")

    stored = store("observations", T.with_month(polls.select(*OBSERVATION_COLUMNS).unionByName(landed)), "month")
    observations = stored.where("number is not null and download_date is not null").drop("month")
    dimension = store("station_dimension", station_dimension(registry, elevated))
    runs = store("station_episodes", E.episodes_with_start(observations))
    outages = store("outage_episodes", E.outage_episodes_from(runs, dimension))

    reports = {
        "station_outage_totals": E.station_outage_totals(observations, episodes=runs),
        "top_outage_stations": E.top_outage_stations(observations, registry),
        "longest_outages": E.top_episodes(runs),
        "current_outages": E.current_outages(observations),
        "outage_by_hour": R.outage_by_hour(observations),
        "monthly_outage_by_postcode": R.monthly_outage_by_postcode(outages),
        "outage_by_station_type": R.outage_by_station_type(outages),
        "empty_by_weekday_station": R.empty_by_weekday_station(observations),
        "empty_by_postcode_station": R.empty_by_postcode_station(observations, dimension),
        "hist_episode_minutes": D.histogram(runs, "duration_minutes"),
        "hist_episode_capacity": D.histogram(outages, "bike_stands"),
        "density_by_postcode": D.weighted_hour_density(outages, ["postal_code"]),
        "density_by_weekday": D.weighted_hour_density(outages, ["weekday_index", "weekday_name"]),
        "density_by_weekend": D.weighted_hour_density(outages, ["is_weekend"]),
        "facets_by_weekend": D.two_minute_density(outages, ["is_weekend"]),
        "facets_by_quartile": D.two_minute_density(outages, ["capacity_quartile"]),
        "facets_by_weekend_quartile": D.two_minute_density(outages, ["is_weekend", "capacity_quartile"]),
    }
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        written = dict(zip(reports, pool.map(store, reports, reports.values())))
    written |= {"observations": stored, "station_dimension": dimension, "outage_episodes": outages}

    run = (read_if_present(spark, f"{base}/summary", SUMMARY).agg(F.max("run")).first()[0] or 0) + 1
    latest = F.timestamp_seconds(F.lit(stored.agg(F.max("download_date")).first()[0]).cast("long"))
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("output"), "rows", latest.alias("latest_poll_ts")) for name, df in written.items()]
    summary = reduce(DataFrame.unionByName, counts).withColumns({"run": F.lit(run).cast("long"), "version": F.lit(version)})
    summary.coalesce(1).write.mode("append").parquet(f"{base}/summary")
    return latest_summary(spark, base).drop("run", "version")


def latest_summary(spark: SparkSession, base: str) -> DataFrame:
    """What the last complete run wrote, one row per table."""
    summary = read_if_present(spark, f"{base.rstrip('/')}/summary", SUMMARY)
    version = summary.agg(F.max_by("version", F.struct("run", "version"))).first()[0]
    return summary.where(F.col("version") == version)


def refreshed_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table as the last complete run left it."""
    version = latest_summary(spark, base).select("version").first()
    if version is None:
        raise ValueError(f"no complete refresh under {base}")
    return spark.read.parquet(f"{base.rstrip('/')}/versions/{version[0]}/{name}")
