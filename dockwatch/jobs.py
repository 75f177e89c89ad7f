"""Entry points: one function per report, taking a session and a data folder.

Each function reads the tables it needs from ``data_dir`` (one Parquet
dataset per table, named ``<table>.parquet``), builds the report with the
plans in :mod:`dockwatch.plans` and returns it as a DataFrame.  Jobs whose
report is a stored table also write it, under the session's checkpoint
folder, and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.plans import distributions as D
from dockwatch.plans import episodes as E
from dockwatch.plans import reports as R
from dockwatch.plans import service as V
from dockwatch.plans import snapshots as S
from dockwatch.plans import stations as ST
from dockwatch.plans.episode_table import store_episodes, stored_episodes
from dockwatch.functions.time import epoch_seconds as epoch_seconds_col
from dockwatch.plans.observations import OBSERVATION_COLUMNS
from dockwatch.plans.observations import station_series as _station_series
from dockwatch.plans import outage_counts as OC
from dockwatch.plans.outage_factors import factor_odds
from dockwatch.plans.station_tables import update_capacity_history, update_latest_state
from dockwatch.session import fresh_dir, materialize, use_utc
from dockwatch.sources import archive_files as AF
from dockwatch.sources import archive_lines as AL
from dockwatch.sources import delimited as DL
from dockwatch.sources import incremental as INC
from dockwatch.sources import tables as T
from dockwatch.streaming import reports as SR
from dockwatch.streaming import state as SS


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, data_dir, "station_polls")


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.station_dimension(table(spark, data_dir, "station_registry"),
                                table(spark, data_dir, "elevated_stations"))


def _station_episodes(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Episodes of open stations, registry or not, from the table at ``episodes`` or from a new one."""
    use_utc(spark)
    if episodes is None:
        episodes = fresh_dir(spark, "episodes")
        store_episodes(_polls(spark, data_dir), episodes)
    return stored_episodes(spark, episodes)


def _episodes(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Outage episodes at known stations, from the table at ``episodes`` or from a new one."""
    return E.outage_episodes_from(_station_episodes(spark, data_dir, episodes), _dimension(spark, data_dir))


# Outage episodes and their reports. Reports that take ``episodes``, the path of a table
# that ``outage_episodes`` has written, read it instead of detecting runs again.

def outage_episodes(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Outage episodes at known stations, stored at ``table_path`` (or in a new table) for the reports."""
    table_path = table_path or fresh_dir(spark, "episodes")
    store_episodes(_polls(spark, data_dir), table_path)
    return _episodes(spark, data_dir, table_path)


def _observation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open observations with their run labels."""
    return E.observation_runs(_polls(spark, data_dir))


def observation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open observations labelled with empty streak, start flag and episode ids."""
    return _observation_runs(spark, data_dir)


def episode_minutes(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Minutes of every outage episode at open stations, registry or not."""
    return E.minutes_of(_station_episodes(spark, data_dir, episodes))


def full_station_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of open observations with no free dock."""
    return E.full_station_episodes(_polls(spark, data_dir))


def current_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations empty at the latest poll and for how long."""
    return E.current_outages(_polls(spark, data_dir))


def station_episode_hours(spark: SparkSession, data_dir: str, station: int = 1013) -> DataFrame:
    """Episode lengths in hours at one station, all statuses."""
    return E.station_episode_hours(_polls(spark, data_dir), station)


def station_outage_totals(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Per station: open and empty rows, episodes, minutes, longest and share."""
    return E.station_outage_totals(_polls(spark, data_dir), episodes=_station_episodes(spark, data_dir, episodes))


def longest_outages(spark: SparkSession, data_dir: str, k: int = 50, episodes: str | None = None) -> DataFrame:
    """The k longest outage episodes of the network."""
    return E.top_episodes(_station_episodes(spark, data_dir, episodes), k)


def top_outage_stations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k stations with the most outage minutes, with postal code."""
    return E.top_outage_stations(_polls(spark, data_dir), table(spark, data_dir, "station_registry"), k)


def monthly_outage_by_postcode(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Outage episodes and minutes per month and postal code."""
    return R.monthly_outage_by_postcode(_episodes(spark, data_dir, episodes))


def outage_by_station_type(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Outage episodes of elevated stations against the others."""
    return R.outage_by_station_type(_episodes(spark, data_dir, episodes))


# Distributions.

def capacity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five-number summary and mean of capacity at open observations."""
    return D.capacity_summary(_polls(spark, data_dir))


def approx_capacity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate capacity quartiles, exact min and max."""
    return D.approx_capacity_quartiles(_polls(spark, data_dir))


def approx_episode_minutes_quantiles(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Approximate deciles of outage minutes."""
    q = D.approx_quantiles(_station_episodes(spark, data_dir, episodes), "duration_minutes")
    return q.selectExpr("p", "CAST(value AS BIGINT) AS minutes", "n AS episodes")


def approx_distinct_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated reporting stations per day."""
    return D.approx_distinct_stations_by_day(_polls(spark, data_dir))


def hist_station_hours(spark: SparkSession, data_dir: str, station: int = 1013) -> DataFrame:
    """Histogram of one station's episode hours."""
    return D.histogram(materialize(E.station_episode_hours(_polls(spark, data_dir), station)), "hours")


def hist_episode_minutes(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Histogram of outage minutes over the network."""
    return D.histogram(_station_episodes(spark, data_dir, episodes), "duration_minutes")


def hist_episode_capacity(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Histogram of capacity at the start of outages at known stations."""
    return D.histogram(_episodes(spark, data_dir, episodes), "bike_stands")


def hist_mean_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of per-snapshot mean capacity."""
    return D.histogram(S.capacity_series(_polls(spark, data_dir)), "mean_capacity")


def density_by_postcode(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Capacity-weighted density of outage minutes per postal code."""
    return D.weighted_hour_density(_episodes(spark, data_dir, episodes), ["postal_code"])


def density_by_weekday(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Capacity-weighted density of outage minutes per starting weekday."""
    return D.weighted_hour_density(_episodes(spark, data_dir, episodes), ["weekday_index", "weekday_name"])


def density_by_weekend(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Capacity-weighted density of outage minutes, weekday against weekend."""
    return D.weighted_hour_density(_episodes(spark, data_dir, episodes), ["is_weekend"])


def facets_by_weekend(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Unweighted two-minute density of outage minutes by weekend flag."""
    return D.two_minute_density(_episodes(spark, data_dir, episodes), ["is_weekend"])


def facets_by_quartile(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Unweighted two-minute density of outage minutes by capacity quartile."""
    return D.two_minute_density(_episodes(spark, data_dir, episodes), ["capacity_quartile"])


def facets_by_weekend_quartile(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Unweighted two-minute density by weekend flag and capacity quartile."""
    return D.two_minute_density(_episodes(spark, data_dir, episodes), ["is_weekend", "capacity_quartile"])


# Snapshots.

def capacity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: time, rows and mean capacity."""
    return S.capacity_series(_polls(spark, data_dir))


def distinct_mean_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct per-poll mean capacities."""
    return S.distinct_mean_capacity(_polls(spark, data_dir))


def snapshot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of polls stored."""
    return S.snapshot_count(_polls(spark, data_dir))


def first_snapshots(spark: SparkSession, data_dir: str, n: int = 72) -> DataFrame:
    """Every row of the first n polls."""
    return S.first_snapshots(_polls(spark, data_dir), n)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First six stations of the live export."""
    return S.preview(table(spark, data_dir, "live_stations"))


def station_series(spark: SparkSession, data_dir: str, station: int = 1013) -> DataFrame:
    """Available bikes over time at one station."""
    return _station_series(_polls(spark, data_dir), station)


# Rollups, profiles and quality.

def empty_by_weekday_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty observations by weekday, then station, with subtotals."""
    return R.empty_by_weekday_station(_polls(spark, data_dir))


def empty_by_postcode_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty observations and capacity by postal code, then station."""
    return R.empty_by_postcode_station(_polls(spark, data_dir), _dimension(spark, data_dir))


def outage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of open observations finding a station empty, by weekday and hour."""
    return R.outage_by_hour(_polls(spark, data_dir))


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and empty share per station, weekday and hour."""
    return R.station_hourly_profile(_polls(spark, data_dir))


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: polls, open and empty polls, bikes range and mean."""
    return R.station_daily_summary(_polls(spark, data_dir))


def station_outage_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: open polls, empty polls and minutes empty while open."""
    return R.station_outage_calendar(_polls(spark, data_dir))


def network_availability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: stations reporting, open, empty, full, and bikes."""
    return R.network_availability_timeline(_polls(spark, data_dir))


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per data-quality check; the failing rows are quarantined."""
    polls = _polls(spark, data_dir)
    R.quality_quarantine(polls).write.mode("errorifexists").parquet(fresh_dir(spark, "quality_quarantine"))
    return R.observation_quality_report(polls)


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations stored more than once."""
    return R.duplicate_observations(_polls(spark, data_dir))


def stale_report_runs(spark: SparkSession, data_dir: str, m: int = 3) -> DataFrame:
    """Spells in which a station kept repeating one report time."""
    return R.stale_report_runs(_polls(spark, data_dir), m)


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls seen and missed per station and day."""
    return R.poll_coverage(_polls(spark, data_dir))


def capacity_changes(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Capacity history per station as intervals of constant value, continued at ``table_path`` or in a new table."""
    return update_capacity_history(_polls(spark, data_dir), table_path or fresh_dir(spark, "capacity_history"))


def station_latest_state(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The latest observed state of every station, merged into the table at ``table_path`` or into a new one."""
    return update_latest_state(_polls(spark, data_dir), table_path or fresh_dir(spark, "latest_state"))


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elevated flags and registry postal codes, full join on station."""
    use_utc(spark)
    return _dimension(spark, data_dir)


def registry_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations missing from the registry or the feed, or listed twice."""
    return ST.registry_feed_reconcile(_polls(spark, data_dir), table(spark, data_dir, "station_registry"),
                                      table(spark, data_dir, "elevated_stations"))


# Service to riders.

def station_outage_streaks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest empty streak per station and day, to rank its worst days."""
    return V.outage_streaks_by_day(_polls(spark, data_dir))


def station_bike_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that arrived and left per station and day."""
    return V.bike_turnover(_polls(spark, data_dir))


def missed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders who found no bike, estimated per station from its usual departures."""
    return V.missed_rides(_polls(spark, data_dir))


def outage_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much hour, weekday, capacity and high ground each raise the odds that a station is empty."""
    return factor_odds(_polls(spark, data_dir), table(spark, data_dir, "elevated_stations"))


def outages_without_alternative(spark: SparkSession, data_dir: str, m: int = 3) -> DataFrame:
    """How often stations were empty while their nearest neighbours had no bike either."""
    return V.outages_without_alternative(_polls(spark, data_dir), DL.live_positions(table(spark, data_dir, "live_stations")), m)


def empty_station_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance for every station and poll of the last week that it is empty an hour later."""
    return V.empty_station_forecast(_polls(spark, data_dir))


def station_usage_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Stations grouped by the shape of their day."""
    return V.usage_clusters(_polls(spark, data_dir), k)


# Archive lines and files.

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, data_dir, "archive_lines")


def _parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows of every kept archive line."""
    return AL.tolerant_read(_lines(spark, data_dir))


def archive_lines_tolerant_read(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Observations of every well-formed archive line, appended to the table at ``table_path`` or to a new one."""
    rows = materialize(_parsed_lines(spark, data_dir))
    T.append_table(T.with_month(rows.select(*OBSERVATION_COLUMNS)), table_path or fresh_dir(spark, "observations"))
    return rows


def outage_counts_corrected(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Empty observations by postal code and station, brought up to date after late polls, double loads and moves.

    The counts of the stored polls are kept at ``table_path`` or in a new table. The
    parsed archive lines, the repeats among all rows and the postal codes in the live
    addresses then change them. Running the job again changes nothing.
    """
    polls = _polls(spark, data_dir).select(*OBSERVATION_COLUMNS)
    late = materialize(_parsed_lines(spark, data_dir).select(*OBSERVATION_COLUMNS))
    registered = OC.registry_postcodes(table(spark, data_dir, "station_registry"))
    counts = OC.OutageCounts(spark, table_path or fresh_dir(spark, "outage_counts"))
    counts.apply(OC.added(polls), registered, 0)
    counts.apply(OC.added(late), registered, 1)
    counts.apply(OC.removed_repeats(polls.unionByName(late)), registered, 2)
    counts.move(OC.address_postcodes(table(spark, data_dir, "live_stations")), 3)
    return counts.latest()


def archive_lines_strict_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of every archive line; the job stops on the first malformed line."""
    return materialize(AL.strict_read(_lines(spark, data_dir)))


def archive_line_rejects(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Rejected archive lines with their reason, as the quarantine table at ``table_path`` (or a new one) then holds them."""
    return T.append_new(AL.line_rejects(_lines(spark, data_dir)), table_path or fresh_dir(spark, "quarantine"))


def archive_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of kept lines that held values of the wrong type."""
    return AL.field_errors(_lines(spark, data_dir))


def archive_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive line texts stored more than once."""
    return AL.duplicate_lines(_lines(spark, data_dir))


def late_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines filed under another day than their poll."""
    return AL.late_lines(_lines(spark, data_dir))


def _ingest(spark: SparkSession, data_dir: str, table_path: str | None = None):
    use_utc(spark)
    base = fresh_dir(spark, "landing")
    table_path = table_path or f"{base}/observations"
    rows, status = AF.ingest_files(table(spark, data_dir, "archive_files"), f"{base}/staging")
    T.append_table(T.with_month(rows.select(*OBSERVATION_COLUMNS)), table_path)
    status.write.mode("append").parquet(f"{table_path}_files")
    return rows, status


def archive_files_ingest(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Observation rows of every landing-folder file, appended to the table at ``table_path`` or to a new one."""
    return _ingest(spark, data_dir, table_path)[0]


def archive_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing-folder file: lines, partial, document or failed, with counts."""
    return _ingest(spark, data_dir)[1]


def archive_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder twice into one table; the second run finds nothing new."""
    use_utc(spark)
    store = fresh_dir(spark, "incremental")
    files = table(spark, data_dir, "archive_files")
    for _ in range(2):
        INC.ingest_new_files(spark, files, store)
    return INC.incremental_table(spark, store)


# Stored observation tables.

def append_archive_observations(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Append the parsed archive lines to the month-partitioned table at ``table_path``, keeping every row."""
    batch = _parsed_lines(spark, data_dir).select(*OBSERVATION_COLUMNS)
    T.append_table(T.with_month(batch), table_path)
    return T.read_table(spark, table_path).select(*OBSERVATION_COLUMNS, "month")


def merge_archive_observations(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Merge the parsed archive lines into the table at ``table_path`` by identity, rewriting touched months."""
    batch = _parsed_lines(spark, data_dir).select(*OBSERVATION_COLUMNS)
    T.upsert_observations(spark, table_path, batch)
    return T.read_table(spark, table_path).select(*OBSERVATION_COLUMNS)


def observations_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the observations as CSV part files and return them read back."""
    path = fresh_dir(spark, "observations_csv")
    T.export_csv(_polls(spark, data_dir).select(*OBSERVATION_COLUMNS), path)
    return T.read_csv_export(spark, path)


def station_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry as a new typed table (creating it fails if it exists)."""
    use_utc(spark)
    path = fresh_dir(spark, "station_registry")
    T.create_table(DL.registry_typed(table(spark, data_dir, "station_registry")), path)
    return T.read_table(spark, path)


def json_document_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows of every landing file that is one JSON array of stations, read whole."""
    use_utc(spark)
    return AF.document_rows(table(spark, data_dir, "archive_files")).select("path", *OBSERVATION_COLUMNS)


def live_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live stations with latitude, longitude and UTC report time."""
    use_utc(spark)
    return DL.live_positions(table(spark, data_dir, "live_stations"))


# Streaming upkeep: each job streams the stored table and runs until caught up.

def _poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return SS.parquet_stream(spark, f"{data_dir.rstrip('/')}/station_polls.parquet", SS.POLL_SCHEMA)


def stream_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table of every station, kept from a stream of observations."""
    return SR.station_state(_poll_stream(spark, data_dir), fresh_dir(spark, "stream_station_state"))


def stream_empty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running empty-row counts per station and day from a stream."""
    return SR.empty_counts(_poll_stream(spark, data_dir), fresh_dir(spark, "stream_empty_counts"))


def stream_network_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-poll network counts maintained from a stream, late rows included."""
    return SR.network_timeline(_poll_stream(spark, data_dir), fresh_dir(spark, "stream_network_timeline"))


def stream_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage episodes maintained from a stream, late rows included."""
    return SR.outage_episodes(_poll_stream(spark, data_dir), _dimension(spark, data_dir),
                              fresh_dir(spark, "stream_outage_episodes"))


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines parsed as a stream into an observation table, exactly once."""
    use_utc(spark)
    lines = table(spark, data_dir, "archive_lines")
    stream = SS.parquet_stream(spark, f"{data_dir.rstrip('/')}/archive_lines.parquet", lines.schema)
    return SR.archive_ingest(stream, fresh_dir(spark, "stream_archive_ingest"))


def outage_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new files, extend observations, rebuild dimension, episodes and reports."""
    from dockwatch.plans.refresh import refresh
    use_utc(spark)
    return refresh(spark, table(spark, data_dir, "station_polls"), table(spark, data_dir, "archive_files"),
                   table(spark, data_dir, "station_registry"), table(spark, data_dir, "elevated_stations"),
                   fresh_dir(spark, "outage_refresh"))


# Single operators over the stored observations, for direct use and checks.

def keep_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored polls keeping the seven observation fields that exist."""
    from dockwatch.plans.observations import keep_columns as keep
    return keep(_polls(spark, data_dir))


def drop_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored polls without the network name."""
    from dockwatch.plans.observations import drop_contract as drop
    return drop(_polls(spark, data_dir))


def station_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry projected to station number and postal code."""
    use_utc(spark)
    return ST.station_postcodes(table(spark, data_dir, "station_registry"))


def open_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of open stations."""
    from dockwatch.plans.observations import open_only as keep_open
    return keep_open(_polls(spark, data_dir))


def empty_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with no bikes."""
    from dockwatch.plans.observations import empty_only as keep_empty
    return keep_empty(_polls(spark, data_dir))


def empty_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with complementary empty and stocked flags."""
    from dockwatch.plans.observations import with_empty_flags
    return with_empty_flags(_polls(spark, data_dir))


def label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty observations with unit weight, station label, weekday and UTC time."""
    from dockwatch.functions.time import epoch_seconds, weekday_name
    from dockwatch.plans.observations import empty_only as keep_empty
    e = keep_empty(_polls(spark, data_dir))
    return e.select("*", F.lit(1).cast("long").alias("empty_count"),
                    F.col("number").cast("string").alias("station_label"),
                    epoch_seconds("download_date").alias("download_ts"),
                    weekday_name(epoch_seconds("download_date")).alias("weekday_name"))


def empty_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty observations joined to the station dimension."""
    from dockwatch.plans.observations import empty_only as keep_empty
    return ST.with_station(keep_empty(_polls(spark, data_dir)), _dimension(spark, data_dir))


def episodes_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode first rows joined to the station dimension."""
    return ST.with_station(_station_episodes(spark, data_dir), _dimension(spark, data_dir))


def episode_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station, poll time and capacity of each episode's first row."""
    return _station_episodes(spark, data_dir).select(
        "number", "episode_seq", "download_date", "bike_stands")


def episodes_with_duration(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Each episode's first row with its duration, matched on the episode id.

    The first row and the duration come out of one aggregation per episode,
    so the match on the id needs no join.
    """
    from dockwatch.plans.observations import episode_id
    return _station_episodes(spark, data_dir, episodes).select(
        episode_id().alias("episode_id"), "number", "episode_seq",
        epoch_seconds_col("download_date").alias("download_ts"), "bike_stands", "duration_minutes")


def _labelled(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return _observation_runs(spark, data_dir).select(
        "number", "download_date", "last_update", "available_bikes", label)


def empty_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open observations with the length so far of the empty run they are in (0 when stocked)."""
    return _labelled(spark, data_dir, "streak")


def episode_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open observations flagged 1 where an empty run starts."""
    return _labelled(spark, data_dir, "is_start")


def episode_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open observations with the number of empty runs started so far at their station."""
    return _labelled(spark, data_dir, "episode_seq")


def episode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open observations with the network-wide id of their station's latest episode."""
    return _labelled(spark, data_dir, "episode_id")


def capacity_quartile(spark: SparkSession, data_dir: str, episodes: str | None = None) -> DataFrame:
    """Outage episodes at known stations with their capacity quartile (equal-count groups)."""
    return _episodes(spark, data_dir, episodes).select("episode_id", "bike_stands", "capacity_quartile")


def poll_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll times (epoch seconds) as UTC timestamps."""
    return _polls(spark, data_dir).select("number", "download_date",
                                          epoch_seconds_col("download_date").alias("download_ts"))


def report_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station report times (epoch milliseconds) as UTC timestamps, fractions kept."""
    from dockwatch.functions.time import epoch_millis
    return _polls(spark, data_dir).select("number", "last_update", epoch_millis("last_update").alias("last_update_ts"))


def parsed_poll_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll times written as date-time text and parsed back; text that does not parse gives null."""
    from dockwatch.functions.time import parse_datetime
    text = F.date_format(epoch_seconds_col("download_date"), "yyyy-MM-dd HH:mm:ss")
    return _polls(spark, data_dir).select("number", "download_date", text.alias("download_text"),
                                          parse_datetime(text).alias("parsed_ts"))


def poll_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll weekday label, its Monday-first position and the weekend flag."""
    from dockwatch.functions.time import weekday_name, weekday_order, weekend_flag
    ts = epoch_seconds_col("download_date")
    return _polls(spark, data_dir).select("number", "download_date", weekday_name(ts).alias("weekday_name"),
                                          weekday_order(weekday_name(ts)).alias("weekday_index"),
                                          weekend_flag(ts).alias("is_weekend"))


def live_positions_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live stations' ``"lat, lng"`` position text split into two numbers."""
    from dockwatch.functions.position import split_position
    lat, lng = split_position("position")
    return table(spark, data_dir, "live_stations").select("number", "position", lat.alias("lat"), lng.alias("lng"))


def snapshot_mean_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean capacity per poll (null when a capacity is missing)."""
    return S.capacity_series(_polls(spark, data_dir)).select("snapshot_key", "mean_capacity")


def snapshot_mean_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean poll time per poll, as a UTC timestamp."""
    return S.capacity_series(_polls(spark, data_dir)).select("snapshot_key", "snapshot_ts")


def order_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations sorted by station, then report time (nulls last), then poll time."""
    return _polls(spark, data_dir).orderBy(F.asc("number"), F.asc_nulls_last("last_update"),
                                           F.asc("download_date"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored observation table."""
    return T.read_table(spark, f"{data_dir.rstrip('/')}/station_polls.parquet")


def union_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored polls and parsed archive lines, unioned by name with missing columns null."""
    return T.union_all([_polls(spark, data_dir), _parsed_lines(spark, data_dir)], fill=True)


def union_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored polls and parsed archive lines on their shared columns, unioned by name."""
    return T.union_all([_polls(spark, data_dir).select(*OBSERVATION_COLUMNS),
                        _parsed_lines(spark, data_dir).select(*OBSERVATION_COLUMNS)], fill=False)


# DuckDB statements of the single-operator jobs above, over the same tables.

def _runs_label_statement(label: str) -> str:
    return (f"SELECT number, download_date, last_update, available_bikes, {label} "
            f"FROM ({E.OBSERVATION_RUNS_SQL})")


EMPTY_STREAK_SQL = _runs_label_statement("streak")
EPISODE_STARTS_SQL = _runs_label_statement("is_start")
EPISODE_SEQUENCE_SQL = _runs_label_statement("episode_seq")
EPISODE_IDS_SQL = _runs_label_statement("episode_id")
CAPACITY_QUARTILE_SQL = f"SELECT episode_id, bike_stands, capacity_quartile FROM ({E.OUTAGE_EPISODES_SQL})"
POLL_TIMES_SQL = "SELECT number, download_date, make_timestamp(download_date * 1000000) AS download_ts FROM station_polls"
REPORT_TIMES_SQL = "SELECT number, last_update, make_timestamp(last_update * 1000) AS last_update_ts FROM station_polls"
PARSED_POLL_TIMES_SQL = """
SELECT number, download_date, strftime(make_timestamp(download_date * 1000000), '%Y-%m-%d %H:%M:%S') AS download_text,
       make_timestamp(download_date * 1000000) AS parsed_ts
FROM station_polls
"""
# French weekday names, Monday first, as in dockwatch.functions.time.
POLL_WEEKDAYS_SQL = """
SELECT number, download_date,
       ['lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi', 'dimanche'][isodow(make_timestamp(download_date * 1000000))] AS weekday_name,
       isodow(make_timestamp(download_date * 1000000)) AS weekday_index,
       CASE WHEN isodow(make_timestamp(download_date * 1000000)) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM station_polls
"""
LIVE_POSITIONS_SPLIT_SQL = r"""
SELECT number, position,
       CASE WHEN regexp_matches(position, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
            THEN CAST(trim(split_part(position, ',', 1)) AS DOUBLE) END AS lat,
       CASE WHEN regexp_matches(position, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*,\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
            THEN CAST(trim(split_part(position, ',', 2)) AS DOUBLE) END AS lng
FROM live_stations
"""
