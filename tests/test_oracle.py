"""Each report against a DuckDB statement of the same rule, on small and odd tables."""

import pytest

from dockwatch import jobs
from dockwatch.plans import distributions, episodes, observations, outage_counts, reports, service, snapshots, stations
from dockwatch.sources import archive_lines, delimited, tables
from tests.oracle import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

CASES = {
    "outage_episodes": (jobs.outage_episodes, episodes.OUTAGE_EPISODES_SQL),
    "observation_runs": (jobs.observation_runs, episodes.OBSERVATION_RUNS_SQL),
    "episode_minutes": (jobs.episode_minutes, episodes.EPISODE_MINUTES_SQL),
    "full_station_episodes": (jobs.full_station_episodes, episodes.FULL_STATION_EPISODES_SQL),
    "current_outages": (jobs.current_outages, episodes.CURRENT_OUTAGES_SQL),
    "station_episode_hours": (jobs.station_episode_hours, episodes.STATION_EPISODE_HOURS_SQL),
    "station_outage_totals": (jobs.station_outage_totals, episodes.STATION_OUTAGE_TOTALS_SQL),
    "longest_outages": (jobs.longest_outages, episodes.LONGEST_OUTAGES_SQL),
    "top_outage_stations": (jobs.top_outage_stations, episodes.TOP_OUTAGE_STATIONS_SQL),
    "monthly_outage_by_postcode": (jobs.monthly_outage_by_postcode, reports.MONTHLY_OUTAGE_BY_POSTCODE_SQL),
    "outage_by_station_type": (jobs.outage_by_station_type, reports.OUTAGE_BY_STATION_TYPE_SQL),
    "capacity_summary": (jobs.capacity_summary, distributions.CAPACITY_SUMMARY_SQL),
    "hist_station_hours": (jobs.hist_station_hours, distributions.HIST_STATION_HOURS_SQL),
    "hist_episode_minutes": (jobs.hist_episode_minutes, distributions.HIST_EPISODE_MINUTES_SQL),
    "hist_episode_capacity": (jobs.hist_episode_capacity, distributions.HIST_EPISODE_CAPACITY_SQL),
    "hist_mean_capacity": (jobs.hist_mean_capacity, distributions.HIST_MEAN_CAPACITY_SQL),
    "density_by_postcode": (jobs.density_by_postcode, distributions.DENSITY_BY_POSTCODE_SQL),
    "density_by_weekday": (jobs.density_by_weekday, distributions.DENSITY_BY_WEEKDAY_SQL),
    "facets_by_weekend_quartile": (jobs.facets_by_weekend_quartile, distributions.FACETS_BY_WEEKEND_QUARTILE_SQL),
    "capacity_series": (jobs.capacity_series, snapshots.CAPACITY_SERIES_SQL),
    "distinct_mean_capacity": (jobs.distinct_mean_capacity, snapshots.DISTINCT_MEAN_CAPACITY_SQL),
    "snapshot_count": (jobs.snapshot_count, snapshots.SNAPSHOT_COUNT_SQL),
    "first_snapshots": (jobs.first_snapshots, snapshots.FIRST_SNAPSHOTS_SQL),
    "preview": (jobs.preview, snapshots.PREVIEW_SQL),
    "station_series": (jobs.station_series, observations.STATION_SERIES_SQL),
    "empty_by_weekday_station": (jobs.empty_by_weekday_station, reports.EMPTY_BY_WEEKDAY_STATION_SQL),
    "empty_by_postcode_station": (jobs.empty_by_postcode_station, reports.EMPTY_BY_POSTCODE_STATION_SQL),
    "outage_counts_corrected": (jobs.outage_counts_corrected, outage_counts.CORRECTED_COUNTS_SQL),
    "missed_rides": (jobs.missed_rides, service.MISSED_RIDES_SQL),
    "outage_by_hour": (jobs.outage_by_hour, reports.OUTAGE_BY_HOUR_SQL),
    "station_hourly_profile": (jobs.station_hourly_profile, reports.STATION_HOURLY_PROFILE_SQL),
    "station_daily_summary": (jobs.station_daily_summary, reports.STATION_DAILY_SUMMARY_SQL),
    "station_outage_calendar": (jobs.station_outage_calendar, reports.STATION_OUTAGE_CALENDAR_SQL),
    "network_availability_timeline": (jobs.network_availability_timeline,
                                      reports.NETWORK_AVAILABILITY_TIMELINE_SQL),
    "observation_quality_report": (jobs.observation_quality_report, reports.OBSERVATION_QUALITY_REPORT_SQL),
    "duplicate_observations": (jobs.duplicate_observations, reports.DUPLICATE_OBSERVATIONS_SQL),
    "stale_report_runs": (jobs.stale_report_runs, reports.STALE_REPORT_RUNS_SQL),
    "poll_coverage": (jobs.poll_coverage, reports.POLL_COVERAGE_SQL),
    "capacity_changes": (jobs.capacity_changes, reports.CAPACITY_CHANGES_SQL),
    "station_latest_state": (jobs.station_latest_state, reports.STATION_LATEST_STATE_SQL),
    "station_dimension": (jobs.station_dimension, stations.STATION_DIMENSION_SQL),
    "registry_feed_reconcile": (jobs.registry_feed_reconcile, reports.REGISTRY_FEED_RECONCILE_SQL),
    "station_registry_load": (jobs.station_registry_load, delimited.REGISTRY_LOAD_SQL),
    "stream_station_state": (jobs.stream_station_state, reports.STATION_LATEST_STATE_SQL),
    "stream_empty_counts": (jobs.stream_empty_counts, reports.STREAM_EMPTY_COUNTS_SQL),
    "stream_outage_episodes": (jobs.stream_outage_episodes, episodes.OUTAGE_EPISODES_SQL),
    "stream_archive_ingest": (jobs.stream_archive_ingest, archive_lines.TOLERANT_READ_SQL),
    "archive_lines_tolerant_read": (jobs.archive_lines_tolerant_read, archive_lines.TOLERANT_READ_SQL),
    "archive_field_errors": (jobs.archive_field_errors, archive_lines.FIELD_ERRORS_SQL),
    "archive_line_rejects": (jobs.archive_line_rejects, archive_lines.LINE_REJECTS_SQL),
    "archive_line_duplicates": (jobs.archive_line_duplicates, archive_lines.LINE_DUPLICATES_SQL),
    "late_archive_lines": (jobs.late_archive_lines, archive_lines.LATE_LINES_SQL),
    "live_station_positions": (jobs.live_station_positions, delimited.LIVE_POSITIONS_SQL),
    "table_scan": (jobs.table_scan, tables.TABLE_SCAN_SQL),
    "observations_csv_export": (jobs.observations_csv_export, tables.CSV_EXPORT_SQL),
    "keep_columns": (jobs.keep_columns, observations.KEEP_COLUMNS_SQL),
    "empty_streak": (jobs.empty_streak, jobs.EMPTY_STREAK_SQL),
    "episode_starts": (jobs.episode_starts, jobs.EPISODE_STARTS_SQL),
    "episode_sequence": (jobs.episode_sequence, jobs.EPISODE_SEQUENCE_SQL),
    "episode_ids": (jobs.episode_ids, jobs.EPISODE_IDS_SQL),
    "capacity_quartile": (jobs.capacity_quartile, jobs.CAPACITY_QUARTILE_SQL),
    "poll_times": (jobs.poll_times, jobs.POLL_TIMES_SQL),
    "report_times": (jobs.report_times, jobs.REPORT_TIMES_SQL),
    "parsed_poll_times": (jobs.parsed_poll_times, jobs.PARSED_POLL_TIMES_SQL),
    "poll_weekdays": (jobs.poll_weekdays, jobs.POLL_WEEKDAYS_SQL),
    "live_positions_split": (jobs.live_positions_split, jobs.LIVE_POSITIONS_SPLIT_SQL),
    "drop_contract": (jobs.drop_contract, observations.DROP_CONTRACT_SQL),
    "open_only": (jobs.open_only, observations.OPEN_ONLY_SQL),
    "empty_only": (jobs.empty_only, observations.EMPTY_ONLY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_statement(spark, name, scale):
    folder = data_dir(scale)
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_sql(duck(folder), sql))
