"""Reports on outage episodes read the stored table and nothing that would need runs to be detected again."""

import pytest

from dockwatch import jobs
from dockwatch.plans.episode_table import stored_episodes
from tests.oracle import assert_same_rows, data_dir, rows_of_spark

REPORTS = [jobs.episode_minutes, jobs.longest_outages, jobs.monthly_outage_by_postcode, jobs.outage_by_station_type, jobs.hist_episode_minutes,
           jobs.hist_episode_capacity, jobs.density_by_postcode, jobs.density_by_weekday, jobs.density_by_weekend, jobs.facets_by_weekend,
           jobs.facets_by_quartile, jobs.facets_by_weekend_quartile, jobs.approx_episode_minutes_quantiles]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "it's episodes")
    jobs.outage_episodes(spark, data_dir("sf0.001"), path)
    return path


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_read_the_stored_table(spark, table, report):
    plan = report(spark, data_dir("sf0.001"), episodes=table)._jdf.queryExecution().toString()
    assert "available_bikes" not in plan and "station_polls" not in plan


def test_a_table_is_written_once_and_its_buckets_spare_a_shuffle(spark, table):
    before = rows_of_spark(stored_episodes(spark, table))
    with pytest.raises(ValueError):
        jobs.outage_episodes(spark, data_dir("sf0.001"), table)
    assert_same_rows(rows_of_spark(stored_episodes(spark, table)), before)
    plan = stored_episodes(spark, table).groupBy("number").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_another_session_finds_the_table(spark, table):
    other = spark.newSession()
    other.sql(f"DROP TABLE {[t.name for t in other.catalog.listTables() if t.name.startswith('episodes_')][0]}")
    assert stored_episodes(other, table).count() == stored_episodes(spark, table).count() > 0
