"""Tasks hold a bounded number of rows, however large the table is, and the results stay the same (polls made up here)."""

import re

import pytest
from pyspark.sql import functions as F

from dockwatch import session
from dockwatch.plans import reports, service
from dockwatch.plans.episodes import observation_runs
from dockwatch.sources import tables as T


@pytest.fixture(scope="module")
def polls(spark):
    """20 stations at 100 polls, two of them stored twice; all rows in one partition."""
    n, poll = F.col("id") % 20, F.floor(F.col("id") / 20)
    time = 1_700_000_000 + 1200 * poll
    rows = spark.range(0, 2000, 1, 1).select(
        n.alias("number"), F.lit("paris").alias("contract_name"), F.lit("OPEN").alias("status"), F.lit(10).alias("bike_stands"),
        F.when((poll + n) % 7 < 3, 0).otherwise(4).alias("available_bikes"), F.lit(5).alias("available_bike_stands"),
        time.alias("download_date"), ((time - poll % 4 * 1200 * F.when(n == 3, 1).otherwise(0)) * 1000).alias("last_update"))
    return rows.union(rows.where("number < 2 and download_date = 1700000000")).coalesce(1)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def no_broadcast(spark):
    """Joins shuffle both sides, as they do for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_daily_streaks_with_small_tasks(polls, monkeypatch, no_broadcast):
    want = _rows(service.outage_streaks_by_day(polls))
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    assert observation_runs(polls).rdd.getNumPartitions() >= 40
    assert _rows(service.outage_streaks_by_day(polls)) == want


def test_duplicates_with_small_tasks(polls, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    found = reports.duplicate_observations(polls)
    assert found.rdd.getNumPartitions() >= 40
    assert sorted((r.number, r.copies) for r in found.collect()) == [(0, 2), (1, 2)]


def test_stale_reports_with_small_tasks(polls, monkeypatch):
    want = _rows(reports.stale_report_runs(polls))
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    found = reports.stale_report_runs(polls)
    assert found.rdd.getNumPartitions() >= 30
    assert len(want) == 25 and _rows(found) == want


@pytest.fixture
def small_exchanges(spark):
    """Makes Spark even out tasks at a few kilobytes."""
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    yield
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")


def test_one_large_partition_is_appended_by_several_tasks(spark, polls, tmp_path, small_exchanges):
    path = str(tmp_path / "observations")
    T.append_table(T.with_month(polls), path)
    assert len(list((tmp_path / "observations" / "month=2023-11-01").glob("*.parquet"))) > 1
    assert _rows(T.read_table(spark, path).select(polls.columns)) == _rows(polls)


def test_one_large_partition_is_cleaned_by_several_tasks(spark, polls, tmp_path, small_exchanges):
    path = str(tmp_path / "observations")
    T.append_table(T.with_month(polls), path)
    T.keep_unique(spark, path)
    assert len(list((tmp_path / "observations" / "month=2023-11-01").glob("*.parquet"))) > 1
    assert T.read_table(spark, path).count() == 2000


def test_tasks_that_feed_a_stored_table_do_not_sort_their_rows(spark, polls, capsys):
    """Spark's tasks hold and sort all rows that they send to more than 200 partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        T._writer(T.with_month(polls), ["month"])._df.explain()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [int(n) for n in re.findall(r"hashpartitioning\(month.*, (\d+)\), REBALANCE", capsys.readouterr().out)] == [200]
