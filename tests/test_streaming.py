"""Streaming jobs fed in shuffled batches end where the batch reports do."""

import os
import random
import tempfile

from dockwatch.plans import episodes as E
from dockwatch.plans import reports as R
from dockwatch.plans.stations import station_dimension
from dockwatch.streaming import reports as SR
from dockwatch.streaming.state import POLL_SCHEMA, parquet_stream
from tests.oracle import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql


def _shuffled_stream(spark, polls, parts=5):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    rnd = random.Random(7)
    pieces = polls.randomSplit([1.0] * parts, seed=11)
    rnd.shuffle(pieces)
    for i, p in enumerate(pieces):
        p.write.parquet(os.path.join(folder, f"part{i}"))
    return parquet_stream(spark, folder + "/part*/*.parquet", POLL_SCHEMA, max_files_per_trigger=1)


def test_streams_equal_batch(spark):
    folder = data_dir("sf0.001")
    polls = spark.read.parquet(f"{folder}/station_polls.parquet")
    dim = station_dimension(spark.read.parquet(f"{folder}/station_registry.parquet"),
                            spark.read.parquet(f"{folder}/elevated_stations.parquet"))
    work = tempfile.mkdtemp(prefix="stream-work-")
    got = SR.station_state(_shuffled_stream(spark, polls), f"{work}/state")
    assert_same_rows(rows_of_spark(got), rows_of_spark(R.station_latest_state(polls)))
    got = SR.network_timeline(_shuffled_stream(spark, polls), f"{work}/timeline")
    assert_same_rows(rows_of_spark(got), rows_of_spark(R.network_availability_timeline(polls)))
    got = SR.outage_episodes(_shuffled_stream(spark, polls), dim, f"{work}/episodes")
    assert_same_rows(rows_of_spark(got), rows_of_spark(E.outage_episodes(polls, dim)))
    staging = f"{work}/episodes/staging"
    assert not os.path.exists(staging) or not [n for n in os.listdir(staging) if not n.startswith(".")]
    got = SR.empty_counts(_shuffled_stream(spark, polls), f"{work}/counts")
    assert_same_rows(rows_of_spark(got), rows_of_sql(duck(folder), R.STREAM_EMPTY_COUNTS_SQL))


def test_partitioned_result_replay_is_idempotent(spark):
    from dockwatch.streaming.state import PartitionedResult
    work = tempfile.mkdtemp(prefix="stream-work-")
    table = PartitionedResult(spark, f"{work}/result")
    first = spark.createDataFrame([(1, 10, 1), (2, 20, 1), (3, 30, 2)], "k INT, v INT, _part INT")
    table.merge(first, ["k"], f"{work}/staging/0")
    update = spark.createDataFrame([(2, 21, 1)], "k INT, v INT, _part INT")
    for attempt in range(2):  # the second call is a replay of the same batch
        table.merge(update, ["k"], f"{work}/staging/1")
        rows = sorted(tuple(r) for r in table.latest().select("k", "v").collect())
        assert rows == [(1, 10), (2, 21), (3, 30)]
    assert not os.path.exists(f"{work}/staging/1")


def test_replayed_batch_leaves_the_same_episodes(spark):
    from pyspark.sql import functions as F
    from dockwatch.streaming.reports import IncrementalEpisodes
    polls = spark.read.parquet(f"{data_dir('odd')}/station_polls.parquet")
    late = F.abs(F.hash("number", "download_date")) % 3 == 0
    kept = IncrementalEpisodes(spark, tempfile.mkdtemp(prefix="stream-work-"))
    kept.add(polls.where(~late), 0)
    kept.add(polls.where(late), 1)
    kept.add(polls.where(late), 1)  # the same batch again, as after a restart
    expected = E.episodes_with_start(polls)
    assert_same_rows(rows_of_spark(kept.latest().select(*expected.columns)), rows_of_spark(expected))
