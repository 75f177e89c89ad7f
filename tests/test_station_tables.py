"""Tables that are merged into again and again, and merges that are stopped halfway. All rows are made up."""

import random
import tempfile

import numpy as np
import pytest

from dockwatch import jobs
from dockwatch.operators import nearest
from dockwatch.plans import reports as R
from dockwatch.plans.station_tables import update_capacity_history, update_latest_state
from dockwatch.sources import tables as T
from dockwatch.sources import versions
from tests.oracle import assert_same_rows, data_dir, rows_of_spark

POLLS = "number LONG, status STRING, bike_stands INT, available_bikes INT, available_bike_stands INT, download_date LONG, last_update LONG"
START = 1_772_409_600


def polls(spark, rows):
    return spark.createDataFrame([(n, "OPEN", stands, 1, 1, START + t * 1200, t) for n, t, stands in rows], POLLS)


def test_tables_kept_in_parts_equal_those_of_all_polls(spark):
    rng = random.Random(3)
    rows = [(n, t, rng.choice([10, 10, 10, 12, None])) for n in range(6) for t in range(40) if (n, t // 20) != (5, 0)]
    history, state = (tempfile.mkdtemp() + "/table" for _ in range(2))
    parts = [polls(spark, [r for r in rows if low <= r[1] < low + 10]) for low in (0, 10, 20, 30)]
    for part in (parts[0], parts[1], parts[1], parts[2], parts[3], parts[3]):
        intervals = update_capacity_history(part, history)
    assert_same_rows(rows_of_spark(intervals), rows_of_spark(R.capacity_changes(polls(spark, rows))))
    for part in (parts[0], parts[3], parts[2], parts[1]):
        latest = update_latest_state(part, state)
    assert_same_rows(rows_of_spark(latest), rows_of_spark(R.station_latest_state(polls(spark, rows))))


def test_empty_batches_change_nothing(spark):
    none, some = polls(spark, []), polls(spark, [(1, 0, 10), (1, 1, 12)])
    for update in (update_capacity_history, update_latest_state):
        path = tempfile.mkdtemp() + "/table"
        assert update(none, path).collect() == []
        stored = sorted(update(some, path).collect())
        assert stored and sorted(update(none, path).collect()) == stored


def test_a_version_counts_once_it_is_listed(spark):
    path = tempfile.mkdtemp() + "/table"
    assert versions.read_latest(spark, path) is None
    versions.write_next(spark.range(3), path)
    spark.range(9).write.parquet(f"{path}/rows/stopped")
    assert versions.read_latest(spark, path).count() == 3
    versions.write_next(versions.read_latest(spark, path).union(spark.range(1)), path)
    assert versions.read_latest(spark, path).count() == 4


def test_quarantine_takes_each_reject_once(spark):
    path = tempfile.mkdtemp() + "/quarantine"
    first = jobs.archive_line_rejects(spark, data_dir("sf0.001"), path).count()
    assert first > 0 and jobs.archive_line_rejects(spark, data_dir("sf0.001"), path).count() == first


@pytest.mark.parametrize("stop", ["before", "halfway"])
def test_a_stopped_merge_loses_no_month(spark, monkeypatch, stop):
    jobs.use_utc(spark)
    path = tempfile.mkdtemp() + "/observations"
    month = 30 * 72
    stored = polls(spark, [(n, t * month, 10) for n in range(3) for t in range(4)])
    T.append_table(T.with_month(stored), path)
    batch = polls(spark, [(1, 0, 20), (7, month, 20)])

    def stopped(session, folder):
        if folder == path and session.read.parquet(T._aside(path, "note")).first().staged:
            if stop == "halfway":  # the old month is gone, the new one not there yet
                T.remove_own_folder(session, f"{path}/month=2026-03-01")
            raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        finish = T.finish_replacement
        calls = iter([finish, stopped])
        patch.setattr(T, "finish_replacement", lambda *args: next(calls)(*args))
        with pytest.raises(KeyboardInterrupt):
            T.upsert_observations(spark, path, batch)
    T.append_table(T.with_month(polls(spark, [(9, 0, 30)])), path)
    found = sorted((r.number, r.last_update // month, r.bike_stands) for r in T.read_table(spark, path).collect())
    expected = {(n, t): 10 for n in range(3) for t in range(4)} | {(1, 0): 20, (7, 1): 20, (9, 0): 30}
    assert found == sorted((*key, stands) for key, stands in expected.items())


def test_merge_reads_only_months_of_the_batch(spark):
    jobs.use_utc(spark)
    path = tempfile.mkdtemp() + "/observations"
    month = 30 * 72
    T.append_table(T.with_month(polls(spark, [(n, t * month, 10) for n in range(3) for t in range(4)])), path)
    before = {f for f in T.read_table(spark, path).inputFiles()}
    T.upsert_observations(spark, path, polls(spark, [(1, 0, 20)]))
    after = {f for f in T.read_table(spark, path).inputFiles()}
    assert {f for f in before - after if "month=2026-03-01" not in f} == set()
    T.upsert_observations(spark, path, polls(spark, []))
    assert T.read_table(spark, path).count() == 12


@pytest.mark.parametrize("crowded", [50, 3])
def test_neighbours_equal_those_of_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(nearest, "CROWDED", crowded)
    rng = np.random.default_rng(5)
    city = np.column_stack([48.85 + rng.normal(0, 0.03, 150), 2.35 + rng.normal(0, 0.04, 150)])
    # Far places, both sides of the date line, a pole, and many stations at one place.
    far = np.array([[0.0, 179.999], [0.0, -179.999], [90.0, 10.0], [-33.9, 151.2], *[[48.9, 2.3]] * 12])
    at = np.vstack([city, far])
    frame = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(at)] + [(999, None, 2.0)], "number LONG, lat DOUBLE, lng DOUBLE")
    found = {}
    for r in nearest.nearest_neighbours(frame, 3).collect():
        found.setdefault(r.number, set()).add(r.neighbour)
    lat, lng = np.radians(at).T
    for i in range(len(at)):
        arc = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lng - lng[i]) / 2) ** 2
        order = [int(j) for j in np.argsort(arc, kind="stable") if j != i]
        assert found[i] == set(order[:3])
    assert set(found) == set(range(len(at)))


def test_neighbours_of_few_or_no_places(spark):
    schema = "number LONG, lat DOUBLE, lng DOUBLE"
    assert nearest.nearest_neighbours(spark.createDataFrame([], schema), 3).collect() == []
    two = spark.createDataFrame([(1, 1.0, 1.0), (2, -80.0, 99.0), (2, -80.0, 99.0)], schema)
    assert sorted(map(tuple, nearest.nearest_neighbours(two, 3).collect())) == [(1, 2), (2, 1)]
