"""Extending stored episodes with new rows gives the episodes of all rows at once."""

import pytest
from pyspark.sql import functions as F

from dockwatch import jobs
from dockwatch.plans import episodes as E
from dockwatch.plans.incremental import IncrementalEpisodes, extend_episodes
from tests.oracle import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.select("number", "episode_seq", "episode_id", "duration_minutes").collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_extend_at_a_time_cut(spark, scale):
    polls = jobs.table(spark, data_dir(scale), "station_polls")
    cut = polls.agg(F.percentile_approx("download_date", 0.6)).first()[0]
    extended = extend_episodes(polls.where(F.col("download_date") < cut), polls.where(F.col("download_date") >= cut))
    assert _rows(extended) == _rows(E.minutes_of(E.episodes_with_start(polls)))


def test_extend_with_rows_scattered_through_history(spark):
    # late rows: every fifth row by hash arrives in the update, wherever it falls in time
    polls = jobs.table(spark, data_dir("odd"), "station_polls")
    late = F.abs(F.hash("number", "download_date")) % 5 == 0
    extended = extend_episodes(polls.where(~late), polls.where(late))
    assert _rows(extended) == _rows(E.minutes_of(E.episodes_with_start(polls)))


def _files(folder):
    return {part.name: sorted(f.name for f in part.glob("*.parquet")) for part in folder.glob("_part=*")}


def _polls(spark, counts):
    """Polls of station 1, one an hour from the start of day 100: ``counts`` maps an hour to its bikes."""
    rows = [(1, "OPEN", 9, bikes, 9 - bikes, 100 * 86400 + hour * 3600, (100 * 86400 + hour * 3600) * 1000)
            for hour, bikes in counts.items()]
    return spark.createDataFrame(rows, "number BIGINT, status STRING, bike_stands INT, available_bikes INT, "
                                       "available_bike_stands INT, download_date BIGINT, last_update BIGINT")


def _minutes(kept):
    return [tuple(r) for r in kept.latest().select("episode_seq", "duration_minutes").orderBy("episode_seq").collect()]


def test_a_batch_of_one_day_rewrites_only_the_days_whose_episodes_change(spark, tmp_path):
    polls = jobs.table(spark, data_dir("sf0.001"), "station_polls")
    day = F.floor(F.coalesce("last_update", F.col("download_date") * 1000) / 86_400_000)
    middle = polls.select(F.percentile_approx(day, 0.5)).first()[0]
    kept = IncrementalEpisodes(spark, str(tmp_path))
    kept.add(polls.where(day != middle), 0)
    pieces, episodes = _files(tmp_path / "pieces"), _files(tmp_path / "result")
    kept.add(polls.where(day == middle), 1)
    pieces_after, episodes_after = _files(tmp_path / "pieces"), _files(tmp_path / "result")
    assert {p for p in pieces_after if pieces_after[p] != pieces.get(p)} == {f"_part={middle}"}
    rewritten = {p for p in episodes_after if episodes_after[p] != episodes.get(p)}
    assert f"_part={middle}" in rewritten and len(rewritten) < len(episodes_after) / 2


def test_late_rows_join_and_split_episodes_over_days(spark, tmp_path):
    kept = IncrementalEpisodes(spark, str(tmp_path))
    kept.add(_polls(spark, {1: 3, 20: 0, 49: 0, 50: 2, 51: 0}), 0)  # hours 20 and 49 follow each other
    assert _minutes(kept) == [(1, 40), (2, 20)]
    kept.add(_polls(spark, {30: 4}), 1)  # a stocked poll on the day between splits them
    assert _minutes(kept) == [(1, 20), (2, 20), (3, 20)]
    kept.add(_polls(spark, {100: 5}), 2)
    kept.add(_polls(spark, {99: 0, 110: 0}), 3)
    assert _minutes(kept) == [(1, 20), (2, 20), (3, 40), (4, 20)]


def test_a_day_left_without_episodes_is_cleared(spark, tmp_path):
    kept = IncrementalEpisodes(spark, str(tmp_path))
    kept.add(_polls(spark, {30: 0}), 0)
    kept.add(_polls(spark, {20: 0}), 1)  # the episode now starts a day earlier
    assert _minutes(kept) == [(1, 40)]


def test_no_open_rows_give_no_episodes(spark, tmp_path):
    kept = IncrementalEpisodes(spark, str(tmp_path))
    assert kept.latest().count() == 0
    kept.add(_polls(spark, {1: 0}).withColumn("status", F.lit("CLOSED")), 0)
    kept.add(_polls(spark, {2: 7}), 1)
    assert kept.latest().count() == 0


def test_a_stopped_replacement_is_finished_by_the_replay(spark, tmp_path, monkeypatch):
    polls = jobs.table(spark, data_dir("odd"), "station_polls")
    late = F.abs(F.hash("number", "download_date")) % 3 == 0
    kept = IncrementalEpisodes(spark, str(tmp_path))
    kept.add(polls.where(~late), 0)
    replace = kept.pieces.replace

    def stop(parts):
        replace(parts.where("number IS NULL").unionByName(parts.limit(5)))  # some partitions lose their rows
        raise OSError("stopped")

    monkeypatch.setattr(kept.pieces, "replace", stop)
    with pytest.raises(OSError):
        kept.add(polls.where(late), 1)
    again = IncrementalEpisodes(spark, str(tmp_path))
    again.add(polls.where(late), 1)
    expected = E.episodes_with_start(polls)
    assert sorted(map(tuple, again.latest().select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
