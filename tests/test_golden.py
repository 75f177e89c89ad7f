import datetime as dt

import pytest

from dockwatch.plans import distributions as D
from dockwatch.plans import episodes as E
from dockwatch.plans import reports as R
from dockwatch.plans import snapshots as S
from dockwatch.plans.stations import station_dimension
from tests import golden


@pytest.fixture(scope="module")
def grid(spark):
    return golden.frames(spark)


def _ts(k):
    return dt.datetime.fromtimestamp(golden.poll_time(k), dt.UTC).replace(tzinfo=None)


def test_grid_has_expected_rows(grid):
    polls, _, _ = grid
    assert polls.count() == 47
    assert polls.where("status = 'OPEN'").count() == 46
    assert polls.where("available_bikes = 0").count() == 21


def test_outage_episodes(grid):
    polls, registry, elevated = grid
    out = E.outage_episodes(polls, station_dimension(registry, elevated))
    got = {r.episode_id: r for r in out.collect()}
    want = {
        101300001: (0, 40, "75001", None, 0, 1),
        101300002: (3, 60, "75001", None, 1, 2),
        101300003: (7, 20, "75001", None, 1, 2),
        500300001: (0, 40, "75005", "V+", 0, 1),
        900400001: (1, 20, "75009", "V+", 0, 3),
        900400002: (3, 40, "75009", "V+", 1, 3),
        4270400001: (0, 160, None, "V+", 0, 4),
    }
    assert set(got) == set(want)
    for eid, (k, minutes, cp, kind, weekend, quartile) in want.items():
        r = got[eid]
        assert (r.download_ts, r.duration_minutes, r.postal_code, r.station_type, r.is_weekend,
                r.capacity_quartile) == (_ts(k), minutes, cp, kind, weekend, quartile), eid
    assert got[4270400001].weekday_name == "vendredi" and got[101300002].weekday_index == 6


def test_episode_minutes_keeps_unknown_stations(grid):
    polls, _, _ = grid
    ids = {r.episode_id: r.duration_minutes for r in E.episode_minutes(polls).collect()}
    assert ids[700100001] == 20 and len(ids) == 8


def test_streaks_and_sequences(grid):
    polls, _, _ = grid
    runs = E.observation_runs(polls)
    s1013 = runs.where("number = 1013").orderBy("download_date").collect()
    assert [r.streak for r in s1013] == [1, 2, 0, 1, 2, 3, 0, 1]
    assert [r.episode_seq for r in s1013] == [1, 1, 1, 2, 2, 2, 2, 3]
    s42704 = runs.where("number = 42704").orderBy("download_date").collect()
    assert [r.streak for r in s42704] == list(range(1, 9))


def test_station_hours_counts_closed_rows(grid):
    polls, _, _ = grid
    h1013 = [round(r.hours, 6) for r in E.station_episode_hours(polls, 1013).orderBy("episode_seq").collect()]
    assert h1013 == [round(2 / 3, 6), 1.0, round(1 / 3, 6)]
    assert [r.hours for r in E.station_episode_hours(polls, 5003).collect()] == [1.0]


def test_snapshots(grid):
    polls, _, _ = grid
    assert S.snapshot_count(polls).first()[0] == 8
    means = {r.snapshot_key: r.mean_capacity for r in S.capacity_series(polls).collect()}
    assert round(means[golden.poll_time(0)], 6) == 32.166667
    assert round(means[golden.poll_time(4)], 6) == 30.6
    assert S.distinct_mean_capacity(polls).count() == 2


def test_capacity_summary(grid):
    polls, _, _ = grid
    r = D.capacity_summary(polls).first()
    assert (r["min"], r.q1, r.median, round(r.mean, 6), r.q3, r["max"]) == (8, 20.0, 26.5, 32.195652, 40.0, 72)


def test_weekday_rollup(grid):
    polls, _, _ = grid
    rows = {(r.weekday_name, r.station_label, r.level): r.empty_count
            for r in R.empty_by_weekday_station(polls).collect()}
    assert rows[("vendredi", None, 1)] == 10 and rows[("samedi", None, 1)] == 11
    assert rows[(None, None, 3)] == 21
    assert rows[("vendredi", "5003", 0)] == 3 and rows[("samedi", "42704", 0)] == 5


def test_postcode_rollup(grid):
    polls, registry, elevated = grid
    out = R.empty_by_postcode_station(polls, station_dimension(registry, elevated))
    sub = {(r.postal_code, r.level): (r.empty_count, r.capacity_sum) for r in out.collect() if r.level > 0}
    assert sub == {("75001", 1): (6, 180), ("75005", 1): (3, 69), ("75009", 1): (3, 120),
                   (None, 1): (8, 576), (None, 3): (20, 945)}


def _bins(df):
    return [(round(r.lower, 6), round(r.upper, 6), r["count"]) for r in df.orderBy("lower").collect()]


def test_histograms(grid):
    polls, registry, elevated = grid
    hours = _bins(D.histogram(E.station_episode_hours(polls, 1013), "hours"))
    assert hours == [(0.2, 0.4, 1), (0.4, 0.6, 0), (0.6, 0.8, 1), (0.8, 1.0, 1)]
    minutes = _bins(D.histogram(E.episode_minutes(polls), "duration_minutes"))
    assert minutes == [(0.0, 50.0, 6), (50.0, 100.0, 1), (100.0, 150.0, 0), (150.0, 200.0, 1)]
    eps = E.outage_episodes(polls, station_dimension(registry, elevated))
    cap = [c for _, _, c in _bins(D.histogram(eps, "bike_stands"))]
    assert cap == [4, 2, 0, 0, 0, 1]


def test_histogram_edge_cases(spark):
    one = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert _bins(D.histogram(one, "x")) == [(5.0, 5.0, 2)]
    none = spark.createDataFrame([(None,)], "x double")
    assert D.histogram(none, "x").count() == 0


def test_densities(grid):
    polls, registry, elevated = grid
    eps = E.outage_episodes(polls, station_dimension(registry, elevated))
    got = {(r.is_weekend, r.bin_centre): r.density for r in D.weighted_hour_density(eps, ["is_weekend"]).collect()}
    centres = list(range(-60, 241, 60))
    assert sorted({c for _, c in got}) == centres
    weekday = [0, 40, 53, 0, 72, 0]
    weekend = [0, 30, 70, 0, 0, 0]
    for c, a, b in zip(centres, weekday, weekend):
        assert got[(0, c)] == pytest.approx(a / (60 * 165))
        assert got[(1, c)] == pytest.approx(b / (60 * 100))
    facets = {(r.is_weekend, r.bin_centre): r.density for r in D.two_minute_density(eps, ["is_weekend"]).collect()}
    assert min(c for _, c in facets) == 20 and max(c for _, c in facets) == 160
    assert facets[(0, 20)] == pytest.approx(0.125) and facets[(0, 40)] == pytest.approx(0.25)
    assert facets[(0, 160)] == pytest.approx(0.125)
    for c in (20, 40, 60):
        assert facets[(1, c)] == pytest.approx(1 / 6)
    assert sum(v for (w, _), v in facets.items() if w == 1) * 2 == pytest.approx(1.0)
