"""Service reports against small rows with known answers, and against plain counts."""

import math
from collections import defaultdict

import pytest

from dockwatch import jobs
from dockwatch.operators.nearest import nearest_neighbours
from dockwatch.plans import service as V
from tests.oracle import data_dir

COLUMNS = "number LONG, status STRING, bike_stands INT, available_bikes INT, available_bike_stands INT, download_date LONG, last_update LONG, contract_name STRING"
MIDNIGHT = 1_772_409_600


def polls(spark, rows):
    return spark.createDataFrame([(n, status, 10, bikes, 0, MIDNIGHT + t * 1200, (MIDNIGHT + t * 1200) * 1000, "A") for n, t, bikes, status in rows], COLUMNS)


def test_streaks_split_at_midnight_and_count_repeats_once(spark):
    jobs.use_utc(spark)
    bikes = {-3: 0, -2: 0, -1: 0, 0: 0, 1: 2, 2: 0, 3: 0, 4: 1}
    rows = [(1, t, b, "OPEN") for t, b in bikes.items()] * 2 + [(2, 0, 5, "OPEN"), (3, 0, 0, "CLOSED")]
    found = sorted((r.number, str(r.day), r.longest_minutes, r.start_ts and r.start_ts.minute, r.day_rank) for r in V.outage_streaks_by_day(polls(spark, rows)).collect())
    assert found == [(1, "2026-03-01", 60, 0, 1), (1, "2026-03-02", 40, 40, 2), (2, "2026-03-02", 0, None, 1)]


def test_turnover_adds_up_to_the_change_in_stock(spark):
    rows = polls(spark, [(1, 0, 5, "OPEN"), (1, 1, 2, "OPEN"), (1, 2, None, "OPEN"), (1, 3, 6, "OPEN"), (1, 3, 6, "OPEN"), (1, 4, 0, "CLOSED"), (2, 0, 1, "OPEN")])
    assert [tuple(r)[2:] for r in V.bike_turnover(rows).collect()] == [(2, 4, 3, 1)]


def test_stranded_where_the_nearest_have_no_bike(spark):
    places = spark.createDataFrame([(1, 48.0, 2.0), (2, 48.001, 2.0), (3, 48.002, 2.0), (4, 49.0, 2.0), (5, None, 2.0)], "number LONG, lat DOUBLE, lng DOUBLE")
    assert sorted(map(tuple, nearest_neighbours(places, 1).collect())) == [(1, 2), (2, 1), (3, 2), (4, 3)]
    rows = polls(spark, [(1, 0, 0, "OPEN"), (2, 0, 3, "OPEN"), (1, 1, 0, "OPEN"), (2, 1, 0, "OPEN"), (1, 2, 0, "OPEN"), (2, 2, 3, "CLOSED"), (5, 0, 0, "OPEN")])
    assert sorted(map(tuple, V.outages_without_alternative(rows, places, 1).collect())) == [(1, 3, 2, 2 / 3), (2, 1, 1, 1.0)]


def test_forecast_beats_no_change(spark):
    rows = jobs.empty_station_forecast(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len({(r.number, r.download_date) for r in rows}) > 1000
    loss = sum((r.probability - r.empty_later) ** 2 for r in rows)
    assert loss <= 0.9 * sum((r.empty_now - r.empty_later) ** 2 for r in rows)


def test_clusters_are_no_worse_than_equal_cuts(spark):
    folder = data_dir("sf0.01")
    hours = defaultdict(lambda: defaultdict(list))
    for r in jobs.table(spark, folder, "station_polls").where("status = 'OPEN' and bike_stands > 0 and available_bikes is not null").collect():
        hours[r.number][r.download_date // 3600 % 24].append(r.available_bikes / r.bike_stands)
    profiles = {n: [math.fsum(h[k]) / len(h[k]) for k in range(24)] for n, h in hours.items() if len(h) == 24}
    found = {r.number: r for r in jobs.station_usage_clusters(spark, folder).collect()}
    assert set(found) == set(profiles)

    def spread(groups):
        centres = [[sum(x) / len(g) for x in zip(*g)] for g in groups]
        return sum((a - b) ** 2 for g, c in zip(groups, centres) for p in g for a, b in zip(p, c))

    ranked = [profiles[n] for n in sorted(profiles, key=lambda n: found[n].mean_fill)]
    cuts = [len(ranked) * k // 4 for k in range(5)]
    own = [[profiles[n] for n in profiles if found[n].cluster == k] for k in range(1, 5)]
    assert sum(r.distance ** 2 for r in found.values()) == pytest.approx(spread(own))
    assert spread(own) <= spread([ranked[a:b] for a, b in zip(cuts, cuts[1:])])


def test_empty_table(spark):
    none = spark.createDataFrame([], COLUMNS)
    for report in (V.outage_streaks_by_day, V.bike_turnover, V.empty_station_forecast, V.usage_clusters):
        assert report(none).collect() == []
