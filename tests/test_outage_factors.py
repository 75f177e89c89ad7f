"""Effects of factors on outages: the fitted odds are at the minimum, and known effects are found again."""

import numpy as np

from dockwatch import jobs
from dockwatch.plans.outage_factors import factor_odds, fit_effects
from tests.oracle import data_dir, duck

ROWS = """
SELECT hour(make_timestamp(download_date * 1000000)) AS hour, isodow(make_timestamp(download_date * 1000000)) AS weekday,
       CASE WHEN bike_stands <= 23 THEN 1 WHEN bike_stands <= 30 THEN 2 WHEN bike_stands <= 40 THEN 3 ELSE 4 END AS capacity,
       CAST(number IN (SELECT number FROM elevated_stations) AS INT) AS elevated, CAST(available_bikes = 0 AS INT) AS empty
FROM station_polls WHERE status = 'OPEN' AND available_bikes IS NOT NULL AND bike_stands IS NOT NULL
"""


def test_no_effect_can_be_moved_to_a_better_fit(spark):
    rows = duck(data_dir("odd")).execute(ROWS).df()
    found = jobs.outage_factors(spark, data_dir("odd")).collect()
    effects = np.zeros(len(rows))
    for r in found:
        here = rows[r.factor] == int(r.level)
        assert (r.rows, r.empty_rows) == (here.sum(), rows["empty"][here].sum())
        effects[here] += np.log(r.odds_factor)
    assert {(r.factor, int(r.level)) for r in found} == {(f, v) for f in rows.columns[:4] for v in rows[f].unique()}
    low, high = -50.0, 50.0  # the base at which as many rows are expected to be empty as are
    for _ in range(100):
        base = (low + high) / 2
        low, high = (base, high) if (1 / (1 + np.exp(-base - effects))).sum() < rows["empty"].sum() else (low, base)
    error = 1 / (1 + np.exp(-base - effects)) - rows["empty"]
    for r in found:
        slope = error[rows[r.factor] == int(r.level)].sum() / len(rows) + 2e-4 * np.log(r.odds_factor)
        assert abs(slope) < 1e-8


def test_a_known_effect_is_found():
    design = np.array([[1.0, 0.0], [1.0, 1.0]])
    effects = fit_effects(design, np.array([1000.0, 1000.0]), np.array([100.0, 500.0]), 0.0)
    assert np.allclose(np.exp(effects), [1 / 9, 9])


def test_rows_that_are_all_alike_give_nothing(spark):
    polls = spark.createDataFrame([(1, "OPEN", 9, 3, 0)], "number BIGINT, status STRING, bike_stands INT, available_bikes INT, download_date BIGINT")
    elevated = spark.createDataFrame([], "number BIGINT")
    assert factor_odds(polls, elevated).count() == 0
    assert factor_odds(polls.where("false"), elevated).count() == 0
