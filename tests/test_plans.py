"""Shape of the physical plans: how rows move, and that analyses stay in the JVM."""

import re

from pyspark.sql import functions as F

from dockwatch import jobs
from dockwatch.operators.runs import STATION_REPORT_ORDER, detect_runs
from dockwatch.plans import distributions as D
from tests.oracle import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_detection_windows_are_bucketed(spark):
    polls = jobs.table(spark, data_dir("sf0.001"), "station_polls").where("status = 'OPEN'")
    rows = detect_runs(polls, STATION_REPORT_ORDER, F.col("available_bikes") == 0).rows
    plan = _plan(rows.groupBy("number", "_b", "_seq").count())
    windows = re.findall(r"Window \[.*?windowspecdefinition\(([^,]+), ([^,]+),", plan)
    assert windows and all(b.startswith("_b") for _, b in windows)
    full_row_exchanges = [m for m in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan) if "_b" in m]
    assert len(full_row_exchanges) == 1


def test_analyses_run_without_python(spark):
    folder = data_dir("sf0.001")
    for df in (jobs.episode_minutes(spark, folder), jobs.density_by_postcode(spark, folder),
               jobs.capacity_summary(spark, folder), jobs.empty_by_postcode_station(spark, folder)):
        df.collect()
        assert not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas", _plan(df))


def test_ntile_has_no_single_partition_sort_of_rows(spark):
    folder = data_dir("sf0.001")
    from dockwatch.plans import episodes as E
    from dockwatch.plans.stations import station_dimension
    polls = jobs.table(spark, folder, "station_polls")
    dim = station_dimension(jobs.table(spark, folder, "station_registry"),
                            jobs.table(spark, folder, "elevated_stations"))
    plan = E.outage_episodes(polls, dim)._jdf.queryExecution().executedPlan().toString()
    # Only the counts per capacity and the running offsets may meet in one task, never the episodes.
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert "ntile" not in plan.lower() and len(single) <= 2
    windows = [line for line in plan.splitlines() if "Window" in line and "row_number" in line]
    assert windows and all("[]" not in line.split("row_number")[1].split("windowspecdefinition")[0] for line in windows)


def test_approximate_reports_within_bounds(spark):
    folder = data_dir("sf0.01")
    polls = jobs.table(spark, folder, "station_polls")
    open_caps = sorted(r[0] for r in polls.where("status = 'OPEN' AND bike_stands IS NOT NULL")
                       .select("bike_stands").collect())
    n = len(open_caps)
    r = jobs.approx_capacity_quartiles(spark, folder).first()
    assert r["min"] == open_caps[0] and r["max"] == open_caps[-1]
    for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        target = -(-p * n // 1)
        ranks = [i + 1 for i, x in enumerate(open_caps) if x == v]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n
    exact = {row.day: row.c for row in polls.groupBy(F.to_date(F.timestamp_seconds("download_date")).alias("day"))
             .agg(F.count_distinct("number").alias("c")).collect()}
    for row in D.approx_distinct_stations_by_day(polls).collect():
        assert abs(row.stations - exact[row.day]) <= 0.05 * exact[row.day]


def test_episode_durations_match_first_rows_and_minutes(spark):
    folder = data_dir("odd")
    got = {r.episode_id: (r.number, r.episode_seq, r.bike_stands, r.duration_minutes)
           for r in jobs.episodes_with_duration(spark, folder).collect()}
    minutes = {r.episode_id: r.duration_minutes for r in jobs.episode_minutes(spark, folder).collect()}
    first = {(r.number, r.episode_seq): r.bike_stands for r in jobs.episode_first_row(spark, folder).collect()}
    assert set(got) == set(minutes)
    for eid, (number, seq, stands, mins) in got.items():
        assert mins == minutes[eid] and stands == first[(number, seq)]


def test_broadcast_only_below_the_size_bound(spark):
    from dockwatch.session import sized_broadcast

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(sized_broadcast(spark.range(3), max_bytes=100))
    assert not hinted(sized_broadcast(spark.range(10), max_bytes=100))
    text = spark.createDataFrame([("x" * 500,)], "t STRING")
    assert not hinted(sized_broadcast(text, max_bytes=400))


def test_single_operators_on_small_tables(spark, tmp_path):
    columns = "number LONG, status STRING, bike_stands INT, available_bikes INT, available_bike_stands INT, download_date LONG, last_update LONG, contract_name STRING"
    monday = 1_772_409_600  # 2026-03-02 00:00 UTC
    polls = [(2, "OPEN", 10, 0, 10, monday, 5, "A"), (1, "OPEN", 10, 3, 7, monday, None, "A"), (1, "OPEN", 20, None, None, monday, 9, "A"), (1, "CLOSED", 20, 0, 20, monday, 4, None)]
    spark.createDataFrame(polls, columns).write.parquet(str(tmp_path / "station_polls.parquet"))
    line = '[{"number":7,"status":"OPEN","bike_stands":4,"available_bikes":1,"available_bike_stands":3,"download_date":8,"last_update":9}]'
    spark.createDataFrame([("f", 1, line)], "file_name STRING, line_no LONG, line STRING").write.parquet(str(tmp_path / "archive_lines.parquet"))
    folder = str(tmp_path)

    assert [(r.number, r.last_update) for r in jobs.order_observations(spark, folder).collect()] == [(1, 4), (1, 9), (1, None), (2, 5)]
    flags = jobs.empty_flags(spark, folder)
    added = [c for c in flags.columns if c not in polls_columns(columns)]
    assert len(added) == 2
    assert {(r.available_bikes, r[added[0]], r[added[1]]) for r in flags.where("available_bikes is not null").collect()} == {(0, 1, 0), (3, 0, 1)}
    labels = jobs.label_columns(spark, folder).collect()
    assert sorted((r.station_label, r.empty_count, r.weekday_name) for r in labels) == [("1", 1, "lundi"), ("2", 1, "lundi")]
    filled, strict = jobs.union_fill(spark, folder), jobs.union_strict(spark, folder)
    assert set(filled.columns) == {*polls_columns(columns), "file_name", "line_no"} and set(strict.columns) == set(polls_columns(columns)) - {"contract_name"}
    loaded = filled.where("number = 7").first()
    assert (loaded.contract_name, loaded.file_name, loaded.bike_stands) == (None, "f", 4) and filled.count() == strict.count() == 5


def polls_columns(schema):
    return [field.split()[0] for field in schema.split(", ")]


def test_approximate_deciles_of_episode_minutes(spark):
    folder = data_dir("sf0.01")
    minutes = sorted(r.duration_minutes for r in jobs.episode_minutes(spark, folder).collect())
    rows = jobs.approx_episode_minutes_quantiles(spark, folder).orderBy("p").collect()
    assert [round(10 * r.p) for r in rows] == [*range(1, 10)] and {r.episodes for r in rows} == {len(minutes)}
    for r in rows:
        ranks = [k for k, value in enumerate(minutes, 1) if value == r.minutes]
        target = -(-r.p * len(minutes) // 1)
        assert min(abs(k - target) for k in ranks) <= 0.01 * len(minutes)


def test_rows_that_differ_only_in_the_network_name_count_for_stale_reports(spark):
    from dockwatch.plans.reports import stale_report_runs

    columns = "number LONG, status STRING, bike_stands INT, available_bikes INT, available_bike_stands INT, download_date LONG, last_update LONG, contract_name STRING"
    rows = [(1, "OPEN", 9, 1, 8, 100, 50, "A"), (1, "OPEN", 9, 1, 8, 100, 50, "B"), (1, "OPEN", 9, 1, 8, 100, 50, "B"), (1, "OPEN", 9, 1, 8, 200, 50, "A"),
            (2, "OPEN", 9, 1, 8, 100, 50, "A"), (2, "OPEN", 9, 1, 8, 100, 50, "A"), (2, "OPEN", 9, 1, 8, 200, 50, "A")]
    assert [tuple(r) for r in stale_report_runs(spark.createDataFrame(rows, columns)).collect()] == [(1, 100, 200, 3, 50)]
