"""The scheduled refresh can run again and again, also after a run that stopped (inputs from the small tables)."""

import pytest
from pyspark.sql import functions as F

from dockwatch import jobs
from dockwatch.plans import episodes as E
from dockwatch.plans import refresh as RF
from dockwatch.session import fresh_dir
from tests.oracle import data_dir


def _sorted(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def inputs(spark):
    jobs.use_utc(spark)
    return [jobs.table(spark, data_dir("sf0.001"), name) for name in ("station_polls", "archive_files", "station_registry", "elevated_stations")]


def test_repeated_runs_equal_one_run_over_everything(spark, inputs, monkeypatch):
    polls, files, *lists = inputs
    base, once = fresh_dir(spark, "refresh-test"), fresh_dir(spark, "refresh-test")
    first = files.orderBy("path").limit(3)
    summary = RF.refresh(spark, polls, first, *lists, base)
    before = _sorted(summary)
    assert before == _sorted(RF.refresh(spark, polls, first, *lists, base))

    def stop(*_):
        raise RuntimeError("stopped")

    # A run that fails midway leaves the last complete version in place.
    with monkeypatch.context() as broken:
        broken.setattr(RF.R, "outage_by_hour", stop)
        with pytest.raises(RuntimeError):
            RF.refresh(spark, polls, files, *lists, base)
    assert before == _sorted(RF.latest_summary(spark, base).drop("run", "version"))

    again, whole = RF.refresh(spark, polls, files, *lists, base), RF.refresh(spark, polls, files, *lists, once)
    assert _sorted(again) == _sorted(whole) and len(before) == 20
    for name in ("observations", "outage_episodes", "station_outage_totals", "top_outage_stations"):
        assert _sorted(RF.refreshed_table(spark, base, name)) == _sorted(RF.refreshed_table(spark, once, name)), name


def test_tables_equal_direct_builds(spark, inputs):
    base = fresh_dir(spark, "refresh-test")
    rows = {r.output: r for r in RF.refresh(spark, *inputs, base).collect()}
    stored = RF.refreshed_table(spark, base, "observations")
    assert rows["observations"].rows == stored.count() > inputs[0].count()
    assert {r.latest_poll_ts for r in rows.values()} == {stored.agg(F.max(F.timestamp_seconds("download_date"))).first()[0]}
    known = stored.where("number is not null and download_date is not null")
    totals = RF.refreshed_table(spark, base, "station_outage_totals")
    assert _sorted(totals) == _sorted(E.station_outage_totals(known).select(*totals.columns))
