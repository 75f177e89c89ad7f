import datetime as dt

from pyspark.sql import functions as F

from dockwatch.functions import decimal_comma, epoch_millis, epoch_seconds, split_position, weekday_name
from dockwatch.operators.ntile import ntile
from dockwatch.sources.delimited import live_positions


def test_epochs(spark):
    r = spark.range(1).select(epoch_seconds(F.lit(1352068320)).alias("a"),
                              epoch_millis(F.lit(1483138740500)).alias("b")).first()
    assert r.a == dt.datetime(2012, 11, 4, 22, 32)
    assert r.b == dt.datetime(2016, 12, 30, 22, 59, 0, 500000)


def test_positions_and_decimals(spark):
    df = spark.createDataFrame([("48.85, 2.35", "1,5"), ("bad", "x"), ("48,85, 2,35", None), ("48.8172253,2.3749565", " 2,0 ")],
                               "p STRING, d STRING")
    lat, lng = split_position("p")
    got = df.select(lat.alias("lat"), lng.alias("lng"), decimal_comma("d").alias("d")).collect()
    assert [tuple(r) for r in got] == [(48.85, 2.35, 1.5), (None, None, None), (None, None, None),
                                       (48.8172253, 2.3749565, 2.0)]


def test_live_positions_time(spark):
    df = spark.createDataFrame([(1, "48.1, 2.2", "OPEN", 10, 2, "2026-03-05T09:43:00+01:00")],
                               "number BIGINT, position STRING, status STRING, bike_stands INT, "
                               "available_bikes INT, last_update STRING")
    r = live_positions(df).first()
    assert r.last_update_ts == dt.datetime(2026, 3, 5, 8, 43)


def test_weekday_name(spark):
    r = spark.range(1).select(weekday_name(epoch_seconds(F.lit(1483138800))).alias("w")).first()
    assert r.w == "vendredi"


def test_ntile_matches_sql(spark):
    rows = [(c, i) for i, c in enumerate([5, 5, 1, 3, None, 3, 3, 9, 1, 1, 2])]
    df = spark.createDataFrame(rows, "c INT, id BIGINT")
    got = {r.id: r.t for r in ntile(df, 4, "c", "id", out="t").collect()}
    df.createOrReplaceTempView("nt")
    want = {r.id: r.t for r in spark.sql(
        "SELECT id, ntile(4) OVER (ORDER BY c ASC NULLS LAST, id) AS t FROM nt").collect()}
    assert got == want
    six = spark.createDataFrame([(1, i) for i in range(6)], "c INT, id BIGINT")
    assert [r.t for r in ntile(six, 4, "c", "id", out="t").orderBy("id").collect()] == [1, 1, 2, 2, 3, 4]
