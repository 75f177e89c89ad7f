"""Run detection against a plain ordered scan, with fine buckets and split hot keys."""

import random

import pytest
from pyspark.sql import functions as F

from dockwatch.operators.runs import RunSpec, detect_runs


def brute(rows):
    out, by_key = {}, {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1] is None, r[1] or 0, r[2], r[3] is None, r[3] or 0))
        seq, prev = 0, 0
        for r in rs:
            e = 1 if r[3] == 0 else 0
            if e and not prev:
                seq += 1
                out[(k, seq)] = 0
            if e:
                out[(k, seq)] += 1
            prev = e
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_runs_equal_ordered_scan(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for key in range(6):
        n = 400 if key == 0 else rnd.randint(0, 60)
        for i in range(n):
            t = rnd.randint(0, 5 * 86_400) * 1000 if rnd.random() > 0.05 else None
            bikes = rnd.choice([0, 0, 0, 1, 2, None])
            rows.append((key, t, 1_000_000 + i, bikes))
    df = spark.createDataFrame(rows, "k BIGINT, t BIGINT, d BIGINT, v INT")
    want = brute(rows)
    for spec in (RunSpec("k", ("t", "d", "v"), (1, 1000)),
                 RunSpec("k", ("t", "d", "v"), (1, 1000), bucket_ms=3_600_000, max_bucket_rows=7)):
        runs = detect_runs(df, spec, F.col("v") == 0).runs()
        got = {(r.k, r.run_seq): r.run_rows for r in runs.collect()}
        assert got == want


def test_labels_cross_buckets(spark):
    rows = [(1, i * 3_600_000, i, 0 if i not in (5, 17) else 3) for i in range(30)]
    df = spark.createDataFrame(rows, "k BIGINT, t BIGINT, d BIGINT, v INT")
    spec = RunSpec("k", ("t", "d"), (1, 1000), bucket_ms=4 * 3_600_000)
    lab = detect_runs(df, spec, F.col("v") == 0, split_hot=False).labelled().orderBy("t").collect()
    assert [r.streak for r in lab][:8] == [1, 2, 3, 4, 5, 0, 1, 2]
    assert [r.run_seq for r in lab][-1] == 3 and sum(r.is_start for r in lab) == 3


def test_crowded_days_are_split_whatever_else_the_table_holds(spark):
    # 150 large stations on one day each, and one row far away in time.
    day = 86_400_000
    rows = [(k, 20_000 * day + i * 900_000, i, 0) for k in range(150) for i in range(90)] + [(0, 0, 0, 1), (0, None, 0, 1)]
    df = spark.createDataFrame(rows, "k BIGINT, t BIGINT, d BIGINT, v INT")
    spec = RunSpec("k", ("t", "d"), (1, 1000), max_bucket_rows=30)
    runs = detect_runs(df, spec, F.col("v") == 0)
    assert runs.rows.groupBy("k", "_b").count().agg(F.max("count")).first()[0] <= 35
    assert {r.run_rows for r in runs.runs().collect()} == {90}
