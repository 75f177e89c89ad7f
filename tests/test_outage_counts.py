"""Stored outage counts after changes equal a full count."""

from dockwatch import jobs
from dockwatch.plans.outage_counts import OutageCounts, added, address_postcodes
from tests.oracle import data_dir

POLLS = "number BIGINT, download_date BIGINT, available_bikes INT"
CODES = "number BIGINT, postal_code STRING"


def _rows(counts):
    return sorted((tuple(r) for r in counts.latest().collect()), key=str)


def test_moves_and_removals_reach_every_subtotal(spark, tmp_path):
    counts = OutageCounts(spark, str(tmp_path))
    codes = spark.createDataFrame([(1, "A"), (2, "A")], CODES)
    polls = [(1, 10, 0), (1, 10, 0), (2, 10, 0), (2, 90_000, 0), (3, None, 0), (3, 10, 4)]
    counts.apply(added(spark.createDataFrame(polls, POLLS)), codes, 0)
    assert _rows(counts) == sorted([("A", 1, 0, 2, 1), ("A", 2, 0, 2, 2), (None, 3, 0, 1, 0), ("A", None, 1, 4, 2),
                                    (None, None, 1, 1, 0), (None, None, 2, 5, 2)], key=str)
    counts.apply(spark.createDataFrame([(1, 10, -1), (3, None, -1)], "number BIGINT, download_date BIGINT, n INT"), codes, 1)
    counts.move(spark.createDataFrame([(2, "B"), (9, "B")], CODES), 2)
    moved = sorted([("A", 1, 0, 1, 1), ("B", 2, 0, 2, 2), ("A", None, 1, 1, 1), ("B", None, 1, 2, 2), (None, None, 2, 3, 2)],
                   key=str)
    assert _rows(counts) == moved
    counts.move(spark.createDataFrame([(2, "B"), (9, "B")], CODES), 2)  # the same batch again
    assert _rows(counts) == moved
    counts.move(spark.createDataFrame([(2, "B")], CODES), 3)  # nothing left to move
    assert _rows(counts) == moved


def test_only_the_days_of_a_batch_are_rewritten(spark, tmp_path):
    counts = OutageCounts(spark, str(tmp_path))
    codes = spark.createDataFrame([(1, "A")], CODES)
    counts.apply(added(spark.createDataFrame([(1, day * 86_400, 0) for day in range(4)], POLLS)), codes, 0)
    before = {f.parent.name: f.name for f in (tmp_path / "days").glob("*/*.parquet")}
    counts.apply(added(spark.createDataFrame([(1, 2 * 86_400 + 5, 0)], POLLS)), codes, 1)
    after = {f.parent.name: f.name for f in (tmp_path / "days").glob("*/*.parquet")}
    assert {day for day in after if after[day] != before[day]} == {"_part=2"}


def test_running_the_corrections_again_changes_nothing(spark, tmp_path):
    first = sorted(map(str, jobs.outage_counts_corrected(spark, data_dir("odd"), str(tmp_path)).collect()))
    assert sorted(map(str, jobs.outage_counts_corrected(spark, data_dir("odd"), str(tmp_path)).collect())) == first


def test_postal_code_is_the_last_number_of_five_digits(spark):
    live = spark.createDataFrame([(1, "12345 Rue 7 - 75012 PARIS 123456"), (2, "no code 1234"), (3, None)],
                                 "number BIGINT, address STRING")
    assert [tuple(r) for r in address_postcodes(live).collect()] == [(1, "75012")]
