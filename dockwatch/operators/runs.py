"""Run detection ("gaps and islands") over keyed time series, safe under skew.

A *run* is a maximal stretch of consecutive rows of one key, in a stated
order, on which a condition holds; a null condition breaks a run.  Outage
episodes are runs of ``available_bikes = 0`` per station, ordered by report
time.

A plain ``Window.partitionBy(key)`` would put every row of a key into one
task, and a single hub station may hold a large share of all rows.  Instead
each key's series is cut into *time buckets* that follow the sort order:

1. Rows are bucketed by the first order column (a time), one day each.  A
   key's day that holds too many rows is split into equal parts; a count per
   key and day finds such days, however many there are.
2. One window per ``(key, bucket)`` finds runs inside each bucket.  This is
   the only exchange of the full rows.
3. A summary row per bucket (row count, local starts, first and last flag,
   trailing run length) goes through a second, tiny window per key that
   works out what each bucket inherits from the one before it: whether a
   run is open at its start, how long it already is, and how many runs came
   before.
4. Runs are stitched: per-bucket pieces of a run get the same global
   sequence number and are summed.

The result equals a single ordered scan per key.  Everything after step 2
runs on collapsed data (one row per bucket or per run piece).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.session import dealt, materialize, sized_broadcast

DAY_MS = 86_400_000
# Buckets of rows whose first order column is null come after all others.
_NULL_BUCKET_BASE = 1 << 61
# Parts that one bucket width of a key may be split into.
_MOST_PARTS = 1 << 20


@dataclass(frozen=True)
class RunSpec:
    """How to order and bucket a keyed series.

    ``order`` lists the sort columns, ascending with nulls last; the first
    one or two must be times.  ``to_ms`` gives, for each of the first two
    order columns, the factor that turns it into milliseconds (1 for epoch
    milliseconds, 1000 for epoch seconds).  Rows with a null first column
    sort after the others, ordered by the second.
    """

    key: str
    order: tuple[str, ...]
    to_ms: tuple[int, ...]
    bucket_ms: int = DAY_MS
    max_bucket_rows: int = 250_000


# Rows tied on both times should be exact repeats; when a load breaks that,
# these columns make the order, and so every run, deterministic.
TIE_BREAKERS = ("available_bikes", "bike_stands", "available_bike_stands")

# Open observations of a station in report order: last_update (ms, nulls
# last), then download_date (s).
STATION_REPORT_ORDER = RunSpec("number", ("last_update", "download_date", *TIE_BREAKERS), (1, 1000))
# All observations of a station in poll order: download_date, then last_update.
STATION_POLL_ORDER = RunSpec("number", ("download_date", "last_update", *TIE_BREAKERS), (1000, 1))


def _order_cols(spec: RunSpec) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in spec.order]


def _time_ms(spec: RunSpec, i: int) -> Column:
    return F.col(spec.order[i]).cast("long") * F.lit(spec.to_ms[i])


def _bucket_time(spec: RunSpec) -> Column:
    """The time in milliseconds that places a row: its first order column, else its second."""
    return F.coalesce(*[_time_ms(spec, i) for i in range(min(2, len(spec.order)))], F.lit(0))


def crowded_days(df: DataFrame, spec: RunSpec) -> DataFrame:
    """(key, ``_day``, ``_parts``) for each bucket width of a key with more than ``max_bucket_rows`` rows."""
    counts = df.groupBy(spec.key, F.floor(_bucket_time(spec) / spec.bucket_ms).alias("_day")).agg(F.count("*").alias("_n"))
    parts = F.least(F.ceil(F.col("_n") / spec.max_bucket_rows), F.lit(_MOST_PARTS))
    return materialize(counts.where(F.col("_n") > spec.max_bucket_rows).select(spec.key, "_day", parts.alias("_parts")))


def _with_bucket(df: DataFrame, spec: RunSpec, split_hot: bool, crowded: DataFrame | None = None) -> DataFrame:
    """Add ``_b``, a bucket number that follows the order; rows without a first time come after all others."""
    if crowded is None and split_hot:
        crowded = crowded_days(df, spec)
    time = _bucket_time(spec)
    df = df.withColumn("_day", F.floor(time / spec.bucket_ms))
    parts = F.lit(1)
    if crowded is not None:
        crowded = crowded.withColumnRenamed(spec.key, "_hot_key").withColumnRenamed("_day", "_hot_day")
        df = df.join(sized_broadcast(crowded), (F.col(spec.key) == F.col("_hot_key")) & (F.col("_day") == F.col("_hot_day")), "left")
        parts = F.coalesce("_parts", F.lit(1))
    part = F.floor((time - F.col("_day") * spec.bucket_ms) * parts / spec.bucket_ms)
    late = F.when(F.col(spec.order[0]).isNull(), _NULL_BUCKET_BASE).otherwise(0)
    return df.withColumn("_b", (late + F.col("_day") * _MOST_PARTS + part).cast("long")).drop("_day", "_hot_key", "_hot_day", "_parts")


def bucket_day(bucket: str = "_b") -> Column:
    """The day number of a bucket that is one day wide or a part of one."""
    b = F.col(bucket)
    b = F.when(b > _NULL_BUCKET_BASE // 2, b - _NULL_BUCKET_BASE).otherwise(b)
    return F.shiftright(b, _MOST_PARTS.bit_length() - 1)


@dataclass
class Runs:
    """Runs of one condition, as local labels inside each bucket.

    ``rows`` holds every input row with ``_b`` (its bucket), ``_e`` (1 inside
    a run), ``_start`` (first row of a run inside its bucket), ``_seq`` (runs
    started so far in the bucket) and ``_streak`` (position in the run within
    the bucket).  The global labels come from a per-bucket carry table built
    from the run pieces, so the full rows are shuffled once.
    """

    spec: RunSpec
    rows: DataFrame
    # Folder for the written piece table; by default a new one under the checkpoint root.
    scratch: str | None = None
    _saved: dict = field(default_factory=dict)

    def _groups(self, first: Sequence[str] = ()) -> DataFrame:
        """One row per key, bucket and local sequence: a run piece plus the
        stocked rows that follow it (sequence 0 holds rows before any run).

        Both the carry table and the pieces read this table, and Spark does
        not share the full-row shuffle between two such branches, so it is
        written once to the checkpoint folder.  It is far smaller than the
        input: one row per run piece or bucket.
        """
        first = tuple(first)
        for have, df in self._saved.items():
            if have != "rows" and set(first) <= set(have):
                return df
        aggs = [F.count(F.lit(1)).alias("_n"), F.sum("_e").alias("_ne")]
        aggs += [F.max(F.when(F.col("_start") == 1, F.col(c))).alias(c) for c in first]
        grouped = self.rows.groupBy(self.spec.key, "_b", "_seq").agg(*aggs)
        if self.scratch is None:
            df = materialize(grouped)
        else:
            path = f"{self.scratch.rstrip('/')}/run_pieces-{len(self._saved)}"
            grouped.write.mode("overwrite").parquet(path)
            df = grouped.sparkSession.read.parquet(path)
        self._saved[first] = df
        return df

    def _buckets(self, groups: DataFrame) -> DataFrame:
        """Carry state per bucket: ``_cont`` (the bucket opens inside a run
        from earlier buckets), ``_offset`` (runs started before the bucket),
        ``_carry`` (length of the carried run) and ``_last`` (last row in a run).
        """
        k = self.spec.key
        b = groups.groupBy(k, "_b").agg(
            F.sum("_n").alias("_n"), F.max("_seq").alias("_starts"), F.min("_seq").alias("_min_seq"),
            F.max_by("_n", F.col("_seq")).alias("_ln"), F.max_by("_ne", F.col("_seq")).alias("_lne"))
        last = ((F.col("_starts") >= 1) & (F.col("_lne") == F.col("_ln"))).cast("int")
        b = (b.withColumn("_first", (F.col("_min_seq") >= 1).cast("int"))
             .withColumn("_last", last)
             .withColumn("_trail", F.when(F.col("_last") == 1, F.col("_ln")).otherwise(F.lit(0))))
        wb = Window.partitionBy(k).orderBy("_b")
        wbr = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        not_all = F.col("_trail") < F.col("_n")
        return (b.withColumn("_cum", F.sum("_n").over(wbr))
                .withColumn("_run_from", F.coalesce(
                    F.last(F.when(not_all, F.col("_cum") - F.col("_trail")), ignorenulls=True).over(wbr), F.lit(0)))
                .withColumn("_open", F.col("_cum") - F.col("_run_from"))
                .withColumn("_cont", F.when((F.col("_first") == 1) & (F.lag("_last", 1).over(wb) == 1), 1)
                            .otherwise(0))
                .withColumn("_true", F.col("_starts") - F.col("_cont"))
                .withColumn("_offset", F.coalesce(F.sum("_true").over(wbr) - F.col("_true"), F.lit(0)))
                .withColumn("_carry", F.coalesce(F.lag("_open", 1).over(wb), F.lit(0)))
                .select(k, "_b", "_last", "_cont", "_offset", "_carry"))

    def labelled(self) -> DataFrame:
        """Every input row with its global run labels.

        Adds ``is_in_run`` (0/1), ``streak`` (position in its run, 0 outside),
        ``is_start`` (0/1) and ``run_seq`` (runs started at or before the row
        in its key, so 0 before the first and carried over later rows).
        """
        # Every row is needed twice (for the carry table and for the labels),
        # so the bucketed rows are written once rather than shuffled twice.
        if "rows" not in self._saved:
            self.rows = materialize(self.rows)
            self._saved.clear()
            self._saved["rows"] = None
        carry = self._buckets(self._groups()).drop("_last")
        j = dealt(self.rows, self.spec.key, "_b").join(carry, [self.spec.key, "_b"])
        first_piece = (F.col("_cont") == 1) & (F.col("_seq") == 1)
        out = (j.withColumn("is_in_run", F.col("_e").cast("int"))
               .withColumn("streak", (F.col("_streak") + F.when(first_piece & (F.col("_e") == 1), F.col("_carry"))
                                      .otherwise(F.lit(0))).cast("long"))
               .withColumn("is_start", F.when((F.col("_start") == 1) & ~first_piece, 1).otherwise(0).cast("int"))
               .withColumn("run_seq", (F.col("_offset") + F.col("_seq") - F.col("_cont")).cast("long")))
        return out.drop("_e", "_start", "_seq", "_streak", "_b", "_cont", "_offset", "_carry")

    def runs(self, first: Sequence[str] = ()) -> DataFrame:
        """One row per run: ``key, run_seq, run_rows`` and first-row columns.

        ``first`` names columns whose value on the run's first row is
        reported (numeric columns keep the aggregation hash-based).
        """
        return self.runs_from_groups(self._groups(first), first)

    def pieces(self, first: Sequence[str] = ()) -> DataFrame:
        """The per-bucket run pieces (``key, _b, _seq, _n, _ne`` and first-row
        columns): the state from which runs can be rebuilt and extended."""
        return self._groups(first)

    def runs_from_groups(self, groups: DataFrame, first: Sequence[str] = ()) -> DataFrame:
        """Stitch per-bucket pieces (see :meth:`pieces`) into whole runs."""
        k = self.spec.key
        carry = self._buckets(groups).drop("_last")
        pieces = groups.where(F.col("_seq") >= 1).join(carry, [k, "_b"])
        is_first = ~((F.col("_cont") == 1) & (F.col("_seq") == 1))
        pieces = pieces.withColumn("run_seq", (F.col("_offset") + F.col("_seq") - F.col("_cont")).cast("long"))
        out_aggs = [F.sum("_ne").cast("long").alias("run_rows")]
        out_aggs += [F.max(F.when(is_first, F.col(c))).alias(c) for c in first]
        return pieces.groupBy(k, "run_seq").agg(*out_aggs)

    def key_end(self) -> DataFrame:
        """Per key: whether its last row is inside a run (``ends_in_run``)."""
        k = self.spec.key
        b = self._buckets(self._groups())
        last = b.groupBy(k).agg(F.max_by("_last", F.col("_b")).alias("_last"))
        return last.select(k, F.col("_last").cast("int").alias("ends_in_run"))


def detect_runs(df: DataFrame, spec: RunSpec, condition: Column, split_hot: bool = True,
                crowded: DataFrame | None = None) -> Runs:
    """Find runs of ``condition`` per ``spec.key`` in ``spec.order``.

    ``condition`` is a boolean column; null counts as false and ends a run.
    Rows equal on every order column are taken in an arbitrary order, so
    they should be exact repeats.  ``crowded`` (see :func:`crowded_days`) fixes
    the buckets, for runs that must line up with an earlier computation.
    """
    k = spec.key
    base = df.withColumn("_e", F.when(condition, 1).otherwise(0))
    base = dealt(_with_bucket(base, spec, split_hot, crowded), k, "_b")
    w = Window.partitionBy(k, "_b").orderBy(*_order_cols(spec))
    wr = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (base
            .withColumn("_prev", F.lag("_e", 1).over(w))
            .withColumn("_start", F.when((F.col("_e") == 1) & (F.coalesce(F.col("_prev"), F.lit(0)) == 0), 1)
                        .otherwise(0))
            .withColumn("_seq", F.sum("_start").over(wr))
            .withColumn("_c", F.sum("_e").over(wr))
            .withColumn("_streak", F.col("_c") - F.coalesce(F.max(F.when(F.col("_e") == 0, F.col("_c"))).over(wr),
                                                            F.lit(0)))
            .drop("_prev", "_c"))
    return Runs(spec, rows)
