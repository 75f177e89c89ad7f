"""Stored observation tables: append, create, scan, merge and CSV export.

Tables are Parquet folders.  Observations are partitioned by the UTC month
of their poll, so a merge rewrites only the months its batch touches, and a
report over a period prunes the others.

Months are replaced in place. Their new content is complete in a folder of its own
first, and a note names that folder until the table holds it. If a run is
stopped in between, months can be missing until the next append, merge or
cleaning, which finishes the replacement before anything else, as
``finish_replacement`` does on its own. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from dockwatch.plans.observations import OBSERVATION_COLUMNS
from dockwatch.session import materialize, read_if_present, remove_own_folder

# Text stays as it is: no trimming, and quotes inside quotes are doubled.
CSV_AS_IS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

IDENTITY = ("number", "download_date", "last_update")
# Parts that each partition of a table is dealt in, so that several tasks can write it.
_PARTS = 16
# Up to so many shuffle partitions, Spark's tasks write each row to its partition's file at once instead of sorting all their rows in memory.
_UNSORTED_SHUFFLE = 200


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month``: first day of the UTC month of ``download_date`` (null stays null)."""
    return df.withColumn("month", F.trunc(F.to_date(F.timestamp_seconds("download_date")), "month"))


def _writer(df: DataFrame, by: Sequence[str]) -> DataFrameWriter:
    """A writer partitioned by ``by``, which sorts each task's rows.

    Spark evens out the tasks first, since a scan's can hold many millions of
    rows, and a small batch gives few files. It splits large partitions of
    this exchange, so a large table needs no more of them.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(_PARTS))
    partitions = min(_UNSORTED_SHUFFLE, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.withColumn("_part", part).hint("rebalance", partitions, *by, "_part").drop("_part").write.partitionBy(*by)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ("month",)) -> None:
    """Append rows, creating the table on first write; duplicates stay.

    The first write fixes the columns and their types. Later batches are
    aligned by name, and a column that a batch lacks is null in its rows.
    """
    finish_replacement(df.sparkSession, path)
    stored = read_if_present(df.sparkSession, path, None)
    if stored is not None:
        df = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in stored.schema.fields])
    _writer(df, partition_by).mode("append").parquet(path)


def append_new(df: DataFrame, path: str) -> DataFrame:
    """Append the rows that the table at ``path`` does not hold yet, null equal to null; return the whole table."""
    spark, rows = df.sparkSession, df
    stored = read_if_present(spark, path, None)
    if stored is not None:
        rows = df.join(stored, reduce(lambda a, b: a & b, [df[c].eqNullSafe(stored[c]) for c in df.columns]), "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_table(df: DataFrame, path: str) -> None:
    """Store a new table; fails if one already exists at ``path``."""
    df.write.mode("errorifexists").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole stored table."""
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Comma-separated part files with one header each; nulls are empty fields, empty text is a quoted one."""
    df.write.mode("errorifexists").options(**CSV_AS_IS, nullValue="", emptyValue='""').csv(path)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read back an exported observation table with its types."""
    schema = ("number BIGINT, status STRING, bike_stands INT, available_bikes INT, available_bike_stands INT, "
              "download_date BIGINT, last_update BIGINT")
    # Spark tells a quoted empty field from a bare one only if the value for null cannot occur in the text.
    rows = spark.read.options(**CSV_AS_IS, multiLine=True, nullValue="\0", emptyValue="").schema(schema).csv(path)
    return rows


def union_all(frames: Sequence[DataFrame], fill: bool = True) -> DataFrame:
    """Union by column name; with ``fill`` missing columns become null, else they are an error."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=fill), frames)


def merge_observations(stored: DataFrame, batch: DataFrame, keys: Sequence[str] = IDENTITY) -> DataFrame:
    """Stored rows whose identity the batch lacks, plus one batch row per identity.

    Identity compares null equal to null.  Re-running with the same batch
    gives the same table.
    """
    cols = list(OBSERVATION_COLUMNS)
    b = batch.select(*cols).dropDuplicates(list(keys))
    s = stored.select(*cols).dropDuplicates(list(keys))
    cond = reduce(lambda a, c: a & c, [s[k].eqNullSafe(b[k]) for k in keys])
    kept = s.join(b, cond, "left_anti")
    return kept.unionByName(b)


def upsert_observations(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge ``batch`` into the month-partitioned table at ``path`` in place.

    Only the months the batch touches are read and rewritten; every other
    month's files stay as they were.
    """
    finish_replacement(spark, path)
    batch = materialize(with_month(batch.select(*OBSERVATION_COLUMNS)))
    months = [row.month for row in batch.select("month").distinct().collect()]
    touched = F.col("month").isin([m for m in months if m is not None])
    if None in months:
        touched = touched | F.col("month").isNull()
    _replace_months(with_month(merge_observations(spark.read.parquet(path).where(touched), batch)), path)


def keep_unique(spark: SparkSession, path: str) -> None:
    """Replace the month-partitioned table at ``path`` by its distinct rows, null equal to null."""
    finish_replacement(spark, path)
    _replace_months(spark.read.parquet(path).distinct(), path)


def _aside(path: str, name: str) -> str:
    """A folder inside the table at ``path`` that its readers pass over, as the name begins with an underscore."""
    return f"{path.rstrip('/')}/_replacing/{name}"


def _note(spark: SparkSession, path: str, staged: str | None) -> None:
    """Write down the folder whose months are to replace those of the table at ``path``, or that there is none."""
    spark.range(1).select(F.lit(staged).cast("string").alias("staged")).coalesce(1).write.mode("overwrite").parquet(_aside(path, "note"))


def _replace_months(rows: DataFrame, path: str) -> None:
    """Put ``rows``, the whole new content of some months, in place of what the table at ``path`` has there."""
    spark, staged = rows.sparkSession, _aside(path, uuid.uuid4().hex)
    _writer(rows, ["month"]).parquet(staged)
    if read_if_present(spark, f"{staged}/month=*", None) is None:  # no rows, so no month to replace
        return
    _note(spark, path, staged)
    finish_replacement(spark, path)
    remove_own_folder(spark, staged)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Finish replacing months of the table at ``path`` if a run was stopped while doing so."""
    note = read_if_present(spark, _aside(path, "note"), "staged STRING").first()
    if note is None or note.staged is None:
        return
    _writer(spark.read.parquet(note.staged), ["month"]).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    _note(spark, path, None)


# DuckDB statement of a whole scan of the stored polls.
TABLE_SCAN_SQL = "SELECT * FROM station_polls"

# DuckDB statement of the exported observations as read back: the seven stored fields.
CSV_EXPORT_SQL = "SELECT " + ", ".join(OBSERVATION_COLUMNS) + " FROM station_polls"
