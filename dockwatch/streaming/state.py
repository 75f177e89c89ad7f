"""Stream sources and result tables shared by the streaming jobs.

Small results (one row per station) are kept as *versioned* Parquet tables:
micro-batch ``e`` writes version ``e`` in full and readers take the highest
version.  Results that grow with the data are *partitioned* tables: a
micro-batch rewrites only the partitions it touched, each from everything
known about it, so the work and the storage of a batch follow its own size,
not the table's.  Both writes are idempotent, so a batch replayed after a
restart (Structured Streaming replays the last uncommitted batch) leaves
the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockwatch.session import read_if_present, remove_own_folder

POLL_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("bike_stands", T.IntegerType()), T.StructField("available_bikes", T.IntegerType()),
    T.StructField("available_bike_stands", T.IntegerType()), T.StructField("download_date", T.LongType()),
    T.StructField("last_update", T.LongType()), T.StructField("contract_name", T.StringType()),
])


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` (a folder, a glob, or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in path for ch in "*?[{"):
        return reader.parquet(path)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())


class VersionedTable:
    """A result table rewritten in full by each micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/version={version}")

    def latest(self) -> DataFrame | None:
        t = read_if_present(self.spark, self.path, None)
        if t is None:
            return None
        top = t.agg(F.max("version")).scalar()
        return t.where(F.col("version") == top).drop("version")


class PartitionedResult:
    """A result table partitioned by ``_part`` whose partitions are replaced whole.

    ``replace`` takes the complete new content of some partitions and
    overwrites just those (dynamic partition overwrite); every other
    partition keeps its files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table(self) -> DataFrame | None:
        """The whole table with its ``_part`` column, or None before the first write."""
        return read_if_present(self.spark, self.path, None)

    def latest(self) -> DataFrame | None:
        t = self.table()
        return None if t is None else t.drop("_part")

    def replace(self, parts: DataFrame) -> None:
        # One file per partition and write, however many tasks made the rows.
        (parts.repartition("_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_part").parquet(self.path))

    def replace_through(self, parts: DataFrame, staging: str) -> None:
        """Like :meth:`replace`, for rows that are read from this table itself.

        They are written to ``staging`` first, a folder of this batch that is
        removed once the table holds them. A batch that was stopped while it
        replaced partitions finds its rows complete there and only puts them in place.
        """
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{staging}/_SUCCESS")
        if not done.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(done):
            parts.write.mode("overwrite").parquet(staging)
        self.replace(self.spark.read.parquet(staging))
        remove_own_folder(self.spark, staging)

    def merge(self, updated: DataFrame, keys: list[str], staging: str, parts: list | None = None) -> None:
        """Replace the rows of ``updated`` (matched on ``keys``), keeping the rest of their partitions.

        ``parts`` may name those partitions, so that no other is read.
        """
        old = self.table()
        if old is None:  # nothing to keep: the rows go straight in
            self.replace(updated)
            return
        touched = (old.join(updated.select("_part").distinct(), "_part", "left_semi") if parts is None
                   else old.where(F.col("_part").isin(parts)))
        self.replace_through(touched.join(updated.select(*keys), keys, "left_anti").unionByName(updated), staging)


class EpochStore:
    """Raw rows of a stream, one folder per micro-batch (idempotent on replay).

    Inside a batch folder rows are partitioned by ``_part``, a function of
    the key the stream's report is recomputed by, so reading the rows of a
    few touched keys prunes every other partition.
    """

    def __init__(self, spark: SparkSession, path: str, part):
        self.spark = spark
        self.path = path.rstrip("/")
        self.part = part

    def add(self, df: DataFrame, epoch: int) -> None:
        # Rows are clustered by partition first, so a batch writes one file per
        # partition rather than one per task and partition.
        rows = df.withColumn("_part", self.part())
        self.schema = rows.schema  # a batch without rows leaves no file to read it from
        rows.repartition("_part").write.mode("overwrite").partitionBy("_part").parquet(f"{self.path}/epoch={epoch}")

    def batch(self, epoch: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/epoch={epoch}")

    def touched_parts(self, epoch: int) -> list:
        """The ``_part`` values of one batch: at most the bucket count, or the days the batch covers."""
        return [r[0] for r in self.batch(epoch).select("_part").distinct().collect()]

    def rows_in(self, parts: list) -> DataFrame:
        """Every stored row of the given partitions, from all batches, ``_part`` kept."""
        return self.spark.read.parquet(self.path).where(F.col("_part").isin(parts)).drop("epoch")

    def rows_before(self, epoch: int) -> DataFrame:
        """Every row stored by earlier batches, ``_part`` kept."""
        return self.spark.read.parquet(self.path).where(F.col("epoch") < epoch).drop("epoch")


def run_to_end(df: DataFrame, checkpoint: str, batch: Callable[[DataFrame, int], None] | None = None,
               mode: str = "append", sink_path: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; progress lives in ``checkpoint``.

    With ``batch`` each micro-batch goes to that function; otherwise rows go
    to a Parquet file sink at ``sink_path`` (exactly once through its log).
    """
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch is not None:
        q = w.foreachBatch(batch).start()
    else:
        q = w.format("parquet").option("path", sink_path).start()
    q.awaitTermination()
    return q
