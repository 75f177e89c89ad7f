"""Session-level helpers shared by the jobs.

Everything that needs durable scratch space (written tables, streaming
checkpoints, lineage cuts) lives under the folder that the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a private temporary folder, so tests run anywhere while a cluster job
never writes to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Above this size a dimension is joined by shuffle instead of broadcast.
BROADCAST_MAX_BYTES = 64 << 20
# Rows that one task sorts or groups at a time.
TASK_ROWS = 250_000
# Bytes of rows that a Python worker gets at a time.
BATCH_BYTES = 4 << 20


def use_utc(spark: SparkSession) -> None:
    """All times in the feed are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of about ``BATCH_BYTES``.

    Spark's own limit is a number of rows. So many texts can take hundreds of
    megabytes, which the executor and the worker both hold.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Reads the session's checkpoint folder (``spark.checkpoint.dir`` or one set
    with ``SparkContext.setCheckpointDir``).  When none is set, a local-mode
    session gets a fresh temporary folder; any other master must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="dockwatch-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/dockwatch/{name}-{uuid.uuid4().hex}"


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast hint for a side whose size is checked first.

    Adds up the text and binary columns and eight bytes for every other value.
    Up to ``max_bytes`` the frame is marked for broadcast, otherwise it is
    returned as is and the join shuffles both sides.
    """
    wide = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("string", "binary")]
    row = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in wide), F.lit(16 + 8 * len(df.columns)))
    size = df.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the checkpoint folder.

    Several consumers then share one computation, and a lost executor never
    forces the upstream shuffles to run again. Spark removes the files once the
    frame is no longer used, if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is true.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def dealt(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` dealt over tasks by ``keys``, so many that each gets about ``TASK_ROWS`` rows however large the table is.

    Spark sizes the tasks behind an exchange by compressed bytes, and those of a scan
    by bytes of Parquet. Observations compress so well that such a task can hold
    many millions. Windows and groups whose keys include ``keys`` need no other
    exchange. Rows that fit a few tasks are left to Spark. ``df`` is counted first
    unless the caller knows how many ``rows`` it has at most.
    """
    rows = df.count() if rows is None else rows
    return df if rows <= 4 * TASK_ROWS else df.repartition(ceil(rows / TASK_ROWS), *keys)


def read_if_present(spark: SparkSession, path: str, schema: str | None) -> DataFrame | None:
    """A stored table. If there is none at ``path`` yet, an empty one with the given schema, or None without."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema) if schema else None


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the current run wrote itself."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
