"""Small tables that every run writes anew, where readers always find a complete version.

The rows of a version lie in a folder of their own. Only when all are written is
the folder entered in the list of versions, and readers take the last one listed,
so a run that was stopped changes nothing. Earlier versions stay until you
remove them. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.session import read_if_present

LIST = "version LONG, folder STRING"


def _last(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the last complete version; 0 and None if there is none."""
    last = read_if_present(spark, f"{path}/versions", LIST).agg(F.max(F.struct("version", "folder")).alias("last")).first().last
    return (last.version, last.folder) if last else (0, None)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The last complete version of the table at ``path``, or None if it has none yet."""
    folder = _last(spark, path.rstrip("/"))[1]
    return spark.read.parquet(f"{path.rstrip('/')}/rows/{folder}") if folder else None


def write_next(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the next version of the table at ``path`` and return it as stored. ``df`` may read the version before."""
    spark, path, folder = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    version = _last(spark, path)[0] + 1
    df.write.parquet(f"{path}/rows/{folder}")
    entry = spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
    entry.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.parquet(f"{path}/rows/{folder}")
