"""Incremental loading of a landing folder, exactly once per file version.

A file version is ``(path, modification_time)``. The store at a path holds two
tables that only grow: ``rows``, with one folder per run, and ``files``, with one
record per loaded version, also of files that gave no rows. A run

1. leaves out the versions that ``files`` already has,
2. parses the others in one job and writes their rows to a new folder,
3. appends their records, which is what makes the rows count.

A run stopped before the last step leaves rows that no record names, and
readers pass them over. Of a file that changed, only the latest version counts,
even if it is empty now.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.session import fresh_dir, materialize, read_if_present, sized_broadcast
from dockwatch.sources.archive_files import ingest_files
from dockwatch.sources.archive_lines import FIELDS, STATION_SCHEMA

RECORD = ("path STRING, modification_time TIMESTAMP, load STRING, run LONG, "
          "status STRING, good_lines LONG, bad_lines LONG, rows LONG")


def file_records(spark: SparkSession, store: str) -> DataFrame:
    """One record per loaded file version, with its status and line counts."""
    return read_if_present(spark, f"{store}/files", RECORD)


def ingest_new_files(spark: SparkSession, files: DataFrame, store: str) -> DataFrame:
    """Load the new or changed files among ``files`` into ``store``; return their records."""
    records = file_records(spark, store)
    version = ["path", "modification_time"]
    todo = materialize(files.select(*version).join(records, version, "left_anti"))
    load = uuid.uuid4().hex
    if todo.isEmpty():
        return records.limit(0)
    run = (records.agg(F.max("run")).first()[0] or 0) + 1
    chosen = files.join(sized_broadcast(todo), version, "left_semi")
    rows, status = ingest_files(chosen.select("path", "content"), fresh_dir(spark, "landing"))
    rows.write.parquet(f"{store}/rows/load={load}")
    new = todo.join(status, "path").select(*version, F.lit(load).alias("load"), F.lit(run).cast("long").alias("run"),
                                           "status", "good_lines", "bad_lines", "rows")
    new = materialize(new)
    new.coalesce(1).write.mode("append").parquet(f"{store}/files")
    return new


def incremental_table(spark: SparkSession, store: str) -> DataFrame:
    """The loaded observations: ``path`` and the seven fields, of each file's latest version."""
    latest = file_records(spark, store).groupBy("path").agg(F.max_by("load", "run").alias("load"))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STATION_SCHEMA.fields)
    rows = read_if_present(spark, f"{store}/rows", f"path STRING, {columns}, load STRING")
    return rows.join(sized_broadcast(latest), ["path", "load"], "left_semi").select("path", *FIELDS)
