"""Raw archive files from a landing folder: decode, split, parse, report.

A file is gzip (decompressed once) or plain UTF-8 text. Its lines go through the
tolerant line test of :mod:`dockwatch.sources.archive_lines`; a file in which no
line is kept is read once more as a single JSON document. Files that are
empty, truncated, compressed twice or otherwise unreadable give no rows and
never stop the others.

Only the decoding runs in Python. It decompresses a file as a stream and hands
its lines on in chunks, so a task holds one chunk at a time. A document is read
object by object in the same way.
Whether a file was whole shows only at its end, so a last record says so and the
rows of broken files are left out afterwards.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from dockwatch.session import fresh_dir, materialize, sized_broadcast
from dockwatch.sources.archive_lines import FIELDS, explode_objects, with_line_verdict
from dockwatch.sources.tables import append_table, with_month

# Python workers may not have this package on their path; ship the decoder
# with the task instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GZIP_MAGIC = b"\x1f\x8b"
# Bytes that are decompressed, and text that is handed on, at a time.
CHUNK_BYTES = 1 << 20
_LINES = "path string, line_no long, line string, broken boolean"
# A line or object beyond this length is no poll page; a longer line may still be a whole document.
LONGEST_LINE = 256 << 20
TOO_LONG = "(line too long)"
# Files of a folder that one task reads.
TASK_BYTES = 64 << 20
_SPACE = re.compile(r"[ \t\n\r]*")


def text_chunks(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """The decoded bytes of one file, given in blocks; raises ``ValueError`` where they are not whole."""
    blocks = filter(None, blocks)
    head = next(blocks, b"") + next(blocks, b"")
    if not head:
        raise ValueError("empty")
    if head[:2] != _GZIP_MAGIC:
        yield head
        yield from blocks
        return
    rest, member, start = head, None, b""
    while rest:
        if member is None:  # a gzip file may hold several members
            rest = rest.lstrip(b"\0")
            if rest:
                member = zlib.decompressobj(wbits=31)
            else:
                rest = next(blocks, b"")
            continue
        try:
            out = member.decompress(rest, CHUNK_BYTES)
            rest = member.unconsumed_tail or (b"" if member.eof else next(blocks, b""))
            if not rest and not member.eof:
                out += member.flush()
        except zlib.error as error:
            raise ValueError(str(error)) from error
        if len(start) < 2 and (start := (start + out)[:2]) == _GZIP_MAGIC:
            raise ValueError("compressed twice")
        yield out
        if member.eof:
            rest, member = member.unused_data or next(blocks, b""), None
    if member is not None:
        raise ValueError("truncated")


def file_lines(blocks: Iterable[bytes]) -> Iterator[str]:
    """The lines of one file, without line ends. A line that no poll page can be as long as is replaced by a remark."""
    parts, size = [], 0
    for chunk in text_chunks(blocks):
        first, *more = chunk.split(b"\n")
        for part in more:
            yield b"".join([*parts, first]).decode() if size <= LONGEST_LINE else TOO_LONG
            parts, size, first = [], 0, part
        size += len(first)
        if size <= LONGEST_LINE:
            parts.append(first)
    yield b"".join(parts).decode() if size <= LONGEST_LINE else TOO_LONG


def document_objects(blocks: Iterable[bytes]) -> Iterator[str]:
    """The text of each object of a file that is one JSON array of objects; raises ``ValueError`` if it is anything else.

    Only the object at hand is kept, so a document may be larger than memory.
    """
    def refuse(name: str):
        raise ValueError(f"{name} is not JSON")

    parse = json.JSONDecoder(parse_constant=refuse).raw_decode
    text, at, needed, expected = "", 0, 0, "["
    decoder = codecs.getincrementaldecoder("utf-8")()
    for chunk in chain(text_chunks(blocks), [None]):
        text, at = text[at:] + decoder.decode(chunk or b"", final=chunk is None), 0
        if len(text) < needed and chunk is not None:
            continue
        while (at := _SPACE.match(text, at).end()) < len(text):
            if text[at] not in expected:
                raise ValueError("not an array of objects")
            if text[at] == "{":
                try:
                    end = parse(text, at)[1]
                except (json.JSONDecodeError, RecursionError) as error:
                    needed = 2 * (len(text) - at)  # look again when there is twice as much
                    if chunk is None or needed > 2 * LONGEST_LINE:
                        raise ValueError("not JSON") from error
                    break
                yield text[at:end]
                at, needed, expected = end, 0, ",]"
            else:
                expected = {"[": "{", ",": "{", "]": ""}[text[at]]
                at += 1
    if expected:
        raise ValueError("not whole")


def _line_records(path: str, blocks: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    """(path, line_no, line, broken): every line of a file, then one record with ``broken`` set."""
    lines, size, number, broken = [], 0, 0, False

    def record(last: bool = False):
        count = len(lines) + last
        return pa.RecordBatch.from_pydict({
            "path": [path] * count, "line_no": pa.array([*range(number - len(lines) + 1, number + 1), *[None] * last], pa.int64()),
            "line": pa.array([*lines, *[None] * last], pa.string()), "broken": pa.array([None] * len(lines) + [broken] * last, pa.bool_())})

    try:
        for line in file_lines(blocks):
            lines.append(line)
            number, size = number + 1, size + len(line)
            if size > CHUNK_BYTES:
                yield record()
                lines, size = [], 0
    except ValueError:  # also text that is not UTF-8
        broken = True
    yield record(last=True)


def _document_records(path: str, blocks: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    """(path, _els, whole): the objects of a document in groups, then one record that says whether it was one."""
    objects = document_objects(blocks)
    try:
        while group := list(islice(objects, 1000)):
            yield pa.RecordBatch.from_pydict({"path": [path], "_els": [group], "whole": pa.array([None], pa.bool_())})
        whole = True
    except ValueError:
        whole = False
    yield pa.RecordBatch.from_pydict({"path": [path], "_els": pa.array([None], pa.list_(pa.string())), "whole": [whole]})


def _stored_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Iterable[bytes]]]:
    """Path and bytes of files that lie in a table with their ``content``."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield path.as_py(), [content.as_py() or b""]


def _opened(path: str) -> Iterator[bytes]:
    """The bytes of a file, read where it lies."""
    files, name = FileSystem.from_uri(path)
    with files.open_input_stream(name, compression=None) as file:
        while block := file.read(CHUNK_BYTES):
            yield block


class ArchiveLines(DataSource):
    """Data source ``archive_lines``: every line of the files in a folder, read as streams, and a last record for each file."""

    @classmethod
    def name(cls) -> str:
        return "archive_lines"

    def schema(self) -> str:
        return _LINES

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(self.options["path"])


class _FolderReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def partitions(self) -> list[InputPartition]:
        """One task for each large file, and for each group of small ones."""
        files, path = FileSystem.from_uri(self.folder)
        groups, size = [[]], 0
        for file in sorted(files.get_file_info(FileSelector(path)), key=lambda f: f.base_name):
            if file.type == FileType.File and file.base_name[0] not in "_.":
                if size > TASK_BYTES:
                    groups, size = [*groups, []], 0
                groups[-1].append(f"{self.folder}/{quote(file.base_name)}")
                size += file.size + TASK_BYTES // 64  # opening a file takes time too
        return [InputPartition(group) for group in groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path in partition.value:
            yield from _line_records(unquote(path), _opened(path))


def _parsed_lines(lines: DataFrame) -> DataFrame:
    """One row per station object, per rejected line and per file end, told apart by ``kind``."""
    lines = lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
    judged = with_line_verdict(lines).where(~F.col("_blank") | F.col("broken").isNotNull())
    kind = (F.when(F.col("broken"), "broken").when(~F.col("broken"), "whole").when(F.col("_kept"), "row").otherwise("bad"))
    one = F.array(F.lit(None).cast("string"))
    rows = judged.select("path", "line_no", kind.alias("kind"), F.when(F.col("_kept"), F.col("_els")).otherwise(one).alias("_els"))
    return explode_objects(rows).select("path", "line_no", "kind", *FIELDS)


def _documents(files: DataFrame, read: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[str, Iterable[bytes]]]]) -> DataFrame:
    """Rows of files that are each one JSON array of station objects, and one of kind ``whole`` for each such file."""
    def decode(batches):
        for path, blocks in read(batches):
            yield from _document_records(path, blocks)

    groups = files.mapInArrow(decode, "path string, _els array<string>, whole boolean").where("_els is not null or whole")
    ends = F.when(F.col("whole"), F.array(F.lit(None).cast("string"))).otherwise(F.col("_els"))
    rows = explode_objects(groups.withColumn("_els", ends))
    return rows.select("path", F.lit(None).cast("long").alias("line_no"), F.when(F.col("whole"), "whole").otherwise("doc").alias("kind"), *FIELDS)


def document_rows(files: DataFrame) -> DataFrame:
    """Rows of files (``path, content``) read whole as one JSON array of station objects.

    A file that is not one such document, or does not decode, gives no rows.
    """
    return _whole_documents(materialize(_documents(files.select("path", "content"), _stored_blocks)))


def _whole_documents(rows: DataFrame) -> DataFrame:
    return rows.where("kind = 'doc'").join(rows.where("kind = 'whole'").select("path"), "path", "left_semi")


def ingest_files(files: DataFrame, staging: str) -> tuple[DataFrame, DataFrame]:
    """Load every file of a table with ``path`` and ``content``; return ``(rows, status)``.

    ``rows`` holds ``path`` and the seven observation fields, one row per
    station object.  ``status`` holds ``path, status, good_lines, bad_lines,
    rows`` for every file, zero-byte files included.  ``staging`` is a new
    folder where the parsed rows are written once.
    """
    files = files.select("path", "content")

    def lines(batches):
        for path, blocks in _stored_blocks(batches):
            yield from _line_records(path, blocks)

    return _ingest(files.mapInArrow(lines, _LINES), lambda paths: _documents(files.join(paths, "path", "left_semi"), _stored_blocks), staging)


def _ingest(lines: DataFrame, documents: Callable[[DataFrame], DataFrame], staging: str) -> tuple[DataFrame, DataFrame]:
    """Parse and store ``lines``, then ``documents`` of the files in which no line was kept."""
    spark = lines.sparkSession
    _parsed_lines(lines).write.mode("errorifexists").parquet(f"{staging}/lines")
    stored = spark.read.parquet(f"{staging}/lines")
    broken = sized_broadcast(stored.where("kind = 'broken'").select("path"))
    lines = stored.where("kind in ('row', 'bad')").join(broken, "path", "left_anti")
    stats = lines.groupBy("path").agg(
        F.count_distinct(F.when(F.col("kind") == "row", F.col("line_no"))).alias("good_lines"),
        F.count(F.when(F.col("kind") == "bad", 1)).alias("bad_lines"),
        F.count(F.when(F.col("kind") == "row", 1)).alias("line_rows"))
    listing = stored.where("kind in ('broken', 'whole')").select("path").join(stats, "path", "left")
    no_good = listing.where(F.coalesce(F.col("good_lines"), F.lit(0)) == 0).select("path")
    documents(sized_broadcast(no_good)).write.mode("errorifexists").parquet(f"{staging}/documents")
    docs = _whole_documents(spark.read.parquet(f"{staging}/documents"))
    doc_counts = docs.groupBy("path").agg(F.count(F.lit(1)).alias("doc_rows"))
    s = listing.join(doc_counts, "path", "left")
    good = F.coalesce(F.col("good_lines"), F.lit(0))
    bad = F.coalesce(F.col("bad_lines"), F.lit(0))
    status = (F.when((good > 0) & (bad == 0), "lines").when(good > 0, "partial")
              .when(F.col("doc_rows") > 0, "document").otherwise("failed"))
    n_rows = F.when(good > 0, F.col("line_rows")).otherwise(F.coalesce(F.col("doc_rows"), F.lit(0)))
    status_df = s.select("path", status.alias("status"), good.cast("long").alias("good_lines"),
                         bad.cast("long").alias("bad_lines"), n_rows.cast("long").alias("rows"))
    rows = lines.where(F.col("kind") == "row").unionByName(docs).select("path", *FIELDS)
    return rows, status_df


def load_archive_folder(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Append the observations of every file in ``folder`` to the table at ``table_path``, creating it if absent.

    Returns the status of each file, failed and empty ones included. Tasks open
    the files themselves and read them as streams, so a file may have any size; ``folder`` is a path or a URI
    that all executors reach. A second load of the same folder adds its rows
    again; :mod:`dockwatch.sources.incremental` loads each file once.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
    spark.dataSource.register(ArchiveLines)

    def opened(batches):
        for batch in batches:
            for name in batch["path"].to_pylist():
                start, end = name.rsplit("/", 1)
                yield name, _opened(f"{start}/{quote(end)}")

    rows, status = _ingest(spark.read.format("archive_lines").load(folder), lambda paths: _documents(paths, opened), fresh_dir(spark, "archive_folder"))
    append_table(with_month(rows.select(*FIELDS)), table_path)
    return status
