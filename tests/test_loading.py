"""Incremental and streaming loads, and the delimited and document readers (inputs made up here)."""

import gzip
import os
import tempfile
import datetime as dt

import pytest

from pyspark.sql import functions as F

from dockwatch.sources import archive_lines as AL
from dockwatch.sources import delimited as DL
from dockwatch.sources import incremental as INC
from dockwatch.session import fresh_dir
from dockwatch.sources import tables as T
from dockwatch.sources.archive_files import document_objects, file_lines, ingest_files, load_archive_folder, text_chunks
from dockwatch.streaming import reports as SR
from dockwatch.streaming.state import parquet_stream


def _line(n, dd):
    return '[{"number":%d,"status":"OPEN","bike_stands":10,"available_bikes":%d,"download_date":%d,' \
           '"last_update":%d}]' % (n, n % 3, dd, dd * 1000 - 5000)


def _files(spark, versions):
    rows = []
    for path, (stamp, lines) in versions.items():
        rows.append((path, dt.datetime(2026, 3, 5, stamp), gzip.compress("\n".join(lines).encode())))
    return spark.createDataFrame(rows, "path STRING, modification_time TIMESTAMP, content BINARY")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_ingest_loads_each_file_version_once(spark):
    store = tempfile.mkdtemp(prefix="incremental-test-")
    a = {"/in/a.jsonl.gz": (1, [_line(1, 100), _line(2, 100)]), "/in/none.jsonl.gz": (1, ["<html>"])}
    b = {"/in/b.jsonl.gz": (2, [_line(3, 200)])}
    changed = {"/in/b.jsonl.gz": (5, [_line(3, 200), _line(4, 200)])}
    emptied = {"/in/b.jsonl.gz": (6, [""])}
    for seen, new in ((a, 2), ({**a, **b}, 1), ({**a, **b}, 0), ({**a, **changed}, 1), ({**a, **emptied}, 1), ({**a, **emptied}, 0)):
        assert INC.ingest_new_files(spark, _files(spark, seen), store).count() == new
        full, _ = ingest_files(_files(spark, seen).select("path", "content"), fresh_dir(spark, "full"))
        assert _sorted(INC.incremental_table(spark, store)) == _sorted(full)
    assert INC.file_records(spark, store).count() == 5
    # Rows of a run that stopped before its records were written do not count.
    INC.incremental_table(spark, store).write.parquet(f"{store}/rows/load=stopped")
    assert INC.incremental_table(spark, store).count() == 2


def test_folder_of_archives_loads_into_a_named_table(spark, tmp_path):
    folder, table = tmp_path / "landing", str(tmp_path / "observations")
    folder.mkdir()
    lines = [_line(n, 1772409600 + n) for n in range(12_000)]
    packed = gzip.compress("\n".join(lines).encode())
    files = {"large.gz": packed, "plain.gz": (lines[1] + "\r\n").encode(), "cut.gz": packed[:-30], "twice.gz": gzip.compress(packed), "none.gz": b"",
             "parts.gz": gzip.compress(lines[2].encode() + b"\n") + gzip.compress(lines[3].encode()), "latin.gz": "é".encode("latin-1"),
             "two arrays.json": b"[\n" + lines[4][1:-1].encode() + b"\n]\n[]", "_hidden.gz": packed,
             "document.json": b"[\n" + lines[4][1:-1].encode() + b"\n]\n"}
    for name, content in files.items():
        (folder / name).write_bytes(content)
    status = {os.path.basename(r.path): (r.status, r.rows) for r in load_archive_folder(spark, str(folder), table).collect()}
    assert status == {"large.gz": ("lines", 12_000), "plain.gz": ("lines", 1), "parts.gz": ("lines", 2), "document.json": ("document", 1),
                      **{name: ("failed", 0) for name in ("cut.gz", "twice.gz", "latin.gz", "none.gz", "two arrays.json")}}
    assert spark.read.parquet(table).count() == 12_004
    load_archive_folder(spark, str(folder), table)
    assert spark.read.parquet(table).count() == 2 * 12_004


def test_append_fills_a_missing_column_with_nulls_of_its_type(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "OPEN", 5, "2026-03")], "number LONG, status STRING, bikes INT, month STRING")
    T.append_table(rows, path)
    T.append_table(rows.drop("status", "bikes"), path)
    T.append_table(rows.withColumn("bikes", F.lit(7).cast("long")), path)
    assert sorted(map(str, spark.read.parquet(path).select("status", "bikes").collect())) == ["Row(status='OPEN', bikes=5)", "Row(status='OPEN', bikes=7)", "Row(status=None, bikes=None)"]


def test_exported_text_comes_back_as_it_was(spark, tmp_path):
    texts = [" OPEN ", "", None, "a,b", 'say "x"', "two\nlines", "\\", '"', " "]
    rows = spark.createDataFrame([(n, text, None, 1, 2, 3, 4) for n, text in enumerate(texts)],
                                 "number LONG, status STRING, bike_stands INT, available_bikes INT, available_bike_stands INT, download_date LONG, last_update LONG")
    T.export_csv(rows, str(tmp_path / "csv"))
    assert {r.number: r.status for r in T.read_csv_export(spark, str(tmp_path / "csv")).collect()} == dict(enumerate(texts))


def test_stream_ingest_resumes_exactly_once(spark):
    src = tempfile.mkdtemp(prefix="stream-lines-")
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    schema = "file_name STRING, line_no BIGINT, line STRING"
    first = spark.createDataFrame([("f1", 1, _line(1, 100)), ("f1", 2, "<html>")], schema)
    first.write.parquet(f"{src}/p1")
    SR.archive_ingest(parquet_stream(spark, f"{src}/*/*.parquet", first.schema), work)
    second = spark.createDataFrame([("f2", 1, _line(2, 200)), ("f2", 2, _line(3, 200))], schema)
    second.write.parquet(f"{src}/p2")
    out = SR.archive_ingest(parquet_stream(spark, f"{src}/*/*.parquet", first.schema), work)
    want = AL.tolerant_read(first.unionByName(second))
    assert _sorted(out) == _sorted(want)


def test_delimited_readers(spark):
    folder = tempfile.mkdtemp(prefix="delimited-")
    with open(os.path.join(folder, "registry.csv"), "w") as fh:
        fh.write('number;name;cp;latitude;longitude;bike_stands\n'
                 '1;"01 - A; B";75001 ;48,85;2,35;20\n2;02 - C;;bad;2,30;\n')
    with open(os.path.join(folder, "elevated.tsv"), "w") as fh:
        fh.write("number\tstation_type\n5003\tV+\n")
    with open(os.path.join(folder, "open.csv"), "w") as fh:
        fh.write("number,value\n1,1.5\n")
    reg = DL.read_semicolon(spark, os.path.join(folder, "registry.csv"))
    typed = DL.registry_typed(reg).orderBy("number").collect()
    assert typed[0].name == "01 - A; B" and typed[0].postal_code == "75001 " and typed[0].latitude == 48.85
    assert typed[1].latitude is None and typed[1].longitude == 2.30 and typed[1].bike_stands is None
    tsv = DL.read_tsv(spark, os.path.join(folder, "elevated.tsv")).collect()
    assert [tuple(r) for r in tsv] == [("5003", "V+")]
    comma = DL.read_comma(spark, os.path.join(folder, "open.csv")).select(F.col("value").cast("double")).first()
    assert comma[0] == 1.5


def test_json_document_reader(spark):
    folder = tempfile.mkdtemp(prefix="document-")
    with open(os.path.join(folder, "doc.json"), "w") as fh:
        fh.write('[\n {"number": 1, "available_bikes": 2},\n {"number": 2, "status": "OPEN"}\n]\n')
    rows = AL.json_document_read(spark, os.path.join(folder, "doc.json")).orderBy("number").collect()
    assert [(r.number, r.available_bikes, r.status) for r in rows] == [(1, 2, None), (2, None, "OPEN")]


def test_decoding_does_not_depend_on_block_sizes():
    text = "\n".join([_line(n, 100 + n) for n in range(50)] + ["", "é 中"]).encode()
    packed = gzip.compress(text[:700]) + b"\0" * 5 + gzip.compress(text[700:]) + b"\0\0\0"
    for data in (text, packed):
        for size in (1, 2, 3, 7, 64, 10_000):
            blocks = [data[i:i + size] for i in range(0, len(data), size)]
            assert b"".join(text_chunks(blocks)) == text
            assert list(file_lines(blocks)) == text.decode().split("\n")
    for damaged in (b"", packed[:-20], gzip.compress(packed), packed[:40] + b"xx" + packed[42:]):
        for size in (1, 5, 10_000):
            with pytest.raises(ValueError):
                list(text_chunks([damaged[i:i + size] for i in range(0, len(damaged), size)]))


def test_a_document_is_one_array_of_objects():
    objects = ['{"a": "]}, {é"}', "{}", '{"b": [1, {"c": null}]}', '{"long": "' + "x" * 300 + '"}']
    text = ("[ " + " ,\n".join(objects) + "]\n").encode()
    for size in (1, 3, 50, 10_000):
        assert list(document_objects([text[i:i + size] for i in range(0, len(text), size)])) == objects
    for bad in ("[]", "[{}", "[{}]]", "[{},]", "[{} {}]", "{}", "[1]", '[{"a": NaN}]', "[{'a': 1}]", "[{}] x", '["{}"]', '[{"a": }]', " "):
        with pytest.raises(ValueError):
            list(document_objects([bad.encode()]))
