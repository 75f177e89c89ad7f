"""Archive lines and files, on small inputs built here (all made up)."""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dockwatch.sources import archive_files as AF
from dockwatch.sources import archive_lines as AL
from dockwatch.sources import delimited as DL
from dockwatch.sources import tables as T

# Made-up feed lines covering every kind of defect the loaders must handle.
LINES = [
    '[{"number":1,"available_bikes":0},{"number":2,"available_bikes":3}]',
    '[{"number":3,"available_bikes":0},{"number":4,"avail',
    '[]',
    '{"number":5,"available_bikes":1}',
    '[1,2]',
    '<html>',
    '[{"number":6,"available_bikes":"x"},{"number":7,"available_bikes":2}]',
    '[{"number":8,"status":"a [b] \\"q\\" é","extra":1}]',
    '   ',
    '[{"number":9,"available_bikes":0}] trailing',
    '[{"number":10,"available_bikes":0}][{"number":10,"available_bikes":1}]',
]
GOOD = ['[{"number":11,"available_bikes":0,"download_date":1772409600}]',
        '[{"number":12,"available_bikes":4,"download_date":1772409600}]']


def _lines(spark, texts, name="feed_node00_2026-03-02.jsonl.gz"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)],
                                 "file_name STRING, line_no BIGINT, line STRING")


def test_tolerant_read(spark):
    rows = AL.tolerant_read(_lines(spark, LINES)).orderBy("number").collect()
    assert [r.number for r in rows] == [1, 2, 6, 7, 8]
    assert rows[2].available_bikes is None and rows[3].available_bikes == 2
    assert rows[4].status == 'a [b] "q" é'


def test_rejects_and_field_errors(spark):
    rej = {r.line_no: r.reason for r in AL.line_rejects(_lines(spark, LINES)).collect()}
    assert rej == {2: "not_json", 3: "empty_array", 4: "not_array", 5: "non_object_element", 6: "not_json",
                   10: "not_json", 11: "not_json"}
    errs = AL.field_errors(_lines(spark, LINES)).collect()
    assert [(e.line_no, e.element, e.field, e.raw_value) for e in errs] == [(7, 1, "available_bikes", '"x"')]


def test_strict_read(spark):
    ok = AL.strict_read(_lines(spark, GOOD + ["", "[]"])).collect()
    assert sorted(r.number for r in ok) == [11, 12]
    with pytest.raises(Exception, match="malformed archive line"):
        AL.strict_read(_lines(spark, LINES)).collect()


def test_duplicates_and_late_lines(spark):
    df = _lines(spark, GOOD + [GOOD[0]]).unionByName(_lines(spark, [GOOD[0]], "feed_node00_2026-03-01.jsonl.gz"))
    dup = DL  # keep import used
    d = AL.duplicate_lines(df).collect()
    assert [(r.first_file, r.first_line_no, r.copies, r.files) for r in d] == [
        ("feed_node00_2026-03-01.jsonl.gz", 1, 3, 2)]
    late = AL.late_lines(df).collect()
    assert [(r.file_name, r.line_no) for r in late] == [("feed_node00_2026-03-01.jsonl.gz", 1)]
    assert dup is DL


def _file_rows(spark):
    good = ("\n".join(GOOD) + "\n").encode()
    document = '[\n  {"number": 21, "available_bikes": 1},\n  {"number": 22, "available_bikes": 0}\n]'.encode()
    files = {
        "/landing/good.jsonl.gz": gzip.compress(good),
        "/landing/plain.json": good,
        "/landing/partial.jsonl.gz": gzip.compress(("\n".join(LINES)).encode()),
        "/landing/document.json": document,
        "/landing/twice.jsonl.gz": gzip.compress(gzip.compress(good)),
        "/landing/truncated.jsonl.gz": gzip.compress(good * 20)[:-30],
        "/landing/empty.jsonl.gz": b"",
    }
    return spark.createDataFrame([(p, b) for p, b in files.items()], "path STRING, content BINARY")


def test_file_ingest_and_status(spark):
    files = _file_rows(spark)
    rows, status = AF.ingest_files(files, tempfile.mkdtemp(prefix="ingest-test-") + "/s")
    st = {r.path.rsplit("/", 1)[1]: (r.status, r.good_lines, r.rows) for r in status.collect()}
    assert st["good.jsonl.gz"] == ("lines", 2, 2)
    assert st["plain.json"] == ("lines", 2, 2)
    assert st["partial.jsonl.gz"] == ("partial", 3, 5)
    assert st["document.json"][0] == "document" and st["document.json"][2] == 2
    for name in ("twice.jsonl.gz", "truncated.jsonl.gz", "empty.jsonl.gz"):
        assert st[name][0] == "failed" and st[name][2] == 0
    assert rows.count() == 2 + 2 + 5 + 2


def test_table_append_upsert_and_csv(spark):
    base = tempfile.mkdtemp(prefix="tables-test-")
    batch = AL.tolerant_read(_lines(spark, GOOD)).drop("file_name", "line_no")
    T.append_table(T.with_month(batch), f"{base}/obs")
    T.append_table(T.with_month(batch), f"{base}/obs")
    assert spark.read.parquet(f"{base}/obs").count() == 4
    T.upsert_observations(spark, f"{base}/obs", batch.withColumn("status", F.lit("OPEN")))
    merged = spark.read.parquet(f"{base}/obs")
    assert merged.count() == 2 and merged.where("status = 'OPEN'").count() == 2
    T.export_csv(merged.drop("month"), f"{base}/csv")
    back = T.read_csv_export(spark, f"{base}/csv")
    assert sorted(back.collect()) == sorted(merged.drop("month").collect())
    with pytest.raises(Exception):
        T.create_table(batch, f"{base}/obs")
    assert os.path.isdir(f"{base}/obs")


def test_document_rows_read_whole_files_only(spark):
    files = _file_rows(spark).union(spark.createDataFrame(
        [("/landing/document.json.gz", gzip.compress(b'[{"number": 23, "available_bikes": 2}]'))],
        "path STRING, content BINARY"))
    got = sorted((r.path.rsplit("/", 1)[1], r.number) for r in AF.document_rows(files).collect())
    # only files that are exactly one JSON array of objects are documents
    assert got == [("document.json", 21), ("document.json", 22), ("document.json.gz", 23)]


# Made-up lines for rules that are easily missed: text that looks like an object, white space, repeated keys, numbers with a fraction.
SUBTLE = [
    '["{\\"number\\":1}"]',
    '\t',
    '[{"number":1,"number":2}]',
    '[{"number":1.0,"available_bikes":true,"last_update":{"b":1,"a":2}}]',
    '[{"number":5,"status":5,"download_date":"1772409600"}]',
    '[{"number":6,"position":{"lat":1}},null]',
]


def test_subtle_lines_in_every_reader(spark):
    lines = _lines(spark, SUBTLE)
    assert sorted((r.line_no, r.number) for r in AL.tolerant_read(lines).collect() if r.line_no != 3) == [(4, None), (5, 5)]
    assert {r.line_no: r.reason for r in AL.line_rejects(lines).collect()} == {1: "non_object_element", 6: "non_object_element"}
    errors = {(r.line_no, r.field): r.raw_value for r in AL.field_errors(lines).collect()}
    assert errors == {(4, "number"): "1.0", (4, "available_bikes"): "true", (4, "last_update"): '{"b":1,"a":2}', (5, "download_date"): '"1772409600"'}
    late = {r.line_no: r.poll_day for r in AL.late_lines(lines).collect()}
    assert late[5] is None
    assert AL.strict_read(_lines(spark, ["\t", " \r"])).collect() == []
    for text in (SUBTLE[0], SUBTLE[4].replace(',"download_date":"1772409600"', "")):
        with pytest.raises(Exception, match="malformed archive line"):
            AL.strict_read(_lines(spark, [text])).collect()
    files = spark.createDataFrame([("/in/a", "\n".join(SUBTLE).encode())], "path STRING, content BINARY")
    rows, status = AF.ingest_files(files, tempfile.mkdtemp() + "/staging")
    assert rows.count() == 3 and tuple(status.first())[1:4] == ("partial", 3, 2)
