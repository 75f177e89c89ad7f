from pyspark.sql import functions as F

from dockwatch.llm.token_rollups import changed_counts, commit, totals

SCHEMA = "doc_id long, source string, lang string, tokenizer string, tokens long"


def state(spark, path):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in totals(spark, path).collect()}


def expected(rows):
    out = {}
    for _, *key, tokens in rows:
        n, t = out.get(tuple(key), (0, 0))
        out[tuple(key)] = n + 1, t + (tokens or 0)
    return out


def test_inserts_deletes_and_revisions_add_up(spark, tmp_path):
    path = str(tmp_path / "rollup")
    first = [(i, f"s{i % 3}", None if i % 7 == 0 else "en", "t1", i) for i in range(100)] + [(5, "s9", "de", "t1", None)]
    # 20 to 39 are gone, 40 to 59 have new counts, 60 to 69 another language, and 200 to 209 are new.
    second = [r for r in first if not 20 <= r[0] < 40] + [(i, "s1", "fr", "t2", 7) for i in range(200, 210)]
    second = [(i, s, "es" if 60 <= i < 70 else lang, t, n + 5 if 40 <= i < 60 else n) for i, s, lang, t, n in second]
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (first, second))
    for _ in range(2):
        commit(changed_counts(old.limit(0), old), path, "load-1")
        assert state(spark, path) == expected(first)
    for _ in range(3):
        commit(changed_counts(old, new), path, "load-2")
        assert state(spark, path) == expected(second)
    # A write that stopped halfway leaves fewer rows than it announced.
    torn = changed_counts(old, new).limit(1).selectExpr("*", "'0' attempt", "2L attempt_rows", "'load-4' batch")
    torn.write.mode("append").partitionBy("batch").parquet(path)
    assert state(spark, path) == expected(second)
    commit(changed_counts(new, new.limit(0)), path, "load-3")
    assert state(spark, path) == {}


def test_unchanged_rows_send_nothing_and_repeated_rows_count(spark):
    rows = spark.createDataFrame([(1, "a", "en", "t", 5)] * 3 + [(None, None, None, None, None)], SCHEMA)
    assert changed_counts(rows, rows).count() == 0
    assert changed_counts(rows.limit(0), rows).agg(F.sum("documents"), F.sum("tokens")).first() == (4, 15)


def test_empty_batch_and_missing_store(spark, tmp_path):
    path = str(tmp_path / "none")
    assert state(spark, path) == {}
    commit(changed_counts(*[spark.createDataFrame([], SCHEMA)] * 2), path, "empty")
    assert state(spark, path) == {}
