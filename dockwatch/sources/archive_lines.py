"""Archive lines: one poll page per line, a JSON array of station objects.

Each line is judged alone.  A line is *kept* when it is a JSON array with at
least one element and every element is an object; it then gives one
observation per element.  A field whose value does not fit its column (say
``"N/A"`` for a count) becomes null and the rest of the line is kept.
Blank lines are skipped; every other line is a *reject*.

The line is parsed once into the raw text of its elements, which answers
the keep test, and each kept element is parsed once into the typed fields.
Spark's JSON parser stops after the first value and ignores what follows,
so the line is parsed as the value of a wrapper object that ends with a
marker field: text after the array either breaks the wrapper or hides the
marker, and the line is then not an array.  Everything runs inside
Spark's JSON expressions, so parsing is split across tasks like any scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven observation fields of a station object, with their column types.
STATION_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("bike_stands", T.IntegerType()),
    T.StructField("available_bikes", T.IntegerType()),
    T.StructField("available_bike_stands", T.IntegerType()),
    T.StructField("download_date", T.LongType()),
    T.StructField("last_update", T.LongType()),
])
FIELDS = tuple(f.name for f in STATION_SCHEMA.fields)
NUMERIC_FIELDS = ("number", "bike_stands", "available_bikes", "available_bike_stands", "download_date",
                  "last_update")
_ELEMENTS = T.ArrayType(T.StringType())
# Field that closes the wrapper object; it is read back only when nothing follows the value.
_END_FIELD = "__line_end__"
_WRAPPED = T.StructType([T.StructField("v", _ELEMENTS), T.StructField(_END_FIELD, T.IntegerType())])
# Spark gives a null array where an element is no object; no such field need exist.
_WRAPPED_OBJECTS = T.StructType([T.StructField("v", T.ArrayType(T.StructType([T.StructField("_", T.IntegerType())])))])
_WRAPPED_ANY = T.StructType([T.StructField("v", T.StringType()), T.StructField(_END_FIELD, T.IntegerType())])
# Standard JSON only: no single-quoted strings, no NaN or Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrapped(text: Column, schema: T.StructType) -> Column:
    return F.from_json(F.concat(F.lit('{"v":'), text, F.lit(f',"{_END_FIELD}":1}}')), schema, _STRICT)


def is_json(text: Column) -> Column:
    """True when the text is exactly one JSON value, with white space around it at most."""
    return F.coalesce(_wrapped(text, _WRAPPED_ANY)[_END_FIELD] == 1, F.lit(False))


def is_blank(line: Column) -> Column:
    """Empty or only white space (a null line counts as blank)."""
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


def elements(line: Column) -> Column:
    """Raw JSON text of each element, or null when the text is not exactly one JSON array.

    White space around the array is allowed; any other text before or after
    it makes the whole text fail.
    """
    rec = _wrapped(line, _WRAPPED)
    return F.when(rec[_END_FIELD] == 1, rec["v"])


def kept(line: Column, els: Column) -> Column:
    """The keep test: a non-empty array of objects only.

    A string that holds the text of an object looks like one among the element
    texts, so lines with a quote right before a brace are parsed once more.
    """
    objects = F.forall(els, lambda e: F.coalesce(F.ltrim(e).startswith("{"), F.lit(False)))
    no_text = F.when(line.rlike(r'"\s*\{'), _wrapped(line, _WRAPPED_OBJECTS)["v"].isNotNull()).otherwise(F.lit(True))
    return F.coalesce(els.isNotNull() & (F.size(els) > 0) & objects & no_text, F.lit(False))


def with_line_verdict(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_els`` (element texts), ``_blank`` and ``_kept`` to every line."""
    return (lines.withColumn("_els", elements(F.col(line)))
            .withColumn("_blank", is_blank(F.col(line)))
            .withColumn("_kept", kept(F.col(line), F.col("_els"))))


def explode_objects(df: DataFrame, els: str = "_els") -> DataFrame:
    """One row per element: ``_pos`` (1-based), ``_obj`` (raw text) and the typed fields."""
    out = df.select("*", F.posexplode(F.col(els)).alias("_pos", "_obj"))
    parsed = F.from_json(F.col("_obj"), STATION_SCHEMA)
    return (out.withColumn("_pos", (F.col("_pos") + 1).cast("int"))
            .withColumn("_rec", parsed)
            .select("*", *[F.col(f"_rec.{f}").alias(f) for f in FIELDS]).drop("_rec"))


def tolerant_read(lines: DataFrame) -> DataFrame:
    """Observations of every kept line: ``file_name, line_no`` and the seven fields.

    Repeated lines give repeated rows; nothing is deduplicated.
    """
    judged = with_line_verdict(lines.select("file_name", "line_no", "line")).where(F.col("_kept"))
    return explode_objects(judged).select("file_name", "line_no", *FIELDS)


def raw_value(obj: Column, field: str) -> Column:
    """JSON text of one field of an object, so that strings keep their quotes."""
    return F.get_json_object(F.concat(F.lit("["), obj, F.lit("]")), f"$[*].{field}")


def field_error_flags(df: DataFrame) -> DataFrame:
    """Per exploded element, the numeric fields that were present but did not fit.

    Adds ``_bad``: an array of ``(field, raw_value)`` structs, raw values as
    JSON text.  A field counts when it is present, not JSON null, and its
    typed value came out null.  Only elements with a null numeric field can
    hold such a value, so only those are looked at a second time.
    """
    suspect = F.lit(False)
    for f in NUMERIC_FIELDS:
        suspect = suspect | F.col(f).isNull()
    bad = []
    for f in NUMERIC_FIELDS:
        raw = raw_value(F.col("_obj"), f)
        wrong = F.col(f).isNull() & raw.isNotNull() & (raw != "null")
        bad.append(F.when(wrong, F.struct(F.lit(f).alias("field"), raw.alias("raw_value"))))
    none = F.array().cast("array<struct<field:string,raw_value:string>>")
    return df.withColumn("_bad", F.when(suspect, F.array_compact(F.array(*bad))).otherwise(none))


def field_errors(lines: DataFrame) -> DataFrame:
    """Fields of kept lines that held a value of the wrong type and were loaded as null."""
    judged = with_line_verdict(lines.select("file_name", "line_no", "line")).where(F.col("_kept"))
    flagged = field_error_flags(explode_objects(judged))
    out = flagged.where(F.size("_bad") > 0).select("file_name", "line_no", F.col("_pos").alias("element"),
                                                   F.explode("_bad").alias("b"))
    return out.select("file_name", "line_no", "element", F.col("b.field").alias("field"),
                      F.col("b.raw_value").alias("raw_value"))


def strict_read(lines: DataFrame) -> DataFrame:
    """Observations of every line, stopping the job at the first malformed one.

    Blank lines and ``[]`` give nothing.  Any other line that is not an
    array of objects, or that holds a field of the wrong type, raises an
    error naming its file and line number, so nothing is returned or written.
    """
    judged = with_line_verdict(lines.select("file_name", "line_no", "line"))
    empty = F.coalesce(F.size("_els") == 0, F.lit(False))
    where = F.concat(F.lit("malformed archive line "), F.col("file_name"), F.lit(":"),
                     F.col("line_no").cast("string"))
    # The condition for raising holds only for truly malformed lines, so it is
    # safe wherever the optimizer chooses to evaluate it.
    malformed = ~F.col("_blank") & ~empty & ~F.col("_kept")
    checked = judged.withColumn(
        "_els", F.when(malformed, F.raise_error(where).cast(_ELEMENTS)).otherwise(F.col("_els")))
    checked = checked.where(~F.col("_blank") & ~empty)
    rows = field_error_flags(explode_objects(checked))
    wrong = F.concat(where, F.lit(" element "), F.col("_pos").cast("string"), F.lit(" field "),
                     F.col("_bad")[0]["field"], F.lit(" value "), F.col("_bad")[0]["raw_value"])
    rows = rows.withColumn("_ok", F.when(F.size("_bad") == 0, F.lit(True)).otherwise(F.raise_error(wrong)
                                                                                      .cast("boolean")))
    status = F.when(F.col("status").isNull() | raw_value(F.col("_obj"), "status").startswith('"'), F.lit(True)).otherwise(
        F.raise_error(F.concat(where, F.lit(" element "), F.col("_pos").cast("string"), F.lit(" field status"))).cast("boolean"))
    return rows.where(F.col("_ok") & status).select(*FIELDS, "file_name", "line_no")


def line_rejects(lines: DataFrame) -> DataFrame:
    """Every non-blank line the tolerant reader drops, with the first reason that applies.

    Reasons, in order: ``not_json``, ``not_array``, ``empty_array``,
    ``non_object_element``.
    """
    judged = with_line_verdict(lines.select("file_name", "line_no", "line"))
    bad = judged.where(~F.col("_blank") & ~F.col("_kept"))
    valid = is_json(F.col("line"))
    reason = (F.when(~valid, F.lit("not_json"))
              .when(F.col("_els").isNull(), F.lit("not_array"))
              .when(F.size("_els") == 0, F.lit("empty_array"))
              .otherwise(F.lit("non_object_element")))
    return bad.select("file_name", "line_no", reason.alias("reason"), "line")


def late_lines(lines: DataFrame) -> DataFrame:
    """Kept lines filed under a day other than the UTC day of their earliest poll."""
    judged = with_line_verdict(lines.select("file_name", "line_no", "line")).where(F.col("_kept"))
    polls = F.transform(F.col("_els"), lambda e: F.from_json(e, "download_date BIGINT")["download_date"])
    first = F.array_min(F.filter(polls, lambda x: x.isNotNull()))
    file_day = F.try_to_date(F.regexp_extract(F.col("file_name"), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    out = judged.select("file_name", "line_no", file_day.alias("file_day"),
                        F.to_date(F.timestamp_seconds(first)).alias("poll_day"))
    return out.where(F.col("poll_day").isNull() | ~F.col("poll_day").eqNullSafe(F.col("file_day")))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts stored more than once, within a file or across files.

    Lines are grouped by their SHA-256 digest and length rather than by the
    text itself, so the shuffle moves 40 bytes a line instead of the whole
    poll page.  The earliest copy is taken by ``(file_name, line_no)``.
    """
    nb = lines.where(~is_blank(F.col("line")))
    key = nb.select(F.unhex(F.sha2(F.col("line"), 256)).alias("_h"), F.length("line").alias("_l"),
                    "file_name", "line_no")
    per_file = key.groupBy("_h", "_l", "file_name").agg(F.count(F.lit(1)).alias("_c"),
                                                        F.min("line_no").alias("_first"))
    out = per_file.groupBy("_h", "_l").agg(
        F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("files"),
        F.min(F.struct("file_name", "_first")).alias("_m"))
    return out.where(F.col("copies") > 1).select(
        F.col("_m.file_name").alias("first_file"), F.col("_m._first").alias("first_line_no"),
        F.col("copies").cast("long").alias("copies"), F.col("files").cast("long").alias("files"))


def json_document_read(spark, path: str, schema: T.StructType = STATION_SCHEMA) -> DataFrame:
    """Read files that each hold one JSON array of records (possibly over many lines)."""
    return spark.read.schema(schema).json(path, multiLine=True)


# DuckDB statements of the line rules, for checking the Spark readers.
# A field fits a count column only when it is a JSON integer in range;
# status keeps the text of any JSON value.
_KEPT_LINES_SQL = """
WITH l AS (
  SELECT file_name, line_no, line FROM archive_lines
  WHERE regexp_matches(line, '\\S') AND json_valid(line) AND json_type(line) = 'ARRAY' AND json_array_length(line) > 0
), k AS (
  SELECT * FROM l
  WHERE list_bool_and(list_transform(json_extract(line, '$[*]'), lambda x: json_type(x) = 'OBJECT'))
), e AS (
  SELECT file_name, line_no, line, json_extract(line, '$[*]') AS objs FROM k
), o AS (
  SELECT file_name, line_no, CAST(i AS INT) AS element, objs[i] AS o
  FROM e, range(1, len(objs) + 1) t(i)
)
"""


def _int_field(name: str, sql_type: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(o, '$.{name}') AS {sql_type}) END")


TOLERANT_READ_SQL = _KEPT_LINES_SQL + f"""
SELECT file_name, line_no, {_int_field('number', 'BIGINT')} AS number,
       CASE WHEN json_type(o, '$.status') <> 'NULL' THEN json_extract_string(o, '$.status') END AS status,
       {_int_field('bike_stands', 'INT')} AS bike_stands, {_int_field('available_bikes', 'INT')} AS available_bikes,
       {_int_field('available_bike_stands', 'INT')} AS available_bike_stands,
       {_int_field('download_date', 'BIGINT')} AS download_date, {_int_field('last_update', 'BIGINT')} AS last_update
FROM o
"""

FIELD_ERRORS_SQL = _KEPT_LINES_SQL + ", f AS (SELECT unnest(['number', 'bike_stands', 'available_bikes', " \
    "'available_bike_stands', 'download_date', 'last_update']) AS field)" + """
SELECT file_name, line_no, element, field, CAST(json_extract(o, '$.' || field) AS VARCHAR) AS raw_value
FROM o, f
WHERE json_extract(o, '$.' || field) IS NOT NULL AND json_type(o, '$.' || field) <> 'NULL'
  AND NOT (json_type(o, '$.' || field) IN ('BIGINT', 'UBIGINT')
           AND (field IN ('number', 'download_date', 'last_update')
                OR TRY_CAST(json_extract_string(o, '$.' || field) AS INT) IS NOT NULL))
"""

LINE_REJECTS_SQL = """
WITH v AS (
  SELECT file_name, line_no, line,
         CASE WHEN NOT json_valid(line) THEN 'not_json'
              WHEN json_type(line) <> 'ARRAY' THEN 'not_array'
              WHEN json_array_length(line) = 0 THEN 'empty_array'
              WHEN list_bool_and(list_transform(json_extract(line, '$[*]'), lambda x: json_type(x) = 'OBJECT'))
                THEN 'kept'
              ELSE 'non_object_element' END AS reason
  FROM archive_lines WHERE regexp_matches(line, '\\S')
)
SELECT file_name, line_no, reason, line FROM v WHERE reason <> 'kept'
"""

LINE_DUPLICATES_SQL = """
SELECT min({'f': file_name, 'l': line_no}).f AS first_file, min({'f': file_name, 'l': line_no}).l AS first_line_no,
       count(*) AS copies, count(DISTINCT file_name) AS files
FROM archive_lines WHERE regexp_matches(line, '\\S') GROUP BY line HAVING count(*) > 1
"""

LATE_LINES_SQL = _KEPT_LINES_SQL + """
, p AS (
  SELECT file_name, line_no, min(CASE WHEN json_type(o, '$.download_date') IN ('BIGINT', 'UBIGINT')
                                    THEN TRY_CAST(json_extract_string(o, '$.download_date') AS BIGINT) END) AS first_poll
  FROM o GROUP BY file_name, line_no
)
SELECT file_name, line_no, TRY_CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_day,
       CAST(make_timestamp(first_poll * 1000000) AS DATE) AS poll_day
FROM p
WHERE first_poll IS NULL
   OR CAST(make_timestamp(first_poll * 1000000) AS DATE)
      IS DISTINCT FROM TRY_CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
"""
