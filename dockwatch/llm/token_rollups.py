"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changed documents adds what is new and takes off what is gone, so
totals never need the whole corpus again. Batches are only ever appended. Each
write of a batch carries an attempt number and how many rows it should have;
readers count one whole attempt per batch, so a batch that is committed twice,
or was cut off halfway and then repeated, counts once.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.tokens import encoded
from dockwatch.session import checkpoint_root

KEYS = ["source", "lang", "tokenizer"]
STORE = "source string, lang string, tokenizer string, documents long, tokens long, attempt string, attempt_rows long, batch string"


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` without ``text`` but with ``tokens``, the length of every whole text in tokens. A null text has none."""
    docs = docs.drop("tokens")

    def count(batches):
        for batch in batches:
            yield batch.drop_columns(["text"]).append_column("tokens", [len(ids) // 4 for ids in encoded(batch["text"], definition)])

    return docs.mapInArrow(count, docs.drop("text").withColumn("tokens", F.lit(0).cast("long")).schema)


def changed_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed changes of ``documents`` and ``tokens`` by source, lang and tokenizer.

    ``before`` and ``after`` hold the affected documents as they were and as they
    are: new ones stand only in the second, deleted ones only in the first,
    revised ones in both. Rows need the three keys and ``tokens``. Null keys are
    keys of their own, null tokens count as none, and repeated rows all count.
    """
    signed = [rows.select(*KEYS, F.lit(sign).alias("documents"), (sign * F.coalesce("tokens", F.lit(0))).cast("long").alias("tokens")) for rows, sign in ((before, -1), (after, 1))]
    sums = signed[0].union(signed[1]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")


def _whole_attempts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All stored rows, and for each batch the attempt that counts."""
    try:
        stored = spark.read.schema(STORE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], STORE)
    whole = stored.groupBy("batch", "attempt").agg(F.count("*").alias("found"), F.max("attempt_rows").alias("due")).where("found = due")
    return stored, whole.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def commit(changes: DataFrame, path: str, batch: str) -> None:
    """Add the changes of a batch to the store at ``path``. A batch that it already has is left alone."""
    spark = changes.sparkSession
    if not _whole_attempts(spark, path)[1].where(F.col("batch") == batch).isEmpty():
        return
    checkpoint_root(spark)
    changes = changes.checkpoint()
    rows = changes.select("*", F.lit(uuid.uuid4().hex).alias("attempt"), F.lit(changes.count()).cast("long").alias("attempt_rows"), F.lit(batch).alias("batch"))
    rows.write.mode("append").partitionBy("batch").parquet(path)


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` by source, lang and tokenizer; keys without documents are left out."""
    stored, whole = _whole_attempts(spark, path)
    sums = stored.join(whole, ["batch", "attempt"]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0")
