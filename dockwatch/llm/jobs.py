"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.byte_tokens import vocabulary_file
from dockwatch.llm.chat_windows import format_windows, read_back
from dockwatch.llm.decontamination import find_items
from dockwatch.llm.language_id import predict, train
from dockwatch.llm.near_duplicates import near_duplicates
from dockwatch.llm.packing import pack_documents
from dockwatch.llm.private_data import replace_private_data
from dockwatch.llm.quality_rules import FEATURES, learn_rules, text_statistics, verdict
from dockwatch.llm.repeated_bytes import remove_repeated_bytes
from dockwatch.llm.shared_passages import remove_shared_passages
from dockwatch.llm.token_alignment import align_tokens, rated_links
from dockwatch.llm.token_files import read_token_files, write_token_files
from dockwatch.llm.token_rollups import changed_counts, commit, count_tokens, totals
from dockwatch.llm.tokens import tokenizer_file
from dockwatch.session import checkpoint_root, fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in 13-word passages of earlier documents, and a digest of the rest."""
    cut = remove_shared_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def byte_repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes lie in 100-byte strings that start earlier, in how many runs, and a digest of the rest."""
    cut = remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 4096, with a checksum of the ids."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a model that never saw the held-out fifth of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.where(~held_out))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and the edits between them."""
    return find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether plain limits and learned rules keep it."""
    checkpoint_root(spark)
    counts = text_statistics(_table(spark, data_dir, "documents")).checkpoint()
    rated = counts.select("*", *[F.expr(value).alias(name) for name, value in FEATURES.items()])
    labels = _table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = learn_rules(rated.join(labels, "doc_id"), list(FEATURES))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    named = F.element_at(F.array(*[F.lit(" and ".join(map(str, rule))) for rule in rules], F.lit(None).cast("string")), F.coalesce(verdict(rules), F.lit(-1)))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & verdict(rules).isNull()).alias("kept"), named.alias("rule"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as windows, read them back, and return counts and digests of what was read."""
    read = read_back(format_windows(turns))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.col("chars").alias("formatted_chars"))


def documents_without_private_data(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates for personal data and secrets, and how many were put in."""
    return replace_private_data(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source and language after a change of tokenizer.

    A first batch loads counts of plain words. A second replaces them by token
    counts, as a pipeline does when it moves to a new tokenizer version.
    """
    path = fresh_dir(spark, "token-totals")
    docs = _table(spark, data_dir, "documents").select("source", "lang", "text", F.size(F.array_remove(F.split("text", r"[ \t-\r]+"), "")).alias("words"))
    counted = count_tokens(docs, tokenizer_file()).checkpoint()
    words, tokens = (counted.select("source", "lang", F.lit(version).alias("tokenizer"), F.col(column).alias("tokens")) for version, column in (("words", "words"), ("word_bpe_49k", "tokens")))
    commit(changed_counts(words.limit(0), words), path, "load")
    commit(changed_counts(words, tokens), path, "new tokenizer")
    return totals(spark, path)


def token_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fall together in every document, and how usual its links are in the corpus."""
    path = fresh_dir(spark, "token-groups")
    aligned = align_tokens(_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links").write.option("compression", "zstd").parquet(path)
    return rated_links(spark.read.parquet(path))


def token_file_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files, read them back, and return the place of every document with a checksum of its ids."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), folder, vocabulary_file("byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
