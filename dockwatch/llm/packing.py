"""Pack token sequences of bounded length out of documents, by vector best fit.

Every piece of text takes tokens, one document slot and attention cost (the
square of its length) from its sequence. All three follow from the length, so
pieces of equal length are interchangeable, and the packing is planned over the
table of lengths: at most ``max_tokens`` rows, whatever the corpus holds. Each
sequence in the plan keeps its residual capacities; the longest pieces go
first, each into the sequence that fits it best under every constraint. Spark
then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.llm.tokens import encoded, word_tokenizer
from dockwatch.session import checkpoint_root

PIECES = "doc_id long, piece int, start long, length long, ids binary"

#: The weight of residual tokens, document slots and attention cost when sequences are compared.
WEIGHTS = (1.0, 1e-4, 1e-4)


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 4096, end_id: int = 1, release: bool = False) -> DataFrame:
    """Token ids of every whole document with ``end_id`` after them, cut every ``max_tokens`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian 32-bit numbers).
    A null or empty text gives one piece that holds only ``end_id``. With
    ``release``, workers forget the words they know after each part: slower,
    but other steps of the same session then have that memory.
    """
    end, step = end_id.to_bytes(4, "little"), 4 * max_tokens

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [x + end for x in encoded(part["text"], tokenizer)]
                counts = np.array([-(-len(x) // step) for x in ids])
                pieces = [x[i:i + step] for x in ids for i in range(0, len(x), step)]
                number = np.arange(len(pieces)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"].take(pa.array(np.repeat(np.arange(len(ids)), counts))), "piece": pa.array(number, pa.int32()),
                    "start": number * max_tokens, "length": np.array([len(x) // 4 for x in pieces], np.int64), "ids": pa.array(pieces, pa.binary())})
        if release:
            word_tokenizer.cache_clear()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def plan_packing(lengths: dict[int, int], max_tokens: int, max_documents: int, max_attention: int,
                 rule: str = "norm", weights: tuple[float, float, float] = WEIGHTS) -> np.ndarray:
    """Places for ``lengths[n]`` pieces of each length n.

    Sequences with the same residual capacities form one class, held as a range
    of sequence numbers. ``rule`` picks the class: ``norm`` takes the least
    weighted norm of what would be left, ``dot`` the greatest weighted product
    of piece and residual. Returns rows of (length, first rank, per sequence,
    first sequence, offset), sorted: from the first rank on, each sequence in
    turn takes so many pieces, the first at the offset.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown rule: {rule}")
    limits = np.array([max_tokens, max_documents, max_attention], float)
    weight = np.array(weights)
    left, ids = np.empty((0, 3)), np.empty((0, 2), np.int64)  # residuals; first sequence and number of sequences
    steps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        size, rest, rank = np.array([length, 1, length * length], float), lengths[length], 0
        if (size > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's limits")
        open_ = (left[:, 0] > 0) & (left[:, 1] > 0)
        left, ids = left[open_], ids[open_]
        added_left, added_ids = [], []
        fits = np.flatnonzero((left >= size).all(axis=1))
        after = left[fits]
        score = ((((after - size) / limits) ** 2) @ weight) if rule == "norm" else -((after * size / limits ** 2) @ weight)
        # A sequence that just took a piece fits the next one of that length even better, so it takes all it can.
        for k in [*fits[np.argsort(score, kind="stable")], None]:
            if not rest:
                break
            room = limits if k is None else left[k]
            each = int((room // size).min())
            first, count = (opened, -(-rest // each)) if k is None else map(int, ids[k])
            full, part = min(count, rest // each), rest % each
            offset = int(max_tokens - room[0])
            steps.append((length, rank, each, first, offset))
            part = part if full < count else 0
            rank, rest = rank + full * each + part, rest - full * each - part
            if k is None:
                opened += count
            else:
                ids[k, 1] = 0
            for start, number, taken in ((first, full, each), (first + full, bool(part), part), (first + full + bool(part), count - full - bool(part), 0)):
                if number:
                    added_left.append(room - taken * size)
                    added_ids.append((start, number))
        if added_ids:
            used = ids[:, 1] > 0
            left, ids = np.vstack([left[used], added_left]), np.vstack([ids[used], added_ids])
    steps.sort()
    return np.array(steps, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, max_tokens: int = 4096, max_documents: int | None = None, max_attention: int | None = None,
         rule: str = "norm", weights: tuple[float, float, float] = WEIGHTS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    No sequence exceeds ``max_tokens``, ``max_documents`` pieces or
    ``max_attention`` (by default as many as ``max_tokens`` allows), and the
    pieces in it leave no gap. The input is read once and kept in the
    checkpoint folder. Repeated rows are packed like any others.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One length may take a third of all pieces, so its pieces are numbered in blocks.
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).alias("block")
    pieces = pieces.select("*", block).checkpoint()
    sizes = pieces.groupBy("length", "block").agg(F.count("*").alias("size"))
    lengths = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("size").alias("n")).collect()}
    steps = spark.sparkContext.broadcast(plan_packing(
        lengths, max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2, rule, weights))

    before = F.sum("size").over(Window.partitionBy("length").orderBy("block")) - F.col("size")
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece")) - 1
    ranked = (pieces.withColumn("within", within)
              .join(sizes.select("length", "block", before.alias("before")), ["length", "block"])
              .withColumn("rank", F.col("before") + F.col("within")).drop("before", "within", "block"))

    def place(batches):
        plan = steps.value
        order = plan[:, 0] << 40 | plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first, each, sequence, offset = plan[np.searchsorted(order, length << 40 | rank, side="right") - 1].T
            rank = rank - first
            yield (batch.drop_columns(["rank"]).append_column("sequence_id", pa.array(sequence + rank // each))
                   .append_column("offset", pa.array(offset + rank % each * length)))

    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema).select(*[c for c in pieces.columns if c != "block"], "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, max_documents: int | None = None, max_attention: int | None = None, release: bool = False) -> DataFrame:
    """Places of whole documents in sequences of at most 4096 tokens, with a checksum of each piece's ids instead of the ids.

    The other limits are those of ``pack``, and ``release`` is that of ``token_pieces``. Pieces are cut short enough for ``max_attention``.
    """
    pieces = token_pieces(docs, tokenizer, min(4096, math.isqrt(max_attention or 4096 ** 2)), release=release)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, max_documents=max_documents, max_attention=max_attention)
