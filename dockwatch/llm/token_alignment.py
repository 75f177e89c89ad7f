"""Align the tokens of two tokenizers over the same texts.

Both sides cut a text's bytes into tokens. Each token is matched with the token
of the other side that covers its first byte; the matches of both directions
together are all overlaps. Where two overlapping tokens end at the same byte,
both sides agree on a cut: the tokens between two such cuts form a group, and
the two tokens that end there are linked.

Of two linked tokens the shorter one is the end of the longer one. So the number of
different links is bounded by the lengths of the two vocabularies' tokens,
whatever the corpus holds, and a table of their counts can be broadcast.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.llm.byte_tokens import ByteTokenizer
from dockwatch.llm.text_arrays import owners, text_chunks

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"

#: Bytes of text that are aligned at once.
CHUNK = 1 << 20


class _Side:
    """One side's tokens: how to encode texts, the bytes of each token, and its id as text with a mark after it."""

    def __init__(self, encode, names: list[bytes], within: str, last: str):
        self.encode, self.names = encode, names
        self.sizes = np.array([len(name) for name in names])
        self.within, self.last = (np.array([f"{i}{mark}" for i in range(len(names))], object) for mark in (within, last))

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether the tokens are the text byte for byte, with a space before it."""
        return b"".join(map(self.names.__getitem__, ids.tolist())) == b" " + text


@lru_cache(maxsize=1)
def _sides(byte_level: bytes, pieces: bytes) -> tuple[_Side, _Side]:
    """Both tokenizers, once for each worker process. The second puts a space before a text itself."""
    from sentencepiece import SentencePieceProcessor

    a = ByteTokenizer(byte_level, plain=True)
    b = SentencePieceProcessor(model_proto=pieces)
    names = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]
    return (_Side(lambda texts: [np.frombuffer(x, np.uint32) for x in a.encode([b" " + text for text in texts])], a.token_bytes(), ",", "|"),
            _Side(lambda texts: [np.array(x, np.uint32) for x in b.encode(texts, num_threads=1)], names, ",", ";"))


def _table(side: _Side, ids: np.ndarray, document: np.ndarray) -> pd.DataFrame:
    """Tokens in order, with the bytes at which they start and end in the batch."""
    end = np.cumsum(side.sizes[ids])
    return pd.DataFrame({"document": document, "start": end - side.sizes[ids], "end": end, "token": np.arange(len(ids))})


def _shared_ends(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens of both sides that end together."""
    covering = [pd.merge_asof(x, y, on="start", by="document", suffixes=names) for x, y, names in ((a, b, ("_a", "_b")), (b, a, ("_b", "_a")))]
    partner = np.full(len(a), -1)
    for overlap in covering:
        ends = overlap["end_a"].to_numpy() == overlap["end_b"].to_numpy()
        partner[overlap["token_a"].to_numpy()[ends].astype(np.int64)] = overlap["token_b"].to_numpy()[ends]
    links = np.flatnonzero(partner >= 0)
    return links, partner[links]


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Tokens, groups and links of every document.

    ``byte_level`` (side A) and ``pieces`` (side B) are the contents of a
    byte-level and a SentencePiece tokenizer file; both read a space and the text. Returns ``doc_id``, the
    numbers of tokens, groups and links, ``groups`` as text (``a1,a2|b1;a3|b2``) and
    ``links``, the linked pairs as 64-bit integers, A's id in the upper half and B's in the lower.
    Texts that are null, empty, or that a tokenizer changes have no tokens. A document that is repeated
    is aligned each time. Other columns than ``doc_id`` and ``text`` are ignored. Memory follows the longest text.
    """
    def align(batches):
        first, second = _sides(byte_level, pieces)
        none = np.empty(0, np.uint32)
        for table in text_chunks(batches, CHUNK):
            texts = table["text"].cast(pa.large_binary()).to_pylist()
            encoded = zip(texts, *(side.encode([text or b"" for text in texts]) for side in (first, second)))
            # Byte-level tokens can only lose bytes, never change them.
            both = [(a, b) if text and first.sizes[a].sum() == len(text) + 1 and second.spells(b, text) else (none, none) for text, a, b in encoded]
            ids_a, ids_b = (np.concatenate([x[side] for x in both]) for side in (0, 1))
            from_a, from_b = (np.append(0, np.cumsum([len(x[side]) for x in both])) for side in (0, 1))
            a, b = _shared_ends(_table(first, ids_a, owners(from_a)), _table(second, ids_b, owners(from_b)))
            from_link = np.searchsorted(a, from_a)
            groups = _spelled(first, second, ids_a, ids_b, a, b)
            start = from_a + from_b
            pairs = ids_a[a].astype(np.int64) << 32 | ids_b[b]
            yield pa.RecordBatch.from_pydict({
                "doc_id": table["doc_id"].combine_chunks(), "n_a": np.diff(from_a), "n_b": np.diff(from_b), "n_groups": np.diff(from_link), "n_links": np.diff(from_link),
                "groups": ["".join(groups[i:j])[:-1] for i, j in zip(start[:-1], start[1:])],
                "links": pa.array([pairs[i:j].tobytes() for i, j in zip(from_link[:-1], from_link[1:])], pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def _spelled(first: _Side, second: _Side, ids_a: np.ndarray, ids_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[str]:
    """All ids as text in the order of their groups, A's before B's, each with the mark that follows it."""
    out = np.empty(len(ids_a) + len(ids_b), object)
    size_a, size_b = np.diff(a, prepend=-1), np.diff(b, prepend=-1)
    place_a = np.arange(len(ids_a)) + np.repeat(b + 1 - size_b, size_a)
    place_b = np.arange(len(ids_b)) + np.repeat(a + 1, size_b)
    out[place_a], out[place_b] = first.within[ids_a], second.within[ids_b]
    out[place_a[a]], out[place_b[b]] = first.last[ids_a[a]], second.last[ids_b[b]]
    return out.tolist()


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): how many links of the corpus hold each pair, and whether B's token has none that is more frequent."""
    def count(batches):
        for batch in batches:
            pairs, counts = np.unique(np.frombuffer(b"".join(batch["links"].to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs, "count": counts})

    counts = aligned.select("links").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def rated_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``links`` but with ``n_best`` (links that are the most frequent of their B token) and ``count_sum`` (over all links).

    ``aligned`` is read twice, so pass a stored table.
    """
    # One row for each pair of tokens of which one ends in the other: a few hundred thousand for any corpus.
    counts = link_counts(aligned).toPandas().sort_values("pair")
    known = aligned.sparkSession.sparkContext.broadcast(tuple(counts[c].to_numpy() for c in ("pair", "count", "best")))

    def rate(batches):
        pairs, count, best = known.value
        for batch in batches:
            links = batch["links"].to_pylist()
            ends = np.append(0, np.cumsum([len(x) // 8 for x in links]))
            at = np.searchsorted(pairs, np.frombuffer(b"".join(links), np.int64))
            totals = [np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[ends]) for values in (best, count)]
            yield batch.drop_columns(["links"]).append_column("n_best", pa.array(totals[0])).append_column("count_sum", pa.array(totals[1]))

    kept = aligned.drop("links", "n_best", "count_sum")
    return aligned.select(*kept.columns, "links").mapInArrow(rate, kept.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long")).schema)
