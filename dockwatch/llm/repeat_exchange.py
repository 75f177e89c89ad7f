"""Find spans that several documents share, without moving or pairing the documents.

Documents are cut into batches of consecutive ``doc_id``. Each batch sends the
64-bit names of its spans, every name once, to the part of the name space that
owns them; the part answers each batch with the names that other batches sent
too. So a span that a third of all documents holds costs one name per batch,
never a pair of documents, and no text leaves its batch.

All batches read one exchange of the texts, which Spark reuses between steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text per batch. A task holds one batch and a few arrays of eight bytes for each of its bytes.
BATCH_BYTES = 3 << 20

NAMES = "part int, batch int, names binary, notes binary"

#: A name's note, as wide as a sender needs: a flag, a check value, or nothing.
NOTE = np.uint32


def in_batches(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> tuple[DataFrame, int]:
    """(batch, doc_id, text) and the number of parts for names; smaller ids never lie in later batches.

    A null text counts as empty, and a null id as the smallest possible one.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    count = max(1, -(-size // batch_bytes))
    parts = max(count, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    edges = docs.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.2 / count) if count > 1 else []
    if not edges:
        return docs.select(F.lit(0).alias("batch"), "doc_id", "text"), parts
    number = Bucketizer(splits=[-float("inf"), *sorted(set(edges)), float("inf")], inputCol="at", outputCol="in_batch")
    placed = number.transform(docs.withColumn("at", F.col("doc_id").cast("double")))
    return placed.select(F.col("in_batch").cast("int").alias("batch"), "doc_id", "text"), parts


def sorted_texts(table: pa.Table) -> pa.Table:
    """A batch's documents in the order that decides which copy is the first."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def rough(names: np.ndarray) -> np.ndarray:
    """Names cut to 40 bits, enough where a later step compares the spans in full."""
    return names & ~np.uint64((1 << 24) - 1)


def _packed(values: np.ndarray) -> bytes:
    """Sorted or small numbers with their high bytes, mostly zeros, side by side, so that the shuffle compresses them."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _steps(names: np.ndarray) -> np.ndarray:
    return np.diff(names, prepend=np.uint64(0))


def _unpacked(blob: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def post(batch: int, names: np.ndarray, notes: np.ndarray, parts: int) -> pa.Table:
    """Rows that carry a batch's sorted, distinct names to their parts; low names go to low parts."""
    bounds = np.searchsorted(names, (np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)))
    bounds = np.concatenate([[0], bounds, [len(names)]])
    full = np.flatnonzero(np.diff(bounds))
    return pa.table({"part": pa.array(full, pa.int32()), "batch": pa.array(np.full(len(full), batch), pa.int32()),
                     "names": pa.array([_packed(_steps(names[bounds[i]:bounds[i + 1]])) for i in full], pa.binary()),
                     "notes": pa.array([_packed(notes[bounds[i]:bounds[i + 1]]) for i in full], pa.binary())})


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All names and notes of some rows, and how many each row holds."""
    names = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in table["names"].to_pylist()]
    notes = [_unpacked(x, NOTE) for x in table["notes"].to_pylist()]
    return np.concatenate([np.empty(0, np.uint64), *names]), np.concatenate([np.empty(0, NOTE), *notes]), np.array([len(x) for x in names], np.int64)


def answers(sent: DataFrame, judge: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """For each batch, the names that ``judge`` keeps, with the notes that it gives them.

    ``judge(names, batches, notes)`` sees all senders of a part's names, sorted
    by name and then batch, and returns a mask and new notes.
    """
    def decide(table: pa.Table) -> pa.Table:
        names, notes, count = unpack(table)
        batches = np.repeat(table["batch"].to_numpy(), count)
        order = np.lexsort((batches, names))
        names, batches, notes = names[order], batches[order], notes[order]
        keep, notes = judge(names, batches, notes)
        names, batches, notes = names[keep], batches[keep], notes[keep]
        order = np.argsort(batches, kind="stable")
        names, batches, notes = names[order], batches[order], notes[order]
        to, first = np.unique(batches, return_index=True)
        ends = np.append(first[1:], len(batches))
        return pa.table({"part": pa.array(np.full(len(to), table["part"][0].as_py()), pa.int32()), "batch": pa.array(to, pa.int32()),
                         "names": pa.array([_packed(_steps(names[a:b])) for a, b in zip(first, ends)], pa.binary()),
                         "notes": pa.array([_packed(notes[a:b]) for a, b in zip(first, ends)], pa.binary())})

    return sent.groupBy("part").applyInArrow(decide, NAMES)


def new_names(names: np.ndarray) -> np.ndarray:
    """Where each run of equal sorted names begins."""
    return np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(names) else np.empty(0, np.int64)


def sent_earlier(names: np.ndarray, batches: np.ndarray, notes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Judge for ``answers``: keep a name if an earlier batch sent the same name with the same note."""
    same = np.zeros(len(names), bool)
    same[1:] = (names[1:] == names[:-1]) & (notes[1:] == notes[:-1])
    return same, notes


class NameSet:
    """Membership of many names in an answer: a bitmap settles most of them, a search the rest."""

    def __init__(self, table: pa.Table):
        names, notes, _ = unpack(table)
        order = np.argsort(names, kind="stable")
        self.names, self.notes = names[order], notes[order]
        self._map = np.zeros(1 << 22, bool)
        self._map[names >> np.uint64(42)] = True

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the given names that the set holds, and of their first entries in the set."""
        at = np.flatnonzero(self._map[names >> np.uint64(42)])
        place = np.searchsorted(self.names, names[at])
        hit = place < len(self.names)
        hit[hit] = self.names[place[hit]] == names[at[hit]]
        return at[hit], place[hit]

    def has(self, names: np.ndarray, notes: np.ndarray) -> np.ndarray:
        """Mask of the given names that the set holds with the same note."""
        out = np.zeros(len(names), bool)
        at, place = self.find(names)
        out[at] = self.notes[place] == notes[at]
        return out
