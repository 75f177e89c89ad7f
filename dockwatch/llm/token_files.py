"""Token ids of a corpus in binary files, for training jobs that read any document by its place.

A file holds the ids of many documents one after another, 2 or 4 bytes each.
Where each document ends, and which document it is, are two rising lists of
numbers after the ids, in Elias-Fano form: a few bits an entry instead of a
64-bit table, and any entry can still be read without its neighbours.

Layout: ids; document ends; document ids; a fixed-size trailer with the
lengths of these parts. Files are named in the table ``files`` beside them, and
only those count: a task that was lost or repeated leaves a file without an entry.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwatch.llm.byte_tokens import byte_tokenizer
from dockwatch.llm.text_arrays import text_chunks

#: Magic, bytes an id, documents, documents without an id, first id, bytes of the ends and of the ids' list.
TRAILER = struct.Struct("<8sqqqqqq")
MAGIC = b"TOKENS01"

#: A file is closed after so many ids.
FILE_TOKENS = 64 << 20


class RisingNumbers:
    """An Elias-Fano list of numbers that never fall.

    The low bits of each number are stored as they are. The high parts are
    counted out in a bit string in which entry i sets bit ``high + i``; the
    place of every 256th set bit is noted, so an entry is found in a short stretch.
    """

    HEAD, STEP = struct.Struct("<qqq"), 256

    def __init__(self, stored: bytes):
        self.size, self._width, marks = self.HEAD.unpack_from(stored)
        data = np.frombuffer(stored, np.uint8, offset=self.HEAD.size)
        low = -(-self.size * self._width // 8)
        self._marks = data[:4 * marks].view(np.uint32)
        self._low, self._high = data[4 * marks:4 * marks + low], data[4 * marks + low:]

    @classmethod
    def pack(cls, numbers: np.ndarray) -> bytes:
        numbers = np.asarray(numbers, np.uint64)
        size, top = len(numbers), int(numbers[-1]) if len(numbers) else 0
        width = max(0, (top // max(size, 1)).bit_length() - 1)
        low = (numbers[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
        places = (numbers >> np.uint64(width)).astype(np.int64) + np.arange(size)
        high = np.zeros(int(places[-1]) + 1 if size else 0, np.uint8)
        high[places] = 1
        marks = places[::cls.STEP].astype(np.uint32)
        return cls.HEAD.pack(size, width, len(marks)) + marks.tobytes() + np.packbits(low).tobytes() + np.packbits(high).tobytes()

    def select(self, first: int, last: int) -> np.ndarray:
        """The entries from ``first`` to before ``last``."""
        if first >= last:
            return np.empty(0, np.uint64)
        block = first // self.STEP
        begin = int(self._marks[block])
        stop = -(-last // self.STEP)
        end = int(self._marks[stop]) if stop < len(self._marks) else 8 * len(self._high)
        bits = np.unpackbits(self._high[begin // 8:-(-end // 8)])[begin % 8:]
        places = np.flatnonzero(bits)[first - block * self.STEP:last - block * self.STEP] + begin
        at = np.arange(first, last)
        from_bit, to_bit = first * self._width, last * self._width
        low = np.unpackbits(self._low[from_bit // 8:-(-to_bit // 8)])[from_bit % 8:][:to_bit - from_bit].reshape(last - first, self._width)
        value = (places - at).astype(np.uint64) << np.uint64(self._width)
        for bit in range(self._width):
            value |= low[:, bit].astype(np.uint64) << np.uint64(bit)
        return value


class _Writer:
    """One file that is being written."""

    def __init__(self, folder: str, width: int):
        self.name, self.width, self.tokens = f"{uuid.uuid4().hex}.tokens", width, 0
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        self._out = files.open_output_stream(f"{path}/{self.name}")
        self._ends: list[np.ndarray] = []
        self._docs: list[pa.Array] = []

    def add(self, docs: pa.Array, ids: list[bytes]) -> None:
        self._out.write(np.frombuffer(b"".join(ids), np.uint32).astype(f"<u{self.width}").tobytes())
        self._ends.append(self.tokens + np.cumsum([len(x) // 4 for x in ids]))
        self._docs.append(docs)
        self.tokens = int(self._ends[-1][-1])

    def close(self) -> int:
        """The number of documents in the file."""
        docs = pa.chunked_array(self._docs).combine_chunks()
        known = docs.drop_null().to_numpy()  # documents without an id come first
        first = int(known[0]) if len(known) else 0
        ends, names = RisingNumbers.pack(np.concatenate(self._ends)), RisingNumbers.pack(known.view(np.uint64) - np.uint64(first % (1 << 64)))
        self._out.write(ends + names + TRAILER.pack(MAGIC, self.width, len(docs), docs.null_count, first, len(ends), len(names)))
        self._out.close()
        return len(docs)


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = 0, file_tokens: int = FILE_TOKENS) -> None:
    """Encode every whole text, add ``end_id``, and write the ids in order of ``doc_id`` to new files in ``folder``.

    ``folder`` is a URI that all executors reach and that does not exist yet.
    ``tokenizer`` is the content of a byte-level tokenizer file. A null text
    counts as empty and gives only ``end_id``. Documents without an id come
    first; rows that share an id are all written, in a fixed order. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    def write(batches):
        encoder, part, number, file = byte_tokenizer(tokenizer, remembered=2_000_000), TaskContext.get().partitionId(), 0, None
        width = 2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        end = end_id.to_bytes(4, "little")

        def entry():
            documents = file.close()
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "name": file.name, "documents": documents, "tokens": file.tokens}])

        for table in text_chunks(batches):
            file = file or _Writer(folder, width)
            file.add(table["doc_id"].combine_chunks(), [ids + end for ids in encoder.encode(table["text"].fill_null("").cast(pa.large_binary()).to_pylist())])
            if file.tokens >= file_tokens:
                yield entry()
                number, file = number + 1, None
        if file:
            yield entry()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = ["doc_id", F.xxhash64("text")]
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, "part long, number long, name string, documents long, tokens long").write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    files = spark.read.parquet(f"{folder}/files")
    before = F.sum("tokens").over(Window.orderBy("part", "number")) - F.col("tokens")

    def read(batches):
        store, path = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['name']}") as file:
                    yield from _documents(file, row["start"])

    # One task for each file.
    listed = files.select("name", before.alias("start")).repartition(max(1, files.count()))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(file: pa.NativeFile, start: int, step: int = 2048):
    """The documents of one open file, ``step`` at a time."""
    size = file.size()
    magic, width, documents, unnamed, first, ends_size, names_size = TRAILER.unpack(file.read_at(TRAILER.size, size - TRAILER.size))
    if magic != MAGIC:
        raise ValueError("not a token file")
    index = file.read_at(ends_size + names_size, size - TRAILER.size - ends_size - names_size)
    ends, names = RisingNumbers(index[:ends_size]), RisingNumbers(index[ends_size:])
    begin = 0
    for at in range(0, documents, step):
        last = min(at + step, documents)
        stops = ends.select(at, last).astype(np.int64)
        starts = np.append(begin, stops[:-1])
        ids = np.frombuffer(file.read_at(width * int(stops[-1] - begin), width * begin), f"<u{width}").astype("<u4")
        known = names.select(max(0, at - unnamed), max(0, last - unnamed)) + np.uint64(first % (1 << 64))
        docs = pa.concat_arrays([pa.nulls(last - at - len(known), pa.int64()), pa.array(known.view(np.int64))])
        offsets = np.append(0, 4 * (stops - begin)).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "doc_id": docs, "start": start + starts, "n_tokens": stops - starts,
            "ids": pa.Array.from_buffers(pa.binary(), last - at, [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())])})
        begin = int(stops[-1])
