"""Remove byte strings that occur earlier in the corpus, by buckets of suffixes and hashes of windows.

A suffix array would sort every suffix of the corpus to a depth of ``length``
bytes. Here suffixes are only dealt to buckets by their first q bytes, and
buckets of one are settled.

q is half the length. Of each ``length``-byte window only one suffix is
entered, the one with the least bucket in it; equal windows choose equally, so
one suffix in about 25 stands for all. A bucket whose suffixes all lie in the same
surroundings is matched as a whole; only buckets with mixed surroundings are
matched window by window. A window's name is a hash of all its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockwatch.llm import repeat_exchange as ex
from dockwatch.llm.text_arrays import SpanHash, owners, ranges, text_bytes

REPORT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


class _Suffixes:
    """A batch's bytes, its windows, and the suffix that stands for each of them."""

    def __init__(self, table: pa.Table, length: int):
        self.ids = table["doc_id"].to_numpy()
        self.data, self.starts = text_bytes(table["text"])
        self.length, self.q = length, length // 2
        self._hash, self._check = SpanHash(self.data), SpanHash(self.data, seed=1)
        self.buckets = self._hash.rolling(self.q)

    def windows(self) -> np.ndarray:
        """Mask of the offsets where a window of one document begins."""
        n = len(self.data)
        out = np.zeros(n + 1, np.int8)
        long = np.diff(self.starts) >= self.length
        out[self.starts[:-1][long]] = 1
        out[self.starts[1:][long] - self.length + 1] -= 1
        return np.cumsum(out[:n], dtype=np.int8) > 0

    def chosen(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes entered, and for each the first window that it stands for and how many."""
        at = np.flatnonzero(self.windows())
        if not len(at):
            return at, at, at
        # The leftmost least bucket of each window: high bits compare buckets, low bits hold the offset.
        width = self.length - self.q + 1
        low = np.uint64((1 << 32) - 1)
        key = self.buckets & ~low | np.arange(len(self.buckets), dtype=np.uint64)
        key = np.append(key, np.full(-len(key) % width, ~np.uint64(0))).reshape(-1, width)
        ahead = np.minimum.accumulate(key, axis=1).ravel()
        behind = np.minimum.accumulate(key[:, ::-1], axis=1)[:, ::-1].ravel()
        least = (np.minimum(behind[at], ahead[at + width - 1]) & low).astype(np.int64)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        return least[first], at[first], np.diff(np.append(first, len(at)))

    def names(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Name and check value of spans, two hashes of all their bytes."""
        return self._hash(begin, end), self._check(begin, end).astype(np.uint16).astype(ex.NOTE)

    def window_names(self) -> np.ndarray:
        """The name of the window at every offset."""
        return self._hash.rolling(self.length)

    def among(self, known: ex.NameSet, begin: np.ndarray, end: np.ndarray, names: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Those of the given spans that a set of names holds."""
        hit, place = known.find(self._hash(begin, end) if names is None else names)
        begin, end = begin[hit], end[hit]
        same = self.names(begin, end)[1] == known.notes[place]
        return begin[same], end[same]


def remove_repeated_bytes(docs: DataFrame, length: int = 100, batch_bytes: int = ex.BATCH_BYTES) -> DataFrame:
    """Drop every byte inside a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or in the same document at
    a smaller offset; overlapping repeats count. Takes ``doc_id`` and ``text``
    (as UTF-8 bytes; null is empty) and returns one row per document:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept``, the bytes that stay. A removal may split a character, so
    ``kept`` is binary. Strings are judged on the texts as given. Rows that
    share an id are ordered by text, a null id counts as the smallest and
    returns as null, and other columns are ignored.
    """
    texts, parts = ex.in_batches(docs, batch_bytes)
    by_batch = texts.groupBy("batch")
    mixed = ex.NOTE(0)

    def offer_buckets(table: pa.Table) -> pa.Table:
        text = _Suffixes(table, length)
        at, first, count = text.chosen()
        names = ex.rough(text.buckets[at])
        around = text.names(first, first + count - 1 + length)[0].astype(ex.NOTE) | ex.NOTE(1)
        order = np.lexsort((around, names))
        names, around = names[order], around[order]
        runs = ex.new_names(names)
        ends = np.append(runs[1:], len(names)) - 1
        notes = np.where(around[runs] == around[ends], around[runs], mixed)
        return ex.post(table["batch"][0].as_py(), names[runs], notes, parts)

    def shared(names: np.ndarray, batches: np.ndarray, notes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs = ex.new_names(names)
        size = np.diff(np.append(runs, len(names)))
        alike = np.minimum.reduceat(notes, runs) == np.maximum.reduceat(notes, runs)
        return np.repeat(size > 1, size), np.where(np.repeat(alike, size), notes, mixed)

    def offer_spans(left: pa.Table, right: pa.Table) -> pa.Table:
        text = _Suffixes(left, length)
        at, first, count = text.chosen()
        buckets = ex.NameSet(right)
        open_, place = buckets.find(ex.rough(text.buckets[at]))
        single = buckets.notes[place] == mixed
        first, count = first[open_], count[open_]
        begin = np.concatenate([first[~single], ranges(first[single], count[single])])
        end = np.concatenate([(first + count - 1)[~single], begin[np.count_nonzero(~single):]]) + length
        names, checks = text.names(begin, end)
        names, where = np.unique(names, return_index=True)
        return ex.post(left["batch"][0].as_py(), names, checks[where], parts)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        left = ex.sorted_texts(left)
        text = _Suffixes(left, length)
        entered, first, count = text.chosen()
        earlier = ex.NameSet(right)
        change = np.zeros(len(text.data) + 1, np.int64)

        def remove(begin: np.ndarray, end: np.ndarray) -> None:
            np.add.at(change, begin, 1)
            np.add.at(change, end, -1)

        at = np.flatnonzero(text.windows())
        for begin, end, names in ((first, first + count - 1 + length, None), (at, at + length, text.window_names()[at])):
            remove(*text.among(earlier, begin, end, names))
        # Repeats within the batch: the windows of suffixes whose bucket holds another suffix of it.
        order = np.argsort(text.buckets[entered], kind="stable")
        equal = text.buckets[entered[order[1:]]] == text.buckets[entered[order[:-1]]]
        twice = order[np.append(False, equal) | np.append(equal, False)] if len(order) else order
        twice.sort()
        at = ranges(first[twice], count[twice])
        names = text.window_names()[at]
        order = np.argsort(names, kind="stable")
        later = at[order[1:][names[order[1:]] == names[order[:-1]]]]
        remove(later, later + length)
        gone = np.append(np.cumsum(change[:-1]) > 0, False)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = text.starts[:-1]
        opens[inner] = gone[inner]
        sums = [np.append(0, np.cumsum(x))[text.starts] for x in (gone, opens)]
        removed, spans = (np.diff(x) for x in sums)
        size = np.diff(text.starts)
        kept = np.append(0, np.cumsum(size - removed)).astype(np.int32)
        return pa.table({"doc_id": pa.array(text.ids, mask=text.ids == -(1 << 63)), "n_bytes": size, "n_removed": removed, "n_spans": spans,
                         "kept": pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(kept), pa.py_buffer(text.data[~gone[:-1]])])})

    buckets = ex.answers(by_batch.applyInArrow(offer_buckets, ex.NAMES), shared)
    spans = by_batch.cogroup(buckets.groupBy("batch")).applyInArrow(offer_spans, ex.NAMES)
    return by_batch.cogroup(ex.answers(spans, ex.sent_earlier).groupBy("batch")).applyInArrow(cut, REPORT)
