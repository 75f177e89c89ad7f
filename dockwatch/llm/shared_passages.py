"""Remove word passages that an earlier document already holds.

Fixed-block anchors: a passage of ``window`` words always holds one whole
block of ``(window + 1) // 2`` words that begins at a multiple of that length,
in whichever document it lies. So the index needs only the non-overlapping
blocks, and every rolling window of block length probes it. Around blocks that
another document probes, hits grow to maximal repeats: all windows that hold
such a block are compared whole, and those found earlier merge into runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockwatch.llm import repeat_exchange as ex
from dockwatch.llm.text_arrays import SpanHash, joined_spans, owners, text_bytes, word_spans

REPORT = "doc_id long, n_words long, n_removed long, kept_text string"


class _Words:
    """The words of a batch of documents, and hashes of their sequences."""

    def __init__(self, table: pa.Table, window: int):
        self.ids = table["doc_id"].to_numpy()
        self.data, starts = text_bytes(table["text"])
        self.begin, self.end, self.first = word_spans(self.data, starts)
        words = SpanHash(self.data)(self.begin, self.end)
        self.doc = owners(self.first)
        self.hash, self.check = SpanHash(words), SpanHash(words, seed=1)
        self.window, self.block = window, (window + 1) // 2

    def whole(self, length: int) -> np.ndarray:
        """Mask of the word positions where ``length`` words of one document begin."""
        n = len(self.doc)
        out = np.zeros(n, bool)
        if n >= length:
            out[:n - length + 1] = self.doc[:n - length + 1] == self.doc[length - 1:]
        return out

    def blocks(self) -> np.ndarray:
        """Mask of the positions where an index block begins."""
        return self.whole(self.block) & ((np.arange(len(self.doc)) - self.first[self.doc]) % self.block == 0)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, name and check value of every window."""
        at = np.flatnonzero(self.whole(self.window))
        return at, self.hash(at, at + self.window), self.check(at, at + self.window).astype(ex.NOTE)


def remove_shared_passages(docs: DataFrame, window: int = 13, batch_bytes: int = ex.BATCH_BYTES) -> DataFrame:
    """Drop every word inside a ``window``-word sequence that also begins in a document with a smaller id.

    Takes ``doc_id`` and ``text`` and returns one row per document: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the words that stay joined by
    single spaces. Windows are judged on the texts as given, so a removal never
    hides another. Words are runs of anything but ASCII white space, compared
    byte for byte. A null or empty text has no words and returns as empty text;
    a null id counts as the smallest and returns as null. Rows that share an id
    are no copies of each other. Other columns are ignored.
    """
    texts, parts = ex.in_batches(docs, batch_bytes)
    by_batch = texts.groupBy("batch")

    def offer_blocks(table: pa.Table) -> pa.Table:
        words = _Words(table, window)
        at = np.flatnonzero(words.whole(words.block))
        # The lowest bit of a name tells whether the batch has it as an index block.
        names = ex.rough(words.hash(at, at + words.block)) | np.uint64(1)
        names = np.sort(names - (~words.blocks()[at]).astype(np.uint64))
        last = np.append(names[1:] >> np.uint64(1) != names[:-1] >> np.uint64(1), True) if len(names) else np.empty(0, bool)
        names = names[last]
        return ex.post(table["batch"][0].as_py(), names, np.zeros(len(names), ex.NOTE), parts)

    def probed(names: np.ndarray, batches: np.ndarray, notes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs = ex.new_names(names >> np.uint64(1))
        size = np.diff(np.append(runs, len(names)))
        indexed = np.bitwise_or.reduceat(names & np.uint64(1), runs) > 0 if len(runs) else np.empty(0, bool)
        return np.repeat((size > 1) & indexed, size), np.zeros(len(names), ex.NOTE)

    def offer_windows(left: pa.Table, right: pa.Table) -> pa.Table:
        words = _Words(left, window)
        hits = ex.NameSet(right)
        block = np.flatnonzero(words.blocks())
        names = ex.rough(words.hash(block, block + words.block)) | np.uint64(1)
        hit = np.zeros(len(words.doc) + words.block, bool)
        for low in (0, 1):
            hit[block[hits.find(names - np.uint64(low))[0]]] = True
        at, names, checks = words.windows()
        offset = at - words.first[words.doc[at]]
        inner = at + (-offset) % words.block
        at, names, checks = (x[hit[inner]] for x in (at, names, checks))
        names, where = np.unique(names, return_index=True)
        return ex.post(left["batch"][0].as_py(), names, checks[where], parts)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        left = ex.sorted_texts(left)
        words = _Words(left, window)
        at, names, checks = words.windows()
        earlier = ex.NameSet(right).has(names, checks)
        ids = words.ids[words.doc[at]]
        order = np.lexsort((ids, names))
        runs = ex.new_names(names[order])
        smallest = np.repeat(ids[order[runs]], np.diff(np.append(runs, len(at)))) if len(at) else ids
        earlier[order] |= smallest < ids[order]
        change = np.zeros(len(words.doc) + 1, np.int64)
        np.add.at(change, at[earlier], 1)
        np.add.at(change, at[earlier] + window, -1)
        covered = np.cumsum(change[:-1]) > 0
        total = np.diff(words.first)
        removed = np.add.reduceat(np.append(covered, False).astype(np.int64), words.first[:-1]) * (total > 0)
        kept = joined_spans(words.data, words.begin[~covered], words.end[~covered], total - removed)
        ids = pa.array(words.ids, mask=words.ids == -(1 << 63))
        return pa.table({"doc_id": ids, "n_words": total, "n_removed": removed, "kept_text": kept})

    blocks = ex.answers(by_batch.applyInArrow(offer_blocks, ex.NAMES), probed)
    windows = by_batch.cogroup(blocks.groupBy("batch")).applyInArrow(offer_windows, ex.NAMES)
    return by_batch.cogroup(ex.answers(windows, ex.sent_earlier).groupBy("batch")).applyInArrow(cut, REPORT)
