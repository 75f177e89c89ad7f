"""Numpy views of Arrow text columns: bytes, words, and hashes of any byte or word span.

A column's texts lie one after another in one byte array, so whole batches
are hashed at once. A span's hash comes from two prefix sums; spans that are
equal byte for byte have equal hashes wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: The six ASCII characters that separate words.
SEPARATORS = b" \t\n\v\f\r"

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs stay equal, all others spread over the whole range."""
    x = np.array(x, np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins (one more entry for the end). Null counts as empty."""
    parts, starts, at = [], [np.zeros(1, np.int64)], 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.fill_null("").cast(pa.large_string())
        if len(chunk):
            ends = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
            data = chunk.buffers()[2]
            parts.append(np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data and ends[-1] > ends[0] else np.empty(0, np.uint8))
            starts.append(ends[1:] - ends[0] + at)
            at = int(starts[-1][-1])
    return np.concatenate(parts) if parts else np.empty(0, np.uint8), np.concatenate(starts)


def text_chunks(batches: Iterable[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.Table]:
    """Batches with a ``text`` column, cut so that each holds about ``size`` bytes of text."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        ends = text_bytes(table["text"])[1][1:]
        edges = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
        yield from (table.slice(a, b - a) for a, b in zip(edges[:-1], edges[1:]) if b > a)


_KEPT: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the seed's odd base and of its inverse, kept for the longest input so far."""
    if seed not in _KEPT or len(_KEPT[seed][0]) < size:
        base = int(mix(np.array([seed + 1], np.uint64))[0]) & ~7 | 5
        both = []
        for x in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size + size // 8, x, np.uint64)
            steps[:1] = 1
            both.append(np.multiply.accumulate(steps))
        _KEPT[seed] = both[0], both[1]
    return _KEPT[seed]


class SpanHash:
    """Hashes of spans of ``values`` (bytes, or 64-bit hashes of words)."""

    def __init__(self, values: np.ndarray, seed: int = 0):
        n = len(values)
        up, self._down = _powers(n + 1, seed)
        if values.dtype == np.uint8:
            values = mix(np.arange(256, dtype=np.uint64) + np.uint64(1000 * (seed + 1)))[values]
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * up[:n], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each span from start to before end."""
        length = np.asarray(end - start).astype(np.uint64)
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + length * _ODD)

    def rolling(self, length: int) -> np.ndarray:
        """The hashes of all spans of one length, by start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n] + np.full(1, length, np.uint64) * _ODD)


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the index of each text's first word (one more entry for the end)."""
    gap = np.zeros(256, bool)
    gap[list(SEPARATORS)] = True
    inside = ~gap[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(begin, starts)


def owners(starts: np.ndarray) -> np.ndarray:
    """For each element, the index of the text that holds it."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of all ranges, one range after another."""
    total = int(count.sum())
    if not total:
        return np.empty(0, np.int64)
    return np.arange(total) + np.repeat(begin - (np.cumsum(count) - count), count)


def joined_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray, count: np.ndarray) -> pa.StringArray:
    """Texts made of spans joined by one space; ``count`` says how many spans each text takes."""
    size = end - begin + 1
    out = np.append(data, np.uint8(32))[ranges(begin, size)]
    stops = np.cumsum(size)
    out[stops - 1] = 32
    # The space after a text's last span belongs to no text.
    last = np.concatenate([[0], stops])[np.cumsum(count)]
    drop = last[count > 0] - 1
    out = np.delete(out, drop)
    offsets = np.concatenate([[0], last - np.cumsum(count > 0)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(count), pa.py_buffer(offsets), pa.py_buffer(out))
