"""Find benchmark items inside documents, exact or lightly edited.

CGK embedding: a string is copied letter by letter, and after each letter a
random bit, the same for equal letters at equal times, says whether to move
on. Two strings that differ by few edits soon walk in step again, so most of
their embedded letters agree: edit distance has become Hamming distance.
Sampling a few embedded letters gives a hash key; many independent walks
reach the wanted recall, and the true edit distance decides.

Windows as long as an item are hashed only where an item may lie: a string
within ``e`` edits of an item of n bytes shares at least n - q + 1 - q * e of
its q-grams, so places with fewer are ruled out without loss.

Letter case does not count: items and documents are compared case-folded, and
what is found is given by its place in the document as it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.text_arrays import SpanHash, mix, owners, ranges, text_bytes, text_chunks

GRAM = 10

#: Walks and sampled letters for each. At 8 % random edits about one pair in 500 agrees in no walk.
WALKS, LETTERS = 48, 3

#: Benchmark text compared in one pass over the documents; a larger benchmark takes several passes.
PASS_BYTES = 4 << 20

#: Bytes of text searched at once. Their hashes take about 25 times as much memory.
CHUNK = 1 << 20

MATCHES = "doc_id long, item_id long, start long, length long, edits int"


def cgk_keys(strings: np.ndarray, lengths: np.ndarray, walks: int = WALKS, letters: int = LETTERS) -> np.ndarray:
    """One hash key per walk and string. Row k of ``strings`` holds ``lengths[k]`` bytes and then zeros."""
    count, width = strings.shape
    padded = np.zeros((count, width + 1), np.uint8)
    padded[:, :width] = strings
    flat, base = padded.ravel(), np.arange(count) * (width + 1)
    at = np.zeros((walks, count), np.int64)
    keys = np.zeros((walks, count), np.uint64)
    share = mix(np.arange(walks * letters, dtype=np.uint64)).reshape(walks, letters).astype(float) / 2.0 ** 64
    wanted = (share[:, :, None] * 1.8 * lengths).astype(np.int64)
    walk = np.arange(walks, dtype=np.uint64)[:, None] << np.uint64(32)
    for time in range(int(1.8 * lengths.max(initial=0)) + 1):
        letter = flat[base + at]
        sampled = (wanted == time).any(axis=1)
        keys[sampled] = mix(keys[sampled] * np.uint64(31) + letter[sampled] + np.uint64(1))
        moves = mix(walk + np.arange(256, dtype=np.uint64) + np.uint64(time << 8)) & np.uint64(1)
        at = np.minimum(at + moves[np.arange(walks)[:, None], letter].astype(np.int64), width)
    return mix(keys + mix(lengths.astype(np.uint64))) + np.arange(walks, dtype=np.uint64)[:, None]


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The fewest edits that turn the item into some part of the text, and that part's start and end."""
    best, start = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    step = np.arange(len(text) + 1)
    for letter in item:
        change = np.append(best[0] + 1, np.minimum(best[:-1] + (text != letter), best[1:] + 1))
        begin = np.append(start[0], np.where(best[:-1] + (text != letter) <= best[1:] + 1, start[:-1], start[1:]))
        low = np.minimum.accumulate(change - step)
        source = np.maximum.accumulate(np.where(change - step == low, step, 0))
        best, start = low + step, begin[source]
    end = int(best.argmin())
    return int(best[end]), int(start[end]), end


class Items:
    """Benchmark items, their q-grams by place, and their keys."""

    def __init__(self, ids: list[int], texts: list[str], share: float):
        self.ids = np.array(ids, np.int64)
        self.bytes = [np.frombuffer(x.casefold().encode(), np.uint8) for x in texts]
        self.length = np.array([len(x) for x in self.bytes], np.int64)
        # Few enough edits that one whole q-gram at least is left.
        self.edits = np.minimum((share * self.length).astype(np.int64), (self.length - GRAM) // GRAM)
        self.need = self.length - GRAM + 1 - GRAM * self.edits
        grams = [SpanHash(x).rolling(GRAM) for x in self.bytes]
        self.own = grams
        names, item = np.concatenate(grams), np.repeat(np.arange(len(grams)), [len(x) for x in grams])
        offset = np.concatenate([np.arange(len(x)) for x in grams])
        order = np.argsort(names, kind="stable")
        self.grams, self.item, self.offset = names[order], item[order], offset[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[names >> np.uint64(42)] = True
        keys = cgk_keys(_rows(self.bytes), self.length)
        self.key_item = np.tile(np.arange(len(texts)), WALKS)
        order = np.argsort(keys.ravel(), kind="stable")
        self.keys, self.key_item = keys.ravel()[order], self.key_item[order]


def _folded(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts case-folded, and where each begins now: some letters change their number of bytes."""
    texts = [data[a:b].tobytes().decode(errors="surrogateescape").casefold().encode(errors="surrogateescape") for a, b in zip(starts[:-1], starts[1:])]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _letter_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where letters begin and end in the folded text, and the same edges in the text itself."""
    if text.isascii():
        return np.array([0, len(text)]), np.array([0, len(text)])
    letters = text.decode(errors="surrogateescape")
    folded, whole = ([len(x.encode(errors="surrogateescape")) for x in form] for form in (map(str.casefold, letters), letters))
    return np.cumsum([0, *folded]), np.cumsum([0, *whole])


def _rows(strings: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(strings), max(map(len, strings), default=0)), np.uint8)
    for row, x in zip(out, strings):
        row[:len(x)] = x
    return out


def _matching(sorted_names: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (index in names, index in sorted_names) with equal values."""
    low, high = (np.searchsorted(sorted_names, names, side=side) for side in ("left", "right"))
    return np.repeat(np.arange(len(names)), high - low), ranges(low, high - low)


def _windows(items: Items, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the item-sized windows that hold enough of one item's q-grams."""
    names = SpanHash(data).rolling(GRAM)
    at = np.flatnonzero(items.seen[names >> np.uint64(42)])
    hit, entry = _matching(items.grams, names[at])
    item, place = items.item[entry], at[hit]
    doc = np.searchsorted(starts, place, side="right") - 1
    # Grams of one copy lie on nearby diagonals: place less offset varies by the edits at most.
    begin = place - items.offset[entry]
    order = np.lexsort((begin, doc, item))
    item, doc, begin = item[order], doc[order], begin[order]
    more = items.need[item] - 1
    last = np.arange(len(item)) + more
    ok = last < len(item)
    k = np.flatnonzero(ok)
    end = last[k]
    k = k[(item[end] == item[k]) & (doc[end] == doc[k]) & (begin[end] - begin[k] <= 2 * items.edits[item[k]])]
    middle = np.clip(begin[k + more[k] // 2], starts[doc[k]], None)
    found = np.unique(np.stack([middle, items.length[item[k]]], axis=1), axis=0)
    return found[:, 0], found[:, 1]


def find_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.08) -> DataFrame:
    """Where documents hold an item within ``share`` of its length in edits: ``doc_id``, ``item_id``, ``start``, ``length``, ``edits``.

    Lengths, offsets and edits count UTF-8 bytes; a letter in another case is
    no edit. A document returns one row
    for each item in it, with its closest copy (the first of equals). Items of
    fewer than 10 bytes or without text are not searched for, and an item
    allows fewer edits where ``share`` would leave none of its 10-byte strings
    whole. Null texts hold nothing; null ids stay null; repeated rows and items
    return rows of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.octet_length("text") >= GRAM)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES)
    found = spark.createDataFrame([], MATCHES)
    for number in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        if part:
            items = spark.sparkContext.broadcast(Items([r["item_id"] for r in part], [r["text"] for r in part], share))
            found = found.union(docs.mapInArrow(_search(items), MATCHES))
    return found


def _search(shared):
    def search(batches):
        items = shared.value
        for table in text_chunks(batches, CHUNK):
            original, edges = text_bytes(table["text"])
            data, starts = _folded(original, edges)
            begin, length = _windows(items, data, starts)
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            if len(begin):
                end = starts[np.searchsorted(starts, begin, side="right")]
                keys = cgk_keys(_rows([data[a:min(a + n, z)] for a, n, z in zip(begin, length, end)]), length)
                hit, entry = _matching(items.keys, keys.ravel())
                for window, item in np.unique(np.stack([hit % len(begin), items.key_item[entry]], axis=1), axis=0).tolist():
                    slack = int(2 * items.edits[item])
                    doc = int(np.searchsorted(starts, begin[window], side="right")) - 1
                    low = max(int(starts[doc]), int(begin[window]) - slack)
                    text = data[low:min(int(starts[doc + 1]), int(begin[window] + length[window]) + slack)]
                    exact = text.tobytes().find(items.bytes[item].tobytes())
                    # Words repeated over and over meet the same few q-grams of an item again and again; each counts once here.
                    if exact < 0 and np.isin(items.own[item], SpanHash(text).rolling(GRAM)).sum() < items.need[item]:
                        continue
                    edits, a, b = (0, exact, exact + int(items.length[item])) if exact >= 0 else closest(items.bytes[item], text)
                    if edits <= items.edits[item]:
                        place = edits, low + a - int(starts[doc]), b - a
                        best[doc, item] = min(best.get((doc, item), place), place)
            where = pa.array([doc for doc, _ in best], pa.int64())
            letters = {doc: _letter_edges(original[edges[doc]:edges[doc + 1]].tobytes()) for doc in {doc for doc, _ in best}}
            for (doc, item), (edits, a, size) in best.items():
                a, b = np.interp([a, a + size], *letters[doc])
                best[doc, item] = edits, int(a), int(np.ceil(b)) - int(a)
            values = np.array(list(best.values()), np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_pydict({
                "doc_id": table["doc_id"].combine_chunks().take(where), "item_id": items.ids[[item for _, item in best]] if best else np.empty(0, np.int64),
                "start": values[:, 1], "length": values[:, 2], "edits": values[:, 0].astype(np.int32)})

    return search
