import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from dockwatch.llm.decontamination import Items, _search, closest, find_items

LETTERS = "abcdefghijklmnop é"


def prose(rng, size):
    return "".join(rng.choice(LETTERS) for _ in range(size))


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        place = rng.randrange(len(letters))
        letters[place:place + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
    return "".join(letters)


def fewest_edits(item, text):
    """Least edit distance of the item to any part of the text, cell by cell."""
    best = [0] * (len(text) + 1)
    for a in item:
        row = [best[0] + 1]
        for k, b in enumerate(text):
            row.append(min(best[k] + (a != b), best[k + 1] + 1, row[k] + 1))
        best = row
    return min(best)


def test_closest_equals_the_plain_table():
    rng = random.Random(1)
    for _ in range(150):
        item, text = (np.frombuffer("".join(rng.choice("abc") for _ in range(rng.randint(1, 14))).encode(), np.uint8) for _ in range(2))
        edits, start, end = closest(item, text)
        assert edits == fewest_edits(bytes(item), bytes(text)) and 0 <= start <= end <= len(text)
        assert edits == fewest_edits(bytes(item), bytes(text[start:end]))


def test_recall_and_precision_against_brute_force(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, rng.randint(60, 250))) for i in range(30)]
    rows, near = [], set()
    for i in range(400):
        item, text = rng.choice(items)
        edits = rng.choice([0, 2, int(len(text) * .05), int(len(text) * .3)])
        inside = edited(rng, text, edits) if i % 2 else ""
        rows.append((i, prose(rng, rng.randint(0, 300)) + inside + prose(rng, rng.randint(0, 300)), None))
        data = text.encode()
        if inside and fewest_edits(data, rows[-1][1].encode()) <= int(.08 * len(data)):
            near.add((i, item))
    rows += [(1000, items[3][1] + items[4][1] + " " + items[3][1], None), (None, items[5][1], None), (1001, None, None), (1002, "", None)]
    near |= {(1000, 3), (1000, 4), (None, 5)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    found = find_items(docs, spark.createDataFrame([*items, (77, None), (78, "short")], "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert len(found) == len(pairs) and pairs <= near
    assert len(pairs) >= 0.98 * len(near)
    texts, named = {r[0]: r[1] for r in rows}, dict(items)
    for r in found:
        part = texts[r.doc_id].encode()[r.start:r.start + r.length]
        assert r.edits == fewest_edits(named[r.item_id].encode(), part)


def test_letter_case_does_not_count(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, 120) + "Straße ΣΟΦΟΣ") for i in range(20)]
    # Letters before and inside the copy that take more or fewer bytes in another case.
    rows = [(i, "İ\u212aȺß " + text.upper() + " ẞ tail") for i, text in items]
    rows += [(i + 100, edited(rng, text, 4).title()) for i, text in items]
    found = find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i + more, i) for i, _ in items for more in (0, 100)}
    texts, named = dict(rows), dict(items)
    for r in found:
        part = texts[r.doc_id].encode()[r.start:r.start + r.length].decode()
        assert r.edits == fewest_edits(named[r.item_id].casefold().encode(), part.casefold().encode())
        assert r.doc_id >= 100 or (r.edits == 0 and part == named[r.item_id].upper())


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 2, "some text that is long enough")]))
    assert find_items(none, one).collect() == find_items(one, none).collect() == []


def test_memory_of_a_search_is_bounded():
    rng = random.Random(5)
    item, text = prose(rng, 300), prose(rng, 20_000)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(400), "text": [text] * 399 + [text + item]})
    search = _search(SimpleNamespace(value=Items([1], [item], 0.08)))
    tracemalloc.start()
    found = [row for out in search([batch]) for row in out.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(row["doc_id"], row["edits"]) for row in found] == [(399, 0)]
    assert peak < 64 << 20, peak >> 20
