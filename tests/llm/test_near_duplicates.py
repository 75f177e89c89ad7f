import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dockwatch.llm import near_duplicates as near_duplicates_module
from dockwatch.llm.components import components
from dockwatch.llm.near_duplicates import BANDS, CHUNK, PART, ROWS, _counted, _shingles, _sides, bag_signatures, near_duplicates
from dockwatch.llm.text_arrays import text_chunks


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def expected(rows, threshold=0.8):
    """Classes by comparing all pairs."""
    bags, parent = {i: bag(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(bags)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            both = sum((bags[i] | bags[j]).values())
            if both and sum((bags[i] & bags[j]).values()) >= threshold * both:
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: top(i) for i in ids}


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.random()}"
    return words


def test_equals_all_pairs(spark):
    rng = random.Random(11)
    rows = []
    for base in range(25):
        words = [f"b{base}w{rng.randrange(80)}" for _ in range(rng.choice([3, 30, 150, 400]))]
        for _ in range(rng.randint(1, 6)):
            rows.append(" ".join(changed(rng, words, rng.choice([0, 0, 1, len(words) // 60, len(words) // 8]))))
    rows += ["same line again " * 50, "same line again " * 55, "same line again " * 20, "", None, "", " ", "one", "one", "two"]
    rng.shuffle(rows)
    rows = list(enumerate(rows, 5))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, class_id long")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == expected(rows)


def test_chain_of_versions_is_one_class(spark):
    rng = random.Random(2)
    versions = [[f"w{k}" for k in range(300)]]
    for _ in range(60):
        versions.append(changed(rng, versions[-1], 2))
    rows = list(enumerate(map(" ".join, versions)))
    assert set(expected(rows).values()) == {0}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.class_id for r in near_duplicates(docs).collect()} == {0}


def test_every_text_of_an_id_counts(spark):
    rng = random.Random(8)
    rows = []
    for group in range(0, 120, 10):
        first = [f"g{group}w{k}" for k in range(300)]
        second = first[:220] + [f"g{group}v{k}" for k in range(80)]
        rows += [(group, first), (group + 1, changed(rng, first, 1)), (group + 1, second), (group + 2, changed(rng, second, 1))]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == {i: i // 10 * 10 for i, _ in rows}


def test_large_buckets_join_only_members_outside_the_main_class(spark):
    size = 3 * PART
    rows = [(1, size, i, i if i < 4 else 9) for i in range(size)] + [(2, size, i, 9) for i in range(size)]
    outside, other = _sides(spark.createDataFrame(rows, "key long, n long, node long, class long"))
    met = outside.join(other, (F.col("key") == F.col("other_key")) & (F.col("part") == F.col("other_part")))
    found = [(r.node, r.other_node) for r in met.select("node", "other_node").collect()]
    assert len(found) == 4 * size and set(found) == {(i, j) for i in range(4) for j in range(size)}
    assert max(r["count"] for r in other.groupBy("other_key", "other_part").count().collect()) < 1.2 * PART


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, 2**63, 300, dtype=np.uint64)
    one, two = rng.integers(0, 9, 300), rng.integers(0, 9, 300)
    both = np.concatenate([np.repeat(hashes, one), np.repeat(hashes, two)])
    drawn = bag_signatures(*_counted(both, np.repeat([0, 1], [one.sum(), two.sum()])), 2, 4096)
    true = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((drawn[0] == drawn[1]).mean() - true) < 0.03


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(500, 500), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 300)}, 500: 500}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_large_group_of_edited_copies_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(150)]
    rows = list(enumerate(" ".join(changed(rng, words, rng.randint(0, 8))) for _ in range(1200)))
    compared = []

    def counted(bags, pairs):
        compared.append(pairs.count())
        return compare(bags, pairs)

    compare = near_duplicates_module._compared
    monkeypatch.setattr(near_duplicates_module, "_compared", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert sum(compared) < 5 * len(rows)
    # All pairs at once: no shingle occurs twice in a text, so a product of 0/1 rows counts what two texts share.
    shingles = [set(bag(text)) for _, text in rows]
    column = {x: n for n, x in enumerate(set().union(*shingles))}
    held = np.zeros((len(rows), len(column)), np.float32)
    for i, x in enumerate(shingles):
        held[i, [column[y] for y in x]] = 1
    both, size = held @ held.T, held.sum(1)
    links = np.argwhere(both >= 0.8 * (size[:, None] + size - both) - 1e-3)
    classes = np.arange(len(rows))
    while (classes[links[:, 0]] != classes[links[:, 1]]).any():
        np.minimum.at(classes, links[:, 0], classes[links[:, 1]])
    assert found == dict(enumerate(classes.tolist()))


def test_signing_a_large_batch_takes_little_memory():
    words = np.random.default_rng(1).integers(0, 1 << 30, (200, 1500)).astype(str)  # 3 MB of made-up text
    batch = pa.RecordBatch.from_pydict({"doc_id": np.arange(200), "text": [" ".join(x) for x in words]})
    tracemalloc.start()
    try:
        for table in text_chunks([batch], CHUNK):
            hashes, row, _ = _shingles(table, 5)
            bag_signatures(*_counted(hashes, row), table.num_rows, BANDS * ROWS)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 32 << 20
