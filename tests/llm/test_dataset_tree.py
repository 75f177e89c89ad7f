from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dockwatch.llm.dataset_tree import dataset_proofs, row_digest

SCHEMA = "doc_id long, source string, leaf string, changed string, block string"


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_and_paths(leaves):
    """The root of a list of leaves, and for each leaf its (left, right) siblings from the bottom up."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for k, i in enumerate(at):
            first = i // 16 * 16
            paths[k].append((level[first:i], level[i + 1:first + 16]))
        level = [h(level[i:i + 16]) for i in range(0, len(level), 16)]
        at = [i // 16 for i in at]
    return level[0], paths


def expected(rows):
    trees = {}
    for doc, source, leaf, changed, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(source, []).append((doc, leaf, changed))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = [root_and_paths([leaf for _, leaf, _ in trees[name]]) for name in names]
    root, tops = root_and_paths([subroot for subroot, _ in built])
    out = []
    for name, (subroot, paths), top in zip(names, built, tops):
        for (doc, leaf, changed), path in zip(trees[name], paths):
            path, folded = path + top, changed or leaf
            for left, right in path:
                folded = h([*left, folded, *right])
            out.append((doc, name, leaf, subroot, root, h(x for left, right in path for x in left + right), folded, folded == root))
    return out


def order(row):
    return tuple((x is not None, x) for x in map(str, row))


def rows_of(sizes):
    rows, doc = [], -3
    for source, size in sizes.items():
        for i in range(size):
            doc += 7
            rows.append((doc, source, h([str(doc)]), h(["changed", str(doc)]) if i % 5 == 1 else None, "x"))
    return rows


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 2}, {"é": 16, "z": 17, None: 300, "a": 257, "A": 1, "big": 4100}, {f"s{i}": 1 + i % 3 for i in range(40)}])
@pytest.mark.parametrize("height", [1, 3])
def test_proofs_equal_those_of_one_list(spark, sizes, height):
    rows = rows_of(sizes)
    found = dataset_proofs(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), height)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected(rows), key=order)


def test_repeated_and_missing_ids_are_leaves_too(spark):
    rows = [(None, "a", h("1"), None, ""), (None, "a", h("2"), h("3"), ""), (5, "a", h("4"), None, ""), (5, "a", h("4"), None, ""), (5, None, h("4"), h("4"), "")]
    found = dataset_proofs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=order) == sorted(expected(rows), key=order)
    assert [r.verified for r in found].count(False) == 1


def test_no_rows(spark):
    assert dataset_proofs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_row_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, "é|", None), (None, "-", ""), (1, None, "2:é")], "a long, b string, c string")
    assert [r[0] for r in rows.select(row_digest("a", F.col("b"), "c")).collect()] == [h(["1:1", "3:é|", "-"]), h(["-", "1:-", "0:"]), h(["1:1", "-", "4:2:é"])]
