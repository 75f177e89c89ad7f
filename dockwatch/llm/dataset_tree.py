"""A Merkle tree over all rows of a corpus, with a proof for each row.

The rows of each source are leaves in order of their id; every 16 neighbours
are hashed into a node, level by level, and the sources' own roots are hashed
the same way into the root of the corpus. Nobody who changes a row can keep the root.

The tree is persistent: a changed leaf makes a new version that copies only the
nodes above it and shares all others with the tree. Leaves are dealt to aligned
blocks of a few levels. A block copies its part of a version's path, and the
version goes on through the siblings that the levels above left for its block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockwatch.session import checkpoint_root, sized_broadcast

#: Children of a node.
ARITY = 16

#: Siblings to the left and right of a path, from its lowest level up, as joined digests.
PATH = "array<binary>"


def row_digest(*columns: str | Column) -> Column:
    """Hex SHA-256 of a row: each value as ``-`` if null, else its UTF-8 length in decimal, a colon, and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _node(children: list[bytes]) -> bytes:
    return sha256(b"".join(children)).hexdigest().encode()


def _levels(leaves: list[bytes], size: int, height: int) -> list[list[bytes]]:
    """All levels of a block of a tree with ``size`` leaves. The only block of a tree ends at one node; of several, each rises by ``height``."""
    levels = [leaves]
    while len(levels) <= height if size > ARITY ** height else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_node(below[i:i + ARITY]) for i in range(0, len(below), ARITY)])
    return levels


def _siblings(levels: list[list[bytes]], at: int) -> list[bytes]:
    """What lies left and right of the path from leaf ``at`` to the top of its block, level by level."""
    found = []
    for level in levels[:-1]:
        first = at // ARITY * ARITY
        found += [b"".join(level[first:at]), b"".join(level[at + 1:first + ARITY])]
        at //= ARITY
    return found


def _version(leaf: bytes, path: list[bytes]) -> bytes:
    """The root of the version in which the leaf below ``path`` is ``leaf``: only the nodes on the path are new."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = _node([left, leaf, right])
    return leaf


def _placed(nodes: DataFrame, height: int, *order: str) -> DataFrame:
    """``nodes`` with ``at``, their place in their ``tree`` by ``order``, the ``block`` it lies in and the tree's ``size``.

    Rows are sorted over the whole cluster; only the number of rows that each
    tree has in each sorted part is added up, so no tree has to fit one task.
    """
    # The row number holds the sorted part in its upper half and counts that part's rows in its lower.
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = ranged.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)).checkpoint()
    parts = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = ranged.join(sized_broadcast(parts.checkpoint()), ["tree", "part"]).withColumn("at", F.col("row") - F.col("shift"))
    return placed.select(*nodes.columns, "at", F.floor(F.col("at") / ARITY ** height).alias("block"), "size")


def _rise(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Placed nodes, then the top nodes of their blocks, then of the blocks of these, until each tree has one node: its root."""
    leaves = ARITY ** height

    def top(key, table):
        size, at = table["size"][0].as_py(), key[1].as_py()
        digest = _levels(_digests(table.sort_by("at")), size, height)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "digest": [digest.decode()], "at": [at], "block": [at // leaves], "size": [-(-size // leaves)]})

    levels, last = [nodes], False
    while not last:
        last = levels[-1].where(F.col("size") > leaves).isEmpty()
        blocks = levels[-1].select("tree", "block", "at", "digest", "size").groupBy("tree", "block")
        levels.append(blocks.applyInArrow(top, "tree string, digest string, at long, block long, size long").checkpoint())
    return levels


def _digests(table: pa.Table, column: str = "digest") -> list[bytes]:
    return table[column].cast(pa.binary()).to_pylist()


def _descend(nodes: DataFrame, above: DataFrame, height: int, finish: Callable[[pa.Table, Iterator[list[bytes]]], pa.Table], schema: StructType | str) -> DataFrame:
    """What ``finish`` makes of each block's nodes and their paths, when ``above`` has the path of every block's top node."""
    def block(table, top):
        table = table.sort_by("at")
        levels, rest = _levels(_digests(table), table["size"][0].as_py(), height), top["path"][0].as_py()
        return finish(table, (_siblings(levels, at) + rest for at in range(table.num_rows)))

    return nodes.groupBy("tree", "block").cogroup(above.select("tree", "at", "path").groupBy("tree", "at")).applyInArrow(block, schema)


def _with_paths(levels: list[DataFrame], above: DataFrame, height: int, stop: int) -> DataFrame:
    """The nodes of level ``stop`` with their paths, when ``above`` has those of the trees' roots."""
    paths = above.select("path").schema
    add = lambda table, found: table.append_column("path", pa.array(list(found), pa.list_(pa.binary())))
    for nodes in levels[-2:stop - 1 if stop else None:-1]:
        above = _descend(nodes, above, height, add, StructType([*nodes.schema, *paths]))
    return above


def dataset_proofs(leaves: DataFrame, height: int = 3) -> DataFrame:
    """The place of every leaf in the tree of the corpus, and whether what the row holds now still belongs there.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the row's digest when the
    tree was made) and ``changed`` (its digest now, or null if nobody touched it).
    Adds ``subroot`` (of the source), ``root``, ``proof_sha256`` (a digest of all
    siblings on the way up), ``folded_root`` (the root of the version that has
    the changed leaf) and ``verified``. A null source is a source of its own and comes first, as do null
    ids; rows that share an id are leaves of their own, in order of their digests. Other columns are ignored.
    A block of ``height`` levels is the work of one step, and all that a task holds at once.
    """
    checkpoint_root(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    rows = leaves.select(F.col("doc_id").cast("long").alias("doc_id"), "source", tree, F.col("leaf").alias("digest"), "changed").checkpoint()
    sources = _rise(_placed(rows, height, "doc_id", "digest"), height)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    corpus = _rise(_placed(subroots, height, "name"), height)
    top = corpus[-1].first()
    root = top["digest"] if top else ""

    above = _with_paths(corpus, corpus[-1].withColumn("path", F.array().cast(PATH)), height, 0)
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path")
    above = _with_paths(sources, above, height, 1)

    def prove(table: pa.Table, paths: Iterator[list[bytes]]) -> pa.Table:
        proofs, folded = [], []
        for leaf, changed, path in zip(_digests(table), _digests(table, "changed"), paths):
            proofs.append(sha256(b"".join(path)).hexdigest())
            folded.append(_version(changed or leaf, path).decode())
        return table.select(["doc_id", "source", "tree", "digest"]).append_column("proof_sha256", [proofs]).append_column("folded_root", [folded])

    proved = _descend(sources[0], above, height, prove, "doc_id long, source string, tree string, digest string, proof_sha256 string, folded_root string")
    return proved.join(sized_broadcast(subroots.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"))), "tree").select(
        "doc_id", "source", F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
