"""Classes of near-duplicate documents, by BagMinHash signatures of their word shingles.

A document is a multiset of word shingles. Each shingle and each level of its
count (the intervals [0,1), [1,2), [2,4), ...) has a Poisson process whose
points carry a time, a signature slot and a height; a point counts where its
height lies below the shingle's count. A slot keeps its earliest point, so two
documents agree in a slot with a probability equal to their weighted Jaccard
similarity. Points come in order of time and a document stops drawing once
they are later than all its slots.

Signatures are cut into bands. Documents that agree in a band are candidates,
and the overlap of their whole multisets decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.components import components
from dockwatch.llm.text_arrays import SpanHash, mix, owners, text_bytes, text_chunks, word_spans
from dockwatch.session import checkpoint_root, sized_broadcast

#: A distinct text: the least id that has it, and a digest of its words, since an id can have several texts.
NODE = "struct<doc_id: long, d1: long>"

#: 24 bands of 5 slots miss one pair in 14,000 at a similarity of 0.8.
BANDS, ROWS = 24, 5

#: Bytes of text whose shingles are worked out at once.
CHUNK = 1 << 19

#: Texts with one rare shingle that are compared in one task; more are dealt out.
PART = 2000


def _shingles(table: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, the row that each belongs to, and two digests per row of all its words."""
    data, starts = text_bytes(table["text"])
    begin, end, first = word_spans(data, starts)
    hashed = SpanHash(data)(begin, end)
    spans = SpanHash(hashed)
    row, last = owners(first), np.repeat(first[1:], np.diff(first))
    at = np.arange(len(row))
    whole = (at + words <= last) | (at == first[row])  # a text of fewer words is one shingle
    digests = np.stack([spans(first[:-1], first[1:]), SpanHash(hashed, seed=1)(first[:-1], first[1:])])
    return spans(at[whole], np.minimum(at + words, last)[whole]), row[whole], digests


def _counted(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, hash) in order, with counts."""
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))) if len(row) else order
    return hashes[new], row[new], np.diff(np.append(new, len(row)))


def bag_signatures(hashes: np.ndarray, row: np.ndarray, count: np.ndarray, rows: int, slots: int) -> np.ndarray:
    """A signature for each row's multiset; equal slots hold equal times."""
    top = np.frexp(count - 0.5)[1] + 1  # levels that begin below the count
    top = np.maximum(top, 1)
    each = owners(np.append(0, np.cumsum(top)))
    level = np.arange(len(each)) - np.repeat(np.cumsum(top) - top, top)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed, row, count = mix(hashes[each] + mix(level.astype(np.uint64))), row[each], count[each]
    time, out = np.zeros(len(each)), np.full(rows * slots, np.inf)
    draw = 0
    while len(seed):
        draw += 1
        random = mix(seed + np.uint64(draw * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        time = time - np.log(((random >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53) / width
        more = mix(random)
        slot = (more >> np.uint64(32)) % np.uint64(slots)
        height = low + width * (more & np.uint64(0xFFFFFFFF)).astype(float) / 2.0 ** 32
        counts = height < count
        np.minimum.at(out, row[counts] * slots + slot[counts].astype(np.int64), time[counts])
        alive = time < out.reshape(rows, slots).max(axis=1)[row]
        seed, row, count, low, width, time = (x[alive] for x in (seed, row, count, low, width, time))
    return out.reshape(rows, slots)


def signatures(docs: DataFrame, words: int = 5, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, d1, d2, size, bands): digests of the word sequence, number of shingles and a key for each band. Texts without words are left out."""
    def sign(batches):
        for table in text_chunks(batches, CHUNK):
            hashes, row, digests = _shingles(table, words)
            size = np.bincount(row, minlength=table.num_rows)
            drawn = bag_signatures(*_counted(hashes, row), table.num_rows, bands * rows)[size > 0]
            keys = SpanHash(mix(drawn.ravel().view(np.uint64)))
            at = np.arange(0, drawn.size, rows)
            keys = mix(keys(at, at + rows) + (np.arange(len(at)) % bands).astype(np.uint64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": table["doc_id"].combine_chunks().filter(pa.array(size > 0)), "d1": digests[0][size > 0].view(np.int64), "d2": digests[1][size > 0].view(np.int64),
                "size": size[size > 0], "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, len(keys) + 1, bands), pa.int32()), pa.array(keys.view(np.int64)))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, d1 long, d2 long, size long, bands array<long>")


def _bags(docs: DataFrame, words: int) -> DataFrame:
    """(node, bag): each text's shingles as sorted 32-bit hashes; the n-th copy of a shingle is an entry of its own."""
    def bag(batches):
        for table in text_chunks(batches, CHUNK):
            hashes, row, digests = _shingles(table, words)
            hashes, row, count = _counted(hashes, row)
            copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            entries, row = mix(np.repeat(hashes, count) + mix(copy.astype(np.uint64))).astype(np.uint32), np.repeat(row, count)
            entries = entries[np.lexsort((entries, row))]
            ends = np.cumsum(np.bincount(row, minlength=table.num_rows))
            node = pa.StructArray.from_arrays([pa.concat_arrays(table["doc_id"].chunks), pa.array(digests[0].view(np.int64))], ["doc_id", "d1"])
            yield pa.RecordBatch.from_pydict({"node": node, "bag": pa.array([x.tobytes() for x in np.split(entries, ends[:-1])], pa.binary())})

    return docs.mapInArrow(bag, f"node {NODE}, bag binary")


def _compared(bags: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) with their ``similarity``."""
    def compare(batches):
        for batch in batches:
            found = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                same = np.concatenate([x, y])
                same.sort(kind="stable")
                shared = np.count_nonzero(same[1:] == same[:-1])
                found.append(shared / (len(same) - shared))
            yield batch.drop_columns(["x", "y"]).append_column("similarity", pa.array(found, pa.float64()))

    both = (pairs.join(bags.select(F.col("node").alias("a"), F.col("bag").alias("x")), "a")
            .join(bags.select(F.col("node").alias("b"), F.col("bag").alias("y")), "b").select(*pairs.columns, "x", "y"))
    return both.mapInArrow(compare, f"a {NODE}, b {NODE}, similarity double").distinct()


def _rare_shingles(bags: DataFrame, threshold: float) -> DataFrame:
    """(node, common, rare): how usual a text's shingles are among these texts on average, and its rarest ones, rarest first.

    There are so many rare ones that two near texts have at least one of them in common.
    """
    def spread(batches):
        for batch in batches:
            grams = [np.frombuffer(x.as_buffer(), np.int32) for x in batch["bag"]]
            node = batch["node"].take(pa.array(np.repeat(np.arange(len(grams)), [len(x) for x in grams])))
            yield pa.RecordBatch.from_pydict({"node": node, "gram": np.concatenate(grams)})

    grams = bags.select("node", "bag").mapInArrow(spread, f"node {NODE}, gram int")
    counts = grams.groupBy("gram").agg(F.count("*").alias("texts"))
    sorted_ = grams.join(counts, "gram").groupBy("node").agg(F.avg("texts").alias("common"), F.sort_array(F.collect_list(F.struct("texts", "gram"))).alias("grams"))
    enough = (F.size("grams") - F.ceil(F.size("grams") * threshold - 1e-6) + 1).cast("int")
    return sorted_.select("node", "common", F.slice("grams", F.lit(1), enough)["gram"].alias("rare"))


def _sides(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two sides to join for pairs of different classes: members outside the largest class of their ``key``, and all members.

    Two members of the largest class make no such pair, and a key of one
    class makes none at all. The second side (columns ``other_...``) is dealt
    over the ``part`` numbers of its key; the first side is in each part.
    """
    entries = entries.drop("n")
    classes = entries.groupBy("key", "class").count().groupBy("key")
    largest = classes.agg(F.max(F.struct("count", "class")).alias("most"), F.count("*").alias("classes"), F.sum("count").alias("n")).where("classes > 1")
    parts = F.ceil(F.col("n") / PART)
    mixed = entries.join(largest.select("key", "n", F.col("most.class").alias("largest")), "key").select(
        *entries.columns, (F.col("class") == F.col("largest")).alias("inside"), parts.alias("parts")).checkpoint()
    other = mixed.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    outside = mixed.where("not inside").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return outside, other.select(*[F.col(c).alias(f"other_{c}") for c in other.columns])


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """Class of every document: ``doc_id`` and ``class_id``, the least id of its class.

    Documents are linked if the weighted Jaccard similarity of their
    ``words``-word shingles is at least ``threshold``; classes are the
    connected components. Texts with the same words in the same order stand
    for each other. In a bucket of documents that agree in a band, all are
    compared with one of them, then those of buckets with several classes with
    the text in the middle of theirs, which joins most. What is still in different
    classes is compared if it shares one of its rarest shingles, as near texts must.

    Null ids belong to no class and return no row; rows that share an id are
    one document with several texts. A text without words is alone. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = signatures(docs, words).checkpoint()
    first = signed.groupBy("d1", "d2").agg(F.min(F.struct("doc_id", "size", "bands")).alias("x"))
    copies = signed.select("doc_id", "d1", "d2").join(first.select("d1", "d2", F.col("x.doc_id").alias("first")), ["d1", "d2"]).where("doc_id != first")
    links = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    entries = first.select(F.struct("x.doc_id", "d1").alias("node"), "x.size", F.explode("x.bands").alias("key"))
    hubs = entries.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    entries = entries.join(hubs, "key").checkpoint()
    candidates = entries.select("node.doc_id").distinct().checkpoint()
    # While the candidates are few, the texts need no shuffle.
    bags = _bags(docs.join(sized_broadcast(candidates), "doc_id", "left_semi"), words).checkpoint()
    met = entries.where("node != hub").groupBy("node").agg(F.min("hub").alias("b")).select(F.col("node").alias("a"), "b")
    met = _compared(bags, met).checkpoint()
    near = F.col("similarity") >= threshold
    links = links.union(met.where(near).select("a.doc_id", "b.doc_id"))
    # Each text's hub, its similarity to it, and its class so far. A hub is its own.
    known = met.select(F.col("a").alias("node"), F.col("b").alias("ref"), "similarity", F.when(near, F.col("b")).otherwise(F.col("a")).alias("class"))
    entries = entries.select("key", "node", "size").join(known, "node", "left").select(
        "key", "node", "size", F.coalesce("ref", "node").alias("ref"), F.coalesce("similarity", F.lit(1.0)).alias("s"), F.coalesce("class", "node").alias("class"))
    several = entries.groupBy("key").agg(F.min("class").alias("one"), F.max("class").alias("other")).where("one != other")
    entries = entries.join(several.select("key"), "key").checkpoint()
    texts = entries.groupBy("node", "size", "ref", "s", "class").agg(F.count("*").alias("buckets")).drop("buckets")
    rare = _rare_shingles(bags.join(texts.select("node"), "node", "left_semi"), threshold).checkpoint()

    # Most texts of a large group are near the one that has most in common with all others.
    middles = entries.join(rare.select("node", "common"), "node").groupBy("key").agg(F.max(F.struct("common", "node", "class")).alias("middle"))
    middles = entries.join(middles, "key").groupBy("node").agg(F.max("middle").alias("middle")).where("node != middle.node").checkpoint()
    met = _compared(bags, middles.select(F.col("node").alias("a"), F.col("middle.node").alias("b"))).where(near).checkpoint()
    links = links.union(met.select("a.doc_id", "b.doc_id"))
    moved = middles.join(met.select(F.col("a").alias("node")), "node").select("node", F.col("middle.class").alias("now"))
    texts = texts.join(moved, "node", "left").withColumn("class", F.coalesce("now", "class")).drop("now")

    postings = texts.join(rare.select("node", F.posexplode("rare").alias("place", "key")), "node")
    outside, other = _sides(postings)
    # One minus the similarity is a distance: two documents cannot be closer than their distances to one hub differ.
    apart = (F.col("ref") == F.col("other_ref")) & (F.abs(F.col("s") - F.col("other_s")) > 1 - threshold + 0.001)
    # Texts that are near share so many shingles that one of them is among the rarest of both.
    shared = F.ceil((F.col("size") + F.col("other_size")) * threshold / (1 + threshold) - 1e-6)
    early = (F.col("place") <= F.col("size") - shared) & (F.col("other_place") <= F.col("other_size") - shared)
    once = F.col("other_inside") | (F.col("node") > F.col("other_node"))
    open_ = (F.col("key") == F.col("other_key")) & (F.col("part") == F.col("other_part")) & once & (F.col("class") != F.col("other_class")) & early & ~apart
    pairs = outside.join(other, open_).select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")).distinct()
    links = links.union(_compared(bags, pairs).where(near).select("a.doc_id", "b.doc_id"))
    named = _merged(docs.select("doc_id", F.col("doc_id").alias("class")).distinct(), components(links))
    return named.select("doc_id", F.col("class").alias("class_id"))


def _merged(rows: DataFrame, merge: DataFrame) -> DataFrame:
    """Rows with their class replaced by the component that it has joined."""
    joined = rows.join(merge.withColumnRenamed("node", "class"), "class", "left")
    return joined.select(*[F.coalesce("component", "class").alias("class") if c == "class" else c for c in rows.columns])
