"""Connected components of a graph given as links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``); a component is named by its least node.

    Alternates two steps until every link leads straight to the least node of
    its component: each node hands its larger neighbours to its least one, then
    its smaller ones. Links never multiply, and each step is a map-side minimum
    and a join that Spark may split where a node has very many links. Null links
    are ignored; a link to itself makes a component of one.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null").distinct().checkpoint()
    alone = pairs.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    pairs = pairs.where("a > b")
    flat = False
    while not flat:
        both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        pairs = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).checkpoint()
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        down = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        pairs = pairs.join(least.hint("merge"), "a").select(F.explode(down).alias("x")).select("x.*").where("a > b").distinct().checkpoint()
        flat = _flat(pairs)
    ends = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("component")), F.struct(F.col("b").alias("node"), F.col("b").alias("component")))
    return pairs.select(F.explode(ends).alias("x")).select("x.*").union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _flat(pairs: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and that one has none."""
    smaller = pairs.groupBy("a").agg(F.count("*").alias("n"))
    deeper = pairs.select(F.col("b").alias("a")).distinct().withColumn("linked", F.lit(True))
    return smaller.join(deeper.hint("merge"), "a", "left").where("n > 1 or linked").isEmpty()
