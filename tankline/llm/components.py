"""Connected components of links, and block-wise comparison of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankline.llm.frames import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round first points what a node is linked to, and the node itself, to the
    smallest of them, then all larger neighbours of a node to the smallest one,
    until all nodes point straight to the smallest one. The number of rounds follows the logarithm of the
    longest path. Starting with the smaller side leaves about one link per node
    for all later steps, even if nodes came with many. Links live in the shared
    checkpoint folder between rounds, and minima are combined before the shuffle.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = checkpointed(edges)
    while not _settled(edges):
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = moved.union(low).distinct()
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpointed(edges.distinct())
    top = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(top)


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link at most, and none to a node that has one itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return not ends.agg(F.max(F.expr("out > 1 or (out = 1 and into = 1)"))).first()[0]


def table_links(tables: DataFrame) -> DataFrame:
    """Links (a, b) from each ``node`` to the smallest one with the same ``key``: all that share a key hang together.

    At most as many links as rows come out, however many nodes share a key; some may repeat.
    """
    first = tables.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    return tables.join(first.select("key", "b"), "key").where("node <> b").select(F.col("node").alias("a"), "b")


def spanning_links(a: list[int], b: list[int], n: int) -> list[tuple[int, int]]:
    """Of the links between n items, as many as connect what all of them connect."""
    root, keep = list(range(n)), []
    for i, j in zip(a, b):
        x, y = i, j
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[y] = x
            keep.append((i, j))
    return keep


def in_block_pairs(members: DataFrame, weight: str, block_rows: int, block_weight: int) -> DataFrame:
    """Deals the members of each ``component`` into blocks and repeats them for every pair of blocks.

    Adds ``low`` and ``high``, the pair of blocks that a copy is for, and
    ``block``, its own. Comparing all rows of a (component, low, high) that lie in
    different blocks, or all if low = high, meets every pair of members exactly
    once, and no comparison holds more than about two blocks, each of
    ``block_rows`` rows or ``block_weight`` in sum of ``weight``.
    """
    size = members.groupBy("component").agg(F.count(F.lit(1)).alias("__n"), F.sum(weight).alias("__weight"))
    blocks = F.greatest(F.ceil(F.col("__n") / block_rows), F.ceil(F.col("__weight") / block_weight), F.lit(1))
    dealt = members.join(size.select("component", blocks.cast("int").alias("__blocks")), "component")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("__blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1))
    dealt = dealt.withColumn("__other", other)
    return (dealt.withColumn("low", F.least("block", "__other")).withColumn("high", F.greatest("block", "__other"))
            .drop("__blocks", "__other"))
