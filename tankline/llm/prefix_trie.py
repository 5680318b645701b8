"""Which conversations begin alike: a trie of their turns, built by ROLLUP over turn columns.

The first turns of each conversation lie side by side as columns that hold the turns'
digests. One ROLLUP over these columns gives every prefix at once, and grouping_id
tells its length. Longer conversations go on in a further block of columns, keyed by
the node that the block before ended in; those that share no prefix any more need no
further block, as their remaining nodes are known.

A node is named by its smallest member and its depth. A conversation is the smallest
member of consecutive nodes only, from some depth down. So what is to be summed over
a node's subtree becomes one number per conversation, and a second ROLLUP over the
same columns sums these numbers for all nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankline.llm.frames import stage

CHUNK = 4096  # width of the ranges of ids whose members are joined to one text
HEAVY = 1000  # nodes with more than this part of all conversations are broadcast: few at each depth
DIGEST_BYTES = 16


def numbered_turns(rows: DataFrame) -> DataFrame:
    """Rows (conv_id, position, role, text) from rows (conv_id, turn, role, text).

    Positions count from 1 in order of ``turn``, NULL first, and of role and text
    where turns are equal. NULL roles and texts become empty; rows without a
    conv_id belong to no conversation and are left out.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = rows.where("conv_id is not null").select("conv_id", "turn", empty("role"), empty("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.select("conv_id", F.row_number().over(order).alias("position"), "role", "text")


def _turn_blocks(turns: DataFrame, width: int) -> DataFrame:
    """One row per conversation and block of ``width`` turns: conv_id, block, t1, t2 and so on.

    A turn is a struct of its digest ``h`` and the number ``n`` of code points in its text.
    """
    spelt = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    turn = F.struct(F.unhex(F.md5(spelt)).alias("h"), F.length("text").alias("n"))
    at = F.col("position") - 1
    placed = turns.select("conv_id", F.floor(at / width).cast("int").alias("block"), (at % width).alias("place"), turn.alias("t"))
    return placed.groupBy("conv_id", "block").agg(
        *[F.max(F.when(F.col("place") == i, F.col("t"))).alias(f"t{i + 1}") for i in range(width)])


def _path(columns: list[str]) -> Column:
    """The digests of a block's turns in a row."""
    return F.concat(*[F.coalesce(F.col(f"{t}.h"), F.expr("X''")) for t in columns])


def _rolled_up(rows: DataFrame, columns: list[str], *sums: Column) -> DataFrame:
    """Every prefix in each block: block, node, path, level, chars of its last text, conv_id and the given aggregates."""
    level = F.lit(len(columns)) - F.bit_count(F.grouping_id())
    out = rows.rollup("block", "node", *columns).agg(level.alias("level"), F.min("conv_id").alias("conv_id"), *sums)
    last, names = F.coalesce(*[F.col(t) for t in reversed(columns)]), out.columns[len(columns) + 2:]
    # Turns that a conversation doesn't have are NULL too, and lower levels of later blocks belong to the block before.
    real = F.when(F.col("level") > 0, F.size(F.array_compact(F.array(*columns))) == F.col("level")).otherwise(
        (F.col("level") == 0) & (F.col("block") == 0))
    return out.where(real).select("block", "node", _path(columns).alias("path"),
                                  F.coalesce(last["n"], F.lit(0)).alias("chars"), *names)


def _look_up(rows: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Joins rows with the nodes at their (block, node, path).

    The few nodes that hold a large part of all conversations are broadcast, so
    their many rows stay where they are; the others are joined by a shuffle.
    """
    on = ["block", "node", "path"]
    heavy = F.col("members") * HEAVY > total
    few = F.broadcast(nodes.where(heavy))
    rest = rows.join(F.broadcast(few.select(*on)), on, "left_anti").join(nodes.where(~heavy), on)
    return rows.join(few, on).unionByName(rest).drop("members")


def _end_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) from texts of ids (conv_id, depth, chunk, ids), taken in one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        for batch in batches:
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                if key == node:
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            if len(done) >= 10_000:
                yield pa.record_batch(list(map(pa.array, zip(*done))), ["conv_id", "depth", "ends_sha256"])
                done = []
        if node:
            done.append((*node, digest.hexdigest()))
            yield pa.record_batch(list(map(pa.array, zip(*done))), ["conv_id", "depth", "ends_sha256"])

    sorted_ = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "chunk")
    return sorted_.select("conv_id", "depth", "ids").mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def prefix_trie(rows: DataFrame, conversations: DataFrame | None = None, width: int = 8) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``rows`` are (conv_id, turn, role, text), ordered as by ``numbered_turns``;
    ``conversations`` may name more conversations (conv_id), which have no turns.
    Conversations that begin with a node's turns are its members.

    - conv_id, depth: the smallest member and the number of turns; together they name the node
    - parent_conv_id: the parent's conv_id, whose depth is one less; NULL for the root
    - n_convs, n_children, n_leaves: members, children, and childless nodes in the subtree
    - saved_tokens: code points that need no second reading if each node is read once:
      (members - 1) times the length of the last text, summed over the subtree
    - ends_sha256: digest of the members that end here, as ascending ids joined by commas

    Without conversations there are no nodes. ``width`` turns are rolled up at once.
    """
    columns = [f"t{i + 1}" for i in range(width)]
    turns = numbered_turns(rows)
    blocks = stage(_turn_blocks(turns, width), "trie-turns")
    lengths = blocks.groupBy("conv_id").agg(F.max(F.col("block") * width + F.size(F.array_compact(F.array(*columns)))).alias("turns"))
    known = blocks.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.select("conv_id").where("conv_id is not null"))
    every = known.distinct().join(lengths, "conv_id", "left").withColumn("turns", F.coalesce("turns", F.lit(0)))
    every = stage(every, "trie-conversations")
    total, least = every.agg(F.count(F.lit(1)), F.min("conv_id")).first()

    now = every.withColumn("node", F.lit(least).cast("long"))
    members, nodes, block = None, None, 0
    while True:
        now = now.join(blocks.where(F.col("block") == block).drop("block"), "conv_id", "left" if block == 0 else "inner")
        now = stage(now.select("conv_id", "turns", F.lit(block).alias("block"), "node", *columns), "trie-block")
        found = stage(_rolled_up(now, columns, F.count(F.lit(1)).alias("n_convs"), F.max("turns").alias("longest"))
                      .withColumn("depth", F.col("block") * width + F.col("level")), "trie-nodes")
        members, nodes = (now, found) if members is None else (members.union(now), nodes.union(found))
        end = width * (block + 1)
        shared = found.where((F.col("level") == width) & (F.col("n_convs") > 1) & (F.col("longest") > end))
        if shared.isEmpty():
            break
        going = now.where(F.col("turns") > end).select("conv_id", "turns", "block", "node", _path(columns).alias("path"))
        shared = shared.select("block", "node", "path", F.col("conv_id").alias("next"), F.col("n_convs").alias("members"))
        now = _look_up(going, shared, total).select("conv_id", "turns", F.col("next").alias("node"))
        block += 1

    # What each node saves, and how much of that lies above it among the nodes of the same smallest member.
    own = Window.partitionBy("conv_id").orderBy("depth")
    alone = F.col("n_convs") == 1
    nodes = nodes.withColumn("saves", (F.col("n_convs") - 1) * F.col("chars"))
    nodes = nodes.withColumns({
        "above": F.coalesce(F.sum("saves").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "first": F.row_number().over(own) == 1,
        "goes_on": F.lead("depth").over(own).isNotNull() | (alone & (F.col("longest") > F.col("depth"))),
    })
    nodes = stage(nodes, "trie-named-nodes")
    places = nodes.select("block", "node", "path", F.col("conv_id").alias("named"), F.col("n_convs").alias("members"))

    # The parent of a conversation's first node has another name; on the first level of a block it is the block's key.
    top = nodes.where(F.col("first") & (F.col("depth") > 0))
    above = F.expr(f"substring(path, 1, length(path) - {DIGEST_BYTES})")
    low = _look_up(top.where("level > 1").select("block", "node", above.alias("path"), "conv_id", "depth"), places, total)
    parents = low.select("conv_id", "depth", F.col("named").alias("parent")).union(
        top.where("level = 1").select("conv_id", "depth", "node"))
    parents = stage(parents, "trie-parents")
    branches = parents.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("branches"))

    worth = nodes.groupBy("conv_id").agg(
        F.sum("saves").alias("worth"), F.max((alone | (F.col("longest") == F.col("depth"))).cast("long")).alias("leaf"))
    sums = _rolled_up(members.join(worth, "conv_id", "left"), columns, F.sum("worth").alias("worth"), F.sum("leaf").alias("n_leaves"))
    sums = sums.select("conv_id", (F.col("block") * width + F.col("level")).alias("depth"), "worth", "n_leaves")

    last = members.where((F.col("turns") <= width * (F.col("block") + 1)))
    chunk = F.floor(F.col("conv_id") / CHUNK)
    ends = last.groupBy("block", "node", _path(columns).alias("path"), chunk.alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"), F.max("turns").alias("depth"))
    ends = ends.join(places, ["block", "node", "path"]).select(F.col("named").alias("conv_id"), "depth", "chunk", "ids")

    at, none = ["conv_id", "depth"], hashlib.sha256().hexdigest()
    out = nodes.join(parents, at, "left").join(branches, at, "left").join(sums, at).join(_end_digests(ends), at, "left")
    out = out.select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"), "n_convs",
        (F.coalesce("branches", F.lit(0)) + F.col("goes_on").cast("long")).alias("n_children"),
        F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"), (F.coalesce("worth", F.lit(0)) - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))

    # Conversations that are alone at the end of a block go on without company.
    tails = nodes.where(alone & (F.col("level") == width) & (F.col("longest") > F.col("depth")))
    tails = tails.select("conv_id", "longest", F.explode(F.expr("sequence(depth + 1, longest)")).alias("depth"))
    end = F.col("depth") == F.col("longest")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    return out.union(tails.select(
        "conv_id", F.col("depth").cast("long"), "conv_id", one, F.when(end, zero).otherwise(one), one, zero,
        F.when(end, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none)))
