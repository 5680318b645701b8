"""Near-duplicate documents by MinHash with tensored banding.

Documents with equal shingle sets are one class from the start. Each class gets
two small collections of short MinHash keys. A table key combines one key of the
first collection with one of the second, so 14 + 14 keys of 3 hashes give 196
tables of 6 hashes for the price of 84 hashes instead of 1,176. Two sets with a
similarity of 0.75 share a table with probability 0.999, and sets that share
little do so hardly ever.

Documents that share a table are candidates. They are gathered into groups. Large
groups can hang together by chance, through a passage that all share. So within these
the MinHashes, which take little room, first tell which documents may be similar at
all, and groups fall apart into those. What is left is compared on full sets, block
by block, so that no task holds a large group. Pairs that other links already connect may be left out; no link
that connects anything is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.components import connected_components, in_block_pairs, spanning_links, table_links
from tankline.llm.frames import others, stage
from tankline.llm.tokens import text_slices
from tankline.llm.words import Words, distinct, mix, runs
from tankline.plans import read_table

SHINGLE = 5
KEYS, HASHES = 14, 3  # keys in each of the two collections, and MinHashes per key
SPREAD = 5  # standard deviations that an estimate from MinHashes may lie below the true similarity


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct 5-word shingles as hashes, and how many up to each text's end.

    A text with fewer words has its whole word sequence as its only shingle, one
    without words has none.
    """
    w = Words(texts)
    hashes, n = w.hashes(), np.diff(w.ends, prepend=0)
    full, ends = runs(hashes, w.ends, SHINGLE)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    if len(short):
        start = w.ends - n
        whole = np.array([mix(mix(hashes[start[i]:w.ends[i]]) * (2 * np.arange(n[i], dtype=np.uint64) + 3)).sum()
                          + np.uint64(n[i]) for i in short], np.uint64)
        full = np.insert(full, ends[short], whole)
        ends = ends + np.searchsorted(short, np.arange(len(n)), side="right")
    return distinct(full, ends)


def _sketch(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, two fingerprints of the set, the keys of both collections, and 16 bits of each MinHash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = mix(np.arange(2 * KEYS * HASHES, dtype=np.uint64), 11) | np.uint64(1)
        for batch in text_slices(batches, "text"):
            sets, ends = shingle_sets(batch.column("text"))
            n = np.diff(ends, prepend=0)
            some = np.flatnonzero(n)
            at = (ends - n)[some]
            total = lambda x: np.add.reduceat(x, at) if len(at) else x[:0]
            prints = np.zeros((2, len(n)), np.uint64)
            keys = np.zeros((len(n), 2 * KEYS), np.uint64)
            marks = np.zeros((len(n), 2 * KEYS * HASHES), np.uint16)
            prints[:, some] = total(sets), total(mix(sets, 5))
            for k in range(2 * KEYS):
                for h in range(HASHES if len(at) else 0):
                    low = np.minimum.reduceat(sets * factor[k * HASHES + h], at)
                    keys[some, k] = mix(keys[some, k] + low, h)
                    marks[some, k * HASHES + h] = mix(low) >> np.uint64(48)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * KEYS, pa.int32()),
                                              pa.array(part.ravel().view(np.int64)))
                     for part in (keys[:, :KEYS].copy(), keys[:, KEYS:].copy())]
            marks = pa.array([row.tobytes() for row in marks], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n), *map(pa.array, prints.view(np.int64)), *lists, marks],
                                  ["doc_id", "n_shingles", "print_1", "print_2", "left_keys", "right_keys", "marks"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, print_1 long, print_2 long, left_keys array<long>, right_keys array<long>, marks binary")


def _candidates(classes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all classes that share a table.

    Each class first finds the smallest one, its lead, with which it shares one of
    the tables (i, i). The other tables are then looked at once per lead, not once
    per class, so that large groups of near copies cost little more than their size.
    """
    keys = classes.select("node", F.posexplode("left_keys").alias("i", "k"))
    shared = keys.groupBy("i", "k").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    likely = keys.join(shared.select("i", "k"), ["i", "k"]).select("node").distinct()
    likely = classes.join(likely, "node").checkpoint()
    few = likely.select("node", F.posexplode(F.arrays_zip("left_keys", "right_keys")).alias("i", "k"))
    few = few.select("node", F.xxhash64("i", "k.left_keys", "k.right_keys").alias("key"))
    lead = few.join(few.groupBy("key").agg(F.min("node").alias("lead")), "key").groupBy("node").agg(F.min("lead").alias("lead"))
    lead = lead.checkpoint()
    tables = (likely.join(lead, "node").select("lead", F.posexplode("left_keys").alias("i", "k"), "right_keys")
              .select("lead", "i", "k", F.posexplode("right_keys").alias("j", "m"))
              .select(F.col("lead").alias("node"), F.xxhash64("i", "j", "k", "m").alias("key")).distinct())
    return table_links(tables).union(lead.where("node <> lead"))


def _likely_links(batch: pa.Table, percent: int) -> pa.Table:
    """Links that connect the documents of one pair of blocks whose MinHashes allow that they are similar."""
    node, block = batch.column("node").to_numpy(), batch.column("block").to_numpy()
    marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint16).reshape(len(node), -1)
    equal = np.zeros((len(node), len(node)), np.uint16)
    for column in marks.T:
        equal += column[:, None] == column[None, :]
    share, n = percent / 100, marks.shape[1]
    likely = np.triu(equal >= n * share - SPREAD * np.sqrt(n * share * (1 - share)), 1)
    if batch.column("low")[0] != batch.column("high")[0]:
        likely &= block[:, None] != block[None, :]
    keep = np.array(spanning_links(*(x.tolist() for x in np.nonzero(likely)), len(node)), np.int64).reshape(-1, 2)
    return pa.table({"a": node[keep[:, 0]], "b": node[keep[:, 1]]})


def _likely_groups(groups: DataFrame, classes: DataFrame, percent: int, block_rows: int, rows_at_once: int = 1024) -> DataFrame:
    """The groups (node, component), those of more than ``block_rows`` cut down to documents that may be similar."""
    large = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows).select("component")
    members = groups.join(large, "component").join(classes.select("node", "marks"), "node").withColumn("one", F.lit(1))
    pairs = in_block_pairs(members, "one", rows_at_once // 2, rows_at_once // 2)
    links = pairs.groupBy("component", "low", "high").applyInArrow(lambda t: _likely_links(t, percent), "a long, b long")
    return groups.join(large, "component", "left_anti").select("node", "component").union(
        connected_components(links).select("node", "component"))


def _compare(batch: pa.Table, percent: int) -> pa.Table:
    """Links that connect what similarity connects among the documents of one pair of blocks."""
    sets, ends = shingle_sets(batch.column("text").combine_chunks())
    node = batch.column("node").to_numpy()
    n = np.diff(ends, prepend=0)
    owner, order = np.repeat(np.arange(len(n)), n), np.argsort(sets, kind="stable")
    value, who = sets[order], owner[order]
    new = np.concatenate([[True], value[1:] != value[:-1]])
    column = np.cumsum(new) - 1
    often = np.bincount(column) > 1
    who, column = who[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    shared = np.zeros((len(n), len(n)), np.float32)
    for start in range(0, int(often.sum()), 4096):
        own = (column >= start) & (column < start + 4096)
        has = np.zeros((len(n), 4096), np.float32)
        has[who[own], column[own] - start] = 1
        shared += has @ has.T
    linked = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
    if batch.column("low")[0] != batch.column("high")[0]:
        block = batch.column("block").to_numpy()
        linked &= block[:, None] != block[None, :]
    a, b = np.nonzero(np.triu(linked, 1))
    keep = np.array(spanning_links(a.tolist(), b.tolist(), len(n)), np.int64).reshape(-1, 2)
    guests, part = np.flatnonzero(batch.column("guest").to_numpy()), np.arange(len(n))
    for i, j in keep if len(guests) else ():
        part[part == part[j]] = part[i]
    who, guest = np.nonzero(part[:, None] == part[None, guests])
    return pa.table({"a": np.concatenate([node[keep[:, 0]], node[who]]),
                     "b": np.concatenate([node[keep[:, 1]], node[guests[guest]]])})


def _links(dealt: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among texts dealt into blocks: (node, text, component, guest, block, first, last).

    A text meets those of the blocks ``first`` to ``last``; if its own ``block`` is
    NULL, it meets all that are there. Whatever a guest is connected with in a
    block also gets a link to the guest itself.
    """
    pairs = dealt.withColumn("other", F.explode(F.sequence("first", "last"))).select(
        "node", "text", "component", "guest", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return pairs.groupBy("component", "low", "high").applyInArrow(lambda t: _compare(t, percent), "a long, b long")


def _group_links(docs: DataFrame, members: DataFrame, percent: int, block_rows: int, block_shingles: int) -> DataFrame:
    """Links (a, b) that connect what similarity connects within each candidate group (node, component, n).

    Groups are dealt into blocks, which are compared within, each together with
    the same few guests from its group. The guest that most documents turn out to
    be connected with stands for all of them. Only the others are then compared
    with the whole group, so a group costs its size times the number of those, not
    its size squared.
    """

    def blocks(rows: str, shingles: str) -> Column:
        return F.greatest(F.ceil(F.col(rows) / block_rows), F.ceil(F.col(shingles) / block_shingles)).cast("int")

    def dealt(n: Column, salt: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(salt)), n).cast("int")

    size = members.groupBy("component").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("all"))
    members = members.join(size.select("component", blocks("rows", "all").alias("blocks")), "component")
    # The smallest document and about an eighth of a block's number visit all blocks.
    chosen = (F.col("node") == F.col("component")) | (dealt(8 * F.col("blocks"), 1) == 0)
    members = members.withColumn("guest", (F.col("blocks") > 1) & chosen)
    texts = stage(docs.select(F.col("doc_id").alias("node"), "text").join(members, "node"), "duplicate-candidates")
    own = dealt(F.col("blocks"), 0)
    within = _links(texts.select(
        "node", "text", "component", "guest", F.lit(None).cast("int").alias("block"),
        F.when(F.col("guest"), 0).otherwise(own).alias("first"),
        F.when(F.col("guest"), F.col("blocks") - 1).otherwise(own).alias("last")), percent).checkpoint()

    wide = texts.where("blocks > 1").select("node", "component", "n", "guest").distinct()
    met = within.join(wide.where("guest").select(F.col("node").alias("b"), "component"), "b")
    best = met.groupBy("component", "b").agg(F.count(F.lit(1)).alias("met")).groupBy("component").agg(F.max_by("b", "met").alias("b"))
    firm = within.join(best, "b").select(F.col("a").alias("node"), F.lit(False).alias("free")).distinct()
    wide = wide.join(firm, "node", "left").withColumn("free", F.coalesce("free", F.lit(True))).checkpoint()
    count = {f"{kind}_{name}": F.sum(F.when(F.col("free") == (kind == "free"), value).otherwise(0))
             for kind in ("free", "firm") for name, value in (("rows", F.lit(1)), ("all", F.col("n")))}
    rest = wide.groupBy("component").agg(*[total.alias(name) for name, total in count.items()]).where("free_rows > 0")
    rest = wide.join(rest.select("component", blocks("free_rows", "free_all").alias("loose"),
                                 blocks("firm_rows", "firm_all").alias("tight")), "component")
    across = texts.select("node", "text").join(rest.select(
        "node", "component", F.lit(False).alias("guest"),
        F.when(F.col("free"), dealt(F.col("loose"), 0)).otherwise(F.col("loose") + dealt(F.col("tight"), 0)).alias("block"),
        F.lit(0).alias("first"), (F.col("loose") + F.when(F.col("free"), F.col("tight")).otherwise(0) - 1).alias("last")), "node")
    return within.union(_links(across, percent))


def duplicate_classes(docs: DataFrame, percent: int = 75, block_rows: int = 64, block_shingles: int = 400_000) -> DataFrame:
    """One row per document: doc_id (a long), n_shingles, component_id, kept.

    Two documents are linked if ``percent`` of the union of their shingle sets is
    shared; ``component_id`` is the smallest doc_id that links reach, and only
    that document is ``kept``. Texts without words are linked with nothing.
    Letter case of A-Z and white space make no difference. Rows that repeat a
    doc_id are each returned; their texts count as texts of one document.
    """
    sketch = stage(_sketch(docs), "duplicate-sketch")
    some = sketch.where("n_shingles > 0")
    same = ["n_shingles", "print_1", "print_2"]
    classes = some.groupBy(*same).agg(F.min("doc_id").alias("node"))
    classes = classes.join(some.select("doc_id", *same, "left_keys", "right_keys", "marks"), same).where("doc_id = node")
    classes = classes.dropDuplicates([*same, "node"]).checkpoint()
    groups = connected_components(_candidates(classes)).checkpoint()
    groups = _likely_groups(groups, classes, percent, block_rows).checkpoint()

    members = groups.join(classes.groupBy("node").agg(F.sum("n_shingles").alias("n")), "node")
    links = _group_links(docs, members, percent, block_rows, block_shingles)
    copies = some.join(classes.select(*same, "node"), same).where("doc_id <> node")
    found = connected_components(links.union(copies.select("doc_id", "node")))
    out = sketch.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    out = out.withColumn("component_id", F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest doc_id; all columns stay.

    Rows are told apart by a number of their own, so doc_id may repeat or be NULL,
    which comes last. The numbers are written with the rows, as Spark would deal
    them anew whenever it reads the input again.
    """
    rows = stage(docs.withColumn("__row", F.monotonically_increasing_id()), "duplicate-rows")
    classes = duplicate_classes(rows.select(F.col("__row").alias("doc_id"), "text"))
    copies = classes.where(~F.col("kept")).select(F.col("doc_id").alias("__row"), "component_id").checkpoint()
    members = copies.union(copies.select("component_id", "component_id").distinct())
    members = members.join(rows.select("__row", "doc_id"), "__row")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "__row")
    best = members.groupBy("component_id").agg(F.min(order).alias("best")).select("best.__row")
    gone = members.select("__row").join(best, "__row", "left_anti")
    return rows.join(gone, "__row", "left_anti").select(*others(docs))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and whether it is the one to keep."""
    return duplicate_classes(read_table(spark, tables_dir, "documents"))
