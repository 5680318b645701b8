"""Near-duplicate embeddings by binary codes of random rotations.

The signs of a rotated vector are its code. Stretches of many rotations' codes are
table keys: vectors that share a key are candidates and are gathered into groups.
Within a group every pair is met once, block by block. For a pair, the code of one
vector and the other vector, rounded to four bits per dimension, give an unbiased
estimate of their cosine, corrected by a factor stored with the code; only pairs
whose confidence bound reaches the limit are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.components import connected_components, in_block_pairs, spanning_links, table_links
from tankline.llm.frames import stage
from tankline.plans import read_table

TABLES, KEY_BITS = 96, 30  # a cosine of 0.95 shares a table with probability 0.98, one of 0.97 with 0.9998


def rotation(size: int, number: int) -> np.ndarray:
    """The random rotation of that number, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


@lru_cache(2)
def _key_rotations(size: int) -> np.ndarray:
    """As many columns of random rotations as all tables' keys have bits."""
    return np.hstack([rotation(size, 1 + i) for i in range(-(-TABLES * KEY_BITS // size))])[:, :TABLES * KEY_BITS]


def table_keys(vectors: pa.Array, size: int) -> np.ndarray:
    """A key for each vector and table; vectors of different sizes never share one."""
    bits = (unit_rows(vectors, size) @ _key_rotations(size) > 0).reshape(-1, TABLES, KEY_BITS)
    table = np.arange(TABLES, dtype=np.int64) + size * TABLES
    return bits @ (1 << np.arange(KEY_BITS, dtype=np.int64)) + (table << KEY_BITS)


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of that size without NULLs, in double precision and of length 1."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def estimates(x: np.ndarray, spread: float = 5.0) -> tuple[np.ndarray, np.ndarray]:
    """For unit rows x: estimated cosine of each row's code (first axis) with each row, and the bound on its error.

    ``spread`` is how many standard deviations the bound covers.
    """
    n, size = x.shape
    turned = x @ rotation(size, 0)
    pad = -size % 64
    pack = lambda bits: np.packbits(np.pad(bits, ((0, 0), (0, pad))), axis=1).view(np.uint64)
    code = pack(turned > 0)
    factor = np.abs(turned).sum(1) / np.sqrt(size)  # the code's own inner product with its vector
    low, step = turned.min(1), np.maximum(np.ptp(turned, axis=1), 1e-12) / 15
    dither = np.random.default_rng(size).random(turned.shape)
    level = np.clip(np.floor((turned - low[:, None]) / step[:, None] + dither), 0, 15).astype(np.uint8)
    both = np.zeros((n, n))
    for bit in range(4):
        plane = pack(level >> bit & 1 > 0)
        for word in range(code.shape[1]):
            both += (1 << bit) * np.bitwise_count(code[:, None, word] & plane[None, :, word]).astype(np.float64)
    ones = np.bitwise_count(code).sum(1)
    inner = (2 * (step * both + low * ones[:, None]) - (step * level.sum(1) + low * size)) / np.sqrt(size)
    error = spread * np.sqrt(np.maximum(1 - factor ** 2, 0) / max(size - 1, 1)) / factor
    return inner / factor[:, None], error[:, None] + spread * step[None, :] / 2 / factor[:, None]


def _compare(rows: pa.Table, cosine: float) -> pa.Table:
    """Of one pair of blocks: (a, NULL, copies linked with a), and links (a, b, 0) that connect what is connected."""
    x = unit_rows(rows.column("vector").combine_chunks(), len(rows.column("vector")[0]))
    node, block, copies = (rows.column(c).to_numpy() for c in ("node", "block", "copies"))
    estimate, error = estimates(x)
    likely = np.triu((estimate + error >= cosine) | (estimate + error >= cosine).T, 1)
    if block.min() != block.max():
        likely &= block[:, None] != block[None, :]
    elif rows.column("low")[0] != rows.column("high")[0]:
        likely[:] = False
    a, b = np.nonzero(likely)
    exact = np.concatenate([[True][:0], *((x[a[i:i + 65536]] * x[b[i:i + 65536]]).sum(1) >= cosine
                                          for i in range(0, len(a), 65536))]).astype(bool)
    a, b = a[exact], b[exact]
    count = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
    some = np.flatnonzero(count)
    keep = np.array(spanning_links(a.tolist(), b.tolist(), len(x)), np.int64).reshape(-1, 2)
    return pa.table({"a": np.concatenate([node[some], node[keep[:, 0]]]),
                     "b": pa.array([*[None] * len(some), *node[keep[:, 1]].tolist()], pa.int64()),
                     "n": np.concatenate([count[some], np.zeros(len(keep))]).astype(np.int64)})


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, block_rows: int = 64) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked if they have the same size and their cosine in double
    precision reaches ``cosine``. ``component_id`` is the smallest vec_id that links
    reach; only vectors with that id are ``kept``. Equal vectors are compared with
    others once for all. Vectors that are NULL, zero, or hold NULL or non-finite
    numbers link with nothing. If a vec_id occurs with several vectors, each row is
    compared by its own. A vector without an id links with nothing either.
    """
    sound = F.expr("size(embedding) > 0 and forall(embedding, v -> v is not null and not isnan(v)"
                   " and abs(v) < double('Infinity')) and exists(embedding, v -> v <> 0)")
    rows = vectors.select("vec_id", F.when(sound, F.col("embedding").cast("array<double>")).alias("vector"))
    rows = stage(rows.withColumn("node", F.xxhash64("vector")), "vectors")
    some = rows.where("vector is not null and vec_id is not null")
    classes = some.groupBy("node").agg(F.min("vec_id").alias("lowest"), F.count(F.lit(1)).alias("copies")).checkpoint()
    first = classes.join(some.withColumnRenamed("vec_id", "lowest"), ["node", "lowest"])
    first = first.select("node", "copies", "vector").dropDuplicates(["node"]).checkpoint()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                same = batch.filter(pc.equal(sizes, size))
                for part in (same.slice(i, 2048) for i in range(0, same.num_rows, 2048)):
                    yield pa.record_batch([pa.array(np.repeat(part.column("node").to_numpy(), TABLES)),
                                           pa.array(table_keys(part.column("vector"), size).ravel())], ["node", "key"])

    tables = first.select("node", "vector").mapInArrow(keys, "node long, key long")
    groups = connected_components(table_links(tables))
    pairs = in_block_pairs(first.join(groups, "node").withColumn("one", F.lit(1)), "one", block_rows, block_rows)
    found = pairs.groupBy("component", "low", "high").applyInArrow(
        lambda t: _compare(t, cosine), "a long, b long, n long").checkpoint()

    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    parts = connected_components(found.where("b is not null").select("a", "b"))
    known = classes.join(counts, "node", "left").join(parts, "node", "left").select(
        "node", "lowest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    reached = known.groupBy("component").agg(F.min("lowest").alias("component_id"))
    out = some.select("vec_id", "node").join(known.join(reached, "component"), "node")
    alone = rows.where("vector is null or vec_id is null").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return (out.select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and class of every embedding at a cosine of 0.95 or more."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
