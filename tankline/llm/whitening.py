"""Whitening of embeddings: independent components of equal variance.

Vectors are first put on a grid of whole numbers. Equal grid vectors are grouped, so
each distinct one is measured, multiplied and whitened once, whatever its number of
copies, and the result is joined back to the rows. Sums over the grid are exact. The
covariance comes from one matrix product per slice of centred vectors, weighted by
one or by the number of copies; only sums of such matrices leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.frames import stage
from tankline.plans import read_table

STEPS, SHIFT = 64, 1_000_000  # a component c lies at floor(STEPS * c) + SHIFT on the grid
LARGEST = 1e12  # components beyond this have no place on the grid
NO_VARIANCE = 1e-12  # a component with less than this part of the largest variance has none
HEAVY = 1000  # vectors with more than this part of all rows are broadcast: fewer than that many


@dataclass
class Whitening:
    """What was learnt from the vectors of one size: ``n`` of them by weight, their sums, and the components."""

    n: int
    sums: list[int]
    turn: np.ndarray  # one column per component, scaled to variance 1
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        """What is left of the mean beside its whole part, which is subtracted first, exactly."""
        return np.array([s % self.n / self.n for s in self.sums])

    @property
    def base(self) -> np.ndarray:
        return np.array([s // self.n for s in self.sums], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base) - self.mean

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum of squares of n * x - sums for each row."""
        near = x - self.base
        if len(near) and ((int(np.abs(near).max()) + 1) * self.n) ** 2 * near.shape[1] >= 1 << 63:
            near = near.astype(object)  # beyond 64 bits
        away = near * self.n - np.array([s % self.n for s in self.sums])
        return (away * away).sum(1).tolist()


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) for all vectors without NULL, non-finite or huge components; x is an array of longs."""
    sound = F.expr(f"forall(embedding, v -> v is not null and not isnan(v) and abs(v) <= {LARGEST})")
    place = F.transform("embedding", lambda v: F.floor(v.cast("double") * STEPS) + F.lit(SHIFT).cast("long"))
    return vectors.where(sound & (F.size("embedding") > 0)).select("vec_id", place.alias("x"))


def _matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy().reshape(len(x), -1)


def _total(groups: DataFrame, size: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all groups of size ``size`` of the array that ``part`` makes of a slice's vectors and weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for some in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                own = part(_matrix(some.column("x")), some.column("weight").to_numpy()).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    parts = groups.where(F.size("x") == size).select("x", "weight").mapInArrow(run, f"at long, value {kind}")
    return [r["value"] for r in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()]


def fit(groups: DataFrame, components: int = 16) -> dict[int, Whitening]:
    """Components of distinct vectors ``x`` with a ``weight``, for each size of vectors by itself.

    Components are numbered by falling variance; those without any are left out.
    What comes to this process is as large as the covariance, whatever the number of rows.
    """
    weights = groups.groupBy(F.size("x").alias("size")).agg(F.sum("weight").alias("n")).collect()
    found = {}
    for size, n in map(tuple, weights):
        sums = _total(groups, size, lambda x, w: w @ x, "long")
        model = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0))
        product = _total(groups, size, lambda x, w: (model.centred(x) * w[:, None]).T @ model.centred(x), "double")
        covariance = np.reshape(product, (size, size)) / n
        values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        some = values > max(values[0], 0) * NO_VARIANCE
        model.turn = vectors[:, some] / np.sqrt(values[some])
        model.explained = values[some] / max(np.trace(covariance), np.finfo(float).tiny)
        found[size] = model
    return found


def _whiten(groups: DataFrame, models: dict[int, Whitening]) -> DataFrame:
    """Each distinct vector's deviation and whitened components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for each in np.unique(size).tolist():
                own, model = batch.filter(pa.array(size == each)), models[each]
                x = _matrix(own.column("x"))
                white = model.centred(x) @ model.turn
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
                deviation = pa.array(model.deviations(x), pa.decimal128(38, 0))
                columns = [own.column(c) for c in ("print_1", "print_2", "weight", "copies", "size")]
                yield pa.record_batch([*columns, deviation, lists], schema.names)

    columns = "print_1 long, print_2 long, weight long, copies long, size int, deviation decimal(38,0), white array<double>"
    schema = pa.schema([(c.split()[0], pa.null()) for c in columns.replace("38,0", "38").split(", ")])
    return groups.select("print_1", "print_2", "weight", "copies", F.size("x").alias("size"), "x").mapInArrow(run, columns)


def whiten(vectors: DataFrame, components: int = 16, by_copies: bool = False) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Vectors lie on the grid (``grid_vectors``); rows whose vector is NULL or empty
    or holds NULL or non-finite components are left out. Components are fitted to
    the distinct vectors, each counted once, or with ``by_copies`` as often as it
    occurs: ``n`` in all. ``whitened`` has mean 0 and variance 1 over them and no
    covariance with other components; ``identity_error`` is the largest deviation
    from that, measured on the result. ``explained`` is the component's part of the
    variance, and ``deviation`` the vector's exact squared distance from the mean,
    times n squared. Vectors of different sizes are fitted apart.
    """
    rows = vectors.select("vec_id", "embedding")
    rows = grid_vectors(rows).withColumns({"print_1": F.xxhash64("x"), "print_2": F.xxhash64(F.lit(1), "x")})
    rows = stage(rows, "grid-vectors")
    key = ["print_1", "print_2"]
    copies = F.count(F.lit(1))
    groups = rows.groupBy(*key).agg(F.any_value("x").alias("x"), copies.alias("copies"),
                                    (copies if by_copies else F.lit(1).cast("long")).alias("weight"))
    groups = stage(groups, "distinct-vectors")
    models = fit(groups, components)
    white = stage(_whiten(groups, models), "whitened-vectors")
    for size, model in models.items():
        own = white.where(F.col("size") == size).select(F.col("white").alias("x"), "weight")
        k = model.turn.shape[1]
        if k:
            mean = np.array(_total(own, k, lambda x, w: w @ x, "double")) / model.n
            product = _total(own, k, lambda x, w: ((x - mean) * w[:, None]).T @ (x - mean), "double")
            model.identity_error = float(np.abs(np.reshape(product, (k, k)) / model.n - np.eye(k)).max())

    facts = [(size, i + 1, m.n, float(part), m.identity_error) for size, m in models.items() for i, part in enumerate(m.explained)]
    facts = vectors.sparkSession.createDataFrame(facts, "size int, component int, n long, explained double, identity_error double")
    # The few vectors with very many copies are broadcast, so their rows stay where they are.
    total = white.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    heavy, own = F.col("copies") * HEAVY > total, rows.select("vec_id", *key)
    few = F.broadcast(white.where(heavy))
    rest = own.join(F.broadcast(few.select(*key)), key, "left_anti").join(white.where(~heavy), key)
    joined = own.join(few, key).union(rest).select("vec_id", "size", "deviation", F.posexplode("white").alias("at", "whitened"))
    joined = joined.withColumn("component", F.col("at") + 1).join(F.broadcast(facts), ["size", "component"])
    return joined.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    out = whiten(read_table(spark, tables_dir, "embeddings"))
    return out.withColumn("deviation", F.col("deviation").cast("long"))
