"""Toxic documents, found by a factorisation machine over hashed terms.

A term is a word or the beginning of one, hashed into a fixed number of slots. The
terms that tell toxic from other documents are chosen by counts over the labelled
sample; a factorisation machine then learns a weight per term and a short vector
per term, whose inner products weigh pairs. So an insult beside the mention of a
group can count for more than both alone, at a cost that grows with the terms of a
document, not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tankline.llm.frames import others
from tankline.llm.labels import fold, training_labels
from tankline.llm.tokens import text_slices
from tankline.llm.words import Words, mix
from tankline.plans import read_table

SLOT_BITS = 20
STARTS = (None, 4, 5, 6)  # whole words, and their first bytes


def term_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) of all terms of the texts; full stops and the like at a word's end don't count."""
    w = Words(texts)
    for _ in range(2):
        w.last = w.last - np.isin(w.bytes[w.last - 1], list(b".,;:!?\"')")).astype(np.int64) * (w.last - w.first > 1)
    owner, slots = w.owners(), []
    for i, start in enumerate(STARTS):
        slots.append((mix(w.hashes(start), i + 1) >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return np.tile(owner, len(STARTS)), np.concatenate(slots)


class FactorMachine:
    """Binary classifier with a weight and a factor vector for each of a chosen set of slots."""

    def __init__(self, slots: np.ndarray, factors: int = 8, seed: int = 7):
        self.place = np.full(1 << SLOT_BITS, -1, np.int32)
        self.place[slots] = np.arange(len(slots), dtype=np.int32)
        self.bias, self.weight = 0.0, np.zeros(len(slots))
        self.factor = np.random.default_rng(seed).normal(0, 0.02, (len(slots), factors))

    def terms(self, owner: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text number, chosen term) pairs, in order of the texts."""
        term = self.place[slots]
        pair = np.unique(owner[term >= 0] * len(self.weight) + term[term >= 0])
        return pair // max(len(self.weight), 1), pair % max(len(self.weight), 1)

    def _sum(self, owner: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds and the sum of factor vectors per text."""
        both = np.column_stack([np.bincount(owner, f, n) for f in self.factor[term].T])
        square = np.bincount(owner, (self.factor[term] ** 2).sum(1), n)
        return self.bias + np.bincount(owner, self.weight[term], n) + 0.5 * ((both ** 2).sum(1) - square), both

    def score(self, owner: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Probability of label 1 of n texts."""
        return 1 / (1 + np.exp(-np.clip(self._sum(owner, term, n)[0], -50, 50)))

    def fit(self, owner: np.ndarray, term: np.ndarray, y: np.ndarray, rounds: int = 100, rate: float = 0.3,
            decay: float = 1e-4) -> FactorMachine:
        """Full-batch steps, each parameter's step scaled by its past gradients (Adagrad)."""
        n = len(y)
        self.bias = float(np.log((y.sum() + 1) / (n - y.sum() + 1)))
        seen_w, seen_f, seen_b = np.full(len(self.weight), 1e-8), np.full(self.factor.shape, 1e-8), 1e-8
        for _ in range(rounds if n else 0):
            odds, both = self._sum(owner, term, n)
            slope = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - y) / n
            g = slope[owner]
            gw = np.bincount(term, g, len(self.weight)) + decay * self.weight
            pull = g[:, None] * (both[owner] - self.factor[term])
            gf = np.column_stack([np.bincount(term, c, len(self.weight)) for c in pull.T]) + decay * self.factor
            seen_w, seen_f, seen_b = seen_w + gw ** 2, seen_f + gf ** 2, seen_b + slope.sum() ** 2
            self.weight -= rate * gw / np.sqrt(seen_w)
            self.factor -= 0.2 * rate * gf / np.sqrt(seen_f)
            self.bias -= rate * slope.sum() / np.sqrt(seen_b)
        return self


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, most_rows: int = 20_000,
                 most_terms: int = 4096, sure: float = 25.0) -> FactorMachine:
    """Fits the machine on at most ``most_rows`` labelled documents outside the held-out fold.

    It learns the ``most_terms`` terms that tell most, of those whose chi-squared
    statistic with the label exceeds ``sure``; chance alone gives that to one
    term in a million.
    """
    sample = F.broadcast(training_labels(labels, "toxic", folds, held_out, most_rows).checkpoint())
    known = docs.select("doc_id", "text").join(sample, "doc_id").select("text", "y")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = 1 << SLOT_BITS, None
        for batch in text_slices(batches, "text"):
            owner, slots = term_slots(batch.column("text"))
            pair = np.unique(owner * size + slots)
            y = batch.column("y").to_numpy().astype(np.int64)
            found = np.bincount(y[pair // size] * size + pair % size, minlength=2 * size)
            total = found if total is None else total + found
        if total is not None:
            some = np.flatnonzero(total[:size] + total[size:])
            yield pa.record_batch([pa.array(some), pa.array(total[some]), pa.array(total[size + some])],
                                  ["slot", "other", "toxic"])

    n = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = known.mapInArrow(count, "slot long, other long, toxic long").groupBy("slot").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    a, b = F.col("toxic") / max(n.get(1, 0), 1), F.col("other") / max(n.get(0, 0), 1)
    mean = (F.col("toxic") + F.col("other")) / max(sum(n.values()), 1)
    spread = mean * (1.0001 - mean) * (1 / max(n.get(1, 0), 1) + 1 / max(n.get(0, 0), 1))
    tells = (a - b) * (a - b) / spread
    chosen = (counts.where((F.col("toxic") + F.col("other") >= 5) & (tells > sure)).orderBy(tells.desc(), "slot").limit(most_terms)
              .select("slot").collect())
    machine = FactorMachine(np.array(sorted(r["slot"] for r in chosen), np.int64))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            owner, term = machine.terms(*term_slots(batch.column("text")))
            upto = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.record_batch([batch.column("y"), pa.ListArray.from_arrays(pa.array(upto, pa.int32()),
                                                                               pa.array(term, pa.int32()))], ["y", "terms"])

    rows = known.mapInArrow(gather, "y int, terms array<int>").limit(2 * most_rows).toPandas()
    each = rows["terms"].map(len).to_numpy(np.int64)
    term = np.concatenate([*rows["terms"], np.zeros(0)]).astype(np.int64)
    return machine.fit(np.repeat(np.arange(len(rows)), each), term, rows["y"].to_numpy(np.float64))


def score_toxicity(docs: DataFrame, machine: FactorMachine, carry: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the probability that a document's toxicity label is 1.

    ``carry`` names the input columns to return (default: all); one called
    ``score`` gives way. NULL and empty texts have no terms and get the base
    rate; repeated rows score alike.
    """
    own = others(docs.select(*carry) if carry else docs, "score")
    rows = docs.select(*own, F.col("text").alias("__text"))
    fields = rows.drop("__text").schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "__text"):
            score = machine.score(*machine.terms(*term_slots(batch.column("__text"))), batch.num_rows)
            yield pa.record_batch([*batch.columns[:-1], pa.array(score)], [*batch.schema.names[:-1], "score"])

    return rows.mapInArrow(run, StructType([*fields, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and 1 where it reaches 0.7; a third of the labels is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels), carry=["doc_id"])
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
