"""Document quality from an additive model with pairwise interactions.

Twelve measurements of a text are cut into bins. Shallow trees are boosted on one
measurement at a time, in turn, and then on the pairs of measurements that still
explain most; as each tree sees one or two binned measurements, their sum is one
lookup table per measurement and pair. A score is a sum of table entries, which a
task adds up for all its documents at once, and the tables can be read by people.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.frames import stage
from tankline.llm.labels import fold, training_labels
from tankline.llm.tokens import text_slices
from tankline.llm.words import Words, distinct, runs
from tankline.plans import read_table

FEATURES = ["words", "word_length", "capitals", "digits", "symbols", "marks", "stops", "other_ascii", "non_ascii",
            "words_per_line", "distinct_words", "distinct_runs"]
_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&|<>", "marks": b"!?",
            "stops": b".,;:", "other_ascii": b"()[]{}\"'`/\\-_=+@^~", "non_ascii": bytes(range(128, 256))}


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text, all finite; a NULL or empty text measures 0 words."""
    w = Words(texts)
    n = np.diff(w.ends, prepend=0)
    some, size = np.maximum(n, 1), np.diff(w.bounds)
    chars = np.diff(np.concatenate([[0], np.cumsum(w.last - w.first)])[w.ends], prepend=0)
    out = {"words": np.log1p(n), "word_length": chars / some}
    for name, members in _CLASSES.items():
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        out[name] = np.diff(np.concatenate([[0], np.cumsum(table[w.bytes])])[w.bounds]) / np.maximum(size, 1)
    out["words_per_line"] = np.log1p(n / (1 + np.diff(np.concatenate([[0], np.cumsum(w.bytes == 10)])[w.bounds])))
    hashes = w.hashes()
    out["distinct_words"] = np.diff(distinct(hashes, w.ends)[1], prepend=0) / some
    three, ends = runs(hashes, w.ends, 3)
    out["distinct_runs"] = np.diff(distinct(three, ends)[1], prepend=0) / np.maximum(np.diff(ends, prepend=0), 1)
    return np.column_stack([out[f] for f in FEATURES]).astype(np.float32)


def _tree(grad: np.ndarray, weight: np.ndarray, leaves: int, ridge: float = 5.0) -> tuple[np.ndarray, float]:
    """A tree on ordered bins: the value per bin of greedily cut intervals, and the gain over none."""
    g, h = np.concatenate([[0], np.cumsum(grad)]), np.concatenate([[0], np.cumsum(weight)])
    worth = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + ridge)
    cuts = [0, len(grad)]
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gain = worth(a, at) + worth(at, b) - worth(a, b)
                best = max(best, (float(gain.max()), int(at[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    value = np.zeros(len(grad))
    for a, b in zip(cuts, cuts[1:]):
        value[a:b] = (g[b] - g[a]) / (h[b] - h[a] + ridge)
    return value, float(sum(worth(a, b) for a, b in zip(cuts, cuts[1:])))


class AdditiveModel:
    """Lookup tables over binned features, fitted by cyclic boosting on the log loss."""

    def __init__(self, bins: int = 32, coarse: int = 8, pairs: int = 8, rounds: int = 150, rate: float = 0.15):
        self.bins, self.coarse, self.pairs, self.rounds, self.rate = bins, coarse, pairs, rounds, rate

    def _cut(self, x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)])

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """x: finite features; y: 0 or 1. Without rows every score is 0.5."""
        quantiles = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T]
        width = x.shape[1]
        self.fine, self.rough = (quantiles(n) if len(y) else [np.zeros(0)] * width for n in (self.bins, self.coarse))
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.single, self.double = np.zeros((width, self.bins)), {}
        if not len(y):
            return self
        a, b, score = self._cut(x, self.fine), self._cut(x, self.rough), np.full(len(y), self.base)

        def sums(key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-score))
            return np.bincount(key, y - p, size), np.bincount(key, p * (1 - p), size)

        for _ in range(self.rounds):
            for j in range(width):
                value, _ = _tree(*sums(a[:, j], self.bins), leaves=4)
                self.single[j] += self.rate * value
                score += self.rate * value[a[:, j]]
        key = {(i, j): b[:, i] * self.coarse + b[:, j] for i, j in combinations(range(width), 2)}
        gain = {}
        for p, k in key.items():
            gain[p] = self._pair_tree(*sums(k, self.coarse ** 2))[1]
        for p in sorted(gain, key=gain.get, reverse=True)[:self.pairs]:
            self.double[p] = np.zeros(self.coarse ** 2)
        for _ in range(self.rounds // 3):
            for p, table in self.double.items():
                value, _ = self._pair_tree(*sums(key[p], self.coarse ** 2))
                table += self.rate * value
                score += self.rate * value[key[p]]
        return self

    def _pair_tree(self, grad: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
        """Cuts the first feature once where cutting the second on each side gains most."""
        g, h = grad.reshape(self.coarse, -1), weight.reshape(self.coarse, -1)
        best = (-1.0, None)
        for at in range(1, self.coarse):
            (low, x), (high, y) = (_tree(g[s].sum(0), h[s].sum(0), leaves=2) for s in (slice(0, at), slice(at, None)))
            if x + y > best[0]:
                best = (x + y, np.concatenate([np.tile(low, at), np.tile(high, self.coarse - at)]))
        return best[1], best[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        a, b = self._cut(x, self.fine), self._cut(x, self.rough)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.single):
            total += table[a[:, j]]
        for (i, j), table in self.double.items():
            total += table[b[:, i] * self.coarse + b[:, j]]
        return 1 / (1 + np.exp(-total))


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``features`` (array of float, in the order of FEATURES)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            x = text_features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(FEATURES), pa.int32()),
                                             pa.array(x.ravel()))
            yield pa.record_batch([batch.column("doc_id"), lists], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<float>")


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                  most_rows: int = 20_000) -> DataFrame:
    """One row per document: doc_id, ``held_out``, ``score`` (probability that its quality label is 1).

    The model is fitted on at most ``most_rows`` labelled documents outside the
    held-out fold; it sees their texts' measurements alone. Empty and NULL texts
    are scored like any text without words, repeated rows alike.
    """
    measured = stage(measure(docs), "quality-features")
    sample = training_labels(labels, "quality", folds, held_out, most_rows)
    rows = measured.join(F.broadcast(sample), "doc_id").select("features", "y").limit(2 * most_rows).toPandas()
    x = np.array(rows["features"].tolist(), np.float32).reshape(-1, len(FEATURES))
    model = AdditiveModel().fit(x, rows["y"].to_numpy(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(values))], ["doc_id", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    scored = measured.mapInArrow(run, f"doc_id {key}, score double")
    return scored.select("doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and 1 where it reaches 0.7."""
    scored = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
