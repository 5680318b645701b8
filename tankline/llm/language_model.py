"""Log probabilities of texts under a trigram model kept in an Elias-Fano trie.

Words, pairs and triples of neighbours are counted over the whole training corpus,
and all of them are stored. The model then lies in files under the shared
checkpoint folder, cut by ranges of keys. One level holds the words with their
counts. Below it lies a trie: rising pointers in Elias-Fano code lead from a word
to the words that followed it, and from each such pair to the words that followed
the pair. Successors are searched within their stretch alone. Probabilities come
from the counts by absolute discounting: what a context leaves over goes to the
context that is one word shorter. Scoring tasks map the files, so the workers of a
machine share one copy in its page cache and read what they need.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm import elias_fano
from tankline.llm.frames import stage
from tankline.llm.labels import fold
from tankline.llm.tokens import text_slices
from tankline.llm.words import Words
from tankline.plans import read_table
from tankline.session import scratch_path

START, END = 1, 2  # stand before the first and after the last word of a text
DISCOUNT = 0.75
FLUSH = 2_000_000  # tokens that a task counts at once
SAMPLE = 20_000  # texts from which the ranges of the trie's files are estimated


def token_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts as 63-bit hashes, the token before each, and the tokens up to each text's end."""
    w = Words(texts)
    tokens = np.insert((w.hashes() >> np.uint64(1)).astype(np.int64) | 4, w.ends, END)
    ends = w.ends + np.arange(1, len(w.ends) + 1)
    before = np.concatenate([[START], tokens[:-1]])
    before[ends[:-1]] = START
    return tokens, before[:len(tokens)], ends


def _mark(tokens: np.ndarray) -> np.ndarray:
    """31-bit mark of a token: the upper half of its hash, or the small number itself."""
    return np.where(tokens < 4, tokens, tokens >> 32)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], (np.add.reduceat(counts[order], first) if len(keys) else counts)


def _count_words(docs: DataFrame) -> DataFrame:
    """(token, n) over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            token, n = np.unique(token_ids(batch.column("text"))[0], return_counts=True)
            yield pa.record_batch([pa.array(token), pa.array(n)], ["token", "n"])

    return docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each token's pair with the token before it, and the mark of the token after it, 0 after a text's end."""
    tokens, before, ends = token_ids(texts)
    after = np.append(_mark(tokens[1:]), 0)
    after[ends - 1] = 0
    return _mark(before) << 32 | _mark(tokens), after


def _count(pairs: np.ndarray, after: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The distinct triples in rising order as (pair, word after it, count)."""
    distinct, which = np.unique(pairs, return_inverse=True)
    keys = which << 31 | after
    keys, counts = np.unique(keys, return_counts=True) if counts is None else _summed(keys, counts)
    return distinct[keys >> 31], keys & 0x7FFFFFFF, counts


def _cuts(docs: DataFrame, texts: int, shards: int) -> np.ndarray:
    """Pairs that cut the triples of ``docs`` into about equal ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            pairs = _count(*_triples(batch.column("text")))[0]
            yield pa.record_batch([pa.array([pairs[len(pairs) % 16 // 2::16].tobytes()], pa.binary())], ["pairs"])

    some = docs.select("text").sample(min(1.0, SAMPLE / max(texts, 1)), 0).mapInArrow(run, "pairs binary").collect()
    pairs = np.sort(np.frombuffer(b"".join(r["pairs"] for r in some), np.int64))
    return np.unique(pairs[np.arange(1, shards) * len(pairs) // shards]) if len(pairs) else pairs


def _write_trie(docs: DataFrame, cuts: np.ndarray, folder: str) -> DataFrame:
    """Counts all triples and writes the trie, one file for each range.

    Returns, for each file and first word in it, (shard, name, context, total,
    successors). Tasks send each range its triples as packed arrays in rising
    order, which compress well.
    """
    columns = ["first", "second", "third", "n"]

    def packed(held: list) -> pa.RecordBatch:
        pairs, after, counts = _count(*map(np.concatenate, zip(*held)))
        at = [0, *np.searchsorted(pairs, cuts), len(pairs)]
        some = np.flatnonzero(np.diff(at))
        return pa.record_batch([pa.array(some.astype(np.int32)), *(
            pa.array([v[at[s]:at[s + 1]].astype(np.int32).tobytes() for s in some], pa.binary())
            for v in (pairs >> 32, pairs & 0xFFFFFFFF, after, counts))], ["shard", *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text_slices(batches, "text"):
            held.append(_triples(batch.column("text")))
            size += len(held[-1][0])
            if size >= FLUSH:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    def merge(rows: pa.Table) -> pa.Table:
        first, second, after, counts = (
            np.concatenate([np.frombuffer(v.as_buffer(), np.int32) for v in rows.column(c)]).astype(np.int64) for c in columns)
        pairs, after, counts = _count(first << 32 | second, after, counts)
        pairs, to_after = np.unique(pairs, return_index=True)
        each = np.add.reduceat(counts, to_after)
        context, to_pair = np.unique(pairs >> 32, return_index=True)
        name = f"{folder}/trie-{uuid.uuid4().hex}"
        _save(name, {"first": context.astype(np.int32), "second": (pairs & 0xFFFFFFFF).astype(np.int32),
                     "third": after.astype(np.int32), "pair_count": _small(each), "count": _small(counts),
                     **_pointers("second", np.append(to_pair, len(pairs))), **_pointers("third", np.append(to_after, len(after)))})
        return pa.table({"shard": pa.repeat(rows.column("shard")[0], len(context)), "name": pa.repeat(name, len(context)),
                         "context": context, "total": np.add.reduceat(each, to_pair),
                         "successors": np.diff(to_pair, append=len(pairs))})

    sent = docs.select("text").mapInArrow(run, "shard int, first binary, second binary, third binary, n binary")
    return sent.groupBy("shard").applyInArrow(merge, "shard int, name string, context long, total long, successors long")


def _small(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _pointers(level: str, starts: np.ndarray) -> dict[str, np.ndarray]:
    return {f"{level}_{k}": v for k, v in elias_fano.encode(starts).items()}


def _stretch(part: dict[str, np.ndarray], level: str, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the successors on that level begin and end for the entries at these places of the level above."""
    code = {k: part[f"{level}_{k}"] for k in ("high", "ranks", "low", "width")}
    return elias_fano.access(code, at), elias_fano.access(code, at + 1)


def _search(values: np.ndarray, low: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted value within its own rising stretch of ``values``, and whether it is there."""
    high = end
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        less = open_ & (values[np.minimum(middle, len(values) - 1)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
    at = np.minimum(low, len(values) - 1)
    return at, (low < end) & (values[at] == wanted)


def _save(name: str, arrays: dict[str, np.ndarray]) -> None:
    """Writes arrays of any lengths as one file that can be mapped."""
    lists = [pa.LargeListArray.from_arrays(pa.array([0, len(v)], pa.int64()), pa.array(v)) for v in arrays.values()]
    batch = pa.record_batch(lists, list(arrays))
    with pa.ipc.new_file(name, batch.schema) as file:
        file.write_batch(batch)


def _write_parts(rows: DataFrame, key: str, folder: str, arrays: Callable[[pa.Table], dict[str, np.ndarray]]) -> list:
    """Cuts rows into ranges of their key and writes each range's arrays as files; returns (lowest key, file name)s."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            name = f"{folder}/{key}-{uuid.uuid4().hex}"
            _save(name, arrays(table))
            yield pa.record_batch([table.column(key).slice(0, 1).combine_chunks(), pa.array([name])], ["low", "name"])

    ranges = rows.repartitionByRange(key).sortWithinPartitions(key)
    return sorted(tuple(r) for r in ranges.mapInArrow(run, "low long, name string").collect())


def local_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder as a path that can be mapped; needs a mounted shared folder."""
    path = scratch_path(spark, name)
    scheme, colon, rest = path.partition(":")
    if colon and scheme != "file":
        raise ValueError(f"spark.checkpoint.dir must be a mounted folder for memory-mapped models, not {scheme}:")
    path = "/" + (rest if colon else path).lstrip("/")
    os.makedirs(path)
    return path


class NgramTrie:
    """The model's files, opened when first needed in each worker."""

    def __init__(self, words: list, trie: list, tokens: int, distinct: int):
        self.words, self.trie, self.tokens, self.distinct = words, trie, tokens, distinct

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "open"}

    def _part(self, name: str) -> dict[str, np.ndarray]:
        opened = self.__dict__.setdefault("open", {})
        if name not in opened:
            batch = pa.ipc.open_file(pa.memory_map(name)).get_batch(0)
            opened[name] = {c: batch.column(c).values.to_numpy() for c in batch.schema.names}
        return opened[name]

    @staticmethod
    def _stretches(parts: list, keys: np.ndarray) -> Iterator[tuple[str, slice]]:
        """Which of the rising keys each part answers for."""
        at = [*np.searchsorted(keys, [low for low, _ in parts]), len(keys)]
        for (_, name), a, b in zip(parts, at, at[1:]):
            if b > a:
                yield name, slice(a, b)

    def look_up(self, tokens: np.ndarray) -> np.ndarray:
        """For rising tokens: how often each occurs, how often as a context, and how many words followed it."""
        out = np.zeros((3, len(tokens)), np.int64)
        for name, own in self._stretches(self.words, tokens):
            part = self._part(name)
            at = np.minimum(np.searchsorted(part["token"], tokens[own]), len(part["token"]) - 1)
            known = part["token"][at] == tokens[own]
            for row, column in zip(out, ("count", "total", "successors")):
                row[own] = np.where(known, part[column][at], 0)
        return out

    def find(self, pairs: np.ndarray, owner: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For rising pairs of marks: how often each occurs, and how many words followed it.

        Also how often each word of ``after`` followed the pair whose place is in ``owner``, which rises.
        """
        count, successors, triple = (np.zeros(n, np.int64) for n in (len(pairs), len(pairs), len(after)))
        for name, own in self._stretches(self.trie, pairs):
            part = self._part(name)
            context, word = ((pairs[own] >> 32).astype(np.int32), (pairs[own] & 0xFFFFFFFF).astype(np.int32))
            at = np.minimum(np.searchsorted(part["first"], context), len(part["first"]) - 1)
            some = np.flatnonzero(part["first"][at] == context)
            at, found = _search(part["second"], *_stretch(part, "second", at[some]), word[some])
            some, at = some[found], at[found]
            low, end = _stretch(part, "third", at)
            count[own.start + some], successors[own.start + some] = part["pair_count"][at], end - low

            place = np.full(len(word), -1)
            place[some] = np.arange(len(some))
            start, stop = np.searchsorted(owner, [own.start, own.stop])
            place = place[owner[start:stop] - own.start]
            below = np.flatnonzero(place >= 0)
            place = place[below]
            at, found = _search(part["third"], low[place], end[place], after[start + below].astype(np.int32))
            triple[start + below[found]] = part["count"][at[found]]
        return count, successors, triple

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, log10 probability by word frequency alone, and by the model."""
        tokens, before, ends = token_ids(texts)
        every, which = np.unique(np.concatenate([tokens, [START]]), return_inverse=True)
        count, total, successors = self.look_up(every)
        start, which = which[-1], which[:-1]
        context = np.concatenate([[start], which[:-1]])
        context[ends[:-1]] = start
        alone = ((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))[which]

        pairs, pair = np.unique(_mark(before) << 32 | _mark(tokens), return_inverse=True)
        later = np.flatnonzero(before != START)  # tokens with two words, or the start and a word, before them
        triples, triple = np.unique(pair[later - 1] << 31 | _mark(tokens[later]), return_inverse=True)
        pair_count, pair_successors, triple_count = self.find(pairs, triples >> 31, triples & 0x7FFFFFFF)

        def mixed(n: np.ndarray, total: np.ndarray, successors: np.ndarray, shorter: np.ndarray) -> np.ndarray:
            seen = np.maximum(n - DISCOUNT, 0) + DISCOUNT * successors * shorter
            return np.where(total > 0, seen / np.maximum(total, 1), shorter)

        chance = mixed(pair_count[pair], total[context], successors[context], alone)
        above = pair[later - 1]
        chance[later] = mixed(triple_count[triple], pair_count[above], pair_successors[above], chance[later])
        per_text = lambda x: np.add.reduceat(x, ends - np.diff(ends, prepend=0))
        return {"n_tokens": np.diff(ends, prepend=0), "n_known": per_text((count[which] > 0).astype(np.int64)),
                "base_score": per_text(np.log10(alone)), "score": per_text(np.log10(chance))}


def train(docs: DataFrame) -> NgramTrie:
    """Counts all texts of ``docs`` and writes the model; every word and text end counts."""
    spark = docs.sparkSession
    folder = local_folder(spark, "language-model")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = stage(_count_words(docs), "word-counts")
    texts = F.sum(F.when(F.col("token") == END, F.col("n")))
    tokens, distinct, texts = words.agg(*(F.coalesce(x, F.lit(0)) for x in (F.sum("n"), F.count(F.lit(1)), texts))).first()
    cuts = _cuts(docs, texts, shards)
    written = stage(_write_trie(docs, cuts, folder), "trie-contexts")
    lows = [0, *cuts.tolist()]
    trie = sorted((lows[r["shard"]], r["name"]) for r in written.select("shard", "name").distinct().collect())

    # A text's start is a context as often as texts end.
    known = words.union(words.where(F.col("token") == END).select(F.lit(START).cast("long"), "n"))
    mark = F.when(F.col("token") < 4, F.col("token")).otherwise(F.shiftright("token", 32))
    contexts = written.groupBy("context").agg(F.sum("total").alias("total"), F.sum("successors").alias("successors"))
    levels = known.withColumn("context", mark).join(contexts, "context", "left").select(
        "token", F.col("n").alias("count"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "successors")))

    def word_arrays(t: pa.Table) -> dict[str, np.ndarray]:
        return {c: t[c].to_numpy() for c in t.column_names}

    return NgramTrie(_write_parts(stage(levels, "model-words"), "token", folder, word_arrays), trie, tokens, distinct)


def score_texts(docs: DataFrame, model: NgramTrie) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, base_score, score.

    A NULL or empty text is one token, its end. Words never seen in training get
    the chance of half an occurrence; repeated rows score alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            out = model.score(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, out.values())], ["doc_id", *out])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, n_tokens long, n_known long, base_score double, score double")


def document_log_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(5) == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
