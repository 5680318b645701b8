"""Byte-level byte-pair encoding by replaying merges over all new words of many texts at once.

A text is cut into words by the vocabulary's split pattern. The distinct words of a
slice of the corpus lie in one row of bytes, and an inverted index leads from each
pair of neighbouring tokens that can merge to the places where it stands. Merges are
then taken in the order of their ranks, each at all its places, and only the pairs
next to a merged one are looked at again. However long a word is, its cost grows with
its length, not with its length squared.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.frames import others
from tankline.llm.tokens import text_slices
from tankline.plans import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: How the vocabulary's authors cut texts into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

AFTER_WORD = regex.compile(r"(?<=\S)\s")

GONE = -1  # a token that a merge has taken in; also the neighbour of a word's first and last token


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class BytePairs:
    """A vocabulary of byte strings whose ids are also the ranks of its merges."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT, most_words: int = 300_000):
        self.ranks, self.split, self.most_words = ranks, regex.compile(split), most_words
        spelt = {i: b for b, i in ranks.items()}
        self.strings = pa.array([spelt.get(i) for i in range(max(spelt) + 1)], pa.binary())
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.size = len(self.strings)
        self.merges = {ranks[b[:i]] * self.size + ranks[b[i:]]: r for b, r in ranks.items()
                       for i in range(1, len(b)) if b[:i] in ranks and b[i:] in ranks}
        self.known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str, split: str = SPLIT) -> BytePairs:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(b): int(i) for b, i in map(bytes.split, lines)}, split)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit integers in a row."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        right, left = np.arange(1, len(data) + 1, dtype=np.int32), np.arange(-1, len(data) - 1, dtype=np.int32)
        right[ends - 1], left[ends - [len(w) for w in words]] = GONE, GONE
        token, right, left = array("i", self.single[data].tobytes()), array("i", right.tobytes()), array("i", left.tobytes())

        size, merges = self.size, self.merges
        places = defaultdict(list)
        for i, j in enumerate(right):
            if j != GONE and (rank := merges.get(token[i] * size + token[j])) is not None:
                places[rank].append(i)
        order = list(places)
        heapify(order)
        while order:
            rank = heappop(order)
            at = sorted(places.pop(rank))
            for n, i in enumerate(at):
                j = right[i]
                if j == GONE or token[i] == GONE or merges.get(token[i] * size + token[j]) != rank:
                    continue  # another merge has changed this place since
                token[i], token[j] = rank, GONE
                after, before = right[j], left[i]
                right[i] = after
                sooner = False
                if after != GONE:
                    left[after] = i
                    if (new := merges.get(rank * size + token[after])) is not None:
                        if new not in places:
                            heappush(order, new)
                        places[new].append(i)
                        sooner = new < rank
                if before != GONE and (new := merges.get(token[before] * size + rank)) is not None:
                    if new not in places:
                        heappush(order, new)
                    places[new].append(before)
                    sooner |= new < rank
                if sooner:  # a pair of lower rank has come up: it goes first, the other places wait
                    if at[n + 1:]:
                        if rank not in places:
                            heappush(order, rank)
                        places[rank] += at[n + 1:]
                    break
        token = np.frombuffer(token, np.int32)
        left_over = token != GONE
        upto = np.concatenate([[0], np.cumsum(left_over)])[np.concatenate([[0], ends])] * 4
        ids = token[left_over].tobytes()
        return [ids[a:b] for a, b in zip(upto, upto[1:])]

    def _learn(self, words: set[str]) -> None:
        """Remembers the ids of words: a word of the vocabulary is one token, others are merged together."""
        spelt = {w: w.encode() for w in words}
        rest = [w for w, b in spelt.items() if b not in self.ranks]
        self.known.update((w, self.ranks[b].to_bytes(4, "little")) for w, b in spelt.items() if b in self.ranks)
        self.known.update(zip(rest, self.merge_words([spelt[w] for w in rest]) if rest else []))

    def _pieces(self, text: str, most: int = 1 << 20) -> Iterator[str]:
        """A long text in parts. A word never goes on past white space, so parts end before that."""
        start = 0
        while len(text) - start > most:
            cut = AFTER_WORD.search(text, start + most)
            if cut is None:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and for each text the number of ids up to its end; NULL counts as empty."""
        out, size = [], []
        for text in texts.to_pylist():
            size.append(0)
            for piece in self._pieces(text or ""):
                words = self.split.findall(piece)
                if new := set(words).difference(self.known):
                    if len(self.known) + len(new) > self.most_words:
                        self.known.clear()
                        new = set(words)
                    self._learn(new)
                out.append(b"".join(map(self.known.__getitem__, words)))
                size[-1] += len(out[-1]) // 4
        return np.frombuffer(b"".join(out), np.int32), np.cumsum(size, dtype=np.int64)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; NULL for NULL."""
        strings = self.strings.take(ids.flatten()).cast(pa.large_binary())
        upto = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
        at = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        data = strings.buffers()[2].to_pybytes() if len(strings) else b""
        bounds = upto[at] if len(upto) else at
        return pa.array([data[a:b] if some else None for a, b, some in zip(bounds, bounds[1:], ids.is_valid().to_pylist())],
                        pa.binary())


_loaded: dict[tuple[str, str], BytePairs] = {}


def byte_pairs(path: str, split: str) -> BytePairs:
    """The worker's vocabulary for a file; tasks that run in the same worker share it and the words it knows."""
    if (path, split) not in _loaded:
        _loaded[path, split] = BytePairs.from_file(path, split)
    return _loaded[path, split]


def encode_texts(docs: DataFrame, ranks: str | None = None, split: str = SPLIT) -> DataFrame:
    """One row per document: doc_id and ids, an array of the tokens of its whole text, without special tokens.

    ``ranks`` is a file of base64-coded byte strings and their ranks that every
    executor can open; by default the multilingual one of TOKENIZER_DIR. NULL and
    empty texts have no ids. Repeated rows stay, NULL ids too.
    """
    ranks = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            ids, ends = byte_pairs(ranks, split).encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
            yield pa.record_batch([batch.column("doc_id"), lists], ["doc_id", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, ids array<int>")


def decode_ids(rows: DataFrame, ranks: str | None = None, split: str = SPLIT) -> DataFrame:
    """The rows with a column ``decoded``, the bytes that their ``ids`` stand for, in place of the ids."""
    ranks, kept = ranks or default_ranks(), rows.select(*others(rows, "ids", "decoded"))
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                columns = [part.column(c) for c in names] + [byte_pairs(ranks, split).decode(part.column("ids"))]
                yield pa.record_batch(columns, [*names, "decoded"])

    return rows.select(*others(rows, "ids", "decoded"), "ids").mapInArrow(run, kept.withColumn("decoded", F.lit(b"")).schema)


def document_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text decoded from them."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"))
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    rows = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), "ids")
    return decode_ids(rows).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
