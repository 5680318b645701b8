"""Training sequences that never cross documents, by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two: as many
of the longest allowed length as fit, then one for each binary digit of the rest.
Every piece is a full sequence of its own, so there is no padding, and sequences
of equal length form a bucket from which batches are drawn. Documents are cut
where they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.tokens import default_tokenizer, text_slices, word_tokenizer
from tankline.plans import read_table

LONGEST = 2048


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that sum to n: ``longest`` as often as it fits, then the binary digits of the rest, falling."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = LONGEST) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, the
    form that trainers map from disk; ``start`` is the number of the document's
    ids before the piece, ``length`` (a power of two) also names the bucket, and
    ``offset`` is 0, as a piece fills its sequence. Every document ends in the
    end id, so a NULL or empty text gives one sequence of one token. Repeated
    rows are packed once each; other input columns are dropped.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = word_tokenizer(tokenizer)
        for batch in text_slices(batches, "text"):
            out = {"doc_id": [], "start": [], "length": [], "ids": [], "doc_tokens": []}
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tok.encode_documents(batch.column("text"))):
                raw, at = ids.astype("<u4").tobytes(), 0
                for n in piece_lengths(len(ids), longest):
                    for name, value in zip(out, (doc_id, at, n, raw[4 * at:4 * (at + n)], len(ids))):
                        out[name].append(value)
                    at += n
            yield pa.record_batch([pa.array(out["doc_id"], batch.schema.field("doc_id").type),
                                   pa.array(out["start"], pa.int64()), pa.array(out["length"], pa.int64()),
                                   pa.array(out["ids"], pa.binary()), pa.array(out["doc_tokens"], pa.int64())], list(out))

    key = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {key}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Writes packed sequences as Parquet with one folder per length, from which batches of equal length are read."""
    sequences.write.partitionBy("length").parquet(path)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of up to 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
