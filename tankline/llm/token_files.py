"""Token ids in ORC files that are laid out for training readers.

Documents are dealt out by id range, encoded in id order and written as one ORC
file per range. ORC's integer run-length encoding keeps the ids small; its row
indexes and the Bloom filter on ``doc_id`` let a reader that looks for some
documents skip stripes and row groups by metadata, and stripes are read in
parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tankline.llm.tokens import default_tokenizer, text_slices, word_tokenizer
from tankline.plans import read_table
from tankline.session import scratch_path

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Writes one row per document to new ORC files: doc_id, file_no, file_start, n_tokens, ids.

    Files follow each other in ascending doc_id (NULL first) by ``file_no``, and
    rows within them; rows with equal ids are ordered by a hash of their text, so
    reruns agree and one repeated id doesn't have to fit one file. ``file_start``
    counts the ids before the document in its file. Each document ends in the end
    id; a NULL or empty text has only that. Other input columns are dropped.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok, start, part = word_tokenizer(tokenizer), 0, TaskContext.get().partitionId()
        for batch in text_slices(batches, "text"):
            ids = tok.encode_documents(batch.column("text"))
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            upto = np.concatenate([[0], np.cumsum(n)])
            lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.full(len(ids), part), pa.int32()),
                                   pa.array(start + upto[:-1]), pa.array(n), lists],
                                  ["doc_id", "file_no", "file_start", "n_tokens", "ids"])
            start += int(upto[-1])

    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    (rows.mapInArrow(encode, f"doc_id {key}, file_no int, file_start long, n_tokens long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str, key: str = "bigint") -> DataFrame:
    """The documents of token files with ``start``, the number of ids in all documents before them."""
    rows = spark.read.schema(f"doc_id {key}, file_no int, file_start long, n_tokens long, ids array<int>").orc(path)
    files = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(W.partitionBy(F.lit(0)).orderBy("file_no").rowsBetween(W.unboundedPreceding, -1))
    files = files.select("file_no", F.coalesce(before, F.lit(0)).alias("file_offset"))
    return rows.join(F.broadcast(files), "file_no").select(
        "doc_id", (F.col("file_offset") + F.col("file_start")).alias("start"), "n_tokens", "ids")


def add_ids_crc32(rows: DataFrame) -> DataFrame:
    """Replaces ``ids`` (array of int) by the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            flat, at = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            crc = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(at, at[1:])]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(crc, pa.int64())], [*kept, "ids_crc32"])

    kept = [c for c in rows.columns if c != "ids"]
    fields = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.select(*kept, "ids").mapInArrow(digest, f"{fields}, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back, and returns each one's place, length and checksum."""
    docs = read_table(spark, tables_dir, "documents")
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, default_tokenizer())
    return add_ids_crc32(read_token_files(spark, path, docs.schema["doc_id"].dataType.simpleString()))
