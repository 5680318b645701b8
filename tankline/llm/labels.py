"""Labelled documents for fitting, and the folds that keep some out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def training_labels(labels: DataFrame, column: str, folds: int, held_out: int, most_rows: int) -> DataFrame:
    """Up to ``most_rows`` rows (doc_id, y) of the folds that may be learnt from, chosen by a hash of the id.

    NULL ids and labels are left out; of several labels of a document the more
    frequent one counts, 1 if they are even.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull() & (fold(folds) != held_out))
    one = known.groupBy("doc_id").agg((F.avg(F.col(column)) >= 0.5).cast("int").alias("y"))
    return one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
