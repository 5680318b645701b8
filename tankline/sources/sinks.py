"""Parquet and CSV writers: save modes, partitioning, codecs and file sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.session import compilable_code

SAVE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    compression: str = "snappy",
    partition_overwrite: str = "static",
    files_per_partition: int | None = 1,
    max_records_per_file: int | None = None,
    coalesce_partitions: int | None = None,
    options: dict | None = None,
) -> None:
    """Write Parquet; the one Spark action of a load.

    With ``partition_overwrite="dynamic"`` an overwrite replaces only the
    partitions present in ``df``; Spark stages the files and swaps partitions
    in at job commit, so a failed job leaves the target as it was.

    Rows are first dealt out by the partition columns, so that each directory is
    written by ``files_per_partition`` tasks and directories are written in
    parallel; raise it where one directory holds more than a task should write.
    With None rows stay where they are, which suits a few directories: each task
    then writes one file per directory that it has rows for.
    """
    if mode.lower() not in SAVE_MODES:
        raise ValueError(f"unknown save mode: {mode!r}")
    if coalesce_partitions:
        df = df.coalesce(int(coalesce_partitions))
    elif partition_by and files_per_partition:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        share = [F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition))] if files_per_partition > 1 else []
        df = df.repartition(tasks, *partition_by, *share)
    writer = df.write.mode(mode).option("compression", compression)
    if partition_overwrite == "dynamic":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with compilable_code(df.sparkSession):
        writer.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header row, for report consumers that do not read Parquet."""
    df.write.mode(mode).option("header", "true").csv(path)


def written_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file under ``path``: its path and row count.

    Counts come from reading the files back with their names attached, a
    distributed aggregation, not from listing on the driver.
    """
    df = spark.read.parquet(path)
    return (df.select(F.col("_metadata.file_path").alias("file_path"))
              .groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count")))
