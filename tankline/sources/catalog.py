"""Catalog tables: write a DataFrame as a named, partitioned table and read it by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None, mode: str = "overwrite",
                path: str | None = None) -> None:
    """Save as a Parquet catalog table; with ``path`` the table's files live there."""
    writer = df.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def read_table_by_name(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
