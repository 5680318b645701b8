"""End-to-end jobs. Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one ``<table>.parquet`` per input table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# The run time used when a job is called without one, so reruns are reproducible.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
