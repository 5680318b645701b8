"""File scans: Parquet, CSV and JSON, with schemas, options and partition filters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMATS = ("parquet", "csv", "json")

# Reader options a format needs regardless of what the caller passes.
FORMAT_DEFAULTS = {
    "csv": {"header": "true", "inferSchema": "true"},
    "json": {},
    "parquet": {},
}


def _option_value(v: Any) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def partition_filter_condition(df: DataFrame, partition_filter: dict | None) -> Column | None:
    """AND of ``column == value`` with the value cast to the column's type.

    A NULL value means "no filter on that column", so ``{"day": None}`` reads
    every day, and ``"01"`` matches the integer month 1.
    """
    cond = None
    for name, value in (partition_filter or {}).items():
        if value is None:
            continue
        dtype = df.schema[name].dataType.simpleString()
        term = F.col(name) == F.lit(str(value)).cast(dtype)
        cond = term if cond is None else cond & term
    return cond


def scan(
    spark: SparkSession,
    path: str | list[str],
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    options: dict | None = None,
    partition_filter: dict | None = None,
) -> DataFrame:
    """Read files of one format; the format name is case-insensitive.

    CSV is read with a header row and type inference unless a schema is given,
    in which case no inference pass runs. Options such as ``mergeSchema`` or
    ``recursiveFileLookup`` pass through. The partition filter is a plain
    predicate on the scan, so Catalyst turns it into partition pruning.
    """
    fmt = file_format.strip().lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported file format: {file_format!r}")
    reader = spark.read.format(fmt)
    opts = dict(FORMAT_DEFAULTS[fmt])
    if schema is not None:
        reader = reader.schema(schema)
        opts.pop("inferSchema", None)
    opts.update(options or {})
    for k, v in opts.items():
        reader = reader.option(k, _option_value(v))
    df = reader.load(path) if isinstance(path, str) else reader.load(path)
    cond = partition_filter_condition(df, partition_filter)
    return df if cond is None else df.where(cond)


def scan_spec(spark: SparkSession, path: str, extract: dict, partition_filter: dict | None = None) -> DataFrame:
    """Read a source as an ``extract`` spec section describes it."""
    pf = dict(extract.get("partition_filter") or {})
    pf.update(partition_filter or {})
    return scan(
        spark, path,
        file_format=extract.get("format", extract.get("file_format", "parquet")),
        schema=extract.get("schema"),
        options=extract.get("options"),
        partition_filter=pf,
    )


def spread_few_splits(df: DataFrame, least_splits: int | None = None) -> DataFrame:
    """Deal rows out to all cores before CPU-heavy per-row work if a scan has fewer splits than that.

    A file of one row group is one split whatever its size, and a long chain of
    string parsing would run in one task. ``least_splits`` defaults to the
    cluster's parallelism; 1 leaves every scan as it is.
    """
    least = least_splits or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= least else df.repartition(least)
