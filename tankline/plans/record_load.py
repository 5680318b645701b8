"""Generic record jobs: config-driven monthly load, incremental upsert, transform and merge."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tankline.operators import merge as M
from tankline.operators.transform import add_audit_columns, clean_string_columns, rename_columns, transform
from tankline.plans import DEFAULT_AS_OF, table_path
from tankline.session import scratch_path
from tankline.sources.files import scan_spec
from tankline.sources.sinks import write_parquet
from tankline.sources.states import Target
from tankline.specs import load_spec

LOADED_COLUMNS = ["id", "customer_id", "new_col_name", "amount", "status", "country", "age", "created",
                  "updated_at", "year", "month", "etl_timestamp", "etl_batch_id"]
TARGET_COLUMNS = ["id", "customer_id", "old_col_name", "amount", "status", "country", "age", "created_at",
                  "updated_at", "year", "month", "etl_timestamp", "etl_batch_id"]


def run_record_load(spark: SparkSession, source_path: str, target_path: str, as_of: datetime = DEFAULT_AS_OF,
                    spec: dict | str = "record_pipeline", reference_tables: dict | None = None) -> int:
    """Extract, transform and load one landing month as the spec describes; returns rows written."""
    spec = load_spec(spec) if isinstance(spec, str) else spec
    df = transform(scan_spec(spark, source_path, spec["extract"]), spec["transform"], as_of, reference_tables)
    load = spec["load"]
    written = Observation("record_load")
    kept = df.observe(written, F.count(F.lit(1)).alias("n"))
    write_parquet(kept, target_path, mode=load.get("mode", "overwrite"), partition_by=load.get("partition_by"),
                  compression=load.get("compression", "snappy"),
                  partition_overwrite=load.get("partition_overwrite", "dynamic"),
                  coalesce_partitions=load.get("coalesce_partitions"), options=load.get("options"))
    return int(written.get.get("n", 0))


def in_order(df: DataFrame, columns: list[str]) -> DataFrame:
    """The table with these of its columns first."""
    return df.select(*[c for c in columns if c in df.columns], *[c for c in df.columns if c not in columns])


def merge_source(spark: SparkSession, source_path: str, spec: dict | None = None) -> DataFrame:
    """The record feed with its columns renamed to the target's names."""
    spec = spec or load_spec("record_pipeline")
    return rename_columns(spark.read.parquet(source_path), spec["cdc"]["rename"])


def run_record_incremental(spark: SparkSession, source: DataFrame, target: Target,
                           as_of: datetime = DEFAULT_AS_OF, lookback_hours: float = 24,
                           spec: dict | None = None) -> dict:
    """Upsert rows newer than the target's mark into the target, on (id, customer_id).

    Every batch row is kept (repeats and several rows per key); the target's
    rows with a batch key are replaced. Only touched partitions are rewritten.
    """
    spec = spec or load_spec("record_pipeline")
    cdc, parts = spec["cdc"], spec["load"]["partition_by"]
    current = target.read(spark)
    mark = M.high_water_mark(current, cdc["timestamp_column"]) if current is not None else None
    batch = M.changes_since(source, cdc["timestamp_column"], mark, as_of, lookback_hours)
    batch = M.tag_changes(batch, as_of, "UPSERT")
    report = M.merge_into(target, batch, cdc["keys"], parts)
    return {"status": report.status, "rows_processed": report.rows_processed}


def run_record_transform_merge(spark: SparkSession, source_path: str, target: Target,
                               as_of: datetime = DEFAULT_AS_OF, spec: dict | None = None) -> dict:
    """Extract every record, rename and clean it, stamp it, and merge it into the target."""
    spec = spec or load_spec("record_pipeline")
    cdc, parts = spec["cdc"], spec["load"]["partition_by"]
    source = add_audit_columns(clean_string_columns(merge_source(spark, source_path, spec)), as_of)
    report = M.merge_into(target, source, cdc["keys"], parts)
    return {"status": report.status, "rows_processed": report.rows_processed}


def generic_config_load(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One landing month of records, loaded by the declarative spec into a fresh target."""
    target = scratch_path(spark, "record_load")
    run_record_load(spark, table_path(tables_dir, "record_feed"), target, as_of)
    return in_order(spark.read.parquet(target), LOADED_COLUMNS)
