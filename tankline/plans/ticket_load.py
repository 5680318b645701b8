"""Ticket feed loads: the raw landing feed to the processed ticket table.

The load is one Spark job: scan (with partition pruning) -> standardize ->
gate -> audit -> partitioned write. Run metrics are collected with
``observe`` on that same job instead of extra counting passes.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tankline.operators.gates import add_rejection_reasons
from tankline.operators.transform import add_audit_columns, gates_of, standardize, transform
from tankline.operators.transform import standardize_formats as standardize_column
from tankline.plans import DEFAULT_AS_OF, table_path
from tankline.session import scratch_path
from tankline.sources.files import scan_spec, spread_few_splits
from tankline.sources.sinks import write_parquet
from tankline.specs import load_spec

# Column order of the processed ticket table.
TICKET_COLUMNS = [
    "ticket_id", "transaction_id", "transaction_date", "transaction_time", "carrier_id",
    "carrier_name", "vessel_id", "vessel_name", "origin_port", "destination_port", "fuel_type",
    "quantity", "quantity_unit", "price_per_unit", "total_amount", "currency",
    "transaction_status", "customer_id", "customer_name", "contract_number", "loading_date",
    "discharge_date", "updated_at", "total_amount_calculated", "total_amount_usd", "year",
    "month", "day", "etl_timestamp", "etl_batch_id",
]


def ticket_spec() -> dict:
    return load_spec("ticket_pipeline")


def read_feed(spark: SparkSession, feed_path: str, spec: dict | None = None,
              partition_filter: dict | None = None) -> DataFrame:
    """The raw feed with its declared schema, optionally filtered on landing partitions."""
    spec = spec or ticket_spec()
    return spread_few_splits(scan_spec(spark, feed_path, spec["extract"], partition_filter))


def standardized_tickets(feed: DataFrame, spec: dict | None = None, reference_tables: dict | None = None) -> DataFrame:
    """Feed rows renamed, typed, decoded, derived and cleaned, before the gates."""
    spec = spec or ticket_spec()
    return standardize(feed, spec["transform"], reference_tables)


def ticket_rows(feed: DataFrame, as_of: datetime = DEFAULT_AS_OF, spec: dict | None = None,
                reference_tables: dict | None = None) -> DataFrame:
    """Feed rows that pass every gate, in the processed table's shape."""
    spec = spec or ticket_spec()
    return transform(feed, spec["transform"], as_of, reference_tables).select(*TICKET_COLUMNS)


def quarantine_rows(feed: DataFrame, as_of: datetime = DEFAULT_AS_OF, spec: dict | None = None,
                    reference_tables: dict | None = None) -> DataFrame:
    """Every standardized row with the names of the gates it fails and ``is_valid``."""
    spec = spec or ticket_spec()
    std = add_audit_columns(standardized_tickets(feed, spec, reference_tables), as_of)
    out = add_rejection_reasons(std, gates_of(spec["transform"]), reference_tables).select(*TICKET_COLUMNS, "rejection_reasons")
    return out.withColumn("is_valid", F.size("rejection_reasons") == 0)


def run_ticket_load(
    spark: SparkSession,
    feed_path: str,
    target_path: str,
    as_of: datetime = DEFAULT_AS_OF,
    partition_filter: dict | None = None,
    spec: dict | None = None,
    reference_tables: dict | None = None,
) -> dict:
    """Full load: write gated rows partitioned by year, month, day and fuel type.

    ``reference_tables`` holds the master data and exchange rates that the spec
    names. Only the partitions written are replaced. Returns the run's metrics, which
    come from the write itself (one Spark job, no recounting).
    """
    spec = spec or ticket_spec()
    load = spec["load"]
    started = time.perf_counter()
    read_obs, kept_obs = Observation("rows_read"), Observation("rows_kept")
    feed = read_feed(spark, feed_path, spec, partition_filter)
    feed = feed.observe(read_obs, F.count(F.lit(1)).alias("n"))
    rows = ticket_rows(feed, as_of, spec, reference_tables).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    status = "failed"
    try:
        write_parquet(
            rows, target_path,
            mode=load.get("mode", "overwrite"),
            partition_by=load.get("partition_by"),
            compression=load.get("compression", "snappy"),
            partition_overwrite=load.get("partition_overwrite", "dynamic"),
            options=load.get("options"),
            coalesce_partitions=load.get("coalesce_partitions"),
        )
        status = "success"
    finally:
        duration = max(time.perf_counter() - started, 1e-6)
    extracted = int(read_obs.get.get("n", 0)) if status == "success" else 0
    loaded = int(kept_obs.get.get("n", 0)) if status == "success" else 0
    return {
        "rows_extracted": extracted,
        "rows_loaded": loaded,
        "rows_rejected": extracted - loaded,
        "status": status,
        "duration_seconds": float(duration),
        "rows_per_second": extracted / duration,
    }


RUN_LOG_SCHEMA = ("rows_extracted bigint, rows_loaded bigint, rows_rejected bigint, status string, "
                  "duration_seconds double, rows_per_second double")


def run_logged_load(spark: SparkSession, feed_path: str, target_path: str, log_path: str,
                    as_of: datetime = DEFAULT_AS_OF) -> dict:
    """A full load that adds its metrics to a run log; a failed one leaves a row too, and then raises."""
    started, failure = time.perf_counter(), None
    try:
        metrics = run_ticket_load(spark, feed_path, target_path, as_of)
    except Exception as exc:
        failure = exc
        metrics = {"rows_extracted": 0, "rows_loaded": 0, "rows_rejected": 0, "status": "failed",
                   "duration_seconds": time.perf_counter() - started, "rows_per_second": 0.0}
    spark.createDataFrame([metrics], RUN_LOG_SCHEMA).write.mode("append").parquet(log_path)
    if failure is not None:
        raise failure
    return metrics


CHANGE_COLUMNS = {"cdc_timestamp": "timestamp", "cdc_operation": "string"}


def in_ticket_order(df: DataFrame, change_columns: bool = False) -> DataFrame:
    """A processed ticket table with its columns in canonical order.

    With ``change_columns`` it also has those that merges add; they are NULL if no
    merge has written to the table yet.
    """
    if change_columns:
        df = df.withColumns({c: F.lit(None).cast(t) for c, t in CHANGE_COLUMNS.items() if c not in df.columns})
    return df.select(*[c for c in TICKET_COLUMNS if c in df.columns], *[c for c in df.columns if c not in TICKET_COLUMNS])


# ---------------------------------------------------------------- jobs over a tables folder


def ticket_batch_load(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Full load of the feed into a fresh partitioned target; returns the target as written."""
    target = scratch_path(spark, "ticket_batch_load")
    run_ticket_load(spark, table_path(tables_dir, "ticket_feed"), target, as_of)
    return in_ticket_order(spark.read.parquet(target))


def load_run_metrics(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Metrics of one full load run, stored as a run-log row next to the output."""
    run = scratch_path(spark, "ticket_load_run")
    run_logged_load(spark, table_path(tables_dir, "ticket_feed"), f"{run}/target", f"{run}/run_log", as_of)
    return spark.read.parquet(f"{run}/run_log")


def fuel_year_summary(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Valid lines, tickets, USD value and barrels per year and fuel type.

    Lines are first grouped per (year, fuel, ticket) and then rolled up, so
    the distinct ticket count needs no per-group set and a fuel type holding
    a third of all lines is still spread over many tasks; both steps combine
    partially before their shuffles and the feed is transformed once.
    """
    rows = ticket_rows(read_feed(spark, table_path(tables_dir, "ticket_feed")), as_of)
    barrels = F.when(F.col("quantity_unit") == "Barrels", F.col("quantity"))
    per_ticket = rows.groupBy("year", "fuel_type", "ticket_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount_usd").alias("usd"), F.sum(barrels).alias("bbl"))
    return per_ticket.groupBy("year", "fuel_type").agg(
        F.sum("lines").alias("lines"),
        F.count("ticket_id").alias("tickets"),
        F.sum("usd").cast("decimal(38,4)").alias("total_usd"),
        F.coalesce(F.sum("bbl"), F.lit(0)).cast("decimal(38,4)").alias("quantity_barrels"))


def ticket_quarantine(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Split the feed into the load and a quarantine in one pass over the input.

    One write partitioned by ``is_valid`` produces both outputs: loadable rows
    under ``is_valid=true`` and rejected rows, with the names of every gate
    they fail, under ``is_valid=false``.
    """
    base = scratch_path(spark, "ticket_quarantine")
    annotated = quarantine_rows(read_feed(spark, table_path(tables_dir, "ticket_feed")), as_of)
    write_parquet(annotated, base, partition_by=["is_valid"], files_per_partition=None)
    return spark.read.parquet(base).select(
        *TICKET_COLUMNS, "rejection_reasons", F.col("is_valid").cast("boolean").alias("is_valid"))


def standardize_formats(feed: DataFrame) -> DataFrame:
    """Raw feed text normalised: mixed date layouts, currency-formatted amounts, name case."""
    out = feed
    for column, kind, scale, name in (("txn_date", "date", 0, "txn_date_std"), ("amt", "currency", 2, "amount_std"),
                                      ("qty", "currency", 4, "quantity_std"),
                                      ("cust_name", "name", 0, "customer_name_std")):
        out = standardize_column(out, column, kind, scale=scale, output=name)
    return out.select("ticket_num", "txn_id", "txn_date_std", "amount_std", "quantity_std", "customer_name_std")


def ticket_standardize_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its date, amount, quantity and customer name standardised."""
    return standardize_formats(read_feed(spark, table_path(tables_dir, "ticket_feed")))
