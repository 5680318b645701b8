"""Deleting customers on request, from every table that could bring them back."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.operators.transform import as_utc
from tankline.plans import DEFAULT_AS_OF
from tankline.plans.customer_master import customer_key
from tankline.session import stage
from tankline.sources import states


def erase_customers(spark: SparkSession, requests: DataFrame, tables: dict[str, str], folder: str, audit_path: str,
                    as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Delete all rows of the requested customers (``customer_id``) and account for each deletion.

    ``tables`` maps catalog tables with states to their id columns. Ids match
    whatever their case and surrounding white space; rows without an id stay. Only
    partitions with rows to delete are written again, in the table's own
    partitioning, and each table changes in one step. If the run fails, a table is
    either done or as before, and the next run deletes what is left.

    The result has one row per table and customer: table_name, customer_id,
    rows_deleted, and rows_left in the whole table. It is added to the audit table
    at ``audit_path``, which holds no other data of the customers.
    """
    wanted = requests.select(customer_key(F.col("customer_id")).alias("__id")).where("__id is not null").distinct()
    wanted = stage(spark, wanted, "erasure_requests")
    accounts = []
    for name, column in tables.items():
        table, parts = spark.table(name), states.partition_columns(spark, name)
        found = customer_key(F.col(column)) == F.col("__id")
        # Counted per customer and partition: a small table, whoever has most of the rows.
        hits = stage(spark, table.join(wanted, found).groupBy("__id", *parts).agg(F.count(F.lit(1)).alias("n")), "erasure_hits")
        touched = states.partitions_of(hits, parts) if parts else {()}
        if not hits.isEmpty():
            rows = states.rows_of_partitions(table, parts, touched) if parts else table
            states.publish(rows.join(wanted, found, "left_anti"), name, folder, parts, changed=touched if parts else None)
        deleted = hits.groupBy("__id").agg(F.sum("n").alias("n"))
        accounts.append(wanted.join(deleted, "__id", "left").select(
            F.lit(name).alias("table_name"), F.col("__id").alias("customer_id"), F.coalesce("n", F.lit(0)).alias("rows_deleted"),
            F.lit(spark.table(name).count()).cast("bigint").alias("rows_left")))
    report = stage(spark, reduce(DataFrame.union, accounts), "erasure_report")
    report.withColumn("erased_at", F.lit(as_utc(as_of))).write.mode("append").parquet(audit_path)
    return report
