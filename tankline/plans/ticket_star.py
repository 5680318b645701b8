"""Ticket lines as a star schema: facts with keys into carriers, vessels, ports and dates.

All tables are catalog tables with states. Dimensions are switched before the facts, so
readers always find the rows that facts point to. Later loads keep every key.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.operators.gates import add_rejection_reasons
from tankline.operators.keys import keyed_dimension
from tankline.operators.merge import latest_per_key
from tankline.plans import DEFAULT_AS_OF, read_table, table_path
from tankline.plans.ticket_load import read_feed, ticket_rows
from tankline.plans.ticket_merge import newest_versions
from tankline.session import scratch_path, stage
from tankline.sources import states
from tankline.specs import load_spec

FACT_KEYS = ["carrier_key", "vessel_key", "origin_port_key", "destination_port_key", "date_key"]
MEASURES = ["ticket_id", "transaction_id", "fuel_type", "quantity", "quantity_unit", "price_per_unit", "total_amount", "currency",
            "total_amount_usd", "transaction_status", "updated_at"]


def run_star_load(lines: DataFrame, carriers: DataFrame, vessels: DataFrame, prefix: str, folder: str, spec: dict | None = None) -> dict:
    """Load ticket lines into the tables ``<prefix>_facts``, ``_orphans``, ``_carriers``, ``_vessels``, ``_ports`` and ``_dates``.

    Lines that fail a gate of the spec go to the orphans, with the names of the gates
    they fail. Returns how many facts and orphans there are.
    """
    spark, spec = lines.sparkSession, spec or load_spec("ticket_star")
    masters = {"carrier_master": carriers, "vessel_master": vessels}
    judged = stage(spark, add_rejection_reasons(lines, spec["gates"], masters), "star_lines")
    facts = judged.where(F.size("rejection_reasons") == 0)
    ports = facts.select(F.explode(F.array("origin_port", "destination_port")).alias("port"))
    day = F.col("date")
    dates = facts.select(F.col("transaction_date").alias("date")).distinct().select(
        "date", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"), F.weekday(day).alias("weekday"))
    values = {
        "carrier": (latest_per_key(carriers, ["carrier_id"], "updated_at"), "carrier_id"),
        "vessel": (latest_per_key(vessels, ["vessel_id"], "built_year"), "vessel_id"),
        "port": (ports.union(spark.createDataFrame([(None,)], "port string")).distinct(), "port"),
        "date": (dates, "date"),
    }
    keys = {}
    for name, (rows, natural) in values.items():
        table = f"{prefix}_{name}s"
        known = spark.table(table) if states.table_exists(spark, table) else None
        states.publish(keyed_dimension(rows, natural, f"{name}_key", known), table, folder)
        keys[name] = spark.table(table).select(F.col(natural).alias(f"__{name}"), f"{name}_key")

    origin = keys["port"].withColumnsRenamed({"__port": "__origin", "port_key": "origin_port_key"})
    destination = keys["port"].withColumnsRenamed({"__port": "__destination", "port_key": "destination_port_key"})
    rows = (facts.join(keys["carrier"], F.col("carrier_id") == F.col("__carrier")).join(keys["vessel"], F.col("vessel_id") == F.col("__vessel"))
            .join(origin, F.col("origin_port").eqNullSafe(F.col("__origin")))
            .join(destination, F.col("destination_port").eqNullSafe(F.col("__destination")))
            .join(keys["date"], F.col("transaction_date").eqNullSafe(F.col("__date"))))
    states.publish(rows.select(*FACT_KEYS, *MEASURES, *spec["partition_by"]), f"{prefix}_facts", folder, spec["partition_by"])
    states.publish(judged.where(F.size("rejection_reasons") > 0), f"{prefix}_orphans", folder, spec["partition_by"])
    return {"facts": spark.table(f"{prefix}_facts").count(), "orphans": spark.table(f"{prefix}_orphans").count()}


def read_star(spark: SparkSession, prefix: str) -> DataFrame:
    """Every fact with what its dimensions say about it."""
    port = spark.table(f"{prefix}_ports")
    return (spark.table(f"{prefix}_facts").drop("year", "month")
            .join(spark.table(f"{prefix}_carriers").select("carrier_key", "carrier_id", "country_code"), "carrier_key")
            .join(spark.table(f"{prefix}_vessels").select("vessel_key", "vessel_id", "vessel_type"), "vessel_key")
            .join(port.select(F.col("port_key").alias("origin_port_key"), F.col("port").alias("origin_port")), "origin_port_key")
            .join(port.select(F.col("port_key").alias("destination_port_key"), F.col("port").alias("destination_port")), "destination_port_key")
            .join(spark.table(f"{prefix}_dates").select("date_key", F.col("date").alias("transaction_date")), "date_key"))


def ticket_star_load(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest version of every line of the feed as a star schema, read back through its dimensions."""
    prefix, folder = f"ticket_star_{uuid.uuid4().hex[:8]}", scratch_path(spark, "ticket_star")
    lines = newest_versions(ticket_rows(read_feed(spark, table_path(tables_dir, "ticket_feed")), as_of))
    run_star_load(lines, *(read_table(spark, tables_dir, t) for t in ("carrier_master", "vessel_master")), prefix, folder)
    return read_star(spark, prefix).select(
        "ticket_id", "transaction_id", *FACT_KEYS, "carrier_id", "country_code", "vessel_id", "vessel_type", "origin_port",
        "destination_port", "transaction_date", "fuel_type", "quantity", "total_amount_usd")
