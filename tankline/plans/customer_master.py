"""The customer master that neither system keeps: one clean record per customer from all spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.functions.parsing import parse_utc_timestamp
from tankline.functions.text import squeeze_all_space, title_case
from tankline.plans import read_table

EXACT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
OUTER_SPACE = r"^[\s ]+|[\s ]+$"


def customer_key(c: Column) -> Column:
    """An id as it is compared: without surrounding white space, in upper case; NULL if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(c, OUTER_SPACE, "")), F.lit(""))


def build_customer_master(entries: DataFrame) -> DataFrame:
    """One row per customer from entries (customer_id, customer_name, updated_at), repeats included.

    The name is the most frequent standardised one, the first in code-point order if
    several are. Entries are counted per customer and name before they are brought
    together by customer, so one that has a large part of all entries costs no more.
    """
    name = F.nullif(title_case(squeeze_all_space(F.col("customer_name"))), F.lit(""))
    names = entries.select(customer_key(F.col("customer_id")).alias("customer_id"), name.alias("name"), "updated_at")
    names = names.where("customer_id is not null").groupBy("customer_id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.max("updated_at").alias("updated"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("rank"), "name")))
    master = names.groupBy("customer_id").agg(
        best["name"].alias("customer_name"), F.count("name").alias("name_count"), F.sum("n").alias("entries"),
        F.max("updated").alias("last_updated"))
    shared = master.groupBy("customer_name").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and customer_name is not null")
    master = master.join(shared.select("customer_name", F.lit(True).alias("shared_name")), "customer_name", "left")
    return master.select("customer_id", "customer_name", "name_count", "entries", "last_updated",
                         F.coalesce("shared_name", F.lit(False)).alias("shared_name"))


def customer_master_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers of the raw feed and the processed table."""
    when = F.when(F.col("updated").rlike(EXACT_TIME), parse_utc_timestamp(F.col("updated")))
    feed = read_table(spark, tables_dir, "ticket_feed").select(
        F.col("cust_id").alias("customer_id"), F.col("cust_name").alias("customer_name"), when.alias("updated_at"))
    loaded = read_table(spark, tables_dir, "ticket_loaded").select("customer_id", "customer_name", "updated_at")
    return build_customer_master(feed.union(loaded))
