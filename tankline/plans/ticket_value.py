"""What processed tickets are worth: restated with dated exchange rates, and as a mart with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.operators.aggregate import subtotals
from tankline.operators.rates import read_rates, with_usd_rate
from tankline.plans import read_table


def ticket_usd_revaluation(spark: SparkSession, tables_dir: str, rates: DataFrame | None = None) -> DataFrame:
    """Every processed ticket row with its USD value under a dated rate table, beside the stored value.

    Lines whose currency has no rate on their transaction date are kept and marked
    ``rate_missing``. Without ``rates`` the table shipped with the load specs is used.
    """
    rows = read_table(spark, tables_dir, "ticket_loaded").withColumnRenamed("total_amount_usd", "previous_usd")
    rated = with_usd_rate(rows, rates if rates is not None else read_rates(spark))
    usd = F.round(F.col("total_amount") * F.col("usd_rate"), 4).try_cast("decimal(22,4)")
    return rated.select("ticket_id", "transaction_id", "transaction_date", "currency", "total_amount", "usd_rate",
                        usd.alias("total_amount_usd"), "previous_usd", F.col("usd_rate").isNull().alias("rate_missing"))


MART_DIMENSIONS = ["month", "country_code", "vessel_type", "fuel_type"]


def value_mart(tickets: DataFrame, carriers: DataFrame, vessels: DataFrame) -> DataFrame:
    """Lines, tickets, carriers and USD value by month, carrier country, vessel type and fuel, with every subtotal.

    Lines unknown to master data count under a NULL country or vessel type.
    """
    rows = tickets.join(carriers.select("carrier_id", "country_code"), "carrier_id", "left")
    rows = rows.join(vessels.select("vessel_id", "vessel_type"), "vessel_id", "left")
    rows = rows.withColumn("month", F.trunc("transaction_date", "MM"))
    out = subtotals(rows, MART_DIMENSIONS, {"lines": F.lit(1), "total_usd": F.col("total_amount_usd")},
                    {"tickets": "ticket_id", "carriers": "carrier_id"})
    return out.select("grouped_by", *MART_DIMENSIONS, "lines", "tickets", "carriers", F.col("total_usd").cast("decimal(32,4)"))


def ticket_value_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting mart over all processed tickets."""
    return value_mart(*(read_table(spark, tables_dir, t) for t in ("ticket_loaded", "carrier_master", "vessel_master")))
