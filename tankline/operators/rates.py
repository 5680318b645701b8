"""Exchange rates from a dated table: each row takes the rate that held on its date.

A rate table has one row per currency and first day of validity: ``currency``,
``valid_from`` (date) and ``usd_rate``. It turns into periods without gaps or
overlaps. Periods are listed under every month they touch, so a row meets the few of
its own month, however long the table's history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankline.operators.transform import SpecError
from tankline.specs import load_table

RATE_SCHEMA = "currency string, valid_from date, usd_rate decimal(18,8)"


def read_rates(spark: SparkSession, name_or_path: str = "usd_rates") -> DataFrame:
    """A rate table from a CSV file of the driver, or one of those shipped with the specs."""
    rows = [tuple(r[c] or None for c in ("currency", "valid_from", "usd_rate")) for r in load_table(name_or_path)]
    text = spark.createDataFrame(rows, "currency string, valid_from string, usd_rate string")
    return text.select("currency", F.col("valid_from").cast("date"), F.col("usd_rate").cast("decimal(18,8)"))


def check_rates(rates: DataFrame) -> None:
    """Raise unless every rate is positive and known with its currency and day, once per currency and day."""
    days = rates.groupBy("currency", "valid_from").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.coalesce("usd_rate", F.lit(0))).alias("least"))
    unknown = F.col("currency").isNull() | F.col("valid_from").isNull()
    wrong = days.where(unknown | (F.col("n") > 1) | (F.col("least") <= 0)).orderBy("currency", "valid_from").take(5)
    if wrong:
        each = "; ".join(f"{r['currency']} from {r['valid_from']}: {r['n']} rates, lowest {r['least']}" for r in wrong)
        raise SpecError(f"rate table needs one positive rate per currency and day: {each}")


def with_usd_rate(rows: DataFrame, rates: DataFrame, currency: str = "currency", date: str = "transaction_date",
                  output: str = "usd_rate") -> DataFrame:
    """Add the rate of the row's currency with the latest ``valid_from`` on or before its date.

    No row is lost or repeated. The rate is NULL where none is valid yet, or where
    currency or date is NULL. The rate table is checked first.
    """
    check_rates(rates)
    rates = rates.select("currency", "valid_from", F.col("usd_rate").cast("decimal(18,8)"))
    # From the month of the newest rate on nothing changes any more: later dates look there.
    newest = rates.agg(F.trunc(F.max("valid_from"), "MM")).first()[0]
    month = lambda c: F.least(F.trunc(c, "MM"), F.lit(newest).cast("date"))
    until = F.lead("valid_from").over(Window.partitionBy("currency").orderBy("valid_from"))
    last_day = F.coalesce(F.date_sub("__until", 1), F.lit(newest).cast("date"))
    periods = rates.withColumn("__until", until).withColumn("__last", F.greatest("valid_from", last_day)).select(
        F.col("currency").alias("__currency"), F.col("valid_from").alias("__from"), "__until", F.col("usd_rate").alias("__rate"),
        F.explode(F.sequence(F.trunc("valid_from", "MM"), F.trunc("__last", "MM"), F.expr("interval 1 month"))).alias("__month"))
    day = F.col(date).cast("date")
    holds = ((F.col(currency) == F.col("__currency")) & (month(day) == F.col("__month")) & (day >= F.col("__from"))
             & (F.col("__until").isNull() | (day < F.col("__until"))))
    kept = [c for c in rows.columns if c != output]
    return rows.select(*kept).join(periods, holds, "left").select(*kept, F.col("__rate").alias(output))
