"""Monitoring and analytics jobs over the processed ticket table and the raw feed."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankline.functions.tickets import normalise_port
from tankline.operators.aggregate import agg_with_distinct
from tankline.operators.drift import column_drift
from tankline.operators.monitor import breakdowns, threshold_alerts
from tankline.operators.series import daily_counts, unusual_days
from tankline.operators.transform import as_utc
from tankline.plans import DEFAULT_AS_OF, read_table
from tankline.plans.ticket_quality import ticket_suite_summary
from tankline.specs import load_spec

DAILY_SUMMARY_AS_OF = datetime(2024, 10, 1, tzinfo=timezone.utc)


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_loaded")


def monitor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count, amount sums and distinct carriers, vessels and customers."""
    return _tickets(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.sum("total_amount_usd").alias("total_amount_usd_sum"),
        F.count_distinct("carrier_id").alias("unique_carriers"),
        F.count_distinct("vessel_id").alias("unique_vessels"),
        F.count_distinct("customer_id").alias("unique_customers"))


def monitor_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and USD value by status, fuel, carrier, vessel and origin port, in one pass."""
    dims = load_spec("ticket_pipeline")["monitoring"]["breakdowns"]
    return breakdowns(_tickets(spark, tables_dir), dims, "total_amount_usd")


def monitor_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   duration_seconds: float = 0.0) -> DataFrame:
    """Alert rows for the declared thresholds a load run breaches."""
    alerts = load_spec("ticket_pipeline")["monitoring"]["alerts"]
    summary = ticket_suite_summary(spark, tables_dir, as_of)
    metrics = summary.select(F.col("total_records").alias("record_count"),
                             F.col("failed_rows").alias("data_quality_failures"),
                             F.lit(float(duration_seconds)).alias("pipeline_duration_seconds"))
    return threshold_alerts(spark, metrics, alerts)


def daily_summary(spark: SparkSession, tables_dir: str, as_of: datetime | date = DAILY_SUMMARY_AS_OF) -> DataFrame:
    """Yesterday's tickets: records, distinct tickets, USD value, carriers and fuel types."""
    day = as_utc(as_of).date() if isinstance(as_of, datetime) else as_of
    rows = _tickets(spark, tables_dir).where(F.col("transaction_date") == F.date_sub(F.lit(day), 1))
    return rows.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("ticket_id").alias("unique_tickets"),
        F.sum("total_amount_usd").alias("total_value_usd"),
        F.count_distinct("carrier_id").alias("unique_carriers"),
        F.count_distinct("fuel_type").alias("fuel_types"))


def carrier_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: lines, tickets, vessels, USD, date span and share, with master data.

    Aggregation happens before the join, so only one row per carrier meets the
    master table; Spark broadcasts whichever side its size estimate allows.
    Distinct tickets and vessels are counted skew-safely (a carrier may hold a
    third of all lines).
    """
    t = _tickets(spark, tables_dir).where(F.col("carrier_id").isNotNull())
    per = agg_with_distinct(t, ["carrier_id"], [
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount_usd").alias("total_usd"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date")],
        {"tickets": "ticket_id", "vessels": "vessel_id"})
    master = read_table(spark, tables_dir, "carrier_master").select(
        "carrier_id", "carrier_name", "active", F.lit(True).alias("__hit"))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy()) * 100.0
    return (per.join(master, "carrier_id", "left")
            .select("carrier_id", "carrier_name", "active", F.col("__hit").isNotNull().alias("in_master"),
                    "lines", "tickets", "vessels", "total_usd", "first_date", "last_date",
                    share.alias("share_of_lines")))


def port_route_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, USD value and mean transit days per origin-destination pair."""
    t = _tickets(spark, tables_dir).select(
        normalise_port(F.col("origin_port")).alias("origin"),
        normalise_port(F.col("destination_port")).alias("destination"),
        "total_amount_usd", "quantity", "quantity_unit", "loading_date", "discharge_date")
    t = t.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    transit = F.when(F.col("discharge_date") >= F.col("loading_date"),
                     F.datediff("discharge_date", "loading_date"))
    return t.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount_usd").alias("total_usd"),
        F.avg(transit).alias("avg_transit_days"),
        F.coalesce(F.sum(F.when(F.col("quantity_unit") == "Barrels", F.col("quantity"))),
                   F.lit(0).cast("decimal(28,4)")).alias("barrels"))


def voyage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel: voyages and their min, max and mean length in days, with the vessel type."""
    voyages = (_tickets(spark, tables_dir)
               .where(F.col("vessel_id").isNotNull() & (F.col("discharge_date") >= F.col("loading_date")))
               .select("vessel_id", "loading_date", "discharge_date", "origin_port", "destination_port")
               .distinct()
               .withColumn("days", F.datediff("discharge_date", "loading_date")))
    per = voyages.groupBy("vessel_id").agg(
        F.count(F.lit(1)).alias("voyages"), F.min("days").alias("min_days"),
        F.max("days").alias("max_days"), F.avg("days").alias("avg_days"))
    master = read_table(spark, tables_dir, "vessel_master").select("vessel_id", "vessel_type")
    return per.join(master, "vessel_id", "left").select(
        "vessel_id", "vessel_type", "voyages", "min_days", "max_days", "avg_days")


def fuel_price_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly unit-price statistics per fuel and unit, with the change from the previous month."""
    t = _tickets(spark, tables_dir).dropna(
        subset=["transaction_date", "fuel_type", "quantity_unit", "quantity", "price_per_unit"])
    month = F.trunc("transaction_date", "month")
    g = t.groupBy(month.alias("month"), "fuel_type", "quantity_unit").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.col("price_per_unit").cast("double")).alias("min_price"),
        F.max(F.col("price_per_unit").cast("double")).alias("max_price"),
        F.avg(F.col("price_per_unit").cast("double")).alias("avg_price"),
        F.sum(F.col("quantity") * F.col("price_per_unit")).cast("double").alias("__value"),
        F.sum("quantity").cast("double").alias("__qty"))
    w = Window.partitionBy("fuel_type", "quantity_unit").orderBy("month")
    return g.select(
        "month", "fuel_type", "quantity_unit", "lines", "min_price", "max_price", "avg_price",
        F.when(F.col("__qty") != 0, F.col("__value") / F.col("__qty")).alias("weighted_price"),
        (F.col("avg_price") - F.lag("avg_price").over(w)).alias("price_change"))


def usd_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of USD value per fuel type.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    tasks; rank error is at most n / accuracy.
    """
    t = _tickets(spark, tables_dir).where(F.col("fuel_type").isNotNull() & F.col("total_amount_usd").isNotNull())
    q = F.percentile_approx(F.col("total_amount_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("fuel_type").agg(F.count(F.lit(1)).alias("lines"), q.alias("__q")).select(
        "fuel_type", "lines", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"))


def late_arrival_report(spark: SparkSession, tables_dir: str, late_days: int = 7) -> DataFrame:
    """Per landing day: rows, rows landing more than ``late_days`` after their update, max lag."""
    feed = read_table(spark, tables_dir, "ticket_feed").select("year", "month", "day", "updated")
    landing = F.make_date("year", "month", "day")
    updated_day = F.to_date(F.col("updated").try_cast("timestamp_ntz"))
    lag = F.datediff(F.col("landing_date"), F.col("update_date"))
    return (feed.select(landing.alias("landing_date"), updated_day.alias("update_date"))
            .groupBy("landing_date").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(lag > late_days).alias("late_rows"),
                F.max(lag).alias("max_lag_days"),
                F.count_if(F.col("update_date").isNull()).alias("unparsable_rows")))



def feed_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing month and text column of the raw feed: NULL share, distinct and new values, columns that came or went."""
    feed = read_table(spark, tables_dir, "ticket_feed")
    columns = [c for c in feed.columns if c not in ("year", "month", "day")]
    return column_drift(feed, F.make_date("year", "month", F.lit(1)), columns).withColumnRenamed("period", "month")


def carrier_volume_anomalies(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                             window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days on which a carrier had far more or far fewer ticket lines than on the days before, silence included."""
    rows = _tickets(spark, tables_dir).where(F.col("transaction_date") <= F.lit(as_utc(as_of).date()))
    return unusual_days(daily_counts(rows, "carrier_id", "transaction_date"), "carrier_id", window, threshold)
