"""Forecast of the ticket suite's daily row pass rate.

The history is the suite's daily pass rate by update date. Each forecast
day gets a linear-trend estimate (least squares over the last ``window``
days, via Spark's regression aggregates) and the trailing mean as a
baseline; both are aggregates of the small daily series, so the table
itself is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.functions.parsing import utc_date
from tankline.plans import DEFAULT_AS_OF, read_table
from tankline.plans.ticket_quality import ticket_suite


def daily_pass_rates(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows, failing rows and row pass rate per UTC update date."""
    ann = ticket_suite(as_of).annotate(df.where(F.col("updated_at").isNotNull()))
    daily = ann.df.groupBy(utc_date(F.col("updated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(ann.any_violation()).alias("failed_rows"))
    return daily.withColumn("pass_rate", (F.col("rows") - F.col("failed_rows")) / F.col("rows") * 100.0)


def forecast_pass_rates(daily: DataFrame, horizon: int = 7, window: int = 30) -> DataFrame:
    """Next ``horizon`` days after the last observed day: trend and trailing-mean forecasts."""
    last = daily.agg(F.max("day").alias("last_day"))
    recent = (daily.crossJoin(last).where(F.col("day") > F.date_sub("last_day", window))
              .withColumn("x", F.datediff("day", "last_day").cast("double")))
    fit = recent.agg(F.regr_slope("pass_rate", "x").alias("slope"), F.regr_intercept("pass_rate", "x").alias("intercept"),
                     F.avg("pass_rate").alias("mean_rate"), F.count(F.lit(1)).alias("history_days"),
                     F.max("last_day").alias("last_day"))
    steps = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("step"), F.col("mean_rate"))
    bounded = F.least(F.lit(100.0), F.greatest(F.lit(0.0), trend))
    return steps.select(F.date_add("last_day", F.col("step")).alias("forecast_date"),
                        F.col("step").cast("int").alias("days_ahead"), bounded.alias("forecast_pass_rate"),
                        F.col("mean_rate").alias("baseline_pass_rate"), F.col("slope").alias("daily_trend"),
                        F.col("history_days").cast("int").alias("history_days"))


def pass_rate_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Forecast of the next week's daily row pass rate from the processed table's history."""
    return forecast_pass_rates(daily_pass_rates(read_table(spark, tables_dir, "ticket_loaded")), horizon)
