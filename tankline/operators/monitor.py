"""Monitoring aggregates: totals, multi-dimension breakdowns and threshold alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def breakdowns(df: DataFrame, dimensions: list[str], measure: str) -> DataFrame:
    """Row counts and measure sums per (dimension, value) for several dimensions in one pass.

    Each row is unpivoted into one (dimension, value) pair per dimension and
    aggregated once; partial aggregation before the shuffle keeps a hot
    value (a carrier with a third of all rows) from overloading one task.
    """
    pairs = df.select(F.col(measure), F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])))
    return pairs.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum(measure).alias(f"{measure}_sum"))


def threshold_alerts(spark: SparkSession, metrics: DataFrame, alerts: list[dict]) -> DataFrame:
    """One row per metric strictly above its threshold.

    ``metrics`` is a one-row DataFrame with a column per metric; it is
    unpivoted and joined to the (small, declared) threshold table.
    """
    names = [a["metric"] for a in alerts]
    long_metrics = metrics.select(*[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        [], names, "metric", "value")
    limits = spark.createDataFrame([(a["metric"], float(a["threshold"]), a["severity"]) for a in alerts],
                                   "metric string, threshold double, severity string")
    return (long_metrics.join(F.broadcast(limits), "metric")
            .where(F.col("value") > F.col("threshold"))
            .select("metric", "value", "threshold", "severity"))
