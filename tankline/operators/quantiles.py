"""Exact quantiles computed without gathering a column into one task.

Values are counted per distinct value, range-partitioned, and ranked with a
distributed prefix sum: each task ranks its own value range, and the small
table of per-task totals gives every task its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(long_df: DataFrame, probabilities: list[float], key: str = "column_name",
                    value: str = "value") -> DataFrame:
    """For each key and p: the smallest value with at least p of the values at or below it.

    ``long_df`` holds one row per (key, value); NULL values are ignored.
    Returns (key, p, quantile).
    """
    spark = long_df.sparkSession
    vals = long_df.where(F.col(value).isNotNull())
    counts = vals.groupBy(key, value).agg(F.count(F.lit(1)).alias("__cnt"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (counts.repartitionByRange(n_parts, key, value)
              .withColumn("__pid", F.spark_partition_id()))
    local = Window.partitionBy("__pid", key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    # Range bounds come from a sample and may differ between runs of the plan, so
    # the ranked ranges are kept: all three uses below then see the same ones.
    ranged = ranged.withColumn("__local_cum", F.sum("__cnt").over(local)).checkpoint()
    totals = ranged.groupBy("__pid", key).agg(F.sum("__cnt").alias("__part_total"))
    offsets = totals.withColumn(
        "__offset",
        F.coalesce(F.sum("__part_total").over(
            Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    column_totals = totals.groupBy(key).agg(F.sum("__part_total").alias("__n"))
    ranked = (ranged.join(F.broadcast(offsets.select("__pid", key, "__offset")), ["__pid", key])
              .join(F.broadcast(column_totals), key)
              .withColumn("__cum", F.col("__offset") + F.col("__local_cum")))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    targets = ranked.withColumn("p", F.explode(probs)).withColumn(
        "__target", F.greatest(F.lit(1), F.ceil(F.col("p") * F.col("__n"))))
    hit = targets.where((F.col("__cum") >= F.col("__target")) & (F.col("__cum") - F.col("__cnt") < F.col("__target")))
    return hit.select(key, "p", F.col(value).alias("quantile"))
