"""How a feed's columns change from one period to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def column_drift(df: DataFrame, period: Column, columns: list[str]) -> DataFrame:
    """One row per period and column: share of NULLs, its change, distinct and new values, and whether the column came or went.

    The feed is read once, as (column, value) pairs, which are counted per period.
    The first period of each value tells in which one it is new. ``change`` is
    ``appeared`` in the first period that has a value if an earlier one had none,
    ``vanished`` in the first without values after one that had some, else ``none``.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    counts = df.select(period.alias("period"), pairs).groupBy("column_name", "value", "period").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("period").over(Window.partitionBy("column_name", "value"))
    known = F.col("value").isNotNull()
    each = counts.withColumn("first", first).groupBy("period", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.count_if(known & (F.col("first") == F.col("period"))).alias("new_values"))

    order = Window.partitionBy("column_name").orderBy("period")
    share = F.col("nulls") / F.col("rows") * 100
    before = F.lag("distinct_values").over(order)
    ever = F.coalesce(F.sum("distinct_values").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) > 0
    change = (F.when(before.isNull(), "none").when((F.col("distinct_values") > 0) & ~ever, "appeared")
              .when((F.col("distinct_values") == 0) & (before > 0), "vanished").otherwise("none"))
    return each.withColumn("null_percentage", share).select(
        "period", "column_name", "null_percentage", (share - F.lag("null_percentage").over(order)).alias("null_change"),
        "distinct_values", "new_values", change.alias("change"))
