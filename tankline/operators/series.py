"""Daily counts per entity without gaps, and days that stand out from the days before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(events: DataFrame, entity: str, day: str) -> DataFrame:
    """(entity, day, lines) for every calendar day from the entity's first one to the last day of all; 0 where it has no rows."""
    counts = events.groupBy(entity, F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("lines"))
    counts = counts.where(F.col(entity).isNotNull() & F.col("day").isNotNull())
    last = counts.agg(F.max("day").alias("last"))
    spans = counts.groupBy(entity).agg(F.min("day").alias("first")).crossJoin(F.broadcast(last))
    calendar = spans.select(entity, F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(counts, [entity, "day"], "left").withColumn("lines", F.coalesce("lines", F.lit(0)))


def unusual_days(series: DataFrame, entity: str, window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose count is more than ``threshold`` standard deviations from the mean of the ``window`` days before.

    Days with a shorter past, and those after days without any variation, are
    never unusual. Sums are whole numbers, so equal counts have exactly no variation.
    """
    before = Window.partitionBy(entity).orderBy("day").rowsBetween(-window, -1)
    facts = {"n": F.count(F.lit(1)).over(before), "s": F.sum("lines").over(before),
             "q": F.sum(F.col("lines") * F.col("lines")).over(before)}
    spread = F.col("n") * F.col("q") - F.col("s") * F.col("s")
    past = series.withColumns(facts).where((F.col("n") == window) & (spread > 0)).withColumns({
        "expected": F.col("s") / F.col("n"), "deviation": F.sqrt(spread / (F.col("n") * (F.col("n") - 1)))})
    scored = past.withColumn("score", (F.col("lines") - F.col("expected")) / F.col("deviation"))
    return scored.where(F.abs("score") > threshold).select(
        entity, "day", "lines", "expected", "deviation", "score", F.when(F.col("score") > 0, "high").otherwise("low").alias("direction"))
