"""Surrogate keys of dimension tables, which stay the same from load to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tankline.operators.merge import key_condition
from tankline.session import stage


def number_rows(rows: DataFrame, order: list[str], output: str, start: int = 0) -> DataFrame:
    """Number rows from ``start + 1`` without gaps, in no set order between equal ones.

    Rows are dealt into ranges and written down, each range is numbered by itself,
    and the ranges' sizes, one row each, tell where its numbers begin.
    """
    ranged = rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id())
    ranged = stage(rows.sparkSession, ranged, "numbered_rows")
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    own = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return (ranged.withColumn("__own", own).join(F.broadcast(offsets), "__range")
            .select(*rows.columns, (F.lit(start) + F.col("__before") + F.col("__own")).cast("bigint").alias(output)))


def keyed_dimension(values: DataFrame, natural: str, key: str, known: DataFrame | None = None) -> DataFrame:
    """A dimension table: one row per value of ``natural``, NULL included, with a whole number as its ``key``.

    Values that the ``known`` dimension has keep their key and take their new
    attributes; those that are gone from ``values`` stay as they were; new ones get
    the next numbers. ``values`` must not repeat a value of ``natural``.
    """
    if known is None:
        return number_rows(values, [natural], key)
    old = known.select(F.col(natural).alias(f"__b_{natural}"), key)
    same = key_condition(values, old, [natural], "__b_")
    kept = values.join(old, same).drop(f"__b_{natural}")
    new = number_rows(values.join(old, same, "left_anti"), [natural], key, known.agg(F.max(key)).first()[0] or 0)
    here = values.select(F.col(natural).alias(f"__b_{natural}"))
    gone = known.join(here, key_condition(known, here, [natural], "__b_"), "left_anti")
    return kept.unionByName(new).unionByName(gone)
