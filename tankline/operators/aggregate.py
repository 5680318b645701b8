"""Grouped aggregates with distinct counts that stay balanced under skewed groups.

Spark plans ``count(DISTINCT v)`` per group by shuffling on the group key,
so every distinct value of a hot group (a carrier with a third of all rows)
lands in one task. Here each distinct count is computed as (group, value)
de-duplication, shuffled on both columns, followed by a plain count per
group that combines partially on every task; the per-group results (one row
per group) are joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def agg_with_distinct(df: DataFrame, keys: list[str], aggs: list[Column], distinct: dict[str, str]) -> DataFrame:
    """``groupBy(keys).agg(*aggs)`` plus one distinct non-NULL count per entry of ``distinct``."""
    out = df.groupBy(*keys).agg(*aggs) if aggs else df.select(*keys).distinct()
    for name, column in distinct.items():
        pairs = df.select(*keys, F.col(column).alias("__v")).where(F.col("__v").isNotNull()).distinct()
        counts = pairs.groupBy(*[F.col(k).alias(f"__d_{k}") for k in keys]).agg(F.count(F.lit(1)).alias(name))
        cond = reduce(lambda a, b: a & b, [out[k].eqNullSafe(counts[f"__d_{k}"]) for k in keys])
        out = (out.join(counts, cond, "left").drop(*[f"__d_{k}" for k in keys])
               .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")))
    return out


def subtotals(df: DataFrame, dimensions: list[str], sums: dict[str, Column], distinct: dict[str, str]) -> DataFrame:
    """Totals for every subset of the dimensions, with several distinct non-NULL counts, in one pass.

    Adds ``grouped_by``, the subset's names joined by commas; dimensions outside the
    subset are NULL. ``sums`` are summed per row, ``distinct`` names a column for
    each count. Rows are first brought down to one per combination of dimensions and
    counted value, in each subset. The shuffle goes by the value too, so the grand
    total is spread over all tasks until only its counts are left.
    """
    first = df.groupBy(*dimensions, *[F.col(c).alias(f"__{n}") for n, c in distinct.items()]).agg(
        *[F.sum(c).alias(n) for n, c in sums.items()])
    kinds = [F.struct(F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("value"),
                      *[F.col(n) for n in sums])]
    kinds += [F.struct(F.lit(n).alias("kind"), F.col(f"__{n}").cast("string").alias("value"),
                       *[F.lit(None).cast(first.schema[s].dataType).alias(s) for s in sums]) for n in distinct]
    each = first.select(*dimensions, F.inline(F.array(*kinds))).where("kind is null or value is not null")
    subsets = [[d for i, d in enumerate(dimensions) if bits >> i & 1] for bits in range(1 << len(dimensions))]
    name = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    once = each.groupingSets([[*s, "kind", "value"] for s in subsets], *dimensions, "kind", "value").agg(
        name.alias("grouped_by"), *[F.sum(n).alias(n) for n in sums])
    return once.groupBy("grouped_by", *dimensions).agg(
        *[F.sum(n).cast(first.schema[n].dataType).alias(n) for n in sums],
        *[F.count_if(F.col("kind") == n).alias(n) for n in distinct])
