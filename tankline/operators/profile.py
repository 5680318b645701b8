"""Column profiles: NULLs, distinct values and numeric statistics.

Each profile is a fixed number of passes however many columns there are:
NULL counts and numeric statistics are one aggregate each; exact distinct
counts are one shuffle of (column, value) pairs with map-side de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
                               NumericType, ShortType)

INTEGRAL_OR_DECIMAL = (ByteType, ShortType, IntegerType, LongType, DecimalType)
FLOATING = (FloatType, DoubleType)


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _percent(part: Column, total: Column) -> Column:
    return F.when(total == 0, F.lit(0.0)).otherwise(part.cast("double") / total.cast("double") * 100.0)


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: type name, row count, NULL (and NaN) count and percentage; one pass."""
    columns = columns or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(columns)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col("__n").cast("bigint").alias("total_count"),
                 F.col(f"__m{i}").cast("bigint").alias("null_count"),
                 _percent(F.col(f"__m{i}"), F.col("__n")).alias("null_percentage"),
                 F.lit(i).alias("column_position"))
        for i, c in enumerate(columns)])))


def distinct_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct values per column, NULL counting as one value; one shuffle.

    Rows become (column, value) pairs; values are compared in their own type
    rendered canonically as text, so decimals compare by value within a
    column; timestamps compare as microseconds, as two instants may share a
    local time when clocks go back. De-duplication happens map-side before the
    shuffle.
    """
    columns = columns or df.columns
    kinds = dict(df.dtypes)
    as_text = lambda c: (F.unix_micros(c) if kinds[c] == "timestamp" else F.col(c)).cast("string")
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("column_position"), as_text(c).alias("value"))
        for i, c in enumerate(columns)])))
    distinct_counts = pairs.distinct().groupBy("column_position").agg(
        F.count(F.lit(1)).alias("distinct_count"))
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    names = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(columns)], "column_position int, column_name string")
    return (F.broadcast(names).join(distinct_counts, "column_position", "left").crossJoin(F.broadcast(total))
            .select("column_position", "column_name",
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                    _percent(F.coalesce("distinct_count", F.lit(0)), F.col("total_rows")).alias("distinct_percentage"),
                    "total_rows"))


def approx_distinct_profile(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.02,
                            exact_below: int = 150) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++) for wide or very large tables.

    One pass gives sketches for every column. Columns whose estimate is small
    (below ``exact_below``) are recounted exactly in a second pass restricted
    to those columns, so low-cardinality columns are always exact.
    """
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(columns):
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"__a{i}"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"__z{i}"))
    first = df.agg(*aggs).collect()[0]  # one row of estimates: bounded
    n = first["__n"]
    estimates = {c: (first[f"__a{i}"] or 0) + (first[f"__z{i}"] or 0) for i, c in enumerate(columns)}
    small = [c for c in columns if estimates[c] < exact_below]
    if small:
        exact = distinct_profile(df.select(*small)).collect()  # at most len(small) rows
        estimates.update({r["column_name"]: r["distinct_count"] for r in exact})
    rows = [(i, c, int(estimates[c]), 0.0 if n == 0 else estimates[c] / n * 100.0) for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(
        rows, "column_position int, column_name string, distinct_count bigint, distinct_percentage double")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def numeric_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Min, max, mean and sample stddev (as double) of numeric columns; NaN left out; one pass."""
    columns = columns or numeric_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        if isinstance(df.schema[c].dataType, FLOATING):
            v = F.when(~F.isnan(v), v)
        v = v.cast("double")
        aggs += [F.min(v).alias(f"__min{i}"), F.max(v).alias(f"__max{i}"),
                 F.avg(v).alias(f"__avg{i}"), F.stddev_samp(v).alias(f"__sd{i}")]
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "column_name string, min_value double, max_value double, mean double, stddev double")
    return df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__min{i}").alias("min_value"),
                 F.col(f"__max{i}").alias("max_value"), F.col(f"__avg{i}").alias("mean"),
                 F.col(f"__sd{i}").alias("stddev"), F.lit(i).alias("column_position"))
        for i, c in enumerate(columns)])))


def profile_summary(nulls: DataFrame, distincts: DataFrame) -> DataFrame:
    """One row: columns with NULLs, mostly-NULL columns (>10%), near-constant columns (<1% distinct)."""
    joined = nulls.select("column_name", "total_count", "null_count", "null_percentage").join(
        distincts.select("column_name", "distinct_percentage"), "column_name")
    return joined.agg(
        F.coalesce(F.max("total_count"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("int").alias("total_columns"),
        F.count_if(F.col("null_count") > 0).cast("int").alias("columns_with_nulls"),
        F.count_if(F.col("null_percentage") > 10).cast("int").alias("high_null_columns"),
        F.count_if(F.col("distinct_percentage") < 1).cast("int").alias("low_cardinality_columns"))
