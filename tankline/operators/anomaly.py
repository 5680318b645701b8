"""Outlier detection over several numeric columns: z-score, IQR fences, thresholds.

Statistics for all columns come from one aggregate (a one-row table, safe to
broadcast); flagging is a second pass that unpivots each row into
(column, value) pairs and filters them against the broadcast bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankline.operators.quantiles import exact_quantiles

METHODS = ("zscore", "iqr", "threshold")


def to_long(df: DataFrame, id_columns: list[str], value_columns: list[str]) -> DataFrame:
    """One row per (input row, value column): ids, ``column_name`` and ``value`` as double."""
    casted = df.select(*id_columns, *[F.col(c).cast("double").alias(c) for c in value_columns])
    return casted.unpivot(id_columns, value_columns, "column_name", "value")


def column_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: mean and sample stddev of its non-NULL values; one pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"__m{i}"), F.stddev_samp(v).alias(f"__s{i}")]
    return df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("mean"), F.col(f"__s{i}").alias("stddev"))
        for i, c in enumerate(columns)])))


def zscore_outliers(df: DataFrame, columns: list[str], id_columns: list[str], threshold: float = 3.0) -> DataFrame:
    """Rows with |value - mean| / stddev > threshold, one output row per (row, column).

    Columns whose stddev is NULL or 0 give no rows; NULL values are never flagged.
    """
    stats = column_stats(df, columns).where(F.col("stddev").isNotNull() & (F.col("stddev") != 0))
    long_df = to_long(df, id_columns, columns).where(F.col("value").isNotNull())
    z = (F.col("value") - F.col("mean")) / F.col("stddev")
    return (long_df.join(F.broadcast(stats), "column_name")
            .withColumn("z_score", z)
            .where(F.abs(F.col("z_score")) > F.lit(float(threshold)))
            .select("column_name", *id_columns, "value", "z_score"))


def iqr_bounds(df: DataFrame, columns: list[str], k: float = 3.0, exact: bool = False,
               accuracy: int = 10000) -> DataFrame:
    """Per column: q1, q3 and the fences q1 - k*IQR, q3 + k*IQR.

    Approximate quartiles come from one ``percentile_approx`` aggregate; exact
    ones from a distributed rank computation (see ``exact_quantiles``).
    """
    if exact:
        q = exact_quantiles(to_long(df, [], columns), [0.25, 0.75])
        quart = q.groupBy("column_name").agg(
            F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
            F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"))
    else:
        aggs = [F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias(f"__q{i}")
                for i, c in enumerate(columns)]
        quart = df.agg(*aggs).select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__q{i}")[0].alias("q1"),
                     F.col(f"__q{i}")[1].alias("q3")) for i, c in enumerate(columns)])))
    iqr = F.col("q3") - F.col("q1")
    return quart.where(F.col("q1").isNotNull()).select(
        "column_name", "q1", "q3",
        (F.col("q1") - F.lit(float(k)) * iqr).alias("lower_bound"),
        (F.col("q3") + F.lit(float(k)) * iqr).alias("upper_bound"))


def iqr_outliers(df: DataFrame, columns: list[str], id_columns: list[str], k: float = 3.0,
                 exact: bool = False) -> DataFrame:
    """Rows strictly outside the IQR fences, one output row per (row, column)."""
    bounds = iqr_bounds(df, columns, k, exact)
    long_df = to_long(df, id_columns, columns).where(F.col("value").isNotNull())
    return (long_df.join(F.broadcast(bounds), "column_name")
            .where((F.col("value") < F.col("lower_bound")) | (F.col("value") > F.col("upper_bound")))
            .select("column_name", *id_columns, "value", "lower_bound", "upper_bound"))


def threshold_outliers(df: DataFrame, column: str, id_columns: list[str], threshold: float) -> DataFrame:
    """Rows whose value is strictly greater than the threshold; NULL never flagged."""
    return (df.where(F.col(column).cast("double") > F.lit(float(threshold)))
            .select(F.lit(column).alias("column_name"), *id_columns, F.col(column).cast("double").alias("value")))


def anomaly_summary(df: DataFrame, columns: list[str], method: str = "zscore", threshold: float = 3.0) -> DataFrame:
    """Per column: anomaly count and share of all rows (NULLs in the denominator).

    One statistics pass, then one counting pass for every column at once.
    Columns without a usable statistic are omitted.
    """
    if method not in METHODS:
        raise ValueError(f"unknown anomaly method {method!r}")
    if method == "zscore":
        stats = column_stats(df, columns).collect()  # one row per column: bounded
        usable = {r["column_name"]: r for r in stats if r["stddev"] not in (None, 0.0)}
        flags = {c: F.abs((F.col(c).cast("double") - F.lit(usable[c]["mean"])) / F.lit(usable[c]["stddev"]))
                 > F.lit(float(threshold)) for c in columns if c in usable}
    elif method == "iqr":
        b = {r["column_name"]: r for r in iqr_bounds(df, columns, threshold).collect()}
        flags = {c: (F.col(c).cast("double") < F.lit(b[c]["lower_bound"]))
                 | (F.col(c).cast("double") > F.lit(b[c]["upper_bound"])) for c in columns if c in b}
    else:
        flags = {c: F.col(c).cast("double") > F.lit(float(threshold)) for c in columns}
    if not flags:
        return df.sparkSession.createDataFrame(
            [], "column_name string, method string, threshold double, anomaly_count bigint, anomaly_percentage double")
    names = list(flags)
    counts = df.agg(F.count(F.lit(1)).alias("__n"),
                    *[F.count_if(flags[c]).alias(f"__c{i}") for i, c in enumerate(names)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(method).alias("method"),
                 F.lit(float(threshold)).alias("threshold"),
                 F.col(f"__c{i}").cast("bigint").alias("anomaly_count"),
                 F.when(F.col("__n") == 0, 0.0).otherwise(F.col(f"__c{i}") / F.col("__n") * 100.0)
                 .alias("anomaly_percentage")) for i, c in enumerate(names)])))
