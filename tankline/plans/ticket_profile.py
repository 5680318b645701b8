"""Profiles and outlier reports of the processed ticket table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tankline.operators import anomaly as A
from tankline.operators import profile as P
from tankline.plans import read_table

AMOUNT_COLUMNS = ["quantity", "price_per_unit", "total_amount", "total_amount_usd"]
LINE_IDS = ["ticket_id", "transaction_id"]


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_loaded")


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL profile of every column, one pass."""
    return P.null_profile(_tickets(spark, tables_dir)).orderBy("column_position").drop("column_position")


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct counts of every column (NULL counts as a value)."""
    return (P.distinct_profile(_tickets(spark, tables_dir)).orderBy("column_position")
            .select("column_name", "distinct_count", "distinct_percentage"))


def profile_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts, exact for low-cardinality columns."""
    return (P.approx_distinct_profile(_tickets(spark, tables_dir)).orderBy("column_position")
            .select("column_name", "distinct_count", "distinct_percentage"))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, mean and stddev of integer and decimal columns, one pass."""
    return P.numeric_profile(_tickets(spark, tables_dir)).orderBy("column_position").drop("column_position")


def profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns with NULLs, mostly-NULL columns and near-constant columns."""
    df = _tickets(spark, tables_dir)
    return P.profile_summary(P.null_profile(df), P.distinct_profile(df))


def anomaly_zscore(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Amount values more than ``threshold`` sample stddevs from their column mean."""
    return A.zscore_outliers(_tickets(spark, tables_dir), AMOUNT_COLUMNS, LINE_IDS, threshold)


def anomaly_iqr(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Amount values outside the exact interquartile fences."""
    return A.iqr_outliers(_tickets(spark, tables_dir), AMOUNT_COLUMNS, LINE_IDS, k, exact=True)


def anomaly_iqr_approx(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Amount values outside interquartile fences from approximate quartiles."""
    return A.iqr_outliers(_tickets(spark, tables_dir), AMOUNT_COLUMNS, LINE_IDS, k, exact=False)


def anomaly_threshold(spark: SparkSession, tables_dir: str, column: str = "total_amount_usd",
                      threshold: float = 20_000_000) -> DataFrame:
    """Rows whose amount exceeds a fixed threshold."""
    return A.threshold_outliers(_tickets(spark, tables_dir), column, LINE_IDS, threshold)


def anomaly_summary(spark: SparkSession, tables_dir: str, method: str = "zscore", threshold: float = 3.0) -> DataFrame:
    """Count and share of anomalies per amount column."""
    return A.anomaly_summary(_tickets(spark, tables_dir), AMOUNT_COLUMNS, method, threshold)
