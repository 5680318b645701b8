"""Failure triage over test-run logs: keyword classification, top causes, success rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Failure patterns and their keywords, checked in this order; the first match wins.
FAILURE_PATTERNS = [
    ("connection_error", ["connection", "timeout", "network", "refused"]),
    ("data_quality", ["null", "missing", "invalid", "type error"]),
    ("schema_mismatch", ["schema", "column", "does not exist"]),
    ("transformation_error", ["transform", "calculation", "formula"]),
    ("performance", ["timeout", "slow", "memory"]),
]
# Severity levels and their keywords, checked in this order; otherwise "low".
SEVERITY_KEYWORDS = [
    ("critical", ["critical", "fatal", "crash"]),
    ("high", ["error", "failed", "exception"]),
    ("medium", ["warning", "deprecated"]),
]


def _first_match(text: Column, groups: list[tuple[str, list[str]]], default: str) -> Column:
    expr = None
    for label, words in groups:
        hit = F.lit(False)
        for w in words:
            hit = hit | text.contains(w)
        expr = (F if expr is None else expr).when(hit, F.lit(label))
    return expr.otherwise(F.lit(default))


def classify(log: DataFrame, message_col: str = "error_message") -> DataFrame:
    """Add ``pattern`` and ``severity`` from keywords in the lower-cased message."""
    text = F.lower(F.coalesce(F.col(message_col), F.lit("")))
    return log.withColumns({"pattern": _first_match(text, FAILURE_PATTERNS, "unknown"),
                            "severity": _first_match(text, SEVERITY_KEYWORDS, "low")})


def top_causes(classified: DataFrame, by: str, k: int = 3) -> DataFrame:
    """The k most frequent patterns per group; ties broken by pattern name."""
    counts = classified.groupBy(by, "pattern").agg(F.count(F.lit(1)).alias("failures"))
    w = Window.partitionBy(by).orderBy(F.col("failures").desc(), F.col("pattern").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(by, F.col("rank").cast("int"), "pattern", "failures"))


def success_rates(log: DataFrame, by: list[str], status_col: str = "status", low: float = 80.0) -> DataFrame:
    """Passed, failed and total executions per group, success rate and a low-rate flag."""
    s = F.col(status_col)
    g = log.groupBy(*by).agg(F.count_if(s == "passed").alias("passed"), F.count_if(s == "failed").alias("failed"),
                             F.count(F.lit(1)).alias("total"))
    rate = F.when(F.col("total") == 0, 0.0).otherwise(F.col("passed") / F.col("total") * 100.0)
    return g.withColumn("success_rate", rate).withColumn("low_success", F.col("success_rate") < low)
