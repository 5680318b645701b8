"""Triage jobs over the pipeline test-run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.operators.triage import classify, success_rates, top_causes
from tankline.plans import read_table


def classify_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failed execution with a failure pattern and a severity."""
    runs = read_table(spark, tables_dir, "test_runs").where(F.col("status") == "failed")
    return classify(runs).select("exec_id", "run_id", "pipeline", "test_name", "test_type", "pattern", "severity")


def top_root_causes(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent failure patterns of each pipeline."""
    return top_causes(classify_failures(spark, tables_dir), "pipeline", k)


def run_success_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate per pipeline and test type, flagging rates below 80%."""
    return success_rates(read_table(spark, tables_dir, "test_runs"), ["pipeline", "test_type"]).select(
        "pipeline", "test_type", "passed", "failed", "total", "success_rate", "low_success")


# DuckDB statements stating what these jobs compute (test oracles).
_PATTERN_CASE = """CASE
  WHEN t LIKE '%connection%' OR t LIKE '%timeout%' OR t LIKE '%network%' OR t LIKE '%refused%' THEN 'connection_error'
  WHEN t LIKE '%null%' OR t LIKE '%missing%' OR t LIKE '%invalid%' OR t LIKE '%type error%' THEN 'data_quality'
  WHEN t LIKE '%schema%' OR t LIKE '%column%' OR t LIKE '%does not exist%' THEN 'schema_mismatch'
  WHEN t LIKE '%transform%' OR t LIKE '%calculation%' OR t LIKE '%formula%' THEN 'transformation_error'
  WHEN t LIKE '%slow%' OR t LIKE '%memory%' THEN 'performance' ELSE 'unknown' END"""
_SEVERITY_CASE = """CASE
  WHEN t LIKE '%critical%' OR t LIKE '%fatal%' OR t LIKE '%crash%' THEN 'critical'
  WHEN t LIKE '%error%' OR t LIKE '%failed%' OR t LIKE '%exception%' THEN 'high'
  WHEN t LIKE '%warning%' OR t LIKE '%deprecated%' THEN 'medium' ELSE 'low' END"""

CLASSIFY_FAILURES_SQL = f"""
SELECT exec_id, run_id, pipeline, test_name, test_type, {_PATTERN_CASE} AS pattern, {_SEVERITY_CASE} AS severity
FROM (SELECT *, lower(COALESCE(error_message, '')) AS t FROM test_runs WHERE status = 'failed')
"""

TOP_ROOT_CAUSES_SQL = f"""
SELECT pipeline, rank::INT AS rank, pattern, failures FROM (
  SELECT pipeline, pattern, count(*)::BIGINT AS failures,
    row_number() OVER (PARTITION BY pipeline ORDER BY count(*) DESC, pattern) AS rank
  FROM ({CLASSIFY_FAILURES_SQL}) c GROUP BY pipeline, pattern) WHERE rank <= 3
"""

RUN_SUCCESS_RATES_SQL = """
SELECT pipeline, test_type, count_if(status = 'passed')::BIGINT AS passed, count_if(status = 'failed')::BIGINT AS failed,
  count(*)::BIGINT AS total, count_if(status = 'passed')::DOUBLE / count(*) * 100 AS success_rate,
  count_if(status = 'passed')::DOUBLE / count(*) * 100 < 80 AS low_success
FROM test_runs GROUP BY pipeline, test_type
"""
