"""DuckDB statements that state what the profile and outlier jobs compute (test oracles)."""

from __future__ import annotations

# Columns of the processed ticket table with their Spark type names.
TICKET_TYPES = [
    ("ticket_id", "string"), ("transaction_id", "string"), ("transaction_date", "date"),
    ("transaction_time", "timestamp"), ("carrier_id", "string"), ("carrier_name", "string"),
    ("vessel_id", "string"), ("vessel_name", "string"), ("origin_port", "string"),
    ("destination_port", "string"), ("fuel_type", "string"), ("quantity", "decimal(18,4)"),
    ("quantity_unit", "string"), ("price_per_unit", "decimal(10,4)"), ("total_amount", "decimal(18,2)"),
    ("currency", "string"), ("transaction_status", "string"), ("customer_id", "string"),
    ("customer_name", "string"), ("contract_number", "string"), ("loading_date", "date"),
    ("discharge_date", "date"), ("updated_at", "timestamp"), ("total_amount_calculated", "decimal(29,8)"),
    ("total_amount_usd", "decimal(22,4)"), ("year", "int"), ("month", "int"), ("day", "int"),
    ("etl_timestamp", "timestamp"), ("etl_batch_id", "string"),
]
AMOUNTS = ["quantity", "price_per_unit", "total_amount", "total_amount_usd"]
NUMERIC = ["quantity", "price_per_unit", "total_amount", "total_amount_calculated", "total_amount_usd",
           "year", "month", "day"]

PROFILE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*)::BIGINT AS total_count, "
    f"count_if({c} IS NULL)::BIGINT AS null_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE "
    f"count_if({c} IS NULL)::DOUBLE / count(*) * 100 END AS null_percentage FROM ticket_loaded"
    for c, t in TICKET_TYPES)

PROFILE_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT "
    f"AS distinct_count, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL "
    f"THEN 1 ELSE 0 END))::DOUBLE / count(*) * 100 END AS distinct_percentage FROM ticket_loaded"
    for c, _ in TICKET_TYPES)

PROFILE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, "
    f"avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev FROM ticket_loaded" for c in NUMERIC)

PROFILE_SUMMARY_SQL = f"""
WITH n AS ({PROFILE_NULLS_SQL}), d AS ({PROFILE_DISTINCT_SQL})
SELECT max(total_count)::BIGINT AS total_rows, count(*)::INT AS total_columns,
  count_if(null_count > 0)::INT AS columns_with_nulls, count_if(null_percentage > 10)::INT AS high_null_columns,
  count_if(distinct_percentage < 1)::INT AS low_cardinality_columns
FROM n JOIN d USING (column_name)
"""

ANOMALY_ZSCORE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, ticket_id, transaction_id, {c}::DOUBLE AS value,
  ({c}::DOUBLE - s.m) / s.sd AS z_score
FROM ticket_loaded, (SELECT avg({c}::DOUBLE) AS m, stddev_samp({c}::DOUBLE) AS sd FROM ticket_loaded) s
WHERE s.sd IS NOT NULL AND s.sd <> 0 AND abs(({c}::DOUBLE - s.m) / s.sd) > 3.0""" for c in AMOUNTS)

ANOMALY_IQR_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, ticket_id, transaction_id, {c}::DOUBLE AS value,
  q.q1 - 3.0 * (q.q3 - q.q1) AS lower_bound, q.q3 + 3.0 * (q.q3 - q.q1) AS upper_bound
FROM ticket_loaded, (SELECT quantile_disc({c}::DOUBLE, 0.25) AS q1, quantile_disc({c}::DOUBLE, 0.75) AS q3
                     FROM ticket_loaded) q
WHERE {c}::DOUBLE < q.q1 - 3.0 * (q.q3 - q.q1) OR {c}::DOUBLE > q.q3 + 3.0 * (q.q3 - q.q1)""" for c in AMOUNTS)

ANOMALY_THRESHOLD_SQL = """
SELECT 'total_amount_usd' AS column_name, ticket_id, transaction_id, total_amount_usd::DOUBLE AS value
FROM ticket_loaded WHERE total_amount_usd > 20000000
"""

ANOMALY_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, 'zscore' AS method, 3.0 AS threshold,
  count_if(abs(({c}::DOUBLE - s.m) / s.sd) > 3.0)::BIGINT AS anomaly_count,
  count_if(abs(({c}::DOUBLE - s.m) / s.sd) > 3.0)::DOUBLE / count(*) * 100 AS anomaly_percentage
FROM ticket_loaded, (SELECT avg({c}::DOUBLE) AS m, stddev_samp({c}::DOUBLE) AS sd FROM ticket_loaded) s
WHERE s.sd IS NOT NULL AND s.sd <> 0""" for c in AMOUNTS)
