"""DuckDB statements that state what the record jobs compute (test oracles)."""

_WS = r"[\t\n\v\f\r ]+"


def _clean(c: str) -> str:
    return f"regexp_replace(trim({c}, ' '), '{_WS}', ' ', 'g')"


GENERIC_CONFIG_LOAD_SQL = f"""
SELECT id, customer_id, {_clean('new_col_name')} AS new_col_name, amount, {_clean('status')} AS status,
  {_clean('country')} AS country, age, created, updated_at, year, month,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS etl_timestamp, '20250101000000' AS etl_batch_id
FROM (SELECT id, user_id AS customer_id, old_col_name AS new_col_name, TRY_CAST(amount AS DECIMAL(10,2)) AS amount,
        COALESCE(status, 'active') AS status, CASE WHEN country = 'USA' THEN 'United States' ELSE country END AS country,
        age, created, updated_at, year, month FROM record_feed WHERE year = 2024 AND month = 1) s
WHERE customer_id IS NOT NULL AND age BETWEEN 0 AND 120 AND {_clean('status')} IN ('active', 'inactive', 'pending')
"""

_SAME = "x.id IS NOT DISTINCT FROM t.id AND x.customer_id IS NOT DISTINCT FROM t.customer_id"

GENERIC_INCREMENTAL_LOAD_SQL = f"""
WITH b AS (SELECT * EXCLUDE (user_id, created), user_id AS customer_id, created AS created_at,
             TIMESTAMPTZ '2025-01-01 00:00:00+00' AS cdc_timestamp, 'UPSERT' AS cdc_operation
           FROM record_feed WHERE updated_at > (SELECT max(updated_at) FROM record_target))
SELECT t.*, NULL::TIMESTAMPTZ AS cdc_timestamp, NULL::VARCHAR AS cdc_operation FROM record_target t
WHERE NOT EXISTS (SELECT 1 FROM b x WHERE {_SAME})
UNION ALL BY NAME SELECT * FROM b
"""

GENERIC_TRANSFORM_MERGE_SQL = f"""
WITH s AS (SELECT id, user_id AS customer_id, {_clean('old_col_name')} AS old_col_name, {_clean('amount')} AS amount,
             {_clean('status')} AS status, {_clean('country')} AS country, age, created AS created_at, updated_at,
             year, month, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS etl_timestamp, '20250101000000' AS etl_batch_id
           FROM record_feed)
SELECT t.* FROM record_target t WHERE NOT EXISTS (SELECT 1 FROM s x WHERE {_SAME})
UNION ALL BY NAME SELECT * FROM s
"""
