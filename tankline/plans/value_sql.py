"""DuckDB statements that state what the revaluation, history, mart and master-data jobs compute (test oracles)."""

from tankline.plans.merge_sql import TICKET_FULL_REFRESH_SQL
from tankline.plans.ticket_sql import TICKET_BATCH_SQL

# The rates of the bundled table usd_rates.
_RATES = """(VALUES ('USD', DATE '2020-01-01', 1), ('EUR', DATE '2020-01-01', 1.10), ('EUR', DATE '2024-07-01', 1.08),
  ('GBP', DATE '2020-01-01', 1.25), ('JPY', DATE '2024-01-01', 0.0067), ('CNY', DATE '2024-01-01', 0.14)
) r(currency, valid_from, usd_rate)"""

TICKET_USD_REVALUATION_SQL = f"""
SELECT ticket_id, transaction_id, transaction_date, currency, total_amount, rate::DECIMAL(18,8) AS usd_rate,
  round(total_amount::DECIMAL(20,2) * rate::DECIMAL(12,8), 4)::DECIMAL(22,4) AS total_amount_usd,
  total_amount_usd AS previous_usd, rate IS NULL AS rate_missing
FROM (SELECT t.*, (SELECT arg_max(r.usd_rate, r.valid_from) FROM {_RATES}
                   WHERE r.currency = t.currency AND r.valid_from <= t.transaction_date) AS rate FROM ticket_loaded t)
"""

TICKET_HISTORY_MERGE_SQL = f"""
SELECT ticket_id, transaction_id, row_number() OVER w AS version, updated_at AS valid_from,
  lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current, transaction_status, total_amount
FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id, transaction_id, updated_at
        ORDER BY from_feed DESC, transaction_status DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
      FROM (SELECT ticket_id, transaction_id, updated_at, transaction_status, total_amount, false AS from_feed FROM ticket_loaded
            UNION ALL SELECT ticket_id, transaction_id, updated_at, transaction_status, total_amount, true
            FROM ({TICKET_BATCH_SQL}) WHERE updated_at IS NOT NULL)) WHERE rn = 1
WINDOW w AS (PARTITION BY ticket_id, transaction_id ORDER BY updated_at)
"""

# Rows read and kept for each landing month; the run on a feed that doesn't exist is not part of it.
MONTHLY_LOAD_LOG_SQL = f"""
SELECT printf('%04d-%02d', f.year, f.month) AS run_name, 'success' AS status, f.n AS rows_extracted,
  coalesce(k.n, 0) AS rows_loaded, f.n - coalesce(k.n, 0) AS rows_rejected
FROM (SELECT year, month, count(*) AS n FROM ticket_feed GROUP BY ALL) f
LEFT JOIN (SELECT landed // 100 AS year, landed % 100 AS month, count(*) AS n FROM (
  {TICKET_BATCH_SQL.replace("discharge_date, updated_at,", "discharge_date, updated_at, landed,", 1)
                   .replace("SELECT ticket_num AS ticket_id", "SELECT year * 100 + month AS landed, ticket_num AS ticket_id", 1)}
) GROUP BY ALL) k USING (year, month)
"""

TICKET_VALUE_MART_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country_code) = 0 THEN 'country_code' END,
    CASE WHEN grouping(vessel_type) = 0 THEN 'vessel_type' END, CASE WHEN grouping(fuel_type) = 0 THEN 'fuel_type' END) AS grouped_by,
  month, country_code, vessel_type, fuel_type, count(*) AS lines, count(DISTINCT ticket_id) AS tickets,
  count(DISTINCT carrier_id) AS carriers, sum(total_amount_usd)::DECIMAL(32,4) AS total_usd
FROM (SELECT date_trunc('month', transaction_date)::DATE AS month, c.country_code, v.vessel_type, t.fuel_type, t.ticket_id,
        t.carrier_id, t.total_amount_usd
      FROM ticket_loaded t LEFT JOIN carrier_master c USING (carrier_id) LEFT JOIN vessel_master v USING (vessel_id))
GROUP BY CUBE (month, country_code, vessel_type, fuel_type)
"""

FEED_DRIFT_REPORT_SQL = """
WITH p AS (SELECT * FROM (SELECT make_date(year, month, 1) AS landed, * EXCLUDE (year, month, day) FROM ticket_feed)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE landed)))),
f AS (SELECT *, min(landed) OVER (PARTITION BY column_name, value) AS first FROM p),
m AS (SELECT landed AS month, column_name, 100.0::DOUBLE * (count(*) - count(value)) / count(*) AS null_percentage,
        count(DISTINCT value) AS distinct_values, count(DISTINCT value) FILTER (first = landed) AS new_values FROM f GROUP BY ALL)
SELECT month, column_name, null_percentage, null_percentage - lag(null_percentage) OVER w AS null_change, distinct_values, new_values,
  CASE WHEN lag(month) OVER w IS NULL THEN 'none'
       WHEN distinct_values > 0 AND coalesce(max(distinct_values) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 THEN 'appeared'
       WHEN distinct_values = 0 AND lag(distinct_values) OVER w > 0 THEN 'vanished' ELSE 'none' END AS change
FROM m WINDOW w AS (PARTITION BY column_name ORDER BY month)
"""

CARRIER_VOLUME_ANOMALIES_SQL = """
WITH t AS (SELECT carrier_id, transaction_date AS day FROM ticket_loaded
           WHERE carrier_id IS NOT NULL AND transaction_date <= DATE '2025-01-01'),
c AS (SELECT carrier_id, unnest(generate_series(min(day), (SELECT max(day) FROM t), INTERVAL 1 DAY))::DATE AS day FROM t GROUP BY carrier_id),
s AS (SELECT c.carrier_id, c.day, count(t.day) AS lines FROM c LEFT JOIN t ON t.carrier_id = c.carrier_id AND t.day = c.day GROUP BY ALL),
p AS (SELECT *, count(*) OVER w AS n, avg(lines) OVER w AS expected, stddev_samp(lines) OVER w AS deviation,
        min(lines) OVER w < max(lines) OVER w AS varied
      FROM s WINDOW w AS (PARTITION BY carrier_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT carrier_id, day, lines, expected, deviation, (lines - expected) / deviation AS score,
  CASE WHEN lines > expected THEN 'high' ELSE 'low' END AS direction
FROM p WHERE n = 28 AND varied AND abs((lines - expected) / deviation) > 3
"""

_KEY = "nullif(upper(regexp_replace({0}, '^[\\s\u00a0]+|[\\s\u00a0]+$', '', 'g')), '')"
_SPACES = "[\\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
_NAME = ("nullif(list_aggregate(list_transform(string_split(trim(regexp_replace({0}, '" + _SPACES + "', ' ', 'g'), ' '), ' '), "
         "lambda x: upper(x[1]) || lower(x[2:])), 'string_agg', ' '), '')")

CUSTOMER_MASTER_BUILD_SQL = f"""
WITH e AS (SELECT {_KEY.format("cust_id")} AS customer_id, {_NAME.format("cust_name")} AS name,
             CASE WHEN regexp_full_match(updated, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN TRY_CAST(updated AS TIMESTAMP) AT TIME ZONE 'UTC' END AS updated FROM ticket_feed
           UNION ALL SELECT {_KEY.format("customer_id")}, {_NAME.format("customer_name")}, updated_at FROM ticket_loaded),
n AS (SELECT customer_id, name, count(*) AS n FROM e WHERE customer_id IS NOT NULL AND name IS NOT NULL GROUP BY ALL),
b AS (SELECT customer_id, name, count(*) OVER (PARTITION BY customer_id) AS name_count FROM n
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, name) = 1),
m AS (SELECT customer_id, count(*) AS entries, max(updated) AS last_updated FROM e WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT m.customer_id, b.name AS customer_name, coalesce(b.name_count, 0) AS name_count, m.entries, m.last_updated,
  b.name IS NOT NULL AND count(*) OVER (PARTITION BY b.name) > 1 AS shared_name
FROM m LEFT JOIN b USING (customer_id)
"""

# Facts of the star schema without their keys, which no statement can foresee.
TICKET_STAR_FACTS_SQL = f"""
SELECT l.ticket_id, l.transaction_id, l.carrier_id, c.country_code, l.vessel_id, v.vessel_type, l.origin_port, l.destination_port,
  l.transaction_date, l.fuel_type, l.quantity, l.total_amount_usd
FROM ({TICKET_FULL_REFRESH_SQL}) l JOIN carrier_master c USING (carrier_id) JOIN vessel_master v USING (vessel_id)
"""
