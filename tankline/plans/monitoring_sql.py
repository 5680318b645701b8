"""DuckDB statements that state what the monitoring jobs compute (test oracles)."""

from tankline.plans.quality_sql import TICKET_SUITE_SUMMARY_SQL

MONITOR_TOTALS_SQL = """
SELECT count(*)::BIGINT AS record_count, sum(total_amount) AS total_amount_sum,
  sum(total_amount_usd) AS total_amount_usd_sum, count(DISTINCT carrier_id)::BIGINT AS unique_carriers,
  count(DISTINCT vessel_id)::BIGINT AS unique_vessels, count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM ticket_loaded
"""

MONITOR_BREAKDOWNS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {d} AS value, count(*)::BIGINT AS record_count, "
    f"sum(total_amount_usd) AS total_amount_usd_sum FROM ticket_loaded GROUP BY {d}"
    for d in ("transaction_status", "fuel_type", "carrier_id", "vessel_id", "origin_port"))

MONITOR_ALERTS_SQL = f"""
WITH s AS ({TICKET_SUITE_SUMMARY_SQL}),
m AS (SELECT 'record_count' AS metric, total_records::DOUBLE AS value, 1000000.0 AS threshold, 'info' AS severity FROM s
      UNION ALL SELECT 'data_quality_failures', failed_rows::DOUBLE, 100.0, 'warning' FROM s
      UNION ALL SELECT 'pipeline_duration_seconds', 0.0, 3600.0, 'warning')
SELECT * FROM m WHERE value > threshold
"""

DAILY_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_records, count(DISTINCT ticket_id)::BIGINT AS unique_tickets,
  sum(total_amount_usd) AS total_value_usd, count(DISTINCT carrier_id)::BIGINT AS unique_carriers,
  count(DISTINCT fuel_type)::BIGINT AS fuel_types
FROM ticket_loaded WHERE transaction_date = DATE '2024-09-30'
"""

CARRIER_ACTIVITY_SQL = """
WITH per AS (
  SELECT carrier_id, count(*)::BIGINT AS lines, count(DISTINCT ticket_id)::BIGINT AS tickets,
    count(DISTINCT vessel_id)::BIGINT AS vessels, sum(total_amount_usd) AS total_usd,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
  FROM ticket_loaded WHERE carrier_id IS NOT NULL GROUP BY carrier_id)
SELECT per.carrier_id, m.carrier_name, m.active, m.carrier_id IS NOT NULL AS in_master, lines, tickets, vessels,
  total_usd, first_date, last_date, lines::DOUBLE / sum(lines) OVER () * 100 AS share_of_lines
FROM per LEFT JOIN carrier_master m ON m.carrier_id = per.carrier_id
"""

PORT_ROUTE_VOLUMES_SQL = """
SELECT upper(trim(origin_port, ' ')) AS origin, upper(trim(destination_port, ' ')) AS destination,
  count(*)::BIGINT AS lines, sum(total_amount_usd) AS total_usd,
  avg(CASE WHEN discharge_date >= loading_date THEN discharge_date - loading_date END) AS avg_transit_days,
  COALESCE(sum(CASE WHEN quantity_unit = 'Barrels' THEN quantity END), 0) AS barrels
FROM ticket_loaded WHERE origin_port IS NOT NULL AND destination_port IS NOT NULL GROUP BY 1, 2
"""

VOYAGE_DURATIONS_SQL = """
WITH v AS (SELECT DISTINCT vessel_id, loading_date, discharge_date, origin_port, destination_port
           FROM ticket_loaded WHERE vessel_id IS NOT NULL AND discharge_date >= loading_date)
SELECT v.vessel_id, m.vessel_type, count(*)::BIGINT AS voyages, min(discharge_date - loading_date)::INT AS min_days,
  max(discharge_date - loading_date)::INT AS max_days, avg(discharge_date - loading_date) AS avg_days
FROM v LEFT JOIN vessel_master m ON m.vessel_id = v.vessel_id GROUP BY v.vessel_id, m.vessel_type
"""

FUEL_PRICE_MONTHLY_SQL = """
WITH g AS (
  SELECT date_trunc('month', transaction_date)::DATE AS month, fuel_type, quantity_unit, count(*)::BIGINT AS lines,
    min(price_per_unit)::DOUBLE AS min_price, max(price_per_unit)::DOUBLE AS max_price,
    avg(price_per_unit::DOUBLE) AS avg_price,
    CASE WHEN sum(quantity) <> 0 THEN (sum(quantity * price_per_unit) / sum(quantity))::DOUBLE END AS weighted_price
  FROM ticket_loaded
  WHERE transaction_date IS NOT NULL AND fuel_type IS NOT NULL AND quantity_unit IS NOT NULL
    AND quantity IS NOT NULL AND price_per_unit IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT *, avg_price - lag(avg_price) OVER (PARTITION BY fuel_type, quantity_unit ORDER BY month) AS price_change FROM g
"""

USD_AMOUNT_QUANTILES_SQL = """
SELECT fuel_type, count(*)::BIGINT AS lines, quantile_disc(total_amount_usd::DOUBLE, 0.5) AS p50,
  quantile_disc(total_amount_usd::DOUBLE, 0.9) AS p90, quantile_disc(total_amount_usd::DOUBLE, 0.99) AS p99
FROM ticket_loaded WHERE fuel_type IS NOT NULL AND total_amount_usd IS NOT NULL GROUP BY fuel_type
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (SELECT make_date(year, month, day) AS landing_date, TRY_CAST(TRY_CAST(updated AS TIMESTAMP) AS DATE) AS update_date
           FROM ticket_feed)
SELECT landing_date, count(*)::BIGINT AS rows, count_if(landing_date - update_date > 7)::BIGINT AS late_rows,
  max(landing_date - update_date)::INT AS max_lag_days, count_if(update_date IS NULL)::BIGINT AS unparsable_rows
FROM f GROUP BY landing_date
"""
