"""DuckDB statements that state what the ticket jobs compute.

They are independent restatements used to test the Spark jobs: each query
reads tables registered as views under their own names.
"""

# The as_of the jobs use by default, as a DuckDB literal.
AS_OF_LITERAL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

# Java's \s, for DuckDB's RE2.
_WS = r"[\t\n\v\f\r ]+"


def _clean(c: str) -> str:
    return f"regexp_replace(trim({c}, ' '), '{_WS}', ' ', 'g')"


def _date(c: str) -> str:
    return (f"TRY_CAST(regexp_extract({c}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})([ T].*)?$', 1) AS DATE)")


def _ts(c: str) -> str:
    return f"TRY_CAST(TRY_CAST({c} AS TIMESTAMP) AT TIME ZONE 'UTC' AS TIMESTAMPTZ)"


# Feed rows renamed, typed, decoded and derived, before whitespace cleaning.
_TYPED = f"""
SELECT ticket_num AS ticket_id, txn_id AS transaction_id, {_date('txn_date')} AS transaction_date,
  {_ts('txn_time')} AS transaction_time, carrier_code AS carrier_id, carrier AS carrier_name,
  vessel_code AS vessel_id, vessel AS vessel_name, origin AS origin_port, dest AS destination_port,
  CASE fuel WHEN 'CRUDE' THEN 'Crude Oil' WHEN 'GASOLINE' THEN 'Gasoline' WHEN 'DIESEL' THEN 'Diesel'
    WHEN 'LNG' THEN 'Liquefied Natural Gas' WHEN 'LPG' THEN 'Liquefied Petroleum Gas'
    WHEN 'JET_FUEL' THEN 'Jet Fuel' ELSE fuel END AS fuel_type,
  TRY_CAST(qty AS DECIMAL(18,4)) AS quantity,
  CASE qty_unit WHEN 'BBL' THEN 'Barrels' WHEN 'MT' THEN 'Metric Tons' WHEN 'M3' THEN 'Cubic Meters'
    WHEN 'GAL' THEN 'Gallons' ELSE qty_unit END AS quantity_unit,
  TRY_CAST(price AS DECIMAL(10,4)) AS price_per_unit,
  COALESCE(TRY_CAST(amt AS DECIMAL(18,2)), 0.00::DECIMAL(18,2)) AS total_amount,
  CASE curr WHEN 'USD' THEN 'USD' WHEN 'US$' THEN 'USD' WHEN '$' THEN 'USD' ELSE curr END AS currency,
  CASE status WHEN 'P' THEN 'Pending' WHEN 'C' THEN 'Completed' WHEN 'X' THEN 'Cancelled'
    WHEN 'R' THEN 'Refunded' ELSE status END AS transaction_status,
  cust_id AS customer_id, cust_name AS customer_name, contract AS contract_number,
  {_date('load_date')} AS loading_date, {_date('discharge_date')} AS discharge_date,
  {_ts('updated')} AS updated_at
FROM ticket_feed
"""

# ticket rows before the gates: the standardized feed.
TICKET_STANDARDIZED_SQL = f"""
SELECT {_clean('ticket_id')} AS ticket_id, {_clean('transaction_id')} AS transaction_id,
  transaction_date, transaction_time, {_clean('carrier_id')} AS carrier_id,
  {_clean('carrier_name')} AS carrier_name, {_clean('vessel_id')} AS vessel_id,
  {_clean('vessel_name')} AS vessel_name, {_clean("upper(trim(origin_port, ' '))")} AS origin_port,
  {_clean("upper(trim(destination_port, ' '))")} AS destination_port, {_clean('fuel_type')} AS fuel_type,
  quantity, {_clean('quantity_unit')} AS quantity_unit, price_per_unit, total_amount,
  {_clean('currency')} AS currency, {_clean('transaction_status')} AS transaction_status,
  {_clean('customer_id')} AS customer_id, {_clean('customer_name')} AS customer_name,
  {_clean('contract_number')} AS contract_number, loading_date, discharge_date, updated_at,
  CAST(quantity::DECIMAL(28,4) * price_per_unit AS DECIMAL(29,8)) AS total_amount_calculated,
  CAST(total_amount * CASE currency WHEN 'EUR' THEN 1.10 WHEN 'GBP' THEN 1.25 ELSE 1.00 END AS DECIMAL(22,4))
    AS total_amount_usd,
  year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
  day(transaction_date)::INT AS day,
  {AS_OF_LITERAL} AS etl_timestamp, '20250101000000' AS etl_batch_id
FROM ({_TYPED}) t
"""

# Gate predicates in spec order, each TRUE when the row passes.
TICKET_GATES_SQL = [
    ("not_null_ticket_id", "ticket_id IS NOT NULL"),
    ("not_null_transaction_id", "transaction_id IS NOT NULL"),
    ("not_null_transaction_date", "transaction_date IS NOT NULL"),
    ("not_null_carrier_id", "carrier_id IS NOT NULL"),
    ("not_null_vessel_id", "vessel_id IS NOT NULL"),
    ("not_null_fuel_type", "fuel_type IS NOT NULL"),
    ("not_null_quantity", "quantity IS NOT NULL"),
    ("not_null_quantity_unit", "quantity_unit IS NOT NULL"),
    ("not_null_price_per_unit", "price_per_unit IS NOT NULL"),
    ("not_null_total_amount", "total_amount IS NOT NULL"),
    ("not_null_currency", "currency IS NOT NULL"),
    ("not_null_transaction_status", "transaction_status IS NOT NULL"),
    ("value_range_quantity", "COALESCE(quantity BETWEEN 0.01 AND 5000000, false)"),
    ("value_range_price_per_unit", "COALESCE(price_per_unit BETWEEN 0.01 AND 10000, false)"),
    ("value_range_total_amount", "COALESCE(total_amount BETWEEN 0.01 AND 50000000, false)"),
    ("value_range_year", "COALESCE(year BETWEEN 2020 AND 2030, false)"),
    ("allowed_values_fuel_type", "COALESCE(fuel_type IN ('Crude Oil', 'Gasoline', 'Diesel', 'Jet Fuel', "
     "'Liquefied Natural Gas', 'Liquefied Petroleum Gas', 'Heavy Fuel Oil', 'Marine Gas Oil', 'Bunker Fuel'), false)"),
    ("allowed_values_transaction_status", "COALESCE(transaction_status IN ('Pending', 'Completed', "
     "'Cancelled', 'Refunded', 'In Transit', 'Delivered'), false)"),
    ("allowed_values_quantity_unit", "COALESCE(quantity_unit IN ('Barrels', 'Metric Tons', 'Cubic Meters', "
     "'Gallons', 'Liters', 'Pounds'), false)"),
    ("allowed_values_currency", "COALESCE(currency IN ('USD', 'EUR', 'GBP', 'JPY', 'CNY'), false)"),
    ("discharge_after_loading", "COALESCE(discharge_date >= loading_date OR loading_date IS NULL "
     "OR discharge_date IS NULL, false)"),
]

# Rows of the full ticket load.
TICKET_BATCH_SQL = (f"SELECT * FROM ({TICKET_STANDARDIZED_SQL}) s WHERE "
                    + " AND ".join(p for _, p in TICKET_GATES_SQL))

# Valid lines, tickets, USD value and barrels per year and fuel type.
FUEL_YEAR_SUMMARY_SQL = f"""
SELECT year, fuel_type, count(*) AS lines, count(DISTINCT ticket_id) AS tickets,
  CAST(sum(total_amount_usd) AS DECIMAL(38,4)) AS total_usd,
  CAST(COALESCE(sum(CASE WHEN quantity_unit = 'Barrels' THEN quantity END), 0) AS DECIMAL(38,4))
    AS quantity_barrels
FROM ({TICKET_BATCH_SQL}) b GROUP BY year, fuel_type
"""

# Every standardized row with the gates it fails.
TICKET_QUARANTINE_SQL = f"""
SELECT *, len(rejection_reasons) = 0 AS is_valid FROM (
  SELECT *, list_filter([{', '.join(f"CASE WHEN NOT ({p}) THEN '{n}' END" for n, p in TICKET_GATES_SQL)}],
                        lambda x: x IS NOT NULL) AS rejection_reasons
  FROM ({TICKET_STANDARDIZED_SQL}) s)
"""
