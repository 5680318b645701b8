"""DuckDB statements that state what the quality jobs compute (used as test oracles)."""

from __future__ import annotations

AS_OF_DATE = "DATE '2025-01-01'"

_FUELS = ("'Crude Oil', 'Gasoline', 'Diesel', 'Jet Fuel', 'Liquefied Natural Gas', "
          "'Liquefied Petroleum Gas', 'Heavy Fuel Oil', 'Marine Gas Oil', 'Bunker Fuel'")
_UNITS = "'Barrels', 'Metric Tons', 'Cubic Meters', 'Gallons', 'Liters', 'Pounds'"
_CURRENCIES = "'USD', 'EUR', 'GBP', 'JPY', 'CNY'"
_STATUSES = "'Pending', 'Completed', 'Cancelled', 'Refunded', 'In Transit', 'Delivered'"
_REQUIRED = ["ticket_id", "transaction_id", "transaction_date", "carrier_id", "vessel_id", "fuel_type",
             "quantity", "quantity_unit", "price_per_unit", "total_amount", "currency", "transaction_status"]

# The fifteen ticket rules as violation predicates, in reporting order.
TICKET_RULE_VIOLATIONS = [
    ("not_null_ticket_id", "ticket_id IS NULL"),
    ("not_null_transaction_id", "transaction_id IS NULL"),
    ("not_null_carrier_id", "carrier_id IS NULL"),
    ("not_null_vessel_id", "vessel_id IS NULL"),
    ("valid_fuel_type", f"fuel_type NOT IN ({_FUELS})"),
    ("quantity_range", "quantity < 0.01 OR quantity > 5000000"),
    ("price_per_unit_range", "price_per_unit < 0.01 OR price_per_unit > 10000"),
    ("quantity_price_consistency", "abs(total_amount - quantity * price_per_unit) > 0.01"),
    ("valid_quantity_unit", f"quantity_unit NOT IN ({_UNITS})"),
    ("valid_currency", f"currency NOT IN ({_CURRENCIES})"),
    ("valid_transaction_status", f"transaction_status NOT IN ({_STATUSES})"),
    ("port_code_format", "origin_port IS NULL OR destination_port IS NULL "
     "OR NOT regexp_full_match(upper(origin_port), '[A-Z]{3,5}') "
     "OR NOT regexp_full_match(upper(destination_port), '[A-Z]{3,5}')"),
    ("discharge_after_loading", "discharge_date < loading_date"),
    ("transaction_date_not_future", f"transaction_date > {AS_OF_DATE}"),
    ("required_fields_present", " OR ".join(f"{c} IS NULL" for c in _REQUIRED)),
]

# The declared suite's enabled rules: (name, type, severity, violation).
DECLARED_RULE_VIOLATIONS = [
    ("not_null_ticket_id", "not_null", "error", "ticket_id IS NULL"),
    ("not_null_transaction_id", "not_null", "error", "transaction_id IS NULL"),
    ("not_null_carrier_id", "not_null", "error", "carrier_id IS NULL"),
    ("not_null_vessel_id", "not_null", "error", "vessel_id IS NULL"),
    ("not_null_fuel_type", "not_null", "error", "fuel_type IS NULL"),
    ("not_null_quantity", "not_null", "error", "quantity IS NULL"),
    ("not_null_total_amount", "not_null", "error", "total_amount IS NULL"),
    ("quantity_range", "value_range", "error", "quantity < 0.01 OR quantity > 5000000"),
    ("price_per_unit_range", "value_range", "error", "price_per_unit < 0.01 OR price_per_unit > 10000"),
    ("total_amount_range", "value_range", "error", "total_amount < 0.01 OR total_amount > 50000000"),
    ("valid_fuel_type", "allowed_values", "error", f"fuel_type NOT IN ({_FUELS})"),
    ("valid_quantity_unit", "allowed_values", "error", f"quantity_unit NOT IN ({_UNITS})"),
    ("valid_currency", "allowed_values", "error", f"currency NOT IN ({_CURRENCIES})"),
    ("valid_transaction_status", "allowed_values", "error", f"transaction_status NOT IN ({_STATUSES})"),
    ("quantity_price_consistency", "calculated_field", "error",
     "abs(total_amount - quantity * price_per_unit) > 0.01"),
    ("discharge_after_loading", "date_comparison", "error", "NOT (discharge_date >= loading_date)"),
    ("transaction_date_not_future", "date_range", "error", f"transaction_date > {AS_OF_DATE}"),
    ("port_code_format", "regex_match", "error", "NOT regexp_full_match(origin_port, '[A-Z]{3,5}')"),
    ("destination_port_format", "regex_match", "error",
     "NOT regexp_full_match(destination_port, '[A-Z]{3,5}')"),
    ("ticket_id_format", "regex_match", "warning", "NOT regexp_full_match(ticket_id, 'TKT-[A-Z0-9-]+')"),
]


def _flag(v: str) -> str:
    return f"COALESCE(({v}), false)"


def rule_results_sql(source: str, rules: list[tuple[str, str]]) -> str:
    """Per-rule failures over ``source`` (a table or a parenthesised query)."""
    parts = []
    for pos, (name, v) in enumerate(rules):
        parts.append(
            f"SELECT {pos} AS pos, '{name}' AS rule_name, 'error' AS severity, "
            f"count_if({_flag(v)}) = 0 AS passed, count_if({_flag(v)})::BIGINT AS failed_count, "
            f"count(*)::BIGINT AS total_count, CASE WHEN count(*) = 0 THEN 100.0 ELSE "
            f"(count(*) - count_if({_flag(v)}))::DOUBLE / count(*) * 100 END AS pass_rate FROM {source}")
    return " UNION ALL ".join(parts)


def any_violation(rules: list[tuple[str, str]]) -> str:
    return " OR ".join(_flag(v) for _, v in rules)


TICKET_RULE_RESULTS_SQL = rule_results_sql("ticket_loaded", TICKET_RULE_VIOLATIONS)

TICKET_SUITE_SUMMARY_SQL = f"""
WITH r AS ({TICKET_RULE_RESULTS_SQL}),
f AS (SELECT count(*) AS n, count_if({any_violation(TICKET_RULE_VIOLATIONS)}) AS failed_rows FROM ticket_loaded)
SELECT count(*)::INT AS total_rules, count_if(passed)::INT AS passed_rules, count_if(NOT passed)::INT AS failed_rules,
  any_value(f.n)::BIGINT AS total_records, sum(failed_count)::BIGINT AS total_failed,
  CASE WHEN any_value(f.n) = 0 THEN 100.0 ELSE (any_value(f.n) - sum(failed_count))::DOUBLE / any_value(f.n) * 100 END
    AS overall_pass_rate,
  any_value(f.failed_rows)::BIGINT AS failed_rows,
  CASE WHEN any_value(f.n) = 0 THEN 100.0 ELSE (any_value(f.n) - any_value(f.failed_rows))::DOUBLE / any_value(f.n) * 100 END
    AS row_pass_rate,
  bool_and(passed) AS suite_passed
FROM r, f
"""

TICKET_FAILED_RECORDS_SQL = f"""
SELECT DISTINCT * FROM ticket_loaded WHERE {any_violation(TICKET_RULE_VIOLATIONS)}
"""

INCREMENTAL_VALIDATION_SQL = rule_results_sql(
    "(SELECT * FROM ticket_loaded WHERE updated_at > TIMESTAMPTZ '2024-10-01 00:00:00+00')",
    TICKET_RULE_VIOLATIONS)

TICKET_DECLARED_SUITE_SQL = "WITH r AS (" + " UNION ALL ".join(
    f"SELECT '{n}' AS rule_name, '{t}' AS rule_type, '{s}' AS severity, count_if({_flag(v)}) = 0 AS passed, "
    f"count_if({_flag(v)})::BIGINT AS failed_count, count(*)::BIGINT AS total_count, "
    f"CASE WHEN count(*) = 0 THEN 100.0 ELSE (count(*) - count_if({_flag(v)}))::DOUBLE / count(*) * 100 END "
    f"AS pass_rate FROM ticket_loaded" for n, t, s, v in DECLARED_RULE_VIOLATIONS) + """)
SELECT *, bool_and(passed OR severity <> 'error') OVER () AS suite_passed FROM r"""

EXPECTATION_STATISTICS_SQL = f"""
WITH r AS ({TICKET_DECLARED_SUITE_SQL})
SELECT 'ticket_expectations' AS suite_name, count_if(NOT passed) = 0 AS success,
  count(*)::INT AS evaluated_expectations, count_if(passed)::INT AS successful_expectations,
  count_if(NOT passed)::INT AS unsuccessful_expectations,
  CASE WHEN count(*) = 0 THEN 100.0 ELSE count_if(passed)::DOUBLE / count(*) * 100 END AS success_percent
FROM r
"""

RECORD_RULE_SUITE_SQL = "WITH r AS (" + rule_results_sql("record_feed", [
    ("not_null_user_id", "user_id IS NULL"),
    ("value_range_age", "age < 0 OR age > 120"),
    ("allowed_values_status", "status NOT IN ('active', 'inactive', 'pending')"),
]) + ") SELECT *, bool_and(passed) OVER () AS suite_passed FROM r"

QUALITY_SCORECARD_SQL = f"""
SELECT
  CASE WHEN count(*) = 0 THEN 100.0 ELSE (count(*) - count_if({any_violation(TICKET_RULE_VIOLATIONS)}))::DOUBLE / count(*) * 100 END AS pass_rate,
  100 - CASE WHEN count(*) = 0 THEN 100.0 ELSE (count(*) - count_if({any_violation(TICKET_RULE_VIOLATIONS)}))::DOUBLE / count(*) * 100 END AS error_rate,
  CASE WHEN count(*) = 0 THEN 100.0 ELSE ({' + '.join(f'count({c})' for c in _REQUIRED)})::DOUBLE / (12 * count(*)) * 100 END AS completeness,
  CASE WHEN count(*) = 0 THEN 100.0 ELSE (count(*) - count_if({any_violation(TICKET_RULE_VIOLATIONS[4:14])}))::DOUBLE / count(*) * 100 END AS accuracy,
  CASE WHEN count(*) = 0 THEN 100.0 ELSE count_if(epoch(etl_timestamp) - epoch(updated_at) <= 86400)::DOUBLE / count(*) * 100 END AS timeliness,
  max(updated_at) AS freshest_update
FROM ticket_loaded
"""

QUALITY_THRESHOLD_CHECK_SQL = f"""
SELECT row_pass_rate, failed_rows, 99.9 AS min_pass_rate, 100::BIGINT AS max_failed_records,
  row_pass_rate >= 99.9 AS pass_rate_ok, failed_rows <= 100 AS failed_records_ok,
  NOT (row_pass_rate >= 99.9 AND failed_rows <= 100) AS alert
FROM ({TICKET_SUITE_SUMMARY_SQL}) s
"""

QUALITY_TREND_SQL = "WITH per AS (" + " UNION ALL ".join(
    f"SELECT '{n}' AS rule_name, date_trunc('month', transaction_date)::DATE AS period, count(*)::BIGINT AS total_count, "
    f"count_if({_flag(v)})::BIGINT AS failed_count FROM ticket_loaded WHERE transaction_date IS NOT NULL GROUP BY 2"
    for n, v in TICKET_RULE_VIOLATIONS) + """),
rated AS (SELECT *, (total_count - failed_count)::DOUBLE / total_count * 100 AS pass_rate FROM per)
SELECT rule_name, period, total_count, failed_count, pass_rate,
  pass_rate - lag(pass_rate) OVER (PARTITION BY rule_name ORDER BY period) AS change,
  pass_rate - lag(pass_rate) OVER (PARTITION BY rule_name ORDER BY period) < 0 AS degraded
FROM rated"""

TRANSACTION_ID_UNIQUE_SQL = """
SELECT t.ticket_id, t.transaction_id, t.updated_at, c.n AS occurrences
FROM ticket_loaded t JOIN (SELECT transaction_id, count(*) AS n FROM ticket_loaded GROUP BY 1 HAVING count(*) > 1) c
  ON t.transaction_id IS NOT DISTINCT FROM c.transaction_id
"""

CARRIER_FOREIGN_KEY_SQL = """
SELECT ticket_id, transaction_id, carrier_id FROM ticket_loaded t
WHERE NOT EXISTS (SELECT 1 FROM carrier_master m WHERE m.carrier_id = t.carrier_id)
"""

FAILED_SAMPLE_SQL = f"""
SELECT ticket_id, transaction_id, updated_at, fuel_type, total_amount,
  list_filter([{', '.join(f"CASE WHEN {_flag(v)} THEN '{n}' END" for n, v in TICKET_RULE_VIOLATIONS)}],
              lambda x: x IS NOT NULL) AS failed_rules
FROM (SELECT DISTINCT * FROM ticket_loaded WHERE {any_violation(TICKET_RULE_VIOLATIONS)}) f
ORDER BY ticket_id NULLS FIRST, transaction_id NULLS FIRST, updated_at NULLS FIRST LIMIT 1000
"""
