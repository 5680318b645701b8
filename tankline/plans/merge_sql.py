"""DuckDB statements that state what the ticket merge jobs compute (test oracles)."""

from tankline.plans.ticket_sql import AS_OF_LITERAL, TICKET_BATCH_SQL

# Columns of a processed ticket row, in table order (ties between versions break on them).
_TICKET_COLUMNS = ["ticket_id", "transaction_id", "transaction_date", "transaction_time", "carrier_id",
                   "carrier_name", "vessel_id", "vessel_name", "origin_port", "destination_port", "fuel_type",
                   "quantity", "quantity_unit", "price_per_unit", "total_amount", "currency", "transaction_status",
                   "customer_id", "customer_name", "contract_number", "loading_date", "discharge_date", "updated_at",
                   "total_amount_calculated", "total_amount_usd", "year", "month", "day", "etl_timestamp",
                   "etl_batch_id"]
_FEED_COLUMNS = ["ticket_num", "txn_id", "txn_date", "txn_time", "carrier_code", "carrier", "vessel_code", "vessel",
                 "origin", "dest", "fuel", "qty", "qty_unit", "price", "amt", "curr", "status", "cust_id",
                 "cust_name", "contract", "load_date", "discharge_date", "updated", "year", "month", "day"]


def _desc(cols):
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


_NEWEST = ("SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id, transaction_id "
           "ORDER BY updated_at DESC NULLS LAST, " + _desc(_TICKET_COLUMNS).replace("{", "{{").replace("}", "}}")
           + ") AS rn FROM {src}) WHERE rn = 1")
_SAME_KEY = ("x.ticket_id IS NOT DISTINCT FROM t.ticket_id "
             "AND x.transaction_id IS NOT DISTINCT FROM t.transaction_id")

# Newest version per line of the whole feed load.
TICKET_FULL_REFRESH_SQL = _NEWEST.format(src=f"({TICKET_BATCH_SQL})")

# Newest feed version per line updated after the processed table's mark.
_CHANGES = _NEWEST.format(
    src=f"(SELECT * FROM ({TICKET_BATCH_SQL}) WHERE updated_at > (SELECT max(updated_at) FROM ticket_loaded))")

TICKET_INCREMENTAL_LOAD_SQL = f"""
WITH n AS ({_CHANGES})
SELECT t.*, NULL::TIMESTAMPTZ AS cdc_timestamp, NULL::VARCHAR AS cdc_operation FROM ticket_loaded t
WHERE NOT EXISTS (SELECT 1 FROM n x WHERE {_SAME_KEY})
UNION ALL BY NAME SELECT n.*, {AS_OF_LITERAL} AS cdc_timestamp, 'UPSERT' AS cdc_operation FROM n
"""

TICKET_INSERT_ONLY_SQL = f"""
WITH n AS ({_CHANGES})
SELECT t.*, NULL::TIMESTAMPTZ AS cdc_timestamp, NULL::VARCHAR AS cdc_operation FROM ticket_loaded t
UNION ALL BY NAME SELECT t.*, {AS_OF_LITERAL} AS cdc_timestamp, 'INSERT' AS cdc_operation FROM n t
WHERE NOT EXISTS (SELECT 1 FROM ticket_loaded x WHERE {_SAME_KEY})
"""

TICKET_UPDATE_ONLY_SQL = f"""
WITH n AS (SELECT * FROM ({_CHANGES}) t WHERE EXISTS (SELECT 1 FROM ticket_loaded x WHERE {_SAME_KEY}))
SELECT t.*, NULL::TIMESTAMPTZ AS cdc_timestamp, NULL::VARCHAR AS cdc_operation FROM ticket_loaded t
WHERE NOT EXISTS (SELECT 1 FROM n x WHERE {_SAME_KEY})
UNION ALL BY NAME SELECT n.*, {AS_OF_LITERAL} AS cdc_timestamp, 'UPDATE' AS cdc_operation FROM n
"""

_OVERLAP_CHANGES = _NEWEST.format(
    src=f"(SELECT * FROM ({TICKET_BATCH_SQL}) WHERE updated_at > "
        f"(SELECT max(updated_at) FROM ticket_loaded) - INTERVAL 720 HOURS)")

TICKET_INCREMENTAL_OVERLAP_SQL = f"""
WITH c AS ({_OVERLAP_CHANGES}),
n AS (SELECT * FROM c t WHERE NOT EXISTS (
        SELECT 1 FROM ticket_loaded x WHERE {_SAME_KEY} AND x.updated_at > t.updated_at))
SELECT t.*, NULL::TIMESTAMPTZ AS cdc_timestamp, NULL::VARCHAR AS cdc_operation FROM ticket_loaded t
WHERE NOT EXISTS (SELECT 1 FROM n x WHERE {_SAME_KEY})
UNION ALL BY NAME SELECT n.*, {AS_OF_LITERAL} AS cdc_timestamp, 'UPSERT' AS cdc_operation FROM n
"""

TICKET_DEDUPLICATE_SQL = "SELECT DISTINCT * FROM ticket_feed"

TICKET_LATEST_VERSION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticket_num, txn_id
  ORDER BY TRY_CAST(updated AS TIMESTAMP) DESC NULLS LAST, {_desc(_FEED_COLUMNS)}) AS rn FROM ticket_feed) WHERE rn = 1
"""

_COMPARED = ["transaction_date", "carrier_id", "vessel_id", "origin_port", "destination_port", "fuel_type",
             "quantity", "quantity_unit", "price_per_unit", "total_amount", "currency", "transaction_status"]

TICKET_CHANGE_DETECTION_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM ticket_loaded), n AS ({TICKET_FULL_REFRESH_SQL}),
j AS (SELECT COALESCE(o.ticket_id, n.ticket_id) AS ticket_id, COALESCE(o.transaction_id, n.transaction_id) AS transaction_id,
        o.ticket_id IS NOT NULL OR o.transaction_id IS NOT NULL OR o.etl_batch_id IS NOT NULL AS in_old,
        n.ticket_id IS NOT NULL OR n.transaction_id IS NOT NULL OR n.etl_batch_id IS NOT NULL AS in_new,
        ({' OR '.join(f'o.{c} IS DISTINCT FROM n.{c}' for c in _COMPARED)}) AS differs
      FROM o FULL OUTER JOIN n ON o.ticket_id IS NOT DISTINCT FROM n.ticket_id
        AND o.transaction_id IS NOT DISTINCT FROM n.transaction_id)
SELECT ticket_id, transaction_id,
  CASE WHEN NOT bool_or(in_old) THEN 'inserted' WHEN NOT bool_or(in_new) THEN 'deleted'
       WHEN bool_or(in_old AND in_new AND differs) THEN 'updated' ELSE 'unchanged' END AS change_type
FROM j GROUP BY ticket_id, transaction_id
"""

TICKET_RECONCILE_SQL = f"""
WITH s AS (SELECT * FROM ({TICKET_FULL_REFRESH_SQL}) WHERE updated_at < TIMESTAMPTZ '2024-11-01 00:00:00+00'),
t AS (SELECT DISTINCT * FROM ticket_loaded)
SELECT (SELECT count(*) FROM s)::BIGINT AS source_rows, (SELECT count(*) FROM t)::BIGINT AS target_rows,
  (SELECT sum(total_amount) FROM s)::DECIMAL(28,2) AS source_total,
  (SELECT sum(total_amount) FROM t)::DECIMAL(28,2) AS target_total,
  (SELECT count(*) FROM s x WHERE NOT EXISTS (SELECT 1 FROM t WHERE {_SAME_KEY}))::BIGINT AS missing_in_target,
  (SELECT count(*) FROM (SELECT DISTINCT ticket_id, transaction_id FROM t) x
     WHERE NOT EXISTS (SELECT 1 FROM s t WHERE {_SAME_KEY}))::BIGINT AS missing_in_source,
  (SELECT count(*) FROM s x WHERE EXISTS (SELECT 1 FROM t WHERE {_SAME_KEY}
     AND (t.total_amount IS DISTINCT FROM x.total_amount OR t.transaction_status IS DISTINCT FROM x.transaction_status)))::BIGINT
     AS differing
"""

TICKET_MASTER_GATE_SQL = f"""
SELECT * FROM ({TICKET_BATCH_SQL}) b
WHERE carrier_id IN (SELECT carrier_id FROM carrier_master) AND vessel_id IN (SELECT vessel_id FROM vessel_master)
"""

# The processed table after merging the whole gated feed: per feed line the newest of the table's and
# the feed's versions (the feed's on a tie); lines absent from the feed keep their rows.
TICKET_STREAM_UPSERT_SQL = f"""
WITH g AS ({TICKET_BATCH_SQL}),
k AS (SELECT DISTINCT ticket_id, transaction_id FROM g),
c AS (SELECT *, 1 AS src FROM g
      UNION ALL BY NAME SELECT *, 0 AS src FROM ticket_loaded t WHERE EXISTS (SELECT 1 FROM k x WHERE {_SAME_KEY})),
w AS (SELECT * EXCLUDE (rn, src) FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id, transaction_id
        ORDER BY updated_at DESC NULLS LAST, src DESC, {_desc(_TICKET_COLUMNS)}) AS rn FROM c) WHERE rn = 1)
SELECT * FROM ticket_loaded t WHERE NOT EXISTS (SELECT 1 FROM k x WHERE {_SAME_KEY})
UNION ALL BY NAME SELECT * FROM w
"""
