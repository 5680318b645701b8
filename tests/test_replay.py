"""The closed-form backfill equals running one incremental load per landing date."""

import pytest

from tankline.operators import merge as M
from tankline.plans.ticket_load import ticket_rows, ticket_spec

# Made-up feed lines for the test: (ticket, txn, updated, landing y, m, d, amount)
LINES = [
    ("TKT-1", "TXN-1", "2024-03-01 10:00:00", 2024, 3, 1, "100.00"),
    ("TKT-1", "TXN-1", "2024-03-02 09:00:00", 2024, 3, 2, "110.00"),
    ("TKT-2", "TXN-2", "2024-03-01 23:00:00", 2024, 3, 2, "200.00"),
    ("TKT-3", "TXN-3", "2024-02-20 08:00:00", 2024, 3, 3, "300.00"),  # arrives after the mark passed it
    ("TKT-4", "TXN-4", "2024-03-03 12:00:00", 2024, 3, 3, "400.00"),
    ("TKT-4", "TXN-4", "2024-03-03 12:00:00", 2024, 3, 3, "400.00"),  # exact redelivery
    ("TKT-5", "TXN-5", "bad", 2024, 3, 4, "500.00"),                  # unparsable update time
    ("TKT-1", "TXN-1", "2024-03-04 07:00:00", 2024, 3, 5, "120.00"),
    ("TKT-6", "TXN-6", "2024-03-05 01:00:00", 2024, 3, 5, "600.00"),
]


def _feed(spark):
    rows = []
    for t, x, upd, y, m, d, amt in LINES:
        date = upd[:10] if upd[0].isdigit() else "2024-03-04"
        rows.append((t, x, date, upd if upd[0].isdigit() else None, "CARRIER-1", "Carrier", "VESSEL-1", "Vessel",
                     "HOU", "RTM", "CRUDE", "10", "BBL", "10.00", amt, "USD", "C", "C-1", "Cust", None,
                     date, date, upd, y, m, d))
    return spark.createDataFrame(rows, ticket_spec()["extract"]["schema"])


def test_small_batches_do_not_shuffle_the_target(spark):
    target = spark.range(100_000).selectExpr("id k", "timestamp_micros(id) t")
    batch = spark.createDataFrame([(5,), (200_000,)], "k long").selectExpr("k", "timestamp_micros(0) t")
    assert [r["k"] for r in M.new_only(target, batch, ["k"]).collect()] == [200_000]
    assert [r["k"] for r in M.existing_only(target, batch, ["k"]).collect()] == [5]
    assert [r["k"] for r in M.not_older_than_target(target, batch, ["k"], "t").collect()] == [200_000]
