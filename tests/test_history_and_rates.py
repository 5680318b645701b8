"""Dated exchange rates, version history and monthly loads on small built rows."""

import datetime as dt
import random
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tankline.operators.rates import RATE_SCHEMA, with_usd_rate
from tankline.operators.transform import SpecError
from tankline.plans import ticket_history, ticket_load
from tankline.session import scratch_path

D = dt.date.fromisoformat


def rate_table(spark, *rows):
    return spark.createDataFrame([(c, D(d) if d else None, None if r is None else Decimal(r)) for c, d, r in rows], RATE_SCHEMA)


def test_each_row_takes_the_rate_of_its_day(spark):
    """Many rates, also several in one month, against a search of the whole table."""
    rng, start = random.Random(6), D("2023-11-20")
    days = sorted(rng.sample(range(400), 40))
    rates = [("EUR", str(start + dt.timedelta(d)), f"1.{d}") for d in days] + [("GBP", "2024-02-29", "1.25")]
    rows = [(i, rng.choice(["EUR", "GBP", "eur", None]), start + dt.timedelta(rng.randrange(-40, 900))) for i in range(600)]
    rows += [(600, "EUR", None), (600, "EUR", None)]
    df = spark.createDataFrame(rows, "id long, currency string, transaction_date date")
    got = with_usd_rate(df, rate_table(spark, *reversed(rates))).collect()

    def want(currency, day):
        known = [(d, r) for c, d, r in rates if c == currency and day and D(d) <= day]
        return Decimal(max(known)[1]) if known else None

    assert sorted((r["id"], r["usd_rate"]) for r in got if r["id"] < 600) == [(i, want(c, d)) for i, c, d in rows[:600]]
    assert [r["usd_rate"] for r in got if r["id"] == 600] == [None, None]


@pytest.mark.parametrize("bad", [("EUR", "2024-01-01", "0"), ("EUR", "2024-01-01", "-1"), ("EUR", "2024-01-01", None),
                                 ("EUR", None, "1.1"), (None, "2024-01-01", "1.1"), ("USD", "2020-01-01", "1")])
def test_wrong_rate_tables_are_rejected(spark, bad):
    rows = spark.createDataFrame([("EUR", D("2024-05-05"))], "currency string, transaction_date date")
    with pytest.raises(SpecError, match="one positive rate"):
        with_usd_rate(rows, rate_table(spark, ("USD", "2020-01-01", "1"), bad))


def test_load_spec_takes_a_rate_table(spark, sf):
    """The load converts with the table's rates if its spec says so, and names a table it was not given."""
    spec = ticket_load.ticket_spec()
    spec["transform"]["steps"].append({"type": "usd_amount", "column": "total_amount_usd", "rate_table": "usd_rates"})
    feed = ticket_load.read_feed(spark, f"{sf}/ticket_feed.parquet").limit(500)
    rates = rate_table(spark, ("JPY", "2020-01-01", "0.01"), ("USD", "2020-01-01", "1"))
    rows = ticket_load.ticket_rows(feed, spec=spec, reference_tables={"usd_rates": rates})
    known = F.when(F.col("currency") == "JPY", F.round(F.col("total_amount") / 100, 4)).when(F.col("currency") == "USD", F.col("total_amount"))
    assert rows.where("currency = 'JPY'").count() > 0
    assert rows.where(~F.col("total_amount_usd").eqNullSafe(known.cast("decimal(22,4)"))).count() == 0
    with pytest.raises(SpecError, match="usd_rates"):
        ticket_load.ticket_rows(feed, spec=spec)


def version(ticket, minutes, status="Pending", amount=1):
    return (ticket, "L1", minutes and dt.datetime(2024, 1, 30) + dt.timedelta(minutes=minutes * 1000), status, Decimal(amount))


def merged(spark, *batches):
    name, folder = f"history_{uuid.uuid4().hex[:8]}", scratch_path(spark, "history")
    schema = "ticket_id string, transaction_id string, updated_at timestamp, transaction_status string, total_amount decimal(18,2)"
    reports = [ticket_history.merge_history(spark.createDataFrame(b, schema), name, folder) for b in batches]
    return name, folder, reports


def test_order_and_splits_make_no_difference(spark):
    rng = random.Random(8)
    rows = [version(f"T{i % 7}", rng.randrange(1, 200) * 7 + i % 7, rng.choice(["Pending", "Completed"]), i) for i in range(80)]
    rows = list({r[:3]: r for r in rows}.values()) + [version("T1", None)]
    content = lambda name: sorted(map(repr, spark.table(name).select(*ticket_history.HISTORY_COLUMNS).collect()))
    want = content(merged(spark, rows)[0])
    rng.shuffle(rows)
    name, _, reports = merged(spark, rows[:30], rows[20:50], rows[40:], rows)
    assert content(name) == want and reports[-1]["status"] == "no_changes"
    by_line = {}
    for r in spark.table(name).orderBy("ticket_id", "version").collect():
        before = by_line.get(r["ticket_id"])
        assert (before["valid_to"] == r["valid_from"] and r["version"] == before["version"] + 1) if before else r["version"] == 1
        by_line[r["ticket_id"]] = r
    assert all(r["is_current"] and r["valid_to"] is None for r in by_line.values())


def runs_of(log, status):
    return [r for r in log if r["status"] == status]
