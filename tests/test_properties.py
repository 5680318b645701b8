"""Properties over generated and hypothesis-built inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tankline.operators import merge as M
from tankline.operators import rules as R
from tankline.operators.generate import consistent_tickets, generate_records, ticket_hints
from tankline.operators.suite import RuleSuite
from tankline.plans.ticket_load import quarantine_rows, ticket_rows, ticket_spec
from tankline.plans.ticket_quality import ticket_suite

from .conftest import rows_of_spark

# Raw feed values, made up for the test, mixing clean, padded, unknown and malformed text.
CODES = {
    "fuel": ["CRUDE", " crude ", "COAL", "Heavy Fuel Oil", None],
    "qty_unit": ["BBL", "TON", "Liters", None],
    "curr": ["USD", "US$", "EUR ", "XXX", None],
    "status": ["C", "P", "Z", "In Transit", None],
    "qty": ["100.00", "-1", "n/a", "1,000.00", None],
    "amt": ["1000.00", "$1,000.00", None, "0"],
    "price": ["10.00", "20000", "0", None],
    "txn_date": ["2024-03-01", "03/01/2024", "bad", "2031-01-01", None],
    "discharge_date": ["2024-03-05", "2024-02-01", None],
}
ROW = st.fixed_dictionaries({k: st.sampled_from(v) for k, v in CODES.items()})


def _feed(spark, rows):
    out = []
    for i, r in enumerate(rows):
        out.append((f"TKT-{i % 3}", f"TXN-{i % 2}", r["txn_date"], "2024-03-01 10:00:00", "CARRIER-1", "c",
                    "VESSEL-1", "v", " hou ", "rtm", r["fuel"], r["qty"], r["qty_unit"], r["price"], r["amt"],
                    r["curr"], r["status"], "C-1", "n", None, "2024-03-01", r["discharge_date"],
                    "2024-03-02 08:00:00", 2024, 3, 2))
    return spark.createDataFrame(out, ticket_spec()["extract"]["schema"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=12))
def test_quarantine_partitions_the_input(spark, rows):
    feed = _feed(spark, rows)
    q = quarantine_rows(feed)
    assert q.count() == len(rows)
    valid = q.where("is_valid").drop("rejection_reasons", "is_valid")
    assert rows_of_spark(valid) == rows_of_spark(ticket_rows(feed))
    assert q.where("NOT is_valid AND size(rejection_reasons) = 0").count() == 0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["a", "b"])), min_size=0, max_size=8),
       st.lists(st.tuples(st.sampled_from([1, 3, None]), st.sampled_from(["x", "y"])), min_size=0, max_size=5))
def test_upsert_twice_equals_once(spark, target_rows, batch_rows):
    target = spark.createDataFrame(target_rows, "k int, v string")
    batch = spark.createDataFrame(batch_rows, "k int, v string")
    once = M.upsert(target, batch, ["k"])
    assert rows_of_spark(M.upsert(once, batch, ["k"])) == rows_of_spark(once)


def test_fused_suite_equals_rules_run_singly(spark):
    df = consistent_tickets(generate_records(spark, _schema(spark), 2000, 0.2, 3, ticket_hints()))
    suite = ticket_suite()
    fused = {r["rule_name"]: r["failed_count"] for r in suite.results(df).collect()}
    for rule in suite.rules:
        alone = df.where(rule.violation_column(df)).count()
        assert fused[rule.name] == alone, rule.name


def test_generated_rows_fail_only_where_injected(spark):
    df = consistent_tickets(generate_records(spark, _schema(spark), 5000, 0.0, 11, ticket_hints()))
    bad = ticket_suite().failed_records(df, distinct=False).count()
    assert bad == 0
    noisy = consistent_tickets(generate_records(spark, _schema(spark), 5000, 0.1, 11, ticket_hints()))
    share = ticket_suite().failed_records(noisy, distinct=False).count() / 5000
    assert 0.0 < share < 0.15


def test_not_null_rule_alone(spark):
    df = spark.createDataFrame([(None,), (1,)], "a int")
    assert RuleSuite([R.not_null("a")]).results(df).collect()[0]["failed_count"] == 1
    assert df.where(F.col("a").isNull()).count() == 1


def _schema(spark):
    cols = ("ticket_id string, transaction_id string, transaction_date date, carrier_id string, vessel_id string, "
            "origin_port string, destination_port string, fuel_type string, quantity decimal(18,4), "
            "quantity_unit string, price_per_unit decimal(10,4), total_amount decimal(18,2), currency string, "
            "transaction_status string, loading_date date, discharge_date date, updated_at timestamp")
    return spark.createDataFrame([], cols).schema
