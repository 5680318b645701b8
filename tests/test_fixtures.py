"""Small hand-built inputs: rule semantics, spec handling, merges and plan shape."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tankline.operators import merge as M
from tankline.operators import rules as R
from tankline.operators.anomaly import zscore_outliers
from tankline.operators.profile import null_profile, numeric_profile
from tankline.operators.suite import RuleSuite
from tankline.operators.transform import SpecError, apply_steps, compose_replacements, rename_columns
from tankline.plans.ticket_quality import ticket_suite
from tankline.sources.files import scan

AS_OF = date(2025, 1, 1)


def test_basic_suite_counts(spark):
    df = spark.createDataFrame(
        [("k1", "Ines", 12, "open"), ("k2", None, 60, "closed"), ("k3", "Oskar", 61, "open"), ("k4", None, 0, "held"),
         ("k5", "Mirek", None, "OPEN"), ("k6", "Tova", 7, None), ("k7", "Juno", 33, ""), ("k8", "Pell", 5, "closed")],
        "ref string, owner string, hours int, state string")
    suite = RuleSuite([R.not_null("owner"), R.value_range("hours", 0, 60), R.allowed_values("state", ["open", "closed"])])
    results, summary = suite.evaluate(df)
    got = {r["rule_name"]: r["failed_count"] for r in results.collect()}
    assert got == {"not_null_owner": 2, "value_range_hours": 1, "allowed_values_state": 3}
    s = summary.collect()[0]
    assert s["total_failed"] == 6 and s["overall_pass_rate"] == 25.0 and not s["suite_passed"]


def _tickets(spark):
    """Six made-up ticket lines; the first and the last break no rule."""
    rows = [
        ("2024-05-02", "Marine Gas Oil", "320", "Metric Tons", "610.40", "195328.00", "Delivered", "PEXO", "KVL", "2024-05-09"),
        ("2024-05-06", "Peat", "14", "Pounds", "3.00", "42.00", "Lost", "kvl", "DORNA", "2024-05-06"),
        ("2024-06-11", "Gasoline", "900", "Liters", "1.10", "990.02", "Completed", "OST", "PEXO", "2024-06-10"),
        ("2024-07-01", "Bunker Fuel", "70", "Barrels", None, "77.00", "Pending", "QX", "OST", "2024-07-03"),
        ("2025-01-02", "Diesel", "55", "Gallons", "4.00", "220.00", "Pending", "OST", "KVL", "2025-01-04"),
        ("2024-08-15", "Crude Oil", "40000", "Barrels", "71.25", "2850000.00", "In Transit", "KVL", "OST", "2024-09-01"),
    ]
    number = lambda s: None if s is None else Decimal(s)
    out = [(f"T{n}", f"L{n}", date.fromisoformat(day), "CAR", "VSL", fuel, number(quantity), unit, number(price),
            number(total), "EUR", status, origin, to, date.fromisoformat(day), date.fromisoformat(discharged))
           for n, (day, fuel, quantity, unit, price, total, status, origin, to, discharged) in enumerate(rows, 1)]
    schema = ("ticket_id string, transaction_id string, transaction_date date, carrier_id string, vessel_id string, "
              "fuel_type string, quantity decimal(18,4), quantity_unit string, price_per_unit decimal(10,4), "
              "total_amount decimal(18,2), currency string, transaction_status string, origin_port string, "
              "destination_port string, loading_date date, discharge_date date")
    return spark.createDataFrame(out, schema)


def test_ticket_suite_names_the_rules_each_line_breaks(spark):
    df = _tickets(spark)
    suite = ticket_suite(AS_OF)
    ann = suite.annotate(df)
    failing = {r["ticket_id"]: set(r["f"]) for r in ann.df.select("ticket_id", ann.failed_rule_names().alias("f")).collect()}
    assert failing == {"T1": set(), "T2": {"valid_fuel_type", "valid_transaction_status"},
                       "T3": {"quantity_price_consistency", "discharge_after_loading"},
                       "T4": {"port_code_format", "required_fields_present"},
                       "T5": {"transaction_date_not_future"}, "T6": set()}
    _, summary = suite.evaluate(df)
    s = summary.collect()[0]
    assert s["total_failed"] == 7 and round(s["overall_pass_rate"], 2) == -16.67
    assert s["failed_rows"] == 4 and round(s["row_pass_rate"], 2) == 33.33


def test_zscore_threshold_two(spark):
    out = zscore_outliers(_tickets(spark), ["quantity", "total_amount"], ["ticket_id"], 2.0).collect()
    assert sorted((r["column_name"], r["ticket_id"]) for r in out) == [("quantity", "T6"), ("total_amount", "T6")]


def test_rule_that_fails_on_some_rows_fails_every_row_not_the_suite(spark):
    df = spark.createDataFrame([("1", 1), ("x", None), ("3", 2)], "s string, n int")  # x is no number on purpose
    suite = RuleSuite([R.not_null("n"), R.custom_rule("bad_cast", F.expr("cast(s as int) > 1")), R.value_range("s", 0, 9)])
    results, summary = suite.evaluate(df)
    got = {r["rule_name"]: (r["failed_count"], r["message"]) for r in results.collect()}
    assert got["not_null_n"][0] == 1
    for name in ("bad_cast", "value_range_s"):
        assert got[name][0] == 3 and got[name][1].startswith("rule could not be evaluated")
    assert not summary.first()["suite_passed"]
    assert suite.failed_records(df).count() == 3


def test_unevaluable_rule_fails_every_row_not_the_suite(spark):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    suite = RuleSuite([R.not_null("a"), R.Rule("bad", F.expr("no_such_column > 1"))])
    rows = {r["rule_name"]: r for r in suite.results(df).collect()}
    assert rows["not_null_a"]["failed_count"] == 0
    assert rows["bad"]["failed_count"] == 2 and rows["bad"]["message"].startswith("rule could not be evaluated")


def test_unique_flags_repeated_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    out = R.unique("k").annotate(df, "f").where("f").count()
    assert out == 4


def test_not_null_counts_nan_only_for_floats(spark):
    df = spark.createDataFrame([(float("nan"), "x"), (1.0, None)], "v double, s string")
    prof = {r["column_name"]: r["null_count"] for r in null_profile(df).collect()}
    assert prof == {"v": 1, "s": 1}
    stats = numeric_profile(df).collect()[0]
    assert stats["mean"] == 1.0 and stats["stddev"] is None


def test_replace_steps_cascade_into_one_case():
    assert compose_replacements([("a", "b"), ("b", "c"), (None, "x")]) == {"a": "c", "b": "c"}


def test_rename_chains_and_skips_missing(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "x", "x": "y", "zz": "q"}).columns == ["y", "b"]


def test_unknown_step_raises(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(SpecError):
        apply_steps(df, [{"type": "explode", "column": "a"}])


def test_default_value_keeps_column_type(spark):
    df = spark.createDataFrame([(None,), (Decimal("2.50"),)], "t decimal(18,2)")
    out = apply_steps(df, [{"type": "default_value", "column": "t", "default": "0.00"}])
    assert out.schema["t"].dataType.simpleString() == "decimal(18,2)"
    assert sorted(r[0] for r in out.collect()) == [Decimal("0.00"), Decimal("2.50")]


def test_partition_filter_is_typed_and_pruned(spark, sf):
    df = scan(spark, f"{sf}/record_feed.parquet", partition_filter={"year": 2024, "month": "01", "day": None})
    assert df.where("month <> 1 OR year <> 2024").count() == 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "month" in plan


def test_unknown_format_raises(spark, sf):
    with pytest.raises(ValueError):
        scan(spark, sf, "avro")


def test_upsert_is_null_safe_and_idempotent(spark):
    target = spark.createDataFrame([(1, None, "old"), (2, "x", "keep")], "k1 int, k2 string, v string")
    batch = spark.createDataFrame([(1, None, "new")], "k1 int, k2 string, v string")
    once = M.upsert(target, batch, ["k1", "k2"])
    twice = M.upsert(once, batch, ["k1", "k2"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert sorted(r["v"] for r in once.collect()) == ["keep", "new"]


def test_latest_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", datetime(2024, 1, 1), 2), (None, None, 3)],
                               "k string, ts timestamp, v int")
    got = {r["k"]: r["v"] for r in M.latest_per_key(df, ["k"], "ts").collect()}
    assert got == {"a": 2, None: 3}


def test_detect_changes_labels(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d")], "k int, v string")
    got = {r["k"]: r["change_type"] for r in M.detect_changes(old, new, ["k"], ["v"]).collect()}
    assert got == {1: "unchanged", 2: "updated", 3: "deleted", 4: "inserted"}


def test_row_local_suite_scans_once(spark, sf):
    df = spark.read.parquet(f"{sf}/ticket_loaded.parquet")
    results = ticket_suite(AS_OF).results(df)
    plan = results._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _scan_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_mark_filter_reaches_the_scan(spark, sf):
    from tankline.plans.ticket_quality import incremental_validation

    scans = _scan_nodes(incremental_validation(spark, sf))
    assert scans and all("PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in s for s in scans)


def test_landing_filter_reaches_the_scan(spark, sf):
    from tankline.plans import table_path
    from tankline.sources.files import scan_spec
    from tankline.specs import load_spec

    df = scan_spec(spark, table_path(sf, "record_feed"), load_spec("record_pipeline")["extract"])
    scans = _scan_nodes(df)
    assert any("EqualTo(year,2024)" in s and "EqualTo(month,1)" in s for s in scans)


def test_scan_reads_only_needed_columns(spark, sf):
    from tankline.plans.ticket_monitoring import monitor_totals

    scans = _scan_nodes(monitor_totals(spark, sf))
    assert scans
    for s in scans:
        read_schema = s[s.index("ReadSchema:"):]
        assert "carrier_id" in read_schema and "contract_number" not in read_schema and "etl_batch_id" not in read_schema


def test_quality_report_rerun_replaces_its_run(spark, sf):
    from tankline.plans.ticket_quality import ticket_quality_report, ticket_rule_results
    from tankline.session import scratch_path

    where = scratch_path(spark, "report")
    first = ticket_quality_report(spark, sf, run_id="r1", report_dir=where).collect()
    ticket_quality_report(spark, sf, run_id="r2", report_dir=where)
    ticket_quality_report(spark, sf, run_id="r1", report_dir=where)
    rules = spark.read.parquet(f"{where}/rules")
    assert rules.count() == 30 and spark.read.parquet(f"{where}/summary").count() == 2
    expected = {r["rule_name"]: r["failed_count"] for r in ticket_rule_results(spark, sf).collect()}
    assert {r["rule_name"]: r["failed_count"] for r in first} == expected
    assert spark.read.option("header", "true").csv(f"{where}/csv/rules/run_id=r1").count() == 15
