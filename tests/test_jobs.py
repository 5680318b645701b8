"""Jobs without a restatement in SQL, on small rows with results worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tankline.operators.transform import transform
from tankline.plans.ticket_forecast import forecast_pass_rates
from tankline.plans.ticket_io import StagePipeline
from tankline.plans.ticket_load import run_logged_load, standardize_formats
from tankline.plans.ticket_quality import custom_rule_suite, ticket_rule_results
from tankline.session import scratch_path


def test_formats_become_dates_numbers_and_names(spark):
    # Made-up feed text with the usual blemishes.
    rows = [("T1", "L1", "2024-02-03", "$1,250.5", " 3,000 ", "ada  LOVE"), ("T2", "L2", "02/03/2024", "n/a", None, None),
            ("T3", "L3", "bad", "-7", "0.12345", "o")]
    feed = spark.createDataFrame(rows, "ticket_num string, txn_id string, txn_date string, amt string, qty string, cust_name string")
    got = {r["ticket_num"]: tuple(r)[2:] for r in standardize_formats(feed).collect()}
    assert got["T1"] == (date(2024, 2, 3), Decimal("1250.50"), Decimal("3000.0000"), "Ada Love")
    assert got["T2"] == (date(2024, 2, 3), None, None, None)
    assert got["T3"][:2] == (None, Decimal("-7.00")) and got["T3"][3] == "O"


def test_forecast_follows_the_trend_up_to_the_limit(spark):
    days = [(date(2024, 5, 1), 90.0), (date(2024, 5, 2), 93.0), (date(2024, 5, 3), 96.0)]
    out = forecast_pass_rates(spark.createDataFrame(days, "day date, pass_rate double"), horizon=2).orderBy("days_ahead")
    got = [(r["forecast_date"], round(r["forecast_pass_rate"], 6), r["baseline_pass_rate"]) for r in out.collect()]
    assert got == [(date(2024, 5, 4), 99.0, 93.0), (date(2024, 5, 5), 100.0, 93.0)]


def test_stages_run_in_order_and_report_what_they_moved(spark):
    seen = []
    steps = [lambda df: df.where("id > 1"), lambda df: df.withColumn("twice", F.col("id") * 2)]
    report = StagePipeline(lambda: spark.range(5), steps, lambda df: seen.extend(map(tuple, df.collect()))).run()
    assert report == {"status": "success", "rows_extracted": 5, "rows_loaded": 3}
    assert sorted(seen) == [(2, 4), (3, 6), (4, 8)]
    with pytest.raises(TypeError):
        StagePipeline(None, [], print)


def test_user_rules_run_beside_the_built_in_ones(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = custom_rule_suite(spark, tables).collect()
    built_in = [(r["rule_name"], r["failed_count"]) for r in ticket_rule_results(spark, tables).collect()]
    assert [(r["rule_name"], r["failed_count"]) for r in rows[:-2]] == built_in
    below = spark.read.parquet(f"{tables}/ticket_loaded.parquet").where("total_amount_usd < total_amount").count()
    assert (rows[-2]["rule_name"], rows[-2]["failed_count"]) == ("usd_not_below_local_amount", below)
    assert rows[-1]["rule_name"] == "every_fuel_present"


def test_failed_loads_are_logged(spark):
    log = scratch_path(spark, "run-log")
    with pytest.raises(Exception, match="no-such-feed"):
        run_logged_load(spark, scratch_path(spark, "no-such-feed"), scratch_path(spark, "target"), log)
    assert [r["status"] for r in spark.read.parquet(log).collect()] == ["failed"]


def test_a_spec_can_ask_for_keys_of_a_master_table(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n int")
    spec = {"gates": [{"type": "referential_integrity", "check_table": "masters", "foreign_key": "k"}], "audit": False}
    out = transform(rows, spec, datetime(2025, 1, 1), {"masters": spark.createDataFrame([("b",)], "k string")})
    assert [r["n"] for r in out.collect()] == [2]
