"""Each job against an independent DuckDB restatement over the same tables (sf0.01)."""

import pytest

from tankline.plans import (customer_master, merge_sql, monitoring_sql, pipeline_triage, profile_sql, quality_sql, record_load,
                            record_sql, ticket_history, ticket_load, ticket_merge, ticket_monitoring, ticket_profile,
                            ticket_quality, ticket_sql, ticket_value, value_sql)

from .conftest import assert_same_rows

CASES = [
    (ticket_load.fuel_year_summary, ticket_sql.FUEL_YEAR_SUMMARY_SQL),
    (ticket_load.ticket_batch_load, ticket_sql.TICKET_BATCH_SQL),
    (ticket_load.ticket_quarantine, ticket_sql.TICKET_QUARANTINE_SQL),
    (ticket_merge.ticket_master_gate, merge_sql.TICKET_MASTER_GATE_SQL),
    (ticket_merge.ticket_full_refresh, merge_sql.TICKET_FULL_REFRESH_SQL),
    (ticket_merge.ticket_deduplicate, merge_sql.TICKET_DEDUPLICATE_SQL),
    (ticket_merge.ticket_latest_version, merge_sql.TICKET_LATEST_VERSION_SQL),
    (ticket_merge.ticket_change_detection, merge_sql.TICKET_CHANGE_DETECTION_SQL),
    (ticket_merge.ticket_reconcile, merge_sql.TICKET_RECONCILE_SQL),
    (record_load.generic_config_load, record_sql.GENERIC_CONFIG_LOAD_SQL),
    (ticket_quality.record_rule_suite, quality_sql.RECORD_RULE_SUITE_SQL),
    (ticket_quality.ticket_rule_results, quality_sql.TICKET_RULE_RESULTS_SQL),
    (ticket_quality.ticket_suite_summary, quality_sql.TICKET_SUITE_SUMMARY_SQL),
    (ticket_quality.ticket_failed_records, quality_sql.TICKET_FAILED_RECORDS_SQL),
    (ticket_quality.ticket_declared_suite, quality_sql.TICKET_DECLARED_SUITE_SQL),
    (ticket_quality.incremental_validation, quality_sql.INCREMENTAL_VALIDATION_SQL),
    (ticket_quality.expectation_statistics, quality_sql.EXPECTATION_STATISTICS_SQL),
    (ticket_quality.failed_sample, quality_sql.FAILED_SAMPLE_SQL),
    (ticket_quality.quality_scorecard, quality_sql.QUALITY_SCORECARD_SQL),
    (ticket_quality.quality_threshold_check, quality_sql.QUALITY_THRESHOLD_CHECK_SQL),
    (ticket_quality.quality_trend, quality_sql.QUALITY_TREND_SQL),
    (ticket_quality.transaction_id_unique, quality_sql.TRANSACTION_ID_UNIQUE_SQL),
    (ticket_quality.carrier_foreign_key, quality_sql.CARRIER_FOREIGN_KEY_SQL),
    (ticket_profile.profile_nulls, profile_sql.PROFILE_NULLS_SQL),
    (ticket_profile.profile_distinct, profile_sql.PROFILE_DISTINCT_SQL),
    (ticket_profile.profile_numeric, profile_sql.PROFILE_NUMERIC_SQL),
    (ticket_profile.profile_summary, profile_sql.PROFILE_SUMMARY_SQL),
    (ticket_profile.anomaly_zscore, profile_sql.ANOMALY_ZSCORE_SQL),
    (ticket_profile.anomaly_iqr, profile_sql.ANOMALY_IQR_SQL),
    (ticket_profile.anomaly_threshold, profile_sql.ANOMALY_THRESHOLD_SQL),
    (ticket_profile.anomaly_summary, profile_sql.ANOMALY_SUMMARY_SQL),
    (ticket_monitoring.monitor_totals, monitoring_sql.MONITOR_TOTALS_SQL),
    (ticket_monitoring.monitor_breakdowns, monitoring_sql.MONITOR_BREAKDOWNS_SQL),
    (ticket_monitoring.monitor_alerts, monitoring_sql.MONITOR_ALERTS_SQL),
    (ticket_monitoring.daily_summary, monitoring_sql.DAILY_SUMMARY_SQL),
    (ticket_monitoring.carrier_activity, monitoring_sql.CARRIER_ACTIVITY_SQL),
    (ticket_monitoring.port_route_volumes, monitoring_sql.PORT_ROUTE_VOLUMES_SQL),
    (ticket_monitoring.voyage_durations, monitoring_sql.VOYAGE_DURATIONS_SQL),
    (ticket_monitoring.fuel_price_monthly, monitoring_sql.FUEL_PRICE_MONTHLY_SQL),
    (ticket_monitoring.late_arrival_report, monitoring_sql.LATE_ARRIVAL_REPORT_SQL),
    (ticket_value.ticket_usd_revaluation, value_sql.TICKET_USD_REVALUATION_SQL),
    (ticket_value.ticket_value_mart, value_sql.TICKET_VALUE_MART_SQL),
    (ticket_history.ticket_history_merge, value_sql.TICKET_HISTORY_MERGE_SQL),
    (ticket_monitoring.feed_drift_report, value_sql.FEED_DRIFT_REPORT_SQL),
    (ticket_monitoring.carrier_volume_anomalies, value_sql.CARRIER_VOLUME_ANOMALIES_SQL),
    (customer_master.customer_master_build, value_sql.CUSTOMER_MASTER_BUILD_SQL),
    (pipeline_triage.classify_failures, pipeline_triage.CLASSIFY_FAILURES_SQL),
    (pipeline_triage.top_root_causes, pipeline_triage.TOP_ROOT_CAUSES_SQL),
    (pipeline_triage.run_success_rates, pipeline_triage.RUN_SUCCESS_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_restatement(spark, sf, duck, job, sql):
    df = job(spark, sf)
    assert_same_rows(df, duck, sql)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_approx_distinct_within_tolerance(spark, sf, duck):
    approx = {r["column_name"]: r["distinct_count"] for r in ticket_profile.profile_distinct_approx(spark, sf).collect()}
    exact = dict(duck.execute(f"SELECT column_name, distinct_count FROM ({profile_sql.PROFILE_DISTINCT_SQL})").fetchall())
    for col, n in exact.items():
        if n <= 100:
            assert approx[col] == n, col
        else:
            assert abs(approx[col] - n) <= 0.15 * n, col


def test_approx_iqr_keeps_clear_outliers(spark, sf, duck):
    got = {(r["column_name"], r["ticket_id"], r["transaction_id"], r["value"])
           for r in ticket_profile.anomaly_iqr_approx(spark, sf).collect()}
    exact = duck.execute(f"SELECT column_name, ticket_id, transaction_id, value, lower_bound, upper_bound "
                         f"FROM ({profile_sql.ANOMALY_IQR_SQL})").fetchall()
    for c, t, x, v, lo, hi in exact:
        span = hi - lo
        if v > hi + 0.05 * span or v < lo - 0.05 * span:
            assert (c, t, x, v) in got


def test_usd_quantiles_rank_tolerance(spark, sf, duck):
    got = {r["fuel_type"]: r for r in ticket_monitoring.usd_amount_quantiles(spark, sf).collect()}
    for fuel, in duck.execute("SELECT DISTINCT fuel_type FROM ticket_loaded WHERE fuel_type IS NOT NULL "
                              "AND total_amount_usd IS NOT NULL").fetchall():
        vals = sorted(v for (v,) in duck.execute(
            "SELECT total_amount_usd::DOUBLE FROM ticket_loaded WHERE fuel_type = ? AND total_amount_usd IS NOT NULL",
            [fuel]).fetchall())
        n = len(vals)
        row = got[fuel]
        assert row["lines"] == n and row["p50"] <= row["p90"] <= row["p99"]
        import bisect
        import math
        for q, key in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = math.ceil(q * n)
            lo, hi = bisect.bisect_left(vals, row[key]) + 1, bisect.bisect_right(vals, row[key])
            assert lo - 0.01 * n - 1 <= rank <= hi + 0.01 * n + 1


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "ticket_batch_load", "ticket_full_refresh", "ticket_latest_version", "ticket_change_detection",
    "ticket_deduplicate", "ticket_rule_results", "ticket_suite_summary", "transaction_id_unique",
    "ticket_usd_revaluation", "ticket_value_mart", "ticket_history_merge", "feed_drift_report",
    "carrier_volume_anomalies", "customer_master_build", "profile_distinct", "monitor_breakdowns", "classify_failures", "generic_config_load"}]


@pytest.fixture(scope="module")
def odd_duck(data_dir):
    import duckdb

    from .conftest import TABLES

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/odd/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_on_odd_rows(spark, data_dir, odd_duck, job, sql):
    """Tables with NULLs, repeated rows and repeated keys everywhere."""
    assert_same_rows(job(spark, f"{data_dir}/odd"), odd_duck, sql)
