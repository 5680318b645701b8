"""Quality jobs over the processed ticket table: rule results, verdicts, reports.

All rule flags of a suite are computed in one projection over one scan; each
report is an aggregate or a filter of that annotated table.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankline.functions import tickets as T
from tankline.operators import rules as R
from tankline.operators.suite import RuleSuite, pass_rate
from tankline.operators.transform import as_utc
from tankline.plans import DEFAULT_AS_OF, read_table
from tankline.session import scratch_path
from tankline.sources.sinks import write_csv
from tankline.specs import load_spec

RESULT_COLUMNS = ["rule_name", "severity", "passed", "failed_count", "total_count", "pass_rate"]
SINCE_DEFAULT = datetime(2024, 10, 1, tzinfo=timezone.utc)
# Rules that only test presence; accuracy counts the others.
PRESENCE_RULES = ("not_null_ticket_id", "not_null_transaction_id", "not_null_carrier_id",
                  "not_null_vessel_id", "required_fields_present")


def _as_date(as_of: datetime | date) -> date:
    return as_utc(as_of).date() if isinstance(as_of, datetime) else as_of


def ticket_suite(as_of: datetime | date = DEFAULT_AS_OF) -> RuleSuite:
    """The fifteen-rule ticket suite with ``as_of`` as today's date."""
    return RuleSuite(R.ticket_rules(_as_date(as_of)), name="ticket_suite")


def declared_suite(as_of: datetime | date = DEFAULT_AS_OF, spec: dict | None = None,
                   reference_tables: dict | None = None) -> RuleSuite:
    """The suite declared in the quality rules spec (enabled rules only)."""
    spec = spec or load_spec("ticket_quality_rules")
    return RuleSuite(R.rules_from_spec(spec, _as_date(as_of), reference_tables), name="ticket_declared_suite")


def _ordered(results: DataFrame, *extra: str) -> DataFrame:
    return results.orderBy("rule_position").select(*RESULT_COLUMNS, *extra)


# ---------------------------------------------------------------- jobs


def ticket_rule_results(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each rule of the ticket suite: failures and pass rate, from one pass."""
    df = read_table(spark, tables_dir, "ticket_loaded")
    return _ordered(ticket_suite(as_of).results(df))


def ticket_suite_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: rule counts, record and failure totals, both pass rates and the verdict."""
    df = read_table(spark, tables_dir, "ticket_loaded")
    _, summary = ticket_suite(as_of).evaluate(df)
    return summary.select("total_rules", "passed_rules", "failed_rules", "total_records", "total_failed",
                          "overall_pass_rate", "failed_rows", "row_pass_rate", "suite_passed")


def ticket_failed_records(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct ticket rows failing at least one suite rule, all columns unchanged."""
    df = read_table(spark, tables_dir, "ticket_loaded")
    return ticket_suite(as_of).failed_records(df)


def incremental_validation(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           since: datetime = SINCE_DEFAULT) -> DataFrame:
    """The ticket suite over rows updated strictly after ``since``; the filter reaches the scan."""
    df = read_table(spark, tables_dir, "ticket_loaded").where(F.col("updated_at") > F.lit(as_utc(since)))
    return _ordered(ticket_suite(as_of).results(df))


def ticket_declared_suite(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The declared suite: one row per enabled rule, with severity and the suite verdict."""
    df = read_table(spark, tables_dir, "ticket_loaded")
    results = declared_suite(as_of).results(df)
    verdict = F.bool_and(~(~F.col("passed") & (F.col("severity") == "error"))).over(Window.partitionBy())
    return (results.withColumn("suite_passed", verdict).orderBy("rule_position")
            .select("rule_name", "rule_type", "severity", "passed", "failed_count", "total_count",
                    "pass_rate", "suite_passed"))


def expectation_statistics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           suite_name: str = "ticket_expectations") -> DataFrame:
    """Declared suite outcome as evaluated / successful / unsuccessful expectations."""
    df = read_table(spark, tables_dir, "ticket_loaded")
    results = declared_suite(as_of).results(df)
    agg = results.agg(F.count(F.lit(1)).cast("int").alias("evaluated_expectations"),
                      F.count_if("passed").cast("int").alias("successful_expectations"))
    return agg.select(
        F.lit(suite_name).alias("suite_name"),
        (F.col("evaluated_expectations") == F.col("successful_expectations")).alias("success"),
        "evaluated_expectations", "successful_expectations",
        (F.col("evaluated_expectations") - F.col("successful_expectations")).cast("int")
        .alias("unsuccessful_expectations"),
        F.when(F.col("evaluated_expectations") == 0, 100.0).otherwise(
            F.col("successful_expectations") / F.col("evaluated_expectations") * 100.0).alias("success_percent"))


def record_rule_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic suite on generic records: customer present, age in range, status allowed."""
    df = read_table(spark, tables_dir, "record_feed")
    suite = RuleSuite([R.not_null("user_id"), R.value_range("age", 0, 120),
                       R.allowed_values("status", ["active", "inactive", "pending"])], name="record_suite")
    results = suite.results(df)
    verdict = F.bool_and("passed").over(Window.partitionBy())
    return _ordered(results.withColumn("suite_passed", verdict), "suite_passed")


def ticket_quarantine_flags(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Processed rows with the names of the suite rules they fail."""
    df = read_table(spark, tables_dir, "ticket_loaded")
    return ticket_suite(as_of).quarantine_split(df)


def failed_sample(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, limit: int | None = None) -> DataFrame:
    """The first ``limit`` failing rows by key and update time, with the rules they fail.

    The limit comes from the declared reporting spec (1000). Ordering with a
    limit runs as a per-partition top-k followed by one small merge of those
    candidates, so no task sorts the whole table.
    """
    if limit is None:
        limit = int(load_spec("ticket_quality_rules")["reporting"]["max_failed_records_in_report"])
    df = read_table(spark, tables_dir, "ticket_loaded")
    ann = ticket_suite(as_of).annotate(df)
    failing = (ann.df.where(ann.any_violation())
               .withColumn("failed_rules", ann.failed_rule_names())
               .drop(*ann.flags, *ann.extra_columns).distinct())
    order = [F.col(c).asc_nulls_first() for c in ("ticket_id", "transaction_id", "updated_at")]
    return failing.orderBy(*order).limit(limit).select(
        "ticket_id", "transaction_id", "updated_at", "fuel_type", "total_amount", "failed_rules")


def quality_scorecard(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, sla_hours: int = 24) -> DataFrame:
    """Pass rate, error rate, completeness, accuracy and timeliness in one aggregate."""
    df = read_table(spark, tables_dir, "ticket_loaded")
    ann = ticket_suite(as_of).annotate(df)
    n = F.count(F.lit(1))
    non_null_cells = sum((F.count(c) for c in T.REQUIRED_COLUMNS[1:]), F.count(T.REQUIRED_COLUMNS[0]))
    timely = (F.col("etl_timestamp").cast("long") - F.col("updated_at").cast("long")) <= sla_hours * 3600
    agg = ann.df.agg(
        n.alias("n"),
        F.count_if(ann.any_violation()).alias("failed_rows"),
        non_null_cells.alias("non_null_cells"),
        F.count_if(ann.any_violation(lambda r: r.name not in PRESENCE_RULES)).alias("inaccurate_rows"),
        F.count_if(timely).alias("timely_rows"),
        F.max("updated_at").alias("freshest_update"),
    )

    def pct(x):
        return F.when(F.col("n") == 0, 100.0).otherwise(x.cast("double") / F.col("n") * 100.0)

    return agg.select(
        pct(F.col("n") - F.col("failed_rows")).alias("pass_rate"),
        (100.0 - pct(F.col("n") - F.col("failed_rows"))).alias("error_rate"),
        F.when(F.col("n") == 0, 100.0).otherwise(
            F.col("non_null_cells") / (F.col("n") * len(T.REQUIRED_COLUMNS)) * 100.0).alias("completeness"),
        pct(F.col("n") - F.col("inaccurate_rows")).alias("accuracy"),
        pct(F.col("timely_rows")).alias("timeliness"),
        "freshest_update")


def quality_threshold_check(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compare the suite's row pass rate and failed rows with the declared limits.

    With ``alert_on_warning`` set in the spec, a failed warning rule also
    raises the alert; otherwise only the two limits do.
    """
    limits = load_spec("ticket_quality_rules")["quality_thresholds"]
    df = read_table(spark, tables_dir, "ticket_loaded")
    _, summary = ticket_suite(as_of).evaluate(df)
    min_rate, max_failed = float(limits["overall_pass_rate"]), int(limits["max_failed_records"])
    on_warning = F.lit(bool(limits.get("alert_on_warning", False)))
    out = summary.select(
        "row_pass_rate", "failed_rows",
        F.lit(min_rate).alias("min_pass_rate"), F.lit(max_failed).cast("bigint").alias("max_failed_records"),
        (F.col("row_pass_rate") >= min_rate).alias("pass_rate_ok"),
        (F.col("failed_rows") <= max_failed).alias("failed_records_ok"), "failed_warnings")
    alert = ~F.col("pass_rate_ok") | ~F.col("failed_records_ok") | (on_warning & (F.col("failed_warnings") > 0))
    return out.withColumn("alert", alert).drop("failed_warnings")


GRAINS = ("day", "week", "month")


def quality_trend(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, grain: str = "month") -> DataFrame:
    """Pass rate of each rule per period, its change from the previous period and a degradation flag.

    The table is aggregated once per period (one row per period), then
    reshaped to one row per (rule, period); the window only sees those small
    per-rule series.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    df = read_table(spark, tables_dir, "ticket_loaded").where(F.col("transaction_date").isNotNull())
    ann = ticket_suite(as_of).annotate(df)
    period = F.to_date(F.date_trunc(grain, F.col("transaction_date").cast("timestamp_ntz")))
    per_period = ann.df.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("total_count"),
        *[F.count_if(F.col(f)).alias(f) for f in ann.flags])
    rows = per_period.select("period", "total_count", F.inline(F.array(*[
        F.struct(F.lit(r.name).alias("rule_name"), F.lit(i).alias("rule_position"),
                 F.col(f).cast("bigint").alias("failed_count"))
        for i, (r, f) in enumerate(zip(ann.rules, ann.flags))])))
    rows = rows.withColumn("pass_rate", pass_rate(F.col("total_count"), F.col("failed_count")))
    w = Window.partitionBy("rule_position").orderBy("period")
    change = F.col("pass_rate") - F.lag("pass_rate").over(w)
    return rows.withColumn("change", change).select(
        "rule_name", "period", F.col("total_count").cast("bigint"), "failed_count", "pass_rate", "change",
        (F.col("change") < 0).alias("degraded"))


def transaction_id_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row whose transaction_id occurs more than once, repeated NULLs included."""
    df = read_table(spark, tables_dir, "ticket_loaded")
    rule = R.unique("transaction_id")
    out = rule.annotate(df, "__dup")
    return out.where("__dup").select("ticket_id", "transaction_id", "updated_at",
                                     F.col(rule.params["count_column"]).alias("occurrences"))


def carrier_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket rows whose carrier is missing from master data; NULL carriers are orphans."""
    df = read_table(spark, tables_dir, "ticket_loaded")
    master = read_table(spark, tables_dir, "carrier_master")
    rule = R.referential_integrity("carrier_id", master)
    return rule.annotate(df, "__orphan").where("__orphan").select("ticket_id", "transaction_id", "carrier_id")


def custom_rule_suite(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """User rules run beside built-in ones: a row-level SQL rule and a table-level check.

    The row-level rule joins the fused pass; the table-level check (does the
    table hold any rows of every active fuel?) runs as its own small job.
    """
    df = read_table(spark, tables_dir, "ticket_loaded")
    suite = ticket_suite(as_of)
    suite.add_rule(R.custom_rule("usd_not_below_local_amount",
                                 F.expr("total_amount_usd < total_amount"), severity="warning"))

    def every_fuel_present(frame: DataFrame):
        seen = frame.select("fuel_type").where(F.col("fuel_type").isin(T.VALID_FUEL_TYPES)).distinct()
        missing = [r[0] for r in (
            spark.createDataFrame([(f,) for f in T.VALID_FUEL_TYPES], "fuel_type string")
            .join(seen, "fuel_type", "left_anti").collect())]
        return (not missing, None, f"no rows for {missing}" if missing else None)

    suite.add_rule(R.custom_rule("every_fuel_present", every_fuel_present, severity="info"))
    return suite.results(df).orderBy("rule_position").select(*RESULT_COLUMNS, "rule_type", "message")


def ticket_quality_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          run_id: str = "run-20250101", report_dir: str | None = None) -> DataFrame:
    """Write the suite's summary row and rule rows as report tables, keyed by run.

    Both report tables are partitioned by ``run_id`` and written with dynamic
    partition overwrite, so appending a new run adds a partition and rerunning
    a run replaces exactly its own rows. CSV copies go alongside.
    """
    report_dir = report_dir or scratch_path(spark, "quality_report")
    df = read_table(spark, tables_dir, "ticket_loaded")
    suite = ticket_suite(as_of)
    ann = suite.annotate(df)
    counts = suite.counts(ann).collect()[0]  # one row: every rule's failures from a single pass
    n, failed_rows = counts["total_count"], counts["failed_rows"]
    rule_rows = []
    for i, (rule, flag) in enumerate(zip(ann.rules, ann.flags)):
        failed = counts[flag]
        rate = 100.0 if n == 0 else (n - failed) / n * 100.0
        message = ann.errors.get(i) or f"{rule.name}: {failed} of {n} rows failed ({rate:.2f}% pass)"
        rule_rows.append((run_id, rule.name, rule.severity, "PASSED" if failed == 0 else "FAILED", failed, n, rate,
                          message))
    rules_df = spark.createDataFrame(
        rule_rows, "run_id string, rule_name string, severity string, status string, failed_count bigint, "
                   "total_count bigint, pass_rate double, message string")
    total_failed = sum(r[4] for r in rule_rows)
    passed_rules = sum(1 for r in rule_rows if r[3] == "PASSED")
    suite_passed = all(r[3] == "PASSED" or r[2] != "error" for r in rule_rows) and not ann.errors
    summary_df = spark.createDataFrame(
        [(len(rule_rows), passed_rules, len(rule_rows) - passed_rules, n, total_failed,
          100.0 if n == 0 else (n - total_failed) / n * 100.0, failed_rows,
          100.0 if n == 0 else (n - failed_rows) / n * 100.0, suite_passed, as_utc(as_of), run_id)],
        "total_rules int, passed_rules int, failed_rules int, total_records bigint, total_failed bigint, "
        "overall_pass_rate double, failed_rows bigint, row_pass_rate double, suite_passed boolean, "
        "as_of timestamp, run_id string")
    for name, frame in (("summary", summary_df), ("rules", rules_df)):
        (frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(f"{report_dir}/{name}"))
        write_csv(frame, f"{report_dir}/csv/{name}/run_id={run_id}")
    return (spark.read.parquet(f"{report_dir}/rules").where(F.col("run_id") == run_id)
            .select("run_id", "rule_name", "severity", "status", "failed_count", "total_count",
                    "pass_rate", "message"))
