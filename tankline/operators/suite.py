"""Rule suites: evaluate many rules in one pass and report per rule and per suite.

``RuleSuite.annotate`` adds one Boolean flag per rule (row-level rules as
plain expressions, table-level rules through a join). Every report is then
an aggregate or a filter over that one annotated DataFrame, so a suite of R
row-level rules scans its input once, not 1 + 2R times.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tankline.operators.rules import Rule

RESULT_SCHEMA = ("rule_name string, rule_type string, severity string, passed boolean, "
                 "failed_count bigint, total_count bigint, pass_rate double, message string")


def pass_rate(total: Column, failed: Column) -> Column:
    """(total - failed) / total * 100, and 100 for an empty input."""
    return F.when(total == 0, F.lit(100.0)).otherwise(
        (total - failed).cast("double") / total.cast("double") * 100.0)


def may_raise(rule: Rule, df: DataFrame) -> bool:
    """Whether a rule can stop a job: user expressions, and text compared with limits that aren't text."""
    column = rule.params.get("column")
    limits = [rule.params.get("min"), rule.params.get("max"), *rule.params.get("values", [])]
    text = column in df.columns and isinstance(df.schema[column].dataType, StringType)
    return rule.may_raise or (text and any(v is not None and not isinstance(v, str) for v in limits))


def _error_message(exc: Exception) -> str:
    return f"rule could not be evaluated: {exc.__class__.__name__}: {str(exc).splitlines()[0]}"


@dataclass
class Annotated:
    """A DataFrame with one violation flag per rule, plus bookkeeping."""
    df: DataFrame
    flags: list[str]
    rules: list[Rule]
    errors: dict[int, str] = field(default_factory=dict)
    extra_columns: list[str] = field(default_factory=list)
    may_raise: bool = False

    def any_violation(self, rule_filter=None) -> Column:
        cols = [F.col(f) for f, r in zip(self.flags, self.rules) if rule_filter is None or rule_filter(r)]
        if not cols:
            return F.lit(False)
        out = cols[0]
        for c in cols[1:]:
            out = out | c
        return out

    def failed_rule_names(self) -> Column:
        """Array of the names of the rules a row fails, in suite order."""
        return F.array_compact(F.array(*[F.when(F.col(f), F.lit(r.name))
                                         for f, r in zip(self.flags, self.rules)]))

    def original(self) -> DataFrame:
        """The annotated rows without flag or helper columns."""
        return self.df.drop(*self.flags, *self.extra_columns)


class RuleSuite:
    """An ordered set of rules. Flags are keyed by position, so names may repeat."""

    def __init__(self, rules: list[Rule] | None = None, name: str = "suite"):
        self.name = name
        self.rules: list[Rule] = []
        for r in rules or []:
            self.add_rule(r)

    def add_rule(self, rule: Rule) -> "RuleSuite":
        self.rules.append(rule)
        return self

    @property
    def active(self) -> list[Rule]:
        return [r for r in self.rules if r.enabled]

    def annotate(self, df: DataFrame) -> Annotated:
        """Add a Boolean violation flag per enabled rule, without running anything.

        Each row-level rule is resolved against the schema first; a rule that
        cannot be resolved (a missing column, bad SQL) is reported as an error
        and flags every row, and the rest of the suite still runs.
        """
        rules = [r for r in self.active if r.table_check is None]
        flags = [f"__rule_{i}" for i in range(len(rules))]
        errors: dict[int, str] = {}
        row_cols: dict[str, Column] = {}
        before = set(df.columns)
        for i, (rule, flag) in enumerate(zip(rules, flags)):
            if not rule.row_level:
                continue
            try:
                col = rule.violation_column(df)
                df.select(col.alias(flag)).schema  # resolve now, fail here rather than in the job
            except (PySparkException, KeyError, ValueError, TypeError) as exc:
                errors[i] = _error_message(exc)
                col = F.lit(True)
            row_cols[flag] = col
        out = df.withColumns(row_cols) if row_cols else df
        for i, (rule, flag) in enumerate(zip(rules, flags)):
            if rule.row_level:
                continue
            try:
                out = rule.annotate(out, flag)
                out.schema
            except (PySparkException, KeyError, ValueError, TypeError) as exc:
                errors[i] = _error_message(exc)
                out = out.withColumn(flag, F.lit(True))
        extra = [c for c in out.columns if c not in before and c not in flags]
        return Annotated(out, flags, rules, errors, extra, any(may_raise(r, df) for r in rules))

    def counts(self, annotated: Annotated) -> DataFrame:
        """One row: total rows, failed rows per rule and rows failing any rule.

        With rules that may raise, the single pass runs here. If it fails, each
        rule runs alone, and those that fail again are reported as errors and
        flag every row.
        """
        totals = self._totals(annotated)
        if not annotated.may_raise:
            return totals
        try:
            row = totals.first()
        except PySparkException:
            for i, flag in enumerate(annotated.flags):
                try:
                    annotated.df.agg(F.count_if(F.col(flag))).first()
                except PySparkException as exc:
                    annotated.errors[i] = _error_message(exc)
            if not annotated.errors:
                raise
            annotated.df = annotated.df.withColumns({annotated.flags[i]: F.lit(True) for i in annotated.errors})
            row = self._totals(annotated).first()
        return annotated.df.sparkSession.createDataFrame([row], totals.schema)

    @staticmethod
    def _totals(annotated: Annotated) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("total_count")]
        aggs += [F.count_if(F.col(f)).alias(f) for f in annotated.flags]
        aggs.append(F.count_if(annotated.any_violation()).alias("failed_rows"))
        return annotated.df.agg(*aggs)

    def results(self, df: DataFrame, annotated: Annotated | None = None,
                counts: DataFrame | None = None) -> DataFrame:
        """One row per enabled rule: passed, failed_count, total_count, pass_rate, message."""
        annotated = annotated or self.annotate(df)
        counts = counts if counts is not None else self.counts(annotated)
        structs = []
        for i, (rule, flag) in enumerate(zip(annotated.rules, annotated.flags)):
            failed = F.col(flag)
            message = (F.lit(annotated.errors[i]) if i in annotated.errors else
                       F.when(failed > 0, F.format_string(f"%d rows failed {rule.name}", failed)))
            structs.append(F.struct(
                F.lit(rule.name).alias("rule_name"), F.lit(rule.rule_type).alias("rule_type"),
                F.lit(rule.severity).alias("severity"), (failed == 0).alias("passed"),
                failed.cast("bigint").alias("failed_count"),
                F.col("total_count").cast("bigint").alias("total_count"),
                pass_rate(F.col("total_count"), failed).alias("pass_rate"),
                message.cast("string").alias("message"),
                F.lit(i).alias("rule_position")))
        out = counts.select(F.inline(F.array(*structs)))
        table_rows = self._table_check_results(df)
        if table_rows is not None:
            out = out.unionByName(table_rows)
        return out

    def _table_check_results(self, df: DataFrame) -> DataFrame | None:
        """User table-level checks, ``fn(df) -> (passed, failed_df, message)``.

        These run as their own jobs: the suite cannot fuse arbitrary user code.
        A check that raises fails every row and does not stop the suite.
        """
        checks = [(i, r) for i, r in enumerate(self.active) if r.table_check is not None]
        if not checks:
            return None
        spark: SparkSession = df.sparkSession
        n = df.count()
        rows = []
        for pos, rule in checks:
            try:
                passed, failed_df, message = rule.table_check(df)
                failed = failed_df.count() if failed_df is not None else (0 if passed else n)
                passed = bool(passed) and failed == 0 if failed_df is not None else bool(passed)
            except Exception as exc:
                passed, failed, message = False, n, f"rule could not be evaluated: {exc}"
            rate = 100.0 if n == 0 else (n - failed) / n * 100.0
            rows.append((rule.name, rule.rule_type, rule.severity, passed, int(failed), int(n), rate,
                         message, 10_000 + pos))
        return spark.createDataFrame(rows, RESULT_SCHEMA + ", rule_position int")

    @staticmethod
    def summary(results: DataFrame, failed_rows: DataFrame | None = None) -> DataFrame:
        """One row of suite totals and the verdict.

        ``total_failed`` adds per-rule failures (a row failing two rules counts
        twice), so ``overall_pass_rate`` may be negative; ``failed_rows`` and
        ``row_pass_rate`` count each failing row once. The suite fails when a
        rule of severity ``error`` fails or any rule could not be evaluated.
        """
        errored = F.col("message").startswith("rule could not be evaluated")
        agg = results.agg(
            F.count(F.lit(1)).cast("int").alias("total_rules"),
            F.count_if(F.col("passed")).cast("int").alias("passed_rules"),
            F.count_if(~F.col("passed")).cast("int").alias("failed_rules"),
            F.coalesce(F.max("total_count"), F.lit(0)).cast("bigint").alias("total_records"),
            F.coalesce(F.sum("failed_count"), F.lit(0)).cast("bigint").alias("total_failed"),
            F.coalesce(F.bool_and(~((~F.col("passed")) & (F.col("severity") == "error")) & ~errored),
                       F.lit(True)).alias("suite_passed"),
        )
        agg = agg.withColumn("overall_pass_rate", pass_rate(F.col("total_records"), F.col("total_failed")))
        if failed_rows is not None:
            agg = agg.crossJoin(F.broadcast(failed_rows)).withColumn(
                "row_pass_rate", pass_rate(F.col("total_records"), F.col("failed_rows")))
        return agg

    def summary_from_counts(self, annotated: Annotated, counts: DataFrame) -> DataFrame:
        """The one-row summary computed from the counts row itself (no second pass)."""
        flags = annotated.flags
        failed = [F.col(f) for f in flags]
        errors = set(annotated.errors)
        n_rules = len(flags)
        passed_rules = sum(((c == 0).cast("int") for c in failed), F.lit(0))
        total_failed = sum((c.cast("bigint") for c in failed), F.lit(0).cast("bigint"))
        error_ok = F.lit(not errors)
        for rule, c in zip(annotated.rules, failed):
            if rule.severity == "error":
                error_ok = error_ok & (c == 0)
        failed_warnings = sum((((c > 0) & F.lit(r.severity == "warning")).cast("int")
                               for r, c in zip(annotated.rules, failed)), F.lit(0))
        n = F.col("total_count").cast("bigint")
        return counts.select(
            F.lit(n_rules).cast("int").alias("total_rules"), passed_rules.cast("int").alias("passed_rules"),
            (F.lit(n_rules) - passed_rules).cast("int").alias("failed_rules"), n.alias("total_records"),
            total_failed.alias("total_failed"), pass_rate(n, total_failed).alias("overall_pass_rate"),
            F.col("failed_rows").cast("bigint").alias("failed_rows"),
            pass_rate(n, F.col("failed_rows")).alias("row_pass_rate"), error_ok.alias("suite_passed"),
            failed_warnings.cast("int").alias("failed_warnings"))

    def evaluate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(per-rule results, one-row summary) from one annotated input.

        For suites of row-level and join rules both come from the same single
        aggregate; user table-level checks add their own jobs.
        """
        annotated = self.annotate(df)
        counts = self.counts(annotated)
        results = self.results(df, annotated, counts)
        if any(r.table_check is not None for r in self.active):
            failed_rows = counts.select(F.col("failed_rows").cast("bigint"))
            return results, self.summary(results, failed_rows)
        return results, self.summary_from_counts(annotated, counts)

    def _runnable(self, df: DataFrame) -> Annotated:
        """The annotated rows; rules that may raise are tried first, in a pass of their own."""
        annotated = self.annotate(df)
        if annotated.may_raise:
            self.counts(annotated)
        return annotated

    def failed_records(self, df: DataFrame, distinct: bool = True) -> DataFrame:
        """Rows failing at least one rule, at any severity; repeats once if ``distinct``."""
        annotated = self._runnable(df)
        out = annotated.df.where(annotated.any_violation()).drop(*annotated.flags, *annotated.extra_columns)
        return out.distinct() if distinct else out

    def quarantine_split(self, df: DataFrame) -> DataFrame:
        """Every row with ``failed_rules`` (array) and ``is_valid``; filter it for either output."""
        annotated = self._runnable(df)
        return (annotated.df.withColumn("failed_rules", annotated.failed_rule_names())
                .drop(*annotated.flags, *annotated.extra_columns)
                .withColumn("is_valid", F.size("failed_rules") == 0))
