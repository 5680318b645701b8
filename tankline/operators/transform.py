"""Spec-driven column transforms: rename, cast, replace, default, derive, clean, audit.

A transform spec is a mapping with the keys ``rename`` (or ``column_mappings``),
``steps`` (or ``transformations``), ``clean_whitespace``, ``gates`` (or
``data_quality_rules``) and ``audit``. The chain runs in a fixed order: rename,
steps, whitespace cleaning, gates, audit columns. Every step is a built-in
Spark expression, so the whole chain compiles into one scan-project-filter
stage with no Python in the data path.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone
from decimal import Decimal
from typing import Any, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tankline.functions.parsing import cast_step
from tankline.functions.text import clean_whitespace

STEP_TYPES = ("cast", "replace", "default_value", "custom_expr", "usd_amount")


class SpecError(ValueError):
    """A spec names an unknown step, gate or option."""


def as_utc(ts: datetime) -> datetime:
    """A timezone-aware UTC datetime; naive values are taken as UTC."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def batch_id(as_of: datetime) -> str:
    """Batch identifier of a run: its UTC start time as ``yyyyMMddHHmmss``."""
    return as_utc(as_of).strftime("%Y%m%d%H%M%S")


def rename_columns(df: DataFrame, mappings: dict[str, str]) -> DataFrame:
    """Rename in mapping order, so renames chain; names not present are skipped."""
    names = list(df.columns)
    for old, new in mappings.items():
        names = [new if n == old else n for n in names]
    return df.toDF(*names) if names != df.columns else df


def compose_replacements(pairs: Iterable[tuple[Any, Any]]) -> dict[Any, Any]:
    """Fold consecutive whole-value replacements into one mapping.

    Steps cascade: replacing a by b and then b by c maps both a and b to c.
    A NULL old value never matches and is ignored.
    """
    mapping: dict[Any, Any] = {}
    for old, new in pairs:
        if old is None:
            continue
        for k, v in list(mapping.items()):
            if v == old:
                mapping[k] = new
        if old not in mapping:
            mapping[old] = new
    return mapping


def replace_values(c: Column, mapping: dict[Any, Any]) -> Column:
    """One CASE expression replacing whole values; other values pass through."""
    if not mapping:
        return c
    expr = None
    for old, new in mapping.items():
        expr = (F if expr is None else expr).when(c == F.lit(old), F.lit(new))
    return expr.otherwise(c)


def typed_literal(value: Any) -> Column:
    """A literal that compares exactly with decimal and integer columns."""
    if isinstance(value, bool) or value is None:
        return F.lit(value)
    if isinstance(value, int):
        return F.lit(value)
    if isinstance(value, (float, Decimal)):
        return F.lit(Decimal(str(value)))
    return F.lit(value)


def _step_pairs(step: dict) -> list[tuple[Any, Any]]:
    if "mapping" in step:
        return list(step["mapping"].items())
    return [(step.get("old_value"), step.get("new_value"))]


def _references(expression: str, names: set[str]) -> bool:
    return any(re.search(rf"(?<![\w.]){re.escape(n)}(?!\w)", expression) for n in names)


def add_usd_amount(df: DataFrame, step: dict, reference_tables: dict | None) -> DataFrame:
    """A ``usd_amount`` step: the amount times the rate that ``rate_table`` has for the row's currency and date.

    The currency counts as it will be loaded, with its white space cleaned.
    """
    from tankline.operators.rates import with_usd_rate

    rates = (reference_tables or {}).get(step["rate_table"])
    if rates is None:
        raise SpecError(f"rate table {step['rate_table']!r} not supplied")
    df = df.withColumn("__code", clean_whitespace(F.col(step.get("currency", "currency"))))
    df = with_usd_rate(df, rates, "__code", step.get("date", "transaction_date"), "__rate")
    usd = F.round(F.col(step.get("amount", "total_amount")) * F.col("__rate"), 4).try_cast("decimal(22,4)")
    return df.withColumn(step["column"], usd).drop("__rate", "__code")


def apply_steps(df: DataFrame, steps: list[dict], reference_tables: dict | None = None) -> DataFrame:
    """Apply cast, replace, default_value, custom_expr and usd_amount steps in order.

    Independent consecutive steps are applied in one ``withColumns`` call;
    consecutive replacements on one column become one CASE expression, so a
    long code table never nests CASE inside CASE.
    """
    pending: dict[str, Column] = {}

    def flush() -> None:
        nonlocal df
        if pending:
            df = df.withColumns(dict(pending))
            pending.clear()

    i = 0
    while i < len(steps):
        step = steps[i]
        kind = step.get("type")
        if kind not in STEP_TYPES:
            raise SpecError(f"unknown transform step type: {kind!r}")
        column = step["column"]
        if kind == "replace":
            pairs = _step_pairs(step)
            while (i + 1 < len(steps) and steps[i + 1].get("type") == "replace"
                   and steps[i + 1]["column"] == column):
                i += 1
                pairs += _step_pairs(steps[i])
            if column in pending:
                flush()
            if column in df.columns:
                pending[column] = replace_values(F.col(column), compose_replacements(pairs))
        elif kind == "cast":
            if column in pending:
                flush()
            if column in df.columns:
                pending[column] = cast_step(F.col(column), step["target_type"])
        elif kind == "default_value":
            if column in pending:
                flush()
            if column in df.columns:
                dtype = df.schema[column].dataType.simpleString()
                default = F.lit(step["default"]).cast("string").try_cast(dtype)
                pending[column] = F.coalesce(F.col(column), default)
        elif kind == "usd_amount":
            flush()
            df = add_usd_amount(df, step, reference_tables)
        else:
            expression = step["expression"]
            if column in pending or _references(expression, set(pending)):
                flush()
            pending[column] = F.expr(expression)
        i += 1
    flush()
    return df


def clean_string_columns(df: DataFrame) -> DataFrame:
    """Trim and collapse whitespace in every top-level string column."""
    cols = {f.name: clean_whitespace(F.col(f.name)) for f in df.schema.fields
            if isinstance(f.dataType, StringType)}
    return df.withColumns(cols) if cols else df


def add_audit_columns(df: DataFrame, as_of: datetime) -> DataFrame:
    """Stamp every row with the run's time and batch identifier."""
    return df.withColumns({
        "etl_timestamp": F.lit(as_utc(as_of)),
        "etl_batch_id": F.lit(batch_id(as_of)),
    })


def standardize(df: DataFrame, spec: dict, reference_tables: dict | None = None) -> DataFrame:
    """Rename, steps and whitespace cleaning: everything before the gates."""
    df = rename_columns(df, spec.get("rename") or spec.get("column_mappings") or {})
    df = apply_steps(df, spec.get("steps") or spec.get("transformations") or [], reference_tables)
    if spec.get("clean_whitespace", True):
        df = clean_string_columns(df)
    return df


def transform(df: DataFrame, spec: dict, as_of: datetime, reference_tables: dict | None = None) -> DataFrame:
    """The full chain: standardize, keep rows passing every gate, add audit columns.

    ``reference_tables`` holds the tables that the spec names: master data of
    foreign-key gates and rates of ``usd_amount`` steps.
    """
    from tankline.operators.gates import apply_gates

    df = standardize(df, spec, reference_tables)
    df = apply_gates(df, gates_of(spec), reference_tables)
    if spec.get("audit", True):
        df = add_audit_columns(df, as_of)
    return df


def gates_of(spec: dict) -> list[dict]:
    return list(spec.get("gates") or spec.get("data_quality_rules") or [])


STANDARDIZE_KINDS = ("date", "currency", "name")


def standardize_formats(df: DataFrame, column: str, kind: str, formats: list[str] | None = None,
                        precision: int = 18, scale: int = 2, output: str | None = None) -> DataFrame:
    """Normalise one column: mixed date layouts, currency-formatted amounts, or name case.

    ``date`` tries each layout in ``formats`` (first whole-value match wins);
    ``currency`` strips white space, '$' and ',' and reads DECIMAL(precision,
    scale); ``name`` collapses any white space and title-cases each word.
    """
    from tankline.functions.parsing import parse_date_formats, parse_money
    from tankline.functions.text import squeeze_all_space, title_case

    c = F.col(column)
    if kind == "date":
        out = parse_date_formats(c, formats)
    elif kind == "currency":
        out = parse_money(c, precision, scale)
    elif kind == "name":
        out = title_case(squeeze_all_space(c))
    else:
        raise SpecError(f"unknown standardisation kind {kind!r}")
    return df.withColumn(output or column, out)
