"""Validation rules as data: a name, a severity and a *violation* predicate.

A row-level rule is a Boolean Column (or a function of the DataFrame giving
one) that is TRUE on violating rows; a NULL violation counts as a pass. A
table-level rule adds its flag column with a join. Because rules are
expressions rather than actions, a whole suite is evaluated in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from typing import Any, Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tankline.functions import tickets as T
from tankline.operators.transform import SpecError, typed_literal

SEVERITIES = ("error", "warning", "info")

# (df) -> Column, flagging violating rows
ViolationFn = Callable[[DataFrame], Column]
# (df, flag_name) -> df with a Boolean flag column added
AnnotateFn = Callable[[DataFrame, str], DataFrame]
# (df) -> (passed, failed rows or None, message)
TableCheckFn = Callable[[DataFrame], tuple]


@dataclass
class Rule:
    name: str
    violation: ViolationFn | Column | None = None
    severity: str = "error"
    enabled: bool = True
    description: str = ""
    rule_type: str = "custom"
    annotate: AnnotateFn | None = None
    table_check: TableCheckFn | None = None
    params: dict = field(default_factory=dict)
    may_raise: bool = False  # whether some values can stop the evaluation, as a user's cast or division can

    def __post_init__(self) -> None:
        self.may_raise |= self.rule_type == "custom"
        if self.severity not in SEVERITIES:
            raise SpecError(f"unknown severity {self.severity!r} for rule {self.name!r}")
        if sum(x is not None for x in (self.violation, self.annotate, self.table_check)) != 1:
            raise SpecError(f"rule {self.name!r} needs exactly one of violation, annotate, table_check")

    @property
    def row_level(self) -> bool:
        return self.violation is not None

    def violation_column(self, df: DataFrame) -> Column:
        v = self.violation(df) if callable(self.violation) else self.violation
        return F.coalesce(v, F.lit(False))


# ----------------------------------------------------------------- generic factories


def not_null(column: str, severity: str = "error", name: str | None = None) -> Rule:
    """NULL, and NaN in float and double columns."""
    def v(df: DataFrame) -> Column:
        c = F.col(column)
        if isinstance(df.schema[column].dataType, (FloatType, DoubleType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    return Rule(name or f"not_null_{column}", v, severity, rule_type="not_null",
                description=f"{column} must not be null", params={"column": column})


def value_range(column: str, min_val: Any = None, max_val: Any = None, severity: str = "error",
                name: str | None = None) -> Rule:
    """Values outside inclusive bounds; NULL passes; no bounds flags nothing."""
    c = F.col(column)
    v = F.lit(False)
    if min_val is not None:
        v = v | (c < typed_literal(min_val))
    if max_val is not None:
        v = v | (c > typed_literal(max_val))
    return Rule(name or f"value_range_{column}", v, severity, rule_type="value_range",
                description=f"{column} must be within [{min_val}, {max_val}]",
                params={"column": column, "min": min_val, "max": max_val})


def allowed_values(column: str, values: list, severity: str = "error", name: str | None = None) -> Rule:
    """Values not in the list; NULL passes; comparison is exact."""
    return Rule(name or f"allowed_values_{column}", ~F.col(column).isin(list(values)), severity,
                rule_type="allowed_values", description=f"{column} must be one of {list(values)}",
                params={"column": column, "values": list(values)})


def regex_match(column: str, pattern: str, severity: str = "error", name: str | None = None) -> Rule:
    """Values whose first match of ``pattern`` is absent or empty; NULL passes."""
    v = F.regexp_extract(F.col(column), pattern, 0) == ""
    return Rule(name or f"regex_match_{column}", v, severity, rule_type="regex_match",
                description=f"{column} must match {pattern}", params={"column": column, "pattern": pattern})


def calculated_field_consistency(column: str, formula: str, tolerance: Any = Decimal("0.01"),
                                 severity: str = "error", name: str | None = None) -> Rule:
    """Rows whose value differs from a SQL formula by more than the tolerance."""
    v = F.abs(F.col(column) - F.expr(formula)) > typed_literal(tolerance)
    return Rule(name or f"calculated_field_{column}", v, severity, rule_type="calculated_field",
                description=f"{column} must equal {formula} within {tolerance}",
                params={"column": column, "formula": formula, "tolerance": tolerance})


def _date_literal(value: Any, as_of: date | None) -> Column | None:
    if value is None:
        return None
    if isinstance(value, str) and value.strip().upper() in ("CURRENT_DATE", "TODAY"):
        return F.lit(as_of) if as_of is not None else F.current_date()
    if isinstance(value, datetime):
        return F.lit(value.date())
    if isinstance(value, date):
        return F.lit(value)
    return F.lit(str(value)).cast("date")


def date_range_valid(column: str, min_date: Any = None, max_date: Any = None, as_of: date | None = None,
                     severity: str = "error", name: str | None = None) -> Rule:
    """Dates outside inclusive bounds, ignoring time of day. ``CURRENT_DATE`` means ``as_of``."""
    d = F.col(column).try_cast("date")
    v = F.lit(False)
    lo, hi = _date_literal(min_date, as_of), _date_literal(max_date, as_of)
    if lo is not None:
        v = v | (d < lo)
    if hi is not None:
        v = v | (d > hi)
    return Rule(name or f"date_range_{column}", v, severity, rule_type="date_range",
                description=f"{column} must be within [{min_date}, {max_date}]",
                params={"column": column, "min": min_date, "max": max_date})


_OPS = {">=": lambda a, b: a >= b, ">": lambda a, b: a > b, "<=": lambda a, b: a <= b,
        "<": lambda a, b: a < b, "==": lambda a, b: a == b, "=": lambda a, b: a == b,
        "!=": lambda a, b: a != b}


def date_comparison(column1: str, column2: str, operator: str = ">=", severity: str = "error",
                    name: str | None = None) -> Rule:
    """Rows where ``column1 <op> column2`` is false; NULL on either side passes."""
    if operator not in _OPS:
        raise SpecError(f"unknown comparison operator {operator!r}")
    v = ~_OPS[operator](F.col(column1).try_cast("date"), F.col(column2).try_cast("date"))
    return Rule(name or f"date_comparison_{column1}", v, severity, rule_type="date_comparison",
                description=f"{column1} {operator} {column2}",
                params={"column1": column1, "column2": column2, "operator": operator})


def unique(column: str, severity: str = "error", name: str | None = None) -> Rule:
    """Every row of a repeated value, repeated NULLs included.

    Counts per value are aggregated (with map-side partial counts, so a hot
    value does not overload one task) and only the repeated values are joined
    back, null-safely; adaptive execution splits a skewed join partition.
    """
    flag_count = f"__occurrences_{column}"

    def annotate(df: DataFrame, flag: str) -> DataFrame:
        counts = (df.groupBy(F.col(column).alias("__u_value"))
                    .agg(F.count(F.lit(1)).alias(flag_count))
                    .where(F.col(flag_count) > 1))
        joined = df.join(counts, df[column].eqNullSafe(counts["__u_value"]), "left")
        return joined.drop("__u_value").withColumn(flag, F.col(flag_count).isNotNull())

    return Rule(name or f"unique_{column}", severity=severity, annotate=annotate, rule_type="unique",
                description=f"{column} must be unique", params={"column": column, "count_column": flag_count})


def referential_integrity(foreign_key: str, reference_df: DataFrame, reference_key: str | None = None,
                          severity: str = "error", name: str | None = None) -> Rule:
    """Rows whose key is absent from the reference data; NULL keys are orphans."""
    reference_key = reference_key or foreign_key

    def annotate(df: DataFrame, flag: str) -> DataFrame:
        keys = (reference_df.select(F.col(reference_key).alias("__ri_key"))
                .where(F.col("__ri_key").isNotNull()).distinct()
                .withColumn("__ri_hit", F.lit(True)))
        joined = df.join(keys, df[foreign_key] == keys["__ri_key"], "left")
        return joined.drop("__ri_key").withColumn(flag, F.col("__ri_hit").isNull()).drop("__ri_hit")

    return Rule(name or f"referential_integrity_{foreign_key}", severity=severity, annotate=annotate,
                rule_type="referential_integrity", description=f"{foreign_key} must exist in reference data",
                params={"column": foreign_key})


def custom_rule(name: str, validator: TableCheckFn | ViolationFn | Column, severity: str = "error",
                description: str = "", row_level: bool | None = None) -> Rule:
    """A user rule: a violation Column/function, or ``fn(df) -> (passed, failed_df, message)``."""
    if isinstance(validator, Column) or row_level:
        return Rule(name, validator, severity, description=description, rule_type="custom")
    return Rule(name, severity=severity, table_check=validator, description=description, rule_type="custom")


# ----------------------------------------------------------------- ticket presets


def ticket_port_format(name: str = "port_code_format") -> Rule:
    """Either port NULL, or not three to five letters after upper-casing."""
    def bad(c: Column) -> Column:
        return c.isNull() | ~F.upper(c).rlike(T.PORT_PATTERN)
    return Rule(name, bad(F.col("origin_port")) | bad(F.col("destination_port")),
                rule_type="port_format", description="ports must be 3-5 letters")


def ticket_discharge_order(name: str = "discharge_after_loading") -> Rule:
    """Both dates present and discharge on an earlier day than loading."""
    v = F.col("discharge_date").try_cast("date") < F.col("loading_date").try_cast("date")
    return Rule(name, v, rule_type="date_comparison", description="discharge must not precede loading")


def ticket_not_future(as_of: date, name: str = "transaction_date_not_future") -> Rule:
    """Transaction date after the run date."""
    return Rule(name, F.col("transaction_date").try_cast("date") > F.lit(as_of), rule_type="date_range",
                description="transaction date must not be in the future")


def ticket_required_fields(name: str = "required_fields_present") -> Rule:
    """Any of the twelve required columns NULL."""
    v = F.lit(False)
    for c in T.REQUIRED_COLUMNS:
        v = v | F.col(c).isNull()
    return Rule(name, v, rule_type="required_fields", description="required fields must be present")


def ticket_rules(as_of: date) -> list[Rule]:
    """The fifteen-rule ticket suite, in reporting order."""
    return [
        not_null("ticket_id"),
        not_null("transaction_id"),
        not_null("carrier_id"),
        not_null("vessel_id"),
        allowed_values("fuel_type", T.VALID_FUEL_TYPES, name="valid_fuel_type"),
        value_range("quantity", *T.QUANTITY_RANGE, name="quantity_range"),
        value_range("price_per_unit", *T.PRICE_RANGE, name="price_per_unit_range"),
        calculated_field_consistency("total_amount", "quantity * price_per_unit", Decimal("0.01"),
                                     name="quantity_price_consistency"),
        allowed_values("quantity_unit", T.VALID_QUANTITY_UNITS, name="valid_quantity_unit"),
        allowed_values("currency", T.VALID_CURRENCIES, name="valid_currency"),
        allowed_values("transaction_status", T.VALID_STATUSES, name="valid_transaction_status"),
        ticket_port_format(),
        ticket_discharge_order(),
        ticket_not_future(as_of),
        ticket_required_fields(),
    ]


# ----------------------------------------------------------------- declarative specs

RULE_TYPES = ("not_null", "value_range", "allowed_values", "regex_match", "calculated_field",
              "date_range", "date_comparison", "referential_integrity", "unique")


def rule_from_spec(spec: dict, as_of: date | None = None, reference_tables: dict | None = None) -> Rule:
    """Build a rule from a declarative entry (name, type, column(s), severity, enabled)."""
    kind = spec.get("type")
    sev = spec.get("severity", "error")
    name = spec.get("name")
    if kind == "not_null":
        r = not_null(spec["column"], sev, name)
    elif kind == "value_range":
        r = value_range(spec["column"], spec.get("min"), spec.get("max"), sev, name)
    elif kind == "allowed_values":
        r = allowed_values(spec["column"], spec["allowed_values"], sev, name)
    elif kind == "regex_match":
        r = regex_match(spec["column"], spec["pattern"], sev, name)
    elif kind == "calculated_field":
        r = calculated_field_consistency(spec["calculated_column"], spec["formula"],
                                         spec.get("tolerance", Decimal("0.01")), sev, name)
    elif kind == "date_range":
        r = date_range_valid(spec["column"], spec.get("min_date"), spec.get("max_date"), as_of, sev, name)
    elif kind == "date_comparison":
        r = date_comparison(spec["column1"], spec["column2"], spec.get("operator", ">="), sev, name)
    elif kind == "unique":
        r = unique(spec["column"], sev, name)
    elif kind == "referential_integrity":
        ref = (reference_tables or {}).get(spec["reference_table"])
        if ref is None:
            raise SpecError(f"reference table {spec['reference_table']!r} not supplied")
        r = referential_integrity(spec["foreign_key"], ref, spec.get("reference_key"), sev, name)
    else:
        raise SpecError(f"unknown rule type: {kind!r}")
    r.enabled = bool(spec.get("enabled", True))
    r.description = spec.get("description", r.description)
    r.rule_type = kind
    r.may_raise |= kind == "calculated_field"
    return r


def rules_from_spec(spec: dict, as_of: date | None = None, reference_tables: dict | None = None) -> list[Rule]:
    """Enabled rules of every group of a declared suite, in file order.

    Disabled rules are skipped before they are built, so their inputs (such as
    master data tables) are never needed or read.
    """
    out = []
    for group, entries in spec.items():
        if not group.endswith("_rules") or not isinstance(entries, list):
            continue
        for entry in entries:
            if entry.get("enabled", True):
                out.append(rule_from_spec(entry, as_of, reference_tables))
    return out
