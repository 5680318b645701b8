"""Gates: predicates that decide which rows a load keeps.

A gate keeps a row only when its predicate is TRUE, so NULL fails the range
and list gates. The same predicates drive the quarantine split, which keeps
every row and lists the gates it fails instead of dropping it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankline.operators.transform import SpecError, typed_literal

GATE_TYPES = ("not_null", "value_range", "allowed_values", "custom_validation",
              "referential_integrity")


@dataclass(frozen=True)
class Gate:
    name: str
    predicate: Column


def expand_gates(gates: list[dict]) -> list[dict]:
    """Split ``not_null`` gates that list several columns into one gate each."""
    out = []
    for g in gates:
        if g.get("type") == "not_null" and "columns" in g:
            out += [{"type": "not_null", "column": c} for c in g["columns"]]
        else:
            out.append(g)
    return out


def build_gate(g: dict) -> Gate:
    kind = g.get("type")
    if kind not in GATE_TYPES:
        raise SpecError(f"unknown gate type: {kind!r}")
    if kind == "not_null":
        c = g["column"]
        return Gate(g.get("name", f"not_null_{c}"), F.col(c).isNotNull())
    if kind == "value_range":
        c = F.col(g["column"])
        pred = F.lit(True)
        if g.get("min") is not None:
            pred = pred & (c >= typed_literal(g["min"]))
        if g.get("max") is not None:
            pred = pred & (c <= typed_literal(g["max"]))
        if g.get("min") is not None or g.get("max") is not None:
            pred = pred & c.isNotNull()
        return Gate(g.get("name", f"value_range_{g['column']}"), pred)
    if kind == "allowed_values":
        c = g["column"]
        return Gate(g.get("name", f"allowed_values_{c}"), F.col(c).isin(list(g["allowed_values"])))
    if kind == "custom_validation":
        return Gate(g.get("name", "custom_validation"), F.expr(g["expression"]))
    raise SpecError("referential_integrity gates need master data; use add_rejection_reasons or gate_foreign_key")


def build_gates(gates: list[dict]) -> list[Gate]:
    return [build_gate(g) for g in expand_gates(gates)]


def apply_gates(df: DataFrame, gates: list[dict], reference_tables: dict | None = None) -> DataFrame:
    """Keep rows whose every gate predicate is TRUE, as one filter.

    ``referential_integrity`` gates (key must exist in a master table) run as
    semi joins against the tables supplied by name in ``reference_tables``.
    """
    for g in gates:
        if g.get("type") == "referential_integrity":
            ref = (reference_tables or {}).get(g["check_table"])
            if ref is None:
                raise SpecError(f"master table {g['check_table']!r} not supplied")
            df = gate_foreign_key(df, ref, g["foreign_key"], g.get("reference_key"))
    gates = [g for g in gates if g.get("type") != "referential_integrity"]
    built = build_gates(gates)
    if not built:
        return df
    cond = built[0].predicate
    for g in built[1:]:
        cond = cond & g.predicate
    return df.where(cond)


def _failed_names(gates: list[Gate]) -> Column:
    if not gates:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[
        F.when(~F.coalesce(g.predicate, F.lit(False)), F.lit(g.name)) for g in gates
    ]))


def rejection_reasons(gates: list[dict]) -> Column:
    """Names of the failed gates, in gate order; empty when the row passes."""
    return _failed_names(build_gates(gates))


def add_rejection_reasons(df: DataFrame, gates: list[dict], reference_tables: dict | None = None,
                          output: str = "rejection_reasons") -> DataFrame:
    """Every row with the names of the gates it fails, those on master data included, in gate order.

    A ``referential_integrity`` gate is called ``referential_integrity_<column>``
    unless the spec names it. No row is lost or repeated, even if a master table
    lists a key twice.
    """
    columns, built = df.columns, []
    for i, g in enumerate(expand_gates(gates)):
        if g.get("type") != "referential_integrity":
            built.append(build_gate(g))
            continue
        ref = (reference_tables or {}).get(g["check_table"])
        if ref is None:
            raise SpecError(f"master table {g['check_table']!r} not supplied")
        column, key, known = g["foreign_key"], g.get("reference_key") or g["foreign_key"], f"__known_{i}"
        keys = ref.select(F.col(key).alias(f"__key_{i}")).distinct().withColumn(known, F.lit(True))
        df = df.join(keys, df[column] == keys[f"__key_{i}"], "left").drop(f"__key_{i}")
        built.append(Gate(g.get("name", f"referential_integrity_{column}"), F.col(known)))
    return df.select(*[c for c in columns if c != output], _failed_names(built).alias(output))


def gate_foreign_key(df: DataFrame, master: DataFrame, column: str, master_column: str | None = None) -> DataFrame:
    """Keep rows whose key exists in master data (exact match), as a semi join.

    Spark picks a broadcast hash join when the master side is small and a
    shuffle join otherwise, so no size assumption is baked in here.
    """
    master_column = master_column or column
    keys = master.select(F.col(master_column).alias("__fk")).where(F.col("__fk").isNotNull())
    return df.join(keys, df[column] == keys["__fk"], "left_semi")
