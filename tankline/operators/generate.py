"""Seeded synthetic rows for any schema, with a share of deliberately invalid values.

Rows come from ``spark.range`` and every value is a hash of (seed, row id,
column), so generation is distributed, reproducible and needs no driver-side
data. Hints give a column its allowed values or numeric range; invalid rows
get NULLs, out-of-range numbers or unknown codes.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, FloatType, IntegralType, StringType,
                               StructType, TimestampType)

BASE_DAY = date(2024, 1, 1)


def _u(seed: int, name: str, salt: int = 0) -> Column:
    """A uniform number in [0, 1) from (seed, id, column)."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(name), F.lit(salt))
    return F.pmod(h, F.lit(1_000_003)).cast("double") / 1_000_003.0


def generate_records(spark: SparkSession, schema: StructType | str, count: int, invalid_fraction: float = 0.1,
                     seed: int = 42, hints: dict | None = None, num_partitions: int | None = None) -> DataFrame:
    """``count`` rows of ``schema``; about ``invalid_fraction`` of them carry one bad value.

    ``hints[column]`` may be ``{"values": [...]}`` or ``{"min": a, "max": b}``.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    hints = hints or {}
    base = spark.range(0, count, numPartitions=num_partitions) if num_partitions else spark.range(0, count)
    invalid = _u(seed, "__invalid") < F.lit(float(invalid_fraction))
    n_fields = len(schema.fields)
    bad_field = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("__which")), F.lit(n_fields))
    cols = []
    for i, f in enumerate(schema.fields):
        hint = hints.get(f.name, {})
        u = _u(seed, f.name)
        t = f.dataType
        if "values" in hint:
            vals = list(hint["values"])
            good = F.element_at(F.array(*[F.lit(v) for v in vals]), (F.floor(u * len(vals)) + 1).cast("int"))
            bad = F.lit("UNKNOWN") if isinstance(t, StringType) else F.lit(None)
        elif isinstance(t, StringType):
            good = F.concat(F.lit(f"{f.name.upper()}-"), F.lpad(F.floor(u * 100000).cast("string"), 5, "0"))
            bad = F.lit(None)
        elif isinstance(t, (IntegralType, DecimalType, DoubleType, FloatType)):
            lo, hi = float(hint.get("min", 1)), float(hint.get("max", 1000))
            good = F.lit(lo) + u * (hi - lo)
            bad = F.when(_u(seed, f.name, 1) < 0.5, F.lit(-abs(hi) - 1.0)).otherwise(F.lit(hi * 10 + 1))
            if isinstance(t, DecimalType):
                good, bad = good.cast(t), bad.cast(t)
        elif isinstance(t, DateType):
            good = F.date_add(F.lit(BASE_DAY), F.floor(u * 365).cast("int"))
            bad = F.lit(date(2031, 1, 1))
        elif isinstance(t, TimestampType):
            start = F.lit(datetime(2024, 1, 1, tzinfo=timezone.utc))
            good = start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.floor(u * 365 * 86400).cast("decimal(18,6)"))
            bad = F.lit(None)
        elif isinstance(t, BooleanType):
            good, bad = u < 0.5, F.lit(None)
        else:
            good, bad = F.lit(None), F.lit(None)
        value = F.when(invalid & (bad_field == i), bad).otherwise(good)
        cols.append(value.cast(t).alias(f.name))
    return base.select(*cols)


def ticket_hints() -> dict:
    """Allowed values and ranges of processed ticket columns, for generated tickets."""
    from tankline.functions import tickets as T

    return {
        "fuel_type": {"values": T.VALID_FUEL_TYPES}, "quantity_unit": {"values": T.VALID_QUANTITY_UNITS},
        "currency": {"values": T.VALID_CURRENCIES}, "transaction_status": {"values": T.VALID_STATUSES},
        "origin_port": {"values": ["HOU", "RTM", "SIN", "DOHA", "TOKYO"]},
        "destination_port": {"values": ["HOU", "RTM", "SIN", "DOHA", "TOKYO"]},
        "quantity": {"min": 1, "max": 100000}, "price_per_unit": {"min": 1, "max": 200},
        "total_amount": {"min": 1, "max": 1000000},
    }


def consistent_tickets(df: DataFrame) -> DataFrame:
    """Generated tickets made internally consistent, so only injected defects fail rules.

    Totals become quantity times price and discharge follows loading by 0-9
    days; a NULL injected into either stays NULL.
    """
    lag = F.pmod(F.xxhash64(F.col("ticket_id"), F.col("transaction_id")), F.lit(10)).cast("int")
    return df.withColumns({
        "total_amount": F.when(F.col("total_amount").isNull(), None).otherwise(
            (F.col("quantity") * F.col("price_per_unit")).cast("decimal(18,2)")),
        "discharge_date": F.when(F.col("discharge_date").isNull() | F.col("loading_date").isNull(),
                                 F.col("discharge_date")).otherwise(F.date_add("loading_date", lag)),
    })
