"""Version history of ticket lines: what each line said, and from when until when.

The history is a catalog table with states (``tankline.sources.states``), split by the
month in which a version began. A merge takes in versions in any order: late ones get
their place between those already there. It rewrites only the months that hold
versions of the lines it touches, and readers see its result all at once.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankline.functions.parsing import utc_wall_clock
from tankline.functions.tickets import LINE_KEY, VERSION_COLUMN
from tankline.operators.merge import key_condition
from tankline.plans import DEFAULT_AS_OF, read_table, table_path
from tankline.plans.ticket_load import read_feed, ticket_rows
from tankline.session import scratch_path, stage
from tankline.sources import states

FACTS = ["transaction_status", "total_amount"]
HISTORY_COLUMNS = [*LINE_KEY, "version", "valid_from", "valid_to", "is_current", *FACTS]
MONTH = ["valid_month"]  # the table's partition column


def with_periods(versions: DataFrame) -> DataFrame:
    """Number each line's versions (``valid_from``) and let each hold until the next one begins."""
    order = Window.partitionBy(*LINE_KEY).orderBy("valid_from")
    out = versions.withColumns({"version": F.row_number().over(order), "valid_to": F.lead("valid_from").over(order)})
    month = F.date_format(utc_wall_clock(F.col("valid_from")), "yyyy-MM")
    return out.withColumns({"is_current": F.col("valid_to").isNull(), MONTH[0]: month}).select(*HISTORY_COLUMNS, *MONTH)


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    return key_condition(left, right, columns, "__b_")


def merge_history(rows: DataFrame, name: str, folder: str) -> dict:
    """Take the versions in ``rows`` (processed ticket columns) into the history table ``name``.

    Rows without an update time are no versions. Several rows of a line with one
    update time are one version, the greatest of them; it replaces a version of the
    same time that the history has. Returns ``no_changes`` if the history has all
    of them already, so a rerun writes nothing.
    """
    spark = rows.sparkSession
    versions = rows.where(F.col(VERSION_COLUMN).isNotNull()).groupBy(*LINE_KEY, F.col(VERSION_COLUMN).alias("valid_from"))
    batch = stage(spark, versions.agg(F.max(F.struct(*FACTS)).alias("f")).select(*LINE_KEY, "valid_from", "f.*"), "history_batch")
    if not states.table_exists(spark, name):
        states.publish(with_periods(batch), name, folder, MONTH)
        return {"status": "success", "versions": batch.count()}

    history = spark.table(name)
    prefixed = lambda df: df.toDF(*[f"__b_{c}" for c in df.columns])
    have = prefixed(history.select(*LINE_KEY, "valid_from", *FACTS))
    new = stage(spark, batch.join(have, _same(batch, have, [*LINE_KEY, "valid_from", *FACTS]), "left_anti"), "history_new")
    if new.isEmpty():
        return {"status": "no_changes", "versions": 0}

    lines, times = prefixed(new.select(*LINE_KEY).distinct()), prefixed(new.select(*LINE_KEY, "valid_from"))
    old = stage(spark, history.join(lines, _same(history, lines, LINE_KEY), "left_semi"), "history_lines")
    kept = old.join(times, _same(old, times, [*LINE_KEY, "valid_from"]), "left_anti")
    touched = stage(spark, with_periods(kept.select(*new.columns).unionByName(new)), "history_touched")
    months = states.partitions_of(old, MONTH) | states.partitions_of(touched, MONTH)
    beside = history.where(F.col(MONTH[0]).isin([m for m, in months]))
    beside = beside.join(lines, _same(beside, lines, LINE_KEY), "left_anti")
    states.publish(beside.unionByName(touched), name, folder, MONTH, changed=months)
    return {"status": "success", "versions": new.count()}


def ticket_history_merge(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A history that starts from the processed table and then takes in the feed, read back by name."""
    name, folder = f"ticket_history_{uuid.uuid4().hex[:8]}", scratch_path(spark, "ticket_history")
    merge_history(read_table(spark, tables_dir, "ticket_loaded"), name, folder)
    merge_history(ticket_rows(read_feed(spark, table_path(tables_dir, "ticket_feed")), as_of), name, folder)
    return spark.table(name).select(*HISTORY_COLUMNS)
