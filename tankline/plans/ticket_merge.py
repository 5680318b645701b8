"""Incremental ticket loads: high-water-mark upserts, refreshes, replays and change reports.

The processed ticket table is a catalog table partitioned by year, month, day
and fuel type, which changes from one state to the next in a single step. Each
run transforms and gates its batch exactly like the full load, keeps the newest
version per line, and rewrites only the partitions the batch touches.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankline.functions.parsing import parse_utc_timestamp, utc_from_wall_clock
from tankline.functions.tickets import LINE_KEY, PARTITION_COLUMNS, VERSION_COLUMN
from tankline.operators import merge as M
from tankline.operators.transform import as_utc, transform
from tankline.plans import DEFAULT_AS_OF, read_table, table_path
from tankline.plans.ticket_load import TICKET_COLUMNS, in_ticket_order, read_feed, ticket_rows, ticket_spec
from tankline.session import stage
from tankline.sources.states import Target, publish, scratch_target

MERGE_MODES = {"upsert": "UPSERT", "insert_only": "INSERT", "update_only": "UPDATE"}
COMPARED_COLUMNS = ["transaction_date", "carrier_id", "vessel_id", "origin_port", "destination_port", "fuel_type",
                    "quantity", "quantity_unit", "price_per_unit", "total_amount", "currency", "transaction_status"]


def newest_versions(rows: DataFrame) -> DataFrame:
    return M.latest_per_key(rows, LINE_KEY, VERSION_COLUMN)


def run_ticket_incremental(
    spark: SparkSession,
    feed: DataFrame,
    target: Target,
    as_of: datetime = DEFAULT_AS_OF,
    lookback_hours: float = 24,
    overlap_hours: float = 0,
    merge_mode: str = "upsert",
    only_newer: bool = False,
    raise_errors: bool = True,
) -> dict:
    """Run one incremental ticket load and report it.

    Returns status ``success``, ``no_changes`` or ``failed`` with row counts.
    A failure leaves the target as it was; it is re-raised unless
    ``raise_errors`` is False.
    """
    try:
        return _incremental_load(spark, feed, target, as_of, lookback_hours, overlap_hours, merge_mode,
                                 only_newer)
    except Exception as exc:
        if raise_errors:
            raise
        return {"status": "failed", "rows_processed": 0, "error": f"{exc.__class__.__name__}: {exc}"}


def _incremental_load(
    spark: SparkSession,
    feed: DataFrame,
    target: Target,
    as_of: datetime,
    lookback_hours: float,
    overlap_hours: float,
    merge_mode: str,
    only_newer: bool,
) -> dict:
    """Merge feed changes newer than the target's high-water mark into the target.

    ``overlap_hours`` re-reads a window before the mark so late lines are still
    merged; with ``only_newer`` (implied by an overlap) a batch row replaces a
    line only if it is not older than the target's latest version of it.
    Returns status (success, no_changes, failed) and row counts.
    """
    if merge_mode not in MERGE_MODES:
        raise ValueError(f"unknown merge mode {merge_mode!r}")
    spec = ticket_spec()
    current = target.read(spark)
    mark = M.high_water_mark(current, VERSION_COLUMN) if current is not None else None
    rows = ticket_rows(feed, as_of, spec)
    batch = newest_versions(M.changes_since(rows, VERSION_COLUMN, mark, as_of, lookback_hours, overlap_hours))
    compared = current is not None and (only_newer or overlap_hours)
    if compared:  # the merge itself stages what it is given
        batch = stage(spark, batch, "ticket_batch")
    report = {"status": "failed", "rows_processed": 0, "mark": mark}
    if compared:
        latest = M.latest_in_target(current, batch, LINE_KEY, VERSION_COLUMN)
        judged = batch.join(latest, M.key_condition(batch, latest, LINE_KEY, "__t_"), "left")
        c = judged.agg(F.count_if(F.col("__t_latest").isNull()).alias("inserted"),
                       F.count_if(F.col(VERSION_COLUMN) >= F.col("__t_latest")).alias("replaced"),
                       F.count_if(F.col(VERSION_COLUMN) < F.col("__t_latest")).alias("skipped")).collect()[0]
        report.update(inserted=c["inserted"], replaced=c["replaced"], skipped_older=c["skipped"])
        batch = M.not_older_than_target(current, batch, LINE_KEY, VERSION_COLUMN)
    if current is not None and merge_mode == "insert_only":
        batch = M.new_only(current, batch, LINE_KEY)
    elif current is not None and merge_mode == "update_only":
        batch = M.existing_only(current, batch, LINE_KEY)
    batch = M.tag_changes(batch, as_of, MERGE_MODES[merge_mode])
    result = M.merge_into(target, batch, LINE_KEY, PARTITION_COLUMNS)
    report.update(status=result.status, rows_processed=result.rows_processed, partitions_rewritten=result.partitions_rewritten)
    return report


def run_full_refresh(spark: SparkSession, feed: DataFrame, target: Target, as_of: datetime = DEFAULT_AS_OF) -> dict:
    """Rebuild the target from the whole feed, ignoring any mark.

    The new content is written once, beside the old one, and takes its place in one
    step; nothing of the old target survives.
    """
    publish(newest_versions(ticket_rows(feed, as_of)), target.name, target.folder, PARTITION_COLUMNS)
    return {"status": "success", "rows_processed": target.read(spark).count()}


def landed_rows(feed: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gated ticket rows with their landing date (from the landing partition)."""
    spec = ticket_spec()
    with_landing = feed.withColumn("__landing", F.make_date("year", "month", "day"))
    return transform(with_landing, spec["transform"], as_of).select(*TICKET_COLUMNS, "__landing")


def backfill_result(feed: DataFrame, lookback_hours: float = 24, rows: DataFrame | None = None) -> DataFrame:
    """The target that daily incremental runs, one per landing date in order, leave behind.

    Closed form of the replay: a run for landing date D takes rows landed by D
    and updated after the target's mark. After the first non-empty run the
    mark is the running maximum of update times, so run D takes exactly the
    rows landed on D that are newer than everything landed before D; the
    first non-empty run D0 takes the rows landed by D0 and updated in the
    lookback window before its run time. Per-date maxima form a small table
    (one row per landing date) that is broadcast back to the rows. The result
    equals ``replay_daily_loads`` without running one job per date. ``rows``
    may pass in ``landed_rows(feed)`` already staged, so the feed is
    transformed once.
    """
    rows = (rows if rows is not None else landed_rows(feed)).where(F.col(VERSION_COLUMN).isNotNull())
    per_day = rows.groupBy("__landing").agg(F.max(VERSION_COLUMN).alias("__day_max"))
    dates = feed.select(F.make_date("year", "month", "day").alias("__landing")).distinct()
    days = dates.join(per_day, "__landing", "left")
    w = Window.orderBy("__landing").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("__run_time", utc_from_wall_clock(F.date_add("__landing", 1).cast("timestamp_ntz")))
    days = days.withColumns({
        "__cum_max": F.max("__day_max").over(w),
        "__window_start": F.col("__run_time") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                                   F.lit(float(lookback_hours) * 3600)),
    })
    days = days.withColumn("__prev_max", F.lag("__cum_max").over(Window.orderBy("__landing")))
    first = (days.where(F.col("__cum_max") > F.col("__window_start"))
             .agg(F.min("__landing").alias("__d0")))
    days = days.crossJoin(first)
    accepted_rule = (F.when(F.col("__landing") <= F.col("__d0"), F.col(VERSION_COLUMN) > F.col("__d0_start"))
                     .otherwise(F.col(VERSION_COLUMN) > F.col("__prev_max")))
    d0_row = days.where(F.col("__landing") == F.col("__d0")).select(
        F.col("__window_start").alias("__d0_start"), F.col("__run_time").alias("__d0_run"))
    info = days.select("__landing", "__prev_max", "__run_time", "__d0").crossJoin(d0_row)
    joined = rows.join(F.broadcast(info), "__landing")
    accepted = joined.where(accepted_rule).withColumn(
        "cdc_timestamp", F.when(F.col("__landing") <= F.col("__d0"), F.col("__d0_run")).otherwise(F.col("__run_time")))
    final = M.latest_per_key(accepted.select(*TICKET_COLUMNS, "cdc_timestamp"), LINE_KEY, VERSION_COLUMN)
    return final.withColumn("cdc_operation", F.lit("UPSERT"))


def replay_daily_loads(spark: SparkSession, feed: DataFrame, target: Target, lookback_hours: float = 24) -> list[dict]:
    """Run one incremental load per landing date, in order, each committing a target state.

    This is what a daily schedule does; rerunning any date's load is a no-op
    because its rows are at or below the mark it left. The number of dates is
    the number of runs, so this is for operating the schedule, not analysis.
    """
    dates = [r[0] for r in feed.select(F.make_date("year", "month", "day").alias("d")).distinct().orderBy("d").collect()]
    reports = []
    for d in dates:
        as_of = datetime(d.year, d.month, d.day) + timedelta(days=1)
        landed = feed.where(F.make_date("year", "month", "day") <= F.lit(d))
        reports.append(run_ticket_incremental(spark, landed, target, as_utc(as_of), lookback_hours))
    return reports


# ---------------------------------------------------------------- jobs over a tables folder


def ticket_full_refresh(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the processed table from the whole feed; one row per line, newest version."""
    target = scratch_target(spark, "ticket_refresh")
    run_full_refresh(spark, read_feed(spark, table_path(tables_dir, "ticket_feed")), target, as_of)
    return in_ticket_order(target.read(spark))


def ticket_backfill_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What daily scheduled loads keep: the target after replaying every landing date."""
    feed = read_feed(spark, table_path(tables_dir, "ticket_feed"))
    staged = stage(spark, landed_rows(feed), "landed_rows")
    return backfill_result(feed, rows=staged).select(
        "ticket_id", "transaction_id", "transaction_date", "fuel_type", "total_amount", "transaction_status",
        "updated_at", "cdc_timestamp", "cdc_operation")


def ticket_deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without exact redeliveries; every column kept."""
    return M.deduplicate(read_table(spark, tables_dir, "ticket_feed"))


def ticket_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each raw line by its parsed update time (unparsable last)."""
    feed = read_table(spark, tables_dir, "ticket_feed")
    return M.latest_per_key(feed, ["ticket_num", "txn_id"], parse_utc_timestamp(F.col("updated")))


def ticket_change_detection(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each line labelled inserted, updated, deleted or unchanged: processed table vs current feed."""
    old = read_table(spark, tables_dir, "ticket_loaded").distinct()
    new = newest_versions(ticket_rows(read_feed(spark, table_path(tables_dir, "ticket_feed")), as_of))
    return M.detect_changes(old, new, LINE_KEY, COMPARED_COLUMNS)


def ticket_reconcile(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     cutoff: datetime = datetime(2024, 11, 1)) -> DataFrame:
    """Counts, sums, missing and differing lines: feed rebuild (before cutoff) vs processed table."""
    new = newest_versions(ticket_rows(read_feed(spark, table_path(tables_dir, "ticket_feed")), as_of))
    source = new.where(F.col(VERSION_COLUMN) < F.lit(as_utc(cutoff)))
    target = read_table(spark, tables_dir, "ticket_loaded").distinct()
    out = M.reconcile(source, target, LINE_KEY, "total_amount", ["total_amount", "transaction_status"])
    return out.select("source_rows", "target_rows", F.col("source_total").cast("decimal(28,2)"),
                      F.col("target_total").cast("decimal(28,2)"), "missing_in_target", "missing_in_source",
                      "differing")


def ticket_master_gate(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loaded rows whose carrier and vessel exist in master data (exact match)."""
    from tankline.operators.gates import gate_foreign_key

    rows = ticket_rows(read_feed(spark, table_path(tables_dir, "ticket_feed")), as_of)
    rows = gate_foreign_key(rows, read_table(spark, tables_dir, "carrier_master"), "carrier_id")
    return gate_foreign_key(rows, read_table(spark, tables_dir, "vessel_master"), "vessel_id")
