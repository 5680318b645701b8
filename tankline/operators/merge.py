"""Incremental merges: high-water marks, upserts, change detection and merges into catalog tables.

Keys match null-safely (NULL equals NULL), so reruns are idempotent even for
rows with missing key parts. Newest-row-per-key uses ``max_by`` aggregation,
which combines partially on each task before the shuffle: a key holding a
third of all rows never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankline.operators.transform import as_utc
from tankline.session import stage
from tankline.sources.states import Target, partitions_of, publish, rows_of_partitions


def key_condition(left: DataFrame, right: DataFrame, keys: list[str], right_prefix: str = "") -> Column:
    """Null-safe equality on every key column."""
    conds = [left[k].eqNullSafe(right[f"{right_prefix}{k}"]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def high_water_mark(df: DataFrame, ts_column: str) -> datetime | None:
    """Latest timestamp of a table in UTC, or None if it is empty (one-row aggregate).

    The instant leaves Spark as microseconds, so neither the session's nor the
    driver's time zone can shift it.
    """
    micros = df.agg(F.unix_micros(F.max(ts_column)).alias("m")).collect()[0]["m"]
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def changes_since(df: DataFrame, ts_column: str, mark: datetime | None, as_of: datetime,
                  lookback_hours: float = 24, overlap_hours: float = 0) -> DataFrame:
    """Rows strictly after ``mark - overlap``; without a mark, after ``as_of - lookback``."""
    start = as_utc(mark) - timedelta(hours=overlap_hours) if mark else as_utc(as_of) - timedelta(hours=lookback_hours)
    return df.where(F.col(ts_column) > F.lit(start))


def tag_changes(df: DataFrame, as_of: datetime, operation: str = "UPSERT") -> DataFrame:
    return df.withColumns({"cdc_timestamp": F.lit(as_utc(as_of)), "cdc_operation": F.lit(operation)})


def deduplicate(df: DataFrame) -> DataFrame:
    """Exact duplicates removed: every column equal, NULL equal to NULL."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: list[str], order_by: str | Column) -> DataFrame:
    """One row per key: the one with the greatest ``order_by``; NULL orders last.

    Rows tied on ``order_by`` are broken by the whole row (greatest first,
    NULL fields lowest), so reruns pick the same row. Implemented as a ``max``
    aggregation over (order, row) structs, which combines partially on each
    task (skew-safe) rather than a window that sorts every key's rows in one
    task.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    row = F.struct(*[F.col(c) for c in df.columns])
    ranked = F.struct(order.isNotNull().alias("present"), order.alias("value"), row.alias("row"))
    picked = df.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(F.max(ranked).alias("__best"))
    return picked.select("__best.row.*")


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    Columns missing on one side become NULL there.
    """
    batch_keys = batch.select(*[F.col(k).alias(f"__b_{k}") for k in keys]).distinct()
    kept = target.join(batch_keys, key_condition(target, batch_keys, keys, "__b_"), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def _rows_of_batch(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The target rows whose key is in the batch; a small batch is broadcast and the target is not shuffled."""
    batch_keys = batch.select(*[F.col(k).alias(f"__b_{k}") for k in keys])
    return target.join(batch_keys, key_condition(target, batch_keys, keys, "__b_"), "left_semi")


def _shared_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    found = _rows_of_batch(target.select(*keys), batch, keys)
    return found.select(*[F.col(k).alias(f"__t_{k}") for k in keys]).distinct()


def new_only(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The batch rows whose key the target does not have."""
    t_keys = _shared_keys(target, batch, keys)
    return batch.join(t_keys, key_condition(batch, t_keys, keys, "__t_"), "left_anti")


def insert_only(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """All target rows plus the batch rows whose key the target does not have."""
    return target.unionByName(new_only(target, batch, keys), allowMissingColumns=True)


def existing_only(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The batch rows whose key the target already has."""
    t_keys = _shared_keys(target, batch, keys)
    return batch.join(t_keys, key_condition(batch, t_keys, keys, "__t_"), "left_semi")


def latest_in_target(target: DataFrame, batch: DataFrame, keys: list[str], ts_column: str) -> DataFrame:
    """The target's latest timestamp (``__t_latest``) of each key that the batch has too."""
    found = _rows_of_batch(target.select(*keys, ts_column), batch, keys)
    return found.groupBy(*[F.col(k).alias(f"__t_{k}") for k in keys]).agg(F.max(ts_column).alias("__t_latest"))


def not_older_than_target(target: DataFrame, batch: DataFrame, keys: list[str], ts_column: str) -> DataFrame:
    """Batch rows whose timestamp is not earlier than the target's latest for their key."""
    latest = latest_in_target(target, batch, keys, ts_column)
    joined = batch.join(latest, key_condition(batch, latest, keys, "__t_"), "left")
    keep = F.col("__t_latest").isNull() | (F.col(ts_column) >= F.col("__t_latest"))
    return joined.where(keep).select(*batch.columns)


def detect_changes(old: DataFrame, new: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """One row per key on either side labelled inserted, deleted, updated or unchanged.

    A key is updated when any old row with it differs from the new row in a
    compared column (NULL equal to NULL). Both sides are unioned and grouped
    once by key: the smallest and largest old value tuples and the new tuple
    decide the label. Grouping combines partially on each task, so a key
    holding a large share of rows does not overload one task as a full outer
    join would.
    """
    o = old.select(*keys, F.struct(*compare).alias("__vals"), F.lit(True).alias("__is_old"))
    n = new.select(*keys, F.struct(*compare).alias("__vals"), F.lit(False).alias("__is_old"))
    is_old = F.col("__is_old")
    g = o.unionByName(n).groupBy(*keys).agg(
        F.max(is_old.cast("int")).alias("__in_old"), F.max((~is_old).cast("int")).alias("__in_new"),
        F.min(F.when(is_old, F.col("__vals"))).alias("__old_min"),
        F.max(F.when(is_old, F.col("__vals"))).alias("__old_max"),
        F.min(F.when(~is_old, F.col("__vals"))).alias("__new_min"),
        F.max(F.when(~is_old, F.col("__vals"))).alias("__new_max"))
    same = (F.col("__old_min").eqNullSafe(F.col("__new_min")) & F.col("__old_max").eqNullSafe(F.col("__new_min"))
            & F.col("__new_min").eqNullSafe(F.col("__new_max")))
    label = (F.when(F.col("__in_old") == 0, "inserted").when(F.col("__in_new") == 0, "deleted")
             .when(~same, "updated").otherwise("unchanged"))
    return g.select(*keys, label.alias("change_type"))


def reconcile(source: DataFrame, target: DataFrame, keys: list[str], measure: str, compare: list[str]) -> DataFrame:
    """One row: counts and sums per side, keys missing on either side, keys that differ."""
    s_tot = source.agg(F.count(F.lit(1)).alias("source_rows"), F.sum(measure).alias("source_total"))
    t_tot = target.agg(F.count(F.lit(1)).alias("target_rows"), F.sum(measure).alias("target_total"))
    labels = detect_changes(target, source, keys, compare)
    k = labels.agg(F.count_if(F.col("change_type") == "inserted").alias("missing_in_target"),
                   F.count_if(F.col("change_type") == "deleted").alias("missing_in_source"),
                   F.count_if(F.col("change_type") == "updated").alias("differing"))
    return s_tot.crossJoin(t_tot).crossJoin(k)


# ---------------------------------------------------------------- merges into tables with states


@dataclass
class MergeReport:
    status: str
    rows_processed: int = 0
    partitions_rewritten: int = 0


def newest_of_both(target: DataFrame, batch: DataFrame, keys: list[str], ts_column: str) -> DataFrame:
    """``upsert``, but each key of the batch gets its newest row of both sides; on a tie the batch's.

    NULL counts as the oldest time.
    """
    v = F.col(ts_column)
    order = F.struct(v.isNotNull().alias("present"), v.alias("version"), F.col("__incoming").alias("incoming"))
    both = _rows_of_batch(target, batch, keys).withColumn("__incoming", F.lit(0)).unionByName(
        batch.withColumn("__incoming", F.lit(1)), allowMissingColumns=True)
    batch_keys = batch.select(*[F.col(k).alias(f"__b_{k}") for k in keys])
    kept = target.join(batch_keys, key_condition(target, batch_keys, keys, "__b_"), "left_anti")
    return kept.unionByName(latest_per_key(both, keys, order).drop("__incoming"), allowMissingColumns=True)


def merge_into(target: Target, batch: DataFrame, keys: list[str], partition_by: list[str],
               newest_by: str | None = None) -> MergeReport:
    """Upsert ``batch`` into a partitioned table, rewriting only the partitions it touches.

    With ``newest_by``, a timestamp column, rows of the table that are newer than the
    batch's stay, as in ``newest_of_both``; the batch must then have one row per key.

    These are the partitions of the batch and of the rows it replaces, as a key may
    move between partitions. All others keep their files. The table changes in one
    step at the end; a merge that stops before leaves it as it was. Only the list of
    touched partitions reaches the driver.
    """
    spark = batch.sparkSession
    batch = stage(spark, batch, "merge_batch")
    current = target.read(spark)
    touched = partitions_of(batch, partition_by)
    if current is not None:
        touched |= partitions_of(_rows_of_batch(current.select(*{*partition_by, *keys}), batch, keys), partition_by)
    if not touched:
        return MergeReport("no_changes")
    rows = batch
    if current is not None:
        rows = rows_of_partitions(current, partition_by, touched)
        rows = newest_of_both(rows, batch, keys, newest_by) if newest_by else upsert(rows, batch, keys)
    publish(rows, target.name, target.folder, partition_by, changed=touched)
    return MergeReport("success", batch.count(), len(touched))
