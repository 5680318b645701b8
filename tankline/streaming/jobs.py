"""Streaming jobs over the raw feed and the processed ticket table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tankline.functions.parsing import parse_utc_timestamp
from tankline.functions.tickets import LINE_KEY, PARTITION_COLUMNS, VERSION_COLUMN
from tankline.operators import merge as M
from tankline.plans import DEFAULT_AS_OF
from tankline.plans.ticket_load import quarantine_rows, ticket_rows, ticket_spec
from tankline.plans.ticket_quality import ticket_suite
from tankline.session import compilable_code, path_exists
from tankline.sources.states import Target


def file_stream(spark: SparkSession, path: str, schema: str, file_format: str = "parquet",
                max_files_per_trigger: int | None = None, path_glob: str | None = None) -> DataFrame:
    """A file source read as a stream with a declared schema (no inference)."""
    reader = spark.readStream.format(file_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.load(path)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                path_glob: str | None = None) -> DataFrame:
    """The raw ticket feed as a stream, with the feed's declared schema."""
    return file_stream(spark, path, ticket_spec()["extract"]["schema"], "parquet", max_files_per_trigger, path_glob)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- upsert


def upsert_newest(rows: DataFrame, target: Target) -> dict:
    """Merge rows into the target so each incoming line ends with exactly one row, its newest version.

    The target's rows of the incoming lines compete with the incoming rows:
    the greatest ``updated_at`` wins, an incoming row wins a tie, and the
    winner replaces every target row of its line. Lines not in the batch are
    untouched. Replaying a batch rewrites the same rows, so at-least-once
    delivery is safe, and the result does not depend on how the stream is cut.
    """
    newest = M.latest_per_key(rows, LINE_KEY, VERSION_COLUMN)
    report = M.merge_into(target, newest, LINE_KEY, PARTITION_COLUMNS, newest_by=VERSION_COLUMN)
    return {"status": report.status, "rows_processed": report.rows_processed}


def stream_upsert(spark: SparkSession, feed: DataFrame, target: Target, checkpoint: str,
                  as_of: datetime = DEFAULT_AS_OF) -> None:
    """Keep the processed table current from a feed stream; each micro-batch is gated and merged."""
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_newest(ticket_rows(batch_df, as_of), target)

    q = (feed.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_until_done(q)


# ---------------------------------------------------------------- quarantine


def stream_quarantine(spark: SparkSession, feed: DataFrame, output_dir: str, checkpoint: str,
                      as_of: datetime = DEFAULT_AS_OF) -> None:
    """Validate a feed stream, writing loadable rows and rejected rows (with reasons) per batch.

    Each batch's output goes to its own ``batch_id`` partition with dynamic
    overwrite, so a replayed batch replaces its own files and is never
    counted twice; the checkpoint makes sure no batch is skipped.
    """
    def split(batch_df: DataFrame, batch_id: int) -> None:
        rows = quarantine_rows(batch_df, as_of).withColumn("batch_id", F.lit(batch_id))
        rows = rows.persist()
        try:
            with compilable_code(batch_df.sparkSession):
                for name, cond in (("load", F.col("is_valid")), ("quarantine", ~F.col("is_valid"))):
                    (rows.where(cond).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                     .partitionBy("batch_id").parquet(f"{output_dir}/{name}"))
        finally:
            rows.unpersist()

    q = (feed.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_until_done(q)


def quarantine_output_schema(spark: SparkSession):
    """Schema of both quarantine-stream sinks (derived from the spec, no data read)."""
    empty = spark.createDataFrame([], ticket_spec()["extract"]["schema"])
    return quarantine_rows(empty).withColumn("batch_id", F.lit(0).cast("bigint")).schema


def read_quarantine_outputs(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined rows) written by ``stream_quarantine``; an empty sink reads as no rows."""
    schema = quarantine_output_schema(spark)
    return tuple(spark.read.schema(schema).parquet(f"{output_dir}/{name}") if path_exists(
        spark, f"{output_dir}/{name}") else spark.createDataFrame([], schema) for name in ("load", "quarantine"))


# ---------------------------------------------------------------- windowed aggregates


def stream_fuel_volume_windows(feed: DataFrame, output_path: str, checkpoint: str, as_of: datetime = DEFAULT_AS_OF,
                               window: str = "1 hour", lateness: str = "2 days") -> None:
    """Hourly valid-line counts and USD value per fuel type, appended as windows close."""
    rows = ticket_rows(feed, as_of).where(F.col(VERSION_COLUMN).isNotNull())
    agg = (rows.withWatermark(VERSION_COLUMN, lateness)
           .groupBy(F.window(VERSION_COLUMN, window), "fuel_type")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount_usd").alias("total_usd"))
           .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                   "fuel_type", "lines", "total_usd"))
    q = (agg.writeStream.outputMode("append").format("parquet").option("path", output_path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(q)


def stream_quality_windows(tickets: DataFrame, output_path: str, checkpoint: str, as_of: datetime = DEFAULT_AS_OF,
                           window: str = "1 day", lateness: str = "1 day") -> list[str]:
    """Daily event-time windows of the ticket suite's failure counts; only closed windows are appended.

    Returns the rule names in flag order; ``quality_windows_by_rule`` reshapes
    the sink into one row per (window, rule).
    """
    ann = ticket_suite(as_of).annotate(tickets.where(F.col(VERSION_COLUMN).isNotNull()))
    agg = (ann.df.withWatermark(VERSION_COLUMN, lateness)
           .groupBy(F.window(VERSION_COLUMN, window))
           .agg(F.count(F.lit(1)).alias("total_count"), *[F.count_if(F.col(f)).alias(f) for f in ann.flags])
           .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                   "total_count", *ann.flags))
    q = (agg.writeStream.outputMode("append").format("parquet").option("path", output_path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(q)
    return [r.name for r in ann.rules]


def quality_windows_by_rule(spark: SparkSession, output_path: str, rule_names: list[str]) -> DataFrame:
    """The windowed sink reshaped to one row per (window, rule) with its pass rate."""
    df = spark.read.parquet(output_path)
    rows = df.select("window_start", "window_end", "total_count", F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule_name"), F.col(f"__rule_{i}").cast("bigint").alias("failed_count"))
        for i, name in enumerate(rule_names)])))
    return rows.select("window_start", "window_end", "rule_name", F.col("total_count").cast("bigint"),
                       "failed_count",
                       ((F.col("total_count") - F.col("failed_count")) / F.col("total_count") * 100.0).alias("pass_rate"))


# ---------------------------------------------------------------- de-duplication


def stream_redelivery_dedup(feed: DataFrame, output_path: str, checkpoint: str, horizon: str = "3 days") -> None:
    """Drop exact redeliveries that arrive within a horizon; first deliveries always pass, however late.

    The stream's clock is the latest ``updated`` time it has seen. Each
    micro-batch is made distinct and compared, NULL equal to NULL, with the rows
    written while the clock was within ``horizon`` of now; older output is no
    longer read. A batch writes its own ``batch_id`` partition with the clock in
    ``seen_until``, so a replayed batch replaces what it wrote before.
    """
    columns = feed.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates().withColumn("row_hash", F.xxhash64(*columns))
        clock = batch.agg(F.max(parse_utc_timestamp(F.col("updated"))).alias("seen_until"))
        if path_exists(spark, output_path):
            schema = rows.withColumn("seen_until", F.current_timestamp()).withColumn("batch_id", F.lit(0).cast("long")).schema
            written = spark.read.schema(schema).parquet(output_path).where(F.col("batch_id") < batch_id)
            clock = clock.union(written.agg(F.max("seen_until"))).agg(F.max("seen_until").alias("seen_until"))
            now = clock.select(F.unix_micros("seen_until")).first()[0]
            if now is not None:
                written = written.where(F.col("seen_until") >= F.timestamp_micros(F.lit(now)) - F.expr(f"interval {horizon}"))
            old = written.select("row_hash", *[F.col(c).alias(f"__old_{c}") for c in columns])
            same = rows["row_hash"] == old["row_hash"]
            for c in columns:
                same = same & rows[c].eqNullSafe(old[f"__old_{c}"])
            rows = rows.join(old, same, "left_anti")
        rows.crossJoin(F.broadcast(clock)).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    run_until_done(feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
