"""Storage jobs on the processed ticket table: catalog round trip, save modes, file sizing, stages."""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.plans import read_table, table_path
from tankline.session import scratch_path
from tankline.sources.catalog import partition_columns, read_table_by_name, write_table
from tankline.sources.sinks import write_parquet, written_files


def catalog_table_roundtrip(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Write the ticket table as a catalog table partitioned by year and month; read it by name."""
    name = name or f"tickets_{uuid.uuid4().hex[:10]}"
    write_table(read_table(spark, tables_dir, "ticket_loaded"), name, ["year", "month"],
                path=scratch_path(spark, "catalog_tickets"))
    assert partition_columns(spark, name) == ["year", "month"]
    return read_table_by_name(spark, name)


def save_mode_steps(spark: SparkSession, location: str, steps: list[tuple[str, DataFrame]]) -> DataFrame:
    """Apply each (mode, rows) write to one location; record whether it raised and the rows after."""
    out = []
    for i, (mode, df) in enumerate(steps, start=1):
        raised = False
        try:
            df.write.mode(mode).parquet(location)
        except AnalysisException:
            raised = True
        out.append((i, mode, raised, spark.read.parquet(location).count()))
    return spark.createDataFrame(out, "step int, mode string, raised boolean, rows_after bigint")


def ticket_save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite, append, error and ignore on an existing target, step by step."""
    t = read_table(spark, tables_dir, "ticket_loaded")
    a = t.where(F.col("year") == 2023)
    b = t.where((F.col("year") == 2024) & (F.col("month") == 1))
    c = t.where((F.col("year") == 2024) & (F.col("month") == 2))
    steps = [("error", a), ("append", b), ("ignore", c), ("error", c), ("overwrite", c), ("append", a)]
    return save_mode_steps(spark, scratch_path(spark, "save_modes"), steps)


def ticket_file_sizing(spark: SparkSession, tables_dir: str, max_records_per_file: int = 100_000) -> DataFrame:
    """Write with a cap on rows per file; one row per data file written with its row count."""
    path = scratch_path(spark, "file_sizing")
    write_parquet(read_table(spark, tables_dir, "ticket_loaded"), path, partition_by=["year", "month"],
                  compression="snappy", max_records_per_file=max_records_per_file)
    return written_files(spark, path)


# ---------------------------------------------------------------- user-assembled stages


class StagePipeline:
    """A job assembled from user stages: one extract, any transforms, one load.

    Stages are plain callables; ``run`` chains them lazily so Spark plans the
    whole job at the single load action, and reports rows read and written
    from that same action.
    """

    def __init__(self, extract: Callable[[], DataFrame], transforms: list[Callable[[DataFrame], DataFrame]],
                 load: Callable[[DataFrame], None]):
        for stage in [extract, *transforms, load]:
            if not callable(stage):
                raise TypeError(f"stage {stage!r} is not callable")
        self.extract, self.transforms, self.load = extract, transforms, load

    def run(self) -> dict:
        from pyspark.sql import Observation

        read_obs, out_obs = Observation("extracted"), Observation("loaded")
        df = self.extract().observe(read_obs, F.count(F.lit(1)).alias("n"))
        for t in self.transforms:
            df = df.transform(t)
        try:
            self.load(df.observe(out_obs, F.count(F.lit(1)).alias("n")))
        except Exception as exc:
            return {"status": "failed", "error": str(exc)}
        return {"status": "success", "rows_extracted": read_obs.get.get("n", 0), "rows_loaded": out_obs.get.get("n", 0)}


def custom_stage_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A job from user stages: read the feed, run the ticket transform plus a user step, write it."""
    from tankline.plans.ticket_load import read_feed, ticket_rows

    out = scratch_path(spark, "custom_stages")

    def flag_large(df: DataFrame) -> DataFrame:
        return df.withColumn("is_large_cargo", F.col("quantity") > 1_000_000)

    pipeline = StagePipeline(
        extract=lambda: read_feed(spark, table_path(tables_dir, "ticket_feed")),
        transforms=[ticket_rows, flag_large],
        load=lambda df: write_parquet(df, out, partition_by=["year", "month"]))
    report = pipeline.run()
    if report["status"] != "success":
        raise RuntimeError(report.get("error"))
    return spark.read.parquet(out)
