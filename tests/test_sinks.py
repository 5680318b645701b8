"""Writers and catalog tables: file sizing, catalog round trip, user stages."""

import math

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tankline import session
from tankline.plans import read_table
from tankline.plans.ticket_io import StagePipeline, catalog_table_roundtrip, ticket_file_sizing
from tankline.session import scratch_path
from tankline.sources.sinks import write_parquet, written_files

from .conftest import rows_of_spark


def test_rows_per_file_cap(spark, sf):
    df = read_table(spark, sf, "ticket_loaded")
    path = scratch_path(spark, "sizing")
    write_parquet(df, path, partition_by=["year", "month"], max_records_per_file=200)
    files = written_files(spark, path).collect()
    assert all(1 <= r["row_count"] <= 200 for r in files)
    assert sum(r["row_count"] for r in files) == df.count()
    per_part = df.groupBy("year", "month").count().collect()
    dirs = {}
    for r in files:
        key = "/".join(p for p in r["file_path"].split("/") if p.startswith(("year=", "month=")))
        dirs[key] = dirs.get(key, 0) + 1
    for r in per_part:
        key = f"year={r['year']}/month={r['month']}" if r["year"] is not None else None
        if key in dirs:
            assert dirs[key] >= math.ceil(r["count"] / 200)
    assert rows_of_spark(spark.read.parquet(path).select(df.columns)) == rows_of_spark(df)


def test_file_sizing_job_covers_the_table(spark, sf):
    files = ticket_file_sizing(spark, sf).collect()
    assert sum(r["row_count"] for r in files) == read_table(spark, sf, "ticket_loaded").count()


def test_catalog_round_trip_keeps_rows_and_types(spark, sf):
    df = read_table(spark, sf, "ticket_loaded")
    back = catalog_table_roundtrip(spark, sf)
    assert dict(back.dtypes) == dict(df.dtypes)
    assert rows_of_spark(back.select(df.columns)) == rows_of_spark(df)


def test_stage_pipeline_reports_counts(spark):
    out = scratch_path(spark, "stages")
    pipe = StagePipeline(extract=lambda: spark.range(10).withColumnRenamed("id", "v"),
                         transforms=[lambda d: d.where(F.col("v") % 2 == 0)],
                         load=lambda d: d.write.parquet(out))
    report = pipe.run()
    assert report == {"status": "success", "rows_extracted": 10, "rows_loaded": 5}
    assert spark.read.parquet(out).count() == 5


def test_generated_methods_stay_small_enough_to_compile(spark, monkeypatch):
    """Both writers keep to the limit while they write, and the session's own setting returns even after a failure."""
    before, seen = spark.conf.get(session.METHOD_LIMIT), []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (seen.append(spark.conf.get(session.METHOD_LIMIT)), write(*a, **k)))
    write_parquet(spark.range(3), session.scratch_path(spark, "small"))
    session.stage(spark, spark.range(3), "small")
    with pytest.raises(Exception, match="stopped"):
        session.stage(spark, spark.range(3).select(F.raise_error(F.lit("stopped")).cast("int").alias("x")), "small")
    assert seen == ["8000"] * 3 and spark.conf.get(session.METHOD_LIMIT) == before
