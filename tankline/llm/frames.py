"""Small helpers that the operators of this package share."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from tankline.session import scratch_path


def others(df: DataFrame, *added: str) -> list[str]:
    """Quoted names of the input's columns, without those that an operator's own outputs replace."""
    taken = {a.lower() for a in added}
    return [quoted(c) for c in df.columns if c.lower() not in taken]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows in the shared checkpoint folder, for jobs of many small steps.

    Spark keeps the shuffle files of earlier steps until the garbage collectors find
    that nothing refers to them, which can take long on the driver. So both are run.
    """
    out = df.checkpoint()
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return out


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes the rows to a new folder under the shared checkpoint folder and reads them back.

    Later steps then start from files that every executor can read, however
    often they run and whichever executors are lost meanwhile.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
