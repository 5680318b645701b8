"""Where jobs keep their staged and intermediate files.

Jobs never pick a machine-local folder: scratch data lives under the shared
folder the cluster names in ``spark.checkpoint.dir`` (the session's checkpoint
folder), so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
HOTSPOT_LIMIT = 8000  # bytes of the largest method that the JVM turns into machine code


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if the cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared scratch folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """While this lasts, Spark generates no method that is too large for the JVM to compile.

    Long chains of column expressions, such as those of a load spec, would otherwise
    become one method that is interpreted for each row, which takes several times longer.
    A lower limit that the session already has stays.
    """
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, str(min(int(before), HOTSPOT_LIMIT)))
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared scratch folder and read it back.

    This cuts lineage (a lost executor recomputes from the staged files, not
    from the raw input) and lets later steps reuse the rows without rescans.
    """
    path = scratch_path(spark, name)
    with compilable_code(df.sparkSession):
        df.write.parquet(path)
    return spark.read.parquet(path)
