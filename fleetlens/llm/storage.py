"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, tag: str) -> str:
    """A new path under ``spark.checkpoint.dir``; only a local session may do without that setting."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{tag}-{uuid.uuid4().hex}"


def stored(df: DataFrame, tag: str = "table") -> str:
    """Write ``df`` once as Parquet and return its path."""
    path = shared_folder(df.sparkSession, tag)
    df.write.parquet(path)
    return path


def saved(df: DataFrame, tag: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet and read it back, which cuts its lineage and outlives executors."""
    return df.sparkSession.read.schema(df.schema).parquet(stored(df, tag))


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, or all if there are fewer, chosen by a hash of ``key`` so that a rerun chooses the same."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) < int((1 << 30) * rows / total))


#: Texts handed to a Python worker at once.
ROWS_PER_BATCH = 1_000


def for_python(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand rows to Python workers in groups small enough for long texts."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return df
