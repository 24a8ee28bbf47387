"""Access to the monitoring tables kept as Parquet under one folder.

The layout is one ``NAME.parquet`` per table:

* ``log_files``: listing of collector folders, one row per version of an entry;
* ``log_lines``: raw lines of those file versions (``file_id``, ``line_offset``, ``value``);
* ``snapshots``: typed archive of earlier messages;
* ``metric_paths``: lookup paths typed by users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def log_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_files")


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def metric_paths(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_paths")
