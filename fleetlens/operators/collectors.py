"""Collectors' own text logs: ``2025-09-01 00:05:00,120 INFO poll round done hosts=7 took=151ms``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRY = r"(?s)\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),[0-9]{3} (INFO|WARN|ERROR) (.*)\z"
ROUND = r"\Apoll round done hosts=[0-9]{1,9} took=([0-9]{1,9})ms\z"
TIMEOUT = r"\Ahost [^ ]+ timed out after [0-9]{1,9}ms\z"


def entries(lines: DataFrame, value: str = "value") -> DataFrame:
    """``lines`` with ``time`` (UTC, whole seconds), ``level`` and ``text``, all null on a line that is no entry."""
    part = lambda i: F.regexp_extract(value, ENTRY, i)
    time = F.concat(part(1), F.lit("Z")).try_cast("timestamp")
    in_entry = lambda column: F.when(time.isNotNull(), column)
    return lines.select("*", time.alias("time"), in_entry(part(2)).alias("level"), in_entry(part(3)).alias("text"))


def whole_hour(time: Column) -> Column:
    """The UTC hour that ``time`` falls into."""
    return F.timestamp_seconds(F.floor(F.unix_timestamp(time) / 3600) * 3600)


def collector_health(found: DataFrame) -> DataFrame:
    """Per collector and UTC hour the entries, polling rounds and their duration, timeouts and errors.

    Takes the rows of :func:`entries` that are entries.  Repeated lines count each time."""
    took = F.regexp_extract("text", ROUND, 1).try_cast("bigint")
    count = lambda condition: F.count(F.when(condition, 1))
    return found.groupBy("collector", whole_hour(F.col("time")).alias("hour_start")).agg(
        F.count("*").alias("entries"),
        F.count(took).alias("rounds"),
        F.avg(took).alias("avg_took_ms"),
        F.max(took).alias("max_took_ms"),
        count(F.col("text").rlike(TIMEOUT)).alias("timeouts"),
        count(F.col("level") == "ERROR").alias("errors"),
    )
