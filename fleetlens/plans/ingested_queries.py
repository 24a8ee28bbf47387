"""Named queries over ingested lines: the lines the log ingest loads (per
collector and name the first version to arrive, live and hidden files left
out), derived from the listing and line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.operators import messages as M
from fleetlens.operators import metrics as X
from fleetlens.operators import sketches as K
from fleetlens.operators import timeline as L
from fleetlens.sources import tables as T
from fleetlens.sources.listing import ingested_lines
from fleetlens.plans.log_queries import MESSAGE_ROWS_SQL


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return ingested_lines(T.log_files(spark, root), T.log_lines(spark, root))


def _host_ts(spark: SparkSession, root: str, epoch_seconds: bool = True) -> DataFrame:
    """Messages with a usable host and a whole-number timestamp."""
    return M.with_timestamp(M.host_messages(_lines(spark, root)), epoch_seconds)


def daily_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per host and UTC day of their timestamp (late lines count on their own day)."""
    rows = _host_ts(spark, root)
    return rows.groupBy(J.utc_day(F.col("timestamp")).alias("day"), "host").agg(F.count(F.lit(1)).alias("n"))


def hourly_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per host in whole UTC hours."""
    rows = _host_ts(spark, root)
    start = F.timestamp_seconds(F.floor(F.col("timestamp") / F.lit(3600)) * F.lit(3600))
    return rows.groupBy(start.alias("window_start"), "host").agg(F.count(F.lit(1)).alias("n"))


def count_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (day, host), per day and overall in one result, tagged by level."""
    rows = _host_ts(spark, root).select(J.utc_day(F.col("timestamp")).alias("day"), "host")
    rolled = rows.rollup("day", "host").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return rolled.select("day", "host", level.alias("level"), "n")


def _metric_rows(spark: SparkSession, root: str, path: str = "cpu.idleTime") -> DataFrame:
    return M.with_metric(M.host_messages(_lines(spark, root)), path, "x")


def host_metric_summary(spark: SparkSession, root: str, path: str = "cpu.idleTime") -> DataFrame:
    """Per host min, max, mean and sample standard deviation of the metric at ``path``."""
    return X.metric_summary(_metric_rows(spark, root, path))


def metric_percentiles(spark: SparkSession, root: str, path: str = "cpu.idleTime") -> DataFrame:
    """Exact nearest-rank median, p95 and p99 of the metric per host."""
    return X.nearest_rank_percentiles(_metric_rows(spark, root, path))


def approx_metric_quantiles(spark: SparkSession, root: str, path: str = "cpu.idleTime") -> DataFrame:
    """Sketch-based median, p95 and p99 of the metric per host, one pass."""
    return X.approx_percentiles(_metric_rows(spark, root, path))


def top_busy_hosts(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top ``k`` hosts of each UTC day by mean combined CPU time."""
    rows = M.with_metric(_host_ts(spark, root), "cpu.combinedTime", "x")
    return X.top_hosts_per_day(rows.withColumn("day", J.utc_day(F.col("timestamp"))), k)


def metric_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per host Pearson correlation of idle share and memory use."""
    rows = M.with_metric(M.with_metric(M.host_messages(_lines(spark, root)), "cpu.idleTime", "x"), "memory.usedPercent", "y")
    return X.correlation(rows)


def fleet_tick_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide idle statistics per polling tick."""
    rows = M.with_metric(M.with_timestamp(M.host_messages(_lines(spark, root))), "cpu.idleTime", "x")
    return X.tick_summary(rows)


def metric_zscore_outliers(spark: SparkSession, root: str, z: float = 3.0, path: str = "cpu.idleTime") -> DataFrame:
    """Messages whose metric is more than ``z`` deviations from the host mean."""
    rows = M.with_metric(M.with_timestamp(M.host_messages(_lines(spark, root))), path, "x")
    return X.zscore_outliers(rows, z)


def moving_average_idle(spark: SparkSession, root: str, w: int = 5) -> DataFrame:
    """Each host's idle share smoothed over its last ``w`` reports."""
    rows = M.with_metric(M.with_timestamp(M.host_messages(_lines(spark, root))), "cpu.idleTime", "x")
    firsts = L.first_by_arrival(rows, ["host", "timestamp"], ["x"])
    return L.moving_average(firsts, w)


def distinct_hosts_per_tick(spark: SparkSession, root: str) -> DataFrame:
    """Per tick: messages, distinct hosts and repeated messages."""
    rows = _host_ts(spark, root, epoch_seconds=False)
    out = rows.groupBy("timestamp").agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("host").alias("hosts"))
    return out.withColumn("repeated", F.col("messages") - F.col("hosts"))


def tick_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Per tick: the distinct hosts that reported, in binary string order."""
    rows = _host_ts(spark, root, epoch_seconds=False)
    out = rows.groupBy("timestamp").agg(F.array_sort(F.collect_set("host")).alias("hosts"))
    return out.withColumn("n", F.size("hosts").cast("bigint"))


def tick_completeness_by_day(spark: SparkSession, root: str, expected: int = 7) -> DataFrame:
    """Per UTC day: ticks, and how many were complete, short or over ``expected``."""
    per_tick = _host_ts(spark, root).groupBy("timestamp").agg(F.count(F.lit(1)).alias("n"))
    day = J.utc_day(F.col("timestamp")).alias("day")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return per_tick.groupBy(day).agg(
        F.count(F.lit(1)).alias("ticks"),
        count_if(F.col("n") == expected).alias("complete"),
        count_if(F.col("n") < expected).alias("short"),
        count_if(F.col("n") > expected).alias("over"),
    )


def metric_histogram_by_day(spark: SparkSession, root: str, path: str = "cpu.idleTime") -> DataFrame:
    """Per file day, host and three-decimal bucket: message counts (mergeable over days)."""
    rows = _metric_rows(spark, root, path)
    return rows.groupBy("log_date", "host", M.bucket_of(F.col("x")).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per (host, timestamp) with copies, distinct texts and the first copy."""
    return L.dedupe_messages(_host_ts(spark, root, epoch_seconds=False))


def reporting_gaps(spark: SparkSession, root: str, g: int = 3600) -> DataFrame:
    """Silences longer than ``g`` seconds between consecutive reports of a host."""
    ticks = _host_ts(spark, root).select("host", "timestamp").distinct()
    return L.reporting_gaps(ticks, g)


def host_sessions(spark: SparkSession, root: str, g: int = 3600) -> DataFrame:
    """Sessions of continuous reporting per host, split at silences longer than ``g``."""
    return L.host_sessions(_host_ts(spark, root), g)


def approx_distinct_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: estimated distinct hosts and the exact message count."""
    rows = _host_ts(spark, root).withColumn("day", J.utc_day(F.col("timestamp")))
    return rows.groupBy("day").agg(
        F.approx_count_distinct("host", K.DISTINCT_RSD).alias("hosts_est"), F.count(F.lit(1)).alias("messages")
    )


# DuckDB statement of the ingested lines (first version of each loadable name).
INGESTED_LINES_SQL = """
ing AS (
  SELECT l.file_id, l.line_offset, l.value
  FROM log_lines l
  JOIN (
    SELECT file_id FROM (
      SELECT file_id, row_number() OVER (PARTITION BY collector, name ORDER BY arrival, file_id) AS rn
      FROM log_files
      WHERE NOT is_dir AND strpos(name, '/') = 0
        AND NOT (starts_with(name, '.') OR starts_with(name, '_') OR ends_with(name, 'data.log') OR ends_with(name, 'log.log'))
    ) WHERE rn = 1
  ) f USING (file_id)
),
"""

DAILY_HOST_COUNTS_SQL = (
    "WITH "
    + INGESTED_LINES_SQL
    + MESSAGE_ROWS_SQL.format(source="ing")
    + """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, host, count(*) AS n
FROM msgs WHERE host IS NOT NULL AND ts BETWEEN 1000000000 AND 10000000000 GROUP BY ALL
"""
)


def host_load_clusters(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Hosts grouped by their daily CPU and memory load profile (k-means)."""
    from fleetlens.operators import models

    rows = M.with_metric(M.with_metric(_host_ts(spark, root), "cpu.combinedTime", "cpu"), "memory.usedPercent", "mem")
    return models.load_clusters(models.hourly_profile(rows), k)


def idle_forecast(spark: SparkSession, root: str, horizon_hours: int = 6) -> DataFrame:
    """Next hours of each host's idle share from its time-of-day profile."""
    from fleetlens.operators import models

    rows = M.with_metric(_host_ts(spark, root), "cpu.idleTime", "x")
    return models.idle_forecast(rows, horizon_hours)


def archive_reconciliation(
    spark: SparkSession, root: str, start: int = 1756684800, end: int = 1756728000
) -> DataFrame:
    """Archive against logs by (host, timestamp) where both cover [start, end).

    Only timestamps that occur in the archive are compared (the archive kept
    some rounds only); log hosts must be JSON strings.  Idle shares come from
    the first line by arrival, file_id, line_offset and from one archive row.
    """
    from fleetlens.operators.archive import reconcile

    logs = M.with_timestamp(M.messages(_lines(spark, root)), epoch_seconds=True)
    node = J.node_at(F.col("msg"), J.HOST)
    logs = logs.where(J.json_type(node) == "string").select(
        F.try_variant_get(node, "$", "string").alias("host"),
        "timestamp",
        "arrival",
        "file_id",
        "line_offset",
        J.number_at(F.col("msg"), J.IDLE).alias("idle"),
    )
    return reconcile(T.snapshots(spark, root), logs, start, end)
