"""Named queries over the typed message archive (``snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import archive as A
from fleetlens.sources import tables as T


def latest_snapshot_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Each host's most recent archived time, idle share, memory use, cores and RAM."""
    return A.latest_per_host(T.snapshots(spark, root))


def host_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per host reporting span and hardware ranges."""
    return A.host_inventory(T.snapshots(spark, root))


def host_config_changes(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each host's hardware configuration."""
    return A.config_history(T.snapshots(spark, root))


def per_core_idle(spark: SparkSession, root: str) -> DataFrame:
    """Mean idle share per host and core position."""
    return A.per_core_idle(T.snapshots(spark, root))


def disk_usage_latest(spark: SparkSession, root: str) -> DataFrame:
    """Every mount as of each host's latest report with mounts."""
    return A.disk_usage_latest(T.snapshots(spark, root))


def disk_full_alerts(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Mounts at or above ``threshold`` used fraction in their latest report."""
    return A.disk_full_alerts(A.disk_usage_latest(T.snapshots(spark, root)), threshold)


def mount_growth(spark: SparkSession, root: str) -> DataFrame:
    """Used megabytes gained per day by each mount."""
    return A.mount_growth(T.snapshots(spark, root))


def disk_fill_eta(spark: SparkSession, root: str) -> DataFrame:
    """Days until each mount is full at its growth so far."""
    return A.disk_fill_eta(T.snapshots(spark, root))


def memory_pressure(spark: SparkSession, root: str, threshold: float = 90.0) -> DataFrame:
    """Share of each host's reports with memory use above ``threshold`` percent."""
    return A.memory_pressure(T.snapshots(spark, root), threshold)


def logged_in_users(spark: SparkSession, root: str) -> DataFrame:
    """Users logged in per host and UTC day."""
    return A.logged_in_users(T.snapshots(spark, root))


def user_host_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per user: hosts, reports and first and last time seen."""
    return A.user_host_spread(T.snapshots(spark, root))


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct logged-in users per host."""
    return A.approx_distinct_users(T.snapshots(spark, root))


# DuckDB statements of some archive queries, used to test them.
HOST_INVENTORY_SQL = """
SELECT machineIP AS host, count(*) AS rows, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
  CAST(min(CASE WHEN cpu.cores IS NOT NULL THEN len(cpu.cores) END) AS INTEGER) AS min_cores,
  CAST(max(CASE WHEN cpu.cores IS NOT NULL THEN len(cpu.cores) END) AS INTEGER) AS max_cores,
  min(memory.ram) AS min_ram, max(memory.ram) AS max_ram
FROM snapshots WHERE machineIP IS NOT NULL GROUP BY machineIP
"""

MEMORY_PRESSURE_SQL = """
SELECT machineIP AS host, count(*) AS samples, count(*) FILTER (WHERE memory.usedPercent > 90) AS high,
  count(*) FILTER (WHERE memory.usedPercent > 90) / count(*) AS share
FROM snapshots WHERE machineIP IS NOT NULL AND memory.usedPercent IS NOT NULL GROUP BY machineIP
"""

PER_CORE_IDLE_SQL = """
SELECT machineIP AS host, CAST(i AS INTEGER) AS core, count(*) AS samples, avg(cpu.cores[i + 1].idleTime) AS avg_idle
FROM snapshots, range(len(cpu.cores)) r(i)
WHERE machineIP IS NOT NULL AND cpu.cores IS NOT NULL AND cpu.cores[i + 1].idleTime IS NOT NULL
GROUP BY ALL
"""

USER_HOST_SPREAD_SQL = """
SELECT u AS "user", count(DISTINCT machineIP) AS hosts, count(*) AS reports,
  min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (
  SELECT machineIP, timestamp, unnest(list_distinct(users.logInUsers)) AS u
  FROM snapshots WHERE machineIP IS NOT NULL AND timestamp IS NOT NULL
) WHERE u IS NOT NULL GROUP BY u
"""

# DuckDB statement of disk_fill_eta, used to test it.
DISK_FILL_ETA_SQL = """
WITH m AS (
  SELECT machineIP AS host, timestamp AS ts, unnest(fileSystems.fileSystems) AS d FROM snapshots
  WHERE machineIP IS NOT NULL AND timestamp IS NOT NULL
), ok AS (
  SELECT host, d.dirName AS dir_name, ts, d.usedMB AS used, d.totalMB AS total FROM m
  WHERE d.dirName IS NOT NULL AND d.totalMB > 0 AND d.usedMB IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY host, dir_name ORDER BY ts, used DESC, total DESC) AS a,
    row_number() OVER (PARTITION BY host, dir_name ORDER BY ts DESC, used DESC, total DESC) AS b FROM ok
), ends AS (
  SELECT l.host, l.dir_name, l.ts AS last_ts, l.used AS used_mb, l.total AS total_mb,
    CASE WHEN l.ts > f.ts THEN (l.used - f.used) / ((l.ts - f.ts) / 86400.0) END AS mb_per_day
  FROM ranked l JOIN ranked f ON l.host = f.host AND l.dir_name = f.dir_name AND l.b = 1 AND f.a = 1
)
SELECT *, CASE WHEN used_mb >= total_mb THEN 0.0 WHEN mb_per_day > 0 THEN (total_mb - used_mb) / mb_per_day END AS days_left
FROM ends
"""
