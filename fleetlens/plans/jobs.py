"""The reporting jobs, from log files and the archive to reports.

* :func:`count_messages_job`: messages per host over chosen days of rotated logs.
* :func:`find_missing_messages_job`: ticks whose message count is not the
  expected one, from a strictly parsed folder, in time order, as one file.
* :func:`stat_distribution_job`: each host's histogram of one metric.
* :func:`hourly_history_job`: load figures per host and hour, from the archive.
* :func:`find_missing_hosts_job`: which hosts were missing from which polling round.
* :func:`metric_shift_job`: how far each host's metric moved from day to day.
* :func:`source_deletion_audit_job`: which source files hold nothing that was not loaded.
* :func:`core_hours_job`: core-hours that each host offered and used per day.
* :func:`collector_health_job`: how polling went, from the collectors' text logs.
* :func:`share_archive_job`: a copy of the archive with pseudonyms, for outsiders.

Each job takes its input and output locations as arguments and replaces
earlier output.  Each returns the rows it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import archive as A
from fleetlens.operators import capacity, collectors, sharing
from fleetlens.operators import messages as M
from fleetlens.operators import rounds as R
from fleetlens.operators import stats as S
from fleetlens.sources import logs, versioned

DEFAULT_DAYS = (dt.date(2025, 9, 1), dt.date(2025, 9, 2), dt.date(2025, 9, 3))


def count_messages_job(
    spark: SparkSession,
    folders: Sequence[str],
    out: str,
    days: Iterable[dt.date] = DEFAULT_DAYS,
) -> DataFrame:
    """Count messages per host over the chosen days' files of every folder and
    write ``host<TAB>n`` lines to ``out``.  A missing day file fails the job;
    unusable lines are skipped."""
    lines = logs.read_log_days(spark, folders, days)
    counts = S.count_by_host(lines)
    logs.write_report(counts, "host", "n", out)
    return spark.read.option("lineSep", "\n").text(out).select(
        F.split_part(F.col("value"), F.lit("\t"), F.lit(1)).alias("host"),
        F.split_part(F.col("value"), F.lit("\t"), F.lit(2)).cast("bigint").alias("n"),
    )


def find_missing_messages_job(spark: SparkSession, folder: str, out: str, expected: int = 7) -> DataFrame:
    """Strictly parse every file of ``folder``, count messages per exact
    timestamp and write the ticks whose count differs from ``expected`` as
    one ``label<TAB>n`` file in time order.

    One unusable line fails the job before anything is written: the (small)
    per-tick result is checkpointed first, which runs the strict parse, and
    only then is the old report replaced.
    """
    lines = logs.read_logs(spark, [folder])
    ticks = M.parse_strict(lines, keep=()).groupBy("timestamp").agg(F.count(F.lit(1)).alias("n"))
    short_or_over = S.incomplete_ticks(ticks, expected).checkpoint(eager=True)
    report = S.tick_report(short_or_over)
    logs.write_single_report(report, "tick_label", "n", out)
    return report.select("tick_label", "n")


def stat_distribution_job(lines: DataFrame, out: str, path: str = "cpu.idleTime") -> DataFrame:
    """Each host's three-decimal histogram of the metric at ``path`` over ``lines`` (``value``), which may come
    from the ingested table or from raw log folders, written as ``host<TAB>histogram`` lines."""
    report = S.histogram_report(S.metric_histogram(lines, path))
    logs.write_report(report, "host", "histogram", out)
    return report


def hourly_history_job(archive: DataFrame, table: str) -> DataFrame:
    """Load figures per host and hour of the whole ``archive``, stored as the next version of ``table``."""
    spark = archive.sparkSession
    versioned.write_next(spark, A.hourly_history(archive), table)
    return versioned.read_current(spark, table)


def find_missing_hosts_job(lines: DataFrame, out: str, expected: int = 7) -> DataFrame:
    """Hosts missing from polling rounds of ``expected`` hosts, over ingested ``lines`` (``collector``, ``value``),
    written as ``host<TAB>timestamp<TAB>last_seen`` lines in time order."""
    reports = M.with_timestamp(M.host_messages(lines), epoch_seconds=True).select("collector", "host", "timestamp")
    missing = R.missing_hosts(reports, expected).checkpoint(eager=True)
    logs.write_rows(missing.orderBy("timestamp", "host"), out)
    return missing


def metric_shift_job(
    spark: SparkSession,
    folders: Sequence[str],
    out: str,
    path: str = "cpu.idleTime",
    days: Iterable[dt.date] = DEFAULT_DAYS,
) -> DataFrame:
    """How far each host's distribution of the metric at ``path`` moved between neighbouring chosen ``days``,
    written as tab-separated lines.  A missing day file fails the job; unusable lines are skipped."""
    days = sorted(set(days))
    rows = M.with_metric(M.host_messages(logs.read_log_days(spark, folders, days)), path)
    histogram = rows.groupBy("host", "log_date", M.bucket_of(F.col("x")).alias("bucket")).agg(F.count("*").alias("n"))
    shifts = S.distribution_shift(histogram, days).checkpoint(eager=True)
    logs.write_rows(shifts, out)
    return shifts


def source_deletion_audit_job(spark: SparkSession, folders: Sequence[str], ingested: DataFrame) -> DataFrame:
    """For each source file its lines, how many of them the ``ingested`` table lacks, and whether it may be deleted.

    Texts are compared exactly, each as often as it occurs, within one collector.  Only digests and
    their counts are shuffled.  Live files must stay.  No source file is touched."""
    text = F.sha2("value", 256).alias("text")
    source = logs.read_logs(spark, folders).select(
        F.split_part("source_file", F.lit("/"), F.lit(1)).alias("collector"),
        F.split_part("source_file", F.lit("/"), F.lit(2)).alias("file_name"),
        text,
    )
    there = source.groupBy("collector", "file_name", "text").agg(F.count("*").alias("n"))
    loaded = ingested.select("collector", text).groupBy("collector", "text").agg(F.count("*").alias("loaded"))
    lacking = F.greatest(F.lit(0), F.col("n") - F.coalesce("loaded", F.lit(0)))
    files = there.join(loaded, ["collector", "text"], "left").groupBy("collector", "file_name")
    live = F.col("file_name").endswith("data.log") | F.col("file_name").endswith("log.log")
    return files.agg(F.sum("n").alias("lines"), F.sum(lacking).alias("unloaded")).withColumn(
        "deletable", (F.col("unloaded") == 0) & ~live
    )


def core_hours_job(archive: DataFrame, table: str, hold: int = 3600) -> DataFrame:
    """Core-hours per host and UTC day of the whole ``archive``, stored as the next version of ``table``."""
    spark = archive.sparkSession
    versioned.write_next(spark, capacity.core_hours(archive, hold), table)
    return versioned.read_current(spark, table)


def collector_health_job(lines: DataFrame, table: str) -> DataFrame:
    """Hourly figures about polling from ingested ``lines`` (``collector``, ``file_name``, ``value``) of collectors' text logs.

    Below ``table``, ``hours`` holds the figures and ``quarantine`` the lines that are no log entries, with
    collector and file name; both replace what was there.  Entries and quarantined lines add up to the input."""
    found = collectors.entries(lines.where(F.col("file_name").startswith("log.log.")).select("collector", "file_name", "value"))
    is_entry = F.col("time").isNotNull()
    found.where(~is_entry).select("collector", "file_name", "value").write.mode("overwrite").parquet(f"{table}/quarantine")
    collectors.collector_health(found.where(is_entry)).write.mode("overwrite").parquet(f"{table}/hours")
    return lines.sparkSession.read.parquet(f"{table}/hours")


def share_archive_job(archive: DataFrame, folder: str, secret: str) -> DataFrame:
    """Write a copy of ``archive`` with pseudonyms to ``folder``, replacing an earlier copy there.

    Neither the secret nor the texts behind the pseudonyms are stored with the copy.  Spark's query plans hold
    keys made from the secret, so keep event logs of this job private."""
    sharing.pseudonymous(archive, secret).write.mode("overwrite").parquet(folder)
    return archive.sparkSession.read.parquet(folder)
