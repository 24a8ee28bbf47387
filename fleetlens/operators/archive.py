"""Operators over the typed message archive (``snapshots``).

The archive has the message schema as Spark structs; any column or nested
field can be null, lists can be empty, rows may be stored twice and come in
no order.  Per-host "latest" picks are aggregates (maximum of a struct led by
the timestamp), which Spark combines per task before the shuffle; windows are
used only on small derived tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.json import utc_day

# The typed message schema of the archive and of landed message tables.
MESSAGE_SCHEMA = (
    "timestamp bigint, machineIP string, "
    "cpu struct<type:string,userTime:double,sysTime:double,combinedTime:double,idleTime:double,"
    "cores:array<struct<userTime:double,sysTime:double,combinedTime:double,idleTime:double>>>, "
    "memory struct<type:string,used:bigint,actualUsed:bigint,freePercent:double,actualFree:bigint,"
    "ram:bigint,usedPercent:double,free:bigint,total:bigint>, "
    "fileSystems struct<fileSystems:array<struct<devName:string,dirName:string,typeName:string,"
    "sysTypeName:string,totalMB:bigint,usedMB:bigint,usedPercentage:double>>>, "
    "users struct<logInUsers:array<string>>"
)
MESSAGE_COLUMNS = ["timestamp", "machineIP", "cpu", "memory", "fileSystems", "users"]


def latest_per_host(snap: DataFrame) -> DataFrame:
    """Each host's most recent archived state: time, idle, memory use, cores, RAM."""
    rows = snap.where(F.col("machineIP").isNotNull() & F.col("timestamp").isNotNull())
    state = F.struct(
        F.col("timestamp"),
        F.col("cpu.idleTime").alias("idle"),
        F.col("memory.usedPercent").alias("used_percent"),
        F.size("cpu.cores").alias("ncores"),
        F.col("memory.ram").alias("ram"),
    )
    latest = rows.groupBy(F.col("machineIP").alias("host")).agg(F.max(state).alias("s"))
    return latest.select(
        "host",
        "s.timestamp",
        "s.idle",
        "s.used_percent",
        F.when(F.col("s.ncores") >= 0, F.col("s.ncores")).cast("int").alias("ncores"),
        "s.ram",
    )


def host_inventory(snap: DataFrame) -> DataFrame:
    """Per host: rows, first and last report, core-count and RAM ranges."""
    rows = snap.where(F.col("machineIP").isNotNull())
    ncores = F.when(F.col("cpu.cores").isNotNull(), F.size("cpu.cores"))
    return rows.groupBy(F.col("machineIP").alias("host")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min(ncores).cast("int").alias("min_cores"),
        F.max(ncores).cast("int").alias("max_cores"),
        F.min("memory.ram").alias("min_ram"),
        F.max("memory.ram").alias("max_ram"),
    )


def config_history(snap: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Validity intervals of each host's hardware configuration.

    Configuration = (core count, RAM, sorted distinct mount points).  Rows are
    first reduced to distinct (host, timestamp, configuration); the previous
    configuration of each row comes from a window per (host, day) plus the
    last configuration of the host's previous day, so one host's timeline is
    spread over tasks.  Only the change rows (few) go through the final window.
    """
    rows = snap.where(
        F.col("machineIP").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("cpu.cores").isNotNull()
        & F.col("memory.ram").isNotNull()
        & F.col("fileSystems.fileSystems").isNotNull()
    )
    mounts = F.array_sort(F.array_distinct(F.filter(F.col("fileSystems.fileSystems.dirName"), lambda d: d.isNotNull())))
    conf = rows.select(
        F.col("machineIP").alias("host"),
        "timestamp",
        F.size("cpu.cores").cast("int").alias("ncores"),
        F.col("memory.ram").alias("ram"),
        mounts.alias("mounts"),
    ).distinct()
    conf = conf.withColumn("_cfg", F.struct("ncores", "ram", "mounts"))
    conf = conf.withColumn("_bucket", F.floor(F.col("timestamp") / F.lit(bucket_seconds)))
    order = Window.partitionBy("host", "_bucket").orderBy("timestamp", F.to_json("_cfg"))
    local = conf.withColumn("_prev", F.lag("_cfg").over(order))
    last = conf.groupBy("host", "_bucket").agg(F.max(F.struct("timestamp", F.to_json("_cfg").alias("_k"), "_cfg")).alias("_last"))
    chain = Window.partitionBy("host").orderBy("_bucket")
    carried = last.withColumn("_carry", F.lag(F.col("_last._cfg")).over(chain)).select("host", "_bucket", "_carry")
    linked = local.join(carried, ["host", "_bucket"]).withColumn("_before", F.coalesce("_prev", "_carry"))
    starts = linked.where(F.col("_before").isNull() | (F.col("_before") != F.col("_cfg")))
    nxt = Window.partitionBy("host").orderBy("timestamp", F.to_json("_cfg"))
    return starts.select(
        "host",
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(nxt).alias("valid_to"),
        "ncores",
        "ram",
        "mounts",
    )


def per_core_idle(snap: DataFrame) -> DataFrame:
    """Mean idle share per host and core position (zero-based)."""
    rows = snap.where(F.col("machineIP").isNotNull() & F.col("cpu.cores").isNotNull())
    cores = rows.select(F.col("machineIP").alias("host"), F.posexplode("cpu.cores").alias("core", "c"))
    idle = cores.where(F.col("c.idleTime").isNotNull())
    return idle.groupBy("host", F.col("core").cast("int").alias("core")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("c.idleTime").alias("avg_idle")
    )


def disk_usage_latest(snap: DataFrame) -> DataFrame:
    """Every mount of each host's latest report that lists mounts."""
    rows = snap.where(
        F.col("machineIP").isNotNull() & F.col("timestamp").isNotNull() & (F.size("fileSystems.fileSystems") > 0)
    )
    latest = rows.groupBy(F.col("machineIP").alias("host")).agg(
        F.max(F.struct("timestamp", F.col("fileSystems.fileSystems").alias("fs"))).alias("s")
    )
    mounts = latest.select("host", F.col("s.timestamp").alias("timestamp"), F.posexplode("s.fs").alias("pos", "m"))
    mounts = mounts.where(F.col("m.dirName").isNotNull())
    first = mounts.groupBy("host", "timestamp", F.col("m.dirName").alias("dir_name")).agg(F.min(F.struct("pos", "m")).alias("f"))
    return first.select(
        "host",
        "timestamp",
        "dir_name",
        F.col("f.m.devName").alias("dev_name"),
        F.col("f.m.typeName").alias("type_name"),
        F.col("f.m.totalMB").alias("total_mb"),
        F.col("f.m.usedMB").alias("used_mb"),
        F.col("f.m.usedPercentage").alias("used_fraction"),
    )


def disk_full_alerts(usage: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Mounts whose latest used fraction (0 to 1) is at or above ``threshold``."""
    return usage.where((F.col("total_mb") > 0) & (F.col("used_fraction") >= threshold)).select(
        "host", "dir_name", "used_mb", "total_mb", "used_fraction"
    )


def mount_growth(snap: DataFrame) -> DataFrame:
    """Used megabytes gained per day by each mount between its first and last report."""
    rows = snap.where(F.col("machineIP").isNotNull() & F.col("timestamp").isNotNull())
    mounts = rows.select(F.col("machineIP").alias("host"), "timestamp", F.explode("fileSystems.fileSystems").alias("m"))
    ok = mounts.where(F.col("m.dirName").isNotNull() & (F.col("m.totalMB") > 0) & F.col("m.usedMB").isNotNull())
    ends = ok.groupBy("host", F.col("m.dirName").alias("dir_name")).agg(
        F.min(F.struct("timestamp", F.col("m.usedMB").alias("used"))).alias("f"),
        F.max(F.struct("timestamp", F.col("m.usedMB").alias("used"))).alias("l"),
    )
    span = F.col("l.timestamp") - F.col("f.timestamp")
    growth = F.col("l.used") - F.col("f.used")
    return ends.select(
        "host",
        "dir_name",
        F.col("f.timestamp").alias("first_ts"),
        F.col("l.timestamp").alias("last_ts"),
        F.col("f.used").alias("first_used_mb"),
        F.col("l.used").alias("last_used_mb"),
        growth.alias("growth_mb"),
        F.when(span != 0, growth / (span / F.lit(86400.0))).alias("mb_per_day"),
    )


def disk_fill_eta(snap: DataFrame) -> DataFrame:
    """Days from each mount's last report until it is full, at its growth between first and last report.

    ``mb_per_day`` is null with one report time; ``days_left`` is 0 for a full mount and null for one that
    isn't filling.  Of several elements at one time the fullest counts."""
    rows = snap.where(F.col("machineIP").isNotNull() & F.col("timestamp").isNotNull())
    mounts = rows.select(F.col("machineIP").alias("host"), "timestamp", F.explode("fileSystems.fileSystems").alias("m"))
    ok = mounts.where(F.col("m.dirName").isNotNull() & (F.col("m.totalMB") > 0) & F.col("m.usedMB").isNotNull())
    element = lambda time: F.struct(time.alias("time"), F.col("m.usedMB").alias("used"), F.col("m.totalMB").alias("total"))
    ends = ok.groupBy("host", F.col("m.dirName").alias("dir_name")).agg(
        F.max(element(-F.col("timestamp"))).alias("f"), F.max(element(F.col("timestamp"))).alias("l")
    )
    seconds = F.col("l.time") + F.col("f.time")
    rate = F.when(seconds != 0, (F.col("l.used") - F.col("f.used")) / (seconds / F.lit(86400.0)))
    rated = ends.withColumn("mb_per_day", rate)
    left = F.when(F.col("l.used") >= F.col("l.total"), 0.0).when(
        F.col("mb_per_day") > 0, (F.col("l.total") - F.col("l.used")) / F.col("mb_per_day")
    )
    return rated.select(
        "host",
        "dir_name",
        F.col("l.time").alias("last_ts"),
        F.col("l.used").alias("used_mb"),
        F.col("l.total").alias("total_mb"),
        "mb_per_day",
        left.alias("days_left"),
    )


def hourly_history(snap: DataFrame) -> DataFrame:
    """Reports, idle share, memory and fullest disk per host and UTC hour; values that aren't finite are left out."""
    finite = lambda x: F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)
    rows = snap.where(F.col("machineIP").isNotNull() & F.col("timestamp").between(10**9, 10**10))
    disks = F.array_max(F.transform("fileSystems.fileSystems", lambda m: finite(m["usedPercentage"])))
    hour = F.timestamp_seconds(F.floor(F.col("timestamp") / 3600) * 3600)
    idle, memory = finite(F.col("cpu.idleTime")), finite(F.col("memory.usedPercent"))
    return rows.groupBy(F.col("machineIP").alias("host"), hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(idle).alias("avg_idle"),
        F.min(idle).alias("min_idle"),
        F.avg(memory).alias("avg_used_percent"),
        F.max(memory).alias("max_used_percent"),
        F.max(disks).alias("max_disk_fraction"),
    )


def memory_pressure(snap: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Share of each host's reports with memory use (0 to 100) above ``threshold``."""
    rows = snap.where(F.col("machineIP").isNotNull() & F.col("memory.usedPercent").isNotNull())
    high = F.sum(F.when(F.col("memory.usedPercent") > threshold, 1).otherwise(0))
    return rows.groupBy(F.col("machineIP").alias("host")).agg(
        F.count(F.lit(1)).alias("samples"), high.cast("bigint").alias("high")
    ).withColumn("share", F.col("high") / F.col("samples"))


def _logins(snap: DataFrame) -> DataFrame:
    """One row per (report, user name listed in it); a name listed twice in one
    report counts once for that report."""
    rows = snap.where(F.col("machineIP").isNotNull() & F.col("timestamp").isNotNull())
    names = F.array_distinct(F.col("users.logInUsers"))
    users = rows.select(F.col("machineIP").alias("host"), "timestamp", F.explode(names).alias("user"))
    return users.where(F.col("user").isNotNull())


def logged_in_users(snap: DataFrame) -> DataFrame:
    """Users seen logged in per host and UTC day, sorted, without repeats."""
    per_day = _logins(snap).groupBy("host", utc_day(F.col("timestamp")).alias("day")).agg(
        F.array_sort(F.collect_set("user")).alias("users")
    )
    return per_day.withColumn("n", F.size("users").cast("bigint"))


def user_host_spread(snap: DataFrame) -> DataFrame:
    """Per user name: distinct hosts, reports listing it, first and last time seen."""
    return _logins(snap).groupBy("user").agg(
        F.count_distinct("host").alias("hosts"),
        F.count(F.lit(1)).alias("reports"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def approx_distinct_users(snap: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct user names per host (any timestamp)."""
    rows = snap.where(F.col("machineIP").isNotNull())
    users = rows.select(F.col("machineIP").alias("host"), F.explode("users.logInUsers").alias("user"))
    return users.where(F.col("user").isNotNull()).groupBy("host").agg(
        F.approx_count_distinct("user", rsd).alias("users_est")
    )


def reconcile(snap: DataFrame, logs: DataFrame, start: int, end: int) -> DataFrame:
    """Compare archive rows and log messages by (host, timestamp) in [start, end).

    ``logs`` carries ``host, timestamp, arrival, file_id, line_offset, idle``.
    Keys are restricted to timestamps present in the archive.  Each side is
    reduced to one row per key first (partial aggregation), then the two are
    full-outer joined on the key.
    """
    in_window = (F.col("timestamp") >= start) & (F.col("timestamp") < end)
    archived = snap.where(F.col("machineIP").isNotNull() & F.col("timestamp").isNotNull() & in_window)
    finite = F.when(~F.isnan("cpu.idleTime") & (F.abs("cpu.idleTime") < float("inf")), F.col("cpu.idleTime"))
    arch = archived.groupBy(F.col("machineIP").alias("host"), "timestamp").agg(
        F.min(F.struct(finite.isNull().alias("_missing"), finite.alias("idle"))).alias("_a")
    ).select("host", "timestamp", F.col("_a.idle").alias("archive_idle"))
    ticks = archived.select("timestamp").distinct()
    logged = logs.where(in_window).join(ticks, "timestamp", "left_semi")
    first = logged.groupBy("host", "timestamp").agg(
        F.min(F.struct("arrival", "file_id", "line_offset", "idle")).alias("_f")
    ).select("host", "timestamp", F.col("_f.idle").alias("log_idle"))
    both = arch.withColumn("_a", F.lit(True)).join(first.withColumn("_l", F.lit(True)), ["host", "timestamp"], "full_outer")
    return both.select(
        "host",
        "timestamp",
        F.coalesce("_a", F.lit(False)).alias("in_archive"),
        F.coalesce("_l", F.lit(False)).alias("in_logs"),
        "archive_idle",
        "log_idle",
        F.coalesce(F.col("archive_idle") == F.col("log_idle"), F.lit(False)).alias("same_idle"),
    )
