"""Computing time that the archive's hosts offered and used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def core_hours(archive: DataFrame, hold: int = 3600) -> DataFrame:
    """Core-hours per host and UTC day: ``host, day, covered_hours, offered, used``.

    A report stands for the time until the host's next one, and for ``hold`` seconds at most; time across
    midnight counts for both days.  Of several reports of a host at one time, only the one with the most
    cores in use counts.  Reports without a core list, a finite load or a plausible time are left out.

    A host's timeline is cut into stretches of a day or more, each with the reports that follow it within
    ``hold`` seconds, so a host that sends very many reports spreads over many tasks."""
    load, cores = F.col("cpu.combinedTime"), F.size("cpu.cores")
    finite = ~F.isnan(load) & (F.abs(load) < F.lit(float("inf")))
    usable = F.col("machineIP").isNotNull() & F.col("timestamp").between(10**9, 10**10) & finite & (cores > 0)
    busiest = F.max(F.struct((load * cores).alias("busy"), cores.alias("cores"))).alias("report")
    reports = archive.where(usable).groupBy(F.col("machineIP").alias("host"), "timestamp").agg(busiest)

    width = max(DAY, hold)
    own = F.floor(F.col("timestamp") / width)
    follows = F.col("timestamp") - own * width < hold
    stretches = F.when(follows, F.array(own, own - 1)).otherwise(F.array(own))
    spread = reports.select("*", own.alias("own"), F.explode(stretches).alias("stretch"))
    in_time = Window.partitionBy("host", "stretch").orderBy("timestamp")
    lasts = F.least(F.coalesce(F.lead("timestamp").over(in_time) - F.col("timestamp"), F.lit(hold)), F.lit(hold))
    held = spread.withColumn("end", F.col("timestamp") + lasts).where("stretch = own")

    days = F.sequence(F.floor(F.col("timestamp") / DAY), F.floor((F.col("end") - 1) / DAY))
    split = held.select("host", "timestamp", "end", "report.*", F.explode(days).alias("number"))
    start = F.greatest(F.col("timestamp"), F.col("number") * DAY)
    hours = (F.least(F.col("end"), (F.col("number") + 1) * DAY) - start) / 3600
    return split.groupBy("host", F.date_from_unix_date(F.col("number").cast("int")).alias("day")).agg(
        F.sum(hours).alias("covered_hours"),
        F.sum(F.col("cores") * hours).alias("offered"),
        F.sum(F.col("busy") * hours).alias("used"),
    )
