"""Keeps the typed archive up to date from the collectors' folders, in one command."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.json import materialize
from fleetlens.operators import landing
from fleetlens.sources import ingest, versioned
from fleetlens.streaming.tables import line_stream

LEDGER = "batch bigint, lines bigint, landed bigint, quarantined bigint, new_keys bigint, replaced_keys bigint, archive_rows bigint"
KEY = ["machineIP", "timestamp"]


def numbered_lines(batch: DataFrame) -> DataFrame:
    """Newly ingested lines with ``file_id`` (``collector/file_name``) and ``line_offset``, the line's number in its file from 0."""
    file = ["collector", "file_name"]
    blocks = batch.groupBy(*file, "block_start").agg(F.min("position").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*file).orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    # One small row for each block of a file: sent to the lines, so that these are neither moved nor gathered by file.
    return batch.join(F.broadcast(blocks), [*file, "block_start"]).select(
        "log_date",
        "value",
        F.col("loaded_at").alias("arrival"),
        F.concat_ws("/", *file).alias("file_id"),
        (F.col("_before") + F.col("position") - F.col("_first")).alias("line_offset"),
    )


def refresh_archive(spark: SparkSession, collectors: str, root: str) -> DataFrame:
    """Load the new files below ``collectors``, land their messages, merge these into the archive, and return the ledger.

    Below ``root`` lie the tables ``lines`` (as ingested), ``landed`` (by batch, outcome and day; what is not
    a message is the quarantine), ``archive`` (versions; the first must exist) and ``ledger`` (one row a run).
    Everything that a batch writes is named after the batch, so a run that follows a stop repeats the
    unfinished batch over its own traces: nothing is loaded, landed or merged twice.  Such a run adds a
    row for the repeated batch and one for what it found beyond that."""
    archive, ledger = f"{root}/archive", f"{root}/ledger"
    ingest.ingest_logs(spark, f"{collectors}/*", f"{root}/lines", f"{root}/lines_checkpoint")
    recorded: list[int] = []

    def record(row: tuple) -> None:
        run = versioned.current_version(spark, ledger)
        unfinished = run > 0 and row[0] is not None and spark.read.parquet(f"{ledger}/v={run}").first()["batch"] == row[0]
        versioned.write_version(spark.createDataFrame([row], LEDGER), ledger, run if unfinished else run + 1)
        recorded.append(run)

    def land(batch: DataFrame, batch_id: int) -> None:
        # Version 1 is the archive before the first batch.
        base = spark.read.parquet(f"{archive}/v={batch_id + 1}")
        table = f"{root}/landed/batch={batch_id}"
        rows = landing.landed_lines(numbered_lines(batch), ["arrival", "log_date"])
        rows.write.mode("overwrite").partitionBy("outcome", "log_date").parquet(table)
        landed = spark.read.parquet(table)
        messages = landed.where("outcome = 'message'")
        keys = materialize(messages.select(KEY).dropna().distinct())
        replaced = keys.join(base, KEY, "left_semi").count()
        versioned.write_version(landing.merge_into_archive(base, messages), archive, batch_id + 2)
        lines, good = landed.count(), messages.count()
        after = spark.read.parquet(f"{archive}/v={batch_id + 2}").count()
        record((batch_id, lines, good, lines - good, keys.count() - replaced, replaced, after))

    stream = line_stream(spark, f"{root}/lines").writeStream.foreachBatch(land)
    stream.option("checkpointLocation", f"{root}/landed_checkpoint").trigger(availableNow=True).start().awaitTermination()
    if not recorded:
        record((None, 0, 0, 0, 0, 0, versioned.read_current(spark, archive).count()))
    return spark.read.schema(f"{LEDGER}, v int").parquet(ledger).select(F.col("v").alias("run"), *[c.split()[0] for c in LEDGER.split(", ")[1:]])
