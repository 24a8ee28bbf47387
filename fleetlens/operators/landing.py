"""Landing raw lines as typed messages, and merging them into the archive.

Landing parses each line once into a VARIANT, reads all declared fields from it
at once and types them one by one, so one bad field (a string where a number belongs, an
object where a list belongs) nulls that field only.  Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.sources import versioned
from fleetlens.operators.archive import MESSAGE_COLUMNS

# Field names and kinds of the message schema, in schema order.
CORE_FIELDS = [("userTime", "double"), ("sysTime", "double"), ("combinedTime", "double"), ("idleTime", "double")]
CPU_FIELDS = [("type", "string")] + CORE_FIELDS
MEMORY_FIELDS = [
    ("type", "string"),
    ("used", "bigint"),
    ("actualUsed", "bigint"),
    ("freePercent", "double"),
    ("actualFree", "bigint"),
    ("ram", "bigint"),
    ("usedPercent", "double"),
    ("free", "bigint"),
    ("total", "bigint"),
]
MOUNT_FIELDS = [
    ("devName", "string"),
    ("dirName", "string"),
    ("typeName", "string"),
    ("sysTypeName", "string"),
    ("totalMB", "bigint"),
    ("usedMB", "bigint"),
    ("usedPercentage", "double"),
]

# How a field is read from the message, and made into its type.
_READ = {"double": "string", "bigint": "string", "string": "variant"}
_TYPED = {"double": J.number_of_text, "bigint": J.whole_of_text, "string": lambda node: J.scalar_text_at(node, ())}


def _type(fields: list[tuple[str, str]], **more: str) -> str:
    kinds = {name: _READ[kind] for name, kind in fields} | more
    return f"struct<{','.join(f'`{name}`:{kind}' for name, kind in kinds.items())}>"


_MESSAGE = _type(
    [("timestamp", "bigint"), ("machineIP", "string")],
    cpu=_type(CPU_FIELDS, cores=f"array<{_type(CORE_FIELDS)}>"),
    memory=_type(MEMORY_FIELDS),
    fileSystems=_type([], fileSystems=f"array<{_type(MOUNT_FIELDS)}>"),
    users=_type([], logInUsers="array<variant>"),
)


def _typed(node: Column, fields: list[tuple[str, str]], *more: Column) -> Column:
    return F.when(node.isNotNull(), F.struct(*[_TYPED[kind](node[name]).alias(name) for name, kind in fields], *more))


def message_fields(msg: Column) -> Column:
    """All fields of the message schema, read in one go as texts and JSON nodes; what doesn't fit is null."""
    return F.try_variant_get(msg, "$", _MESSAGE)


def typed_message(read: Column) -> list[Column]:
    """Columns of the message schema from what :func:`message_fields` read."""
    cpu, disks, users = read["cpu"], read["fileSystems"], read["users"]
    cores = F.transform(cpu["cores"], lambda e: _typed(e, CORE_FIELDS))
    mounts = F.transform(disks["fileSystems"], lambda e: _typed(e, MOUNT_FIELDS))
    names = F.transform(users["logInUsers"], _TYPED["string"])
    return [
        J.whole_of_text(read["timestamp"]).alias("timestamp"),
        J.scalar_text_at(read["machineIP"], ()).alias("machineIP"),
        _typed(cpu, CPU_FIELDS, cores.alias("cores")).alias("cpu"),
        _typed(read["memory"], MEMORY_FIELDS).alias("memory"),
        _typed(disks, [], mounts.alias("fileSystems")).alias("fileSystems"),
        _typed(users, [], names.alias("logInUsers")).alias("users"),
    ]


def landed_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Every line with its ``outcome``: ``message`` with the message schema filled in, or ``not_json`` or
    ``not_object`` with its text; beside the columns ``keep``, ``file_id`` and ``line_offset``."""
    keep = list(dict.fromkeys([*keep, "file_id", "line_offset"]))
    parsed = J.with_messages(lines)
    usable = F.col("msg").isNotNull()
    outcome = F.when(usable, "message").when(F.col("json_ok"), "not_object").otherwise("not_json")
    text = F.when(~usable, F.col("value")).alias("value")
    # Behind a generator, the fields are read once, however often the typed columns refer to them.
    fields = F.inline(F.array(F.struct(message_fields(F.col("msg")).alias("_read"))))
    read = parsed.select(*keep, outcome.alias("outcome"), text, fields)
    return read.select(*keep, "outcome", "value", *typed_message(F.col("_read")))


def land_messages(lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Write lines (with ``log_date``) to ``table`` and return its typed messages and its quarantine.

    Both are written in one pass, in folders by outcome and, below, by day, so each line is parsed once.
    Messages have ``log_date`` and the message schema; the quarantine has ``file_id``, ``line_offset``,
    ``value`` and ``reason``."""
    landed_lines(lines, ["log_date"]).write.mode("overwrite").partitionBy("outcome", "log_date").parquet(table)
    rows = lines.sparkSession.read.parquet(table)
    good = F.col("outcome") == "message"
    messages = rows.where(good).select("log_date", *MESSAGE_COLUMNS)
    return messages, rows.where(~good).select("file_id", "line_offset", "value", F.col("outcome").alias("reason"))


def quarantine_lines(lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Write raw lines to ``table`` by outcome in one pass and return the usable ones and the quarantine."""
    parsed = J.with_messages(lines)
    outcome = F.when(F.col("msg").isNotNull(), "message").when(F.col("json_ok"), "not_object").otherwise("not_json")
    split = parsed.select("file_id", "line_offset", "value", outcome.alias("outcome"))
    split.write.mode("overwrite").partitionBy("outcome").parquet(table)
    rows = lines.sparkSession.read.parquet(table)
    good = F.col("outcome") == "message"
    return rows.where(good).drop("outcome"), rows.where(~good).withColumnRenamed("outcome", "reason")


def merge_lines(lines: DataFrame, archive: str) -> DataFrame:
    """Merge the messages of ``lines`` into the versioned table ``archive`` and return its new version."""
    spark = lines.sparkSession
    landed = landed_lines(lines, ["arrival"]).where(F.col("outcome") == "message")
    versioned.write_next(spark, merge_into_archive(versioned.read_current(spark, archive), landed), archive)
    return versioned.read_current(spark, archive)


def merge_into_archive(archive: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert landed messages into the archive by (machineIP, timestamp).

    ``landed`` carries ``arrival``, ``file_id``, ``line_offset`` and the message
    columns.  For every key among the landed rows the latest line (by arrival,
    file_id, line_offset) wins and replaces all archive rows with that key;
    archive rows with a null key part or an untouched key stay as they are.
    Running the merge again with the same rows gives the same table.
    """
    keyed = landed.where(F.col("machineIP").isNotNull() & F.col("timestamp").isNotNull())
    newest = keyed.groupBy("machineIP", "timestamp").agg(
        F.max(F.struct("arrival", "file_id", "line_offset", *[c for c in MESSAGE_COLUMNS if c not in ("machineIP", "timestamp")])).alias("_w")
    )
    winners = J.materialize(newest.select("timestamp", "machineIP", "_w.cpu", "_w.memory", "_w.fileSystems", "_w.users"))
    kept = archive.join(winners.select("machineIP", "timestamp"), ["machineIP", "timestamp"], "left_anti")
    return kept.select(*MESSAGE_COLUMNS).unionByName(winners.select(*MESSAGE_COLUMNS))
