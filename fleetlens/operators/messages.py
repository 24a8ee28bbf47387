"""Message-level operators: parsing, field projection, path checks, ordering.

Every operator takes raw lines (a ``value`` column plus any identifying
columns such as ``file_id`` and ``line_offset``) and parses only what it
needs.  Validity is decided per query: a message without ``cpu`` still counts
for host counts but not for a CPU histogram.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions.paths import Path, has_variant_path, parent_of, parse_path, variant_path

_EXTRACTORS = {
    "double": J.number_at,
    "bigint": J.whole_at,
    "string": J.scalar_text_at,
    "json": J.text_at,
}


def messages(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep the lines that are one standard JSON object; adds ``msg`` (VARIANT)."""
    return J.with_messages(lines, value).where(F.col("msg").isNotNull()).drop("json_ok")


def with_host(df: DataFrame) -> DataFrame:
    """Add ``host`` (machineIP text as written) and keep rows that have one."""
    return df.withColumn("host", J.host_of(F.col("msg"))).where(F.col("host").isNotNull())


def with_timestamp(df: DataFrame, epoch_seconds: bool = False) -> DataFrame:
    """Add a whole-number ``timestamp`` and keep rows that have one.

    With ``epoch_seconds`` only timestamps between 1e9 and 1e10 are kept.
    """
    out = df.withColumn("timestamp", J.timestamp_of(F.col("msg"))).where(F.col("timestamp").isNotNull())
    if epoch_seconds:
        out = out.where(J.in_epoch_seconds(F.col("timestamp")))
    return out


def with_metric(df: DataFrame, path: str = "cpu.idleTime", name: str = "x") -> DataFrame:
    """Add the finite number at ``path`` as ``name`` and keep rows that have one."""
    steps = parse_path(path)
    return df.withColumn(name, J.number_at(F.col("msg"), steps)).where(F.col(name).isNotNull())


def host_messages(lines: DataFrame) -> DataFrame:
    """Messages that have a usable host."""
    return with_host(messages(lines))


def parse_lenient(
    lines: DataFrame,
    fields: Mapping[str, tuple[str, str]] | None = None,
    required: Sequence[str] = ("host", "idle"),
    keep: Sequence[str] = ("file_id", "line_offset"),
) -> DataFrame:
    """Typed rows of chosen fields; lines that are not usable are dropped silently.

    ``fields`` maps an output name to ``(path, type)`` with type one of
    ``double``, ``bigint``, ``string`` or ``json``.  The default reads
    ``timestamp``, ``host`` (machineIP) and ``idle`` (cpu.idleTime).  Rows
    lacking any ``required`` field are dropped; repeats are kept.
    """
    if fields is None:
        fields = {
            "timestamp": ("timestamp", "bigint"),
            "host": ("machineIP", "string"),
            "idle": ("cpu.idleTime", "double"),
        }
    msg = F.col("msg")
    cols = [F.col(c) for c in keep]
    for alias, (path, kind) in fields.items():
        cols.append(_EXTRACTORS[kind](msg, parse_path(path)).alias(alias))
    out = messages(lines).select(*cols)
    for name in required:
        out = out.where(F.col(name).isNotNull())
    return out


def parse_strict(lines: DataFrame, keep: Sequence[str] = ("file_id", "line_offset")) -> DataFrame:
    """Timestamped rows; the query fails on the first line that is not one JSON
    object with a whole-number timestamp.

    The check is a filter on ``assert_true``, so it runs even when only the row
    count is asked for.
    """
    parsed = J.with_messages(lines).withColumn("timestamp", J.timestamp_of(F.col("msg")))
    good = F.col("msg").isNotNull() & F.col("timestamp").isNotNull()
    message = F.concat(
        F.lit("unusable log line: "),
        F.coalesce(F.substring(F.col("value"), 1, 200), F.lit("<null>")),
    )
    checked = parsed.where(F.assert_true(good, message).isNull())
    return checked.select(*keep, "timestamp")


def parsed_paths(paths: DataFrame, indexed: bool | None = None) -> list[tuple[int, Path | None]]:
    """Ids and steps of the configured paths; the steps of a malformed path are None.

    ``indexed`` picks paths with (True) or without (False) ``[i]`` steps."""
    out = []
    for path_id, text in paths.select("path_id", "path").collect():
        if indexed is None or ("[" in (text or "")) == indexed:
            try:
                out.append((path_id, parse_path(text)))
            except ValueError:
                out.append((path_id, None))
    return out


#: With up to so many paths, each gets an expression of its own, which is compiled and reads its path once.
#: More would make plans too long, so they come from a list that is walked for each message.
PATHS_IN_PLAN = 200

_NODES = "array<struct<path_id:bigint,node:variant,in_object:boolean>>"


def nodes_at(paths: list[tuple[int, Path]], parents: bool = False) -> Column:
    """The nodes of a message at ``paths``: an array of structs (path_id, node, in_object).

    ``in_object`` tells, if ``parents`` is set, whether the last step is a plain key looked up in an
    object.  Take the array apart with ``inline`` before working on ``node``, so that this work stands
    in the plan once, however many paths there are."""
    msg, literal, listed = F.col("msg"), [], []
    for path_id, steps in paths:
        before, last = parent_of(steps)
        before = before if parents and last and last[1] is None else None
        if len(paths) > PATHS_IN_PLAN and has_variant_path(steps):
            above = None if before is None else variant_path(before)
            listed.append({"path_id": path_id, "node": variant_path(steps), "before": above})
        else:
            in_object = F.lit(False) if before is None else J.object_at(msg, before)
            literal.append(F.struct(F.lit(path_id), J.node_at(msg, steps), in_object))
    nodes = F.array(*literal).cast(_NODES)
    if not listed:
        return nodes
    each = F.from_json(F.lit(json.dumps(listed)), "array<struct<path_id:bigint,node:string,before:string>>")
    get = lambda path, kind: F.try_variant_get(msg, path, kind)
    found = lambda p: F.struct(p["path_id"], get(p["node"], "variant"), get(p["before"], J.ANY_OBJECT).isNotNull())
    return F.concat(F.transform(each, found).cast(_NODES), nodes)


def select_paths(
    lines: DataFrame,
    paths: DataFrame,
    indexed: bool | None = None,
    keep: Sequence[str] = ("file_id", "line_offset"),
) -> DataFrame:
    """One row per (message, well-formed path): ``path_id`` and ``value``.

    ``value`` is null when a step fails or the node is JSON null, the content
    of a string, the text of a number or boolean, or the JSON text of an object
    or array.  ``indexed`` picks paths with (True) or without (False) ``[i]``
    steps; None takes both.  Each message is parsed once.
    """
    known = [(path_id, steps) for path_id, steps in parsed_paths(paths, indexed) if steps is not None]
    found = messages(lines).select(*keep, F.inline(nodes_at(known)))
    return found.select(*keep, "path_id", J.written_text(F.col("node")).alias("value"))


def path_status() -> Column:
    """``ok`` when every step resolves (even to JSON null), ``missing`` when only
    a final plain key is absent from the object reached, ``invalid`` otherwise."""
    return F.when(F.col("node").isNotNull(), "ok").when(F.col("in_object"), "missing").otherwise("invalid")


def check_paths(
    lines: DataFrame,
    paths: DataFrame,
    keep: Sequence[str] = ("file_id", "line_offset"),
) -> DataFrame:
    """One row per (message, well-formed path) with ``status``: ok, missing or invalid."""
    known = [(path_id, steps) for path_id, steps in parsed_paths(paths) if steps is not None]
    found = messages(lines).select(*keep, F.inline(nodes_at(known, parents=True)))
    return found.select(*keep, "path_id", path_status().alias("status"))


def path_status_counts(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Per configured path, how many messages resolve it, miss its last key or do
    not fit it; a malformed path gets one ``malformed`` row counting all messages.

    Each message emits one status per path, and the counts are partially
    aggregated before the shuffle.
    """
    parsed = parsed_paths(paths)
    malformed = [path_id for path_id, steps in parsed if steps is None]
    nodes = nodes_at([(path_id, steps or ()) for path_id, steps in parsed], parents=True)
    status = F.when(F.col("path_id").isin(malformed), "malformed").otherwise(path_status())
    statuses = messages(lines).select(F.inline(nodes)).select("path_id", status.alias("status"))
    counts = statuses.groupBy("path_id", "status").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(paths.select(F.col("path_id").cast("bigint"), "path"), "path_id").select(
        "path_id", "path", "status", "n"
    )


def quantize(df: DataFrame, col: str = "x", digits: int = 3, name: str = "bucket") -> DataFrame:
    """Histogram bucket of a metric: ``floor(x * 10^digits + 0.5) / 10^digits`` in
    double arithmetic.  Spark's ``round`` differs on ties such as 0.5005 and on
    negative halves, so it is not used."""
    return df.withColumn(name, bucket_of(F.col(col), digits))


def bucket_of(x: Column, digits: int = 3) -> Column:
    """The add-half-then-floor bucket of ``x`` as a double."""
    scale = float(10**digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def order_messages(df: DataFrame, cluster: bool = False) -> DataFrame:
    """Order messages by timestamp, then host in binary string order.

    ``cluster=False`` sorts globally; ``file_id`` and ``line_offset`` break ties so
    range partitioning can split a crowded tick across tasks.  ``cluster=True``
    instead puts all rows of one timestamp in one partition, sorted within it,
    with no global order (a very large tick then stays in one task by design).

    A global sort reads its input twice, first to find the ranges, so the narrow
    rows are stored before it: the lines behind them are parsed once.
    """
    rows = df.select("timestamp", "host", "file_id", "line_offset")
    if cluster:
        return rows.repartition("timestamp").sortWithinPartitions("timestamp", "host")
    return J.materialize(rows).orderBy("timestamp", "host", "file_id", "line_offset")
