"""Column expressions that turn raw log lines into monitoring messages.

A log line is usable only if it holds exactly one standard JSON value with
nothing but JSON white space (space, tab, CR, LF) around it.  Spark's own
parser stops after the first value and ignores what follows, so the line is
parsed as the first element of an array whose second and last element is a
marker: trailing text closes the array early, puts something else before the
marker, or makes the whole text invalid.  Lines that contain the marker
themselves are not usable.  Each line is parsed once, into a ``VARIANT``;
duplicate keys keep their last occurrence, which requires the Spark setting
``spark.sql.variant.allowDuplicateKeys`` (set by :func:`enable_duplicate_keys`).

All expressions run inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.paths import Path, addressable, has_variant_path, variant_path

# JSON white space, as the JSON grammar defines it.
JSON_WS = "[ \\t\\n\\r]*"

# A number written as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent, JSON white space around it.
NUMERIC_TEXT = "^" + JSON_WS + "[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?" + JSON_WS + "$"
INTEGER_TEXT = "^" + JSON_WS + "[-+]?[0-9]+" + JSON_WS + "$"

# Largest double that is still inside the bigint range.
_BIGINT_LIMIT = 9.223372036854775e18


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let the JSON parser accept duplicate keys, keeping the last one."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# Stands behind the line's value; see above.
END_MARKER = "end-of-log-line"


def starts_as_object(value: Column) -> Column:
    """True when the first character after JSON white space opens an object."""
    return value.rlike("^" + JSON_WS + "\\{")


def with_messages(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``json_ok`` (one standard JSON value) and ``msg`` (the object, else null).

    Spark copies an expression into every filter that it moves below a projection, but never past a
    generator.  So the parse and the message taken out of it each sit behind a generator of one row:
    however many fields a query filters on, a line is parsed once and its message taken out once.
    """
    enable_duplicate_keys(lines.sparkSession)
    text = F.col(value)
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]'))
    probe = F.struct(
        F.when(~text.contains(END_MARKER), F.try_parse_json(wrapped)).alias("_parsed"),
        starts_as_object(text).alias("_object"),
    )
    whole = F.coalesce(F.try_variant_get("_parsed", "$[1]", "string") == END_MARKER, F.lit(False))
    found = F.struct(
        whole.alias("json_ok"),
        F.when(whole & F.col("_object"), F.try_variant_get("_parsed", "$[0]", "variant")).alias("msg"),
    )
    parsed = lines.select("*", F.inline(F.array(probe)))
    return parsed.select(*lines.columns, F.inline(F.array(found)))


def node_at(msg: Column, path: Path) -> Column:
    """The JSON node at ``path`` as a VARIANT: SQL NULL when a step fails,
    a variant null when the node is JSON null."""
    for known, key in addressable(path):
        msg = F.try_variant_get(msg, known, "variant")
        if key is not None:
            msg = F.element_at(F.try_variant_get(msg, "$", "map<string,variant>"), F.lit(key))
    return msg


def written_text(node: Column) -> Column:
    """Text of a VARIANT node: string content, number or boolean text, JSON text
    of an object or array.  A number such as ``1.0`` is kept as a decimal without
    its fraction, which is put back."""
    text = F.try_variant_get(node, "$", "string")
    fraction_lost = text.rlike("^-?[0-9]+$") & F.schema_of_variant(node).startswith("DECIMAL")
    return F.when(fraction_lost, F.concat(text, F.lit(".0"))).otherwise(text)


def text_at(msg: Column, path: Path) -> Column:
    """:func:`written_text` of the node at ``path``; NULL when missing or JSON null."""
    return written_text(node_at(msg, path))


def json_type(node: Column) -> Column:
    """JSON type name of a VARIANT node: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(node)
    return (
        F.when(node.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(node), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def read_at(msg: Column, path: Path, kind: str) -> Column:
    """The node at ``path`` as the Spark type ``kind``; NULL when a step fails or the type doesn't fit."""
    if not has_variant_path(path):
        msg, path = node_at(msg, path), ()
    return F.try_variant_get(msg, variant_path(path), kind)


#: Fits objects only, and reads none of their fields.
ANY_OBJECT = "struct<__probe:variant>"


def object_at(msg: Column, path: Path) -> Column:
    """True when the node at ``path`` is a JSON object."""
    return read_at(msg, path, ANY_OBJECT).isNotNull()


def is_object(node: Column) -> Column:
    """True when a VARIANT node is a JSON object."""
    return object_at(node, ())


def scalar_text_at(msg: Column, path: Path) -> Column:
    """Text of a string, number or boolean at ``path``; NULL for objects, arrays,
    JSON null and missing nodes.  Nothing is trimmed."""
    node = node_at(msg, path)
    return F.when(~F.schema_of_variant(node).rlike("^(OBJECT|ARRAY)"), written_text(node))


def number_of_text(text: Column) -> Column:
    """Finite double of a number's text or a numeric string; NULL otherwise."""
    x = text.try_cast("double")
    return F.when(text.rlike(NUMERIC_TEXT) & (F.abs(x) < F.lit(float("inf"))), x)


def number_at(msg: Column, path: Path) -> Column:
    """Finite double at ``path`` from a JSON number or a numeric string."""
    return number_of_text(read_at(msg, path, "string"))


def whole_of_text(text: Column) -> Column:
    """Bigint of a whole number given as a number's text or a numeric string
    (``1756684800.0`` counts as ``1756684800``); NULL otherwise."""
    x = number_of_text(text)
    return (
        F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))
        .when((x == F.floor(x)) & (F.abs(x) < F.lit(_BIGINT_LIMIT)), x.cast("bigint"))
    )


def whole_at(msg: Column, path: Path) -> Column:
    """Whole-number bigint at ``path`` (number or numeric string)."""
    return whole_of_text(read_at(msg, path, "string"))


HOST = (("machineIP", None),)
TIMESTAMP = (("timestamp", None),)
IDLE = (("cpu", None), ("idleTime", None))


def host_of(msg: Column) -> Column:
    """Host text: ``machineIP`` as written when it is a string, number or boolean."""
    return scalar_text_at(msg, HOST)


def timestamp_of(msg: Column) -> Column:
    """Whole-number ``timestamp`` of a message as bigint epoch seconds."""
    return whole_at(msg, TIMESTAMP)


def with_usable(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``usable``: the line is one standard JSON object that names its host.

    Says the same as ``msg`` of :func:`with_messages` and :func:`host_of` together, for readers that need
    no other field: the rest of the line is checked, but no VARIANT is built from it.  ``from_json`` passes
    over an error inside a field that it reads, which matters only if the field comes again in the line.
    Lines where it may (a backslash can hide a key) are parsed in full.
    """
    enable_duplicate_keys(lines.sparkSession)
    text, key = F.col(value), HOST[0][0]
    opening = F.lit("[")
    listed = F.concat(opening, text, F.lit(f',{{"{key}":"{END_MARKER}"}}]'))
    strict = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    hosts = F.from_json(listed, f"array<struct<{key}:variant>>", strict)[key]
    second = F.call_function("locate", F.lit(key), text, F.instr(text, key) + F.lit(1))
    again = text.contains("\\") | (second > 0)
    parsed = F.try_parse_json(F.concat(opening, text, F.lit(f',"{END_MARKER}"]')))
    in_full = F.array(F.try_variant_get(parsed, f"$[0].{key}", "variant"), F.try_variant_get(parsed, "$[1]", "variant"))
    probe = F.struct(F.when(~text.contains(END_MARKER), F.when(again, in_full).otherwise(hosts)).alias("_hosts"))
    found = lines.select("*", F.inline(F.array(probe)))
    host, end = F.get("_hosts", F.lit(0)), F.get("_hosts", F.lit(1))
    whole = (F.size("_hosts") == 2) & (F.try_variant_get(end, "$", "string") == END_MARKER)
    return found.select(*lines.columns, F.coalesce(whole & scalar_text_at(host, ()).isNotNull(), F.lit(False)).alias("usable"))


def in_epoch_seconds(ts: Column) -> Column:
    """True for timestamps that look like epoch seconds (between 1e9 and 1e10)."""
    return (ts >= F.lit(1_000_000_000)) & (ts <= F.lit(10_000_000_000))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ts / F.lit(86400)).cast("int"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute a narrow intermediate once and cut its lineage.

    Operators that read the same parsed rows in several branches (windows
    chained through summaries, statistics joined back) would otherwise re-read
    and re-parse the raw lines once per branch.  The rows are written to the
    session's checkpoint folder (``spark.checkpoint.dir``), which survives the
    loss of executors.  Streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    return df.checkpoint(eager=True)
