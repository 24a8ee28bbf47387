"""Message rules on small hand-made lines (all values below are made up for the tests)."""

import math

from pyspark.sql import functions as F

from line_tables import lines_df
from fleetlens.functions import json as J
from fleetlens.operators import messages as M
from fleetlens.sources import tables as T

# Three hosts over five ticks: +0 complete, +1 one host short, +2 a repeat,
# +3 silent, +4 a message without host; then a cut-off line and an array.
SMALL_LOG = [
    '{"timestamp":1704067200,"machineIP":"10.0.0.1","cpu":{"idleTime":0.9996}}',
    '{"timestamp":1704067200,"machineIP":"10.0.0.2","cpu":{"idleTime":0.5}}',
    '{"timestamp":1704067200,"machineIP":"10.0.0.10","cpu":{"idleTime":0.25}}',
    '{"timestamp":1704067201,"machineIP":"10.0.0.1","cpu":{"idleTime":1.0}}',
    '{"timestamp":1704067201,"machineIP":"10.0.0.2","cpu":{"idleTime":"0.5"}}',
    '{"timestamp":1704067202,"machineIP":"10.0.0.1","cpu":{"idleTime":0.5005}}',
    '{"timestamp":1704067202,"machineIP":"10.0.0.2","cpu":{"idleTime":0.75}}',
    '{"timestamp":1704067202,"machineIP":"10.0.0.2","cpu":{"idleTime":0.75}}',
    '{"timestamp":1704067202,"machineIP":"10.0.0.10"}',
    '{"timestamp":1704067204,"cpu":{"idleTime":0.1}}',
    '{"timestamp":1704067204,"machineIP":"10.0.0.1","cpu":{',
    "[1,2,3]",
]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_quantize_rule(spark):
    xs = [0.0005, 0.9996, 0.5005, -0.0005, -0.0015]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r["bucket"] for r in M.quantize(df).collect()]
    assert got == [0.001, 1.0, 0.5, 0.0, -0.001]
    assert [math.floor(x * 1000 + 0.5) / 1000 for x in xs] == got


def test_line_shape_rules(spark):
    values = [
        '{"machineIP":"a"}',
        '  {"machineIP":"b"}\t',
        '{"machineIP":"c"} trailing',
        '{"machineIP":"d"}{"timestamp":0}',
        '{"machineIP":"e"},{"x":1}',
        '{"machineIP":"f"}]',
        '{"machineIP":"g"}}',
        '﻿{"machineIP":"h"}',
        '{"machineIP":"i","v":NaN}',
        "",
        '"heartbeat"',
        '{"machineIP":"x","machineIP":"j"}',
        '{"machineIP":null}',
        '{"machineIP":{"a":1}}',
        '{"machineIP":1346389790}',
        '{"machineIP":true}',
        '{"machineIP":" k "}',
    ]
    got = sorted(r["host"] for r in M.host_messages(lines_df(spark, values)).collect())
    assert got == [" k ", "1346389790", "a", "b", "j", "true"]


def test_numbers_and_numeric_strings(spark):
    values = [
        '{"timestamp":1756684800.0,"cpu":{"idleTime":"0.25"}}',
        '{"timestamp":"1756684801","cpu":{"idleTime":1e-3}}',
        '{"timestamp":1756684802.5,"cpu":{"idleTime":"NaN"}}',
        '{"timestamp":"x","cpu":{"idleTime":true}}',
        '{"timestamp":1756684800000,"cpu":{"idleTime":"1.0d"}}',
    ]
    df = M.parse_lenient(lines_df(spark, values), required=())
    got = sorted(((r["timestamp"], r["idle"]) for r in df.collect()), key=repr)
    assert got == sorted([(1756684800, 0.25), (1756684801, 0.001), (None, None), (None, None), (1756684800000, None)], key=repr)


def test_strict_parse_fails_even_on_count(spark):
    import pytest

    bad = lines_df(spark, SMALL_LOG)
    with pytest.raises(Exception, match="unusable log line"):
        M.parse_strict(bad).count()
    good = lines_df(spark, SMALL_LOG[:10])
    assert M.parse_strict(good).count() == 10


def test_order_messages(spark):
    df = M.with_timestamp(M.host_messages(lines_df(spark, SMALL_LOG)))
    ordered = [(r["timestamp"], r["host"]) for r in M.order_messages(df).collect()]
    assert ordered[:3] == [(1704067200, "10.0.0.1"), (1704067200, "10.0.0.10"), (1704067200, "10.0.0.2")]
    clustered = M.order_messages(df, cluster=True)
    per_partition = clustered.withColumn("p", F.spark_partition_id()).groupBy("timestamp").agg(F.countDistinct("p").alias("k"))
    assert all(r["k"] == 1 for r in per_partition.collect())


def test_usable_lines_are_those_with_a_host(spark):
    """Values made up for the test, correct and broken ones, in every place of a line."""
    values = ['"a"', "7", "1.0", "true", "null", "{}", "[1]", '{"b":NaN}', '{"b":1', "NaN", "'a'", "01", '"a', '"a\tb"', '"\\q"', '"\\u12"', ""]
    shapes = [
        '{"machineIP":%s}', '{"machineIP":"a","machineIP":%s}', '{"machineIP":%s,"machineIP":"a"}',
        '{"machineIP":"a","x":%s}', '{"x":{"machineIP":%s}}', '{"machineIP":"a"}%s', '%s{"machineIP":"a"}',
        '{"machineIP":"a"},%s', '[{"machineIP":%s}]', '{"machine\\u0049P":%s}', '{"machineip":%s}', "%s",
    ]
    rows = J.with_usable(J.with_messages(lines_df(spark, [shape % value for shape in shapes for value in values])))
    has_host = F.col("msg").isNotNull() & J.host_of("msg").isNotNull()
    found = rows.select("value", "usable", F.coalesce(has_host, F.lit(False)).alias("has_host")).collect()
    assert [r["value"] for r in found if r["usable"] != r["has_host"]] == []
    assert 20 < sum(r["usable"] for r in found) < len(found) - 20
    # A field that is read twice, once with a cut-off escape, doesn't make its line usable.
    assert not any(r["usable"] for r in found if "\\u12" in r["value"])
