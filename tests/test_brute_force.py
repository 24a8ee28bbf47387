"""Queries against plain-Python versions of the same rules on the odd tables."""

import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq

from fleetlens.plans import ingested_queries


def _reject_constant(name):
    raise ValueError(name)


def parse(value):
    """One standard JSON object (last duplicate key wins), else None."""
    try:
        doc = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def host_of(doc):
    ip = doc.get("machineIP")
    if isinstance(ip, bool):
        return "true" if ip else "false"
    if isinstance(ip, (int, str)):
        return str(ip)
    return None


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        try:
            x = float(v)
        except ValueError:
            return None
    else:
        return None
    return x if math.isfinite(x) else None


def whole(v):
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    x = number(v)
    return int(x) if x is not None and x == math.floor(x) else None


def _lines(data_dir):
    return pq.read_table(os.path.join(data_dir, "odd", "log_lines.parquet")).to_pylist()


def test_fleet_tick_summary_counts(spark, data_dir):
    files = pq.read_table(os.path.join(data_dir, "odd", "log_files.parquet")).to_pylist()
    first = {}
    for f in sorted(files, key=lambda f: (f["arrival"], f["file_id"])):
        name = f["name"]
        if f["is_dir"] or "/" in name or name[0] in "._" or name.endswith("data.log") or name.endswith("log.log"):
            continue
        first.setdefault((f["collector"], name), f["file_id"])
    loaded = set(first.values())
    expected = Counter()
    for row in _lines(data_dir):
        if row["file_id"] not in loaded:
            continue
        doc = parse(row["value"])
        if doc is None or host_of(doc) is None:
            continue
        ts = whole(doc.get("timestamp"))
        cpu = doc.get("cpu")
        if ts is None or not isinstance(cpu, dict) or number(cpu.get("idleTime")) is None:
            continue
        expected[ts] += 1
    got = {r["timestamp"]: r["messages"] for r in ingested_queries.fleet_tick_summary(spark, os.path.join(data_dir, "odd")).collect()}
    assert got == dict(expected)
