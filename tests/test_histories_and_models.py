"""Hardware history, histograms of all paths, load clusters and idle forecasts against plain-Python versions."""

import math
import os
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from test_brute_force import host_of
from fleetlens.plans import archive_queries


def value_at(doc, steps):
    """What a parsed path leads to, or None."""
    for key, index in steps:
        doc = doc.get(key) if isinstance(doc, dict) else None
        if index is not None:
            doc = doc[index] if isinstance(doc, list) and index < len(doc) else None
    return doc


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hardware_history(spark, data_dir, folder):
    states = defaultdict(lambda: defaultdict(set))
    for row in pq.read_table(os.path.join(data_dir, folder, "snapshots.parquet")).to_pylist():
        cores, ram = (row["cpu"] or {}).get("cores"), (row["memory"] or {}).get("ram")
        mounts = (row["fileSystems"] or {}).get("fileSystems")
        if None not in (row["machineIP"], row["timestamp"], cores, ram, mounts):
            names = tuple(sorted({m["dirName"] for m in mounts if m and m["dirName"] is not None}))
            states[row["machineIP"]][row["timestamp"]].add((len(cores), ram, names))
    # The order of two states of one moment is open.
    expected = []
    clear = {host for host, times in states.items() if all(len(s) == 1 for s in times.values())}
    for host in clear:
        runs = [(s, next(g)[0]) for s, g in groupby(sorted(states[host].items()), key=lambda at: min(at[1]))]
        ends = [start for _, start in runs[1:]] + [None]
        expected += [(host, start, end, *state) for (state, start), end in zip(runs, ends)]
    got = archive_queries.host_config_changes(spark, os.path.join(data_dir, folder)).collect()
    assert clear and {r["host"] for r in got} == set(states)
    assert Counter((*r[:5], tuple(r[5])) for r in got if r["host"] in clear) == Counter(expected)
