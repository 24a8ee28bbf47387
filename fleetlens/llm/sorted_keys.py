"""Sorted keys as one array in the query plan, and binary search in it by column functions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_of(values: Sequence, kind: str = "bigint") -> Column:
    """``values`` as one array in the plan."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{kind}>")


def count_below(keys: Column, number: int, key: Column, or_equal: bool = False) -> Column:
    """How many of the ``number`` sorted ``keys`` are less than ``key`` (``or_equal``: or the same)."""

    def step(at: Column, by: Column) -> Column:
        probe = F.get(keys, (at + by - 1).cast("int"))
        return F.when(probe <= key if or_equal else probe < key, at + by).otherwise(at)

    steps = array_of([1 << b for b in range(number.bit_length(), -1, -1)])
    return F.aggregate(steps, F.lit(0).cast("bigint"), step)


def evenly_spaced(sample: DataFrame, key: str, parts: int) -> list:
    """Keys that cut the ``sample`` into ``parts`` of equal size; a key that fills several parts comes up repeatedly."""
    keys = sample.agg(F.sort_array(F.collect_list(key)).alias("keys"))
    place = lambda i: F.get("keys", F.floor(i * F.size("keys") / parts).cast("int"))
    chosen = keys.select(F.transform(F.sequence(F.lit(1), F.lit(parts - 1)), place)).first()[0]
    return [k for k in chosen if k is not None]
