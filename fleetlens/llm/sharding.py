"""Deals records out to shards of nearly equal size by sampled splitters.

A sample of the records' keys, in which a record counts by its size, gives the
boundaries of many small ranges of about equal size.  A key so heavy that several
boundaries fall on it gets as many ranges, and its records are spread over them by a
hash.  The ranges are then measured, and every shard takes the next part of the keys in
order until it has its share.  So records with equal keys stay together unless their
key alone would overfill a range.

Everything here runs on DataFrame functions.  The Spark driver sees one number for each
range and each shard, however many records there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.sorted_keys import array_of, count_below, evenly_spaced
from fleetlens.llm.storage import saved

#: Ranges for each shard, and sampled keys for each range.  A shard misses its share by up to two ranges.
RANGES, SAMPLED = 128, 32


def splitters(records: DataFrame, total: int, ranges: int, sampled: int = SAMPLED) -> list[int]:
    """Boundaries that cut the keys into ``ranges`` parts of about equal size; heavy keys come up repeatedly.

    ``records`` have a key, a size and a hash, and ``total`` is the sum of the sizes."""
    share = F.pmod("hash", F.lit(1 << 30)) / F.lit(float(1 << 30))
    times = F.floor(F.col("size") * F.lit(ranges * sampled / total) + share).cast("int")
    drawn = records.select(F.explode(F.array_repeat("key", times)).alias("key"))
    return evenly_spaced(drawn, "key", ranges)


def _before(numbers: np.ndarray) -> Column:
    """For each place, the sum of the ``numbers`` before it."""
    return array_of((np.cumsum(numbers) - numbers).tolist())


def range_of(key: Column, spread: Column, boundaries: list[int]) -> Column:
    """Number of the range that ``key`` belongs to, by binary search; ``spread`` picks one of a heavy key's ranges."""
    keys, number = array_of(boundaries), len(boundaries)
    bounds = F.struct(count_below(keys, number, key).alias("low"), count_below(keys, number, key, or_equal=True).alias("high"))
    # Other keys of the range below a heavy key come before it.
    chosen = lambda b: F.when(b["high"] - b["low"] > 1, b["low"] + 1 + F.pmod(spread, b["high"] - b["low"] - 1)).otherwise(b["low"])
    return F.get(F.transform(F.array(bounds), chosen), F.lit(0)).cast("int")


def dealt_out(records: DataFrame, key: str, size: str, shards: int = 24, ranges: int = RANGES) -> DataFrame:
    """``records`` with their ``shard``, from 0 on, and their ``slot`` in it, without gaps from 0 on.

    ``key`` is a whole number, and records with equal keys stay together as far as shards can be of nearly
    equal ``size`` then.  Missing keys are equal to each other, and a missing size counts as 0.  Records that
    are equal in all columns are placed once each, in one range.  Columns named shard or slot are replaced.
    Pass only the columns needed to find the records again: they are stored twice on the way."""
    own = [c for c in records.columns if c not in ("shard", "slot")]
    keyed = records.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("record"),
        F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("key"),
        F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(*[F.col(f"`{c}`") for c in own]).alias("hash"),
    )
    keyed = saved(keyed, "keyed")
    total = max(1, keyed.agg(F.sum("size")).first()[0] or 0)
    boundaries = splitters(keyed, total, shards * ranges)
    ranged = keyed.withColumn("range", range_of(F.col("key"), F.col("hash"), boundaries))
    found = ranged.groupBy("range").agg(F.sum("size"), F.count("*")).collect()
    sizes, counts = np.zeros((2, len(boundaries) + 1), int)
    for number, size_there, count in found:
        sizes[number], counts[number] = size_there, count
    in_order = Window.partitionBy("range").orderBy("key", "hash")
    # Up to the last record with the same key, so that equal keys get the same shard.
    with_equals = Window.partitionBy("range").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.get(_before(sizes), F.col("range")) + F.sum("size").over(with_equals)
    place = F.get(_before(counts), F.col("range")) + F.row_number().over(in_order) - 1
    placed = ranged.select(
        "record",
        F.least(F.lit(shards - 1), F.floor((F.greatest(upto, F.lit(1)) - 1) * shards / total)).cast("int").alias("shard"),
        place.alias("place"),
    )
    placed = saved(placed, "placed")
    in_shard = np.zeros(shards, int)
    for number, count in placed.groupBy("shard").count().collect():
        in_shard[number] = count
    slot = F.col("place") - F.get(_before(in_shard), F.col("shard"))
    return placed.select("record.*", "shard", slot.alias("slot"))


def size_law_report(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where every document goes: doc_id, size, text_crc32, law, shard, slot and grown_shard (null, as shards move when
    their number changes).

    The size is that of the text in UTF-8 and of the doc_id, and documents with equal texts stay together.  A
    missing text is like an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    dealt = dealt_out(records, "text_key", "size", shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
