"""Near-duplicate detection by SimHash fingerprints.

A fingerprint has a bit set where more than half of the text's word shingles
have it set in their XXH64 hash.  Two texts are linked if their fingerprints
differ in few bits, and groups are the connected components of these links.

Links are found by the generalised pigeonhole principle: the 64 bits are split
into parts, correlated bits together, and every part gets its own threshold so
that the thresholds add up to ``distance - parts + 1``; two fingerprints within
``distance`` bits are then within the threshold of at least one part.  Split
and thresholds are chosen for the least estimated work, rows and candidates; any
choice finds all links.

Texts without words have fingerprint zero and are linked like any others.
Repeated texts share one fingerprint, which is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import for_python, hash_sample, saved

SEED = 42
SHINGLE = 3
DISTANCE = 2
#: Fingerprints on which split and thresholds are estimated; they don't change the result.
PLAN_SAMPLE = 2_000
#: Fingerprints of one bucket that one task compares; larger buckets are dealt out in pairs of blocks.
BLOCK = 8_192
#: Comparisons inside a bucket that cost as much as moving one more row to it.
COMPARISONS_PER_ROW = 1_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit fingerprint of a text."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = np.array([digest(joined, SEED)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        hashes = np.fromiter(
            (digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())), np.uint64
        )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(shingle: int = SHINGLE):
    """A column function: text -> fingerprint."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of.asNondeterministic()


def _within(odds: np.ndarray, most: int) -> float:
    """Chance that at most ``most`` of independent bits differ."""
    chance = np.zeros(most + 2)
    chance[0] = 1.0
    for p in odds:
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    return float(chance[: most + 1].sum())


def _grouped(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Bit positions in ``parts`` groups of equal size, each grown by the bit that correlates most with it."""
    spread = bits - bits.mean(0)
    scale = np.sqrt((spread**2).sum(0)) + 1e-9
    related = np.abs(spread.T @ spread) / np.outer(scale, scale)
    left, groups = set(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        rest = sorted(left)
        group = [max(rest, key=lambda b: (related[b, rest].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            nearest = max(sorted(left), key=lambda b: related[b, group].sum())
            group.append(nearest)
            left.remove(nearest)
        groups.append(sorted(group))
    return groups


def plan_parts(sample: list[int], total: int, distance: int = DISTANCE) -> list[tuple[int, int]]:
    """Parts to probe, as (bit mask, threshold), for ``total`` fingerprints like those sampled."""
    total = max(total, 1)
    values = np.array(sample or [0], np.int64)
    bits = np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    share = bits.mean(0)
    odds = 2 * share * (1 - share)
    best: tuple[float, list[tuple[int, int]]] | None = None
    for parts in range(1, distance + 2):
        groups = _grouped(bits, parts)
        cost = [{-1: 0.0} for _ in groups]
        for group, of_part in zip(groups, cost):
            for most in range(distance + 1):
                keys = sum(len(list(combinations(group, k))) for k in range(most + 1))
                part = bits[:, group]
                apart = part.sum(1)[:, None] + part.sum(1)[None, :] - 2 * part @ part.T
                seen = ((apart <= most).sum() - len(values)) / max(1, len(values) * (len(values) - 1))
                of_part[most] = COMPARISONS_PER_ROW * total * keys + total**2 / 2 * max(seen, _within(odds[group], most))
        # Dynamic programming over the parts: the cheapest thresholds with each sum.
        sums: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for of_part in cost:
            reached: dict[int, tuple[float, list[int]]] = {}
            for so_far, (price, chosen) in sums.items():
                for most, more in of_part.items():
                    if (new := price + more) < reached.get(so_far + most, (np.inf,))[0]:
                        reached[so_far + most] = (new, [*chosen, most])
            sums = reached
        price, chosen = sums[distance - parts + 1]
        if best is None or price < best[0]:
            masks = [sum(1 << b for b in group) for group in groups]
            best = price, [(m - (1 << 64) * (m >> 63), t) for m, t in zip(masks, chosen) if t >= 0]
    return best[1]


def _flips(mask: int, most: int) -> list[int]:
    """What to XOR to a part to get every value within ``most`` bits, its own first."""
    bits = [1 << b for b in range(64) if mask >> b & 1]
    flips = [sum(chosen) for k in range(most + 1) for chosen in combinations(bits, k)]
    return [f - (1 << 64) * (f >> 63) for f in flips]


def _forest(values: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between values of one group within ``distance`` bits, as each value and the least index it reaches."""
    root = np.arange(len(values))
    near, step = np.arange(len(values) - 1), 1
    while len(near):
        near = near[near + step < len(values)]
        near = near[groups[near] == groups[near + step]]
        linked = near[np.bitwise_count(values[near] ^ values[near + step]) <= distance]
        a, b = linked, linked + step
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
        step += 1
    moved = np.flatnonzero(root != np.arange(len(values)))
    return moved, root[moved]


def links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) with a > b that connect all ``distinct`` fingerprints within ``distance`` bits; inside a
    bucket only as many links as connect its members."""
    total = distinct.count()
    sample = [r.fp for r in hash_sample(distinct, "fp", PLAN_SAMPLE).select("fp").collect()]
    keys = []
    for number, (mask, most) in enumerate(plan_parts(sample, total, distance)):
        for flip in _flips(mask, most):
            keys.append(F.struct(F.lit(number).alias("part"), F.col("fp").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip)).alias("key")))
    members = distinct.select("fp", F.explode(F.array(*keys)).alias("at")).select("fp", "at.*")
    sizes = members.groupBy("part", "key").agg(F.count("*").alias("n")).where("n > 1")
    dealt = members.join(sizes, ["part", "key"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.withColumn("own", own).withColumn("other", other)
    bucket = F.xxhash64("part", "key", F.least("own", "other"), F.greatest("own", "other"))
    placed = dealt.select("fp", bucket.alias("bucket")).repartition("bucket").sortWithinPartitions("bucket", "fp")

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            # The last bucket may go on in the next batch.
            whole = (rows["bucket"] != rows["bucket"].iloc[-1]).to_numpy()
            rest = rows[~whole]
            yield edges(rows[whole])
        if rest is not None:
            yield edges(rest)

    def edges(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fp"].to_numpy()
        a, b = _forest(values.view(np.uint64), rows["bucket"].to_numpy(), distance)
        return pd.DataFrame({"a": np.maximum(values[a], values[b]), "b": np.minimum(values[a], values[b])})

    return placed.mapInPandas(connect, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node that each linked node reaches, as (node, root), from links (a, b) with a > b.

    Every round ties each node's neighbours to the least of them, first the larger ones and
    then the smaller, until only stars are left; the number of rounds grows with the logarithm
    of the longest chain."""
    edges = saved(edges, "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = saved(larger.where("a > b").distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = larger.join(least, "a")
        edges = tied.select("a", F.col("least").alias("b")).union(tied.where("b != least").select("b", "least"))
        edges = saved(edges.distinct(), "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def groups_of(marked: DataFrame, id: str = "doc_id", fp: str = "fp", distance: int = DISTANCE) -> DataFrame:
    """One row per distinct fingerprint: ``fp`` and component_id, the smallest id of its group (null if no member has one)."""
    distinct = saved(marked.groupBy(F.col(fp).alias("fp")).agg(F.min(id).alias("first")), "fingerprints")
    roots = components(links(distinct, distance))
    placed = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return placed.join(smallest, "root").select("fp", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id."""
    marked = saved(for_python(docs).select("doc_id", fingerprints(shingle)(F.col("text")).alias("fp")), "fingerprints")
    grouped = groups_of(marked, distance=distance)
    return marked.join(grouped, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest doc_id.  Repeated rows of it count as
    one; rows without a doc_id go only if an equal text has none either."""
    marked = saved(for_python(docs).select("doc_id", fingerprints(shingle)(F.col("text")).alias("fp")), "fingerprints")
    grouped = groups_of(marked, distance=distance)
    surplus = marked.join(grouped, "fp").where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(surplus, "doc_id", "left_anti").withColumn("__text", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "__text"]).select(docs.columns)
