"""Removes passages that already stand earlier in the corpus, byte by byte.

A string of LENGTH bytes is repeated if it also starts earlier: in a document with
a smaller id, or before in the same one.  All bytes of repeated strings go.

Only some suffixes of the corpus are indexed.  Every LENGTH-byte string is
assigned to the position in it whose next SEED bytes have the least hash, so equal
strings choose alike.  Neighbouring strings with the same position form a run, and
each run is one suffix of the index, ordered by 64-bit digests of its seed and of
its bytes (the texts themselves would be too much to move).

The index is a family of sorted arrays, saved as tables.  Documents come in batches
of ascending id; a batch is sorted together with the arrays there are, compared with
its neighbours in that order, and saved as a new array.  Before a further batch comes,
arrays of about equal size are merged, so that there are only logarithmically many.
A run found in the index is repeated as a whole.  Runs that only share their seed may
be repeated in part, where a passage begins or ends, and are compared string by
string: those of one seed together, or, where a seed has more than CROWD runs, those
of one string, so that a common passage spreads over many tasks.

Spark sorts and spills all arrays; a Python worker holds a bounded number of runs.

Digests of 64 bits stand for texts throughout; two different strings among n are
mistaken for each other with a chance of about n squared / 2**65.

Null and empty texts have no bytes.  Rows that repeat an id count as one document,
and documents without an id are returned as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import for_python, stored

LENGTH = 100
SEED = 32
#: Strings that are looked at together; positions inside must fit into POSITION_BITS.
BLOCK = 1 << 15
POSITION_BITS = np.uint64(16)
#: Batches grow, as arrays are read again with every later batch: each leaves a quarter to all before it.
BATCHES = 2
#: Runs that a Python worker looks at together before it passes them on.
RUNS_AT_ONCE = 1 << 19
#: Runs of one seed that are compared in one place.
CROWD = 200

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)

#: A run: digest of its bytes, hash at its position, document, first string and number of strings.
RUN = np.dtype([("digest", "i8"), ("seed", "i8"), ("doc", "i8"), ("start", "i8"), ("strings", "i8")])
RUN_COLUMNS = ("seed", "doc", "start", "strings", "digest")
LEVEL = ", ".join([f"{name} long" for name in RUN_COLUMNS] + ["fresh boolean, repeated boolean, alike boolean, crowd boolean"])


class Digests:
    """Digests of any part of some bytes."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        size = len(data) + 1
        if len(Digests._powers) < size:
            for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
                factors = np.full(2 * size, base, np.uint64)
                factors[0] = 1
                setattr(Digests, name, np.cumprod(factors))
        weighted = _BYTES[np.frombuffer(data, np.uint8)] * Digests._powers[: size - 1]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(weighted)))

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * Digests._inverse[: len(self.sums)][start]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


def runs_of(doc: int, data: bytes) -> np.ndarray:
    """The runs of a document, in order."""
    found = []
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        block = data[at : at + BLOCK + LENGTH - 1]
        digests = Digests(block)
        seeds = digests.of(slice(0, len(block) - SEED + 1), slice(SEED, None))
        # The lower bits make the last of equal seeds the least.
        places = np.arange(len(seeds), dtype=np.uint64)
        last = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
        least = seeds >> POSITION_BITS << POSITION_BITS | last - places
        width, reach = LENGTH - SEED + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: reach - width], least[width - reach :])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        strings = np.diff(np.append(first, len(least)))
        runs = np.empty(len(first), RUN)
        runs["seed"] = seeds[(last - (least[first] & last)).astype(np.int64)].view(np.int64)
        runs["digest"] = digests.of(first, first + strings + LENGTH - 1).view(np.int64) ^ strings
        runs["doc"], runs["start"], runs["strings"] = doc, first + at, strings
        found.append(runs)
    return np.concatenate(found) if found else np.empty(0, RUN)


def in_order(runs: np.ndarray, key: str = "digest") -> tuple[np.ndarray, np.ndarray]:
    """The runs sorted by ``key`` and place, and for each whether another with that key starts earlier."""
    runs = runs[np.lexsort((runs["start"], runs["doc"], runs[key]))]
    leads = np.concatenate(([True], runs[key][1:] != runs[key][:-1]))[: len(runs)]
    first = runs[np.flatnonzero(leads)[np.cumsum(leads) - 1]] if len(runs) else runs
    return runs, (runs["doc"] != first["doc"]) | (runs["start"] != first["start"])


def _frame(runs: np.ndarray, **more) -> pd.DataFrame:
    return pd.DataFrame({**{name: runs[name] for name in ("seed", "doc", "start", "strings")}, **more})


def runs_in(docs: DataFrame) -> DataFrame:
    """The runs of documents (doc, data).  Those that a worker itself sees repeated are settled: they have no digest,
    and a seed of their own, so that a common passage leaves every worker once."""

    def passed_on(found: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        runs, repeated = in_order(np.concatenate(found))
        new, settled = runs[~repeated], joined(runs[repeated])
        settled["seed"] = settled["doc"] * np.int64(0x2545F4914F6CDD1D) + settled["start"]
        yield _frame(new, digest=pd.array(new["digest"], "Int64"))
        yield _frame(settled, digest=pd.array([None] * len(settled), "Int64"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, number = [], 0
        for frame in frames:
            for doc, data in zip(frame["doc"], frame["data"]):
                found.append(runs_of(doc, data))
                number += len(found[-1])
                if number >= RUNS_AT_ONCE:
                    yield from passed_on(found)
                    found, number = [], 0
        if found:
            yield from passed_on(found)

    return docs.mapInPandas(read, "seed long, doc long, start long, strings long, digest long")


class SuffixFamily:
    """Saved arrays of runs, each more than twice as long as the next once a further batch comes."""

    def __init__(self, levels: list[str] | None = None) -> None:
        self.levels = levels or []

    def _level(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(LEVEL).parquet(path).where("fresh and not repeated").select(*RUN_COLUMNS)

    def sizes(self, spark: SparkSession) -> list[int]:
        """Number of runs in every array."""
        return [self._level(spark, path).count() for path in self.levels]

    def merge(self, spark: SparkSession) -> None:
        """Put arrays of about equal size together."""
        sizes = self.sizes(spark)
        while len(sizes) > 1 and sizes[-2] <= 2 * sizes[-1]:
            both = self._level(spark, self.levels.pop()).union(self._level(spark, self.levels.pop()))
            marked = both.withColumns({"fresh": F.lit(True), "repeated": F.lit(False)})
            self.levels.append(stored(marked.repartition("seed").sortWithinPartitions("seed", "digest")))
            sizes[-2:] = [sizes[-2] + sizes[-1]]

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch of later documents (doc, data).  Returns runs that are ``repeated``, and others, also of earlier
        batches, that share their seed with a different run, in a ``crowd`` or not."""
        spark = docs.sparkSession
        self.merge(spark)
        runs = runs_in(docs).select(*RUN_COLUMNS, F.lit(True).alias("fresh"))
        for path in self.levels:
            runs = runs.union(self._level(spark, path).withColumn("fresh", F.lit(False)))
        suffixes = Window.partitionBy("seed").orderBy("digest", "doc", "start")
        of_seed = suffixes.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        before = F.lag(F.struct("digest", "doc", "start")).over(suffixes)
        elsewhere = (before["doc"] != F.col("doc")) | (before["start"] != F.col("start"))
        found_before = F.coalesce((before["digest"] == F.col("digest")) & elsewhere, F.lit(False))
        marked = runs.select(
            "*",
            (F.col("fresh") & (F.col("digest").isNull() | found_before)).alias("repeated"),
            ((F.min("digest").over(of_seed) != F.max("digest").over(of_seed)) & F.max("fresh").over(of_seed)).alias("alike"),
            (F.count("digest").over(of_seed) > CROWD).alias("crowd"),
        )
        path = stored(marked.where("fresh or alike"))
        self.levels.append(path)
        return spark.read.schema(LEVEL).parquet(path).where("repeated or alike")


def joined(runs: np.ndarray) -> np.ndarray:
    """Repeated runs with those that touch or overlap put together."""
    runs = runs[np.lexsort((runs["start"], runs["doc"]))]
    if not len(runs):
        return runs
    goes_on = (runs["doc"][1:] == runs["doc"][:-1]) & (runs["start"][1:] <= runs["start"][:-1] + runs["strings"][:-1])
    leads = np.flatnonzero(np.concatenate(([True], ~goes_on)))
    whole = runs[leads]
    whole["strings"] = np.maximum.reduceat(runs["start"] + runs["strings"], leads) - whole["start"]
    return whole


def strings_of(frame: pd.DataFrame) -> np.ndarray:
    """Every string of the runs (seed, doc, start, strings, data) as a run of its own."""
    strings = frame["strings"].to_numpy()
    row = np.repeat(np.arange(len(frame)), strings)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    begins = np.cumsum(strings + LENGTH - 1) - (strings + LENGTH - 1)
    at = begins[row] + inside
    each = np.empty(len(row), RUN)
    each["digest"] = Digests(b"".join(frame["data"])).of(at, at + LENGTH).view(np.int64)
    each["seed"], each["strings"] = frame["seed"].to_numpy()[row], 1
    each["doc"], each["start"] = frame["doc"].to_numpy()[row], frame["start"].to_numpy()[row] + inside
    return each


def compared(texts: DataFrame) -> DataFrame:
    """Repeated strings inside runs that are alike, from documents (doc, data, parts)."""
    columns = ["seed", "doc", "start", "strings", "data"]

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            few, many = [], []
            for doc, data, parts in zip(frame["doc"], frame["data"], frame["parts"]):
                for p in parts:
                    start, strings = p["start"], p["strings"]
                    row = p["seed"], doc, start, strings, data[start : start + strings + LENGTH - 1]
                    (many if p["crowd"] else few).append(row)
            yield pd.DataFrame(few, columns=columns).assign(digest=0, settled=False)
            for at in range(0, len(many), 10_000):
                # Runs in a crowd go string by string, each worker's first of a kind only.
                each, repeated = in_order(strings_of(pd.DataFrame(many[at : at + 10_000], columns=columns)))
                for some, settled in ((each[~repeated], False), (joined(each[repeated]), True)):
                    some["seed"] = some["doc"] + some["start"] if settled else some["digest"]
                    yield _frame(some, data=None, digest=some["digest"], settled=settled)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty(0, RUN)
        for frame in frames:
            settled = frame["settled"]
            yield frame.loc[settled, ["doc", "start", "strings"]]
            frame = frame[~settled]
            if not len(frame):
                continue
            whole = frame["data"].notna()
            single = frame[~whole]
            given = np.empty(len(single), RUN)
            for name in RUN.names:
                given[name] = single[name]
            each, repeated = in_order(np.concatenate((held, given, strings_of(frame[whole]))))
            yield _frame(joined(each[repeated]))[["doc", "start", "strings"]]
            # The last seed may go on in the next frame.
            held = each[~repeated & (each["seed"] == frame["seed"].iloc[-1])]

    rows = texts.mapInPandas(
        cut, "seed long, doc long, start long, strings long, data binary, digest long, settled boolean"
    )
    by_seed = rows.repartition("seed").sortWithinPartitions("seed", "doc", "start")
    return by_seed.mapInPandas(compare, "doc long, start long, strings long")


def spans_of(parts) -> list[tuple[int, int]]:
    """Byte ranges, disjoint and not touching, that repeated strings cover."""
    spans: list[tuple[int, int]] = []
    for start, strings in sorted((p["start"], p["strings"]) for p in parts):
        end = start + strings + LENGTH - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def _read(docs: DataFrame, id: str, text: str) -> DataFrame:
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return for_python(docs).select(F.col(id).cast("long").alias("doc"), data.alias("data"))


def with_repeats(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    family: SuffixFamily | None = None,
    earlier: DataFrame | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Every document as (doc, data, spans): its UTF-8 bytes and the byte ranges to remove, as an array of
    (start, strings) that ``spans_of`` reads.

    To add documents to a corpus later on, pass the ``family`` that its documents went into and the ``earlier``
    documents themselves, whose ids must be smaller; they aren't indexed again.
    """
    family = family or SuffixFamily()
    read = _read(docs, id, text)
    known = read.where("doc is not null")
    shares = [0.25**k for k in range(batches - 1, 0, -1)]
    inner = known.approxQuantile("doc", shares, 0.01) if shares else []
    bounds = [None, *sorted({int(b) for b in inner}), None]
    parts = None
    for low, high in zip(bounds, bounds[1:]):
        batch = known if low is None else known.where(F.col("doc") > low)
        found = family.add(batch if high is None else batch.where(F.col("doc") <= high))
        parts = found if parts is None else parts.union(found)

    alike = parts.where("alike and not repeated").groupBy("doc")
    alike = alike.agg(F.collect_set(F.struct("seed", "start", "strings", "crowd")).alias("parts"))
    texts = known if earlier is None else known.union(_read(earlier, id, text))
    repeated = parts.where("repeated").select("doc", "start", "strings").union(compared(texts.join(alike, "doc")))
    by_doc = repeated.groupBy("doc").agg(F.collect_list(F.struct("start", "strings")).alias("spans"))
    whole = read.where("doc is null").withColumn("spans", F.lit(None).cast("array<struct<start:long,strings:long>>"))
    return known.join(by_doc, "doc", "left").union(whole)


def kept_report(docs: DataFrame, **how) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256, the digest of what is left.
    ``how`` goes to :func:`with_repeats`."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, data, parts in zip(frame["doc"], frame["data"], frame["spans"]):
                spans, kept, done = spans_of(parts if parts is not None else ()), hashlib.sha256(), 0
                for start, end in spans:
                    kept.update(data[done:start])
                    done = end
                kept.update(data[done:])
                doc = None if pd.isna(doc) else int(doc)
                rows.append((doc, len(data), sum(b - a for a, b in spans), len(spans), kept.hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_repeats(docs, **how).mapInPandas(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
