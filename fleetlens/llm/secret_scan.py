"""Finds secrets in text: known formats by pattern, and random-looking strings by
comparing two character Markov models.

One model describes random strings, the other ordinary identifiers.  Both are
trained from labelled strings.  A long run of key characters is a secret if its
log-likelihood ratio per character favours the random model by a margin.  If the
whole run doesn't, a long part between separators may, such as a key in a path.

Null and empty texts hold no secrets.  Positions are code points, end exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetlens.llm.storage import for_python, hash_sample

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
#: Every assignment holds one of these, in any case.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_KEY = 20
KEY_LIKE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_KEY},}}")
#: What stands between separators in a run.
PART = re.compile(rf"[A-Za-z0-9+]{{{MIN_KEY},}}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def _codes(text: str) -> np.ndarray:
    """Alphabet positions; other characters share the last code."""
    table = np.full(128, len(ALPHABET))
    table[[ord(c) for c in ALPHABET]] = range(len(ALPHABET))
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 128, table[np.minimum(points, 127)], len(ALPHABET))


@dataclass
class RandomnessModel:
    """Log-likelihood ratios, random over ordinary, of a first character and of each next one."""

    first: np.ndarray
    step: np.ndarray
    margin: float = 0.7

    @classmethod
    def fit(cls, random_strings: list[str], ordinary: list[str], margin: float = 0.7) -> RandomnessModel:
        """Add-one smoothing: without any strings a model holds every character equally likely."""
        logs = []
        for strings in (random_strings, ordinary):
            first, step = np.ones(len(ALPHABET) + 1), np.ones((len(ALPHABET) + 1,) * 2)
            for codes in map(_codes, filter(None, strings)):
                first[codes[0]] += 1
                np.add.at(step, (codes[:-1], codes[1:]), 1)
            logs.append((np.log(first / first.sum()), np.log(step / step.sum(1, keepdims=True))))
        return cls(logs[0][0] - logs[1][0], logs[0][1] - logs[1][1], margin)

    def ratio(self, text: str) -> float:
        """Mean log-likelihood ratio a character."""
        codes = _codes(text)
        return float(self.first[codes[0]] + self.step[codes[:-1], codes[1:]].sum()) / len(codes)

    def is_random(self, text: str) -> bool:
        return self.ratio(text) > self.margin

    def random_parts(self, run: str) -> list[tuple[int, int]]:
        """The whole run if it is random, or else those of its long parts between separators that are."""
        if self.is_random(run):
            return [(0, len(run))]
        return [m.span() for m in PART.finditer(run) if len(m[0]) < len(run) and self.is_random(m[0])]


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the known formats, leftmost and disjoint within each kind."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def secret_spans(text: str | None, model: RandomnessModel) -> list[tuple[int, int, str]]:
    """All spans as (start, end, kind), by start and kind.  Random strings are looked for outside the known spans."""
    if not text:
        return []
    found = known_spans(text)
    at, free = 0, []
    for start, end, _ in sorted(found):
        free.append((at, start))
        at = max(at, end)
    for start, end in [*free, (at, len(text))]:
        for m in KEY_LIKE.finditer(text, start, max(start, end)):
            found += [(m.start() + a, m.start() + b, "random") for a, b in model.random_parts(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def random_strings(n: int, seed: int = 7) -> list[str]:
    """Strings labelled random by construction: drawn evenly from the alphabets that keys are written in."""
    rng = np.random.default_rng(seed)
    alphabets = ("0123456789abcdef", ALPHABET[:26] + "234567", ALPHABET[:62], ALPHABET[:64], ALPHABET[:62] + "-_")
    return ["".join(rng.choice([*alphabets[i % len(alphabets)]], 32)) for i in range(n)]


def ordinary_identifiers(docs: DataFrame, text: str, key: str, documents: int, strings: int) -> list[str]:
    """Identifiers made from the words of a sample of ``documents`` whole texts: at most ``strings`` distinct
    words, strung together as names in code and addresses are; and rulers and dates."""
    words = hash_sample(docs, key, documents).select(
        F.explode(F.regexp_extract_all(F.col(text), F.lit("[A-Za-z]{3,}"), F.lit(0))).alias("word")
    )
    chosen = [r.word for r in words.distinct().orderBy(F.xxhash64("word"), "word").limit(strings).collect()]
    joined = []
    for i in range(0, len(chosen) - 2, 3):
        a, b, c = chosen[i : i + 3]
        joined += [f"{a}_{b}_{c}", f"{a}-{b}-{c}", f"{a}/{b}/{c}", a + b.capitalize() + c.capitalize(), f"{a}{b}{i % 100}"]
    rulers = [c * 32 for c in "-=_+/"] * 20
    dates = [f"{1990 + i % 50}-{i % 12 + 1:02}-{i % 28 + 1:02}/{i * 37}" for i in range(1000)]
    return chosen + joined + rulers + dates


def fit_on(
    docs: DataFrame, text: str = "text", key: str = "doc_id", documents: int = 500, strings: int = 20_000
) -> RandomnessModel:
    """Train both models; ``documents`` and ``strings`` bound what is gathered for it."""
    return RandomnessModel.fit(random_strings(strings // 5), ordinary_identifiers(docs, text, key, documents, strings))


SPANS = "array<struct<start:int,end:int,kind:string>>"


def finder(model: RandomnessModel):
    """A column function: text -> all secret spans."""

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(t, model)] for t in texts], dtype=object
        )

    return find.asNondeterministic()


def mask(text: str | None, model: RandomnessModel) -> str | None:
    """The text with every secret replaced by its kind in brackets; overlapping secrets share the first one's."""
    parts, done = [], 0
    for start, end, kind in secret_spans(text, model):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def masked(docs: DataFrame, model: RandomnessModel, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """``docs`` with all secrets masked; the column ``length``, if there is one, follows the new text."""

    @F.pandas_udf(StringType())
    def masking(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t, model) for t in texts], dtype=object)

    found = for_python(docs).withColumn("__masked", masking.asNondeterministic()(F.col(text)))
    if length in docs.columns:
        new = F.length("__masked").cast(docs.schema[length].dataType)
        found = found.withColumn(length, F.when(F.col("__masked") != F.col(text), new).otherwise(F.col(length)))
    return found.withColumn(text, F.col("__masked")).select(docs.columns)


def secret_report(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """One row per document: doc_id, counts of the known formats, base_sha256 (digest of their
    spans as kind:start:end, comma-joined) and spans (all of them, written likewise)."""
    found = for_python(docs).select("doc_id", finder(model)(F.col("text")).alias("found"))

    def written(spans: Column) -> Column:
        each = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(each, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count(k) for k in KINDS[:3]],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
