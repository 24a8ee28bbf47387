"""Language identification: sparse multinomial logistic regression on TF-IDF
character n-grams.

Texts are lower-cased and their 1- to 3-grams hashed into buckets, with
logarithmic term frequencies and unit length.  Follow-the-regularised-leader
with L1 and L2 penalties keeps only the weights that matter, and a temperature
fitted on held-back rows calibrates the scores.

Null texts and texts without a letter are ``und`` with score 0, and so is every
text if no labelled row exists.  Texts of any length are read whole, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import for_python

UNKNOWN = "und"
BUCKETS = 1 << 15
SIZES = (1, 2, 3)
BLOCK_CHARS = 1 << 18
#: Labelled documents of each language that the classifier is fitted on.
ROWS_PER_LANGUAGE = 800

def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram buckets of a text, ascending, and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(points), BLOCK_CHARS):
        for size in SIZES:
            block = points[at : at + BLOCK_CHARS + size - 1]
            if len(block) < size:
                continue
            mixed = np.full(len(block) - size + 1, size, np.uint64)
            for k in range(size):
                mixed = (mixed + block[k : len(block) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            counts += np.bincount((mixed >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class LanguageModel:
    """``predict`` gives a text's language and the calibrated probability of it."""

    languages: list[str]
    idf: np.ndarray = field(repr=False)
    weights: np.ndarray = field(repr=False)
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[buckets]
        return values / (np.sqrt(values @ values) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        buckets, counts = ngram_counts(text)
        scores = self.features(buckets, counts) @ self.weights[buckets]
        chances = _softmax(scores / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)


def train(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: list[str],
    idf: np.ndarray,
    rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
    epochs: int = 4,
) -> LanguageModel:
    """Fit on (buckets, counts) rows; every fifth row is held back for the temperature."""
    languages = sorted(set(labels))
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    order = np.random.default_rng(0).permutation(len(rows))
    held, used = order[::5], [i for k, i in enumerate(order) if k % 5]
    values = [model.features(*row) for row in rows]
    wanted = np.array([languages.index(x) for x in labels], int)
    lead, square = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def solved(at) -> np.ndarray:
        over = np.maximum(np.abs(lead[at]) - l1, 0) * -np.sign(lead[at])
        return over / ((1 + np.sqrt(square[at])) / rate + l2)

    for _ in range(epochs):
        for i in used:
            at, x = rows[i][0], values[i]
            weights = solved(at)
            miss = _softmax(x @ weights)
            miss[wanted[i]] -= 1
            slope = np.outer(x, miss)
            grown = square[at] + slope**2
            lead[at] += slope - (np.sqrt(grown) - np.sqrt(square[at])) / rate * weights
            square[at] = grown
    model.weights = solved(slice(None))
    if len(held):
        scores = np.array([values[i] @ model.weights[rows[i][0]] for i in held])
        # As if each language had been seen once more: rows that are all told apart don't make scores certain.
        targets = (np.eye(len(languages))[wanted[held]] * len(held) + 1) / (len(held) + len(languages))

        def loss(temperature: float) -> float:
            return -(targets * np.log(_softmax(scores / temperature) + 1e-12)).sum(1).mean()

        model.temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    return model


def document_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """Number of documents per n-gram bucket, over all of ``docs``; the last element is the number of documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for value in batch[text]:
                seen[ngram_counts(value)[0]] += 1
                seen[-1] += 1
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": at, "n": seen[at]})

    counted = docs.select(text).where(F.col(text).isNotNull()).mapInPandas(count, "bucket long, n long")
    totals = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def fit(
    docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Fit on ``docs`` with a label and a text.  Document frequencies cover all of them; the weights are
    fitted on about ``per_language`` documents of each language, chosen by a hash of ``key``."""
    known = for_python(docs).where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)))
    seen = document_frequencies(known, text)
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col(label) == name, min(1.0, per_language / n)).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share * (1 << 30))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [ngram_counts(value) for value in batch[text]]
            yield pd.DataFrame(
                {
                    "label": batch[label],
                    "buckets": [a.astype("<u2").tobytes() for a, _ in rows],
                    "counts": [b.astype("<u4").tobytes() for _, b in rows],
                }
            )

    sample = chosen.select(F.col(text), F.col(label)).mapInPandas(features, "label string, buckets binary, counts binary")
    # In an order of their own, so that the model doesn't depend on how the rows were dealt out.
    gathered = sorted(sample.collect())
    rows = [(np.frombuffer(r[1], "<u2").astype(int), np.frombuffer(r[2], "<u4").astype(float)) for r in gathered]
    return train(rows, [r[0] for r in gathered], np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1)


def predictor(model: LanguageModel):
    """A column function: text -> struct of lang_pred and score."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict.asNondeterministic()


def in_known_language(docs: DataFrame, model: LanguageModel, text: str = "text", least: float = 0.4) -> DataFrame:
    """``docs`` whose text is in one of the model's languages with a probability of at least ``least``.

    Texts in other languages score little more than chance, and so do a few texts of some words in a known one.
    With one or two languages the best score is never under 0.5, so all texts with letters stay."""
    columns = docs.columns
    found = for_python(docs).withColumn("__found", predictor(model)(F.col(text)))
    return found.where((F.col("__found")["lang_pred"] != UNKNOWN) & (F.col("__found")["score"] >= least)).select(columns)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_part(docs: DataFrame) -> DataFrame:
    """Documents whose id doesn't fall into the held-out quarter."""
    return docs.where(~F.coalesce(_held_out(), F.lit(False)))


def language_report(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score."""
    found = predictor(model)(F.col("text"))
    held = F.coalesce(_held_out(), F.lit(False)).alias("held_out")
    return for_python(docs).select("doc_id", held, found.alias("found")).select("doc_id", "held_out", "found.*")
