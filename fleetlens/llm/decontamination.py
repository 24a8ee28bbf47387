"""Finds and removes benchmark passages in training text.

The words of all benchmark items form one generalised suffix automaton.  A
document's words stream through it; at every word the automaton knows the
longest suffix read so far that occurs in some item.  Where that match reaches
the window length (or covers a whole item shorter than a window), its words
are hits.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z lower-cased.  Null or empty texts have no words; items without words
never match; an item without an id still hits words but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import for_python, saved

WINDOW = 10
#: Words of benchmark items held by one automaton; a larger benchmark is matched block by block.
BLOCK_WORDS = 200_000

_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

HITS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


class ItemAutomaton:
    """Generalised suffix automaton over the word sequences of benchmark items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.vocabulary: dict[bytes, int] = {}
        self.items: list[set[str]] = [set()]
        coded = []
        for item, words in items:
            if words:
                codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
                coded.append((item, codes))
                last = 0
                for code in codes:
                    last = self._extend(last, code)
        self.items = [set() for _ in self.next]
        self.whole: dict[int, list[tuple[int, str | None]]] = {}
        self.shortest = min((min(len(c), window) for _, c in coded), default=window)
        for item, codes in coded:
            self._register(item, codes)
        order = sorted(range(len(self.next)), key=self.length.__getitem__)
        #: The nearest state, along suffix links, that stands for a whole short item.
        self.short = [-1] * len(self.next)
        for state in order:
            self.short[state] = state if state in self.whole else self.short[self.link[state]] if state else -1

    def _add(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """Give the strings of ``target`` that end right after ``state`` a state of their own."""
        clone = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, code: int) -> int:
        known = self.next[last].get(code)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, code, known)
        new = self._add(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][code]
            fits = self.length[target] == self.length[state] + 1
            self.link[new] = target if fits else self._split(state, code, target)
        return new

    def _register(self, item: str | None, codes: list[int]) -> None:
        """Note the item at the states of its windows."""
        state, length = 0, 0
        for code in codes:
            state, length = self.next[state][code], length + 1
            if length >= self.window and item is not None:
                self.items[self._ending(state)].add(item)
        if length < self.window:
            self.whole.setdefault(state, []).append((length, item))

    def _ending(self, state: int) -> int:
        """The state of the last ``window`` words of a match in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (end exclusive, disjoint, in order) inside benchmark windows, and the items hit."""
        code_of = self.vocabulary.get
        codes = [code_of(w, 0) for w in words]
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        start, total = 0, len(codes)
        while start < total:
            try:
                stop = codes.index(0, start)
            except ValueError:
                stop = total
            if stop - start >= self.shortest:
                self._stream(codes, start, stop, spans, found)
            start = stop + 1
        return spans, found

    def _stream(self, codes: list[int], start: int, stop: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        moves, link, lengths, window = self.next, self.link, self.length, self.window
        state = length = 0
        for at in range(start, stop):
            code = codes[at]
            while state and code not in moves[state]:
                state = link[state]
                length = lengths[state]
            if code in moves[state]:
                state, length = moves[state][code], length + 1
            hit = 0
            if length >= window:
                hit = window
                found |= self.items[self._ending(state)]
            short = self.short[state]
            while short >= 0:
                for size, item in self.whole[short]:
                    if size <= length:
                        hit = max(hit, size)
                        if item is not None:
                            found.add(item)
                short = self.short[link[short]]
            if hit:
                begin = at + 1 - hit
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, at + 1))


def blocks_of(benchmark: DataFrame, item: str, text: str, most: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The benchmark's items in blocks of about ``most`` words, one block on the driver at a time."""
    block, size = [], 0
    for name, words in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        block.append((name, words_of(words)))
        size += len(block[-1][1])
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def matcher(items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
    """A column function: text -> words, hit word ranges and the items hit."""
    automaton = ItemAutomaton(items, window)

    @F.pandas_udf(HITS)
    def match(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words = words_of(text)
                spans, found = automaton.hits(words)
                rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(found)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return match.asNondeterministic()


def with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    into: str,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add the struct column ``into``: n_words, spans (word ranges, which may overlap between
    blocks of a large benchmark) and items (ids as strings)."""
    blocks = blocks_of(benchmark, item, item_text, block_words)
    docs = for_python(docs).withColumn(into, matcher(next(blocks, []), window)(F.col(text)))
    more = hits_by_text(docs, blocks, text, window)
    if more is None:
        return docs
    found = F.col(into)
    merged = F.struct(
        found["n_words"].alias("n_words"),
        F.concat(found["spans"], F.coalesce("__spans", F.array())).alias("spans"),
        F.array_union(found["items"], F.coalesce("__items", F.array())).alias("items"),
    )
    return _joined(docs, text, more).withColumn(into, merged).drop("__spans", "__items")


def hits_by_text(
    docs: DataFrame, blocks: Iterator[list[tuple[str | None, list[bytes]]]], text: str, window: int = WINDOW
) -> DataFrame | None:
    """Word ranges and items (``__spans``, ``__items``) that further ``blocks`` of a benchmark hit, by the digest of the text.

    Each block reads the texts anew and stores only what it finds; None if there are no blocks."""
    parts = []
    for block in blocks:
        found = docs.select(F.sha2(text, 256).alias("__digest"), matcher(block, window)(F.col(text)).alias("found"))
        hit = found.where(F.size("found.spans") > 0).select("__digest", "found.spans", "found.items")
        parts.append(saved(hit.dropDuplicates(["__digest"]), "hits"))
    if not parts:
        return None
    listed = lambda c: F.flatten(F.collect_list(c))
    return reduce(DataFrame.union, parts).groupBy("__digest").agg(
        listed("spans").alias("__spans"), F.array_distinct(listed("items")).alias("__items")
    )


def _joined(docs: DataFrame, text: str, more: DataFrame) -> DataFrame:
    """``docs`` with what :func:`hits_by_text` found in their texts."""
    return docs.withColumn("__digest", F.sha2(text, 256)).join(more, "__digest", "left").drop("__digest")


def covered_words(spans: Column) -> Column:
    """Words in the union of the ranges."""
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["end"]))
        return F.struct(F.greatest(so_far["end"], span["end"]).alias("end"), (so_far["n"] + more).alias("n"))

    return F.aggregate(F.array_sort(spans), nothing, add, lambda total: total["n"].cast("long"))


def union_of(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in the ranges, which are disjoint and in order, and what stands between those words."""
    data = text.encode("utf-8", "replace")
    flat = data.translate(_LETTERS)
    kept, at, word, done = [], 0, 0, 0
    for a, b in spans:
        while word < a:
            at = _next_word(flat, at)[1]
            word += 1
        first, at = _next_word(flat, at)
        word += 1
        while word < b:
            at = _next_word(flat, at)[1]
            word += 1
        kept.append(data[done:first])
        done = at
    return b"".join([*kept, data[done:]]).decode("utf-8", "replace")


def _next_word(flat: bytes, at: int) -> tuple[int, int]:
    while flat[at] == 32:
        at += 1
    end = flat.find(b" ", at)
    return at, len(flat) if end < 0 else end


def cutter(items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
    """A column function: text and word ranges known to be hit -> words, hit words, and the text without
    all hit words (null if there are none)."""
    automaton = ItemAutomaton(items, window)

    @F.pandas_udf("n_words long, n_hit long, text string")
    def cut(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = []
        for text, more in zip(texts, known):
            words = words_of(text)
            spans = union_of([*automaton.hits(words)[0], *((s["start"], s["end"]) for s in more)])
            rows.append((len(words), sum(b - a for a, b in spans), _without(text, spans) if spans else None))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "text"])

    return cut.asNondeterministic()


def decontaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    max_coverage: float = 0.5,
    length: str | None = "n_chars",
    item: str = "item_id",
    item_text: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` without benchmark passages: hit words are cut out of the text, and a document
    goes if they make up more than ``max_coverage`` of its words.  The column ``length``, if there
    is one, follows the new text."""
    columns = docs.columns
    blocks = blocks_of(benchmark, item, item_text, block_words)
    docs, block = for_python(docs), next(blocks, [])
    more, known = hits_by_text(docs, blocks, text), F.array().cast("array<struct<start:int,end:int>>")
    if more is not None:
        docs, known = _joined(docs, text, more), F.coalesce("__spans", known)
    marked = docs.withColumn("__cut", cutter(block)(F.col(text), known))
    new, hit = F.col("__cut"), F.col("__cut")["n_hit"] > 0
    kept = marked.where(new["n_hit"] <= max_coverage * new["n_words"]).withColumn(text, F.when(hit, new["text"]).otherwise(F.col(text)))
    if length in columns:
        changed = F.when(hit, F.length(text).cast(docs.schema[length].dataType))
        kept = kept.withColumn(length, changed.otherwise(F.col(length)))
    return kept.select(columns)


def passage_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted,
    comma-joined item ids) and contaminated."""
    found = with_hits(docs.select("doc_id", "text"), benchmark, "hits").select(
        "doc_id", "hits", covered_words(F.col("hits")["spans"]).alias("n_hit")
    )
    items = F.array_sort(F.col("hits")["items"])
    return found.select(
        "doc_id",
        F.col("hits")["n_words"].alias("n_words"),
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
