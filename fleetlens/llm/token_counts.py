"""Counts unigram tokens without producing them.

An Aho-Corasick automaton finds every vocabulary piece in a word, and dynamic
programming over the ends of these pieces carries only the best score and the
number of pieces that reach it.  Of equally good splits the one found first wins,
that is the one whose last piece is longest, as in the ``tokenizers`` library.

Text is split before every space, which becomes the mark that opens a word.
A character that no piece covers counts as one token for each run of such
characters, at the score of the rarest piece less 10.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import for_python

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
PIECES = "piece_bpe_32k.model"
#: Distinct words remembered by one task.
REMEMBERED = 400_000


def ranked_pieces(path: str) -> list[tuple[str, float]]:
    """The text pieces of a SentencePiece file with log-probabilities by Zipf's law, as the file has only their ranks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(plain))))
    return [(model.id_to_piece(i), -math.log(rank + 1) - total) for rank, i in enumerate(plain)]


class UnigramCounter:
    """Counts the tokens of the best split under a unigram vocabulary of (piece, log-probability)."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word, its space mark included."""
        size = len(word)
        score, count, covered = [0.0] * (size + 1), [0] * (size + 1), [True] * (size + 1)
        found = self.matches.iter(word)
        end, piece = next(found, (size, None))
        for at in range(size):
            best, pieces, ends_covered, single = None, 0, True, False
            while end == at:
                length, own = piece
                start = at + 1 - length
                if best is None or score[start] + own > best:
                    best, pieces = score[start] + own, count[start] + 1
                single = single or length == 1
                end, piece = next(found, (size, None))
            if not single and (best is None or score[at] + self.unknown > best):
                best, ends_covered = score[at] + self.unknown, False
                # Neighbouring characters without a piece are one token.
                pieces = count[at] + (covered[at] or at == 0)
            score[at + 1], count[at + 1], covered[at + 1] = best, pieces, ends_covered
        return count[size]

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        for word in text[text[0] == " " :].split(" "):
            tokens = known.get(word)
            if tokens is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                tokens = known[word] = self.word(SPACE + word)
            total += tokens
        return total


def token_counts(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Number of tokens of every text, under the vocabulary in ``tokenizer_dir``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = UnigramCounter(ranked_pieces(path))
        for batch in texts:
            yield pd.Series([counter.text(t) for t in batch], dtype="int64")

    return count(text)


def token_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_chars (code points) and n_tokens."""
    return for_python(docs).select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), token_counts(F.col("text")).alias("n_tokens")
    )
