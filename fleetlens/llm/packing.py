"""Packs tokenised examples into training sequences under several limits at once.

Every example has a demand in three dimensions: tokens, segments (one for each
piece) and loss-bearing tokens.  Open sequences take, again and again, the
waiting example whose demand has the largest dot product with what the sequence
has left, so sequences that are short of one thing get examples that need
little of it.  Where examples may be cut, the rest of a sequence is filled with
the beginning of another example, and what remains at the end of a task is cut
into sequences whose lengths are powers of two, which need no padding.

Every task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import for_python
from fleetlens.llm.vocabularies import BYTE_BPE, ByteBpe



@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], float)


@dataclass
class Piece:
    """``length`` tokens of example ``example`` from ``start``; the last ``loss`` of them bear loss."""

    example: int
    start: int
    length: int
    loss: int

    def demand(self) -> np.ndarray:
        return np.array([self.length, 1, self.loss], float)

    def cut(self, size: int) -> tuple[Piece, Piece]:
        """Its first ``size`` tokens, and the rest."""
        loss = max(0, size - (self.length - self.loss))
        return (
            Piece(self.example, self.start, size, loss),
            Piece(self.example, self.start + size, self.length - size, self.loss - loss),
        )


def fill(waiting: list[Piece], limits: Limits, cut: bool) -> list[list[Piece]]:
    """Place all pieces, none longer than a sequence, into sequences."""
    room = limits.room()
    demands = np.array([p.demand() for p in waiting]).reshape(-1, 3)
    if (demands > room).any():
        raise ValueError("an example is larger than a sequence")
    scaled = demands / room
    free = np.ones(len(waiting), bool)
    sequences = []
    while free.any():
        sequence, left = [], room.copy()
        while True:
            fits = np.flatnonzero(free & (demands <= left).all(1))
            if not len(fits):
                break
            best = int(fits[np.argmax(scaled[fits] @ (left / room))])
            free[best] = False
            left -= demands[best]
            sequence.append(waiting[best])
        if cut and left[0] >= 1 and left[1] >= 1 and free.any():
            longest = int(np.flatnonzero(free)[np.argmax(demands[free, 0])])
            piece = waiting[longest]
            size = int(min(left[0], piece.length - piece.loss + left[2]))
            if size:
                head, waiting[longest] = piece.cut(size)
                sequence.append(head)
                demands[longest] = waiting[longest].demand()
                scaled[longest] = demands[longest] / room
        sequences.append(sequence)
    return sequences


def in_powers_of_two(sequence: list[Piece]) -> list[list[Piece]]:
    """Cut a sequence into sequences whose lengths are powers of two."""
    total = sum(p.length for p in sequence)
    sizes = [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]
    out, pieces = [], list(sequence)
    for size in sizes:
        part = []
        while size:
            piece = pieces.pop(0)
            if piece.length > size:
                piece, rest = piece.cut(size)
                pieces.insert(0, rest)
            part.append(piece)
            size -= piece.length
        out.append(part)
    return out


class Packer:
    """Packs examples that arrive in groups; what doesn't fill a sequence waits for the next group."""

    def __init__(self, limits: Limits, cut: bool = True):
        self.limits, self.cut, self.waiting = limits, cut, []

    def add(self, examples: list[tuple[int, int, int]], last: bool = False) -> list[list[Piece]]:
        """Finished sequences after taking in examples given as (number, tokens, loss-bearing tokens)."""
        done = []
        for number, tokens, loss in examples:
            piece = Piece(number, 0, tokens, loss)
            while piece.length > self.limits.tokens or piece.loss > self.limits.loss_tokens:
                most = min(self.limits.tokens, piece.length - piece.loss + self.limits.loss_tokens)
                head, piece = piece.cut(most)
                if head.length == self.limits.tokens:
                    done.append([head])
                else:
                    self.waiting.append(head)
            if piece.length:
                self.waiting.append(piece)
        packed = fill(self.waiting, self.limits, self.cut)
        self.waiting = []
        if packed and not last and sum(p.length for p in packed[-1]) < self.limits.tokens:
            self.waiting = packed.pop()
        return done + packed


PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, limits: Limits = Limits(), end: int = 0) -> DataFrame:
    """Pack the texts of ``docs``, each followed by the id ``end``, and return one row per piece.

    ``start`` counts the document's ids before the piece, ``offset`` those of the sequence before it, and
    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers.  All tokens bear loss.
    A null or empty text is the closing id alone; repeated rows are packed once each."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_BPE)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = ByteBpe(path), Packer(limits)
        ids: dict[int, tuple[object, np.ndarray]] = {}
        seen, sequence = 0, TaskContext.get().partitionId() << 33

        def rows(sequences: list[list[Piece]]) -> pd.DataFrame:
            nonlocal sequence
            out = []
            for full in sequences:
                length = sum(p.length for p in full)
                for part in [full] if length == limits.tokens else in_powers_of_two(full):
                    offset = 0
                    for p in part:
                        doc, own = ids[p.example]
                        crc = zlib.crc32(own[p.start : p.start + p.length].tobytes())
                        out.append((doc, p.start, p.length, crc, len(own), sequence, offset))
                        offset += p.length
                    sequence += 1
            return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            examples = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                own = np.array([*encoder.encode(text or ""), end], "<u4")
                ids[seen] = (None if pd.isna(doc) else int(doc), own)
                examples.append((seen, len(own), len(own)))
                seen += 1
            yield rows(packer.add(examples))
            ids = {p.example: ids[p.example] for p in packer.waiting}
        yield rows(packer.add([], last=True))

    return for_python(docs).select("doc_id", "text").mapInPandas(pack, PIECES)


def pack_examples(
    examples: DataFrame, key: str, tokens: str, loss: str, limits: Limits = Limits(2048, 16, 1536)
) -> DataFrame:
    """Pack instruction examples by their counted ``tokens``, the last ``loss`` of which bear loss (null: none).

    One row per piece: key, start, length, loss, sequence_id, offset.  Examples stay whole unless they exceed a
    limit by themselves; those without tokens are in no sequence."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, names, seen = Packer(limits, cut=False), {}, 0
        sequence = TaskContext.get().partitionId() << 33

        def rows(sequences: list[list[Piece]]) -> pd.DataFrame:
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    out.append((names[p.example], p.start, p.length, p.loss, sequence, offset))
                    offset += p.length
                sequence += 1
            return pd.DataFrame(out, columns=[key, "start", "length", "loss", "sequence_id", "offset"])

        for batch in batches:
            group = []
            for name, size, bearing in zip(batch["key"], batch["tokens"], batch["loss"]):
                names[seen] = name
                group.append((seen, int(size), int(min(size, bearing))))
                seen += 1
            yield rows(packer.add(group))
            names = {p.example: names[p.example] for p in packer.waiting}
        yield rows(packer.add([], last=True))

    counted = examples.select(
        F.col(key).cast("string").alias("key"),
        F.coalesce(F.col(tokens), F.lit(0)).alias("tokens"),
        F.coalesce(F.col(loss), F.lit(0)).alias("loss"),
    )
    columns = f"`{key}` string, start long, length long, loss long, sequence_id long, offset long"
    return counted.mapInPandas(pack, columns)
