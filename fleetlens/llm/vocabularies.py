"""Encoders for public tokenizer files, and the bytes that their tokens stand for."""

from __future__ import annotations

import json
import re

#: The pre-tokeniser pattern of the byte-level BPE vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

#: The fast encoder's pattern matching runs out of stack on white space of some 100,000 characters.
LONG_WHITE_SPACE = re.compile(r"(?<!\s)\s{1000}")


class ByteBpe:
    """The byte-level BPE tokenizer described by a ``tokenizers`` file, mostly through a faster encoder with the same ids."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        # The file writes bytes that don't print as the characters from code point 256 on.
        printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {b: b for b in printing} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*printing}))}
        byte_of = {chr(c): b for b, c in shown.items()}
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        vocabulary = described["model"]["vocab"]
        ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if t not in special}
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in ranks.items():
            self.token_bytes[number] = token
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.path, self.slow = path, {}

    def encode(self, text: str, special: bool = True) -> list[int]:
        """The ids of ``text``.  Without ``special``, the strings of special tokens are ordinary text."""
        if len(text) < 1000 or not LONG_WHITE_SPACE.search(text):
            return self.fast.encode(text, allowed_special="all") if special else self.fast.encode_ordinary(text)
        if special not in self.slow:
            from tokenizers import Tokenizer

            self.slow[special] = Tokenizer.from_file(self.path)
            self.slow[special].encode_special_tokens = not special
        return self.slow[special].encode(text, add_special_tokens=False).ids


def piece_bytes(pieces) -> list[bytes]:
    """The bytes of every piece of a SentencePiece vocabulary with byte fallback."""
    names = [(i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in names]
