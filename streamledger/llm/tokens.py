"""Token ids of texts by a public tokenizer file, one word at a time.

The tokenizer splits at white space and drops it, so the ids of a text are those
of its space-separated pieces in turn. Each piece is encoded once per worker and
remembered, which is many times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

# Pieces remembered per worker (about 200 MB), and the longest piece worth remembering.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 48

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


# How the tokenizer splits lower-case ASCII text into the parts that it encodes on their own.
ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\x09-\x0d\x20a-z0-9]+")


# Characters that stand for the bytes of other letters in the vocabulary: printable Latin-1 ones
# for themselves, the rest numbered from 256 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PLAIN)))}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PartIds(dict):
    """Ids of a lower-case part, written in the vocabulary's byte characters."""

    def __init__(self, model, remembered: int = REMEMBERED):
        super().__init__()
        self.model, self.remembered = model, remembered

    def __missing__(self, part: str) -> bytes:
        packed = _packed([t.id for t in self.model.tokenize(part)])
        if len(part) <= LONGEST_REMEMBERED:
            if len(self) >= self.remembered:
                self.clear()
            self[part] = packed
        return packed


class PieceIds(dict):
    """Ids of a piece as little-endian unsigned 32-bit bytes, encoded on first use."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.parts = PartIds(self.tokenizer.model, remembered)

    def __missing__(self, piece: str) -> bytes:
        # "<|" may open a special token, which the tokenizer has to find itself.
        if piece.isascii() and piece.isprintable() and "<|" not in piece:
            packed = b"".join(map(self.parts.__getitem__, ASCII_PARTS.findall(piece.lower())))
        elif len(piece) > 1 and piece[-1] in ".," and piece[-2].isalpha():
            packed = self[piece[:-1]] + self.parts[piece[-1]]
        elif piece.isalpha() and max(piece) < "\u0250" and "\u0130" not in piece:
            # One word of Latin letters; only the dotted capital I changes its length in lower case.
            packed = self.parts[piece.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)]
        else:
            packed = _packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= self.remembered:
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def piece_ids(path: str, remembered: int = REMEMBERED) -> PieceIds:
    """The worker's table of piece ids for the tokenizer file at ``path``; fewer ``remembered`` take less memory and more time."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceIds(path, remembered)


def encode(text: str | None, pieces: PieceIds) -> bytes:
    """Ids of a whole text, 4 bytes each; nothing for null."""
    return b"".join(map(pieces.__getitem__, (text or "").replace("\n", " ").split(" ")))
