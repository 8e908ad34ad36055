"""Encoding whole texts with a `tokenizers` file, reusing the ids of words already seen.

Byte-level and word-level pre-tokenisers never join text across a space that
is followed by a visible character, so a text's ids are those of its
space-led pieces, one after the other. Running text repeats its words, and
looking a piece up is several times cheaper than encoding it again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from string import ascii_letters
from struct import pack

import numpy as np

CACHED_PIECES = 1_000_000

CLOSING = ".,;:!?\""

# Byte-level BPE writes each byte as a visible character: itself if it is one, else the next one from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SYMBOLS = {b: chr(0x100 + k) for k, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}
SPACE_SYMBOL = BYTE_SYMBOLS[0x20]

_IRREGULAR = re.compile(r"[ \n](?:\s|\Z)")
_PIECES = re.compile(r"(?= \S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, to ship to the executors; `folder` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class KnownPieces(dict):
    """Ids of pieces, encoded when first asked for.

    A piece stands for itself after a space or, if it starts with a newline, for a newline and what
    follows. Once `most` pieces are kept, others are encoded each time: frequent ones come early, and
    memory stays bounded.
    """

    def __init__(self, definition: str, most: int):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model, self.normalizer, self.most = self.tokenizer.model, self.tokenizer.normalizer, most
        self.lowers = bool(self.normalizer) and self.normalizer.normalize_str(ascii_letters) == ascii_letters.lower()
        self.newline = self.encode("\n")
        # Does the model itself see the space before a word?
        self.lead = SPACE_SYMBOL if self.by_model(SPACE_SYMBOL + "word") == self.encode(" word") else ""

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def by_model(self, symbols: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(symbols)]
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        line = piece[:1] == "\n"
        core = piece[1:] if line else piece
        word = core.rstrip(CLOSING)
        tail = core[len(word):]
        if tail and not line and (ids := self.get(word)) is not None and word.isalpha():
            ids += self["\n" + tail][len(self.newline):]
            if len(self) < self.most:
                self[piece] = ids
            return ids
        if self.normalizer:
            word = word.lower() if self.lowers and word.isascii() else self.normalizer.normalize_str(word)
        if word.isalpha():  # one word goes straight to the library's BPE model
            symbols = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
            ids = self.by_model(symbols if line else self.lead + symbols)
            if tail:
                ids += self["\n" + tail][len(self.newline):] if word else b""
        else:
            ids = self.encode(core if line else " " + core)
        if line:
            ids = self.newline + ids
        if len(self) < self.most:
            self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, definition: str, most: int = CACHED_PIECES):
        self.known = KnownPieces(definition, most)

    def encode(self, texts: list[str]) -> list[bytes]:
        known, out = self.known, []
        after_newline = len(known.newline)
        for text in texts:
            if text[:1].isspace() or _IRREGULAR.search(text):
                head, *pieces = _PIECES.split(text)
                out.append(known.encode(head) + b"".join([known[p[1:]] for p in pieces]))
            elif text:
                out.append(b"".join(map(known.__getitem__, ("\n" + text.replace("\n", " \n")).split(" ")))[after_newline:])
            else:
                out.append(b"")
        return out


@lru_cache(maxsize=2)
def piece_encoder(definition: str) -> PieceEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return PieceEncoder(definition)
