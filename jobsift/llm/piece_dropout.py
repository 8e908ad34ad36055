"""SentencePiece BPE with seeded merge dropout, and decoding.

Encoding starts from single characters and keeps an agenda of neighbouring pairs
that form a piece, best score first. Each popped pair is skipped with the dropout rate.
A keyed hash of the seed, the document and the word's place in it decides, so a word is cut
anew wherever it occurs, and the same seed always gives the same segmentation. All of them
decode to the same text. With a rate of 0 the ids are those of the library, except that
a text's own U+2581, the model's space mark, is spelled in bytes.

Pieces never continue across a space, so a text is encoded word by word. What a word
becomes depends only on which of its pairs are skipped, so that is looked up.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.text_arrays import mix, slices

SPACE = "▁"
OWN_MARK = "\ud800"  # stands for a text's own U+2581 while encoding; no valid text has it
CACHED_WORDS = 800_000
CACHED_CUTS = 800_000  # other ways to cut them
CHOICES = 32  # pairs of a word whose fate is drawn in advance
DRAWN = (1 << CHOICES) - 1
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceCodec:
    """Encodes and decodes with one model; `rate` is the share of merges that are skipped."""

    def __init__(self, model: bytes, rate: float, seed: int):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        self.piece = [library.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i))]
        self.ids = {self.piece[i]: i for i in plain}
        self.score = {self.piece[i]: library.get_score(i) for i in plain}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [p.replace(SPACE, " ").encode() for p in self.piece]
        for b, i in enumerate(self.byte_ids):
            self.text[i] = bytes([b])
        self.rate, self.seed = round(rate * 65536), seed
        # Ids, a bit for each popped pair, and what comes out if one more of them is skipped.
        self.known: dict[str, tuple[bytes, int, dict]] = {}
        self.n_cuts = 0

    def encode_word(self, word: str, skipped: int = 0) -> tuple[bytes, int, dict]:
        """Ids of one space-led word as little-endian 32-bit integers; bit k of `skipped` skips the k-th popped pair."""
        score, n, popped = self.score, len(word), 1
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the symbol that starts here
        agenda = []
        for k in range(n - 1):
            if (s := score.get(word[k:k + 2])) is not None:
                agenda.append((-s, k, k + 1, k + 2))
        heapq.heapify(agenda)
        while agenda:
            _, left, middle, right = heapq.heappop(agenda)
            if end[left] != middle or middle >= n or end[middle] != right:
                continue
            popped <<= 1
            if skipped & popped >> 1:
                continue
            end[left], end[middle] = right, 0
            if right < n:
                before[right] = left
                if (s := score.get(word[left:end[right]])) is not None:
                    heapq.heappush(agenda, (-s, left, right, end[right]))
            if (previous := before[left]) >= 0 and (s := score.get(word[previous:right])) is not None:
                heapq.heappush(agenda, (-s, previous, left, right))
        out, k = [], 0
        while k < n:
            found = self.ids.get(word[k:end[k]])
            out += [found] if found is not None else [self.byte_ids[b] for b in word[k:end[k]].replace(OWN_MARK, SPACE).encode()]
            k = end[k]
        return pack(f"<{len(out)}i", *out), popped - 1, {}

    def draw(self, keys: np.ndarray) -> np.ndarray:
        """For each key CHOICES bits, each set with the dropout rate."""
        out = np.zeros(len(keys), np.uint64)
        for k in range(0, CHOICES if self.rate else 0, 4):
            lanes = mix(keys + np.uint64(k + 1)).view("<u2").reshape(-1, 4) < self.rate
            for j in range(4):
                out |= lanes[:, j].astype(np.uint64) << np.uint64(k + j)
        return out

    def encode_skipping(self, word: str, skipped: int, key: int) -> bytes:
        """As `encode_word`, looked up where possible; `key` gives the further choices of a long word."""
        node, rest = self.known.get(word), skipped
        if node is None:
            node = self.encode_word(word, skipped)
            if node[1] <= DRAWN:
                if not skipped & node[1] and len(self.known) < CACHED_WORDS:  # frequent words come early
                    self.known[word] = node
                return node[0]
        while rest & node[1] and node[1] <= DRAWN:
            bit = rest & -rest
            rest ^= bit
            after = node[2].get(bit)
            if after is None:
                after = self.encode_word(word, skipped)
                if after[1] <= DRAWN:
                    if not rest & after[1] and self.n_cuts < CACHED_CUTS:
                        node[2][bit] = after
                        self.n_cuts += 1
                    return after[0]
            node = after
        if node[1] > DRAWN and self.rate:
            more = -(-3 * len(word) // CHOICES)  # a word of n characters has fewer than 3 n pairs
            for k, bits in enumerate(self.draw(mix(np.uint64(key) ^ np.arange(1, more + 1, dtype=np.uint64))).tolist(), 1):
                skipped |= bits << CHOICES * k
            return self.encode_word(word, skipped)[0]
        return node[0]

    def encode_all(self, texts: list[str], doc_ids: list[int]) -> list[bytes]:
        split = [self.words(text) for text in texts]
        sizes = np.array([len(words) for words in split], np.int64)
        first = np.cumsum(sizes) - sizes
        place = (np.arange(sizes.sum()) - np.repeat(first, sizes)).astype(np.uint64)
        docs = mix(np.array(doc_ids, np.int64).astype(np.uint64) ^ mix(np.array([self.seed], np.int64).astype(np.uint64)))
        keys = mix(np.repeat(docs, sizes) + place)
        skips, known, out = self.draw(keys).tolist(), self.known, []
        for words, low in zip(split, first.tolist(), strict=True):
            ids = []
            for k, word in enumerate(words, low):
                node = known.get(word)
                if node is None or skips[k] & node[1] or node[1] > DRAWN:
                    ids.append(self.encode_skipping(word, skips[k], int(keys[k])))
                else:
                    ids.append(node[0])
            out.append(b"".join(ids))
        return out

    def encode(self, text: str, doc_id: int = 0) -> bytes:
        return self.encode_all([text], [doc_id])[0]

    @staticmethod
    def words(text: str) -> list[str]:
        if not text:
            return []
        text = text.replace(SPACE, OWN_MARK)
        if "  " not in text and text[-1] != " " and text[0] != " ":
            return [SPACE + w for w in text.split(" ")]
        return _WORDS.findall(SPACE + text.replace(" ", SPACE))

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<i4").tolist()))
        return text.decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def codec(model: bytes, rate: float, seed: int) -> PieceCodec:
    """One codec for each Python worker, kept between tasks."""
    return PieceCodec(model, rate, seed)


def encode_with_dropout(docs: DataFrame, model: bytes, rate: float = 0.1, seed: int = 1, variants: int = 2) -> DataFrame:
    """doc_id, variant, tokens (little-endian 32-bit ids) and lossless, one row for each row of `docs`.

    Every occurrence of a word is cut by its own choices. `variant` deals the documents evenly into `variants` groups by doc_id.
    `lossless` tells whether decoding gives the text back. A null or empty text has no tokens; a null doc_id stays.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model, rate, seed)
        for part in slices(batches):
            texts = part.column("text").fill_null("").to_pylist()
            tokens = own.encode_all(texts, part.column("doc_id").fill_null(-1).to_pylist())
            lossless = [own.decode(ids) == t for ids, t in zip(tokens, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("variant"), pa.array(tokens, pa.binary()), pa.array(lossless)], ["doc_id", "variant", "tokens", "lossless"])

    rows = docs.select(F.col("doc_id").cast("long"), F.pmod(F.xxhash64("doc_id"), F.lit(variants)).cast("int").alias("variant"), "text")
    return rows.mapInArrow(encode, "doc_id long, variant int, tokens binary, lossless boolean")
