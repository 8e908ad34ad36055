"""Packs token sequences in document order, choosing where to cut by dynamic programming.

Documents are laid end to end in doc_id order. A sequence is a window of at
most `length` tokens that starts where the last one ended. Windows may end after
a document, after a sentence or, only inside very long sentences, elsewhere;
each kind has a price in tokens. With cut points p_0 < p_1 < ... the best total is

    best[j] = price[j] + min over p_j - p_i <= length of best[i] + padding(p_j - p_i)

and, as padding is length - (p_j - p_i), the minimum runs over best[i] + p_i
in a sliding window: a queue with rising values gives it in constant time. A
window whose length is a power of two needs no padding; those of an eighth of the
length or more are tried as well.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from jobsift.llm.text_arrays import release_memory, slices
from jobsift.llm.tokens import piece_encoder

LENGTH = 2048
SENTENCE_PRICE, INSIDE_PRICE = 4, 64
BLOCK_TOKENS = 1 << 20

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def sentence_end_ids(tokenizer: str) -> np.ndarray:
    """Ids whose text is closing punctuation alone: . ! ? and their repeats, with or without a word-end mark."""
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    return np.array(sorted(i for t, i in vocabulary.items() if t.removesuffix("</w>") and not t.removesuffix("</w>").strip(".!?")), np.uint32)


def choose_cuts(points: np.ndarray, price: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Indices of the cheapest chain of cut points from the first to the last.

    `points` rise from 0 with gaps of at most `length`; `price[j]` is added for a cut at points[j].
    """
    exact: dict[int, list[int]] = {}
    size = length // 2
    while size >= length // 8:
        at = np.searchsorted(points, points - size)
        for j in np.flatnonzero((points >= size) & (points[at] == points - size)).tolist():
            exact.setdefault(j, []).append(int(at[j]))
        size //= 2
    where, cost = points.tolist(), price.tolist()
    tried = bytearray(len(where))
    for j in exact:
        tried[j] = 1
    best, back = [0.0] * len(where), [0] * len(where)
    queue = deque([(0.0, 0, 0)])  # (best + point, point, index), values rising
    for j in range(1, len(where)):
        p = where[j]
        value, start, i = queue[0]
        while start < p - length:
            queue.popleft()
            value, start, i = queue[0]
        value += length - p
        if tried[j]:
            for k in exact[j]:
                if best[k] < value:
                    value, i = best[k], k
        value += cost[j]
        best[j], back[j] = value, i
        value += p
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, p, j))
    chain = [len(where) - 1]
    while chain[-1]:
        chain.append(back[chain[-1]])
    return np.array(chain[::-1])


def cut_points(ids: np.ndarray, ends: np.ndarray, sentence_ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts in a run of tokens and their prices; `ends` are the ends of its documents."""
    most = int(max(sentence_ends.max(initial=0), ids.max(initial=0))) + 1
    closing = np.zeros(most, bool)
    closing[sentence_ends] = True
    cut = np.zeros(len(ids) + 1, bool)
    cut[0], cut[1:] = True, closing[ids]
    cut[ends] = True
    points = np.flatnonzero(cut)
    # A stretch without a boundary gets cut points of its own, so that a way through always exists.
    step = length // 8
    wide = np.flatnonzero(np.diff(points) > step)
    costs = np.full(len(ids) + 1, INSIDE_PRICE, np.uint8)
    costs[points] = SENTENCE_PRICE
    costs[ends] = 0
    for k in wide.tolist():
        cut[points[k] + step:points[k + 1]:step] = True
    points = np.flatnonzero(cut)
    return points, costs[points].astype(float)


class Packer:
    """Takes documents in order and gives finished pieces; holds one block of tokens at a time."""

    def __init__(self, sentence_ends: np.ndarray, first_sequence: int, length: int = LENGTH, block: int = BLOCK_TOKENS):
        self.sentence_ends, self.sequence, self.length, self.block = sentence_ends, first_sequence, length, block
        self.documents: list[tuple[int, int, int, np.ndarray]] = []  # doc_id, tokens before these, tokens in all, these
        self.held = 0

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        self.documents.append((doc_id, 0, len(ids), ids))
        self.held += len(ids)
        if self.held >= self.block:
            yield from self.flush(last=False)

    def flush(self, last: bool = True) -> Iterator[tuple]:
        """Pieces of all windows; unless `last`, the final window stays and opens the next block."""
        if not self.held:
            return
        ids = np.concatenate([d[3] for d in self.documents])
        bounds = np.concatenate([[0], np.cumsum([len(d[3]) for d in self.documents])])
        points, price = cut_points(ids, bounds[1:], self.sentence_ends, self.length)
        cuts = points[choose_cuts(points, price, self.length)]
        if not last:
            cuts = cuts[:-1]
        # Pieces end at every cut and at every document's end.
        ends = np.union1d(bounds[bounds <= cuts[-1]], cuts)
        for low, high in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            k = int(np.searchsorted(bounds, low, side="right")) - 1
            w = int(np.searchsorted(cuts, low, side="right")) - 1
            doc_id, before, total, _ = self.documents[k]
            yield doc_id, before + low - int(bounds[k]), high - low, total, self.sequence + w, low - int(cuts[w]), ids[low:high].tobytes()
        self.sequence += len(cuts) - 1
        rest = int(cuts[-1])
        kept = []
        for (doc_id, before, total, own), low in zip(self.documents, bounds[:-1].tolist(), strict=True):
            if low + len(own) > rest:
                skip = max(0, rest - low)
                kept.append((doc_id, before + skip, total, own[skip:].copy()))
        self.documents, self.held = kept, len(ids) - rest


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Pack all documents into sequences of at most `length` tokens, in doc_id order.

    Returns one row per piece: doc_id, start (its document's tokens before it), length, doc_tokens,
    sequence_id, offset (its place there, without gaps) and tokens (little-endian unsigned 32-bit ids).
    `end_id` closes each document; a null or empty text is that id alone. Rows without doc_id are
    left out; repeated doc_ids are packed one after the other. Other columns are ignored. Each task
    packs one range of doc_ids, so a sequence never spans two ranges.
    """
    closing, end = sentence_end_ids(tokenizer), np.array([end_id], "<u4").tobytes()
    names = [part.split()[0] for part in PIECES.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder, packer = piece_encoder(tokenizer), Packer(closing, TaskContext.get().partitionId() << 33, length)

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

        for part in slices(batches):
            found = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").fill_null("").to_pylist()), strict=True):
                found += packer.add(doc_id, np.frombuffer(ids + end, "<u4"))
            if found:
                yield rows(found)
        if found := list(packer.flush()):
            yield rows(found)

    ordered = docs.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(pack, PIECES)
