"""Arrow text columns as flat byte arrays, so whole slices of a table are processed at once.

A slice holds the UTF-8 bytes of its texts back to back. Words are runs of
bytes other than space and 0x09-0x0D; every span of bytes (word, line, window)
gets a 64-bit hash from running sums, so hashing needs no per-word Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_PRIME = 2**31 - 1
_PRIME_BASE = 1_445_890_127
_BYTE_CODE = np.random.default_rng(20250601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets between them; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def column_at(batch: pa.RecordBatch, path: str) -> pa.Array:
    """A column, or a field of a struct column as `column.field`."""
    name, _, field = path.partition(".")
    column = batch.column(name)
    return pc.struct_field(column, field) if field else column


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of at most `most` text bytes (one row may exceed it), to bound memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8_column(column_at(batch, column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + most, side="right")) - 1)
            high = min(high, batch.num_rows)
            yield batch.slice(low, high - low)
            low = high


def _modulo_prime(x: np.ndarray) -> np.ndarray:
    """x modulo _PRIME for x below 2^62: the prime is one less than a power of two, so halves can be added."""
    prime = np.uint64(_PRIME)
    x = (x & prime) + (x >> np.uint64(31))
    x = (x & prime) + (x >> np.uint64(31))
    x[x == prime] = 0
    return x


def _prime_powers(n: int) -> tuple[np.ndarray, ...]:
    out = []
    for base in (_PRIME_BASE, pow(_PRIME_BASE, -1, _PRIME)):
        powers = np.ones(n, np.uint32)
        done = 1
        while done < n:
            step = min(done, n - done)
            powers[done:done + step] = _modulo_prime(powers[:step] * np.uint64(pow(base, done, _PRIME)))
            done += step
        out.append(powers)
    return tuple(out)


def _wide_powers(n: int) -> tuple[np.ndarray, ...]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps, out=steps))
    return tuple(out)


_longest: list[tuple[np.ndarray, ...]] = []


def _powers(n: int) -> tuple[np.ndarray, ...]:
    """Powers of both bases and their inverses, at least n of each; a worker holds one table, as long as its longest slice."""
    if not _longest or len(_longest[0][0]) < n:
        _longest.clear()
        _longest.append(_wide_powers(n) + _prime_powers(n))
    return _longest[0]


def release_memory() -> None:
    """Give back what earlier steps left in this worker; for a step that needs no span hashes and much memory of its own."""
    _longest.clear()
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any spans of one byte array, equal for equal bytes wherever they stand.

    Sums modulo 2^64 alone are equal for some regular texts that differ (such as long Thue-Morse words),
    so a sum modulo a prime is mixed in.
    """

    def __init__(self, data: np.ndarray):
        size = 1 << max(12, int(len(data)).bit_length())
        wide, self.inverse, prime, self.prime_inverse = _powers(size)
        self.total = np.zeros(len(data) + 1, np.uint64)
        code = _BYTE_CODE[data]
        np.cumsum(code * wide[:len(data)], out=self.total[1:])
        self.prime_total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_modulo_prime((code >> np.uint64(34)) * prime[:len(data)]), out=self.prime_total[1:])

    def _wide(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.inverse[start] + (end - start).astype(np.uint64)

    def of_short(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes by the sum modulo 2^64 alone, in a third of the time; right for spans of some dozen bytes."""
        return mix(self._wide(start, end))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        narrow = _modulo_prime(_modulo_prime(self.prime_total[end] - self.prime_total[start]) * self.prime_inverse[start])
        return mix(self._wide(start, end) ^ (narrow << np.uint64(33)))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (n + 1 values)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, space[:-1]
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, space[1:]
    starts = np.flatnonzero(~space & (before | edge[:-1]))
    ends = np.flatnonzero(~space & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def windows(word_hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `size` consecutive words that lie inside one text, and their first word's index."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += word_hashes[k:k + n]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(text[:n] == text[size - 1:])
    return mix(total[inside]), inside


def per_text_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of `values` between consecutive offsets; 0 for an empty text."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
