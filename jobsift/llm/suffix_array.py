"""Suffix order of a text by the difference-cover method, in whole-array steps."""

from __future__ import annotations

import numpy as np


def _packed(*columns: np.ndarray) -> np.ndarray:
    """One number per row that orders rows like a comparison column by column."""
    bits = [max(1, int(c.max(initial=0)).bit_length()) for c in columns]
    key = columns[0].astype(np.int64)
    used = bits[0]
    for column, width in zip(columns[1:], bits[1:], strict=True):
        if used + width > 62:  # numbers too large: put their ranks in their place
            key = np.unique(key, return_inverse=True)[1]
            used = int(key.max(initial=0)).bit_length()
        key, used = (key << width) | column, used + width
    return key


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order; symbols are positive.

    Suffixes at places 1 and 2 modulo 3 are the sample. Their first three symbols get names in sorted
    order; while names repeat, the string of names is ordered the same way. The other suffixes are
    ordered by their first symbol and the sampled suffix behind it, and merged in: after one symbol
    (against place 1) or two (against place 2), both sides have come to a sampled suffix.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text, np.zeros(4, text.dtype)]).astype(np.int64)
    pair = _packed(s[:-1], s[1:])
    ones, twos = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)  # n itself may stand in, as an empty suffix
    sample = np.concatenate([ones, twos])
    key = _packed(pair[sample], s[sample + 2])
    order = np.argsort(key, kind="stable")
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.concatenate([[1], key[order][1:] != key[order][:-1]]))
    if names[order[-1]] < len(sample):
        # A smallest symbol between the two halves keeps names of one from running into the other.
        order = suffix_order(np.concatenate([names[:len(ones)], [0], names[len(ones):]]) + 1)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(1, len(order) + 1)
        names = np.delete(place, len(ones))
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    sample = sample[np.argsort(names)]
    sample = sample[sample < n]
    after_one, after_two = _packed(s[:n], rank[1:n + 1]), _packed(pair[:n], rank[2:n + 2])
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(after_one[rest], kind="stable")]
    before = np.searchsorted(after_one[sample[sample % 3 == 1]], after_one[rest]) + np.searchsorted(after_two[sample[sample % 3 == 2]], after_two[rest])
    out = np.empty(n, np.int64)
    at = before + np.arange(len(rest))
    out[at] = rest
    free = np.ones(n, bool)
    free[at] = False
    out[free] = sample
    return out


def same_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order but the first: does it share `length` bytes (8 at least) with the one before?"""
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)])
    word = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(np.uint64).ravel()
    same = np.ones(max(len(order) - 1, 0), bool)
    for step in [*range(0, length - 8, 8), length - 8]:
        here = word[order + step]
        same &= here[1:] == here[:-1]
    return same & (order[1:] + length <= len(text)) & (order[:-1] + length <= len(text))
