"""Finds licence notices by the Dice coefficient over word bigrams.

Texts and templates are lower-cased and all ASCII punctuation becomes space. A notice
may stand anywhere in a text, so each template is compared with the windows of about
its size: 2 * common / (bigrams of one + bigrams of the other). A bigram of the template
next to a window only raises its value, so the best windows begin where a row of such
bigrams begins. A text with too few of a template's bigrams is never compared with it. Phrases that
a template marks, such as a version, must be in the window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobsift.llm.licence_templates import TEMPLATES
from jobsift.llm.text_arrays import SpanHash, slices, utf8_column, windows, word_spans

LEAST = 0.8

PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def bigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word bigrams within the texts, and the byte where each starts."""
    data = PLAIN[data]
    starts, ends, first = word_spans(data, offsets)
    keys, word = windows(SpanHash(data)(starts, ends), first, 2)
    return keys, starts[word]


@dataclass(frozen=True)
class Template:
    name: str
    keys: np.ndarray  # its distinct bigrams, sorted
    n_bigrams: int  # with repeats
    marks: np.ndarray  # those that must occur


def read_template(name: str, text: str) -> Template:
    """From a text with the phrases that must occur in [[double brackets]]."""
    def keys(part: str) -> np.ndarray:
        data = np.frombuffer(part.encode(), np.uint8)
        return bigrams(data, np.array([0, len(data)]))[0]

    every = keys(text)
    return Template(name, np.unique(every), len(every), np.unique(np.concatenate([every[:0], *map(keys, re.findall(r"\[\[(.*?)\]\]", text))])))


def earlier(keys: np.ndarray) -> np.ndarray:
    """For each key the place where it last occurred before, or -1."""
    order = np.argsort(keys, kind="stable")
    out = np.full(len(keys), -1)
    same = keys[order][1:] == keys[order][:-1]
    out[order[1:][same]] = order[:-1][same]
    return out


def matching_windows(keys: np.ndarray, before: np.ndarray, template: Template, least: float) -> Iterator[tuple[int, float, str, int, int]]:
    """Windows of a text's bigrams that reach `least`: lead, dice, name, start and end.

    The lead is the number of common bigrams less those that only one side has. From each start come the best
    window and the shortest one, which leaves room for a notice that follows at once.
    """
    size, most = len(template.keys), int((2 / least - 1) * template.n_bigrams) + 1
    if not np.isin(template.marks, keys).all():
        return
    hit, mark = np.isin(keys, template.keys), np.isin(keys, template.marks)
    total = np.concatenate([[0], np.cumsum(hit)])
    starts = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1]]))
    enough = total[np.minimum(starts + most, len(keys))] - total[starts] >= least / (2 - least) * size - 1e-9
    for start in starts[enough].tolist():
        new = before[start:start + most] < start
        common, own = np.cumsum(new & hit[start:start + most]), np.cumsum(new)
        marked = np.cumsum(new & mark[start:start + most]) == len(template.marks)
        value = np.where(marked, 2 * common / (own + size), 0.0)
        if value.max() >= least:
            for k in {int(np.argmax(value)), int(np.argmax(value >= least))}:
                yield int(3 * common[k] - own[k] - size), float(value[k]), template.name, start, start + k + 1


def separate_notices(keys: np.ndarray, templates: list[Template], least: float) -> list[tuple[float, str]]:
    """Dice and licence of each notice in a text. Where windows overlap, the one with the greatest lead stands."""
    before = earlier(keys)
    found = [w for t in templates for w in matching_windows(keys, before, t, least)]
    taken, out = np.zeros(len(keys), bool), []
    for _, value, name, start, end in sorted(found, key=lambda w: (-w[0], -w[1], w[2:])):
        if not taken[start:end].any():
            taken[start:end] = True
            out.append((value, name))
    return out


LICENCES = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64())]))


def find_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, least: float = LEAST) -> DataFrame:
    """doc_id, licence, dice, notices and licences, one row for each row of `docs`.

    `licence` is that of the best notice (ties: the first in alphabetical order), null where no window reaches
    `least`; `notices` counts the separate places that do, and `licences` lists every licence among them with its best score, best first.
    A null or empty text has none.
    """
    known = [read_template(name, text) for name, texts in sorted((templates or TEMPLATES).items()) for text in texts]
    sizes = np.array([len(t.keys) for t in known])
    pairs = np.concatenate([t.keys for t in known])
    order = np.argsort(pairs, kind="stable")
    every, first = np.unique(pairs[order], return_index=True)
    holder, uses = np.repeat(np.arange(len(known)), sizes)[order], np.diff(np.append(first, len(pairs)))
    rough = np.zeros(1 << 20, bool)
    rough[every & np.uint64(0xFFFFF)] = True

    def candidates(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and templates with so many common bigrams that a window can reach `least`."""
        near = np.flatnonzero(rough[keys & np.uint64(0xFFFFF)])
        place = np.minimum(np.searchsorted(every, keys[near]), len(every) - 1)
        real = every[place] == keys[near]
        row, place = np.divmod(np.unique(row[near][real] * len(every) + place[real]), len(every))
        n = uses[place]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        both, common = np.unique(np.repeat(row, n) * len(known) + holder[np.repeat(first[place], n) + step], return_counts=True)
        return np.divmod(both[common >= least / (2 - least) * sizes[both % len(known)] - 1e-9], len(known))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, at = utf8_column(part.column("text"))
            keys, where = bigrams(data, at)
            edge = np.searchsorted(where, at)
            rows, fitting = candidates(keys, np.repeat(np.arange(part.num_rows), np.diff(edge)))
            score, licence, notices = [0.0] * part.num_rows, [None] * part.num_rows, [0] * part.num_rows
            every_licence: list[list[dict]] = [[] for _ in range(part.num_rows)]
            cuts = np.flatnonzero(np.diff(rows, prepend=-1))
            for row, own in zip(rows[cuts].tolist(), np.split(fitting, cuts[1:]), strict=False):
                found = separate_notices(keys[edge[row]:edge[row + 1]], [known[k] for k in own.tolist()], least)
                if found:
                    best: dict[str, float] = {}
                    for value, name in sorted(found, key=lambda f: (-f[0], f[1])):
                        best.setdefault(name, value)
                    every_licence[row] = [{"licence": name, "dice": value} for name, value in best.items()]
                    licence[row], score[row] = next(iter(best.items()))
                    notices[row] = len(found)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(licence, pa.string()), pa.array(score, pa.float64()), pa.array(notices, pa.int64()), pa.array(every_licence, LICENCES),
            ], ["doc_id", "licence", "dice", "notices", "licences"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, "doc_id long, licence string, dice double, notices long, licences array<struct<licence: string, dice: double>>")
