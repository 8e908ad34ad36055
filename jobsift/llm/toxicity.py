"""Toxicity scores from a chain of linear classifiers, one for each labelled category.

Categories are predicted in a fixed order, and each model also sees the log-odds
of the categories before it. For training those come from out-of-fold models, so
a later model learns how reliable an earlier prediction is on unseen text.

A text is described by which word pieces it holds: whole words, beginnings of 4
to 6 bytes (insults are inflected in many languages) and last two bytes. Only
the pieces that tell a category apart best enter its model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from jobsift.llm.text_arrays import LOWER, SpanHash, column_at, mix, slices, utf8_column, word_spans
from jobsift.sources.tables import materialize

LETTER = np.zeros(256, bool)
LETTER[97:123] = True
LETTER[128:] = True


@dataclass(frozen=True)
class ChainSettings:
    sample: int = 20_000  # labelled documents used for fitting, at most
    pieces: int = 512  # word pieces in each category's model
    folds: int = 4
    steps: int = 200
    penalty: float = 1e-3
    false_alarms: float = 0.001  # share of clean documents that out-of-fold scores may reject


@dataclass
class Link:
    """One category's model: known pieces (ascending), their weights, weights of earlier categories, intercept."""

    keys: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    intercept: float


@dataclass
class Chain:
    categories: list[str]
    links: list[Link]
    threshold: float  # of the last category


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of every word piece of lower-cased texts, with repeats."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    if not len(starts):
        return text, np.zeros(0, np.uint64)
    core_start, core_end = starts.copy(), ends.copy()
    for _ in range(4):  # punctuation around a word
        core_start += (core_start < core_end) & ~LETTER[data[np.minimum(core_start, len(data) - 1)]]
        core_end -= (core_start < core_end) & ~LETTER[data[core_end - 1]]
    span = SpanHash(data)
    texts, keys = [], []
    for kind, low, high in (
        (1, core_start, core_end), (2, np.maximum(starts, ends - 2), ends), *((n, core_start, core_start + n) for n in (4, 5, 6)),
    ):
        real = (low < high) & (high <= ends)
        texts.append(text[real])
        keys.append(mix(span(low[real], high[real]) + np.uint64(kind)))
    return np.concatenate(texts), np.concatenate(keys)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int, penalty: float) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; returns weights and intercept."""
    x1 = np.hstack([x, np.ones((len(x), 1), np.float32)])
    v = np.ones(x1.shape[1], np.float32)
    for _ in range(20):  # the largest curvature bounds the step
        v = x1.T @ (x1 @ v)
        top = float(np.linalg.norm(v)) or 1.0
        v /= top
    rate = 4 * len(x) / (1.05 * top + 4 * len(x) * penalty)
    w = ahead = np.zeros(x1.shape[1], np.float32)
    for k in range(steps):
        slope = x1.T @ (_sigmoid(x1 @ ahead) - y).astype(np.float32) / len(x) + penalty * ahead
        new = ahead - rate * slope
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def _matrix(rows: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    x = np.zeros((len(rows), len(keys)), np.float32)
    for k, own in enumerate(rows):
        at = np.searchsorted(keys, own)
        at[at == len(keys)] = 0
        x[k, at[keys[at] == own]] = 1
    return x


def labelled_sample(labels: DataFrame, categories: dict[str, str], most: int) -> DataFrame:
    """At most `most` labelled doc_ids, picked by hash, with a 0/1 column for each category.

    A doc_id labelled more than once belongs to a category if any row says so; rows with a null label don't count.
    """
    known = labels.select("doc_id", *[F.expr(c).cast("int").alias(k) for k, c in categories.items()]).dropna()
    return known.groupBy("doc_id").agg(*[F.max(k).alias(k) for k in categories]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, str], settings: ChainSettings = ChainSettings()) -> Chain:
    """Fit the chain on a bounded sample of labelled documents; `categories` maps names to SQL conditions on `labels`, in order.

    Without labelled documents of both kinds a category's model is constant, and the threshold rejects nothing.
    """
    spark, names = docs.sparkSession, list(categories)
    sample = labelled_sample(labels, categories, settings.sample)  # its size is bounded, so it can be broadcast

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, key = word_pieces(*utf8_column(part.column("text")))
            rows = _split_unique(text, key, part.num_rows)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", *names)), pa.array(rows, pa.list_(pa.int64()))], ["doc_id", *names, "keys"])

    picked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", *names)
    held = materialize(spark, picked.mapInArrow(pieces, f"doc_id long, {', '.join(f'`{n}` int' for n in names)}, keys array<long>"), "labelled-pieces")

    totals = held.agg(F.count("*").alias("n"), *[F.sum(n).alias(n) for n in names]).first()
    counts = held.select(F.explode("keys").alias("key"), *names).groupBy("key").agg(F.count("*").alias("n"), *[F.sum(n).alias(n) for n in names]).where("n >= 3")
    chosen = {}
    for name in names:
        yes, no = totals[name] or 0, totals["n"] - (totals[name] or 0)
        share, other = (F.col(name) + 0.5) / (yes + 1), (F.col("n") - F.col(name) + 0.5) / (no + 1)
        gain = F.abs((share - other) * F.log(share / other))
        chosen[name] = np.array(sorted(r.key for r in counts.orderBy(gain.desc(), "key").limit(settings.pieces).collect()), np.int64)
    wanted = spark.createDataFrame([(int(k),) for k in sorted({int(k) for c in chosen.values() for k in c})], "key long")
    near = held.select(F.monotonically_increasing_id().alias("row"), "keys", *names)
    kept = near.select("row", F.explode("keys").alias("key")).join(F.broadcast(wanted), "key").groupBy("row").agg(F.collect_list("key").alias("keys"))
    rows = near.drop("keys").join(kept, "row", "left").orderBy("row").collect()  # at most settings.sample rows
    own = [np.array(r["keys"] or [], np.int64) for r in rows]
    fold = np.arange(len(rows)) % settings.folds

    links, seen, out_of_fold = [], np.zeros((len(rows), 0), np.float32), np.zeros(len(rows))
    y = np.zeros(len(rows))
    for name in names:
        y = np.array([r[name] for r in rows], np.float32)
        if not len(y) or y.min() == y.max():
            rate = np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6)
            links.append(Link(np.zeros(0, np.int64), np.zeros(0), np.zeros(seen.shape[1]), float(np.log(rate / (1 - rate)))))
            out_of_fold = np.full(len(rows), links[-1].intercept)
        else:
            x = np.hstack([_matrix(own, chosen[name]), seen])
            out_of_fold = np.zeros(len(rows))
            for f in range(settings.folds):
                w, b = fit_linear(x[fold != f], y[fold != f], settings.steps, settings.penalty)
                out_of_fold[fold == f] = x[fold == f] @ w + b
            w, b = fit_linear(x, y, settings.steps, settings.penalty)
            links.append(Link(chosen[name], w[:len(chosen[name])].astype(float), w[len(chosen[name]):].astype(float), b))
        seen = np.hstack([seen, np.clip(out_of_fold, -10, 10)[:, None].astype(np.float32)])
    clean = np.sort(_sigmoid(out_of_fold[y == 0]))[::-1]
    if not len(clean) or len(clean) == len(y):
        return Chain(names, links, 1.0)
    return Chain(names, links, max(0.5, float(clean[min(len(clean) - 1, int(settings.false_alarms * len(clean)))])))


def _split_unique(text: np.ndarray, key: np.ndarray, n: int) -> list[np.ndarray]:
    order = np.argsort(text, kind="stable")
    bounds = np.searchsorted(text[order], np.arange(n + 1))
    key = key[order].view(np.int64)
    return [np.unique(key[low:high]) for low, high in zip(bounds[:-1], bounds[1:], strict=True)]


def scored(docs: DataFrame, chain: Chain) -> DataFrame:
    """Each row as a struct `doc`, with the probability of each category in a struct `scores`.

    A null or empty text holds no pieces and gets the scores of such a text.
    """
    nested = docs.select(F.struct("*").alias("doc"))
    schema = StructType([*nested.schema, StructField("scores", StructType([StructField(c, DoubleType()) for c in chain.categories]))])
    known = np.unique(np.concatenate([link.keys for link in chain.links]))
    weights = np.zeros((len(chain.links), len(known)))
    for k, link in enumerate(chain.links):
        weights[k, np.searchsorted(known, link.keys)] = link.weights
    rough = np.zeros(1 << 20, bool)
    rough[known & 0xFFFFF] = True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "doc.text"):
            text, key = word_pieces(*utf8_column(column_at(part, "doc.text")))
            key = key.view(np.int64)
            near = rough[key & 0xFFFFF]
            text, key = text[near], key[near]
            at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
            hit = known[at] == key if len(known) else np.zeros(0, bool)
            found = np.unique(text[hit] * max(len(known), 1) + at[hit])
            text, at = found // max(len(known), 1), found % max(len(known), 1)
            odds = np.zeros((part.num_rows, len(chain.links)))
            for k, link in enumerate(chain.links):
                odds[:, k] = np.bincount(text, weights[k, at], part.num_rows) + np.clip(odds[:, :k], -10, 10) @ link.earlier + link.intercept
            scores = pa.StructArray.from_arrays([pa.array(column) for column in _sigmoid(odds).T], chain.categories)
            yield pa.RecordBatch.from_arrays([part.column("doc"), scores], ["doc", "scores"])

    return nested.mapInArrow(score, schema)


def rejected(chain: Chain) -> Column:
    return F.col(f"scores.`{chain.categories[-1]}`") > chain.threshold


def keep_clean_documents(docs: DataFrame, labels: DataFrame, categories: dict[str, str], settings: ChainSettings = ChainSettings()) -> DataFrame:
    """The rows of `docs` that the chain's last category doesn't reject, with all their columns."""
    chain = fit_chain(docs, labels, categories, settings)
    return scored(docs, chain).where(~rejected(chain)).select("doc.*")
