"""Text-quality rules whose cutoffs come with a proven bound on wrongly rejected documents.

Labelled documents serve as a holdout. Every stratum (language) has one sequence of
settings of all rules together, each with one cutoff lower than the setting before. A
setting is certified while an exact binomial test rejects "more than `rate` of the good
documents would go". Trying them in a fixed order and stopping at the first failure needs
no correction over rules and cutoffs; over strata the error probability is divided
(Bonferroni). The order may not depend on the good documents that test it, so it comes from
the stratum's low-quality documents and the good ones of the other strata.
"""

from __future__ import annotations

import logging
from collections.abc import Hashable, Iterator
from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from jobsift.llm.text_arrays import IS_SPACE, SpanHash, column_at, mix, per_text_sum, slices, utf8_column, windows, word_spans
from jobsift.sources.tables import materialize

LOG = logging.getLogger(__name__)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Each rule's measure is a whole number from 0 (nothing amiss) to 100, rounded down.
RULES = ["symbols", "capitals", "exclamations", "dup_lines", "repeats"]
TOP = 100

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RiskLimits:
    """At most `rate` of a stratum's good documents may go, with probability 1 - `error`."""

    rate: float = 0.02
    error: float = 0.05
    good_cost: float = 20.0  # low-quality documents that must go for each good one lost


def _per_text_repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (text, key) items: which occur twice or more, and which are repeats of an earlier one."""
    own = mix(keys ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    twice, later = np.zeros(len(own), bool), np.zeros(len(own), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def text_measures(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts and rule measures of each text."""
    data, at = utf8_column(column)
    n = len(at) - 1
    starts, ends, first = word_spans(data, at)
    span = SpanHash(data)
    shown = ~IS_SPACE[data]
    n_words = np.diff(first)

    keys, word = windows(span(starts, ends), first, 8)
    text_of_word = np.repeat(np.arange(n), n_words)
    twice, _ = _per_text_repeats(keys, text_of_word[word])
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, word[twice], 1)
    np.add.at(cover, word[twice] + 8, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    breaks = np.flatnonzero(data == 10)
    low = np.concatenate([at[:-1], breaks + 1])
    text_of_line = np.concatenate([np.arange(n), np.searchsorted(at, breaks, side="right") - 1])
    order = np.lexsort((low, text_of_line))
    low, text_of_line = low[order], text_of_line[order]
    high = np.append(low[1:], len(data) + 1) - 1
    last = np.append(text_of_line[1:] != text_of_line[:-1], True)
    high[last] = at[1:][text_of_line[last]]
    total = np.concatenate([[0], np.cumsum(shown)])
    full = total[high] > total[low]
    low, high, text_of_line = low[full], high[full], text_of_line[full]
    _, later = _per_text_repeats(span(low, high), text_of_line)

    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    out = {
        "n_words": n_words,
        "word_chars": per_text_sum(shown & ((data & 0xC0) != 0x80), at),
        "n_symbols": per_text_sum(SYMBOLS[data], at),
        "n_dup_lines": np.bincount(text_of_line[later], minlength=n),
        "n_repeat_words": per_text_sum(repeated, first),
    }
    lines = np.bincount(text_of_line, minlength=n)
    letters = per_text_sum(upper | lower, at)
    for name, part, whole in (
        ("symbols", out["n_symbols"], n_words), ("capitals", per_text_sum(upper, at), letters), ("exclamations", per_text_sum(data == 33, at), n_words),
        ("dup_lines", out["n_dup_lines"], lines), ("repeats", out["n_repeat_words"], n_words),
    ):
        out[name] = np.minimum(TOP, TOP * part // np.maximum(whole, 1))
    return out


def measured(docs: DataFrame) -> DataFrame:
    """Each row as a struct `doc`, with its counts and rule measures in a struct `measures`."""
    names = [*COUNTS, *RULES]
    nested = docs.select(F.struct("*").alias("doc"))
    schema = StructType([*nested.schema, StructField("measures", StructType([StructField(k, LongType()) for k in names]))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "doc.text"):
            found = text_measures(column_at(part, "doc.text"))
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.StructArray.from_arrays([pc.cast(pa.array(found[k]), pa.int64()) for k in names], names)], ["doc", "measures"])

    return nested.mapInArrow(measure, schema)


def base_failed(m: str = "measures") -> Column:
    """Too short, or mostly repeated passages."""
    return (F.col(f"{m}.n_words") < 20) | (100 * F.col(f"{m}.n_repeat_words") > 30 * F.col(f"{m}.n_words"))


def certified(rejected: int, total: int, rate: float, error: float) -> bool:
    """Exact binomial test: with `rejected` of `total` good documents rejected, is the true share below `rate`?"""
    if rejected >= rate * total:
        return False
    tail = sum(exp(lgamma(total + 1) - lgamma(k + 1) - lgamma(total - k + 1) + k * log(rate) + (total - k) * log(1 - rate)) for k in range(rejected + 1))
    return tail <= error


def choose_cutoffs(counts: dict[Hashable, dict[int, tuple[int, int]]], limits: RiskLimits) -> dict[Hashable, int]:
    """Cutoff of each sequence from the good and bad documents at each level.

    Documents at or above a cutoff go; level 0 never does. Of the certified cutoffs the one with the best balance of
    bad and good documents is taken; a sequence without one gets no cutoff and rejects nothing.
    """
    error = limits.error / max(1, len(counts))
    chosen = {}
    for key, by_level in counts.items():
        total = sum(good for good, _ in by_level.values())
        good = bad = 0
        best = 0.0
        for cutoff in sorted((level for level in by_level if level > 0), reverse=True):
            good, bad = good + by_level[cutoff][0], bad + by_level[cutoff][1]
            if not certified(good, total, limits.rate, error):
                break
            if bad - limits.good_cost * good > best:
                best, chosen[key] = bad - limits.good_cost * good, cutoff
    return chosen


def order_steps(counts: dict[tuple[str, str], dict[int, tuple[int, int]]], stratum: str) -> list[tuple[str, int]]:
    """The (rule, cutoff) steps of a stratum, from good and bad documents by (stratum, rule) and measure.

    Each cutoff is one at which low-quality documents of the stratum go. Those that cost the other strata the
    fewest good documents come first, then the mildest, so a rule's cutoffs always fall.
    """
    def cost(rule: str, cutoff: int) -> int:
        return sum(good for (s, r), by in counts.items() if r == rule and s != stratum for m, (good, _) in by.items() if m >= cutoff)

    steps = [(r, m) for (s, r), by in counts.items() if s == stratum for m, (_, bad) in by.items() if m > 0 and bad]
    return sorted(steps, key=lambda step: (cost(*step), -step[1], step[0]))


def fit_cutoffs(measures: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> dict[tuple[str, str], int]:
    """Certified cutoffs by (stratum, rule) from all labelled documents.

    `measures` has doc_id, stratum, base_failed and the rule columns; `labels` has doc_id and quality (1 good, 0 bad;
    null rows don't count, and a doc_id labelled both ways counts as bad). What the base rules reject is no cutoff's
    gain or loss. Only counts by stratum, rule and measure reach the driver. Strata without a cutoff are logged.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = materialize(measures.sparkSession, measures.join(known, "doc_id").select("stratum", "quality", "base_failed", *RULES), "quality-labelled")
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("measure")) for r in RULES])).alias("r")
    totals = [F.sum("quality").alias("good"), F.count("*").alias("n")]
    counts: dict = {}
    for x in known.where("not base_failed").select("stratum", "quality", rules).groupBy("stratum", "r.rule", "r.measure").agg(*totals).collect():
        counts.setdefault((x.stratum, x.rule), {})[x.measure] = (x.good, x.n - x.good)

    # A document's level tells which step is the first to reject it: the first step has the highest one.
    steps = {s: order_steps(counts, s) for s in sorted({s for s, _ in counts})}
    levels = []
    for s, own in steps.items():
        for rule in RULES:
            reached = [max((len(own) - k for k, (r, cutoff) in enumerate(own) if r == rule and m >= cutoff), default=0) for m in range(TOP + 1)]
            levels.append((s, rule, reached))
    by_level: dict = {}
    if levels:
        table = measures.sparkSession.createDataFrame(levels, "stratum string, rule string, reached array<int>").groupBy("stratum").pivot("rule", RULES).agg(F.first("reached"))
        table = table.select("stratum", *[F.col(r).alias(f"{r}_levels") for r in RULES])
        level = F.when(F.col("base_failed"), 0).otherwise(F.greatest(*[F.get(f"{r}_levels", F.col(r).cast("int")) for r in RULES]))
        for x in known.join(F.broadcast(table), "stratum").groupBy("stratum", level.alias("level")).agg(*totals).collect():
            by_level.setdefault(x.stratum, {})[x.level] = (x.good, x.n - x.good)
    chosen = choose_cutoffs(by_level, limits)
    if len(chosen) < len(by_level):
        LOG.warning("No certified quality cutoff, so only the base rules reject, for: %s", ", ".join(repr(s) for s in sorted(set(by_level) - set(chosen))))
    # Later steps of a rule are lower, so the last one taken holds.
    return {(s, rule): cutoff for s, level in chosen.items() for rule, cutoff in steps[s][:len(steps[s]) - level + 1]}


def passes(cutoffs: dict[tuple[str, str], int], stratum: Column, measure: dict[str, Column]) -> Column:
    """True unless a rule's measure reaches its stratum's cutoff."""
    ok = F.lit(True)
    for rule in RULES:
        own = [(s, c) for (s, r), c in cutoffs.items() if r == rule]
        if own:
            table = F.create_map(*[F.lit(x) for pair in own for x in pair])
            ok &= F.coalesce(measure[rule] < F.element_at(table, stratum), F.lit(True))
    return ok


def judge_quality(docs: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """doc_id, the counts, the rule measures, base_failed and kept, one row for each row of `docs`.

    `docs` needs doc_id, text and lang; a null lang is a stratum of its own. A null or empty text has no words and fails.
    Repeated rows are judged alike. Without labels only the base rules reject.
    """
    rows = measured(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum")))
    rows = rows.select("doc.doc_id", "doc.stratum", "measures.*", base_failed().alias("base_failed"))
    rows = materialize(docs.sparkSession, rows, "quality-measures")
    cutoffs = fit_cutoffs(rows, labels, limits)
    return rows.withColumn("kept", ~F.col("base_failed") & passes(cutoffs, F.col("stratum"), {r: F.col(r) for r in RULES}))


def keep_good_documents(docs: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """The rows of `docs` that pass the base rules and the certified cutoffs, with all their columns."""
    stratum = F.coalesce(F.col("doc.lang"), F.lit(""))
    cutoffs = fit_cutoffs(measured(docs.select("doc_id", "text", "lang")).select("doc.doc_id", stratum.alias("stratum"), "measures.*", base_failed().alias("base_failed")), labels, limits)
    return measured(docs).where(~base_failed() & passes(cutoffs, stratum, {r: F.col(f"measures.{r}") for r in RULES})).select("doc.*")
