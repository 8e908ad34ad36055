"""Removes passages that an earlier document already holds, by suffix arrays.

A byte goes if it lies in a string of LENGTH bytes that also starts in a document
with a smaller doc_id. One suffix array over a whole corpus would have to be shuffled
many times over, so the work is dealt out by content first:

1. Every LENGTH-byte string has a smallest hashed gram of GRAM bytes. Neighbouring strings
   with the same one form a run. Equal strings have equal smallest grams wherever they
   stand, so only runs with the same gram can share strings.
2. Runs of equal bytes are alike in all their strings: the smallest doc_id stands for them,
   and the others are repeated as a whole. Equal runs within one slice are settled before
   the shuffle, which keeps groups of copies small.
3. Different runs with the same gram meet in one task. Their bytes become one text, whose
   suffix array (difference cover: sorted triples, recursion on their names, merge of the
   remaining suffixes) puts equal strings side by side; comparing neighbours over LENGTH bytes
   finds them.
4. A gram can stand in very many different runs, such as the start of a footer that follows a different
   text in each document. Such runs are cut anew by the smallest of longer grams, and in the end into single
   strings. Equal ones are again settled within a slice, so no task holds all documents with one footer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from jobsift.llm.suffix_array import same_prefix, suffix_order
from jobsift.llm.text_arrays import SpanHash, column_at, slices, utf8_column
from jobsift.sources.tables import materialize

LENGTH = 50
GRAM = 19  # leaves 32 grams in a string, so that the smallest one is found in five steps
LONGER_GRAMS = (35, LENGTH)  # leave 16 grams in a string, and the string itself
CROWD = 1 << 20  # bytes in different runs with one gram, beyond which longer grams deal them out
BUCKET_BYTES = 1 << 25  # text whose runs meet in one task
SLICE = 1 << 20
BLOCK = 1 << 19  # bytes in one suffix array, unless runs with one gram hold more

# `tag` tells apart rows that share a doc_id.
SPANS = "doc_id long, tag long, low long, high long, gram long, crowded boolean"
RUNS = "doc_id long, tag long, low long, size long, gram long, bytes binary"


def string_runs(data: np.ndarray, offsets: np.ndarray, length: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one smallest gram of `length` bytes: text, first start, end of the starts, gram.

    A string must hold 1, 2, 4, 8, 16 or 32 such grams.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    at = np.arange(len(data) - length + 1)
    smallest = SpanHash(data).of_short(at, at + length)
    step = 1
    while len(smallest) > n:
        smallest = np.minimum(smallest[:-step], smallest[step:])
        step *= 2
    change = np.ones(n + 1, bool)
    change[1:-1] = smallest[1:] != smallest[:-1]
    long = np.diff(offsets) >= LENGTH
    ends = offsets[1:][long] - LENGTH + 1
    change[offsets[:-1][long]] = True
    change[ends] = True
    edge = np.flatnonzero(change)
    low, high = edge[:-1], edge[1:]
    text = np.searchsorted(offsets, low, side="right") - 1
    inside = low < offsets[text + 1] - LENGTH + 1
    return text[inside], low[inside], high[inside], smallest[low[inside]]


def _joined(text: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans united where they touch, in order of text and place."""
    order = np.lexsort((low, text))
    text, low, high = text[order], low[order], high[order]
    if not len(text):
        return text, low, high
    far = 1 << 40  # texts are far apart on one axis
    reach = np.maximum.accumulate(high + text * far)
    new = np.concatenate([[True], low[1:] + text[1:] * far > reach[:-1]])
    first = np.flatnonzero(new)
    return text[first], low[first], reach[np.append(first[1:], len(text)) - 1] - text[first] * far


def _batch(doc_id, tag, low, high, gram=None, crowded=None) -> pa.RecordBatch:
    columns = [pa.array(np.asarray(c).astype(np.int64)) for c in (doc_id, tag, low, high)]
    columns.append(pa.nulls(len(low), pa.int64()) if gram is None else pa.array(gram, pa.int64()))
    columns.append(pa.array(np.zeros(len(low), bool) if crowded is None else crowded))
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "tag", "low", "high", "gram", "crowded"])


def _settle(doc_id: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Which entries have the bytes of an entry with a smaller doc_id (`run` hashes the bytes)."""
    order = np.lexsort((doc_id, run))
    own = run[order]
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    least = np.repeat(doc_id[order][first], np.diff(np.append(first, len(own))))
    out = np.zeros(len(run), bool)
    out[order] = doc_id[order] > least
    return out


def gathered_runs(docs: DataFrame, buckets: int, crowd: int = CROWD) -> DataFrame:
    """Spans of bytes known to be repeated (gram null), and runs that may be in part (gram set).

    Runs are crowded if those with their gram hold more than `crowd` bytes.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=SLICE):
            data, at = utf8_column(part.column("text"))
            ids = part.column("doc_id").to_numpy()
            raw = data.tobytes()
            tags = np.array([zlib.crc32(raw[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], np.int64)
            text, low, high, gram = string_runs(data, at)
            run = SpanHash(data)(low, high + LENGTH - 1)
            known = _settle(ids[text], run)
            rows = []
            t, a, b = _joined(text[known], low[known], high[known] + LENGTH - 1)
            if len(t):
                rows.append((-1, True, ids[t], tags[t], a - at[t], b - at[t], a[:0], a[:0]))
            text, low, high, gram, run = (c[~known] for c in (text, low, high, gram, run))
            bucket = (gram % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(bounds)).tolist():
                own = order[bounds[k]:bounds[k + 1]]
                t = text[own]
                rows.append((k, False, ids[t], tags[t], low[own] - at[t], high[own] - low[own], gram[own] // np.uint64(buckets) & np.uint64(0xFFFFFFFF), run[own]))
            # Documents and places rise within a row, so their differences are small and compress well.
            kinds = ("<i8", "<i8", "<u4", "<u4", "<u4", "<u8")
            packed = [[np.diff(c, prepend=c[:1] * 0).astype(k).tobytes() if j < 2 else c.astype(k).tobytes() for j, (c, k) in enumerate(zip(r[2:], kinds, strict=True))] for r in rows]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.bool_()), *(pa.array([p[j] for p in packed], pa.binary()) for j in range(6)),
            ], ["bucket", "known", "doc_id", "tag", "low", "size", "gram", "run"])

    def meet(table: pa.Table) -> pa.Table:
        known = table.column("known").to_pylist()
        parts = [[np.frombuffer(x, k) for x in table.column(c).to_pylist()] for c, k in (("doc_id", "<i8"), ("tag", "<i8"), ("low", "<u4"), ("size", "<u4"), ("gram", "<u4"), ("run", "<u8"))]
        parts[0], parts[1] = ([np.cumsum(x) for x in p] for p in parts[:2])
        if known[0]:
            doc_id, tag, low, high = (np.concatenate(p) for p in parts[:4])
            return pa.Table.from_batches([_batch(doc_id, tag, low, high)])
        doc_id, tag, low, size, gram, run = (np.concatenate(p) for p in parts)
        order = np.argsort(gram, kind="stable")
        own = gram[order]
        alone = np.ones(len(own) + 1, bool)
        alone[1:-1] = own[1:] != own[:-1]
        order = order[~(alone[:-1] & alone[1:])]
        doc_id, tag, low, size, gram, run = (c[order] for c in (doc_id, tag, low, size, gram, run))
        low = low.astype(np.int64)
        repeated = _settle(doc_id, run)
        whole = _batch(doc_id[repeated], tag[repeated], low[repeated], low[repeated] + size[repeated] + LENGTH - 1)
        doc_id, tag, low, size, gram, run = (c[~repeated] for c in (doc_id, tag, low, size, gram, run))
        # What is left of a gram matters if it has different runs in different documents.
        first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])) if len(gram) else np.zeros(0, np.int64)
        mixed = crowded = np.zeros(len(gram), bool)
        if len(gram):
            count = np.diff(np.append(first, len(gram)))
            crowded = np.repeat(np.add.reduceat(size.astype(np.int64) + LENGTH - 1, first) > crowd, count)
            mixed = np.repeat(np.minimum.reduceat(doc_id, first) != np.maximum.reduceat(doc_id, first), count)
        key = gram[mixed].astype(np.int64) * buckets + table.column("bucket")[0].as_py()
        open_ = _batch(doc_id[mixed], tag[mixed], low[mixed], low[mixed] + size[mixed], key, crowded[mixed])
        return pa.Table.from_batches([whole, open_])

    packed = docs.select("doc_id", "text").mapInArrow(runs, "bucket int, known boolean, doc_id binary, tag binary, low binary, size binary, gram binary, run binary")
    # Spans that are settled already need no meeting, only some task to unpack them.
    return packed.withColumn("share", F.when(F.col("known"), F.xxhash64("doc_id")).otherwise(0)).groupBy("bucket", "share").applyInArrow(meet, SPANS)


def finer_runs(runs: DataFrame, length: int) -> DataFrame:
    """`runs` cut anew by their smallest grams of `length` bytes; those known to be repeated have no gram and no bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, tag, first = (batch.column(c).to_numpy() for c in ("doc_id", "tag", "low"))
            data, at = _binary(batch.column("bytes"))
            run, low, high, gram = string_runs(data, at, length)
            known = _settle(doc_id[run], SpanHash(data)(low, high + LENGTH - 1))
            raw = data.tobytes()
            content = [None if k else raw[a:b] for k, a, b in zip(known.tolist(), low.tolist(), (high + LENGTH - 1).tolist(), strict=True)]
            columns = (doc_id[run], tag[run], first[run] + low - at[run], high - low)
            yield pa.RecordBatch.from_arrays([
                *(pa.array(c, pa.int64()) for c in columns), pa.array(gram.view(np.int64), mask=known), pa.array(content, pa.binary()),
            ], ["doc_id", "tag", "low", "size", "gram", "bytes"])

    return runs.select("doc_id", "tag", "low", "bytes").mapInArrow(cut, RUNS)


def thinned_runs(runs: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Crowded `runs` dealt out by longer grams: runs to compare, and spans that are settled on the way."""
    spark = runs.sparkSession
    open_, settled = [], []
    for length in LONGER_GRAMS:
        finer = materialize(spark, finer_runs(runs, length), "finer_runs")
        settled.append(finer.where("gram is null").selectExpr("doc_id", "tag", "low", f"low + size + {LENGTH - 1} as high"))
        runs = finer.where("gram is not null")
        # Only grams of several documents matter. Their table is written, so that Spark knows its size when it plans the join.
        held = runs.groupBy("gram").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.sum(F.col("size") + LENGTH - 1).alias("held"))
        grams = materialize(spark, held.where("least < most").select("gram", (F.col("held") > crowd).alias("crowded")), "shared_grams")
        runs = runs.join(grams, "gram")
        if length < LENGTH:
            open_.append(runs.where("not crowded").select(*finer.columns))
            runs = runs.where("crowded")
    return reduce(DataFrame.unionByName, [*open_, runs.select(*finer.columns)]), reduce(DataFrame.unionByName, settled)


def shared_strings(runs: DataFrame) -> DataFrame:
    """Spans of `runs` (doc_id, tag, low, gram, size, bytes) whose strings also start in a smaller doc_id's run."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last, size = None, 0
        for batch in batches:
            gram = batch.column("gram").to_numpy()
            cuts = [0, *(np.flatnonzero(gram[1:] != gram[:-1]) + 1).tolist(), len(gram)]
            length = np.concatenate([[0], np.cumsum(np.diff(_binary(batch.column("bytes"))[1]))])
            low = 0
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                # A block may end only where the gram changes.
                if gram[a:b].size and gram[a] != last and size + length[a] - length[low] >= BLOCK:
                    held.append(batch.slice(low, a - low))
                    yield _shared(held)
                    held, size, low = [], 0, a
                last = gram[a] if b > a else last
            held.append(batch.slice(low))
            size += length[-1] - length[low]
        if held:
            yield _shared(held)

    return runs.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, SPANS)


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)), at - at[0]


def _shared(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).combine_chunks()
    doc_id, tag, low, size = (table.column(c).to_numpy() for c in ("doc_id", "tag", "low", "size"))
    data, at = _binary(table.column("bytes").chunk(0)) if len(table) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
    order = suffix_order(data.astype(np.int16) + 1)
    run = np.searchsorted(at, order, side="right") - 1
    starts = order - at[run] < size[run]  # the other suffixes begin in a run's last LENGTH - 1 bytes
    order, run = order[starts], run[starts]
    same = same_prefix(data, order, LENGTH)
    first = np.flatnonzero(np.concatenate([[True], ~same])) if len(order) else np.zeros(0, np.int64)
    if not len(first):
        return _batch(low[:0], low[:0], low[:0], low[:0])
    least = np.repeat(np.minimum.reduceat(doc_id[run], first), np.diff(np.append(first, len(order))))
    found = doc_id[run] > least
    where = order[found] - at[run[found]]
    r, a, b = _joined(run[found], where, where + LENGTH)
    return _batch(doc_id[r], tag[r], low[r] + a, low[r] + b)


def cut_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Each row as a struct `doc`, with n_bytes, n_removed, n_spans and the bytes that are left, `kept`.

    `docs` needs doc_id and text. Strings are judged on the texts as they come, not on what is left of them. A
    null text is empty. Rows without doc_id stay whole and count for no other; rows with one doc_id don't
    count for each other. What is left may begin or end inside a character. `crowd` changes how the work is dealt out,
    not the result.
    """
    spark = docs.sparkSession
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    held = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), held // BUCKET_BYTES)
    spans = materialize(spark, gathered_runs(known, buckets, crowd), "runs")

    nested = docs.select(F.struct("*").alias("doc"))
    texts = nested.select("doc", F.col("doc.doc_id").cast("long").alias("doc_id"), F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("tag"))

    def of_text(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy("doc_id", "tag").agg(F.collect_list(F.struct(*columns)).alias("spans"))

    asked = texts.join(of_text(spans.where("gram is not null"), "low", "high", "gram", "crowded"), ["doc_id", "tag"])
    content = F.coalesce("doc.text", F.lit("")).cast("binary")
    runs = materialize(spark, asked.select("doc_id", "tag", content.alias("content"), F.explode("spans").alias("s")).select(
        "doc_id", "tag", "s.low", "s.gram", "s.crowded", (F.col("s.high") - F.col("s.low")).alias("size"),
        F.expr(f"substring(content, cast(s.low + 1 as int), cast(s.high - s.low + {LENGTH - 1} as int))").alias("bytes"),
    ), "run_bytes")
    thinned, settled = thinned_runs(runs.where("crowded"), crowd)
    runs = runs.where("not crowded").drop("crowded").unionByName(thinned)
    settled = settled.unionByName(spans.where("gram is null").select(*settled.columns))
    found = of_text(settled.unionByName(shared_strings(runs).select(*settled.columns)), "low", "high")

    schema = StructType([*nested.schema, *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")), StructField("kept", BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "doc.text"):
            data, at = utf8_column(column_at(part, "doc.text"))
            spans = part.column("spans")
            flat = spans.flatten()
            text = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy())
            text, low, high = _joined(text, *(flat.field(k).to_numpy() for k in (0, 1)))
            gone = np.zeros(len(data) + 1, np.int64)
            np.add.at(gone, at[text] + low, 1)
            np.add.at(gone, at[text] + high, -1)
            left = np.cumsum(gone[:-1]) == 0
            total = np.concatenate([[0], np.cumsum(left)])
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(total[at].astype(np.int64)), pa.py_buffer(data[left])])
            n_bytes = np.diff(at)
            yield pa.RecordBatch.from_arrays([
                part.column("doc"), pa.array(n_bytes), pa.array(n_bytes - np.diff(total[at])), pa.array(np.bincount(text, minlength=part.num_rows)), kept.cast(pa.binary()),
            ], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(found, ["doc_id", "tag"], "left").select("doc", "spans").mapInArrow(cut, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with repeated passages cut from their texts; n_chars, where there is one, follows.

    Bytes of a character that was cut in two are dropped, or shown as U+FFFD in a text that has that character already.
    """
    rows = cut_repeats(docs)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.contains("doc.text", F.lit("\ufffd")), text).otherwise(F.replace(text, F.lit("\ufffd"), F.lit("")))
    text = F.when(F.col("n_removed") > 0, text).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[(changed[c] if c in changed else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
