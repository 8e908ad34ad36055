"""Hard negatives of labelled embeddings, found exactly with an inverted multi-index.

Each half of the vectors has its own codebook, and a pair of codes names a cell. A search has a range of
scores and a label that its matches must have or not have. For each half, the score with a code's vectors
is at most the score with the code plus the code's radius times the length of the half; the sum of two such
bounds holds for a cell. A heap visits the cells by falling bound, so a search ends, certified, at the first
bound below its range or below as many matches as it needs. Rows of a bounded sample, which every task
holds, give those matches in advance. Each cell's rows are then scored in blocks, next to one another.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.cells import column, fit_codebook, matrix, meet, nearest_code
from jobsift.llm.integer_vectors import integer_vector
from jobsift.sources.tables import materialize

SEARCH = "anchor_id long, place int, label int, same boolean, low long, high long, vector array<long>"


@dataclass(frozen=True)
class MultiIndex:
    sample: int = 8192  # rows that the codebooks are fitted on and that give the first matches
    cell: int = 4096  # rows in a cell, on average
    codes: int = 128  # largest codebook
    rounds: int = 8  # of fitting
    block: int = 8192  # rows scored in one task at once, on average
    searches: int = 8192  # searches that meet a block at once, on average


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(first[i] + second[j], i, j) for all pairs, largest sum first."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-first[a[0]] - second[b[0]], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))


def score_rows(q: np.ndarray, x: np.ndarray) -> Iterator[np.ndarray]:
    """The exact inner products of each row of `q` with all rows of `x`, in floats where they can hold them."""
    if int(np.abs(q).max(initial=0)) * int(np.abs(x).max(initial=0)) * x.shape[1] < 2**53:
        q, x = q.astype(float), x.astype(float)
    for i in range(0, len(q), 256):
        yield from q[i:i + 256] @ x.T


def matches(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, search: dict) -> np.ndarray:
    """Places of the rows that fit a search."""
    return np.flatnonzero((scores >= search["low"]) & (scores <= search["high"]) & ((labels == search["label"]) == search["same"]) & (ids != search["anchor_id"]))


class Index:
    """The rows (vec_id, label, vector), dealt into cells and written to the shared folder."""

    def __init__(self, rows: DataFrame, how: MultiIndex):
        self.how, self.spark = how, rows.sparkSession
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(how.sample).toArrow()
        x, n = matrix(sample), rows.count()
        self.sample = x, column(sample, "vec_id"), column(sample, "label")
        self.half = (x.shape[1] + 1) // 2
        codes = int(min(how.codes, len(x), np.ceil(np.sqrt(n / how.cell))))
        self.books = books = [fit_codebook(part, codes, how.rounds) for part in self.halves(x)]
        halves = self.halves

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    parts = halves(matrix(batch))
                    code = [nearest_code(part, book) for part, book in zip(parts, books, strict=True)]
                    radius = [np.sqrt(((part - book[c]) ** 2).sum(1)) for part, book, c in zip(parts, books, code, strict=True)]
                    extra = [pa.array(code[0] * codes + code[1], pa.int32()), *(pa.array(r, pa.float64()) for r in radius)]
                    yield pa.RecordBatch.from_arrays(batch.columns + extra, [*batch.schema.names, "cell", "radius1", "radius2"])

        dealt = rows.mapInArrow(deal, "vec_id long, label int, vector array<long>, cell int, radius1 double, radius2 double")
        self.rows = materialize(self.spark, dealt, "cells")
        self.cells, self.radii = set(), [np.zeros(codes), np.zeros(codes)]
        for row in self.rows.groupBy("cell").agg(F.max("radius1").alias("r1"), F.max("radius2").alias("r2")).collect():
            self.cells.add(row.cell)
            for radii, code, r in zip(self.radii, divmod(row.cell, codes), (row.r1, row.r2), strict=True):
                radii[code] = max(radii[code], r)

    @property
    def halves(self):
        half = self.half
        return lambda x: (x[:, :half], x[:, half:])

    def _visits(self, searches: DataFrame, take: int) -> DataFrame:
        """One row for each search and cell that may hold one of its best `take` matches."""
        (x, ids, labels), halves, books, radii, filled = self.sample, self.halves, self.books, self.radii, self.cells
        codes = len(books[0])

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                q, wanted = matrix(batch), batch.drop_columns(["vector"]).to_pylist()
                parts = halves(q.astype(float))
                near = [part @ book.T for part, book in zip(parts, books, strict=True)]
                slack = [np.sqrt((part**2).sum(1))[:, None] * r for part, r in zip(parts, radii, strict=True)]
                picked, cells = [], []
                for i, (search, scores) in enumerate(zip(wanted, score_rows(q, x), strict=True)):
                    found = scores[matches(scores, ids, labels, search)]
                    least = np.partition(found, -take)[-take] if len(found) >= take else search["low"]
                    for bound, a, b in cells_by_bound(near[0][i] + slack[0][i], near[1][i] + slack[1][i]):
                        rounding = 1 + 1e-9 * abs(bound)
                        if bound + rounding < least:
                            break
                        lowest = near[0][i, a] - slack[0][i, a] + near[1][i, b] - slack[1][i, b]
                        if a * codes + b in filled and lowest - rounding <= search["high"]:
                            picked.append(i)
                            cells.append(a * codes + b)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(picked, pa.int64())).columns, pa.array(cells, pa.int32())], [*batch.schema.names, "cell"])

        return materialize(self.spark, searches.mapInArrow(visit, SEARCH + ", cell int"), "visits")

    def best(self, searches: DataFrame, take: int) -> DataFrame:
        """anchor_id, place, rank, vec_id and score of the best `take` matches of each search, ties to the smaller vec_id."""
        visits = self._visits(searches, take)
        def score(block: pa.Table, part: pa.Table) -> pa.Table:
            out: dict[str, list] = {"anchor_id": [], "place": [], "vec_id": [], "score": []}
            if block.num_rows and part.num_rows:
                x, q, ids, labels = matrix(block), matrix(part), column(block, "vec_id"), column(block, "label")
                wanted = part.select(["anchor_id", "place", "label", "same", "low", "high"]).to_pylist()
                for search, scores in zip(wanted, score_rows(q, x), strict=True):
                    found = matches(scores, ids, labels, search)
                    if len(found) > take:
                        found = found[scores[found] >= np.partition(scores[found], -take)[-take]]
                    for row in found[np.lexsort((ids[found], -scores[found]))][:take]:
                        for name, value in zip(out, (search["anchor_id"], search["place"], ids[row], scores[row]), strict=True):
                            out[name].append(int(value))
            return pa.table({name: pa.array(values, pa.int32() if name == "place" else pa.int64()) for name, values in out.items()})

        found = meet(self.rows.select("cell", "vec_id", "label", "vector"), visits, ["vec_id"], ["anchor_id", "place"], self.how.block, self.how.searches)
        found = found.applyInArrow(score, "anchor_id long, place int, vec_id long, score long")
        best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= take)


FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256, how: MultiIndex = MultiIndex()) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that score `low` to `high` percent of it.

    `vectors` has vec_id, embedding and label; `anchors` is an SQL condition on vec_id. A score is the inner
    product of the vectors, their components multiplied by `scale` and rounded down. Rows without vec_id or
    label, with a vector that `integer_vector` refuses, or of another length than most, take no part. A vec_id
    that repeats counts once, with its smallest label and vector. An empty table gives an empty result.
    """
    spark: SparkSession = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), integer_vector(scale).alias("vector")).dropna()
    rows = materialize(spark, rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], FOUND)
    rows = rows.where(F.size("vector") == lengths[0].length)
    index, anchors = Index(rows, how), rows.where(anchors).withColumnRenamed("vec_id", "anchor_id")

    def search(place: str, same: str, low: str, high: str) -> list[str]:
        return ["anchor_id", f"{place} as place", "label", f"{same} as same", f"{low} as low", f"{high} as high", "vector"]

    every = f"{-2**62}L", f"{2**62}L"
    near = materialize(spark, index.best(anchors.selectExpr(*search("0", "true", *every)), positives), "positives")
    near = near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = anchors.join(near.where("positive_score >= 0"), "anchor_id")
    windows = windows.selectExpr(*search("place", "false", *(f"cast({rounded}({part} * cast(positive_score as decimal(20, 0)) / 100) as long)" for rounded, part in (("ceil", low), ("floor", high)))))
    far = index.best(windows, negatives).select("anchor_id", "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
