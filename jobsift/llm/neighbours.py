"""Nearest neighbours by cosine, with collision-counting hashing.

The vectors lie in cells around centres, and a query visits the cells nearest to it. How many, is measured
on a sample: enough to hold nearly all true neighbours. A cell is projected on many random lines, and each
line keeps its values sorted. A query opens a window around its own value on every line and widens
all windows step by step, which stands for hashing again with wider buckets. Vectors seen on enough lines are
verified by their true cosine; the windows stop widening once a set share of the cell has been verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.cells import column, fit_codebook, matrix, meet, nearest_code
from jobsift.sources.tables import materialize


@dataclass(frozen=True)
class Hashing:
    lines: int = 48
    collisions: float = 0.7  # share of the lines on which a candidate must fall into the window
    verified: float = 0.3  # share of a cell to verify
    first_width: float = 1.0  # half the first window, for unit vectors
    widen: float = 1.1
    cell: int = 8192  # vectors in a cell, on average, and in a task at most, nearly
    cells: int = 4096  # largest number of cells
    queries: int = 4096  # queries handled with a cell at once, on average
    sample: int = 8192  # vectors that the centres and the number of visited cells are fitted on
    held: float = 0.98  # share of the true neighbours in the sample that the visited cells must hold
    seed: int = 11


def usable(vector: str = "embedding") -> str:
    """SQL condition: not null, not zero, and every component finite."""
    return f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists({vector}, x -> x <> 0)"


def _units(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors times a power of two that keeps their squares in range, and their lengths."""
    x = np.ldexp(x, -np.frexp(np.abs(x).max(1, initial=0))[1][:, None])
    return x, np.sqrt((x * x).sum(1))


def search_cell(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int, how: Hashing) -> Iterator[tuple[int, int, float]]:
    """The k best verified (query_id, vec_id, cosine) of one cell for each query, without the query itself."""
    (x, norm), (q, query_norm) = _units(x), _units(q)
    lines = np.random.default_rng(how.seed).standard_normal((x.shape[1], how.lines))
    values, centre = np.sort(((x / norm[:, None]) @ lines).T), ((q / query_norm[:, None]) @ lines).T
    # Where each vector stands on each line. Counted from the start of a window, it lies inside if that is less than the window's length.
    place = np.argsort(np.argsort(((x / norm[:, None]) @ lines).T, kind="stable"), kind="stable").astype(np.uint16 if len(ids) < 2**16 else np.uint32)
    need, enough = how.collisions * how.lines, min(len(ids), k + 1 + int(how.verified * len(ids)))

    waiting, width = np.arange(len(q)), how.first_width
    while len(waiting):
        start = np.stack([np.searchsorted(v, c[waiting] - width) for v, c in zip(values, centre, strict=True)]).astype(place.dtype)
        stop = np.stack([np.searchsorted(v, c[waiting] + width, "right") for v, c in zip(values, centre, strict=True)]).astype(place.dtype)
        still = []
        for n, i in enumerate(waiting.tolist()):
            inside = place - start[:, n, None] < (stop - start)[:, n, None]
            found = np.flatnonzero(inside.view(np.uint8).sum(0, dtype=np.uint16) >= need)
            if len(found) < enough:
                still.append(i)
                continue
            found = found[ids[found] != query_ids[i]]
            cosine = x[found] @ q[i] / (norm[found] * query_norm[i])
            for best in np.lexsort((ids[found], -cosine))[:k]:
                yield int(query_ids[i]), int(ids[found[best]]), float(cosine[best])
        waiting, width = np.array(still, np.int64), width * how.widen


def cells_to_visit(x: np.ndarray, centres: np.ndarray, k: int, held: float) -> int:
    """How many nearest cells hold a share `held` of the k nearest neighbours, for up to 256 of the unit vectors `x`.

    A whole table is denser than a sample, so there neighbours are nearer and more of them are held.
    """
    own = nearest_code(x, centres)
    ranks = []
    for i in range(min(256, len(x))):
        near = np.argsort(-(x @ x[i]), kind="stable")[:k + 1]
        order = np.argsort((centres**2).sum(1) - 2 * centres @ x[i], kind="stable")
        ranks += np.argsort(order)[own[near[near != i]]].tolist()
    return 1 + int(np.quantile(ranks, held, method="higher")) if ranks else 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, how: Hashing = Hashing()) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the k nearest found, ties to the smaller vec_id.

    Both tables have vec_id and embedding. Null, zero and non-finite vectors take no part, nor do rows
    without vec_id or of another length than most vectors; a vec_id that repeats counts once (its
    smallest vector). Vectors without any structure have their neighbours all over, so that queries visit most cells.
    """
    def clean(df: DataFrame) -> DataFrame:
        df = df.where(f"vec_id is not null and {usable()}").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        return df.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    spark = vectors.sparkSession
    vectors = materialize(spark, clean(vectors), "vectors")
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (df.where(F.size("vector") == lengths[0]["length"]) for df in (vectors, clean(queries)))

    def units(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        x, norm = _units(matrix(table))
        return x / norm[:, None]

    sample = units(vectors.orderBy(F.xxhash64("vec_id")).limit(how.sample).toArrow())
    centres = fit_codebook(sample, min(how.cells, len(sample), -(-lengths[0]["count"] // how.cell)), 8)
    visited = cells_to_visit(sample, centres, k, how.held)

    def in_cells(df: DataFrame, most: int) -> DataFrame:
        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    far = (centres**2).sum(1) - 2 * units(batch) @ centres.T
                    cells = np.argsort(far, axis=1, kind="stable")[:, :most] if most > 1 else far.argmin(1)[:, None]
                    rows = batch.take(pa.array(np.repeat(np.arange(len(cells)), most)))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells.ravel(), pa.int32())], ["vec_id", "vector", "cell"])

        return materialize(spark, df.select("vec_id", "vector").mapInArrow(near, "vec_id long, vector array<double>, cell int"), "cells")

    def search(cell: pa.Table, part: pa.Table) -> pa.Table:
        rows = list(search_cell(column(cell, "vec_id"), matrix(cell), column(part, "vec_id"), matrix(part), k, how)) if len(cell) and len(part) else []
        query_id, vec_id, score = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})

    met = meet(in_cells(vectors, 1), in_cells(queries, visited), ["vec_id"], ["vec_id"], how.cell, how.queries)
    found = met.applyInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
