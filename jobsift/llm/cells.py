"""Cells of similar vectors, in which the rows of a table and the searches over it meet."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return np.asarray(table.column(name))


def matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The column `vector`, whose arrays are equally long, one row each."""
    return np.asarray(pc.list_flatten(table.column("vector"))).reshape(table.num_rows, -1)


def fit_codebook(x: np.ndarray, codes: int, rounds: int) -> np.ndarray:
    """Centres of `x` by Lloyd's method, started from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, codes).astype(int)].astype(float)
    for _ in range(rounds):
        code = nearest_code(x, centres)
        for c in np.unique(code):
            centres[c] = x[code == c].mean(0)
    return centres


def nearest_code(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)


def meet(rows: DataFrame, searches: DataFrame, row_key: list[str], search_key: list[str], block: int, at_once: int):
    """Rows and searches cogrouped by `cell`, about `block` rows with `at_once` searches at a time.

    A large cell is dealt into blocks, and many searches of one cell into parts, so that no task holds a whole cell.
    """
    def pieces(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    def own(count: str, key: list[str], name: str) -> F.Column:
        return F.pmod(F.xxhash64(*key), F.col(count)).cast("int").alias(name)

    def every(count: str, name: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias(name)

    cells = F.broadcast(pieces(rows, block, "blocks").join(pieces(searches, at_once, "parts"), "cell"))  # one short row a cell
    rows = rows.join(cells, "cell").select(*rows.columns, own("blocks", row_key, "block"), every("parts", "part"))
    searches = searches.join(cells, "cell").select(*searches.columns, own("parts", search_key, "part"), every("blocks", "block"))
    key = "cell", "block", "part"
    return rows.groupBy(*key).cogroup(searches.groupBy(*key))
