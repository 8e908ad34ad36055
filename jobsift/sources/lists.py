"""Company lists as JSON array files: slugs, verified slugs and the watchlist.

A list is one JSON array in one file, written with one element per line:

    [
    "acme"
    ,"globex"
    ]

so any JSON reader can load the whole file, while Spark reads it back line by
line and splits it across tasks like any text file. Only the final write goes
through one task (a single file has a single writer); it streams the rows,
sorting them first with a spilling sort when an order is asked for. Nothing
collects the list into one row or onto the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _with_separators(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    first = True
    yield pd.DataFrame({"value": ["["]})
    for b in batches:
        if b.empty:
            continue
        vals = b["value"].tolist()
        lines = [("" if first and i == 0 else ",") + v for i, v in enumerate(vals)]
        first = False
        yield pd.DataFrame({"value": lines})
    yield pd.DataFrame({"value": ["]"]})


def write_json_array(elements: Column, df: DataFrame, path: str,
                     order_by: list[tuple[str, bool]] | None = None) -> None:
    """Write one JSON value per row of `df` (built by `elements`) as one JSON array file.

    The rows meet in one partition (which exists even for empty input, so an
    empty list is written as `[]`) and are sorted there when `order_by` gives
    (column, descending) pairs.
    """
    order_by = order_by or []
    lines = df.select(
        F.regexp_replace(F.to_json(F.array(elements)), r"^\[|\]$", "").alias("value"),
        *[F.col(name).alias(f"_k{i}") for i, (name, _) in enumerate(order_by)],
    ).repartition(1)
    if order_by:
        lines = lines.sortWithinPartitions(
            *[F.desc(f"_k{i}") if desc else F.asc(f"_k{i}") for i, (_, desc) in enumerate(order_by)]
        )
    lines.select("value").mapInPandas(_with_separators, "value string").write.mode("overwrite").text(path)


def read_json_array(spark: SparkSession, path: str, element_type: str) -> DataFrame:
    """Read a JSON array file written by `write_json_array`: one row per element."""
    text = spark.read.text(path)
    body = F.regexp_replace(F.col("value"), r"^,", "")
    return (
        text.filter(~F.col("value").isin("[", "]"))
        .select(F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{element_type}>").getItem(0).alias("v"))
    )


def write_slug_list(slugs: DataFrame, path: str, ordered: bool = False) -> None:
    write_json_array(F.col("slug"), slugs, path, order_by=[("slug", False)] if ordered else None)


def read_slug_list(spark: SparkSession, path: str) -> DataFrame:
    return read_json_array(spark, path, "string").select(F.col("v").alias("slug"))


def write_watchlist(watchlist: DataFrame, path: str) -> None:
    """Watchlist records {slug, total_jobs, matching_jobs}, most matches first, then slug."""
    write_json_array(F.struct("slug", "total_jobs", "matching_jobs"), watchlist, path,
                     order_by=[("matching_jobs", True), ("slug", False)])


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return read_json_array(spark, path, "struct<slug: string, total_jobs: bigint, matching_jobs: bigint>").select("v.*")
