"""Closed openings: stored Greenhouse jobs that their board no longer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import blank_to_null, strip
from jobsift.sources import feeds as src


def board_listings(feed_pages: DataFrame) -> DataFrame:
    """Each usable Greenhouse list response with the job URLs it shows; an empty list is usable too."""
    pages = src.daily_lists(feed_pages).filter(F.col("source") == "greenhouse")
    jobs = F.try_variant_get(src.parsed_body(F.col("body")), "$.jobs", "array<variant>")
    urls = F.transform(jobs, lambda j: F.try_variant_get(j, "$.absolute_url", "string"))
    return pages.select("response_id", "board", "fetched_at", urls.alias("urls")).filter(F.col("urls").isNotNull())


def closed_jobs(jobs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per stored job: when it was last listed, when its board first left it out after that, and whether it is active.

    Failed responses are no listings, so they close nothing. Jobs of other sources keep
    their state, and an inactive job stays inactive.
    """
    in_turn = Window.partitionBy("board").orderBy("fetched_at", "response_id")
    turns = listings.select("response_id", "board", "fetched_at").select(
        "response_id", "fetched_at", F.lead("fetched_at").over(in_turn).alias("next_at")
    )
    shown = listings.select("response_id", F.explode("urls").alias("url")).select(
        "response_id", blank_to_null(strip("url")).alias("url_key")
    ).filter(F.col("url_key").isNotNull())
    last = shown.join(turns, "response_id").groupBy("url_key").agg(
        F.max(F.struct("fetched_at", "response_id", "next_at")).alias("last")
    )
    keyed = jobs.withColumn("url_key", F.when(F.col("source") == "greenhouse", blank_to_null(strip("url"))))
    return keyed.join(last, "url_key", "left").select(
        *[c for c in jobs.columns if c != "is_active"],
        (F.col("is_active") & F.col("last.next_at").isNull()).alias("is_active"),
        F.col("last.fetched_at").alias("last_listed_at"),
        F.col("last.next_at").alias("closed_at"),
    )
