"""Every version of each posting's content, with the time it was valid.

Sightings are kept as short members that name their content by its hash, and each distinct
content once. So the order in which sightings land doesn't matter, and a history grows by adding members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.config import DEFAULT, Settings
from jobsift.functions import rules
from jobsift.operators.merge import checked_sightings

CONTENT = ["description", "location", "salary_raw", "skills_raw"]


def _with_content(df: DataFrame, settings: Settings) -> DataFrame:
    """Adds `content`, with null as '' and the location as it is stored, and its hash."""
    parts = [F.coalesce(c, F.lit("")).alias(c) if c != "location" else rules.load_location(c, settings).alias(c) for c in CONTENT]
    return df.withColumn("content", F.struct(*parts)).withColumn("content_hash", F.sha2(F.to_json("content"), 256))


def history_members(postings: DataFrame, raw_jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """job_hash, arrival_id (null for a stored row), scraped_at, content_hash and content of loadable sightings and stored rows."""
    sighted = _with_content(checked_sightings(postings, settings).filter("reason is null"), settings)
    stored = _with_content(raw_jobs, settings).withColumn("arrival_id", F.lit(None).cast("bigint"))
    columns = "job_hash", "arrival_id", "scraped_at", "content_hash", "content"
    return sighted.select(*columns).unionByName(stored.select(*columns))


def posting_history(members: DataFrame, contents: DataFrame) -> DataFrame:
    """The versions of each posting: longest runs of members with equal content, by time; a stored row comes first."""
    in_turn = Window.partitionBy("job_hash").orderBy(F.col("arrival_id").isNotNull(), "scraped_at", "arrival_id")
    once = members.select("job_hash", "arrival_id", "scraped_at", "content_hash").distinct()
    starts = F.coalesce(F.col("content_hash") != F.lag("content_hash").over(in_turn), F.lit(True))
    numbered = once.withColumn("starts", starts.cast("int")).withColumn("version", F.sum("starts").over(in_turn).cast("int"))
    versions = numbered.groupBy("job_hash", "version").agg(
        F.max(F.when(F.col("starts") == 1, F.col("scraped_at"))).alias("valid_from"), F.count("arrival_id").alias("n_sightings"), F.first("content_hash").alias("content_hash")
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("job_hash").orderBy("version"))
    return versions.withColumn("valid_to", next_from).join(contents, "content_hash").select(
        "job_hash", "version", "valid_from", "valid_to", "n_sightings", "content.*"
    )
