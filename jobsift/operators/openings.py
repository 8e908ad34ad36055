"""How long openings stay listed on employer boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.rubric import Rubric
from jobsift.sources.feeds import parsed_body


def openings(feed_pages: DataFrame) -> DataFrame:
    """Per board and job id: its last title, whether it closed, and the days it was listed.

    An opening closes at the board's next listing after the last one that shows it. Failed
    responses are no listings; an empty list is one.
    """
    pages = feed_pages.filter("source = 'greenhouse' and kind = 'list' and status = 200")
    jobs = F.try_variant_get(parsed_body(F.col("body")), "$.jobs", "array<variant>")
    listed = F.transform(jobs, lambda j: F.struct(F.try_variant_get(j, "$.id", "string").alias("id"), F.try_variant_get(j, "$.title", "string").alias("title")))
    listings = pages.select("response_id", "board", "fetched_at", listed.alias("jobs")).filter("jobs is not null")
    in_turn = Window.partitionBy("board").orderBy("fetched_at", "response_id")
    turns = listings.select("response_id", F.lead("fetched_at").over(in_turn).alias("next_at"))
    shown = listings.select("response_id", "board", "fetched_at", F.posexplode("jobs").alias("pos", "job")).filter("job.id is not null")
    at = "fetched_at", "response_id"
    found = shown.join(turns, "response_id").groupBy("board", F.col("job.id").alias("job_id")).agg(
        F.min("fetched_at").alias("start"), F.max(F.struct(*at, "next_at")).alias("last"),
        F.max(F.when(F.col("job.title") != "", F.struct(*at, "pos", "job.title")))["title"].alias("title"),
    )
    end = F.coalesce("last.next_at", "last.fetched_at")
    days = (F.unix_micros(end) - F.unix_micros("start")) / F.lit(86_400_000_000)
    return found.select("board", "job_id", "title", F.col("last.next_at").isNotNull().alias("closed"), days.alias("days"))


def opening_lifetimes(feed_pages: DataFrame, rubric: Rubric, within: int = 30) -> DataFrame:
    """Per role: openings, closed ones, the share still open after `within` days and the median days, by Kaplan and Meier.

    Openings that are still listed count as open for at least the days seen so far. Equal lifetimes are
    summed up first, so the running product of a role goes over its distinct lifetimes only.
    """
    sums = openings(feed_pages).groupBy(rubric.role_of(F.col("title")).alias("role_type"), "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("n_closed")
    )
    at_risk = F.sum("n").over(Window.partitionBy("role_type").orderBy(F.desc("days")))
    left = F.sum(F.log1p(-F.col("n_closed") / F.col("at_risk"))).over(Window.partitionBy("role_type").orderBy("days"))
    # Only the longest lifetime can close every opening at risk.
    curve = sums.withColumn("at_risk", at_risk).withColumn("open", F.when(F.col("n_closed") == F.col("at_risk"), 0.0).otherwise(F.exp(left)))
    return curve.groupBy("role_type").agg(
        F.sum("n").alias("n_openings"), F.sum("n_closed").alias("n_closed"),
        F.coalesce(F.min(F.when(F.col("days") <= within, F.col("open"))), F.lit(1.0)).alias(f"open_after_{within}_days"),
        F.min(F.when((F.col("open") <= 0.5 + 1e-9) & (F.col("n_closed") > 0), F.col("days"))).alias("median_days"),
    )
