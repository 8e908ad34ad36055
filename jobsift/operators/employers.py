"""The employer table that jobs point to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import strip
from jobsift.operators.companies import verify_companies
from jobsift.operators.feeds import normalize_greenhouse
from jobsift.sources import feeds as src

NO_EMPLOYER = ("", "unknown")


def with_company_key(df: DataFrame, name: str) -> DataFrame:
    """Adds company_key, the lower-cased stripped name; null where the name stands for no employer."""
    key = F.lower(strip(name))
    return df.withColumn("company_key", F.when(~key.isin(*NO_EMPLOYER), key))


def employer_directory(jobs: DataFrame, feed_pages: DataFrame, board_slugs: DataFrame) -> DataFrame:
    """One row per employer with its jobs, feeds and boards, without a company_id yet.

    Names that differ only in case and padding are one employer, shown under the commonest
    spelling. Spellings and boards are counted before their employer gathers them, so
    an employer with very many jobs is no more work for one task than any other.
    """
    keyed = with_company_key(jobs, "company_name").filter("company_key is not null")
    spelled = keyed.groupBy("company_key", strip("company_name").alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_active").alias("active"), F.collect_set("source").alias("sources")
    )
    employers = spelled.groupBy("company_key").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"].alias("name"),
        F.sum("n").alias("n_jobs"), F.sum("active").alias("n_active"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"),
    )
    postings = with_company_key(normalize_greenhouse(src.job_elements(feed_pages, "greenhouse")), "company")
    verified = verify_companies(board_slugs, feed_pages).select(F.col("slug").alias("board"), F.lit(True).alias("verified"))
    boards = postings.select("company_key", "board").distinct().join(verified, "board", "left").groupBy("company_key").agg(
        F.array_sort(F.collect_list("board")).alias("boards"), F.count("verified").alias("n_verified")
    )
    return employers.join(boards, "company_key", "left").select(
        "company_key", "name", "n_jobs", "n_active", "sources",
        F.coalesce("boards", F.array().cast("array<string>")).alias("boards"), (F.coalesce("n_verified", F.lit(0)) > 0).alias("is_verified"),
    )
