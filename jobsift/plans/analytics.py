"""Analytics jobs, each reading a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.functions.rubric import Rubric
from jobsift.operators import analytics as ops, matching, openings
from jobsift.sources.tables import TableSet


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cross_source_duplicates(TableSet(spark, tables_dir).postings)


def repost_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.repost_activity(TableSet(spark, tables_dir).postings)


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_arrivals_report(TableSet(spark, tables_dir).postings)


LATE_ARRIVALS_REPORT_SQL = """
SELECT source, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS scrape_date, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(landed_at AT TIME ZONE 'UTC' AS DATE) > CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) AS n_late,
       max(epoch_us(landed_at) - epoch_us(scraped_at)) / 3600000000.0 AS max_delay_hours
FROM (SELECT DISTINCT * FROM postings)
GROUP BY ALL
"""


def approx_posting_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_posting_lag_quantiles(TableSet(spark, tables_dir).postings)


def approx_distinct_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_companies(TableSet(spark, tables_dir).postings)


def company_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.company_spelling_variants(TableSet(spark, tables_dir).postings)


def salary_by_role_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return ops.salary_by_role_currency(t.raw_jobs, Rubric.from_frame(t.rubric_terms))


def approx_salary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return ops.approx_salary_quartiles(t.raw_jobs, Rubric.from_frame(t.rubric_terms))


def location_gate_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.location_gate_breakdown(TableSet(spark, tables_dir).raw_jobs)


def duplicate_posting_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from jobsift.operators.similarity import duplicate_posting_clusters as clusters
    return clusters(spark, TableSet(spark, tables_dir).postings)


def near_duplicate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from jobsift.operators.similarity import near_duplicate_descriptions as near_dups
    return near_dups(spark, TableSet(spark, tables_dir).raw_jobs)


def edited_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return ops.edited_postings(t.postings, t.raw_jobs)


def opening_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long openings stay listed, per role."""
    t = TableSet(spark, tables_dir)
    return openings.opening_lifetimes(t.feed_pages, Rubric.from_frame(t.rubric_terms))


RESUME = "Data engineer: Python, SQL, Airflow, dbt and Spark on Azure; some Kafka, Terraform and Snowflake."


def resume_match(spark: SparkSession, tables_dir: str, resume: str = RESUME) -> DataFrame:
    """How well each active job fits a résumé."""
    t = TableSet(spark, tables_dir)
    return matching.resume_match(t.jobs, t.raw_jobs, resume)


def rubric_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills that employers tag and the rubric doesn't know."""
    t = TableSet(spark, tables_dir)
    return matching.rubric_gaps(t.raw_jobs, Rubric.from_frame(t.rubric_terms))
