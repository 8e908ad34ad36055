"""Jobs over the landed `postings` table, one per rule, reading a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.functions.rubric import Rubric
from jobsift.operators import postings as ops
from jobsift.sources.tables import TableSet, shared_dir


def filter_relevant_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_relevant_titles(TableSet(spark, tables_dir).postings)


def validate_postings(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Which sightings can be loaded; skipped ones are also written, with their reason, to the quarantine."""
    checked = ops.validate_postings(TableSet(spark, tables_dir).postings)
    checked.where("not is_valid").write.mode("overwrite").parquet(quarantine_dir or shared_dir(spark, "quarantine"))
    return checked


def fingerprint_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fingerprint_postings(TableSet(spark, tables_dir).postings)


def location_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.location_eligibility(TableSet(spark, tables_dir).postings)


def normalize_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.normalize_salaries(TableSet(spark, tables_dir).postings)


def extract_description_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.extract_description_text(TableSet(spark, tables_dir).postings)


def classify_seniority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.classify_seniority(TableSet(spark, tables_dir).postings)


def flag_beginner_friendly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flag_beginner_friendly(TableSet(spark, tables_dir).postings)


def classify_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return ops.classify_role(t.postings, Rubric.from_frame(t.rubric_terms))


def invalid_sightings_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.invalid_sightings_by_reason(TableSet(spark, tables_dir).postings)


INVALID_SIGHTINGS_BY_REASON_SQL = """
WITH s AS (SELECT DISTINCT arrival_id, source, title, company, url, salary_raw FROM postings),
r AS (
  SELECT source,
         CASE WHEN title IS NULL OR title = '' THEN 'missing_title'
              WHEN company IS NULL OR company = '' THEN 'missing_company'
              WHEN url IS NULL OR url = '' THEN 'missing_url'
              WHEN length(title) > 255 OR length(company) > 255 OR length(url) > 500
                   OR coalesce(length(salary_raw), 0) > 255 THEN 'too_long' END AS reason
  FROM s
)
SELECT source, reason, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""
