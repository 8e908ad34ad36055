"""Per-sighting rules over the landed `postings` table.

Each operator returns one row per distinct arrival_id: identical re-delivered
rows share an arrival_id and count once. Every operator computes its result first,
so the one shuffle that removes copies moves results, not titles or descriptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.config import DEFAULT, Settings
from jobsift.functions import rules
from jobsift.functions.rubric import Rubric
from jobsift.functions.salary import parse_salary
from jobsift.functions.html import html_text


def distinct_sightings(postings: DataFrame, *cols: str) -> DataFrame:
    """One row per arrival_id, with only `cols` (all columns if none given)."""
    keep = ["arrival_id", *[c for c in cols if c != "arrival_id"]] if cols else postings.columns
    return postings.select(*keep).dropDuplicates(["arrival_id"])


def once_per_arrival(postings: DataFrame, *results) -> DataFrame:
    """arrival_id and `results`, one row per arrival_id."""
    return postings.select("arrival_id", *results).dropDuplicates(["arrival_id"])


def filter_relevant_titles(postings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sightings whose title names a target role: arrival_id and title as stored."""
    return distinct_sightings(
        postings.filter(rules.relevant_title("title", settings)), "title"
    )


def validate_postings(postings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Loadable or skipped, with the first reason, and the location as it will be stored."""
    reason = rules.invalid_reason("title", "company", "url", "salary_raw", settings)
    return once_per_arrival(
        postings,
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
        rules.load_location("location", settings).alias("location"),
    )


def fingerprint_postings(postings: DataFrame) -> DataFrame:
    """arrival_id and the content hash that identifies the job."""
    return once_per_arrival(postings, rules.job_hash("title", "company", "url").alias("job_hash"))


def location_eligibility(postings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return once_per_arrival(postings, rules.location_eligible("location", settings).alias("eligible"))


def normalize_salaries(postings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return once_per_arrival(postings, parse_salary("salary_raw", settings).alias("p")).select(
        "arrival_id", "p.salary_min", "p.salary_max", "p.salary_currency"
    )


def extract_description_text(postings: DataFrame) -> DataFrame:
    return once_per_arrival(postings, html_text("description").alias("description_text"))


def classify_seniority(postings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return once_per_arrival(postings, rules.seniority("title", settings).alias("experience_level"))


def flag_beginner_friendly(postings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    text = html_text("description")
    return once_per_arrival(postings, rules.beginner_friendly("title", text, settings).alias("beginner_friendly"))


def classify_role(postings: DataFrame, rubric: Rubric) -> DataFrame:
    return once_per_arrival(postings, rubric.role_of(F.col("title")).alias("role_type"))


def invalid_sightings_by_reason(postings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """How many sightings the loader would skip, per source and reason."""
    s = distinct_sightings(postings, "source", "title", "company", "url", "salary_raw")
    reason = rules.invalid_reason("title", "company", "url", "salary_raw", settings)
    return (
        s.select("source", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
