"""Ranking score: skill, experience and quality points.

Skill points read the raw description of the job's `raw_jobs` row. That is
the one join of scoring: `jobs` left-joined to a two-column projection of
`raw_jobs` on job_hash (unique on both sides), so only (job_hash,
description) crosses the shuffle from the raw side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.config import DEFAULT, Settings
from jobsift.functions.rubric import Rubric
from jobsift.functions.text import col_of, lower_or_empty


def with_raw_description(jobs: DataFrame, raw_jobs: DataFrame, name: str = "raw_description") -> DataFrame:
    """Adds the description of the raw row with the same job_hash (null if none)."""
    raw = raw_jobs.select(F.col("job_hash").alias("_rh"), F.col("description").alias(name))
    return jobs.join(raw, jobs["job_hash"] == raw["_rh"], "left").drop("_rh")


def experience_points(level: Column | str, settings: Settings = DEFAULT) -> Column:
    """Points by lower-cased level; null or '' counts as the blank level; other values get the fallback."""
    rules = settings.score
    low = F.lower(col_of(level))
    table = dict(rules.level_points)
    out = F.when(col_of(level).isNull() | (low == F.lit("")), F.lit(table[rules.blank_level]))
    for lvl, pts in rules.level_points:
        out = out.when(low == F.lit(lvl), F.lit(pts))
    return out.otherwise(F.lit(rules.other_level_points)).cast("int")


def quality_points(salary_min, salary_max, url, source, is_remote, settings: Settings = DEFAULT) -> Column:
    rules = settings.score
    smin, smax, url, source, is_remote = map(col_of, (salary_min, salary_max, url, source, is_remote))
    has_salary = smin.isNotNull() & smax.isNotNull() & (smin != F.lit(0.0)) & (smax != F.lit(0.0))
    src = None
    for name, pts in rules.source_points:
        src = F.when(source == F.lit(name), F.lit(pts)) if src is None else src.when(source == F.lit(name), F.lit(pts))
    total = (
        F.when(has_salary, F.lit(rules.salary_points)).otherwise(F.lit(0))
        + F.when(url.isNotNull() & (url != F.lit("")), F.lit(rules.url_points)).otherwise(F.lit(0))
        + src.otherwise(F.lit(rules.other_source_points))
        + F.when(is_remote, F.lit(rules.remote_points)).otherwise(F.lit(0))
    )
    return F.least(total, F.lit(rules.quality_cap)).cast("int")


def skill_points(rubric: Rubric, title: Column | str, description: Column | str, settings: Settings = DEFAULT) -> Column:
    title, description = col_of(title), col_of(description)
    role = rubric.role_of(title)
    return rubric.skill_points(role, title, description, cap=settings.score.skill_cap)


def score_columns(rubric: Rubric, settings: Settings = DEFAULT, description: str = "raw_description") -> dict[str, Column]:
    """The three point columns over a frame of jobs carrying the raw description."""
    return {
        "skill_points": skill_points(rubric, "title", F.coalesce(F.col(description), F.lit("")), settings),
        "experience_points": experience_points("experience_level", settings),
        "quality_points": quality_points("salary_min", "salary_max", "url", "source", "is_remote", settings),
    }


def score_skills(jobs: DataFrame, raw_jobs: DataFrame, rubric: Rubric, settings: Settings = DEFAULT) -> DataFrame:
    j = with_raw_description(jobs.select("id", "job_hash", "title"), raw_jobs)
    return j.select("id", score_columns(rubric, settings)["skill_points"].alias("skill_points"))


def score_experience(jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return jobs.select("id", experience_points("experience_level", settings).alias("experience_points"))


def score_quality(jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return jobs.select(
        "id",
        quality_points("salary_min", "salary_max", "url", "source", "is_remote", settings).alias("quality_points"),
    )


def total_score(rubric: Rubric, settings: Settings = DEFAULT, description: str = "raw_description") -> Column:
    c = score_columns(rubric, settings, description)
    return (c["skill_points"] + c["experience_points"] + c["quality_points"]).cast("double")


def ranking_score(jobs: DataFrame, raw_jobs: DataFrame, rubric: Rubric, settings: Settings = DEFAULT) -> DataFrame:
    """Rescore every job, scored or not: for use after a rubric change."""
    cols = ["id", "job_hash", "title", "experience_level", "salary_min", "salary_max", "url", "source", "is_remote"]
    j = with_raw_description(jobs.select(*cols), raw_jobs)
    return j.select("id", total_score(rubric, settings).alias("score"))


def job_text(title: Column | str, description: Column | str) -> Column:
    """lower(title) + ' ' + lower(description), nulls as ''."""
    return F.concat(lower_or_empty(title), F.lit(" "), lower_or_empty(description))
