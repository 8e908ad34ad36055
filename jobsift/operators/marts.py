"""Published views and the dashboard's panels over the stored `jobs` table.

Top lists are ranked with a global sort plus `limit`, which Spark runs as a
per-partition top-k followed by one small merge (`TakeOrderedAndProject`),
so no task ever holds more than k rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.config import DEFAULT, Settings
from jobsift.functions import rules
from jobsift.functions.rubric import Rubric
from jobsift.functions.text import contains_any, lower_or_empty
from jobsift.operators.scoring import with_raw_description

STG_COLUMNS = [
    "id", "job_hash", "title", "company_name", "location", "experience_level", "source", "url",
    "salary_min", "salary_max", "salary_currency", "ranking_score", "beginner_friendly", "is_remote",
    "posted_at", "created_at",
]


def active(jobs: DataFrame) -> DataFrame:
    return jobs.filter(F.col("is_active"))


def stg_jobs(jobs: DataFrame) -> DataFrame:
    """Active jobs projected to the sixteen published columns."""
    return active(jobs).select(*STG_COLUMNS)


def fct_active_jobs(stg: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Active jobs scoring at least the threshold, best first, without `id`."""
    return (
        stg.filter(F.col("ranking_score") >= F.lit(settings.browse.min_score))
        .select(*[c for c in STG_COLUMNS if c != "id"])
        .orderBy(F.desc("ranking_score"), F.asc("job_hash"))
    )


def flag_unrestricted(jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return jobs.select("id", rules.unrestricted("location", settings).alias("unrestricted"))


def flag_visa_warning(jobs: DataFrame, raw_jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    j = with_raw_description(jobs.select("id", "job_hash"), raw_jobs)
    return j.select("id", rules.visa_warning("raw_description", settings).alias("visa_warning"))


def jobs_with_description(jobs: DataFrame, raw_jobs: DataFrame) -> DataFrame:
    """Active jobs with their raw description, dashboard column names, best score first.

    The description is null if the raw row's is null, '' if there is no raw row.
    """
    raw = raw_jobs.select(F.col("job_hash").alias("_rh"), F.col("description").alias("_d"), F.lit(True).alias("_hit"))
    j = active(jobs).join(raw, F.col("job_hash") == F.col("_rh"), "left")
    return j.select(
        "id", "title", F.col("company_name").alias("company"), "location",
        F.col("ranking_score").alias("score"), F.col("experience_level").alias("experience"),
        "source", "salary_min", "salary_max", "beginner_friendly", "url", "posted_at",
        F.when(F.col("_hit").isNull(), F.lit("")).otherwise(F.col("_d")).alias("description"),
    ).orderBy(F.desc("score"), F.asc("id"))


def dashboard_base(jobs: DataFrame, raw_jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Active jobs with the two dashboard flags, the description itself dropped.

    This is the frame every panel filters; it is narrow, so a caller can
    persist it once per render.
    """
    j = with_raw_description(active(jobs), raw_jobs)
    return j.select(
        *[c for c in jobs.columns],
        rules.unrestricted("location", settings).alias("unrestricted"),
        rules.visa_warning("raw_description", settings).alias("visa_warning"),
    )


def _role_facet(title, role: str, settings: Settings):
    phrases = dict(settings.browse.role_phrases).get(role)
    if phrases is None:
        raise ValueError(f"unknown role facet {role!r}")
    return F.coalesce(contains_any(F.lower(title), phrases), F.lit(False))


def browse_filter(
    jobs: DataFrame,
    settings: Settings = DEFAULT,
    min_score: float | None = None,
    role: str | None = None,
    levels: tuple[str, ...] | list[str] | None = None,
    beginner_only: bool | None = None,
    unrestricted_only: bool | None = None,
) -> DataFrame:
    """The dashboard facets over active jobs; `None` takes the default."""
    b = settings.browse
    min_score = b.min_score if min_score is None else min_score
    role = b.role if role is None else role
    levels = b.levels if levels is None else tuple(levels)
    beginner_only = b.beginner_only if beginner_only is None else beginner_only
    unrestricted_only = b.unrestricted_only if unrestricted_only is None else unrestricted_only

    df = active(jobs).filter(F.col("ranking_score") >= F.lit(float(min_score)))
    if role != "all":
        df = df.filter(_role_facet(F.col("title"), role, settings))
    if levels:
        df = df.filter(F.lower(F.col("experience_level")).isin(*levels))
    if beginner_only:
        df = df.filter(F.col("beginner_friendly"))
    if unrestricted_only:
        df = df.filter(rules.unrestricted("location", settings))
    return df


def browse_jobs(jobs: DataFrame, settings: Settings = DEFAULT, **facets) -> DataFrame:
    return browse_filter(jobs, settings, **facets).select(
        "id", "title", "company_name", "ranking_score", "experience_level"
    )


def job_cards(jobs: DataFrame, raw_jobs: DataFrame | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Ordered tags, salary label, whole-number score and featured flag per active job.

    With `raw_jobs` the visa flag is computed from the raw description; without
    it, `jobs` must be the dashboard base, which carries the flag already.
    """
    if raw_jobs is None:
        j = active(jobs)
        visa = F.col("visa_warning")
    else:
        j = with_raw_description(active(jobs), raw_jobs)
        visa = rules.visa_warning("raw_description", settings)
    level = F.col("experience_level")
    has_salary = (
        F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
        & (F.col("salary_min") != 0.0) & (F.col("salary_max") != 0.0)
    )
    tags = F.array_compact(F.array(
        F.when(level.isNull() | (level == ""), F.lit("N/A")).otherwise(level),
        F.when(rules.unrestricted("location", settings), F.lit("Unrestricted")),
        F.when(F.col("beginner_friendly"), F.lit("Entry-level")),
        F.when(visa, F.lit("Verify")),
    ))
    label = F.when(
        has_salary,
        F.concat(
            F.coalesce(F.col("salary_currency"), F.lit("")), F.lit(" "),
            F.format_number(F.bround(F.col("salary_min"), 0), 0), F.lit(" - "),
            F.format_number(F.bround(F.col("salary_max"), 0), 0),
        ),
    )
    return j.select(
        "id",
        tags.alias("tags"),
        label.alias("salary_label"),
        F.col("ranking_score").cast("int").alias("score_int"),
        (F.col("ranking_score") >= F.lit(settings.browse.featured_score)).alias("featured"),
    )


def overview_kpis(jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row of headline counts over active jobs; zeros when none is active."""
    b = settings.browse
    matched = (
        (F.col("ranking_score") >= F.lit(b.min_score))
        & F.lower(F.col("experience_level")).isin(*b.levels)
    ) if b.levels else (F.col("ranking_score") >= F.lit(b.min_score))
    return active(jobs).agg(
        F.count_distinct("company_name").alias("companies"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(matched, F.lit(False))).alias("matched"),
        F.count_if(F.col("ranking_score") >= F.lit(b.strong_score)).alias("strong"),
        F.count_if(F.col("beginner_friendly")).alias("entry_level"),
        F.count_if(rules.unrestricted("location", settings)).alias("unrestricted"),
    )


def match_job_skills(jobs: DataFrame, raw_jobs: DataFrame, rubric: Rubric, with_role: bool = False) -> DataFrame:
    """One row per active job and rubric skill of its role found in title + raw description."""
    j = with_raw_description(active(jobs).select("id", "job_hash", "title", "created_at"), raw_jobs)
    role = rubric.role_of(F.col("title"))
    found = rubric.matched_skills(role, F.col("title"), F.coalesce(F.col("raw_description"), F.lit("")))
    cols = ["id", F.explode(found).alias("skill")]
    if with_role:
        cols += [role.alias("role_type"), "created_at"]
    return j.select(*cols)


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top k rows by `order` with a 1-based rank (the rank window runs on k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def skills_in_demand(jobs: DataFrame, raw_jobs: DataFrame, rubric: Rubric, role: str = "all", settings: Settings = DEFAULT) -> DataFrame:
    pairs = match_job_skills(jobs, raw_jobs, rubric, with_role=True)
    if role != "all":
        pairs = pairs.filter(F.col("role_type") == F.lit(role))
    counts = pairs.groupBy("skill").agg(F.count(F.lit(1)).alias("job_count"))
    return _ranked(counts, [F.desc("job_count"), F.asc("skill")], settings.browse.top_n).select("rank", "skill", "job_count")


def top_companies(jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    rows = browse_filter(jobs, settings).filter(
        F.col("company_name").isNotNull() & (F.col("company_name") != F.lit("unknown"))
    )
    counts = rows.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("job_count"), F.avg("ranking_score").alias("avg_score")
    )
    return _ranked(counts, [F.desc("job_count"), F.asc("company_name")], settings.browse.top_n).select(
        "rank", "company_name", "job_count", "avg_score"
    )


def share_of_leader(skills: DataFrame, companies: DataFrame) -> DataFrame:
    """Each top-list count as a whole percentage of its panel's leader (half to even)."""
    panels = skills.select(F.lit("skills").alias("panel"), "rank", F.col("skill").alias("label"), "job_count").unionByName(
        companies.select(F.lit("companies").alias("panel"), "rank", F.col("company_name").alias("label"), "job_count")
    )
    leader = F.max("job_count").over(Window.partitionBy("panel"))
    return panels.select(
        "panel", "rank", "label", "job_count",
        F.bround(F.lit(100.0) * F.col("job_count") / leader, 0).cast("int").alias("share_pct"),
    )


def role_level_matrix(jobs: DataFrame, rubric: Rubric) -> DataFrame:
    return (
        active(jobs)
        .select(rubric.role_of(F.col("title")).alias("role_type"), lower_or_empty("experience_level").alias("level"))
        .groupBy("role_type", "level")
        .agg(F.count(F.lit(1)).alias("n_jobs"))
    )


def week_start(ts) -> Column:
    """The Monday on or before the UTC date of `ts`."""
    return F.date_trunc("week", ts).cast("date")


def weekly_new_jobs_trend(jobs: DataFrame, rubric: Rubric) -> DataFrame:
    scored = F.col("ranking_score") != F.lit(0.0)
    return (
        jobs.select(
            week_start(F.col("created_at")).alias("week_start"),
            rubric.role_of(F.col("title")).alias("role_type"),
            "is_active", "ranking_score",
        )
        .groupBy("week_start", "role_type")
        .agg(
            F.count(F.lit(1)).alias("n_jobs"),
            F.count_if(F.col("is_active")).alias("n_active"),
            F.avg(F.when(scored, F.col("ranking_score"))).alias("avg_score"),
        )
    )


def weekly_skill_demand(jobs: DataFrame, raw_jobs: DataFrame, rubric: Rubric) -> DataFrame:
    pairs = match_job_skills(jobs, raw_jobs, rubric, with_role=True)
    return (
        pairs.select(week_start(F.col("created_at")).alias("week_start"), "skill", "id")
        .groupBy("week_start", "skill")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )


def salary_bands_by_level(jobs: DataFrame) -> DataFrame:
    """What each seniority pays: salary ranges per level and currency over active jobs.

    Jobs count when both bounds are set and non-zero; levels are lower-cased
    ('' for null). Currencies are never mixed or converted. The median of the
    upper bound is approximate (rank error 1/10,000).
    """
    paid = active(jobs).filter(
        F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
        & (F.col("salary_min") != 0.0) & (F.col("salary_max") != 0.0)
    )
    return paid.groupBy(lower_or_empty("experience_level").alias("level"), "salary_currency").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.min("salary_min").alias("low"),
        F.percentile_approx("salary_max", 0.5, 10_000).alias("median_max"),
        F.max("salary_max").alias("high"),
    )


def remote_label_audit(jobs: DataFrame, raw_jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per employer: active jobs open to any country by location, and those whose description restricts applicants.

    Employers are told apart by their lower-cased, stripped name.
    """
    open_jobs = active(jobs).filter(rules.unrestricted("location", settings)).select(
        "job_hash", rules.company_key("company_name").alias("company_key")
    )
    flagged = with_raw_description(open_jobs, raw_jobs).select(
        "company_key", rules.visa_warning("raw_description", settings).alias("restricted")
    )
    counts = flagged.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("n_unrestricted"), F.count_if(F.col("restricted")).alias("n_restricted")
    )
    return counts.withColumn("restricted_share", F.col("n_restricted") / F.col("n_unrestricted"))
