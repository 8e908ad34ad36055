"""Published views, dashboard panels and digests, each reading a table folder.

Every function takes (spark, tables_dir) and returns a DataFrame. The digest
and run times are explicit parameters, never the wall clock, so a rerun of a
day gives the same result; the defaults are the scheduled times of the day the
bundled tables describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.rubric import Rubric
from jobsift.operators import digest, marts, scoring
from jobsift.sources.tables import TableSet, materialize, shared_base

# Scheduled time of the digest run the bundled tables describe (UTC).
DIGEST_AS_OF = "2026-11-29 06:00:00"

STG_JOBS_VIEW = "stg_jobs"


def publish_stg_jobs(spark: SparkSession, jobs: DataFrame) -> DataFrame:
    """Registers the staging view and returns it, so later marts read the view."""
    marts.stg_jobs(jobs).createOrReplaceTempView(STG_JOBS_VIEW)
    return spark.table(STG_JOBS_VIEW)


def stg_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_stg_jobs(spark, TableSet(spark, tables_dir).jobs)


def fct_active_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship mart: active jobs scoring at least 45, best first; written as a table and read back."""
    stg = publish_stg_jobs(spark, TableSet(spark, tables_dir).jobs)
    return materialize(spark, marts.fct_active_jobs(stg), "fct_active_jobs").orderBy(F.desc("ranking_score"), "job_hash")


# Reference SQL for the flagship mart, over tables registered under their names.
FCT_ACTIVE_JOBS_SQL = """
SELECT job_hash, title, company_name, location, experience_level, source, url,
       salary_min, salary_max, salary_currency, ranking_score, beginner_friendly,
       is_remote, posted_at, created_at
FROM jobs
WHERE is_active AND ranking_score >= 45
ORDER BY ranking_score DESC, job_hash
"""

STG_JOBS_SQL = """
SELECT id, job_hash, title, company_name, location, experience_level, source, url,
       salary_min, salary_max, salary_currency, ranking_score, beginner_friendly,
       is_remote, posted_at, created_at
FROM jobs WHERE is_active
"""


def flag_unrestricted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.flag_unrestricted(TableSet(spark, tables_dir).jobs)


def flag_visa_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return marts.flag_visa_warning(t.jobs, t.raw_jobs)


def jobs_with_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active jobs with their description, best first.

    The same join without the text, but with the flags taken from it, is written to the
    shared folder as the view `dashboard_jobs`, which the panels read.
    """
    t = TableSet(spark, tables_dir)
    materialize(spark, marts.dashboard_base(t.jobs, t.raw_jobs), "dashboard-jobs").createOrReplaceTempView("dashboard_jobs")
    return marts.jobs_with_description(t.jobs, t.raw_jobs)


def dashboard(spark: SparkSession, tables_dir: str, **facets) -> dict[str, DataFrame]:
    """Every dashboard panel for one set of facets.

    Active jobs are joined to their raw description once; the two flags that
    need the description are computed and the text dropped, and that narrow
    frame is written once for all panels.
    Skill demand reads the descriptions again, as it needs the text itself.
    """
    t = TableSet(spark, tables_dir)
    base = materialize(spark, marts.dashboard_base(t.jobs, t.raw_jobs), "dashboard-jobs")
    rubric = Rubric.from_frame(t.rubric_terms)
    skills = marts.skills_in_demand(t.jobs, t.raw_jobs, rubric)
    companies = marts.top_companies(base)
    return {
        "base": base,
        "browse": marts.browse_jobs(base, **facets),
        "cards": marts.job_cards(base),
        "kpis": marts.overview_kpis(base),
        "skills": skills,
        "companies": companies,
        "share": marts.share_of_leader(skills, companies),
    }


def browse_jobs(spark: SparkSession, tables_dir: str, min_score: float | None = None, role: str | None = None,
                levels: list[str] | None = None, beginner_only: bool | None = None,
                unrestricted_only: bool | None = None) -> DataFrame:
    """Active jobs by facet; a facet left out takes the dashboard's default, no levels means any level."""
    return marts.browse_jobs(TableSet(spark, tables_dir).jobs, min_score=min_score, role=role, levels=levels,
                             beginner_only=beginner_only, unrestricted_only=unrestricted_only)


BROWSE_JOBS_SQL = """
SELECT id, title, company_name, ranking_score, experience_level
FROM jobs
WHERE is_active AND ranking_score >= 45 AND lower(experience_level) IN ('junior', 'mid')
"""


FLAG_UNRESTRICTED_SQL = """
SELECT id, coalesce(lower(location) = 'remote' OR contains(lower(location), 'africa friendly')
                    OR contains(lower(location), 'worldwide') OR contains(lower(location), 'anywhere')
                    OR contains(lower(location), 'global'), false) AS unrestricted
FROM jobs
"""


def job_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return marts.job_cards(t.jobs, t.raw_jobs)


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.overview_kpis(TableSet(spark, tables_dir).jobs)


OVERVIEW_KPIS_SQL = """
SELECT count(DISTINCT company_name) AS companies,
       count(*) AS total,
       count(*) FILTER (WHERE ranking_score >= 45 AND lower(experience_level) IN ('junior', 'mid')) AS matched,
       count(*) FILTER (WHERE ranking_score >= 60) AS strong,
       count(*) FILTER (WHERE beginner_friendly) AS entry_level,
       count(*) FILTER (WHERE lower(location) = 'remote' OR contains(lower(location), 'africa friendly')
                        OR contains(lower(location), 'worldwide') OR contains(lower(location), 'anywhere')
                        OR contains(lower(location), 'global')) AS unrestricted
FROM jobs WHERE is_active
"""


def score_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return scoring.score_skills(t.jobs, t.raw_jobs, Rubric.from_frame(t.rubric_terms))


# Shared pieces of the rubric statements: each job's role and raw description.
_JOB_ROLE_CTE = """
roles AS (SELECT DISTINCT role, role_order FROM rubric_terms),
job_role AS (
  SELECT j.id, j.job_hash, j.title, j.is_active, j.created_at,
         coalesce((SELECT r.role FROM rubric_terms r
                   WHERE r.kind = 'title' AND contains(lower(j.title), r.term)
                   ORDER BY r.role_order, r.role LIMIT 1),
                  (SELECT role FROM roles ORDER BY role_order, role LIMIT 1)) AS role_type,
         coalesce(rj.description, '') AS d
  FROM jobs j LEFT JOIN raw_jobs rj ON rj.job_hash = j.job_hash
),
skill_rows AS (SELECT DISTINCT role, kind, term, points FROM rubric_terms WHERE kind IN ('priority', 'skill'))
"""

SCORE_SKILLS_SQL = "WITH " + _JOB_ROLE_CTE + """
SELECT jr.id,
       CAST(CASE WHEN jr.d = '' THEN 0
                 ELSE least(40, coalesce((SELECT sum(s.points) FROM skill_rows s
                                          WHERE s.role = jr.role_type
                                            AND contains(lower(coalesce(jr.title, '')) || ' ' || lower(jr.d), s.term)), 0))
            END AS INTEGER) AS skill_points
FROM job_role jr
"""

MATCH_JOB_SKILLS_SQL = "WITH " + _JOB_ROLE_CTE + """
SELECT DISTINCT jr.id, s.term AS skill
FROM job_role jr JOIN skill_rows s
  ON s.role = jr.role_type AND contains(lower(coalesce(jr.title, '')) || ' ' || lower(jr.d), s.term)
WHERE jr.is_active
"""

SKILLS_IN_DEMAND_SQL = "WITH " + _JOB_ROLE_CTE + """,
pairs AS (
  SELECT DISTINCT jr.id, s.term AS skill
  FROM job_role jr JOIN skill_rows s
    ON s.role = jr.role_type AND contains(lower(coalesce(jr.title, '')) || ' ' || lower(jr.d), s.term)
  WHERE jr.is_active
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, skill) AS INTEGER) AS rank, skill, count(*) AS job_count
FROM pairs GROUP BY skill
ORDER BY job_count DESC, skill
LIMIT 8
"""


def score_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_experience(TableSet(spark, tables_dir).jobs)


SCORE_EXPERIENCE_SQL = """
SELECT id,
       CASE WHEN experience_level IS NULL OR experience_level = '' THEN 25
            WHEN lower(experience_level) = 'intern' THEN 20
            WHEN lower(experience_level) = 'junior' THEN 30
            WHEN lower(experience_level) = 'mid' THEN 25
            WHEN lower(experience_level) = 'senior' THEN 10
            WHEN lower(experience_level) = 'manager' THEN 0
            ELSE 15 END AS experience_points
FROM jobs
"""


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_quality(TableSet(spark, tables_dir).jobs)


SCORE_QUALITY_SQL = """
SELECT id, CAST(least(
         (CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL
                    AND salary_min <> 0 AND salary_max <> 0 THEN 10 ELSE 0 END)
       + (CASE WHEN url IS NOT NULL AND url <> '' THEN 5 ELSE 0 END)
       + (CASE WHEN source = 'greenhouse' THEN 10 WHEN source = 'himalayas' THEN 8 ELSE 5 END)
       + (CASE WHEN is_remote THEN 5 ELSE 0 END), 30) AS INTEGER) AS quality_points
FROM jobs
"""


RANKING_SCORE_SQL = "WITH " + _JOB_ROLE_CTE + """,
skills AS (
  SELECT jr.id,
         CASE WHEN jr.d = '' THEN 0
              ELSE least(40, coalesce((SELECT sum(s.points) FROM skill_rows s
                                       WHERE s.role = jr.role_type
                                         AND contains(lower(coalesce(jr.title, '')) || ' ' || lower(jr.d), s.term)), 0))
         END AS p
  FROM job_role jr
)
SELECT j.id, CAST(sk.p
       + CASE WHEN j.experience_level IS NULL OR j.experience_level = '' THEN 25
              WHEN lower(j.experience_level) = 'intern' THEN 20
              WHEN lower(j.experience_level) = 'junior' THEN 30
              WHEN lower(j.experience_level) = 'mid' THEN 25
              WHEN lower(j.experience_level) = 'senior' THEN 10
              WHEN lower(j.experience_level) = 'manager' THEN 0
              ELSE 15 END
       + least((CASE WHEN j.salary_min IS NOT NULL AND j.salary_max IS NOT NULL
                          AND j.salary_min <> 0 AND j.salary_max <> 0 THEN 10 ELSE 0 END)
             + (CASE WHEN j.url IS NOT NULL AND j.url <> '' THEN 5 ELSE 0 END)
             + (CASE WHEN j.source = 'greenhouse' THEN 10 WHEN j.source = 'himalayas' THEN 8 ELSE 5 END)
             + (CASE WHEN j.is_remote THEN 5 ELSE 0 END), 30) AS DOUBLE) AS score
FROM jobs j JOIN skills sk ON sk.id = j.id
"""


def ranking_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return scoring.ranking_score(t.jobs, t.raw_jobs, Rubric.from_frame(t.rubric_terms))


def match_job_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return marts.match_job_skills(t.jobs, t.raw_jobs, Rubric.from_frame(t.rubric_terms))


def skills_in_demand(spark: SparkSession, tables_dir: str, role: str = "all") -> DataFrame:
    t = TableSet(spark, tables_dir)
    return marts.skills_in_demand(t.jobs, t.raw_jobs, Rubric.from_frame(t.rubric_terms), role=role)


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.top_companies(TableSet(spark, tables_dir).jobs)


TOP_COMPANIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, company_name) AS INTEGER) AS rank,
       company_name, job_count, avg_score
FROM (
  SELECT company_name, count(*) AS job_count, avg(ranking_score) AS avg_score
  FROM jobs
  WHERE is_active AND ranking_score >= 45 AND lower(experience_level) IN ('junior', 'mid')
    AND company_name IS NOT NULL AND company_name <> 'unknown'
  GROUP BY company_name
)
ORDER BY job_count DESC, company_name
LIMIT 8
"""


def share_of_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    rubric = Rubric.from_frame(t.rubric_terms)
    return marts.share_of_leader(
        marts.skills_in_demand(t.jobs, t.raw_jobs, rubric), marts.top_companies(t.jobs)
    )


SHARE_OF_LEADER_SQL = "WITH " + _JOB_ROLE_CTE + """,
pairs AS (
  SELECT DISTINCT jr.id, s.term AS skill
  FROM job_role jr JOIN skill_rows s
    ON s.role = jr.role_type AND contains(lower(coalesce(jr.title, '')) || ' ' || lower(jr.d), s.term)
  WHERE jr.is_active
),
skills AS (
  SELECT 'skills' AS panel, skill AS label, count(*) AS job_count FROM pairs GROUP BY skill
  ORDER BY job_count DESC, label LIMIT 8
),
companies AS (
  SELECT 'companies' AS panel, company_name AS label, count(*) AS job_count
  FROM jobs
  WHERE is_active AND ranking_score >= 45 AND lower(experience_level) IN ('junior', 'mid')
    AND company_name IS NOT NULL AND company_name <> 'unknown'
  GROUP BY company_name ORDER BY job_count DESC, label LIMIT 8
),
panels AS (SELECT * FROM skills UNION ALL SELECT * FROM companies)
SELECT panel,
       CAST(row_number() OVER (PARTITION BY panel ORDER BY job_count DESC, label) AS INTEGER) AS rank,
       label, job_count,
       CAST(round_even(100.0 * job_count / max(job_count) OVER (PARTITION BY panel), 0) AS INTEGER) AS share_pct
FROM panels
"""


def role_level_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return marts.role_level_matrix(t.jobs, Rubric.from_frame(t.rubric_terms))


# Role of a title: the first role by role_order with a title term in it, else the first role.
ROLE_LEVEL_MATRIX_SQL = """
WITH roles AS (SELECT DISTINCT role, role_order FROM rubric_terms),
titled AS (
  SELECT j.id, j.experience_level,
         coalesce((SELECT r.role FROM rubric_terms r
                   WHERE r.kind = 'title' AND contains(lower(j.title), r.term)
                   ORDER BY r.role_order, r.role LIMIT 1),
                  (SELECT role FROM roles ORDER BY role_order, role LIMIT 1)) AS role_type
  FROM jobs j WHERE j.is_active
)
SELECT role_type, lower(coalesce(experience_level, '')) AS level, count(*) AS n_jobs
FROM titled GROUP BY ALL
"""


WEEKLY_NEW_JOBS_TREND_SQL = "WITH " + _JOB_ROLE_CTE + """
SELECT CAST(date_trunc('week', j.created_at AT TIME ZONE 'UTC') AS DATE) AS week_start, jr.role_type,
       count(*) AS n_jobs, count(*) FILTER (WHERE j.is_active) AS n_active,
       avg(j.ranking_score) FILTER (WHERE j.ranking_score <> 0.0) AS avg_score
FROM jobs j JOIN job_role jr ON jr.id = j.id
GROUP BY ALL
"""

WEEKLY_SKILL_DEMAND_SQL = "WITH " + _JOB_ROLE_CTE + """,
pairs AS (
  SELECT DISTINCT jr.id, jr.created_at, s.term AS skill
  FROM job_role jr JOIN skill_rows s
    ON s.role = jr.role_type AND contains(lower(coalesce(jr.title, '')) || ' ' || lower(jr.d), s.term)
  WHERE jr.is_active
)
SELECT CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week_start, skill, count(*) AS job_count
FROM pairs GROUP BY ALL
"""


def weekly_new_jobs_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return marts.weekly_new_jobs_trend(t.jobs, Rubric.from_frame(t.rubric_terms))


def weekly_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return marts.weekly_skill_demand(t.jobs, t.raw_jobs, Rubric.from_frame(t.rubric_terms))


def salary_bands_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.salary_bands_by_level(TableSet(spark, tables_dir).jobs)


# -- digest -----------------------------------------------------------------

def recent_matches(spark: SparkSession, tables_dir: str, as_of: str = DIGEST_AS_OF) -> DataFrame:
    return digest.recent_matches_view(digest.recent_matches(TableSet(spark, tables_dir).jobs, as_of))


RECENT_MATCHES_SQL = """
SELECT id, title, company_name AS company, location, ranking_score AS score,
       experience_level AS experience, salary_min, salary_max, url, source, beginner_friendly
FROM jobs
WHERE is_active AND ranking_score >= 45
  AND created_at >= TIMESTAMPTZ '2026-11-29 06:00:00+00' - INTERVAL 24 HOURS
"""


def _routed(spark: SparkSession, tables_dir: str, as_of: str):
    t = TableSet(spark, tables_dir)
    audiences = digest.load_audiences(t.audiences)
    recent = digest.recent_matches(t.jobs, as_of)
    return digest.route_digests(recent, audiences), audiences


def route_digests(spark: SparkSession, tables_dir: str, as_of: str = DIGEST_AS_OF) -> DataFrame:
    routed, _ = _routed(spark, tables_dir, as_of)
    return routed.select("audience", "id")


ROUTE_DIGESTS_SQL = """
SELECT a.audience, j.id
FROM jobs j JOIN audiences a
  ON list_bool_or(list_transform(a.keywords, lambda k: contains(lower(coalesce(j.title, '')), k)))
WHERE j.is_active AND j.ranking_score >= 45
  AND j.created_at >= TIMESTAMPTZ '2026-11-29 06:00:00+00' - INTERVAL 24 HOURS
"""


def digest_top_jobs(spark: SparkSession, tables_dir: str, as_of: str = DIGEST_AS_OF) -> DataFrame:
    routed, _ = _routed(spark, tables_dir, as_of)
    return digest.digest_top_jobs(routed).select("audience", "rank", "id", "ranking_score")


DIGEST_TOP_JOBS_SQL = """
SELECT audience, rank, id, ranking_score FROM (
  SELECT a.audience, j.id, j.ranking_score,
         CAST(row_number() OVER (PARTITION BY a.audience ORDER BY j.ranking_score DESC, j.job_hash) AS INTEGER) AS rank
  FROM jobs j JOIN audiences a
    ON list_bool_or(list_transform(a.keywords, lambda k: contains(lower(coalesce(j.title, '')), k)))
  WHERE j.is_active AND j.ranking_score >= 45
    AND j.created_at >= TIMESTAMPTZ '2026-11-29 06:00:00+00' - INTERVAL 24 HOURS
) WHERE rank <= 20
"""


def render_digests(spark: SparkSession, tables_dir: str, as_of: str = DIGEST_AS_OF,
                   outbox_dir: str | None = None) -> DataFrame:
    """Writes the outbox, keyed by (digest_date, audience), and returns its rows for as_of.

    The outbox is one lasting table in the shared folder unless `outbox_dir` names another.
    """
    routed, audiences = _routed(spark, tables_dir, as_of)
    top = digest.digest_top_jobs(routed)
    outbox = digest.render_digests(routed, top, audiences, as_of)
    path = outbox_dir or f"{shared_base(spark)}/outbox"
    digest.write_outbox(outbox, path, as_of)
    return outbox


def digest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests sent, jobs listed and jobs cut, per audience and week."""
    t = TableSet(spark, tables_dir)
    return digest.digest_history(t.jobs, digest.load_audiences(t.audiences))


DIGEST_HISTORY_SQL = """
WITH matched AS (
  SELECT a.audience, CAST((j.created_at AT TIME ZONE 'UTC') - INTERVAL 6 HOURS AS DATE) + 1 AS day, count(*) AS n
  FROM jobs j JOIN audiences a
    ON list_bool_or(list_transform(a.keywords, lambda k: contains(lower(coalesce(j.title, '')), k)))
  WHERE j.is_active AND j.ranking_score >= 45 AND a.recipient_email <> ''
  GROUP BY ALL
)
SELECT audience, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS digests,
       CAST(sum(least(n, 20)) AS BIGINT) AS jobs_listed, CAST(sum(n - least(n, 20)) AS BIGINT) AS jobs_cut
FROM matched GROUP BY ALL
"""


def remote_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many jobs labelled as open to any country restrict applicants after all, per employer."""
    t = TableSet(spark, tables_dir)
    return marts.remote_label_audit(t.jobs, t.raw_jobs)
