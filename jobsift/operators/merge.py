"""Incremental state: load sightings into `raw_jobs`, clean pending rows into
`jobs`, mark them processed and score new jobs.

Parquet has no MERGE, so every merge is a pure function from the current
table version (plus new input) to the next version; the caller writes that
version beside the one it read. Shuffles are kept to narrow columns where the
semantics allow:

* the first payload per new hash is chosen on narrow columns and then fetched,
  so no other payload is shuffled, not even to drop copies delivered again;
* only the sighted hashes (one narrow column) meet `raw_jobs` to refresh it;
* scoring joins the raw description only for the jobs still unscored.

New ids are derived, not counted: the table's largest id plus the offset of
a unique per-row key (first arrival_id, or raw row id) from its batch minimum.
That is unique, larger than every stored id, deterministic under task retries,
and needs no global row numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.config import DEFAULT, Settings
from jobsift.functions import rules
from jobsift.functions.html import html_text
from jobsift.functions.rubric import Rubric
from jobsift.functions.salary import parse_salary
from jobsift.operators.digest import ts_literal
from jobsift.operators.scoring import total_score, with_raw_description
from jobsift.sources.tables import JOBS, RAW_JOBS, broadcast_if_small, conform, materialize

PAYLOAD = ["source", "title", "company", "location", "salary_raw", "skills_raw", "description", "url", "posted_at"]


def _scalar(df: DataFrame, expr: Column):
    """One aggregate value, computed as its own small job."""
    return df.agg(expr.alias("v")).first()["v"]


def checked_sightings(sightings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sightings with `reason` (null when loadable) and `job_hash` (loadable rows only)."""
    reason = rules.invalid_reason("title", "company", "url", "salary_raw", settings)
    return sightings.withColumn("reason", reason).withColumn(
        "job_hash", F.when(F.col("reason").isNull(), rules.job_hash("title", "company", "url"))
    )


def checked_keys(sightings: DataFrame, order_key: str = "arrival_id", id_key: str | None = None, *more: str, settings: Settings = DEFAULT) -> DataFrame:
    """The keys of `sightings`, `reason` and `job_hash`, each sighting once: all that a load decides on."""
    keys = dict.fromkeys([order_key, id_key or order_key, *more])
    return checked_sightings(sightings, settings).select(*keys, "reason", "job_hash").dropDuplicates([id_key or order_key])


def refreshed(stored: DataFrame, checked: DataFrame, run_at: str) -> DataFrame:
    """Stored rows; those whose hash was sighted again get scraped_at = run_at and are reopened.

    Sighted hashes are usually far fewer than stored rows: they are broadcast when
    their count allows, so that the stored rows are not shuffled.
    """
    seen = checked.filter(F.col("reason").isNull()).select("job_hash").distinct().withColumn("_seen", F.lit(True))
    return stored.join(broadcast_if_small(seen), "job_hash", "left").select(
        *[F.col(c) for c in stored.columns if c not in ("scraped_at", "is_processed")],
        F.when(F.col("_seen"), ts_literal(run_at)).otherwise(F.col("scraped_at")).alias("scraped_at"),
        F.when(F.col("_seen"), F.lit(False)).otherwise(F.col("is_processed")).alias("is_processed"),
    )


def new_payloads(
    checked: DataFrame,
    sightings: DataFrame,
    stored: DataFrame,
    order_key: str = "arrival_id",
    id_key: str | None = None,
    settings: Settings = DEFAULT,
    max_id: int | None = None,
    base: int | None = None,
) -> DataFrame:
    """id, job_hash and payload of each loadable hash that `stored` lacks, from its first sighting.

    `checked` holds the keys, `reason` and `job_hash` of the sightings. The first sighting of a
    hash, by `order_key`, is chosen on these narrow columns alone. Payloads are then fetched for
    the chosen sightings, so no other payload moves, not even to drop copies delivered again.
    `id_key` is a unique non-negative bigint per sighting (`order_key` if not given), which new ids
    are derived from. A caller that tracks the largest stored id and the smallest key passes
    them as `max_id` and `base`; otherwise each is computed with one small job.
    """
    first = F.min(F.struct(F.col(order_key).alias("_order"), F.col(id_key or order_key).alias("_id"))).alias("f")
    firsts = checked.filter(F.col("reason").isNull()).groupBy("job_hash").agg(first)
    firsts = firsts.join(stored.select("job_hash").hint("merge"), "job_hash", "left_anti").select("job_hash", "f._order", "f._id")
    firsts = materialize(checked.sparkSession, firsts, "first-sightings")
    if max_id is None:
        max_id = _scalar(stored, F.max("id")) or 0
    if base is None:
        base = _scalar(firsts, F.min("_id")) or 0
    sightings = sightings.select(F.col(order_key).alias("_order"), *[c for c in PAYLOAD if c != "location"], rules.load_location("location", settings).alias("location"))
    chosen = sightings.join(broadcast_if_small(firsts), "_order").dropDuplicates(["job_hash"])
    return chosen.select((F.lit(max_id + 1 - base) + F.col("_id")).cast("bigint").alias("id"), "job_hash", *PAYLOAD)


def upsert_raw_jobs(
    sightings: DataFrame,
    raw_jobs: DataFrame,
    run_at: str,
    order_key: str = "arrival_id",
    id_key: str | None = None,
    settings: Settings = DEFAULT,
    max_id: int | None = None,
    base: int | None = None,
    checked: DataFrame | None = None,
) -> DataFrame:
    """raw_jobs after loading `sightings` (rows that repeat an `order_key` are copies).

    New hashes get their first loadable payload (smallest `order_key`); stored
    hashes that were seen again keep id and payload and only get
    scraped_at = run_at and is_processed = false; the rest is unchanged.
    `checked` is `checked_keys` of the sightings, if the caller has written it
    already; see `new_payloads` for the other arguments.
    """
    if checked is None:
        checked = checked_keys(sightings, order_key, id_key, settings=settings)
    new = new_payloads(checked, sightings, raw_jobs, order_key, id_key, settings, max_id, base)
    new = new.withColumns({"scraped_at": ts_literal(run_at), "is_processed": F.lit(False)})
    return conform(refreshed(raw_jobs, checked, run_at), RAW_JOBS).unionByName(conform(new, RAW_JOBS))


def run_counters(checked: DataFrame, raw_jobs: DataFrame, stage: str = "load", by: str | None = None) -> DataFrame:
    """(stage, outcome, n) for inserted, updated and skipped, each present even at 0.

    A loadable sighting inserts when its hash is new and it is the hash's first
    sighting; every other loadable sighting updates. So one aggregate per hash
    (invalid sightings form the null-hash group) and one join with the stored
    hashes give all three counts from a single pass over the sightings.

    With `by`, a column of `checked`, its values are loads that follow each other in
    ascending order: each has its own counts, and inserts what those before it did not.
    """
    loads = [by] if by else []
    per_hash = checked.groupBy("job_hash", *loads).agg(F.count(F.lit(1)).alias("n"))
    first = F.row_number().over(Window.partitionBy("job_hash").orderBy(by)) == 1 if by else F.lit(True)
    per_hash = per_hash.withColumn("_first", first)
    known = raw_jobs.select("job_hash").withColumn("_known", F.lit(True))
    h = per_hash.join(known, "job_hash", "left")
    valid = F.col("job_hash").isNotNull()
    new_hash = valid & F.col("_known").isNull() & F.col("_first")
    totals = h.groupBy(*loads).agg(
        F.coalesce(F.sum(F.when(new_hash, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce(F.sum(F.when(valid, F.col("n") - F.when(new_hash, 1).otherwise(0))), F.lit(0)).cast("bigint").alias("updated"),
        F.coalesce(F.sum(F.when(~valid, F.col("n"))), F.lit(0)).cast("bigint").alias("skipped"),
    )
    return totals.select(
        F.lit(stage).alias("stage"),
        F.explode(F.array(
            F.struct(F.lit("inserted").alias("outcome"), F.col("inserted").alias("n")),
            F.struct(F.lit("updated").alias("outcome"), F.col("updated").alias("n")),
            F.struct(F.lit("skipped").alias("outcome"), F.col("skipped").alias("n")),
        )).alias("o"),
        *loads,
    ).select("stage", "o.outcome", "o.n", *loads)


# -- cleaning -----------------------------------------------------------------

def pending_outcomes(raw_jobs: DataFrame, jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per pending raw row: 'rejected' by location, 'exists' in jobs, or 'appended'."""
    pending = raw_jobs.filter(~F.col("is_processed"))
    eligible = rules.location_eligible("location", settings)
    # Merged, not broadcast: a scan of one column is taken for far smaller than its hashes are, and a broadcast passes the driver.
    known = jobs.select("job_hash").distinct().withColumn("_known", F.lit(True)).hint("merge")
    p = pending.withColumn("_eligible", eligible).join(known, "job_hash", "left")
    return p.withColumn(
        "outcome",
        F.when(~F.col("_eligible"), F.lit("rejected")).when(F.col("_known"), F.lit("exists")).otherwise(F.lit("appended")),
    ).drop("_eligible", "_known")


def unseen_jobs(raw_jobs: DataFrame, jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Pending, location-eligible raw rows whose hash is not yet in jobs."""
    pending = raw_jobs.filter(~F.col("is_processed") & rules.location_eligible("location", settings))
    return pending.join(jobs.select("job_hash"), "job_hash", "left_anti").select("id", "job_hash")


def enrich(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Salary, cleaned text, seniority and beginner flag for raw rows."""
    return (
        raw.withColumn("_salary", parse_salary("salary_raw", settings))
        .withColumn("_text", html_text("description"))
        .withColumn("experience_level", rules.seniority("title", settings))
        .withColumn("beginner_friendly", rules.beginner_friendly("title", F.col("_text"), settings))
    )


def clean_jobs(raw_jobs: DataFrame, jobs: DataFrame, run_at: str | Column, settings: Settings = DEFAULT,
               max_id: int | None = None, base: int | None = None, outcomes: DataFrame | None = None) -> DataFrame:
    """The unseen accepted pending rows as new jobs rows (score 0.0, active, remote).

    New ids are max_id + 1 + (raw row id - base); pass both when known. `run_at` may be a column of `raw_jobs`.
    `outcomes` is `pending_outcomes` of the two tables, if the caller has written it already.
    """
    at = ts_literal(run_at)
    if outcomes is None:
        outcomes = pending_outcomes(raw_jobs, jobs, settings)
    appended = outcomes.filter(F.col("outcome") == "appended")
    e = enrich(appended, settings)
    if max_id is None:
        max_id = _scalar(jobs, F.max("id")) or 0
    if base is None:
        base = _scalar(appended, F.min("id"))
    new_id = F.lit(max_id + 1) + F.col("id") - F.lit(base if base is not None else 0)
    return job_rows(e, settings, id=new_id, ranking_score=F.lit(0.0), is_active=F.lit(True), created_at=at, updated_at=at)


def job_rows(enriched: DataFrame, settings: Settings, **given: Column) -> DataFrame:
    """Jobs rows from enriched raw rows; `given` are the columns that don't follow from the raw row."""
    return conform(
        enriched.select(
            *[value.alias(name) for name, value in given.items()],
            "job_hash",
            F.col("id").alias("raw_job_id"),
            "title",
            F.col("company").alias("company_name"),
            F.substring("location", 1, settings.load.max_job_location).alias("location"),
            F.lit(True).alias("is_remote"),
            "source", "url", "_salary.*", "experience_level", "beginner_friendly", "posted_at", "scraped_at",
        ),
        JOBS,
    )


def rebuild_jobs(raw_jobs: DataFrame, jobs: DataFrame, rubric: Rubric, run_at: str, settings: Settings = DEFAULT) -> DataFrame:
    """All eligible raw rows as scored jobs, whatever `jobs` says of them; known ones keep id, state and creation time.

    No rule can fail on a row: numbers and dates are tried, and any text can be read as HTML.
    """
    kept = jobs.select("job_hash", F.col("id").alias("_id"), F.col("is_active").alias("_active"), F.col("created_at").alias("_created"))
    eligible = raw_jobs.filter(rules.location_eligible("location", settings)).join(kept, "job_hash", "left")
    e = enrich(eligible, settings).select("*", "_salary.salary_min", "_salary.salary_max").withColumn("is_remote", F.lit(True))
    e = e.withColumn("_score", total_score(rubric, settings, "description"))
    at, max_id = ts_literal(run_at), _scalar(jobs, F.max("id")) or 0
    return job_rows(
        e.drop("salary_min", "salary_max"), settings, id=F.coalesce("_id", F.lit(max_id + 1) + F.col("id")), ranking_score=F.col("_score"),
        is_active=F.coalesce("_active", F.lit(True)), created_at=F.coalesce("_created", at), updated_at=at,
    )


def mark_processed(raw_jobs: DataFrame) -> DataFrame:
    """raw_jobs after cleaning: every pending row is processed.

    Each pending row ends with an outcome (rejected, already in jobs, or
    appended) and all three mark it processed. A rule cannot fail on one row in
    Spark (a failure fails the task, which is retried), so no row stays pending.
    """
    return raw_jobs.withColumn("is_processed", F.lit(True))


def clean_counters(outcomes: DataFrame) -> DataFrame:
    """(stage 'clean', outcome, n), zeros included; accepted includes jobs already present.

    A rule that fails ends the whole step, so a finished step has no errors.
    """
    o = outcomes.select(
        F.when(F.col("outcome") == "rejected", F.lit("rejected")).otherwise(F.lit("accepted")).alias("outcome")
    )
    n = o.agg(
        F.count_if(F.col("outcome") == "accepted").alias("accepted"), F.count_if(F.col("outcome") == "rejected").alias("rejected")
    )
    return n.select(
        F.lit("clean").alias("stage"),
        F.explode(F.array(
            F.struct(F.lit("accepted").alias("outcome"), F.col("accepted").alias("n")),
            F.struct(F.lit("rejected").alias("outcome"), F.col("rejected").alias("n")),
            F.struct(F.lit("errors").alias("outcome"), F.lit(0).cast("bigint").alias("n")),
        )).alias("o"),
    ).select("stage", "o.outcome", "o.n")


# -- scoring ------------------------------------------------------------------

def score_pending_jobs(jobs: DataFrame, raw_jobs: DataFrame, rubric: Rubric, run_at: str | Column, settings: Settings = DEFAULT) -> DataFrame:
    """Jobs with ranking_score exactly 0.0 scored and stamped with `run_at`, which may be a column of `jobs`; all other rows untouched."""
    at = ts_literal(run_at)
    pending = jobs.filter(F.col("ranking_score") == F.lit(0.0))
    done = jobs.filter(~(F.col("ranking_score") == F.lit(0.0)) | F.col("ranking_score").isNull())
    # Only the raw rows of unscored jobs are needed: filter the raw table against
    # their (broadcast, when small) hashes before the join.
    wanted = broadcast_if_small(pending.select("job_hash").distinct())
    raw_needed = raw_jobs.select("job_hash", "description").join(wanted, "job_hash", "left_semi")
    scored = with_raw_description(pending, raw_needed).select(
        *[c for c in jobs.columns if c not in ("ranking_score", "updated_at")],
        total_score(rubric, settings).alias("ranking_score"),
        at.alias("updated_at"),
    )
    return conform(done, JOBS).unionByName(conform(scored, JOBS))


def score_counters(jobs_before: DataFrame) -> DataFrame:
    n = jobs_before.filter(F.col("ranking_score") == F.lit(0.0)).agg(F.count(F.lit(1)).alias("n"))
    return n.select(
        F.lit("score").alias("stage"),
        F.explode(F.array(
            F.struct(F.lit("scored").alias("outcome"), F.col("n").alias("n")),
            F.struct(F.lit("errors").alias("outcome"), F.lit(0).cast("bigint").alias("n")),
        )).alias("o"),
    ).select("stage", "o.outcome", "o.n")
