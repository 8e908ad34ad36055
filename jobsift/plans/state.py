"""Stateful daily steps over stored tables: load, clean, mark, score.

Each job reads the current table versions from `tables_dir`, writes its
result as a new version in a fresh run folder (never over what it reads),
writes side outputs there (quarantined sightings, counters), and returns the
new version as read back from storage. The run time is an explicit argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.rubric import Rubric
from jobsift.operators import closings, history, merge
from jobsift.sources import tables
from jobsift.sources.tables import TableSet, read_version, shared_dir, write_version

# Scheduled time of the daily run the bundled tables describe (UTC).
RUN_AT = "2027-01-06 06:00:00"


def load_postings(spark: SparkSession, postings: DataFrame, raw_jobs: DataFrame, run_at: str, run_dir: str) -> dict[str, DataFrame]:
    """Upsert the sightings into raw_jobs; writes the new version, quarantine and counters."""
    checked = tables.materialize(spark, merge.checked_keys(postings, "arrival_id", None, "source"), "checked-sightings")
    merged = merge.upsert_raw_jobs(postings, raw_jobs, run_at, checked=checked)
    path = write_version(merged, f"{run_dir}/raw_jobs", "1", tables.RAW_JOBS_PARTITIONS)
    checked.filter(F.col("reason").isNotNull()).select("arrival_id", "source", "reason").write.mode("overwrite").parquet(
        f"{run_dir}/quarantine/sightings"
    )
    merge.run_counters(checked, raw_jobs).write.mode("overwrite").parquet(f"{run_dir}/counters/load")
    return {"raw_jobs": read_version(spark, path, "raw_jobs"), "counters": spark.read.parquet(f"{run_dir}/counters/load")}


def upsert_raw_jobs(spark: SparkSession, tables_dir: str, run_at: str = RUN_AT) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return load_postings(spark, t.postings, t.raw_jobs, run_at, shared_dir(spark, "load"))["raw_jobs"]


def run_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of loading the landed sightings into the stored raw_jobs."""
    t = TableSet(spark, tables_dir)
    return merge.run_counters(merge.checked_keys(t.postings), t.raw_jobs)


def unseen_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return merge.unseen_jobs(t.raw_jobs, t.jobs)


def clean_step(spark: SparkSession, raw_jobs: DataFrame, jobs: DataFrame, run_at: str, run_dir: str) -> dict[str, DataFrame]:
    """Append the unseen accepted pending rows to jobs and mark raw rows processed."""
    outcomes = merge.pending_outcomes(raw_jobs, jobs).select("id", "outcome")
    merge.clean_counters(outcomes).write.mode("overwrite").parquet(f"{run_dir}/counters/clean")
    appended = merge.clean_jobs(raw_jobs, jobs, run_at)
    jobs_path = write_version(tables.conform(jobs, tables.JOBS).unionByName(appended), f"{run_dir}/jobs", "1")
    raw_path = write_version(merge.mark_processed(raw_jobs), f"{run_dir}/raw_jobs_marked", "1", tables.RAW_JOBS_PARTITIONS)
    return {
        "jobs": read_version(spark, jobs_path, "jobs"),
        "raw_jobs": read_version(spark, raw_path, "raw_jobs"),
        "counters": spark.read.parquet(f"{run_dir}/counters/clean"),
    }


def clean_jobs(spark: SparkSession, tables_dir: str, run_at: str = RUN_AT) -> DataFrame:
    """jobs after the cleaning step: stored rows plus the newly accepted ones."""
    t = TableSet(spark, tables_dir)
    return clean_step(spark, t.raw_jobs, t.jobs, run_at, shared_dir(spark, "clean"))["jobs"]


def mark_processed(spark: SparkSession, tables_dir: str, run_at: str = RUN_AT) -> DataFrame:
    """raw_jobs after the cleaning step has marked its pending rows."""
    t = TableSet(spark, tables_dir)
    return clean_step(spark, t.raw_jobs, t.jobs, run_at, shared_dir(spark, "clean"))["raw_jobs"]


def score_step(spark: SparkSession, jobs: DataFrame, raw_jobs: DataFrame, rubric: Rubric, run_at: str, run_dir: str) -> dict[str, DataFrame]:
    merge.score_counters(jobs).write.mode("overwrite").parquet(f"{run_dir}/counters/score")
    path = write_version(merge.score_pending_jobs(jobs, raw_jobs, rubric, run_at), f"{run_dir}/jobs_scored", "1")
    return {"jobs": read_version(spark, path, "jobs"), "counters": spark.read.parquet(f"{run_dir}/counters/score")}


def score_pending_jobs(spark: SparkSession, tables_dir: str, run_at: str = RUN_AT) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return score_step(spark, t.jobs, t.raw_jobs, Rubric.from_frame(t.rubric_terms), run_at, shared_dir(spark, "score"))["jobs"]


def job_tables_io(spark: SparkSession, tables_dir: str, database: str = "jobsift") -> DataFrame:
    """Save raw_jobs and jobs as tables of `database` with their fixed schemas and defaults, and read jobs back.

    `spark.table("jobsift.jobs")` can then take the place of the frame read from a folder in every
    operator; those that join the two tables do so without a shuffle.
    """
    t = TableSet(spark, tables_dir)
    frames = {"raw_jobs": tables.conform(t.raw_jobs, tables.RAW_JOBS, tables.RAW_JOBS_DEFAULTS), "jobs": tables.conform(t.jobs, tables.JOBS, tables.JOBS_DEFAULTS)}
    tables.save_bucketed(spark, frames, shared_dir(spark, "tables"), database)
    return spark.table(f"{database}.jobs")


def retire_closed_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark jobs that their board no longer lists as inactive, in a new version of `jobs`."""
    t = TableSet(spark, tables_dir)
    run_dir = shared_dir(spark, "retire")
    listings = tables.materialize(spark, closings.board_listings(t.feed_pages), "board-listings")
    checked = tables.materialize(spark, closings.closed_jobs(t.jobs, listings), "closed-jobs")
    write_version(tables.conform(checked, tables.JOBS), f"{run_dir}/jobs", "1")
    return checked.select("id", "is_active", "last_listed_at", "closed_at")


def rebuild_jobs(spark: SparkSession, tables_dir: str, run_at: str = RUN_AT) -> DataFrame:
    """The jobs table built anew from raw_jobs by today's rules and rubric, as a new version; the stored one stays as it is."""
    t = TableSet(spark, tables_dir)
    rebuilt = merge.rebuild_jobs(t.raw_jobs, t.jobs, Rubric.from_frame(t.rubric_terms), run_at)
    return read_version(spark, write_version(rebuilt, f"{shared_dir(spark, 'rebuild')}/jobs", "1"), "jobs")


def posting_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Every version of each posting's content.

    With a `history_dir` that holds an earlier history, sightings that it lacks are added to it,
    however late they landed.
    """
    t = TableSet(spark, tables_dir)
    root = history_dir or shared_dir(spark, "posting-history")
    members = history.history_members(t.postings, t.raw_jobs)
    known = tables.if_written(lambda: spark.read.parquet(f"{root}/members"))
    if known is not None:
        same = known.select(*[F.col(c).alias(f"_{c}") for c in ("job_hash", "arrival_id")])
        members = members.join(same, (F.col("job_hash") == F.col("_job_hash")) & F.col("arrival_id").eqNullSafe(F.col("_arrival_id")), "left_anti")
    members = tables.materialize(spark, members, "new-members")
    contents = members.select("content_hash", "content").dropDuplicates(["content_hash"])
    old = tables.if_written(lambda: spark.read.parquet(f"{root}/contents"))
    contents = contents.join(old, "content_hash", "left_anti") if old is not None else contents
    contents.write.mode("append").parquet(f"{root}/contents")
    members.drop("content").write.mode("append").parquet(f"{root}/members")
    versions = history.posting_history(spark.read.parquet(f"{root}/members"), spark.read.parquet(f"{root}/contents").dropDuplicates(["content_hash"]))
    return tables.materialize(spark, versions, "posting-history")
