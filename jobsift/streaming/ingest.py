"""Landed postings as a stream through load, clean and score.

The state store remembers, per job hash, when it was first and last read. A hash
whose two times are equal is new in this batch. Only these narrow keys pass through the
state; payloads are then fetched from the landed files that hold a new job. The stored
raw_jobs table flows into the first batch beside the postings, so its hashes are known too.
No batch reads what an earlier one wrote. A batch that is replayed after a
stop gets the same times and state again, and replaces its own output.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.rubric import Rubric
from jobsift.operators import merge
from jobsift.sources.tables import JOBS, POSTINGS, TableSet, conform, materialize
from jobsift.streaming.streams import new_in_batch, read_stream, run_to_completion, with_read_times, write_batch


def sighted_hashes(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Per job hash: its first sighting and file, and whether it was stored before. A sighting that can't be loaded has a key of its own."""
    postings = merge.checked_sightings(read_stream(spark, tables_dir, "postings", max_files_per_trigger).select("*", "_metadata.file_path"))
    key = F.coalesce("job_hash", F.concat(F.lit("arrival "), F.col("arrival_id").cast("string"))).alias("key")
    postings = postings.select(key, "arrival_id", "source", "reason", "landed_at", "file_path", F.lit(False).alias("stored"))
    stored = read_stream(spark, tables_dir, "raw_jobs").select(F.col("job_hash").alias("key"), F.lit(True).alias("stored"))
    return with_read_times(
        postings.unionByName(stored, allowMissingColumns=True), "key", ~F.col("stored"),
        F.min(F.when(~F.col("stored"), F.struct("arrival_id", "source", "reason", "file_path"))).alias("first"),
        F.max("landed_at").alias("landed_at"), F.max("stored").alias("stored"),
    ).select("key", "first.*", "landed_at", "stored", "first_read", "last_read")


def landed_files(spark: SparkSession, new: DataFrame) -> DataFrame:
    """The postings in the files of one batch that hold the first sighting of a job in `new`."""
    files = [unquote(row.file_path) for row in new.select("file_path").distinct().collect()]
    return spark.read.schema(POSTINGS).parquet(*files) if files else spark.createDataFrame([], POSTINGS)


def ingest_batch(spark: SparkSession, t: TableSet, rubric: Rubric, sighted: DataFrame, batch_id: int, out: str) -> None:
    """Write one batch's new raw_jobs and jobs, and its quarantine and counters.

    A stored job is judged again the first time it is sighted; those still pending, and stored
    jobs without a score, are taken up by the first batch, which also carries over the jobs table.
    """
    sighted = materialize(spark, sighted.filter(F.col("arrival_id").isNotNull()), "sighted")
    run_at = sighted.agg(F.date_format(F.max("landed_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    if run_at is None and batch_id:
        return
    fresh = sighted.filter(new_in_batch()).withColumnRenamed("key", "job_hash")
    write_batch(fresh.filter("reason is not null").select("arrival_id", "source", "reason"), f"{out}/quarantine", batch_id)
    outcome = F.when(F.col("reason").isNotNull(), "skipped").when(new_in_batch() & ~F.col("stored"), "inserted").otherwise("updated")
    write_batch(sighted.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n")), f"{out}/counters", batch_id)

    new = fresh.filter("reason is null and not stored")
    stored = t.raw_jobs if batch_id == 0 else t.raw_jobs.filter("is_processed")
    max_id, max_job = t.raw_jobs.agg(F.max("id")).first()[0] or 0, t.jobs.agg(F.max("id")).first()[0] or 0
    # Arrival ids and stored ids are unique, so ids that are offsets of them need no look at earlier batches.
    added = merge.new_payloads(new, landed_files(spark, new), t.raw_jobs, max_id=max_id, base=0)
    write_batch(added.withColumns({"scraped_at": merge.ts_literal(run_at or "1970-01-01"), "is_processed": F.lit(True)}), f"{out}/raw_jobs", batch_id)
    added = spark.read.parquet(f"{out}/raw_jobs/batch_id={batch_id}").withColumn("is_processed", F.lit(False))

    pending = merge.refreshed(stored, fresh.filter("stored"), run_at or "1970-01-01").filter("not is_processed").unionByName(added)
    jobs = materialize(spark, merge.clean_jobs(pending, t.jobs, run_at or "1970-01-01", max_id=max_job, base=0), "new-jobs")
    if batch_id == 0:
        jobs, pending = conform(t.jobs, JOBS).unionByName(jobs), t.raw_jobs.unionByName(added)
    write_batch(merge.score_pending_jobs(jobs, pending, rubric, run_at or "1970-01-01"), f"{out}/jobs", batch_id)


def ingest_stream(spark: SparkSession, tables_dir: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all postings that have landed, and return the jobs table as it is then.

    Run again with the same `out`, it goes on with the files that landed since.
    """
    t = TableSet(spark, tables_dir)
    rubric = Rubric.from_frame(t.rubric_terms)
    run_to_completion(sighted_hashes(spark, tables_dir, max_files_per_trigger), lambda batch, n: ingest_batch(spark, t, rubric, batch, n, out), f"{out}/_checkpoint", "update")
    return spark.read.schema(JOBS).parquet(f"{out}/jobs").select(*JOBS.fieldNames())
