"""Alerts about new matching jobs as soon as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import DEFAULT, Settings
from jobsift.functions import rules
from jobsift.functions.rubric import Rubric
from jobsift.functions.salary import parse_salary
from jobsift.operators.digest import Audience, audiences_of, load_audiences
from jobsift.operators.scoring import total_score
from jobsift.sources.tables import TableSet, broadcast_if_small, materialize
from jobsift.streaming.ingest import landed_files, sighted_hashes
from jobsift.streaming.streams import new_in_batch, read_batches, run_to_completion, write_batch

ALERTS = "audience string, job_hash string, recipient_email string, arrival_id bigint, title string, url string, score double"


def alerts(postings: DataFrame, rubric: Rubric, audiences: tuple[Audience, ...], settings: Settings = DEFAULT) -> DataFrame:
    """One row per audience with a recipient and posting that is open to it, scores enough and names one of its keywords."""
    reached = {a.audience: a.recipient_email for a in audiences if a.recipient_email}
    if not reached:
        return postings.sparkSession.createDataFrame([], ALERTS)
    judged = postings.filter(rules.location_eligible("location", settings)).withColumns(
        {"salary": parse_salary("salary_raw", settings), "experience_level": rules.seniority("title", settings), "is_remote": F.lit(True)}
    )
    scored = judged.select("*", "salary.salary_min", "salary.salary_max").withColumn("score", total_score(rubric, settings, "description"))
    names = audiences_of(F.col("title"), tuple(a for a in audiences if a.audience in reached))
    sent = scored.filter(F.col("score") >= settings.digest.min_score).withColumn("audience", F.explode(names))
    email = F.create_map(*[F.lit(x) for pair in reached.items() for x in pair])[F.col("audience")]
    return sent.select("audience", "job_hash", email.alias("recipient_email"), "arrival_id", "title", "url", "score")


def job_alerts(spark: SparkSession, tables_dir: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Write alerts for all jobs that have landed and are not in raw_jobs, and return the whole outbox.

    A job is judged by its first loadable sighting and never again: the stream's state remembers its hash. Run again
    with the same `out`, the stream goes on with what landed since.
    """
    t = TableSet(spark, tables_dir)
    rubric, audiences = Rubric.from_frame(t.rubric_terms), load_audiences(t.audiences)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(new_in_batch() & F.col("reason").isNull() & ~F.col("stored"))
        new = materialize(spark, new.select(F.col("key").alias("job_hash"), "arrival_id", "file_path"), "new-jobs")
        postings = landed_files(spark, new).join(broadcast_if_small(new.drop("file_path")), "arrival_id").dropDuplicates(["arrival_id"])
        write_batch(alerts(postings, rubric, audiences), f"{out}/outbox", batch_id)

    run_to_completion(sighted_hashes(spark, tables_dir, max_files_per_trigger), handle, f"{out}/_checkpoint", "update")
    return read_batches(spark, f"{out}/outbox", ALERTS + ", batch_id int").drop("batch_id")
