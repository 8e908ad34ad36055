"""Structured Streaming jobs over the landing tables.

Every stream reads its source with the declared schema (no inference), keeps
its progress in a checkpoint, and writes through `foreachBatch` into a table
partitioned by batch id. A batch replayed after a failure overwrites its own
partition only, so each output row is written exactly once even across
restarts. What a stream remembers across batches lives in its state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import rules
from jobsift.sources import feeds as src
from jobsift.sources.tables import SCHEMAS, keep_repeated_json_keys, table_path, use_utc


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    keep_repeated_json_keys(spark)
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # A plain path would have to be a folder; a pattern also finds a table that is one file, in any store.
    path = table_path(tables_dir, name)
    return r.parquet(f"{path[:-1]}[{path[-1]}]")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition batch_id=N, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    q = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def with_read_times(rows: DataFrame, key: str, counted: Column, *aggregates: Column) -> DataFrame:
    """Per `key`, `aggregates` and the batch times at which a row that is `counted` was first and last read.

    The state store keeps them across batches and restarts, without a time limit. All rows of a
    batch share one time, which the checkpoint records, so a replayed batch sees the same times.
    """
    at = F.when(counted, F.col("read_at"))
    return rows.withColumn("read_at", F.current_timestamp()).groupBy(key).agg(*aggregates, F.min(at).alias("first_read"), F.max(at).alias("last_read"))


def new_in_batch() -> Column:
    """Whether a row of `with_read_times` first appeared in the batch at hand."""
    return F.col("first_read") == F.col("last_read")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed batch partitions of a stream's output table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


# -- board payloads ---------------------------------------------------------------

SCAN_SCHEMA = "response_id bigint, run_id string, source string, board string, page int, pos int, job_json string"
QUARANTINE_SCHEMA = "response_id bigint, run_id string, source string, board string, page int, reason string"


def scan_board_payloads_stream(spark: SparkSession, pages_dir: str, out_dir: str) -> None:
    """Emit one row per job element as landed responses arrive; quarantine unparsable bodies."""
    pages = read_stream(spark, pages_dir, "feed_pages")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(src.scan_board_payloads(batch), f"{out_dir}/elements", batch_id)
        write_batch(src.quarantine_responses(batch), f"{out_dir}/quarantine", batch_id)

    run_to_completion(pages, handle, f"{out_dir}/_checkpoint")


# -- sightings per day ----------------------------------------------------------------

COUNT_SCHEMA = "scrape_date date, source string, n bigint"


def sightings_per_day_stream(spark: SparkSession, postings_dir: str, out_dir: str) -> None:
    """Running count of distinct sightings per scrape day and source.

    Re-delivered copies are removed by the stream's de-duplication state on
    arrival_id (no watermark: a copy may land any time later, and no row is
    ever too late). Each batch appends its new distinct rows' counts per day,
    so a late row adds to its own scrape day.
    """
    s = read_stream(spark, postings_dir, "postings").select("arrival_id", "source", "scraped_at")
    fresh = s.dropDuplicates(["arrival_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.to_date("scraped_at").alias("scrape_date"), "source").agg(
            F.count(F.lit(1)).alias("n")
        )
        write_batch(counts, f"{out_dir}/partial_counts", batch_id)

    run_to_completion(fresh, handle, f"{out_dir}/_checkpoint")


def sightings_per_day(spark: SparkSession, out_dir: str) -> DataFrame:
    partial = read_batches(spark, f"{out_dir}/partial_counts", COUNT_SCHEMA + ", batch_id int")
    return partial.groupBy("scrape_date", "source").agg(F.sum("n").cast("bigint").alias("n"))


# -- first sightings -------------------------------------------------------------------

FIRST_SCHEMA = "job_hash string, arrival_id bigint, source string, landed_at timestamp"


def first_sightings_stream(spark: SparkSession, postings_dir: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Emit each job hash once, from the first loadable sighting that lands.

    The state store remembers every hash; a batch writes only those that are new in it.
    """
    s = read_stream(spark, postings_dir, "postings", max_files_per_trigger)
    valid = s.filter(rules.invalid_reason("title", "company", "url", "salary_raw").isNull())
    valid = valid.select(rules.job_hash("title", "company", "url").alias("job_hash"), "arrival_id", "source", "landed_at")
    hashes = with_read_times(valid, "job_hash", F.lit(True), F.min(F.struct("arrival_id", "source", "landed_at")).alias("first"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(new_in_batch()).select("job_hash", "first.*"), f"{out_dir}/first_sightings", batch_id)

    run_to_completion(hashes, handle, f"{out_dir}/_checkpoint", "update")


def first_sightings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/first_sightings", FIRST_SCHEMA + ", batch_id int").drop("batch_id")
