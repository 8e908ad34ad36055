"""Streaming jobs run to completion over what has landed, returning their result.

Each run uses a fresh output folder with its own checkpoint; pass `out_dir`
to resume an earlier run from its checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.sources.tables import shared_dir
from jobsift.streaming import alerts, streams


def scan_board_payloads_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or shared_dir(spark, "scan-stream")
    streams.scan_board_payloads_stream(spark, tables_dir, out)
    return streams.read_batches(spark, f"{out}/elements", streams.SCAN_SCHEMA + ", batch_id int").drop("batch_id")


def sightings_per_day_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or shared_dir(spark, "sightings-stream")
    streams.sightings_per_day_stream(spark, tables_dir, out)
    return streams.sightings_per_day(spark, out)


def first_sightings_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    out = out_dir or shared_dir(spark, "first-sightings-stream")
    streams.first_sightings_stream(spark, tables_dir, out, max_files_per_trigger)
    return streams.first_sightings(spark, out)


def job_alerts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    return alerts.job_alerts(spark, tables_dir, out_dir or shared_dir(spark, "job-alerts"), max_files_per_trigger)
