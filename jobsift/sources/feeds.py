"""Landed board responses: from one row per HTTP response to one row per job.

Bodies are read as text with a declared schema and parsed JSON-side in the
JVM. `parsed_body` alone decides whether a body is valid JSON and what its job
array is; every feed job goes by it. Elements come in two forms:

* `scan_board_payloads` returns each job element as canonical JSON text via
  VARIANT, so null, string and number elements keep their JSON form;
* the feed normalisers read the elements of the same bodies as their original
  text, which keeps the key order (category maps are joined in document order).

A body that is null, not JSON, or has no job array gives no job rows and is
reported by `quarantine_responses` with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feeds whose list body is a bare array rather than {"jobs": [...]}.
BARE_ARRAY_SOURCES = ("wfhng",)


def daily_lists(feed_pages: DataFrame, ok_only: bool = True) -> DataFrame:
    df = feed_pages.filter((F.col("task") == "daily") & (F.col("kind") == "list"))
    return df.filter(F.col("status") == 200) if ok_only else df


def parsed_body(body: Column) -> Column:
    """The body as VARIANT; null unless it is one valid JSON value with nothing after it.

    The parser stops at the end of the first value, so the body is parsed inside an
    array that must close behind it.
    """
    v = F.try_parse_json(F.concat(F.lit("[["), body, F.lit("],1]")))
    closed = F.try_variant_get(v, "$[1]", "int") == F.lit(1)
    alone = F.try_variant_get(v, "$[0][1]", "variant").isNull()
    return F.when(closed & alone, F.try_variant_get(v, "$[0][0]", "variant"))


def _variant_jobs(body: Column, source: Column) -> Column:
    """The job array of a body as array<variant>; null if absent or not an array."""
    v = parsed_body(body)
    return F.when(
        source.isin(*BARE_ARRAY_SOURCES), F.try_variant_get(v, "$", "array<variant>")
    ).otherwise(F.try_variant_get(v, "$.jobs", "array<variant>"))


def job_array_text(body: Column, source: Column) -> Column:
    """The job array of a body as array<string>, one JSON text per element; null as `_variant_jobs`."""
    texts = F.when(
        source.isin(*BARE_ARRAY_SOURCES), F.from_json(body, "array<string>")
    ).otherwise(F.from_json(body, "struct<jobs: array<string>>").getField("jobs"))
    return F.when(_variant_jobs(body, source).isNotNull(), texts)


def job_count(body: Column, source: Column) -> Column:
    """Number of elements of the job array; null when there is no array."""
    jobs = _variant_jobs(body, source)
    return F.when(jobs.isNotNull(), F.size(jobs))


def body_state(body: Column, source: Column, kind: Column | None = None) -> Column:
    """'null_body', 'invalid_json', 'no_job_array', 'empty' or 'ok' for a list body."""
    parsed = parsed_body(body)
    jobs = _variant_jobs(body, source)
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(parsed.isNull(), F.lit("invalid_json"))
        .when(jobs.isNull(), F.lit("no_job_array"))
        .when(F.size(jobs) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def scan_board_payloads(feed_pages: DataFrame) -> DataFrame:
    """One row per job element of each successful daily list response, with its 0-based position."""
    pages = daily_lists(feed_pages).select(
        "response_id", "run_id", "source", "board", "page",
        _variant_jobs(F.col("body"), F.col("source")).alias("jobs"),
    )
    return pages.select(
        "response_id", "run_id", "source", "board", "page",
        F.posexplode("jobs").alias("pos", "job"),
    ).select(
        "response_id", "run_id", "source", "board", "page",
        F.col("pos").cast("int").alias("pos"),
        F.to_json(F.col("job")).alias("job_json"),
    )


def quarantine_responses(feed_pages: DataFrame) -> DataFrame:
    """Successful daily list responses whose body yields no job array, with the reason."""
    return (
        daily_lists(feed_pages)
        .select("response_id", "run_id", "source", "board", "page",
                body_state(F.col("body"), F.col("source")).alias("reason"))
        .filter(F.col("reason").isin("null_body", "invalid_json", "no_job_array"))
    )


def job_elements(feed_pages: DataFrame, source: str) -> DataFrame:
    """Job elements (as their original JSON text) of one feed's successful daily list pages."""
    pages = daily_lists(feed_pages).filter(F.col("source") == source)
    return pages.select(
        "response_id", "run_id", "source", "board", "page",
        F.posexplode(job_array_text(F.col("body"), F.col("source"))).alias("pos", "job_json"),
    ).withColumn("pos", F.col("pos").cast("int"))
