"""Daily digest: recent strong matches, routed to audiences, capped and rendered.

Audiences are a settings table, handed to the plan as one array value, so routing
is a projection plus `explode` over the jobs, not a nested-loop join. The per-audience cap is a `row_number() <= k` filter,
which Spark plans as a partial `WindowGroupLimit` before the shuffle: even an
audience that receives a third of all jobs ships at most k rows per input
partition to its ranking task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.config import DEFAULT, Settings
from jobsift.functions.rubric import settings_array, with_value
from jobsift.functions.text import lower_or_empty


@dataclass(frozen=True)
class Audience:
    audience: str
    recipient_name: str | None
    recipient_email: str | None
    keywords: tuple[str, ...]


def load_audiences(audiences: DataFrame) -> tuple[Audience, ...]:
    """Read the whole audience table."""
    out = {}
    for r in audiences.select("audience", "recipient_name", "recipient_email", "keywords").collect():
        out[r["audience"]] = Audience(r["audience"], r["recipient_name"], r["recipient_email"], tuple(r["keywords"] or ()))
    return tuple(out[k] for k in sorted(out))


def ts_literal(value: str | Column) -> Column:
    """A UTC timestamp literal from 'yyyy-MM-dd HH:mm:ss' (session zone is UTC); a column stays as it is."""
    return F.lit(value).cast("timestamp")


def recent_matches(jobs: DataFrame, as_of: str, settings: Settings = DEFAULT) -> DataFrame:
    """Active jobs scoring at least the threshold created since as_of minus the window.

    There is no upper bound: rows created after as_of are included.
    """
    since = ts_literal(as_of) - F.expr(f"INTERVAL {settings.digest.window_hours} HOURS")
    return jobs.filter(
        F.col("is_active")
        & (F.col("ranking_score") >= F.lit(settings.digest.min_score))
        & (F.col("created_at") >= since)
    )


def recent_matches_view(recent: DataFrame) -> DataFrame:
    """Digest column names, best score first, ties by job_hash."""
    return recent.orderBy(F.desc("ranking_score"), F.asc("job_hash")).select(
        "id", "title", F.col("company_name").alias("company"), "location",
        F.col("ranking_score").alias("score"), F.col("experience_level").alias("experience"),
        "salary_min", "salary_max", "url", "source", "beginner_friendly",
    )


def audiences_of(title: Column, audiences: tuple[Audience, ...]) -> Column:
    """Names of every audience with a keyword in the lower-cased title."""
    rows = settings_array(
        [{"audience": a.audience, "keywords": [k for k in a.keywords if k is not None]} for a in audiences],
        "struct<audience: string, keywords: array<string>>",
    )
    reached = with_value(
        lower_or_empty(title), lambda low: F.filter(rows, lambda a: F.exists(a["keywords"], lambda k: low.contains(k)))
    )
    return F.transform(reached, lambda a: a["audience"])


def route_digests(recent: DataFrame, audiences: tuple[Audience, ...]) -> DataFrame:
    """One row per (audience, job) pair: a job can reach several audiences or none."""
    return recent.select(F.explode(audiences_of(F.col("title"), audiences)).alias("audience"), *recent.columns)


def digest_top_jobs(routed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Best k routed jobs per audience by score, ties by job_hash."""
    w = Window.partitionBy("audience").orderBy(F.desc("ranking_score"), F.asc("job_hash"))
    return routed.withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= F.lit(settings.digest.per_audience)
    )


def _html_escape(c: Column) -> Column:
    c = F.coalesce(c, F.lit(""))
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def _money(x: Column) -> Column:
    return F.format_number(F.bround(x, 0), 0)


def render_digests(routed: DataFrame, top: DataFrame, audiences: tuple[Audience, ...], as_of: str) -> DataFrame:
    """One outbox row per audience with a recipient and at least one routed job.

    The subject counts every routed job; the bodies list the capped top jobs
    and the HTML states how many it lists.
    """
    with_recipient = [a for a in audiences if a.recipient_email]
    if not with_recipient:
        return routed.sparkSession.createDataFrame(
            [], "digest_date date, audience string, recipient_email string, subject string, n_jobs bigint, "
            "n_listed int, body_text string, body_html string"
        )
    rec = routed.sparkSession.createDataFrame(
        [(a.audience, a.recipient_name, a.recipient_email) for a in with_recipient],
        "audience string, recipient_name string, recipient_email string",
    )
    at = ts_literal(as_of)
    counts = routed.groupBy("audience").agg(F.count(F.lit(1)).alias("n_jobs"))

    score_int = F.col("ranking_score").cast("int").cast("string")
    level = F.when(F.col("experience_level").isNull() | (F.col("experience_level") == ""), F.lit("N/A")).otherwise(
        F.upper(F.col("experience_level"))
    )
    has_salary = (
        F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
        & (F.col("salary_min") != 0.0) & (F.col("salary_max") != 0.0)
    )
    text_line = F.concat_ws(
        "\n",
        F.concat(F.col("rank").cast("string"), F.lit(". "), F.coalesce(F.col("title"), F.lit(""))),
        F.concat(F.lit("   "), F.coalesce(F.col("company_name"), F.lit("")), F.lit(" | "), F.coalesce(F.col("location"), F.lit("")),
                 F.lit(" | Score: "), score_int),
        F.concat(F.lit("   "), F.coalesce(F.col("url"), F.lit(""))),
    )
    salary_html = F.when(
        has_salary,
        F.concat(F.lit("<br>Salary: "), _html_escape(F.col("salary_currency")), F.lit(" "),
                 _money(F.col("salary_min")), F.lit(" - "), _money(F.col("salary_max"))),
    ).otherwise(F.lit(""))
    html_line = F.concat(
        F.lit("<li><a href=\""), _html_escape(F.col("url")), F.lit("\">"), _html_escape(F.col("title")), F.lit("</a><br>"),
        _html_escape(F.col("company_name")), F.lit(" | "), _html_escape(F.col("location")),
        F.lit("<br>Source: "), _html_escape(F.col("source")), F.lit(" | Level: "), _html_escape(level),
        F.lit(" | Score: "), score_int, salary_html, F.lit("</li>"),
    )
    lines = top.groupBy("audience").agg(
        F.array_sort(F.collect_list(F.struct("rank", text_line.alias("t"), html_line.alias("h")))).alias("lines"),
        F.count(F.lit(1)).cast("int").alias("n_listed"),
    )
    long_date = F.date_format(at, "MMMM dd, yyyy")
    j = counts.join(lines, "audience").join(rec, "audience")
    greeting = F.concat(F.lit("Hi "), F.coalesce(F.col("recipient_name"), F.lit("there")), F.lit(","))
    body_text = F.concat_ws(
        "\n\n",
        F.concat(F.lit("Remote job digest for "), long_date),
        greeting,
        F.concat(F.col("n_listed").cast("string"), F.lit(" top "), F.col("audience"), F.lit(" jobs:")),
        F.array_join(F.transform("lines", lambda x: x["t"]), "\n\n"),
    )
    body_html = F.concat(
        F.lit("<html><body><h2>Remote job digest for "), long_date, F.lit("</h2><p>"),
        _html_escape(greeting), F.lit("</p><p>"), F.col("n_listed").cast("string"), F.lit(" top "),
        _html_escape(F.col("audience")), F.lit(" jobs</p><ol>"),
        F.array_join(F.transform("lines", lambda x: x["h"]), ""), F.lit("</ol></body></html>"),
    )
    return j.select(
        F.to_date(at).alias("digest_date"),
        "audience",
        "recipient_email",
        F.concat(F.col("n_jobs").cast("string"), F.lit(" "), F.col("audience"), F.lit(" jobs found today ("),
                 F.date_format(at, "MMM dd"), F.lit(")")).alias("subject"),
        "n_jobs",
        "n_listed",
        body_text.alias("body_text"),
        body_html.alias("body_html"),
    )


def write_outbox(outbox: DataFrame, path: str, as_of: str) -> None:
    """Write the digests of one date as that date's partition of the outbox.

    A rerun replaces the whole partition, so an audience that no longer matches loses its row.
    """
    outbox.drop("digest_date").write.mode("overwrite").parquet(f"{path.rstrip('/')}/digest_date={as_of[:10]}")


def digest_history(jobs: DataFrame, audiences: tuple[Audience, ...], settings: Settings = DEFAULT) -> DataFrame:
    """Per audience and week (by its Monday): digests sent, jobs listed and jobs cut by the cap.

    Each day's digest holds the matching jobs created since the digest of the day before.
    """
    d = settings.digest
    last_send = F.to_date(F.col("created_at") - F.expr(f"INTERVAL {d.send_hour} HOURS"))
    strong = jobs.filter(F.col("is_active") & (F.col("ranking_score") >= F.lit(d.min_score)))
    reached = tuple(a for a in audiences if a.recipient_email)
    per_day = route_digests(strong.select("title", F.date_add(last_send, 1).alias("day")), reached).groupBy(
        "audience", "day").agg(F.count(F.lit(1)).alias("n"))
    listed = F.least(F.col("n"), F.lit(d.per_audience))
    return per_day.groupBy("audience", F.date_trunc("week", "day").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("digests"),
        F.sum(listed).alias("jobs_listed"),
        F.sum(F.col("n") - listed).alias("jobs_cut"),
    )
