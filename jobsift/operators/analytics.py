"""Analytics over the landed sightings and stored tables.

Counts are exact unless the name says approximate. Approximate quantiles use
`percentile_approx` with a rank error of 1/10,000 and distinct counts use
HyperLogLog++ with a 1% relative standard deviation, both merged from partial
sketches, so a hot group never has to be held in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.config import DEFAULT, Settings
from jobsift.functions import rules
from jobsift.functions.rubric import Rubric
from jobsift.functions.salary import parse_salary
from jobsift.functions.text import is_blank, strip
from jobsift.operators.merge import checked_sightings
from jobsift.operators.postings import distinct_sightings

QUANTILE_ACCURACY = 10_000


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3_600_000_000.0)


def valid_sightings(postings: DataFrame, *cols: str) -> DataFrame:
    """Distinct sightings with non-empty title, company and url."""
    keep = list(dict.fromkeys(["title", "company", "url", *cols]))
    s = distinct_sightings(postings, *keep)
    return s.filter(~is_blank("title") & ~is_blank("company") & ~is_blank("url"))


def cross_source_duplicates(postings: DataFrame) -> DataFrame:
    """(title, employer) keys seen under two or more sources; 'unknown' employers left out."""
    s = valid_sightings(postings, "source").select(
        "arrival_id", "source",
        rules.title_key("title").alias("title_key"),
        rules.company_key("company").alias("company_key"),
        strip("url").alias("url_key"),
    ).filter(F.col("company_key") != F.lit("unknown"))
    g = s.groupBy("title_key", "company_key").agg(
        F.count_distinct("source").alias("n_sources"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count_distinct("url_key").alias("n_urls"),
        F.count(F.lit(1)).alias("n_sightings"),
    )
    return g.filter(F.col("n_sources") >= 2)


def repost_activity(postings: DataFrame) -> DataFrame:
    """Per job: sightings, sources, first and last scrape, scrape days and distinct payloads.

    Descriptions are compared by their SHA-256, so the distinct count shuffles
    64 characters per row instead of the whole text; a null description counts
    as one more value.
    """
    s = valid_sightings(postings, "source", "scraped_at", "description").select(
        "arrival_id", "source", "scraped_at",
        rules.job_hash("title", "company", "url").alias("job_hash"),
        F.sha2(F.col("description"), 256).alias("d"),
    )
    return s.groupBy("job_hash").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.count_distinct("source").alias("n_sources"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
        F.count_distinct(F.to_date("scraped_at")).alias("n_days"),
        (F.count_distinct("d") + F.max(F.when(F.col("d").isNull(), 1).otherwise(0))).cast("bigint").alias("n_payloads"),
    )


def late_arrivals_report(postings: DataFrame) -> DataFrame:
    s = distinct_sightings(postings, "source", "scraped_at", "landed_at").withColumn(
        "scrape_date", F.to_date("scraped_at")
    )
    return s.groupBy("source", "scrape_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.to_date("landed_at") > F.col("scrape_date")).alias("n_late"),
        F.max(hours_between(F.col("landed_at"), F.col("scraped_at"))).alias("max_delay_hours"),
    )


def approx_posting_lag_quantiles(postings: DataFrame) -> DataFrame:
    s = distinct_sightings(postings, "source", "scraped_at", "posted_at").filter(F.col("posted_at").isNotNull())
    lag = hours_between(F.col("scraped_at"), F.col("posted_at"))
    q = F.percentile_approx(lag, [0.5, 0.9], QUANTILE_ACCURACY)
    return s.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "source", "n", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")
    )


def approx_distinct_companies(postings: DataFrame) -> DataFrame:
    s = valid_sightings(postings, "source", "scraped_at").select(
        "source", F.to_date("scraped_at").alias("scrape_date"), rules.company_key("company").alias("company_key")
    )
    return s.groupBy("source", "scrape_date").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.approx_count_distinct("company_key", 0.01).cast("double").alias("approx_companies"),
    )


def company_spelling_variants(postings: DataFrame) -> DataFrame:
    s = distinct_sightings(postings, "company").filter(~is_blank("company"))
    g = s.groupBy(rules.company_key("company").alias("company_key")).agg(
        F.count_distinct("company").alias("n_spellings"),
        F.count(F.lit(1)).alias("n_sightings"),
    )
    return g.filter(F.col("n_spellings") >= 2)


def _salaried(raw_jobs: DataFrame, rubric: Rubric, settings: Settings) -> DataFrame:
    p = raw_jobs.select(
        rubric.role_of(F.col("title")).alias("role_type"), parse_salary("salary_raw", settings).alias("s")
    ).select("role_type", "s.*")
    return p.filter(F.col("salary_min").isNotNull())


def salary_by_role_currency(raw_jobs: DataFrame, rubric: Rubric, settings: Settings = DEFAULT) -> DataFrame:
    return _salaried(raw_jobs, rubric, settings).groupBy("role_type", "salary_currency").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.min("salary_min").alias("low"),
        F.max("salary_max").alias("high"),
        F.avg("salary_min").alias("avg_min"),
        F.avg("salary_max").alias("avg_max"),
    )


def approx_salary_quartiles(raw_jobs: DataFrame, rubric: Rubric, settings: Settings = DEFAULT) -> DataFrame:
    q = F.percentile_approx("salary_max", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        _salaried(raw_jobs, rubric, settings)
        .groupBy("role_type", "salary_currency")
        .agg(F.count(F.lit(1)).alias("n_jobs"), q.alias("q"))
        .select("role_type", "salary_currency", "n_jobs",
                F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))
    )


def location_gate_breakdown(raw_jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    rule = rules.location_rule("location", settings)
    return (
        raw_jobs.select("source", rule.alias("rule"))
        .groupBy("source", "rule")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("source", "rule", F.col("rule").isin("blank", "remote").alias("accepted"), "n")
    )


EDITABLE = ("description", "location", "salary_raw", "skills_raw")


def edited_postings(postings: DataFrame, raw_jobs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Stored postings whose latest sighting says something else than the stored first payload.

    The latest valid sighting per job, by scrape time, then arrival, is found on narrow
    columns; texts are compared only for that one. Null reads as ''.
    """
    checked = checked_sightings(postings.select("arrival_id", "scraped_at", "title", "company", "url", "salary_raw"), settings)
    latest = checked.filter(F.col("reason").isNull()).groupBy("job_hash").agg(
        F.max(F.struct("scraped_at", "arrival_id")).alias("latest")
    ).select("job_hash", F.col("latest.arrival_id").alias("arrival_id"))
    seen = postings.select("arrival_id", *[F.col(c).alias(f"new_{c}") for c in EDITABLE])
    both = raw_jobs.select("id", "job_hash", *EDITABLE).join(latest, "job_hash").join(seen, "arrival_id")

    def differs(field: str) -> Column:
        new = F.col(f"new_{field}")
        if field == "location":
            new = F.substring(new, 1, settings.load.max_location)
        return F.coalesce(F.col(field), F.lit("")) != F.coalesce(new, F.lit(""))

    return both.select(
        "id", "arrival_id",
        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in EDITABLE])).alias("changed_fields"),
        rules.location_eligible("location", settings).alias("eligible_before"),
        rules.location_eligible("new_location", settings).alias("eligible_now"),
    ).filter(F.size("changed_fields") > 0).dropDuplicates(["id"])
