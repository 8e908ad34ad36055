"""Job texts against a résumé, and employers' skill tags against the rubric."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.config import DEFAULT, Settings
from jobsift.functions import rules
from jobsift.functions.html import html_text
from jobsift.functions.rubric import Rubric, settings_array, with_value
from jobsift.functions.text import strip
from jobsift.operators.scoring import with_raw_description
from jobsift.sources.tables import materialize


def words(text: Column) -> Column:
    """Lower-cased runs of letters and decimal digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1), lambda w: F.lower(w))


def resume_match(jobs: DataFrame, raw_jobs: DataFrame, resume: str) -> DataFrame:
    """id, match_score and matched_words of every active job: the cosine, times 100, of its text and `resume`.

    A word counts by its occurrences times ln((N + 1) / (d + 1)), where d of the N active jobs have it.
    """
    active = with_raw_description(jobs.filter("is_active").select("id", "job_hash", "title"), raw_jobs)
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), html_text("raw_description"))
    counts = active.select("id", F.explode(words(text)).alias("word")).groupBy("id", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(jobs.sparkSession, counts, "job-words")
    n_jobs = jobs.filter("is_active").count()
    asked = Counter(jobs.sparkSession.range(1).select(words(F.lit(resume)).alias("words")).first().words)
    known = {r.word: r.d for r in counts.filter(F.col("word").isin(*asked)).groupBy("word").agg(F.count(F.lit(1)).alias("d")).collect()}
    asked = {w: n * math.log((n_jobs + 1) / (known.get(w, 0) + 1)) for w, n in asked.items()}
    length = math.sqrt(sum(x * x for x in asked.values()))

    weight = F.log(F.lit(n_jobs + 1.0) / (F.col("d") + 1))
    weights = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d")).select("word", weight.alias("weight"))
    mine = settings_array([{"word": w, "weight": x} for w, x in asked.items()], "struct<word: string, weight: double>")
    mine = F.get(F.filter(mine, lambda a: a["word"] == F.col("word")), F.lit(0))["weight"]
    value = F.col("n") * F.col("weight")
    sums = counts.join(weights, "word").withColumn("mine", F.when(F.col("word").isin(*asked), mine)).groupBy("id").agg(
        F.sum(value * F.col("mine")).alias("shared"), F.sqrt(F.sum(value * value)).alias("length"),
        F.array_sort(F.collect_list(F.when(F.col("mine").isNotNull(), F.col("word")))).alias("matched_words"),
    )
    score = F.when((F.col("length") > 0) & F.lit(length > 0), 100 * F.col("shared") / (F.col("length") * F.lit(length or 1.0)))
    return jobs.filter("is_active").select("id").join(sums, "id", "left").select(
        "id", F.coalesce(score, F.lit(0.0)).alias("match_score"), F.coalesce("matched_words", F.array().cast("array<string>")).alias("matched_words")
    )


def rubric_gaps(raw_jobs: DataFrame, rubric: Rubric, settings: Settings = DEFAULT) -> DataFrame:
    """role_type, tag, n_jobs and share of the employers' tags on relevant jobs that hold no skill of the rubric.

    The share is of the role's jobs that have any tag. These are counted in the same pass, under an empty tag.
    """
    tags = F.transform(F.split(F.coalesce("skills_raw", F.lit("")), ","), lambda t: F.lower(strip(t)))
    tagged = raw_jobs.filter(rules.relevant_title("title", settings)).select(
        rubric.role_of(F.col("title")).alias("role_type"), F.array_distinct(F.filter(tags, lambda t: t != "")).alias("tags")
    ).filter(F.size("tags") > 0)
    skills = settings_array([{"role": r.role, "term": t} for r in rubric.roles for t, _ in r.skill_rows], "struct<role: string, term: string>")
    own = F.filter(skills, lambda s: s["role"] == F.col("role_type"))
    gaps = with_value(own, lambda terms: F.filter(F.col("tags"), lambda tag: ~F.exists(terms, lambda s: tag.contains(s["term"]))))
    counts = tagged.select("role_type", F.explode(F.array_append(gaps, F.lit(""))).alias("tag")).groupBy("role_type", "tag").agg(F.count(F.lit(1)).alias("n_jobs"))
    roles = F.broadcast(counts.filter("tag = ''").select("role_type", F.col("n_jobs").alias("of_role")))  # one row a role of the rubric
    return counts.filter("tag <> ''").join(roles, "role_type").select("role_type", "tag", "n_jobs", (F.col("n_jobs") / F.col("of_role")).alias("share"))
