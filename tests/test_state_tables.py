"""Load, clean, mark and score steps over the real tables and a hand-built replay."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobsift.functions.rubric import Rubric
from jobsift.operators import merge
from jobsift.sources import tables

RUN_AT = dt.datetime(2027, 1, 6, 6, 0, 0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def sighting(i, title, company, url, location, description, day):
    ts = dt.datetime(2027, 1, day, 6, 0, 0)
    return (i, "remotive", title, company, url, location, None, None, description, None, None, True, ts, ts)


def test_replay_scenario(spark, sf0001):
    """Two loads with repeats, a location change and an invalid row (rows made up for the test)."""
    schema = tables.POSTINGS
    rubric = Rubric.from_frame(tables.TableSet(spark, sf0001).rubric_terms)
    raw0 = spark.createDataFrame([], tables.RAW_JOBS)
    jobs0 = spark.createDataFrame([], tables.JOBS)
    run1 = spark.createDataFrame([
        sighting(1, "Data Engineer", "Acme", "https://a.test/1", "Remote", "<p>python</p>", 1),
        sighting(2, "Data Engineer", "Acme", "https://a.test/1", "Remote", "<p>changed</p>", 1),
        sighting(3, "ETL Developer", "Beta", "https://b.test/1", "Hybrid", "x", 1),
        sighting(4, "Analytics Engineer", "Gamma", "", "Remote", "x", 1),
    ], schema)
    checked = merge.checked_sightings(run1)
    c1 = {r["outcome"]: r["n"] for r in merge.run_counters(checked, raw0).collect()}
    assert c1 == {"inserted": 2, "updated": 1, "skipped": 1}
    raw1 = merge.upsert_raw_jobs(run1, raw0, "2027-01-01 06:00:00").persist()
    assert raw1.filter(F.col("title") == "Data Engineer").first()["description"] == "<p>python</p>"
    outcomes = Counter(r["outcome"] for r in merge.pending_outcomes(raw1, jobs0).collect())
    assert outcomes == Counter({"appended": 1, "rejected": 1})
    jobs1 = merge.score_pending_jobs(merge.clean_jobs(raw1, jobs0, "2027-01-01 06:00:00"), raw1, rubric, "2027-01-01 06:00:00")
    jobs1 = jobs1.persist()
    assert jobs1.count() == 1 and jobs1.first()["ranking_score"] > 0
    raw1m = merge.mark_processed(raw1).persist()

    run2 = spark.createDataFrame([
        sighting(5, "Data Engineer", "Acme", "https://a.test/1", "Remote", "new text", 2),
        sighting(6, "ETL Developer", "Beta", "https://b.test/1", "Remote", "x", 2),
        sighting(7, "Data Engineer", "Delta", "https://d.test/1", "Remote", "x", 2),
    ], schema)
    c2 = {r["outcome"]: r["n"] for r in merge.run_counters(merge.checked_sightings(run2), raw1m).collect()}
    assert c2 == {"inserted": 1, "updated": 2, "skipped": 0}
    raw2 = merge.upsert_raw_jobs(run2, raw1m, "2027-01-02 06:00:00").persist()
    outcomes = Counter(r["outcome"] for r in merge.pending_outcomes(raw2, jobs1).collect())
    # Beta keeps its first (hybrid) location, so it stays rejected; Acme is already a job.
    assert outcomes == Counter({"appended": 1, "exists": 1, "rejected": 1})
    jobs2 = merge.score_pending_jobs(
        tables.conform(jobs1, tables.JOBS).unionByName(merge.clean_jobs(raw2, jobs1, "2027-01-02 06:00:00")),
        raw2, rubric, "2027-01-02 06:00:00",
    )
    assert jobs2.count() == 2
    ids = [r["id"] for r in jobs2.collect()]
    assert len(set(ids)) == 2
    # Replaying run 2 changes no payload.
    raw3 = merge.upsert_raw_jobs(run2, merge.mark_processed(raw2), "2027-01-03 06:00:00")
    key = ["job_hash", "title", "company", "description", "location"]
    assert raw3.select(*key).exceptAll(raw2.select(*key)).count() == 0
