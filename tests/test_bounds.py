"""Size guard: broadcast only under a counted bound."""

from pyspark.sql import functions as F

from jobsift.operators import merge
from jobsift.sources.tables import broadcast_if_small


def hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_under_the_bound(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    assert hinted(broadcast_if_small(df, max_rows=10))
    assert not hinted(broadcast_if_small(df, max_rows=9))


def broadcasts(df) -> bool:
    return "Broadcast" in df._jdf.queryExecution().executedPlan().toString()


# One stored row made up for these tests.
def stored(spark):
    return spark.createDataFrame([(1, "a", "Remote", False)], "id bigint, job_hash string, location string, is_processed boolean")


def test_cleaning_sends_no_stored_hashes_through_the_driver(spark):
    rows = stored(spark)
    assert not broadcasts(merge.pending_outcomes(rows, rows))


def test_counting_cleaned_rows_sends_no_stored_hashes_through_the_driver(spark):
    rows = stored(spark)
    assert not broadcasts(merge.clean_counters(merge.pending_outcomes(rows, rows).select("id", "outcome")))


def test_loading_sends_no_stored_hashes_through_the_driver(spark, monkeypatch):
    firsts = []
    monkeypatch.setattr(merge, "materialize", lambda spark, df, name: firsts.append(df) or df)
    sightings = spark.createDataFrame([(5, None, "b")], "arrival_id bigint, reason string, job_hash string")
    payload = sightings.select("arrival_id", *[F.lit("x").alias(c) for c in merge.PAYLOAD])
    assert [r.id for r in merge.new_payloads(sightings, payload, stored(spark)).collect()] == [2]
    assert len(firsts) == 1 and not broadcasts(firsts[0])
