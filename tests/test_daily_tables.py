"""The daily run, the feed ingest, the quarantine and the backfill over the real tables."""

import json
import os

import pytest
from pyspark.sql import functions as F
from jobsift.sources.tables import TableSet, materialize, numbered


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


# Feed pages made up for these tests: two runs of one board with exactly known outcomes.
@pytest.fixture
def two_small_runs(spark, sf0001, tmp_path):
    import datetime as dt

    from jobsift.sources.tables import AUDIENCES, BOARD_SLUGS, FEED_PAGES, JOBS, RAW_JOBS, read_table

    def job(n, title="Data Engineer", place="Remote"):
        return {"id": n, "title": title, "company_name": "Acme", "absolute_url": f"https://acme.test/{n}", "location": {"name": place}}

    def page(response, task, run, day, jobs):
        return (response, run, task, "greenhouse", "list", "acme", None, None, 200, json.dumps({"jobs": jobs}), dt.datetime(2026, 12, day, 5))

    # Run 1: one remote job, one office job, one job too long to load, one irrelevant job. Run 2: job 1 again and a new one.
    first = [job(1), job(2, place="Hybrid"), job(3, title="Data Engineer " + "x" * 300), job(4, title="Cook")]
    pages = [page(1, "refresh", "refresh-2026-12-01", 1, [job(1)]),
             page(2, "daily", "daily-2026-12-02", 2, first),
             page(3, "daily", "daily-2026-12-03", 3, [job(1), job(5, title="Product Manager")])]
    slugs = [("acme", "seed", dt.datetime(2026, 11, 1))]
    for name, rows, schema in (("feed_pages", pages, FEED_PAGES), ("board_slugs", slugs, BOARD_SLUGS),
                               ("raw_jobs", [], RAW_JOBS), ("jobs", [], JOBS), ("audiences", [], AUDIENCES)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    read_table(spark, sf0001, "rubric_terms").write.parquet(str(tmp_path / "rubric_terms.parquet"))
    return str(tmp_path)


@pytest.fixture
def wide_response_ids(spark, two_small_runs, tmp_path):
    """The two small runs with response ids from all over the bigint range."""
    root = tmp_path / "wide"
    t = TableSet(spark, two_small_runs)
    spread = F.element_at(F.array(F.lit(5), F.lit(1 << 62), F.lit((1 << 63) - 1)), F.col("response_id").cast("int"))
    t.feed_pages.withColumn("response_id", spread).write.parquet(str(root / "feed_pages.parquet"))
    for name in ("board_slugs", "raw_jobs", "jobs", "audiences", "rubric_terms"):
        getattr(t, name).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_numbers_have_no_gaps(spark):
    values = [7 * k * k - 5000 for k in range(1000)]
    keys = spark.createDataFrame([(v,) for v in values * 2], "k bigint").repartition(7)
    assert {r.k: r.number for r in numbered(spark, keys, "numbers").collect()} == {v: i for i, v in enumerate(values)}
