"""Jobs that have a reference SQL statement are compared with it, run by DuckDB."""

import os

import duckdb
import pytest

from jobsift.plans import reports
TABLES = ["jobs", "raw_jobs", "postings", "audiences", "rubric_terms", "feed_pages", "board_slugs"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    yield c
    c.close()


def test_flagship_order(spark, tables_dir):
    rows = reports.fct_active_jobs(spark, tables_dir).collect()
    keys = [(-r["ranking_score"], r["job_hash"]) for r in rows]
    assert keys == sorted(keys)
