"""Employers, opening lifetimes, résumé matches, rubric gaps, alerts and bucketed tables against plain Python."""

import datetime as dt
import itertools
import math
import os
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from jobsift.operators import marts, merge
from jobsift.plans import state
from jobsift.sources.tables import JOBS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def words(text):
    return Counter(w.lower() for w in "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text).split())


def test_bucketed_tables_join_without_a_shuffle(spark, sf0001):
    state.job_tables_io(spark, sf0001, database="bucketed")
    jobs, raw = spark.table("bucketed.jobs"), spark.table("bucketed.raw_jobs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for df in (merge.unseen_jobs(raw, jobs), marts.jobs_with_description(jobs, raw), marts.dashboard_base(jobs, raw)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "hashpartitioning" not in plan
            assert df.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


RUN_AT = dt.datetime(2027, 1, 6, 6)
