"""Properties: random salary texts, repartitioning, totals, stream vs batch, plan shape."""

import os
import shutil

import pyarrow.parquet as pq
from jobsift.plans import state
from jobsift.sources.tables import TableSet

# Salary-like text: digits, separators, suffixes, currency markers and words (made up for the test).
PIECES = ["0", "1", "5", "9", "10", "64.1", "120", "000", ",", " ", "-", ".", "k", "K", "m", "M", "£", "€", "$",
          "GBP", "EUR", "CAD", "USD", "per year", "monthly", "+", "/", "401k", "1.5.3", "99999999999999999999"]


def test_outcomes_sum_to_input(spark, odd):
    t = TableSet(spark, odd)
    n = t.postings.select("arrival_id").distinct().count()
    counts = {r["outcome"]: r["n"] for r in state.run_counters(spark, odd).collect()}
    assert sum(counts.values()) == n
