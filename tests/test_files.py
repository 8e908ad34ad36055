"""Files the jobs publish: JSON array lists and the keyed outbox."""

import glob
import json
import os

from pyspark.sql import functions as F

from jobsift.plans import reports
from jobsift.sources import lists


def read_whole(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        return json.load(f)


def test_slug_list_round_trip(spark, tmp_path):
    # Slugs made up for the test: case, padding, quotes, backslashes, Unicode, repeats.
    slugs = ["acme", " Acme ", "a\"b", "back\\slash", "ünï-ćödé", "123", "acme", "tab\tin", ""]
    df = spark.createDataFrame([(s,) for s in slugs], "slug string").repartition(3)
    path = str(tmp_path / "slugs")
    lists.write_slug_list(df, path)
    assert sorted(read_whole(path)) == sorted(slugs)
    back = [r["slug"] for r in lists.read_slug_list(spark, path).collect()]
    assert sorted(back) == sorted(slugs)


def test_empty_list_is_an_empty_array(spark, tmp_path):
    path = str(tmp_path / "empty")
    lists.write_slug_list(spark.createDataFrame([], "slug string"), path)
    assert read_whole(path) == []
    assert lists.read_slug_list(spark, path).count() == 0


def test_outbox_rerun_replaces_its_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "outbox")
    first = reports.render_digests(spark, sf001, outbox_dir=out).count()
    reports.render_digests(spark, sf001, outbox_dir=out).count()
    stored = spark.read.parquet(out)
    assert stored.count() == first
    assert stored.groupBy("digest_date", "audience").count().filter(F.col("count") > 1).count() == 0
    assert stored.filter(F.col("recipient_email").isNull() | (F.col("recipient_email") == "")).count() == 0
