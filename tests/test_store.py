"""The payload/state store and the shared work folder."""
from jobsift.sources.tables import TableSet, shared_dir


def test_shared_dir_uses_the_checkpoint_setting(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    a, b = shared_dir(spark, "x"), shared_dir(spark, "x")
    assert a.startswith(base.rstrip("/") + "/x-") and a != b
