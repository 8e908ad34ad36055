"""Session settings the jobs are designed for.

`recommended_conf` lists the settings a cluster session should carry; the
jobs read them from the session and never require a particular value, except
the UTC time zone, which every table reader pins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: broadcast small join sides, split skewed partitions, merge tiny ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # All timestamps are UTC instants; all dates are UTC dates.
    "spark.sql.session.timeZone": "UTC",
    # Arrow batches for the HTML and MinHash UDFs.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Stream de-duplication state is unbounded by design (no watermark); keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(app_name: str = "jobsift", shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with the recommended settings; `extra` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**recommended_conf(shuffle_partitions), **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
