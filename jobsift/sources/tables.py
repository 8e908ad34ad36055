"""Declared schemas of the stored tables and a reader over one table folder.

Tables are Parquet, one folder (or file) per table under a root path. Every
read uses the declared schema, never inference, so a later stage reads exactly
the columns and types an earlier one wrote. State tables are written as new
versions next to the version being read, never over it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, B, T = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampType()

FEED_PAGES = _schema(
    ("response_id", L), ("run_id", S), ("task", S), ("source", S), ("kind", S), ("board", S),
    ("page", I), ("job_id", L), ("status", I), ("body", S), ("fetched_at", T),
)

POSTINGS = _schema(
    ("arrival_id", L), ("source", S), ("title", S), ("company", S), ("url", S), ("location", S),
    ("salary_raw", S), ("skills_raw", S), ("description", S), ("posted_at", T), ("employment_type", S),
    ("is_remote", B), ("scraped_at", T), ("landed_at", T),
)

RAW_JOBS = _schema(
    ("id", L), ("job_hash", S), ("source", S), ("title", S), ("company", S), ("location", S),
    ("salary_raw", S), ("skills_raw", S), ("description", S), ("url", S), ("posted_at", T),
    ("scraped_at", T), ("is_processed", B),
)

JOBS = _schema(
    ("id", L), ("job_hash", S), ("raw_job_id", L), ("title", S), ("company_name", S), ("location", S),
    ("is_remote", B), ("source", S), ("url", S), ("salary_min", D), ("salary_max", D),
    ("salary_currency", S), ("experience_level", S), ("beginner_friendly", B), ("ranking_score", D),
    ("is_active", B), ("posted_at", T), ("scraped_at", T), ("created_at", T), ("updated_at", T),
)

BOARD_SLUGS = _schema(("slug", S), ("origin", S), ("added_at", T))

AUDIENCES = _schema(("audience", S), ("recipient_name", S), ("recipient_email", S), ("keywords", ArrayType(S)))

RUBRIC_TERMS = _schema(("role", S), ("role_order", I), ("kind", S), ("term", S), ("points", I))

SCHEMAS: dict[str, StructType] = {
    "feed_pages": FEED_PAGES,
    "postings": POSTINGS,
    "raw_jobs": RAW_JOBS,
    "jobs": JOBS,
    "board_slugs": BOARD_SLUGS,
    "audiences": AUDIENCES,
    "rubric_terms": RUBRIC_TERMS,
}

# raw_jobs versions are partitioned by is_processed, so the cleaning step reads
# only the pending rows (a fifth of the table) through partition pruning.
RAW_JOBS_PARTITIONS = ["is_processed"]

# Column defaults applied when a row is inserted without them ("now" is the write time).
JOBS_DEFAULTS = {"ranking_score": 0.0, "is_active": True, "created_at": "now", "updated_at": "now"}
RAW_JOBS_DEFAULTS = {"is_processed": False, "scraped_at": "now"}


def use_utc(spark: SparkSession) -> None:
    """All timestamps are UTC instants and all dates are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_repeated_json_keys(spark: SparkSession) -> None:
    """A JSON object that repeats a key is read with the key's last value, not refused."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def table_path(root: str, name: str) -> str:
    """A table is the file or folder `<root>/<name>.parquet`, on any file system."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class TableSet:
    """The stored tables under one root folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        use_utc(spark)
        keep_repeated_json_keys(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def conform(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Project `df` onto `schema`; a missing or null value takes its column default, if any."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        default = None
        if f.name in defaults:
            v = defaults[f.name]
            default = F.current_timestamp() if v == "now" else F.lit(v)
        value = F.col(f.name) if f.name in df.columns else F.lit(None)
        if default is not None:
            value = F.coalesce(value, default)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def shared_base(spark: SparkSession) -> str:
    """The folder all executors share: `spark.checkpoint.dir` of the session.

    A session on one machine that names none gets a temporary folder of its
    own; on a cluster a missing setting is an error, since files in a local
    folder would be out of reach for the other machines.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.conf.get("spark.master", "").split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="jobsift-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for files a job writes, under the cluster's shared storage.

    Each call names a new folder, so concurrent or repeated runs never write
    over each other.
    """
    return f"{shared_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Largest number of rows of a narrow key frame (one or two short columns) that
# is broadcast to every executor, by way of the driver: about 20 MB of hashes.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast only if it holds at most `max_rows` rows.

    The count is one small job over a narrow frame. Above the bound the frame
    is returned unmarked and the join falls back to a shuffle join (with AQE
    free to re-plan it at runtime).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a fresh shared folder and read it back.

    Used where several branches of one job consume the same costly result
    (such as parsed feed bodies): they scan the written table instead of each
    recomputing it, and lineage is cut there.
    """
    path = shared_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(spark: SparkSession, keys: DataFrame, name: str) -> DataFrame:
    """The distinct values of the one column of `keys` with `number`, their place in ascending order from 0.

    The values are dealt by range and written once; a part's first number is the count of the parts before it.
    """
    (key,) = keys.columns
    dealt = keys.distinct().repartitionByRange(key).sortWithinPartitions(key)
    dealt = materialize(spark, dealt.select(key, F.monotonically_increasing_id().alias("_at")), name)
    dealt = dealt.select(key, F.shiftright("_at", 33).alias("_part"), F.col("_at").bitwiseAND((1 << 33) - 1).alias("_at"))
    sizes = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))  # one short row a part
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    starts = sizes.select("_part", before.alias("_start"))
    return dealt.join(F.broadcast(starts), "_part").select(key, (F.col("_start") + F.col("_at")).alias("number"))


ROWS_PER_BUCKET = 1_000_000


def save_bucketed(spark: SparkSession, frames: dict[str, DataFrame], root: str, database: str) -> None:
    """Save each frame as a catalog table, all dealt by job_hash into the same buckets and sorted within them.

    Joins on job_hash between such tables, and aggregates by it, then need no shuffle. A table of that name is replaced
    in the catalog; its files, in another folder, stay.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    buckets = 8 + max((df.count() for df in frames.values()), default=0) // ROWS_PER_BUCKET
    for name, df in frames.items():
        writer = df.repartition(buckets, "job_hash").write.mode("overwrite").option("path", f"{root}/{name}")
        writer.bucketBy(buckets, "job_hash").sortBy("job_hash").saveAsTable(f"{database}.{name}")


def write_version(df: DataFrame, table_root: str, version: str, partition_cols: list[str] | None = None) -> str:
    """Write `df` as version `version` of a table and return the version's path.

    A version folder is written once; re-running with the same version id
    replaces only that version, never the one a job is reading.
    """
    path = f"{table_root.rstrip('/')}/v={version}"
    w = df.write.mode("overwrite")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)
    return path


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What `read` returns, or None if its folder was never written."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_version(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)
