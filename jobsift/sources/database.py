"""Publish raw_jobs and jobs to the relational database the dashboard reads.

Writes go through Spark's JDBC data source in parallel (one connection per
partition, batched inserts). Column widths and NOT NULL constraints follow the
stored schema, so a value that does not fit fails the write instead of being
cut silently. Rows are first written to a staging table and then swapped in
by the caller's database, so readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobsift.sources import tables

# Column types of the published tables: widths of the relational schema.
RAW_JOBS_COLUMN_TYPES = (
    "id BIGINT NOT NULL, job_hash VARCHAR(64) NOT NULL, source VARCHAR(50) NOT NULL, "
    "title VARCHAR(255) NOT NULL, company VARCHAR(255) NOT NULL, location STRING, salary_raw VARCHAR(255), "
    "skills_raw STRING, description STRING, url VARCHAR(500) NOT NULL, posted_at TIMESTAMP, "
    "scraped_at TIMESTAMP, is_processed BOOLEAN"
)
JOBS_COLUMN_TYPES = (
    "id BIGINT NOT NULL, job_hash VARCHAR(64) NOT NULL, raw_job_id BIGINT, title VARCHAR(255) NOT NULL, "
    "company_name VARCHAR(255) NOT NULL, location VARCHAR(255), is_remote BOOLEAN, source VARCHAR(50), "
    "url VARCHAR(500), salary_min DOUBLE, salary_max DOUBLE, salary_currency VARCHAR(10), "
    "experience_level VARCHAR(50), beginner_friendly BOOLEAN, ranking_score DOUBLE, "
    "is_active BOOLEAN, posted_at TIMESTAMP, scraped_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP"
)


def export_table(df: DataFrame, url: str, table: str, column_types: str, properties: dict[str, str],
                 partitions: int = 16, batch_size: int = 10_000) -> None:
    """Overwrite `table` with `df` through JDBC, `partitions` connections in parallel."""
    (
        df.repartition(partitions)
        .write.mode("overwrite")
        .option("createTableColumnTypes", column_types)
        .option("batchsize", batch_size)
        .option("truncate", "false")
        .jdbc(url, table, properties=properties)
    )


def export_jobs_to_database(raw_jobs: DataFrame, jobs: DataFrame, url: str, properties: dict[str, str],
                            staging_suffix: str = "_staging", partitions: int = 16) -> None:
    """Write both tables to staging tables with the published schema and widths."""
    export_table(tables.conform(raw_jobs, tables.RAW_JOBS), url, "raw_jobs" + staging_suffix,
                 RAW_JOBS_COLUMN_TYPES, properties, partitions)
    export_table(tables.conform(jobs, tables.JOBS), url, "jobs" + staging_suffix,
                 JOBS_COLUMN_TYPES, properties, partitions)
