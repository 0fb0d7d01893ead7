"""Fixed schemas of the ingest workload's tables and readers for them.

Reading with a declared schema skips inference, keeps column types stable
across files, and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

POLL_ATTEMPTS_SCHEMA = (
    "attempt_id BIGINT, endpoint_id BIGINT, run_date DATE, polled_at TIMESTAMP_NTZ, "
    "status_code INT, body STRING, content_type STRING, latency_ms INT, "
    "received_at TIMESTAMP_NTZ"
)
ENDPOINTS_SCHEMA = (
    "endpoint_id BIGINT, url STRING, owner STRING, enabled BOOLEAN, added_at TIMESTAMP_NTZ"
)
USERS_SCHEMA = (
    "id BIGINT, firstname STRING, lastname STRING, email STRING, created_at TIMESTAMP_NTZ"
)
PEOPLE_SCHEMA = "name STRING, age BIGINT"
RESULT_LINES_SCHEMA = (
    "write_id BIGINT, path STRING, written_at TIMESTAMP_NTZ, line_no INT, line STRING"
)

SCHEMAS = {
    "poll_attempts": POLL_ATTEMPTS_SCHEMA,
    "endpoints": ENDPOINTS_SCHEMA,
    "stored_users": USERS_SCHEMA,
    "people": PEOPLE_SCHEMA,
    "result_lines": RESULT_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the workload's tables from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet data under ``path`` with ``schema``, or an empty frame
    when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema) -> DataFrame:
    """Make a table from in-memory tuples; ``schema`` is a DDL string, a
    StructType, or a list of column names whose types Spark infers."""
    return spark.createDataFrame(list(rows), schema)
