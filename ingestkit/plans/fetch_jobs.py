"""Polling job: fetch every enabled endpoint once and record the attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestkit.operators.serial import assign_serial, max_id
from ingestkit.session import scratch_path
from ingestkit.sources.http import Fetch, poll_endpoints
from ingestkit.sources.tables import POLL_ATTEMPTS_SCHEMA, read_table


def fetch_responses(
    spark: SparkSession,
    endpoints: DataFrame,
    known_attempts: DataFrame,
    staging_path: str,
    fetch: Fetch | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Poll the endpoints once, store the responses at ``staging_path`` (a
    new location; an existing one is refused) so later actions never poll
    again, and return them as new attempts whose
    ids continue after the largest id in ``known_attempts``."""
    poll_endpoints(endpoints, fetch, partitions).write.mode("errorifexists").parquet(staging_path)
    stored = spark.read.parquet(staging_path)
    numbered = assign_serial(stored, ["polled_at", "endpoint_id"], max_id(known_attempts, "attempt_id"), "attempt_id")
    columns = [c.split(" ")[0] for c in POLL_ATTEMPTS_SCHEMA.split(", ")]
    return numbered.select(*columns)


def fetch_responses_job(spark: SparkSession, folder: str, fetch: Fetch | None = None) -> DataFrame:
    """Poll ``folder``'s registered endpoints; new attempt ids follow the log's."""
    return fetch_responses(
        spark,
        read_table(spark, folder, "endpoints"),
        read_table(spark, folder, "poll_attempts"),
        scratch_path(spark, "fetched"),
        fetch,
    )
