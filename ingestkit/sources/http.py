"""Polling HTTP endpoints from executors.

Endpoints are spread over ``partitions`` tasks and each task polls its share
with a plain GET, so concurrency is bounded by the partition count and every
request has a timeout.  A failed connection is recorded with NULL status,
body and latency, as the attempt log does.  Every action on the returned
frame polls again, so callers store the result before using it (see
:func:`ingestkit.plans.fetch_jobs.fetch_responses_job`).
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.request
from http.client import HTTPException
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Shipped to Python workers by value: executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED_SCHEMA = (
    "endpoint_id BIGINT, run_date DATE, polled_at TIMESTAMP_NTZ, status_code INT, body STRING, "
    "content_type STRING, latency_ms INT, received_at TIMESTAMP_NTZ"
)

# A fetch takes a URL and a timeout in seconds and returns (status, body,
# content type); it raises OSError when no response arrives.
Fetch = Callable[[str, float], tuple]


def urllib_fetch(url: str, timeout_s: float) -> tuple:
    """GET ``url`` with no parameters or credentials.  A response with an
    error status still counts as a response; a ``file://`` read that
    succeeds counts as 200."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as response:
            body = response.read().decode("utf-8", "replace")
            status = getattr(response, "status", None) or 200
            return status, body, response.headers.get("Content-Type")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", "replace") if err.fp is not None else None
        return err.code, body, err.headers.get("Content-Type") if err.headers else None


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def poll_endpoints(
    endpoints: DataFrame,
    fetch: Fetch | None = None,
    partitions: int | None = None,
    timeout_s: float = 10.0,
) -> DataFrame:
    """One attempt per registered endpoint: its URL (surrounding white space
    removed) fetched once, with the time sent, status, body, content type,
    latency and the time recorded.  The endpoints are dealt over ``partitions``
    tasks, by default as many as a shuffle has."""
    get = fetch or urllib_fetch
    tasks = partitions or int(endpoints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    targets = endpoints.select("endpoint_id", "url").repartition(tasks)

    def poll(batches):
        for frame in batches:
            rows = []
            for endpoint_id, url in zip(frame["endpoint_id"], frame["url"]):
                sent = _utc_now()
                started = time.monotonic()
                try:
                    status, body, content_type = get(str(url).strip(), timeout_s)
                    latency = int((time.monotonic() - started) * 1000)
                except (OSError, ValueError, HTTPException):
                    status, body, content_type, latency = None, None, None, None
                rows.append(
                    (endpoint_id, sent.date(), sent, status, body, content_type, latency, _utc_now())
                )
            yield pd.DataFrame(
                rows,
                columns=[
                    "endpoint_id",
                    "run_date",
                    "polled_at",
                    "status_code",
                    "body",
                    "content_type",
                    "latency_ms",
                    "received_at",
                ],
            ).astype({"status_code": "Int32", "latency_ms": "Int32"})

    return targets.mapInPandas(poll, FETCHED_SCHEMA)
