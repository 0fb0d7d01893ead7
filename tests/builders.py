"""Small attempt logs built by the tests, with made-up users and endpoints."""

from __future__ import annotations

import datetime as dt

from ingestkit.sources.tables import POLL_ATTEMPTS_SCHEMA

DAY = dt.date(2026, 3, 1)
T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def user(i: int, **override) -> dict:
    """A made-up user object for test bodies."""
    base = {"id": i, "first_name": f"First{i}", "last_name": f"Last{i}", "email": f"u{i}@example.com"}
    base.update(override)
    return base


def attempt(attempt_id, endpoint_id, seconds, status, body, day=DAY, received_after=1.0):
    polled = dt.datetime.combine(day, dt.time(8)) + dt.timedelta(seconds=seconds)
    received = polled + dt.timedelta(seconds=received_after)
    return (attempt_id, endpoint_id, day, polled, status, body, None, 10, received)


def attempts_df(spark, rows):
    return spark.createDataFrame(rows, POLL_ATTEMPTS_SCHEMA)
