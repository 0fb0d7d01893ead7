"""Polling with an injected fetch and clock: no network, no server, no waiting."""

from __future__ import annotations

import datetime as dt

from builders import T0
from ingestkit.streaming.polling import due_requests


def ask(target, moment):
    """Made-up endpoints: one ready at once, one after 70 s, one down, one that
    answers 204."""
    waited = (moment - T0).total_seconds()
    if target["url"] == "down":
        raise OSError("connection refused")
    return {"ready": (200, "[]"), "slow": (200 if waited >= 70 else 503, None), "empty": (204, "")}[target["url"]]


def test_due_requests_end_at_the_timeout():
    due = list(due_requests(T0, 99, T0 + dt.timedelta(days=1), 30, 3000))
    assert due == [(100, T0 + dt.timedelta(seconds=2970)), (101, T0 + dt.timedelta(seconds=3000))]
