"""Estimates from stored daily summaries against exact figures, and email faults."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from builders import DAY, attempt, attempts_df, user
from compare import assert_same_rows
from model import first_arrivals, load, outcomes
from ingestkit.operators import daily_sketches
from ingestkit.operators.payload import accepted_users, classify_runs
from ingestkit.operators.users import email_quality
from ingestkit.plans import reports
from ingestkit.session import scratch_path


def exact_weeks(log):
    """Per week: its ready runs' seconds, sorted, and its distinct emails."""
    polled = {a["attempt_id"]: a["polled_at"] for a in first_arrivals(log)}
    runs = outcomes(log)
    weeks = {}
    for last in {day for _, day in runs}:
        week = [v for (_, day), v in runs.items() if last - dt.timedelta(days=6) <= day <= last]
        seconds = sorted((polled[v[1]] - v[0]).total_seconds() for v in week if v[1] is not None)
        weeks[last] = (seconds, len({v[3][2] for v in week if v[3] and v[3][2] is not None}))
    return weeks


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_weeks_stay_within_the_error(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    exact = exact_weeks(load(folder, "poll_attempts"))
    rows = reports.weekly_ingest_estimates(spark, folder).collect()
    assert {r.last_date for r in rows} == set(exact) and len(rows) == len(exact)
    for row in rows:
        seconds, emails = exact[row.last_date]
        assert row.ready_runs == len(seconds) and (row.last_date - row.first_date).days == 6
        assert abs(row.distinct_emails - emails) <= 0.05 * emails
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if not seconds:
                assert value is None
                continue
            # The rank of the estimate, with all values equal to it.
            below, upto = sum(s < value for s in seconds), sum(s <= value for s in seconds)
            assert below / len(seconds) <= q + 0.01 and upto / len(seconds) >= q - 0.01


def test_merged_sketches_over_many_runs(spark):
    """21,000 made-up runs over two days, one day summarised twice."""
    runs = spark.range(21_000).selectExpr(
        "date_add(DATE'2026-03-01', int(id % 2)) run_date", "if(id % 10 = 0, null, id) ready_attempt_id",
        "TIMESTAMP_NTZ'2026-03-01 00:00:00' first_polled_at", "TIMESTAMP_NTZ'2026-03-01 00:00:00' + make_dt_interval(0, 0, 0, id % 3000) ready_polled_at",
        "cast(null as string) reject_reason", "concat('u', id % 7000) email",
    )
    path = scratch_path(spark, "days")
    days = daily_sketches.summarize_days(runs)
    daily_sketches.store_days(days, path)
    daily_sketches.store_days(days.where("run_date = DATE'2026-03-02'"), path)
    both, none = (DAY, DAY + dt.timedelta(days=1)), (DAY - dt.timedelta(days=9), DAY - dt.timedelta(days=8))
    rows = daily_sketches.estimate_spans(daily_sketches.stored_days(spark, path), daily_sketches.spans_of(spark, [both, none])).collect()
    got = {r.first_date: r for r in rows}
    assert got[none[0]][2:] == (0, None, None, None, 0.0)
    row = got[both[0]]
    assert row.ready_runs == 18_900 and abs(row.distinct_emails - 7000) < 350
    assert abs(row.p50 - 1500) <= 30 and abs(row.p90 - 2700) <= 30 and abs(row.p99 - 2970) <= 30


def test_email_faults(spark):
    emails = ["a@b", " a@b", "a@b　", "A@b", "a b@c", "a@b@c", "@b", "", " \t", None, "a@É", "a@b\n", " x"]
    log = attempts_df(spark, [attempt(i, i, 0, 200, json.dumps([user(i, email=e)])) for i, e in enumerate(emails)])
    expected = []
    for i, email in enumerate(emails):
        core = (email or "").strip()
        faults = (not re.fullmatch(r"[^@\s]+@[^@\s]+", core), (email or "") != core, email != (email or "").lower())
        if email is not None and any(faults):
            expected.append((i, DAY, email, *faults))
    got = email_quality(accepted_users(classify_runs(log))).collect()
    assert_same_rows(got, expected)
