"""Estimates stay inside their stated error bounds on whole sample tables."""

from __future__ import annotations

import math

from model import first_arrivals, load, outcomes
from ingestkit.plans import reports


def lower_quantile(values, q):
    ordered = sorted(values)
    k = max(math.ceil(q * len(ordered)), 1)
    return ordered[k - 1]


def test_age_quantiles_within_rank_error(spark, sf001):
    ages = [r["age"] for r in load(sf001, "people") if r["age"] is not None]
    row = reports.approx_age_quantiles(spark, sf001).first()
    for q, got in ((0.5, row.p50), (0.9, row.p90)):
        assert lower_quantile(ages, q - 0.01) <= got <= lower_quantile(ages, q + 0.01)


def test_seconds_to_ready_quantiles(spark, sf001):
    runs = outcomes(load(sf001, "poll_attempts"))
    log = {a["attempt_id"]: a for a in first_arrivals(load(sf001, "poll_attempts"))}
    xs = [(log[r[1]]["polled_at"] - r[0]).total_seconds() for r in runs.values() if r[1] is not None]
    row = reports.approx_seconds_to_ready_quantiles(spark, sf001).first()
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert lower_quantile(xs, q - 0.01) <= got <= lower_quantile(xs, min(q + 0.01, 1.0))


def test_distinct_emails_within_five_percent(spark, sf001):
    runs = outcomes(load(sf001, "poll_attempts"))
    exact = len({r[3][2] for r in runs.values() if r[2] is None and r[3][2] is not None})
    got = reports.approx_distinct_emails(spark, sf001).first()[0]
    assert abs(got - exact) <= 0.05 * exact


def test_heavy_endpoints_bounds(spark, sf001):
    attempts = first_arrivals(load(sf001, "poll_attempts"))
    n = len(attempts)
    per_endpoint = {}
    for a in attempts:
        per_endpoint[a["endpoint_id"]] = per_endpoint.get(a["endpoint_id"], 0) + 1
    got = {r.endpoint_id: r.attempts for r in reports.approx_heavy_endpoints(spark, sf001).collect()}
    for endpoint, count in per_endpoint.items():
        if count >= 0.01 * n:
            assert endpoint in got
        if count < 0.005 * n:
            assert endpoint not in got
    for endpoint, estimate in got.items():
        assert abs(estimate - per_endpoint[endpoint]) <= 0.001 * n


def test_endpoint_latency_quantiles(spark, sf001):
    per_endpoint = {}
    for a in first_arrivals(load(sf001, "poll_attempts")):
        if a["latency_ms"] is not None:
            per_endpoint.setdefault(a["endpoint_id"], []).append(a["latency_ms"])
    got = {r.endpoint_id: r for r in reports.endpoint_latency_quantiles(spark, sf001).collect()}
    assert set(got) == set(per_endpoint)
    for endpoint, values in per_endpoint.items():
        row = got[endpoint]
        assert row.answered == len(values)
        for q, est in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            assert lower_quantile(values, max(q - 0.01, 0.0)) <= est <= lower_quantile(values, min(q + 0.01, 1.0))
