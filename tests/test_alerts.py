"""Overdue-run alerts against a plain scan of time, on attempts made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from ingestkit.streaming import alerts

TIMEOUT = 3000


def plain_alerts(attempts):
    """Alerts of one run from (received, polled, is a 200), in whole seconds."""
    found, raised = [], None
    for now in sorted({r for r, _, _ in attempts} | {p + TIMEOUT for _, p, _ in attempts}):
        known = [a for a in attempts if a[0] <= now]
        first = min((p for _, p, _ in known), default=None)
        overdue = first is not None and now >= first + TIMEOUT and not any(ok and p <= first + TIMEOUT for _, p, ok in known)
        if overdue and raised is None:
            raised = now
        elif not overdue and raised is not None:
            found.append((raised, now))
            raised = None
    return found + ([(raised, None)] if raised is not None else [])


def test_each_run_equals_a_scan_of_time():
    rng = random.Random(9)
    for _ in range(2000):
        attempts = []
        for _ in range(rng.randrange(1, 7)):
            polled = rng.randrange(0, 9) * 1000
            attempts.append((polled + rng.choice([0, 0, 1000, 3000, 4000, 9000]), polled, rng.random() < 0.4))
        run, states = alerts.RunAlert(TIMEOUT), {}
        for now in sorted({r for r, _, _ in attempts}):
            group = [(p * 10**6, ok) for r, p, ok in attempts if r == now]
            # Attempts of one moment may come in two batches.
            cut = rng.randrange(len(group))
            for part in (group[:cut], group[cut:]):
                if part:
                    run.learn(now * 10**6, part)
        run.pass_time(10**12)
        for raised, withdrawn, _ in run.changes:
            states[raised // 10**6] = withdrawn and withdrawn // 10**6
        assert sorted((r, w) for r, w in states.items() if w is None or w > r) == plain_alerts(attempts)
