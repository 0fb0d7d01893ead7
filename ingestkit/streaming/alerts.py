"""Alerts for runs that stay without a 200, raised on time and withdrawn when
late attempts prove them wrong.

A run is overdue from 3000 seconds after its earliest known attempt on, unless a
known 200 lies within that time.  Attempts become known in ``received_at`` order.
Each run's earliest attempt, earliest 200 and open alert are kept in the query's
state; an event-time timer raises the alert even if no further attempt of the run
arrives.  A run is forgotten once it has been quiet for as long as an attempt can
take to arrive.

Runs are many and each has little to tell, so they are dealt over a fixed number of
groups, and Spark calls Python once per group, not once per run.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ingestkit.operators.runs import OK_STATUS, READY_TIMEOUT_S, RUN_KEY
from ingestkit.sources.tables import read_parquet_or_empty

# Shipped to Python workers by value: executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERTS_SCHEMA = "endpoint_id BIGINT, run_date DATE, raised_at TIMESTAMP_NTZ, withdrawn_at TIMESTAMP_NTZ, step INT"
# The runs of a group as JSON rows: endpoint, day, and what RunAlert knows (times in
# microseconds; ``step`` counts a run's changes).
_STATE = "runs STRING"
_MICROS = 1_000_000
# Groups over which runs are dealt; fixed, as the state in a checkpoint depends on it.
RUN_GROUPS = 256


class RunAlert:
    """What is known of one run, and the changes of its alerts."""

    def __init__(self, timeout_s: int, first=None, ok=None, raised=None, withdrawn=None, step=0):
        self.timeout = timeout_s * _MICROS
        self.first, self.ok, self.raised, self.withdrawn, self.step = first, ok, raised, withdrawn, step
        self.changes: list[tuple] = []

    def due(self) -> int | None:
        """When the alert has to be raised, if nothing else becomes known."""
        in_time = self.ok is not None and self.ok <= self.first + self.timeout
        return None if in_time else self.first + self.timeout

    def is_open(self) -> bool:
        return self.raised is not None and self.withdrawn is None

    def _change(self, raised: int, withdrawn: int | None) -> None:
        self.raised, self.withdrawn, self.step = raised, withdrawn, self.step + 1
        self.changes.append((raised, withdrawn, self.step))

    def pass_time(self, now: int) -> None:
        """Raise the alert if its time came before ``now``."""
        due = self.due() if self.first is not None else None
        if due is not None and due < now and not self.is_open():
            self._change(due, None)

    def learn(self, now: int, attempts: list[tuple[int, bool]]) -> None:
        """Take in the attempts (time, is a 200) that arrive at one moment."""
        self.pass_time(now)
        self.first = min([t for t, _ in attempts] + ([self.first] if self.first is not None else []))
        answers = [t for t, ok in attempts if ok] + ([self.ok] if self.ok is not None else [])
        self.ok = min(answers, default=None)
        due = self.due()
        overdue = due is not None and due <= now
        if overdue and not self.is_open():
            # An alert withdrawn at this very moment was never interrupted.
            self._change(self.raised if self.withdrawn == now else now, None)
        elif self.is_open() and not overdue:
            self._change(self.raised, now)


def overdue_alerts(
    firsts: DataFrame, timeout_s: int = READY_TIMEOUT_S, ok_status: int = OK_STATUS, arrival_delay: str = "1 minute", quiet_days: int = 6
) -> DataFrame:
    """Stream of alert changes from a stream of first arrivals.

    Each row is an alert as it stands after a change; :func:`latest_alerts` keeps
    the last one.  ``arrival_delay`` is how far ``received_at`` may run behind in
    the stream.  Rows without an attempt_id only advance time.
    """
    clock = F.col("received_at").cast("timestamp")
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    rows = firsts.select(
        F.coalesce("endpoint_id", F.lit(-1)).alias("endpoint_id"),
        F.unix_date(F.coalesce("run_date", F.to_date("received_at"))).alias("day"),
        F.col("attempt_id").isNotNull().alias("is_attempt"),
        micros("polled_at").alias("polled"),
        micros("received_at").alias("received"),
        F.col("status_code").eqNullSafe(ok_status).alias("is_ok"),
        clock.alias("clock"),
    ).withWatermark("clock", arrival_delay)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("endpoint_id", "day"), F.lit(RUN_GROUPS)).cast("int"))

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        runs = {(e, d): RunAlert(timeout_s, *known) for e, d, *known in json.loads(state.get[0])} if state.exists else {}
        arrivals: dict[tuple, dict[int, list]] = {}
        if not state.hasTimedOut:
            for frame in frames:
                frame = frame[frame["is_attempt"]]
                for endpoint, day, received, polled, is_ok in zip(*[frame[c].tolist() for c in ("endpoint_id", "day", "received", "polled", "is_ok")]):
                    arrivals.setdefault((endpoint, day), {}).setdefault(received, []).append((polled, is_ok))
        for run_key, moments in arrivals.items():
            run = runs.setdefault(run_key, RunAlert(timeout_s))
            for now in sorted(moments):
                run.learn(now, moments[now])
        # Nothing older than the watermark arrives any more.
        passed = state.getCurrentWatermarkMs() * 1000
        changes, kept, wakes = [], [], []
        for run_key, run in runs.items():
            quiet = run.first + quiet_days * 86_400 * _MICROS
            if run_key not in arrivals:
                run.pass_time(passed)
            changes += [(*run_key, *change) for change in run.changes]
            if run_key in arrivals or passed < quiet:
                kept.append((*run_key, run.first, run.ok, run.raised, run.withdrawn, run.step))
                due = run.due()
                wakes.append(due if due is not None and not run.is_open() else quiet)
        if kept:
            state.update((json.dumps(kept),))
            state.setTimeoutTimestamp(max(min(wakes) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        if changes:
            endpoints, days, raised, withdrawn, steps = zip(*changes)
            yield pd.DataFrame(
                {
                    "endpoint_id": endpoints,
                    "run_date": np.array(days, "datetime64[D]").tolist(),
                    "raised_at": np.array(raised, "datetime64[us]"),
                    "withdrawn_at": np.array(withdrawn, "datetime64[us]"),
                    "step": steps,
                }
            )

    return dealt.groupBy("part").applyInPandasWithState(follow, ALERTS_SCHEMA, _STATE, "append", GroupStateTimeout.EventTimeTimeout)


def latest_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that a stream of changes has written to ``path``, as they stand
    now; ``withdrawn_at`` is NULL while an alert holds."""
    changes = read_parquet_or_empty(spark, path, ALERTS_SCHEMA)
    latest = changes.groupBy(*RUN_KEY, "raised_at").agg(F.max_by("withdrawn_at", "step").alias("withdrawn_at"))
    # Raised and withdrawn at one moment: its attempts came in two batches.
    return latest.where(F.col("withdrawn_at").isNull() | (F.col("withdrawn_at") > F.col("raised_at")))
