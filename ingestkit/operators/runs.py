"""Per-run readiness: the first in-time 200 response of each run.

A run is one ``(endpoint_id, run_date)``.  The daily job polls an endpoint
until it answers exactly 200 or 3000 seconds have passed since the run's
first attempt, so a run is ready when its earliest 200 (ties to the lower
attempt_id) lies within that timeout.  A later 200 never replaces a late
first one.

The log is first reduced to each attempt's first arrival (see
:mod:`ingestkit.operators.attempts`).  Both facts then come out of one hash
aggregation per run over narrow columns (partial aggregates per task tame a
hot endpoint), and the chosen response's body is joined back by attempt id
(see :func:`run_polls`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.functions.text import plus_seconds, seconds_between, wall_micros
from ingestkit.operators.attempts import first_arrivals

RUN_KEY = ("endpoint_id", "run_date")

# Seconds the daily job keeps polling after a run's first attempt.
READY_TIMEOUT_S = 3000
OK_STATUS = 200
# Join keys over which the failed attempts of one run are dealt.
RUN_PARTS = 16


def attempt_facts(log: DataFrame) -> DataFrame:
    """One row per attempt with the narrow columns run readiness needs."""
    return first_arrivals(log, *RUN_KEY, "polled_at", "status_code")


def ok_responses(log: DataFrame, ok_status: int = OK_STATUS, with_body: bool = True) -> DataFrame:
    """One row per attempt whose first arrival has status ``ok_status``:
    ``_ok_id``, ``_ok_at`` and (optionally) ``_ok_body``.  Other bodies are
    dropped before the shuffle on ``attempt_id``; the first arrival is
    chosen exactly as in :func:`attempt_facts`."""
    body = F.when(F.col("status_code") == ok_status, F.col("body")).alias("body")
    columns = [*RUN_KEY, "polled_at", "status_code"] + (["body"] if with_body else [])
    narrow = log.select("attempt_id", "received_at", *RUN_KEY, "polled_at", "status_code", body)
    firsts = first_arrivals(narrow, *columns).where(F.col("status_code").eqNullSafe(ok_status))
    picked = [F.col("attempt_id").alias("_ok_id"), F.col("polled_at").alias("_ok_at")]
    if with_body:
        picked.append(F.col("body").alias("_ok_body"))
    return firsts.select(*picked)


# A (polled_at, attempt_id) pair packed into one DECIMAL(38,0) that sorts the
# same way: wall-clock microseconds times 10^20 plus the attempt id shifted by
# 2^63 (so it is never negative and stays below 10^20).
_PAIR_SHIFT = "CAST(100000000000000000000 AS DECIMAL(38,0))"
_ID_OFFSET = "CAST(9223372036854775808 AS DECIMAL(38,0))"


def _pair_key(ts: str, attempt_id: str):
    return wall_micros(ts).cast("decimal(38,0)") * F.expr(_PAIR_SHIFT) + (
        F.col(attempt_id).cast("decimal(38,0)") + F.expr(_ID_OFFSET)
    )


def _pair_id(key):
    return ((key % F.expr(_PAIR_SHIFT)) - F.expr(_ID_OFFSET)).cast("bigint")


def run_polls(log: DataFrame, ok_status: int = OK_STATUS, with_body: bool = True) -> DataFrame:
    """One row per run of the attempt log: ``first_polled_at`` and
    ``first_ok``, the earliest attempt with status ``ok_status`` as
    ``struct(polled_at, attempt_id, body)`` (NULL when the run has none;
    ``body`` only ``with_body``).

    The runs are found from narrow first arrivals: the per-run minimum of
    the packed ``(polled_at, attempt_id)`` key is a fixed-width hash
    aggregate with map-side partial results.  The chosen attempt's body is
    then joined back from the 200 responses, which are already partitioned
    by ``attempt_id``, so each body crosses the network once and is never
    broadcast.
    """
    ok = F.col("status_code").eqNullSafe(ok_status)
    per_run = attempt_facts(log).groupBy(*RUN_KEY).agg(
        F.min("polled_at").alias("first_polled_at"),
        F.min(F.when(ok, _pair_key("polled_at", "attempt_id"))).alias("_ok_key"),
    )
    winners = per_run.select(*RUN_KEY, "first_polled_at", _pair_id(F.col("_ok_key")).alias("_ok_id"))
    responses = ok_responses(log, ok_status, with_body)
    fields = [F.col("_ok_at").alias("polled_at"), F.col("_ok_id").alias("attempt_id")]
    if with_body:
        fields.append(F.col("_ok_body").alias("body"))
    # Runs without any 200 have no attempt to fetch; a key made from the run
    # spreads them over all partitions, and the condition keeps them unmatched.
    spread = F.coalesce("_won_id", F.xxhash64(*RUN_KEY))
    winners = winners.withColumnRenamed("_ok_id", "_won_id").withColumn("_fetch_id", spread)
    fetched = (F.col("_fetch_id") == F.col("_ok_id")) & F.col("_won_id").isNotNull()
    joined = winners.join(responses.hint("merge"), fetched, "left")
    first_ok = F.when(F.col("_ok_id").isNotNull(), F.struct(*fields))
    return joined.select(*RUN_KEY, "first_polled_at", first_ok.alias("first_ok"))


def with_readiness(polls: DataFrame, timeout_s: int = READY_TIMEOUT_S) -> DataFrame:
    """Add ``is_ready``: the first 200 exists and came at most ``timeout_s``
    after the run's first attempt (exactly ``timeout_s`` is in time)."""
    in_time = F.col("first_ok.polled_at") <= plus_seconds("first_polled_at", timeout_s)
    return polls.withColumn("is_ready", F.coalesce(in_time, F.lit(False)))


def first_ready_response(attempts: DataFrame, timeout_s: int = READY_TIMEOUT_S) -> DataFrame:
    """Per run, the chosen in-time 200 response or a not-ready row."""
    return ready_response(run_polls(attempts), timeout_s)


def ready_response(polls: DataFrame, timeout_s: int = READY_TIMEOUT_S) -> DataFrame:
    """The chosen response of runs given as :func:`run_polls` rows; works on
    batch and streaming input alike."""
    runs = with_readiness(polls, timeout_s)
    ready = F.col("is_ready")
    return runs.select(
        *RUN_KEY,
        "first_polled_at",
        "is_ready",
        F.when(ready, F.col("first_ok.attempt_id")).alias("attempt_id"),
        F.when(ready, F.col("first_ok.polled_at")).alias("polled_at"),
        F.when(ready, F.col("first_ok.body")).alias("body"),
    )


def late_ready_runs(attempts: DataFrame, timeout_s: int = READY_TIMEOUT_S) -> DataFrame:
    """Runs whose first 200 came after the timeout and so were not ready."""
    runs = run_polls(attempts, with_body=False)
    gap = seconds_between("first_polled_at", "first_ok.polled_at")
    return runs.where(F.col("first_ok").isNotNull() & (gap > F.lit(float(timeout_s)))).select(
        *RUN_KEY,
        "first_polled_at",
        F.col("first_ok.attempt_id").alias("attempt_id"),
        F.col("first_ok.polled_at").alias("polled_at"),
        gap.alias("seconds_after_first"),
    )


def timeout_tradeoff(classified: DataFrame, timeouts: Sequence[int]) -> DataFrame:
    """Ready runs, accepted runs and total seconds waited under each timeout.

    ``classified`` holds all runs judged with the longest of the timeouts.  Each run
    counts once, at the shortest timeout that it meets; running sums over these few
    counts, one per timeout, give the rest.
    """
    micros = wall_micros("ready_polled_at") - wall_micros("first_polled_at")
    limits = F.array(*[F.lit(t) for t in sorted(set(timeouts))])
    counts = classified.select(
        F.array_min(F.filter(limits, lambda t: t.cast("long") * 1_000_000 >= micros)).alias("timeout_seconds"),
        F.lit(1).cast("long").alias("runs"),
        F.col("reject_reason").isNull().cast("long").alias("accepted"),
        micros.alias("micros"),
    )
    none = F.lit(0).cast("long")
    every = classified.sparkSession.range(1).select(F.explode(limits).alias("timeout_seconds"), none, none, none)
    met = counts.union(every).groupBy("timeout_seconds").agg(*[F.sum(c).alias(c) for c in ("runs", "accepted", "micros")])
    upto = Window.orderBy("timeout_seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ready = lambda column: F.sum(F.when(F.col("timeout_seconds").isNotNull(), F.col(column))).over(upto)
    never = F.sum("runs").over(Window.partitionBy()) - ready("runs")
    waited = ready("micros") / F.lit(1_000_000.0) + never * F.col("timeout_seconds")
    return met.select(
        "timeout_seconds", ready("runs").alias("ready_runs"), ready("accepted").alias("accepted_runs"), waited.alias("waited_seconds")
    ).where(F.col("timeout_seconds").isNotNull())


def endpoint_daily_health(attempts: DataFrame, ok_status: int = OK_STATUS) -> DataFrame:
    """Per run: distinct attempts, 200s, failed connections, the first poll
    and seconds until the first 200 (uncapped; NULL without a 200)."""
    distinct = first_arrivals(attempts, *RUN_KEY, "polled_at", "status_code")
    ok = F.col("status_code").eqNullSafe(ok_status)
    per_run = distinct.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("ok_attempts"),
        F.count_if(F.col("status_code").isNull()).alias("failed_connections"),
        F.min("polled_at").alias("first_polled_at"),
        F.min(F.when(ok, F.col("polled_at"))).alias("_first_ok_at"),
    )
    return per_run.select(
        *RUN_KEY,
        "attempts",
        "ok_attempts",
        "failed_connections",
        "first_polled_at",
        seconds_between("first_polled_at", "_first_ok_at").alias("seconds_to_first_200"),
    )


def retry_success_runs(
    attempts: DataFrame, outcomes: DataFrame, ok_status: int = OK_STATUS
) -> DataFrame:
    """Ready runs that had at least one failed attempt before the ready one.

    ``outcomes`` carries each run's ``first_polled_at`` and ready attempt's
    ``ready_polled_at``.  Only failed attempts are joined to their run, and
    those of one run are dealt over ``RUN_PARTS`` join keys, as one run can hold
    an outsized share of all attempts.
    """
    ready = outcomes.where(F.col("ready_attempt_id").isNotNull()).select(
        *RUN_KEY,
        "first_polled_at",
        "ready_polled_at",
        F.explode(F.sequence(F.lit(0), F.lit(RUN_PARTS - 1))).alias("_part"),
    )
    failed = first_arrivals(attempts, *RUN_KEY, "polled_at", "status_code").where(
        ~F.col("status_code").eqNullSafe(ok_status)
    ).withColumn("_part", F.pmod(F.xxhash64("polled_at"), F.lit(RUN_PARTS)))
    before = failed.join(ready, [*RUN_KEY, "_part"]).where(
        F.col("polled_at") < F.col("ready_polled_at")
    )
    counts = before.groupBy(*RUN_KEY, "first_polled_at", "ready_polled_at").agg(
        F.count(F.lit(1)).alias("failed_before")
    )
    return counts.select(
        *RUN_KEY,
        "failed_before",
        seconds_between("first_polled_at", "ready_polled_at").alias("seconds_to_ready"),
    )
