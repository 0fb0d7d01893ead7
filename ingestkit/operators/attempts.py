"""Operators over the poll-attempt log.

The log is delivered at least once: an attempt can arrive several times.
Rows sharing an ``attempt_id`` are one attempt, and the attempt's values
are those of its first arrival (earliest ``received_at``); a later copy
normally repeats them, but a damaged copy must not change a result.

:func:`first_arrivals` reduces the log to one row per attempt carrying only
the columns a report needs, so the shuffle on ``attempt_id`` moves narrow
rows; ``attempt_id`` is close to unique, so that shuffle spreads evenly
even when one endpoint or run holds a large share of the log.  Reports then
aggregate attempts with plain partial-plus-final aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.functions.text import seconds_between

ATTEMPT_COLUMNS = (
    "attempt_id",
    "endpoint_id",
    "run_date",
    "polled_at",
    "status_code",
    "body",
    "content_type",
    "latency_ms",
)
RUN_KEY = ("endpoint_id", "run_date")


def first_arrivals(log: DataFrame, *columns: str) -> DataFrame:
    """One row per attempt: ``attempt_id`` and the given columns taken from
    its earliest-received copy (ties broken by the values themselves)."""
    cols = [c for c in columns if c not in ("attempt_id", "received_at")]
    first = F.min(F.struct("received_at", *cols)).alias("_first")
    return log.groupBy("attempt_id").agg(first).select(
        "attempt_id", *[F.col(f"_first.{c}").alias(c) for c in cols]
    )


def dedupe_attempts(log: DataFrame) -> DataFrame:
    """One row per attempt_id: its first arrival, all nine columns."""
    firsts = log.groupBy("attempt_id").agg(
        F.min(F.struct("received_at", *ATTEMPT_COLUMNS[1:])).alias("_first")
    )
    return firsts.select(
        "attempt_id", *[F.col(f"_first.{c}").alias(c) for c in ATTEMPT_COLUMNS[1:]],
        F.col("_first.received_at").alias("received_at"),
    )


def repeated_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts delivered more than once, with the span of their arrivals."""
    return (
        attempts.groupBy("attempt_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("deliveries") > 1)
    )


def late_arrivals(attempts: DataFrame, max_delay_s: int = 3600) -> DataFrame:
    """Deliveries that reached the log more than ``max_delay_s`` after the
    attempt was made; each copy is judged on its own arrival."""
    late = attempts.where(
        F.col("received_at") > F.col("polled_at") + F.make_dt_interval(secs=F.lit(max_delay_s))
    )
    return (
        late.select(
            "attempt_id",
            "received_at",
            "endpoint_id",
            "run_date",
            "polled_at",
            seconds_between("polled_at", "received_at").alias("delay_seconds"),
        )
        .distinct()
    )


def gate_status(attempts: DataFrame, ok_status: int = 200) -> DataFrame:
    """Mark each delivered attempt done only on status exactly ``ok_status``;
    only a done attempt passes its body on as payload."""
    done = F.col("status_code").eqNullSafe(ok_status)
    return attempts.select(
        "attempt_id",
        done.alias("is_done"),
        F.when(done, F.col("body")).alias("payload"),
    )


def status_code_counts(attempts: DataFrame) -> DataFrame:
    """Distinct attempts per status code (NULL for a failed connection) and
    their share of all distinct attempts."""
    per_status = (
        first_arrivals(attempts, "status_code")
        .groupBy("status_code")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )
    # One row per status code: the total is taken over a handful of rows.
    total = F.sum("attempts").over(Window.partitionBy(F.lit(0)))
    return per_status.select(
        "status_code", "attempts", (F.col("attempts") / total).cast("double").alias("share")
    )


def attempts_per_endpoint(attempts: DataFrame) -> DataFrame:
    """Distinct attempts of each endpoint."""
    return (
        first_arrivals(attempts, "endpoint_id")
        .groupBy("endpoint_id")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def top_endpoints_by_attempts(attempts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` endpoints with the most distinct attempts, ties to the lower
    endpoint_id, ranked from 1.  The ordering is a top-k, so each task keeps
    only its own best ``k`` before the merge."""
    top = attempts_per_endpoint(attempts).orderBy(F.desc("attempts"), F.asc("endpoint_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("attempts"), F.asc("endpoint_id")))
    return top.select(rank.cast("int").alias("rank"), "endpoint_id", "attempts")


def attempts_per_run(attempts: DataFrame) -> DataFrame:
    """How many runs needed exactly n distinct attempts, for each n."""
    per_run = (
        first_arrivals(attempts, *RUN_KEY)
        .groupBy(*RUN_KEY)
        .agg(F.count(F.lit(1)).alias("attempts"))
    )
    return per_run.groupBy("attempts").agg(F.count(F.lit(1)).alias("runs"))


def orphan_attempts(attempts: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Endpoints polled but absent from the registry, with their volume."""
    # Aggregated before the join, so that a busy endpoint joins as one row.
    polled = first_arrivals(attempts, "endpoint_id", "run_date", "polled_at").groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("run_date").alias("runs"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )
    return polled.join(endpoints.select("endpoint_id"), "endpoint_id", "left_anti")


def missing_runs(attempts: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Days on which an enabled endpoint, registered by then, has no attempt.

    The calendar spans the smallest to the largest run_date; each endpoint
    expands only over its own registered days, so the expansion is the
    output domain itself rather than a cross product.
    """
    span = attempts.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        return attempts.sparkSession.createDataFrame([], "endpoint_id BIGINT, run_date DATE")
    lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
    start = F.greatest(lo, F.to_date("added_at"))
    expected = endpoints.where(F.col("enabled") & (start <= hi)).select(
        "endpoint_id", F.explode(F.sequence(start, hi)).alias("run_date")
    )
    # Distinct run keys: the partial aggregate drops repeats before the shuffle.
    seen = attempts.select(*RUN_KEY).distinct()
    return expected.join(seen, list(RUN_KEY), "left_anti")
