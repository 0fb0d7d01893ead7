"""Outages: unbroken stretches of attempts at an endpoint without a 200.

The attempts are sorted over all tasks, in ranges of endpoint and time, and each
task scans its range once.  A busy endpoint so fills many ranges.  Only a range's
first and last stretch can go on in its neighbours; these few are joined after the
scan, at most two a range, whatever the size of the log.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.operators.attempts import first_arrivals
from ingestkit.operators.runs import OK_STATUS
from ingestkit.session import materialize

# Shipped to Python workers by value: executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRETCH = (
    "part INT, place BIGINT, endpoint_id BIGINT, failed BOOLEAN, first_attempt_id BIGINT, started_at TIMESTAMP_NTZ, "
    "last_at TIMESTAMP_NTZ, attempts BIGINT, run_dates ARRAY<DATE>, next_at TIMESTAMP_NTZ, is_last BOOLEAN"
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of one sorted range.  ``next_at`` is the time of the
    endpoint's next attempt, if it is in the range."""
    part, place, held = TaskContext.get().partitionId(), 0, None

    def rows(stretches: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(stretches, schema)

    micros = pa.timestamp("us")
    schema = pa.schema(
        [("part", pa.int32()), ("place", pa.int64()), ("endpoint_id", pa.int64()), ("failed", pa.bool_()), ("first_attempt_id", pa.int64()),
         ("started_at", micros), ("last_at", micros), ("attempts", pa.int64()), ("run_dates", pa.list_(pa.date32())), ("next_at", micros), ("is_last", pa.bool_())]
    )
    for batch in batches:
        if not batch.num_rows:
            continue
        endpoint, failed, at, attempt, day = (
            batch.column(c).to_numpy(zero_copy_only=False) for c in ("endpoint_id", "failed", "polled_at", "attempt_id", "run_date")
        )
        starts = np.flatnonzero(np.r_[True, (endpoint[1:] != endpoint[:-1]) | (failed[1:] != failed[:-1])])
        done = []
        for a, b in zip(starts, np.r_[starts[1:], len(at)]):
            days = set(np.unique(day[a:b]).astype("datetime64[D]").tolist())
            if held and (held["endpoint_id"], held["failed"]) == (endpoint[a], failed[a]):
                held.update(last_at=at[b - 1], attempts=held["attempts"] + int(b - a), run_dates=held["run_dates"] | days)
                continue
            if held:
                held["next_at"] = at[a] if held["endpoint_id"] == endpoint[a] else None
                done.append(held | {"run_dates": list(held["run_dates"])})
            held = {
                "part": part, "place": place, "endpoint_id": int(endpoint[a]), "failed": bool(failed[a]), "first_attempt_id": int(attempt[a]),
                "started_at": at[a], "last_at": at[b - 1], "attempts": int(b - a), "run_dates": days, "next_at": None, "is_last": False,
            }
            place += 1
        yield rows(done)
    if held:
        yield rows([held | {"run_dates": list(held["run_dates"]), "is_last": True}])


def _joined(edges: DataFrame) -> DataFrame:
    """Join the stretches at the edges of ranges that belong together.  The window
    holds at most two rows a range."""
    order = Window.orderBy("part", "place")
    same = lambda c: F.lag(c).over(order) == F.col(c)
    goes_on = (F.col("place") == 0) & F.lag("is_last").over(order) & same("endpoint_id") & same("failed")
    after = F.when(F.lead("endpoint_id").over(order) == F.col("endpoint_id"), F.lead("started_at").over(order))
    edges = edges.withColumn("is_new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn(
        "next_at", F.when(F.col("is_last"), after).otherwise(F.col("next_at"))
    )
    edges = edges.withColumn("stretch", F.sum("is_new").over(order))
    first = lambda c: F.min_by(c, F.struct("part", "place")).alias(c)
    last = lambda c: F.max_by(c, F.struct("part", "place")).alias(c)
    return edges.groupBy("stretch").agg(
        *map(first, ("endpoint_id", "failed", "first_attempt_id", "started_at")),
        *map(last, ("last_at", "next_at")),
        F.sum("attempts").alias("attempts"),
        F.array_distinct(F.flatten(F.collect_list("run_dates"))).alias("run_dates"),
    )


def endpoint_outages(log: DataFrame, ok_status: int = OK_STATUS) -> DataFrame:
    """Every outage: its first attempt, when it started, its last failed attempt,
    the 200 that ended it (NULL if none came), and its attempts and run dates.

    Attempts are in order of ``polled_at``, then ``attempt_id``, across run dates.
    """
    order = ["endpoint_id", "polled_at", "attempt_id"]
    tasks = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    attempts = first_arrivals(log, "endpoint_id", "run_date", "polled_at", "status_code")
    failed = ~F.col("status_code").eqNullSafe(ok_status)
    ranges = attempts.select(*order, "run_date", failed.alias("failed")).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    stretches = materialize(ranges.mapInArrow(_scan, _STRETCH), "stretches")
    is_edge = (F.col("place") == 0) | F.col("is_last")
    columns = ["endpoint_id", "failed", "first_attempt_id", "started_at", "last_at", "next_at", "attempts", "run_dates"]
    whole = stretches.where(~is_edge).select(*columns).unionByName(_joined(stretches.where(is_edge)).select(*columns))
    return whole.where("failed").select(
        "endpoint_id",
        "first_attempt_id",
        "started_at",
        F.col("last_at").alias("last_failed_at"),
        F.col("next_at").alias("recovered_at"),
        "attempts",
        F.size("run_dates").cast("bigint").alias("runs"),
    )
