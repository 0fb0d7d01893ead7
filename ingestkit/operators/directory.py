"""The current users of every endpoint, from its latest usable response.

Where the daily load keeps one user a run, the directory keeps all elements of
the array, each judged by the load's own rules.  All 200 bodies are parsed where
they are read; only flags are shuffled to find each endpoint's latest usable
one, and only those bodies are fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.json_text import payload_elements, payload_facts
from ingestkit.functions.text import VARCHAR_LIMIT, fit_varchar, overlong
from ingestkit.operators.payload import STORED_FIELDS, USER_FIELDS
from ingestkit.operators.runs import OK_STATUS
from ingestkit.operators.serial import assign_serial
from ingestkit.session import in_small_batches, materialize


def _usable_arrivals(log: DataFrame, ok_status: int) -> DataFrame:
    """First arrivals of the attempts with a 200 and a non-empty JSON array; the
    hash ``content`` stands for the body."""
    ok = F.col("status_code").eqNullSafe(ok_status)
    usable = F.coalesce(payload_facts(F.when(ok, F.col("body")), ())["element_count"] > 0, F.lit(False))
    arrival = F.struct("received_at", "endpoint_id", "polled_at", F.xxhash64("body").alias("content"), "usable")
    firsts = in_small_batches(log).withColumn("usable", usable).groupBy("attempt_id").agg(F.min(arrival).alias("first"))
    return firsts.where("first.usable").select("attempt_id", "first.*")


def _with_bodies(log: DataFrame, chosen: DataFrame, ok_status: int) -> DataFrame:
    """endpoint_id, attempt_id, polled_at and body of the chosen first arrivals."""
    rows = log.where(F.col("status_code") == ok_status).select("attempt_id", "received_at", F.xxhash64("body").alias("content"), "body")
    found = rows.join(chosen, ["attempt_id", "received_at", "content"])
    return found.select("endpoint_id", "attempt_id", "polled_at", "body")


def latest_usable_responses(log: DataFrame, ok_status: int = OK_STATUS) -> DataFrame:
    """endpoint_id, attempt_id, polled_at and body of each endpoint's latest
    attempt with a 200 and a non-empty JSON array; ties go to the greater
    attempt_id.  Whether the run was ready in time does not matter."""
    latest = _usable_arrivals(log, ok_status).groupBy("endpoint_id").agg(
        F.max(F.struct("polled_at", "attempt_id", "received_at", "content")).alias("source")
    )
    # Stored first: with its size known, Spark can send it to the bodies.
    latest = materialize(latest.select("endpoint_id", "source.*"), "latest-responses")
    return _with_bodies(log, latest, ok_status).dropDuplicates(["endpoint_id"])


def usable_responses(log: DataFrame, ok_status: int = OK_STATUS) -> DataFrame:
    """The same columns for every attempt with a 200 and a non-empty JSON array, and
    its ``number`` in order of endpoint_id, polled_at and attempt_id.

    The arrivals are numbered without their bodies.  Copies are dropped by the keys
    that the bodies are joined by, so each body is moved once.
    """
    order = ["endpoint_id", "polled_at", "attempt_id"]
    numbered = assign_serial(_usable_arrivals(log, ok_status), order, id_column="number")
    content = ["attempt_id", "received_at", "content"]
    rows = log.where(F.col("status_code") == ok_status).select("attempt_id", "received_at", F.xxhash64("body").alias("content"), "body")
    found = rows.groupBy(*content).agg(F.first("body").alias("body")).join(numbered.hint("merge"), content)
    return found.select("endpoint_id", "attempt_id", "polled_at", "number", "body")


def response_users(responses: DataFrame, limit: int = VARCHAR_LIMIT) -> DataFrame:
    """One row per element of the responses' arrays: its ``position`` from 0, the
    user's texts as a load would store them, and ``reason``, NULL if it is usable,
    else the first of not_object, missing_key, null_id and too_long.  Other columns
    of the responses are kept."""
    kept = [c for c in responses.columns if c != "body"]
    items = in_small_batches(responses).select(*kept, F.posexplode(payload_elements("body")).alias("position", "item"))
    texts = [F.col("item.values")[i].alias(name) for i, (_, name) in enumerate(USER_FIELDS)]
    items = items.select(*kept, "position", "item.kind", "item.missing", *texts)
    too_long = F.lit(False)
    for name in STORED_FIELDS:
        too_long = too_long | F.coalesce(overlong(name, limit), F.lit(False))
    reason = (
        F.when(F.col("kind") != "object", "not_object")
        .when(F.col("missing") > 0, "missing_key")
        .when(F.col("source_id").isNull(), "null_id")
        .when(too_long, "too_long")
    )
    items = items.withColumn("reason", reason)
    stored = {name: F.when(F.col("reason").isNull(), fit_varchar(name, limit)).otherwise(F.col(name)) for name in STORED_FIELDS}
    return items.withColumns(stored).drop("kind", "missing")


def current_users(users: DataFrame) -> DataFrame:
    """The usable rows of :func:`response_users`, one per endpoint and source_id:
    of a repeated id the last element counts, with all of its values."""
    last = F.max(F.struct("position", *STORED_FIELDS, "attempt_id", "polled_at")).alias("last")
    kept = users.where(F.col("reason").isNull()).groupBy("endpoint_id", "source_id").agg(last)
    return kept.select("endpoint_id", "source_id", *[f"last.{c}" for c in (*STORED_FIELDS, "attempt_id", "polled_at")])
