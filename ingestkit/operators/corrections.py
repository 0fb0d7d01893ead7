"""What late attempts and repaired bodies would change in the daily load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.json_text import REPAIRS, repaired
from ingestkit.operators.attempts import first_arrivals
from ingestkit.operators.payload import STORED_FIELDS, classify_polls
from ingestkit.operators.runs import OK_STATUS, READY_TIMEOUT_S, RUN_KEY, ok_responses
from ingestkit.session import materialize


def _judged(runs: DataFrame, responses: DataFrame, moment: str, timeout_s: int) -> DataFrame:
    """Outcome and ready attempt of each run as seen at one moment."""
    ok = F.col(f"{moment}_ok")
    fetched = runs.where(F.col(f"{moment}_first").isNotNull()).join(responses, ok["attempt_id"] == F.col("_ok_id"), "left")
    first_ok = F.when(ok.isNotNull(), F.struct(ok["polled_at"].alias("polled_at"), ok["attempt_id"].alias("attempt_id"), F.col("_ok_body").alias("body")))
    polls = fetched.select(*RUN_KEY, F.col(f"{moment}_first").alias("first_polled_at"), first_ok.alias("first_ok"))
    return classify_polls(polls, timeout_s).select(
        *RUN_KEY,
        F.coalesce("reject_reason", F.lit("accepted")).alias(f"{moment}_outcome"),
        F.col("ready_attempt_id").alias(f"{moment}_attempt_id"),
    )


def late_data_corrections(log: DataFrame, timeout_s: int = READY_TIMEOUT_S) -> DataFrame:
    """Runs whose outcome or ready attempt differs between their daily load, at
    the midnight that ends their run date, and now.

    Both views come out of one aggregation of the log: an attempt was known at the
    load if its first copy had arrived by then.  Only runs with an attempt that
    came later can differ, so only their responses are fetched and judged.
    """
    firsts = first_arrivals(
        log.withColumn("arrived_at", F.col("received_at")), *RUN_KEY, "polled_at", "status_code", "arrived_at"
    )
    known = F.col("arrived_at") < F.date_add("run_date", 1).cast("timestamp_ntz")
    ok = F.col("status_code").eqNullSafe(OK_STATUS)
    response = F.struct("polled_at", "attempt_id")
    runs = firsts.groupBy(*RUN_KEY).agg(
        F.min(F.when(known, F.col("polled_at"))).alias("early_first"),
        F.min("polled_at").alias("final_first"),
        F.min(F.when(known & ok, response)).alias("early_ok"),
        F.min(F.when(ok, response)).alias("final_ok"),
        F.count_if(~known).alias("late_attempts"),
    )
    runs = materialize(runs.where("late_attempts > 0"), "runs-with-late-attempts")
    wanted = runs.select(F.explode(F.array("early_ok.attempt_id", "final_ok.attempt_id")).alias("attempt_id")).distinct()
    responses = materialize(ok_responses(log.join(wanted, "attempt_id", "left_semi")), "their-responses")
    early = _judged(runs, responses, "early", timeout_s)
    final = _judged(runs, responses, "final", timeout_s)
    same = lambda c: F.col(f"early_{c}").eqNullSafe(F.col(f"final_{c}"))
    return runs.select(*RUN_KEY, "late_attempts").join(final, list(RUN_KEY)).join(early, list(RUN_KEY), "left").where(
        ~(same("outcome") & same("attempt_id"))
    ).select(*RUN_KEY, "early_outcome", "final_outcome", "early_attempt_id", "final_attempt_id", "late_attempts")


def quarantine_repairs(classified: DataFrame, timeout_s: int = READY_TIMEOUT_S) -> DataFrame:
    """Runs rejected as invalid_json that would be accepted with a repaired body,
    with the first repair that achieves it and the user it yields.

    ``trailing_text`` drops what follows the array, ``quotes`` reads single-quoted
    strings, ``both`` does both.  Repaired bodies pass the same checks as all
    others; truncated ones are never completed.
    """
    broken = classified.where(F.col("reject_reason") == "invalid_json")
    broken = materialize(broken.select(*RUN_KEY, "first_polled_at", "ready_polled_at", "ready_attempt_id", "first_ok_body"), "invalid-bodies")
    accepted = []
    for rank, repair in enumerate(REPAIRS):
        response = F.struct(F.col("ready_polled_at").alias("polled_at"), F.col("ready_attempt_id").alias("attempt_id"), repaired("first_ok_body", repair).alias("body"))
        judged = classify_polls(broken.select(*RUN_KEY, "first_polled_at", response.alias("first_ok")), timeout_s)
        accepted.append(judged.where(F.col("reject_reason").isNull()).select(*RUN_KEY, F.lit(rank).alias("rank"), F.lit(repair).alias("repair"), *STORED_FIELDS))
    found = reduce(DataFrame.unionByName, accepted)
    first = found.groupBy(*RUN_KEY).agg(F.min(F.struct("rank", "repair", *STORED_FIELDS)).alias("first"))
    return first.select(*RUN_KEY, "first.repair", *[f"first.{c}" for c in STORED_FIELDS])
