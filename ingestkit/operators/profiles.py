"""Profiles of 200 response bodies, to watch payload drift.

Each attempt counts once, with the status and body of its first arrival;
the body is parsed once per 200 attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.functions.json_text import payload_facts
from ingestkit.operators.attempts import first_arrivals
from ingestkit.operators.runs import OK_STATUS
from ingestkit.session import in_small_batches


def _ok_facts(attempts: DataFrame, ok_status: int = OK_STATUS) -> DataFrame:
    firsts = first_arrivals(in_small_batches(attempts), "status_code", "body")
    ok = firsts.where(F.col("status_code") == ok_status)
    return ok.select("attempt_id", payload_facts("body", ()).alias("facts"))


def payload_shape_profile(attempts: DataFrame, ok_status: int = OK_STATUS) -> DataFrame:
    """Distinct 200 attempts per JSON root kind ('invalid' when not strict
    JSON), with the total top-level elements of the array bodies."""
    shapes = _ok_facts(attempts, ok_status).select(
        F.col("facts.root_kind").alias("root_kind"),
        F.col("facts.element_count").alias("element_count"),
    )
    return shapes.groupBy("root_kind").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.when(F.col("root_kind") == "array", F.sum("element_count").cast("bigint")).alias("elements"),
    )


def payload_key_profile(attempts: DataFrame, ok_status: int = OK_STATUS) -> DataFrame:
    """For 200 bodies whose element 0 is an object: per key name, the
    distinct attempts carrying it and their share of all such attempts."""
    objects = _ok_facts(attempts, ok_status).where(
        (F.col("facts.root_kind") == "array") & (F.col("facts.first_kind") == "object")
    )
    # Each attempt also yields one NULL name, whose count is the number of
    # such attempts; the bodies are then parsed in a single pass.
    names = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("facts.first_keys"))
    pairs = objects.select(F.explode(names).alias("key_name"))
    per_key = pairs.groupBy("key_name").agg(F.count(F.lit(1)).alias("attempts"))
    # One row per distinct key name: the total is read from that small table.
    total = F.max(F.when(F.col("key_name").isNull(), F.col("attempts"))).over(Window.partitionBy(F.lit(0)))
    return per_key.withColumn("_total", total).where(F.col("key_name").isNotNull()).select(
        "key_name", "attempts", (F.col("attempts") / F.col("_total")).cast("double").alias("share")
    )


def content_type_mismatches(attempts: DataFrame, ok_status: int = OK_STATUS) -> DataFrame:
    """Per endpoint, distinct 200 attempts whose declared content type and
    body disagree: declared JSON (any case) with a body that is not strict
    JSON, or a body that is strict JSON declared as something else or not
    declared at all."""
    firsts = first_arrivals(in_small_batches(attempts), "endpoint_id", "status_code", "content_type", "body")
    ok = firsts.where(F.col("status_code") == ok_status).select(
        "endpoint_id",
        F.coalesce(F.lower(F.col("content_type")).contains("json"), F.lit(False)).alias("declared_json"),
        (payload_facts("body", ()).getField("root_kind") != "invalid").alias("is_json"),
    )
    per_endpoint = ok.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("ok_attempts"),
        F.count_if(F.col("declared_json") & ~F.col("is_json")).alias("declared_json_not_json"),
        F.count_if(~F.col("declared_json") & F.col("is_json")).alias("json_not_declared"),
    )
    return per_endpoint.where(
        (F.col("declared_json_not_json") > 0) | (F.col("json_not_declared") > 0)
    )
