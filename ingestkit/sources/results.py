"""Published summary results: reading them back and checking their lines.

A summary path is overwritten by each later write, so only the latest write
of each path is live: the write with the greatest ``written_at``, ties to
the greater ``write_id``.  The latest write per path is a per-path
aggregate; the lines are then kept with a semi join on ``write_id``, and each
live line is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.json_text import summary_facts
from ingestkit.operators.serial import with_previous
from ingestkit.operators.summary import SUMMARY_SCHEMA


def read_summary_json(spark: SparkSession, path: str, schema: str = SUMMARY_SCHEMA) -> DataFrame:
    """Read a summary written by :func:`ingestkit.sinks.results.write_json_result`
    with a fixed schema, so column order and types never depend on the file."""
    return spark.read.schema(schema).json(path)


def latest_writes(result_lines: DataFrame) -> DataFrame:
    """The ``write_id`` of each path's latest write."""
    writes = result_lines.select("path", "write_id", "written_at").distinct()
    return writes.groupBy("path").agg(
        F.max_by("write_id", F.struct("written_at", "write_id")).alias("write_id")
    )


def live_lines(result_lines: DataFrame) -> DataFrame:
    """Lines of each path's latest write, one row per (write_id, line_no)."""
    latest = latest_writes(result_lines).select("write_id")
    lines = result_lines.join(latest, "write_id", "left_semi")
    return lines.dropDuplicates(["write_id", "line_no"])


def parsed_lines(result_lines: DataFrame) -> DataFrame:
    """Live lines with the facts of their JSON text."""
    return live_lines(result_lines).select(
        "path", "write_id", "line_no", summary_facts("line").alias("facts")
    )


def read_json_result(result_lines: DataFrame) -> DataFrame:
    """One row per live line: whether it is a JSON object and its
    ``total_records`` (an integral JSON number) and ``average_age`` (any JSON
    number) under their exact key names; strings never convert."""
    facts = parsed_lines(result_lines)
    is_object = F.col("facts.root_kind") == "object"
    return facts.select(
        "path",
        "write_id",
        "line_no",
        is_object.alias("is_object"),
        F.when(is_object, F.col("facts.total_records")).alias("total_records"),
        F.when(is_object, F.col("facts.average_age")).alias("average_age"),
    )


def bad_result_lines(result_lines: DataFrame) -> DataFrame:
    """Live lines that are not usable summaries, with the first failing
    reason: ``invalid_json``, ``not_object``, ``bad_total`` or
    ``bad_average`` (an absent or null average is usable)."""
    facts = parsed_lines(result_lines)
    kind = F.col("facts.root_kind")
    reason = (
        F.when(kind == "invalid", "invalid_json")
        .when(kind != "object", "not_object")
        .when(F.col("facts.total_state") != "ok", "bad_total")
        .when(F.col("facts.average_state") == "bad", "bad_average")
    )
    return facts.select("write_id", "line_no", "path", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def summary_drift(result_lines: DataFrame) -> DataFrame:
    """Every summary ever published, with its change against the one it replaced.

    Lines sharing ``path`` and ``line_no`` are one series, in order of
    ``written_at``, then ``write_id``.  Lines without a usable total are passed
    over.  Changes are NULL for the first summary of a series, and the average's
    also where either average is.
    """
    lines = result_lines.dropDuplicates(["write_id", "line_no"])
    facts = lines.select("write_id", "line_no", "path", "written_at", summary_facts("line").alias("facts"))
    summaries = facts.select(
        "write_id", "line_no", "path", "written_at", F.col("facts.total_records").alias("total_records"), F.col("facts.average_age").alias("average_age")
    ).where(F.col("total_records").isNotNull())
    drift = with_previous(summaries, ["path", "line_no"], ["written_at", "write_id"], ["write_id", "total_records", "average_age"])
    change = lambda c: F.col(c) - F.col(f"previous_{c}")
    return drift.select(
        "write_id",
        "line_no",
        "path",
        "total_records",
        "average_age",
        "previous_write_id",
        change("total_records").alias("records_change"),
        change("average_age").alias("average_change"),
    )
