"""Physical plans: scans read only needed columns, Python runs once per
body, top-k stays a top-k, and serial ids never funnel rows into one task."""

from __future__ import annotations

import contextlib
import io

import pytest

from ingestkit.operators.serial import assign_serial
from ingestkit.plans import reports
from ingestkit.sources.tables import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_summary_scans_one_column_once(spark, sf001):
    plan = plan_of(reports.summarize_people(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<age:bigint>" in plan


def test_run_classification_parses_each_body_once(spark, sf001):
    plan = plan_of(reports.run_outcomes(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan
    assert "content_type" not in plan.split("ReadSchema:")[1]


def test_top_endpoints_is_a_top_k(spark, sf001):
    plan = plan_of(reports.top_endpoints_by_attempts(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_serial_ids_use_range_partitions(spark, sf001):
    keys = read_table(spark, sf001, "poll_attempts").select("endpoint_id", "run_date").distinct()
    plan = plan_of(assign_serial(keys, ["run_date", "endpoint_id"], 0, partitions=4))
    # Rows are numbered per range partition; only the per-partition sizes
    # (one row per partition) meet in a single task.
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    assert "BroadcastExchange" in plan


@pytest.mark.parametrize(
    "job",
    [
        "dedupe_attempts",
        "run_outcomes",
        "first_ready_response",
        "rejected_runs_plan",
        "endpoint_daily_health",
        "retry_success_runs",
        "missing_runs",
        "attempts_per_run",
        "summary_per_name",
        "read_json_result",
        "payload_shape_profile",
    ],
)
def test_no_job_funnels_rows_into_one_task(spark, sf001, job):
    if job == "rejected_runs_plan":
        from ingestkit.operators.payload import classify_runs, rejected_runs

        df = rejected_runs(classify_runs(read_table(spark, sf001, "poll_attempts")))
    else:
        df = getattr(reports, job)(spark, sf001)
    plan = plan_of(df)
    assert "SinglePartition" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_bodies_are_never_broadcast(spark, sf001):
    plan = plan_of(reports.run_outcomes(spark, sf001))
    for block in plan.split("BroadcastExchange")[1:]:
        assert "body" not in block.split("\n")[0]
