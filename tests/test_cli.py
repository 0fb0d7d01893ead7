"""The command line runs reports, the daily load and the summary."""

from __future__ import annotations

import uuid

from ingestkit.__main__ import REPORTS, main
from ingestkit.session import scratch_path


def test_report_names_cover_the_jobs():
    assert {"run_outcomes", "reject_reason_counts", "dedupe_attempts"} <= set(REPORTS)
    assert not any(name.startswith("_") for name in REPORTS)


def test_report_to_parquet(spark, data_root):
    out = scratch_path(spark, "cli-report")
    assert main(["report", "status_code_counts", "--tables", str(data_root / "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_ingest_and_summary(spark, data_root, capsys):
    tables = str(data_root / "sf0.001")
    table = f"users_{uuid.uuid4().hex[:10]}"
    args = ["ingest", "--tables", tables, "--users-table", table,
            "--users-location", scratch_path(spark, "cli-users"), "--quarantine", scratch_path(spark, "cli-q")]
    ledger = scratch_path(spark, "cli-ledger")
    assert main(args + ["--ledger", ledger]) == 0
    loaded = spark.table(table).count()
    assert loaded > 0
    assert main(args + ["--ledger", ledger]) == 0
    assert spark.table(table).count() == loaded
    assert main(["summary", "--tables", tables, "--out", scratch_path(spark, "cli-summary")]) == 0
    assert "Spark job processed" in capsys.readouterr().out
