"""Command line for the jobs.

``python -m ingestkit report NAME --tables FOLDER --out PATH`` runs a report
over a folder of tables and writes it as Parquet (or shows its first rows
without ``--out``).  ``python -m ingestkit ingest`` runs the daily load into a
users table, and ``python -m ingestkit summary`` publishes the people summary.
Submit with ``spark-submit`` on a cluster; the session comes from the
launcher.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ingestkit.plans import reports, summary_jobs
from ingestkit.plans.ingest import user_ingest
from ingestkit.sources.tables import read_table

REPORTS = sorted(
    name
    for name, job in vars(reports).items()
    if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == reports.__name__
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ingestkit", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("report", help="run a report over a tables folder")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    report.add_argument("--out", help="write the result here as Parquet")

    ingest = commands.add_parser("ingest", help="append the users of ready, valid runs")
    ingest.add_argument("--tables", required=True)
    ingest.add_argument("--users-table", required=True, help="catalog name of the users table")
    ingest.add_argument("--users-location", help="location used when the table is created")
    ingest.add_argument("--quarantine", required=True, help="where rejected runs are appended")
    ingest.add_argument("--ledger", help="record of loaded runs; makes a rerun append nothing twice")

    summary = commands.add_parser("summary", help="publish the people summary as JSON")
    summary.add_argument("--tables", required=True)
    summary.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ingestkit-{args.command}").getOrCreate()
    if args.command == "report":
        result = getattr(reports, args.name)(spark, args.tables)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(20, truncate=False)
    elif args.command == "ingest":
        done = user_ingest(
            spark,
            read_table(spark, args.tables, "poll_attempts"),
            args.users_table,
            args.quarantine,
            users_location=args.users_location,
            ledger_path=args.ledger,
        )
        print(f"appended {done.appended.count()} users")
    else:
        summary_jobs.people_summary(read_table(spark, args.tables, "people"), args.out).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
