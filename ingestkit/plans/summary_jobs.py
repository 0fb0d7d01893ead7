"""The people summary job and its standalone script.

``people_summary`` counts people and averages their age in one scan,
publishes the result as JSON (replacing earlier output, keeping a NULL
average as ``null``), reads the published result back for the next step,
prints the three report lines and returns the completed-status envelope.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.operators.summary import format_report, summarize, wrap_status
from ingestkit.session import scratch_path
from ingestkit.sinks.results import write_json_result
from ingestkit.sources.results import read_summary_json
from ingestkit.sources.tables import PEOPLE_SCHEMA, read_table

# Session setting naming the summary's output path when none is passed.
DEFAULT_PATH_KEY = "ingestkit.summary.path"


def publish_summary(people: DataFrame, path: str) -> DataFrame:
    """Write the summary of ``people`` to ``path`` and return it read back."""
    write_json_result(summarize(people), path)
    return read_summary_json(people.sparkSession, path)


def report_lines(summary: DataFrame) -> list[str]:
    """The three report lines of a one-row summary, as printed by the job."""
    row = format_report(summary).first()
    if row is None:
        return []
    return [row["count_line"], row["age_line"], row["summary_line"]]


def people_summary(people: DataFrame, path: str, echo=print) -> DataFrame:
    """Run the summary job: publish, read back, report, wrap.

    Returns one row: ``status`` 'completed', ``total_records`` and
    ``average_age``.
    """
    published = publish_summary(people, path)
    for line in report_lines(published):
        echo(line)
    envelope = wrap_status(published)
    return envelope.select("status", "input.total_records", "input.average_age")


def default_summary_path(spark: SparkSession) -> str:
    """The configured output path, or ``output.json`` under the warehouse."""
    configured = spark.conf.get(DEFAULT_PATH_KEY, None)
    if configured:
        return configured
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/output.json"


def summary_script(people: DataFrame, output_path: str | None = None) -> DataFrame:
    """Standalone summary: overwrite the JSON result at ``output_path`` (or
    the configured default) and return the summary read back from it."""
    path = output_path or default_summary_path(people.sparkSession)
    return publish_summary(people, path)


def main(argv: list[str] | None = None) -> dict:
    """Command line: ``python -m ingestkit.plans.summary_jobs [OUTPUT_PATH]
    --people PEOPLE_PARQUET``.  Prints and returns the summary as a dict."""
    parser = argparse.ArgumentParser(description="Count people and average their age.")
    parser.add_argument("output_path", nargs="?", default=None)
    parser.add_argument("--people", required=True, help="Parquet location of the people table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("people-summary").getOrCreate()
    people = spark.read.schema(PEOPLE_SCHEMA).parquet(args.people)
    row = summary_script(people, args.output_path).first()
    result = row.asDict() if row is not None else {}
    print(result)
    return result


# Jobs over a folder of tables ----------------------------------------------


def people_summary_job(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The summary job over ``folder``'s people table; without an output
    path it publishes to a new location under the checkpoint folder."""
    path = output_path or scratch_path(spark, "people-summary")
    return people_summary(read_table(spark, folder, "people"), path)


def summary_script_job(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The standalone summary over ``folder``'s people table."""
    people = read_table(spark, folder, "people")
    return summary_script(people, output_path or scratch_path(spark, "summary-script"))


def write_json_result_job(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Publish the people summary and return what the path holds."""
    path = output_path or scratch_path(spark, "json-result")
    return publish_summary(read_table(spark, folder, "people"), path).select(
        F.col("total_records"), F.col("average_age")
    )


if __name__ == "__main__":
    main(sys.argv[1:])
