"""People summary: count rows and average ages, report and wrap the result.

The summary is one global aggregate (``count(*)`` and ``avg(age)``) so the
table is scanned once, with a partial aggregate per task and a single final
merge.  Only the ``age`` column is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.text import with_python_float_text

SUMMARY_SCHEMA = "total_records BIGINT, average_age DOUBLE"


def count_records(people: DataFrame) -> DataFrame:
    """Every row, whatever its values."""
    return people.agg(F.count(F.lit(1)).alias("total_records"))


def average(people: DataFrame, column: str = "age", alias: str = "average_age") -> DataFrame:
    """Unrounded mean of the non-NULL values as a double; NULL when none."""
    return people.agg(F.avg(column).cast("double").alias(alias))


def summarize(people: DataFrame, column: str = "age") -> DataFrame:
    """``total_records`` then ``average_age`` in one record, one scan."""
    return people.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg(column).cast("double").alias("average_age"),
    )


def format_report(summary: DataFrame) -> DataFrame:
    """Add the job's three report lines to each summary row:
    ``Spark job processed N records``, ``Average age: X`` and
    ``Final processing with: {'total_records': N, 'average_age': X}``, with
    X written as Python writes a float (``None`` when NULL)."""
    staged = with_python_float_text(summary, "average_age", "_x")
    n = F.col("total_records").cast("string")
    x = F.col("_x")
    return staged.select(
        "total_records",
        "average_age",
        F.concat(F.lit("Spark job processed "), n, F.lit(" records")).alias("count_line"),
        F.concat(F.lit("Average age: "), x).alias("age_line"),
        F.concat(
            F.lit("Final processing with: {'total_records': "),
            n,
            F.lit(", 'average_age': "),
            x,
            F.lit("}"),
        ).alias("summary_line"),
    )


def wrap_status(summary: DataFrame, status: str = "completed") -> DataFrame:
    """Nest each summary row under ``input`` beside a constant ``status``."""
    return summary.select(
        F.lit(status).alias("status"),
        F.struct("total_records", "average_age").alias("input"),
    )


def summary_per_name(people: DataFrame) -> DataFrame:
    """Rows and mean age per exact name; NULL names form one group."""
    return people.groupBy("name").agg(
        F.count(F.lit(1)).alias("people"),
        F.avg("age").cast("double").alias("average_age"),
    )


def repeated_people_rows(people: DataFrame) -> DataFrame:
    """(name, age) pairs entered more than once, NULL equal to NULL."""
    return (
        people.groupBy("name", "age")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
