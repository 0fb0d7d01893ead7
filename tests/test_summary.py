"""People summary: golden result, NULL handling, report lines, JSON round trip."""

from __future__ import annotations

import json
import random

import pytest

from ingestkit.functions.text import with_python_float_text
from ingestkit.operators.summary import (
    average,
    count_records,
    format_report,
    summarize,
    summary_per_name,
    wrap_status,
)
from ingestkit.plans.summary_jobs import people_summary, publish_summary, summary_script
from ingestkit.session import scratch_path
from ingestkit.sources.tables import PEOPLE_SCHEMA


def people(spark, rows):
    """A people table from made-up (name, age) rows."""
    return spark.createDataFrame(rows, PEOPLE_SCHEMA)


def test_golden_three_people(spark):
    df = people(spark, [("Alice", 34), ("Bob", 45), ("Charlie", 29)])
    assert tuple(summarize(df).first()) == (3, 36.0)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], (0, None)),
        ([("a", 10), ("b", None), ("c", 20)], (3, 15.0)),
        ([("a", None), (None, None)], (2, None)),
        ([("x", -1), ("x", -1), ("y", 999), ("z", 0)], (4, 997 / 4)),
    ],
)
def test_summary_edge_cases(spark, rows, expected):
    df = people(spark, rows)
    assert tuple(summarize(df).first()) == expected
    assert count_records(df).first()[0] == expected[0]
    assert average(df).first()[0] == expected[1]


def test_report_lines(spark):
    df = people(spark, [("Alice", 34), ("Bob", 45), ("Charlie", 29)])
    row = format_report(summarize(df)).first()
    assert row.count_line == "Spark job processed 3 records"
    assert row.age_line == "Average age: 36.0"
    assert row.summary_line == "Final processing with: {'total_records': 3, 'average_age': 36.0}"
    empty = format_report(summarize(people(spark, []))).first()
    assert empty.summary_line == "Final processing with: {'total_records': 0, 'average_age': None}"


def test_float_text_matches_python_repr(spark):
    rng = random.Random(7)
    values = [47.02040816326531, 1e16, 1.5e16, 9999999999999998.0, 1e-4, 2e-05, 0.0, -0.0, 5e-324,
              float("nan"), float("inf"), float("-inf"), 123456789.125, None]
    values += [rng.uniform(0, 1000) for _ in range(300)]
    values += [10 ** rng.uniform(-6, 15) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    for row in with_python_float_text(df, "x", "t").collect():
        assert row.t == ("None" if row.x is None else repr(row.x))


def test_envelope_keeps_null_average(spark):
    row = wrap_status(summarize(people(spark, []))).first()
    assert row.status == "completed"
    assert tuple(row.input) == (0, None)


def test_json_round_trip_keeps_null_and_overwrites(spark):
    path = scratch_path(spark, "summary-test")
    first = publish_summary(people(spark, [("a", 10)]), path)
    assert tuple(first.first()) == (1, 10.0)
    second = publish_summary(people(spark, [("a", None)]), path)
    assert [tuple(r) for r in second.collect()] == [(1, None)]
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert json.loads(text) == {"total_records": 1, "average_age": None}
    assert text.index("total_records") < text.index("average_age")


def test_people_summary_job_prints_and_wraps(spark):
    printed = []
    out = people_summary(people(spark, [("A", 34), ("B", 45), ("C", 29)]), scratch_path(spark, "ps"), printed.append)
    assert [tuple(r) for r in out.collect()] == [("completed", 3, 36.0)]
    assert printed[0] == "Spark job processed 3 records"
    assert printed[1] == "Average age: 36.0"


def test_summary_script_default_path_setting(spark):
    path = scratch_path(spark, "script-default")
    spark.conf.set("ingestkit.summary.path", path)
    try:
        row = summary_script(people(spark, [("a", 1), ("b", 3)])).first()
    finally:
        spark.conf.unset("ingestkit.summary.path")
    assert tuple(row) == (2, 2.0)
    assert spark.read.json(path).count() == 1


def test_summary_per_name_groups_null_and_exact_names(spark):
    df = people(spark, [("Ann", 10), ("ann", 20), (" Ann", 30), (None, 40), (None, None), ("Ann", None)])
    got = {r.name: (r.people, r.average_age) for r in summary_per_name(df).collect()}
    assert got == {"Ann": (2, 10.0), "ann": (1, 20.0), " Ann": (1, 30.0), None: (2, 40.0)}
