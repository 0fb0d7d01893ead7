"""Reading published results: latest write per path, strict line parsing."""

from __future__ import annotations

import datetime as dt

from ingestkit.sources.results import bad_result_lines, read_json_result
from ingestkit.sources.tables import RESULT_LINES_SCHEMA

T = dt.datetime(2026, 3, 1)


def lines(spark):
    # Made-up published lines, some deliberately malformed.
    rows = [
        (1, "/out/a.json", T, 1, '{"total_records": 5, "average_age": 20.0}'),
        (2, "/out/a.json", T + dt.timedelta(hours=1), 1, '{"average_age": 2.5E1, "total_records": 6.0}'),
        (2, "/out/a.json", T + dt.timedelta(hours=1), 2, '{"total_records": "7"}'),
        (2, "/out/a.json", T + dt.timedelta(hours=1), 3, ""),
        (2, "/out/a.json", T + dt.timedelta(hours=1), 4, "{'total_records': 1}"),
        (2, "/out/a.json", T + dt.timedelta(hours=1), 5, "[1, 2]"),
        (2, "/out/a.json", T + dt.timedelta(hours=1), 6, '{"total_records": 1, "average_age": "x"}'),
        (2, "/out/a.json", T + dt.timedelta(hours=1), 7, ' {"total_records": 0, "average_age": null}\r'),
        (3, "/out/b.json", T, 1, '{"status": "completed", "input": {"total_records": 3}}'),
        (4, "/out/b.json", T, 1, '{"total_records": 9}'),
    ]
    return spark.createDataFrame(rows, RESULT_LINES_SCHEMA)


def test_latest_write_only(spark):
    got = {(r.write_id, r.line_no) for r in read_json_result(lines(spark)).collect()}
    assert got == {(2, n) for n in range(1, 8)} | {(4, 1)}


def test_values(spark):
    got = {(r.write_id, r.line_no): (r.is_object, r.total_records, r.average_age)
           for r in read_json_result(lines(spark)).collect()}
    assert got[(2, 1)] == (True, 6, 25.0)
    assert got[(2, 2)] == (True, None, None)
    assert got[(2, 3)] == (False, None, None)
    assert got[(2, 4)] == (False, None, None)
    assert got[(2, 7)] == (True, 0, None)


def test_bad_lines(spark):
    got = {(r.write_id, r.line_no): r.reason for r in bad_result_lines(lines(spark)).collect()}
    assert got == {
        (2, 2): "bad_total",
        (2, 3): "invalid_json",
        (2, 4): "invalid_json",
        (2, 5): "not_object",
        (2, 6): "bad_average",
    }
