"""The users table: creation, appends, and whole daily loads on small logs."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from builders import attempt, attempts_df, user
from ingestkit.operators.constraints import PrimaryKeyViolation
from ingestkit.session import scratch_path
from ingestkit.sinks.users_table import append_rows, ensure_table

NOW = dt.datetime(2026, 5, 1, 6, 0)


def new_table(spark):
    return f"users_{uuid.uuid4().hex[:10]}", scratch_path(spark, "users")


def test_ensure_table_creates_once_and_keeps_rows(spark):
    name, location = new_table(spark)
    empty = ensure_table(spark, name, location)
    assert empty.count() == 0
    assert [f.name for f in empty.schema] == ["id", "firstname", "lastname", "email", "created_at"]
    rows = spark.createDataFrame([(1, "A", "B", "c@example.com", NOW)], empty.schema)
    append_rows(rows, name)
    again = ensure_table(spark, name, location)
    assert [tuple(r) for r in again.collect()] == [(1, "A", "B", "c@example.com", NOW)]


def test_append_keeps_text_and_repeats(spark):
    name, location = new_table(spark)
    table = ensure_table(spark, name, location)
    # Made-up names with quotes, backslashes and SQL-looking text.
    tricky = [(1, "O'Brien", 'say "hi"', "a\\b@example.com", NOW), (2, "x'); DROP TABLE users;--", "", None, NOW)]
    append_rows(spark.createDataFrame(tricky, table.schema), name)
    append_rows(spark.createDataFrame([(3, "O'Brien", 'say "hi"', "a\\b@example.com", NOW)], table.schema), name)
    got = sorted(tuple(r) for r in spark.table(name).collect())
    assert got == sorted(tricky + [(3, "O'Brien", 'say "hi"', "a\\b@example.com", NOW)])


def _log(spark):
    day2 = dt.date(2026, 3, 2)
    rows = [
        attempt(1, 10, 0, 200, json.dumps([user(1)])),
        attempt(2, 11, 0, 200, "[]"),
        attempt(3, 12, 0, 200, json.dumps([user(2, first_name="  Pad ")])),
        attempt(4, 10, 0, 200, json.dumps([user(1)]), day=day2),
        attempt(5, 11, 0, 503, None, day=day2),
    ]
    return attempts_df(spark, rows)


def test_append_stops_on_key_violation(spark):
    name, location = new_table(spark)
    table = ensure_table(spark, name, location)
    append_rows(spark.createDataFrame([(1, "A", "B", None, NOW)], table.schema), name)
    bad = spark.createDataFrame([(1, "C", "D", None, NOW)], table.schema)
    from ingestkit.operators.constraints import check_primary_key, require_clean

    with pytest.raises(PrimaryKeyViolation):
        require_clean(check_primary_key(bad, spark.table(name)))


def test_table_rules_default_time_and_length(spark):
    name, location = new_table(spark)
    ensure_table(spark, name, location)
    spark.sql(f"INSERT INTO {name} (id, firstname, lastname, email) VALUES (5, 'a', 'b', NULL)")
    row = spark.table(name).first()
    assert row.created_at is not None and row.email is None
    padded = "x" * 255 + "   "
    spark.sql(f"INSERT INTO {name} (id, firstname, lastname, email) VALUES (6, '{padded}', 'b', 'c')")
    stored = spark.table(name).where("id = 6").first().firstname
    assert stored == "x" * 255
    with pytest.raises(Exception):
        spark.sql(f"INSERT INTO {name} (id, firstname, lastname, email) VALUES (7, '{'y' * 256}', 'b', 'c')")


def test_loads_store_bodies_of_rejected_runs_only(spark):
    from ingestkit.operators.payload import classify_runs, load_columns

    rows = load_columns(classify_runs(_log(spark))).collect()
    assert {(r.reject_reason, r.first_ok_body) for r in rows} == {(None, None), ("empty_array", "[]"), ("not_ready", None)}
