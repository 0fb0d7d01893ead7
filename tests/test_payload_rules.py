"""Run outcomes on hand-built runs covering every reject rule."""

from __future__ import annotations

import json

import pytest

from builders import attempt, attempts_df, user
from ingestkit.operators.directory import latest_usable_responses
from ingestkit.operators.payload import (
    classify_runs,
    decode_payload,
    enforce_length,
    first_element,
    overlong_fields,
    project_user,
    rejected_runs,
    require_keys,
    run_outcomes,
)
from ingestkit.operators.profiles import payload_key_profile
from ingestkit.session import BATCH_BYTES

GOOD = json.dumps([user(1), user(2)])

# endpoint_id -> (attempts, expected reason); every body is made up for the test.
CASES = {
    1: ([attempt(1, 1, 0, 200, GOOD)], None),
    2: ([attempt(2, 2, 0, 503, "<html>busy</html>")], "not_ready"),
    3: ([attempt(3, 3, 0, 503, None), attempt(4, 3, 3000, 200, GOOD)], None),
    4: ([attempt(5, 4, 0, 503, None), attempt(6, 4, 3001, 200, GOOD)], "not_ready"),
    5: ([attempt(7, 5, 0, 200, "[{"), attempt(8, 5, 30, 200, GOOD)], "invalid_json"),
    6: ([attempt(9, 6, 0, 200, "[{'id': 1}]")], "invalid_json"),
    7: ([attempt(10, 7, 0, 200, json.dumps(user(3)))], "not_array"),
    8: ([attempt(11, 8, 0, 200, "[]")], "empty_array"),
    9: ([attempt(12, 9, 0, 200, "[7]")], "not_object"),
    10: ([attempt(13, 10, 0, 200, json.dumps([{"first_name": "A", "last_name": "B", "email": "c"}]))], "missing_key"),
    11: ([attempt(14, 11, 0, 200, json.dumps([user(4, email=None)]))], None),
    12: ([attempt(15, 12, 0, 200, json.dumps([user(5, last_name="x" * 256)]))], "too_long"),
    13: ([attempt(16, 13, 0, 200, json.dumps([user(6, last_name="x" * 255 + "   ")]))], None),
    14: ([attempt(17, 14, 0, 200, json.dumps([user(7, first_name="é" * 255)]))], None),
    15: ([attempt(18, 15, 0, 200, "[" + json.dumps(user(8)) + ", junk]")], "invalid_json"),
    16: ([attempt(19, 16, 0, 200, json.dumps([user(9), 7, "junk"]))], None),
    17: ([attempt(20, 17, 0, 201, GOOD), attempt(21, 17, 30, 204, GOOD)], "not_ready"),
    18: ([attempt(22, 18, 0, None, None)], "not_ready"),
    19: ([attempt(23, 19, 0, 503, None), attempt(24, 19, 30, 200, GOOD), attempt(25, 19, 60, 200, "[]")], None),
    20: ([attempt(27, 20, 10, 200, "[]"), attempt(26, 20, 10, 200, GOOD)], None),
    21: ([attempt(28, 21, 0, 200, GOOD), attempt(28, 21, 0, 200, GOOD, received_after=90)], None),
    22: ([attempt(29, 22, 0, 200, json.dumps([user(10, first_name="😀" * 256)]))], "too_long"),
}


@pytest.fixture(scope="module")
def classified(spark):
    rows = [row for runs, _ in CASES.values() for row in runs]
    return classify_runs(attempts_df(spark, rows)).cache()


def test_reasons(classified):
    got = {r.endpoint_id: r.reject_reason for r in run_outcomes(classified).collect()}
    assert got == {k: reason for k, (_, reason) in CASES.items()}


def test_ready_attempt_and_ties(classified):
    ready = {r.endpoint_id: r.ready_attempt_id for r in run_outcomes(classified).collect()}
    assert ready[19] == 24  # the first in-time 200 wins, a later 200 never does
    assert ready[20] == 26  # two 200s at the same moment: the lower attempt id
    assert ready[3] == 4  # exactly 3000 s after the first attempt is in time
    assert ready[4] is None


def test_step_views(classified):
    decode = {r.endpoint_id: (r.reject_reason, r.element_count) for r in decode_payload(classified).collect()}
    assert decode[5] == ("invalid_json", None)
    assert decode[7] == ("not_array", None)
    assert decode[1] == (None, 2)
    first = {r.endpoint_id: (r.reject_reason, r.element_type) for r in first_element(classified).collect()}
    assert first[8] == ("empty_array", None)
    assert first[9] == (None, "number")
    keys = {r.endpoint_id: (r.reject_reason, r.missing_keys) for r in require_keys(classified).collect()}
    assert keys[9] == ("not_object", None)
    assert keys[10] == ("missing_key", ["id"])
    assert keys[11] == (None, [])
    users = {r.endpoint_id: r for r in project_user(classified).collect()}
    assert (users[11].source_id, users[11].email) == ("4", None)
    lengths = {r.endpoint_id: r for r in enforce_length(classified).collect()}
    assert lengths[12].reject_reason == "too_long" and lengths[12].lastname is None
    assert lengths[13].lastname == "x" * 255
    assert lengths[14].firstname == "é" * 255
    fields = {(r.endpoint_id, r.field): r.length for r in overlong_fields(classified).collect()}
    assert fields == {(12, "lastname"): 256, (22, "firstname"): 256}


def test_rejected_runs_keep_first_200_even_when_late(classified):
    rejected = {r.endpoint_id: r for r in rejected_runs(classified).collect()}
    assert rejected[4].attempt_id == 6 and rejected[4].reject_reason == "not_ready"
    assert rejected[5].body == "[{"
    assert rejected[2].attempt_id is None and rejected[2].body is None
    assert 1 not in rejected


def test_time_spans_ignore_the_session_zone(spark):
    import datetime as dt

    from ingestkit.functions.text import seconds_between

    # Across the 2026-03-08 daylight saving jump in New York.
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 8, 1, 59, 0), dt.datetime(2026, 3, 8, 3, 1, 0, 500000))],
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        value = df.select(seconds_between("a", "b")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == 3720.5


@pytest.mark.parametrize("report", [classify_runs, payload_key_profile, latest_usable_responses])
def test_bodies_go_to_workers_a_few_megabytes_at_a_time(spark, report):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.unset(key)
    report(attempts_df(spark, [attempt(1, 1, 0, 200, GOOD)]))
    assert int(spark.conf.get(key)) == BATCH_BYTES
    if before is not None:
        spark.conf.set(key, before)
