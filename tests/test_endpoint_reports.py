"""Outages, corrections, repairs and the user directory against plain loops over
whole sample tables, and on small attempt logs made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from builders import DAY, attempt, attempts_df, user
from compare import assert_same_rows
from model import KEYS, _Num, _bad_constant, _text, first_arrivals, load, outcomes
from ingestkit.functions.json_text import REPAIRS
from ingestkit.operators import corrections, directory, outages
from ingestkit.operators.payload import classify_runs, run_outcomes
from ingestkit.plans import reports
from ingestkit.session import scratch_path
from ingestkit.sinks.versions import publish, read_published
from ingestkit.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])


def rows_of_log(rows):
    names = ("attempt_id", "endpoint_id", "run_date", "polled_at", "status_code", "body", "content_type", "latency_ms", "received_at")
    return [dict(zip(names, r)) for r in rows]


# Outages -------------------------------------------------------------------


def plain_outages(log):
    found, by_endpoint = [], {}
    for a in first_arrivals(log):
        by_endpoint.setdefault(a["endpoint_id"], []).append(a)
    for endpoint, attempts in by_endpoint.items():
        open_ = None
        for a in sorted(attempts, key=lambda a: (a["polled_at"], a["attempt_id"])):
            if a["status_code"] == 200:
                if open_:
                    found.append((endpoint, *open_[:3], a["polled_at"], open_[3], len(open_[4])))
                open_ = None
            else:
                open_ = open_ or [a["attempt_id"], a["polled_at"], None, 0, set()]
                open_[2], open_[3] = a["polled_at"], open_[3] + 1
                open_[4].add(a["run_date"])
        if open_:
            found.append((endpoint, *open_[:3], None, open_[3], len(open_[4])))
    return found


@FOLDERS
def test_outages_equal_a_plain_loop(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    assert_same_rows(reports.endpoint_outages(spark, folder).collect(), plain_outages(load(folder, "poll_attempts")))


def test_outages_that_cross_ranges_of_a_busy_endpoint(spark):
    rng = random.Random(2)
    rows = [attempt(i, 1, 30 * (i // 2), 503, None, DAY + dt.timedelta(i // 300)) for i in range(900)]
    rows += [attempt(1000 + i, 1, 40_000 + i, rng.choice([200, None, 204]), "[]") for i in range(300)]
    rows += [attempt(2000, 2, 0, 200, "[]"), attempt(2001, 3, 0, None, None), attempt(2002, 4, 0, 500, ""), attempt(2002, 4, 0, 200, "", received_after=9)]
    got = outages.endpoint_outages(attempts_df(spark, rows)).collect()
    assert_same_rows(got, plain_outages(rows_of_log(rows)))
    assert max(r.attempts for r in got) > 600  # about four ranges long
    assert outages.endpoint_outages(attempts_df(spark, [])).count() == 0


# Late data -----------------------------------------------------------------


def plain_corrections(log):
    midnight = lambda r: dt.datetime.combine(r["run_date"] + dt.timedelta(days=1), dt.time())
    early = outcomes([r for r in log if r["received_at"] < midnight(r)])
    final, late = outcomes(log), {}
    for a in first_arrivals(log):
        key = (a["endpoint_id"], a["run_date"])
        late[key] = late.get(key, 0) + (a["received_at"] >= midnight(a))
    found = []
    for key, (_, attempt_id, reason, _texts) in final.items():
        before = early.get(key)
        was = (before[2] or "accepted", before[1]) if before else (None, None)
        now = (reason or "accepted", attempt_id)
        if was != now:
            found.append((*key, was[0], now[0], was[1], now[1], late[key]))
    return found


@FOLDERS
def test_corrections_equal_two_separate_judgements(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    log = read_table(spark, folder, "poll_attempts")
    got = corrections.late_data_corrections(log).collect()
    assert_same_rows(got, plain_corrections(load(folder, "poll_attempts")))
    now = {(r.endpoint_id, r.run_date): (r.reject_reason or "accepted", r.ready_attempt_id) for r in run_outcomes(classify_runs(log)).collect()}
    assert all(now[r.endpoint_id, r.run_date] == (r.final_outcome, r.final_attempt_id) for r in got)
    assert all(r.late_attempts >= 1 for r in got)


def test_a_late_earlier_response_replaces_the_user(spark):
    body = lambda i: json.dumps([user(i)])
    day = 86_400
    rows = [
        attempt(1, 1, 60, 200, body(1)), attempt(2, 1, 0, 200, body(2), received_after=day),
        attempt(3, 2, 0, 200, body(3)), attempt(3, 2, 0, 200, "damaged copy", received_after=2 * day),
        attempt(4, 3, 0, 503, None, received_after=day), attempt(5, 4, 0, 503, None), attempt(6, 4, -4000, 503, None, received_after=day),
    ]
    got = corrections.late_data_corrections(attempts_df(spark, rows)).collect()
    assert_same_rows(got, [(1, DAY, "accepted", "accepted", 1, 2, 1), (3, DAY, None, "not_ready", None, None, 1)])


# Repairs -------------------------------------------------------------------


@pytest.mark.parametrize(
    ("body", "repair", "expected"),
    [
        (' [{"a": 1}] and more', "trailing_text", '[{"a": 1}]'),
        ('{"a": 1} []', "trailing_text", None),
        ('[{"a": 1', "trailing_text", None),
        ("[NaN] x", "trailing_text", None),
        ("[{'a': 'it\\'s \"so\"'}]", "quotes", '[{"a": "it\'s \\"so\\""}]'),
        ("[{\"it's\": 'x'}]", "quotes", '[{"it\'s": "x"}]'),
        ("['a', \"b ']", "quotes", '["a", "b \']'),
        ("['never ends]", "quotes", "['never ends]"),
        ("['a'] don't", "both", '["a"]'),
        ("['a', 'b", "both", None),
    ],
)
def test_repaired_text(body, repair, expected):
    assert REPAIRS[repair](body) == expected


def test_repairs_pass_all_later_checks(spark):
    good = json.dumps([user(1)])
    single = good.replace('"', "'")
    bodies = [
        good + " trailing", single, single + " and", good, good[:-5], single[:-5], "[] trailing", "{'id': 1}", "['text']",
        json.dumps([user(1, email="x" * 300)]) + "!", json.dumps([{"id": 1}]) + "!", None, json.dumps([user(1, last_name="x" * 255 + "  ")]) + "!",
    ]
    rows = [attempt(i, i, 0, 200, body) for i, body in enumerate(bodies)] + [attempt(50, 50, 0, 503, single)]
    got = corrections.quarantine_repairs(classify_runs(attempts_df(spark, rows))).collect()
    known = ("First1", "Last1", "u1@example.com")
    long = ("First1", "x" * 255, "u1@example.com")
    assert_same_rows(
        got,
        [(0, DAY, "trailing_text", *known), (1, DAY, "quotes", *known), (2, DAY, "both", *known), (12, DAY, "trailing_text", *long)],
    )


# User directory ------------------------------------------------------------


def plain_directory(log):
    sources = {}
    for a in first_arrivals(log):
        try:
            root = json.loads(a["body"] or "", parse_int=_Num, parse_float=_Num, parse_constant=_bad_constant)
        except ValueError:
            continue
        if a["status_code"] == 200 and isinstance(root, list) and root:
            key = (a["polled_at"], a["attempt_id"])
            if a["endpoint_id"] not in sources or key > sources[a["endpoint_id"]][0]:
                sources[a["endpoint_id"]] = (key, root)
    users, unusable = {}, []
    for endpoint, ((polled_at, attempt_id), root) in sources.items():
        for position, item in enumerate(root):
            texts = [_text(item.get(k)) for k in KEYS] if isinstance(item, dict) else []
            if not isinstance(item, dict):
                unusable.append((endpoint, position, "not_object"))
            elif any(k not in item for k in KEYS):
                unusable.append((endpoint, position, "missing_key"))
            elif item["id"] is None:
                unusable.append((endpoint, position, "null_id"))
            elif any(t is not None and len(t.rstrip(" ")) > 255 for t in texts[1:]):
                unusable.append((endpoint, position, "too_long"))
            else:
                users[endpoint, texts[0]] = (*[t and t[:255] for t in texts[1:]], attempt_id, polled_at)
    return [(*k, *v) for k, v in users.items()], unusable


@FOLDERS
def test_directory_equals_a_plain_loop(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    quarantine = scratch_path(spark, "unusable")
    users, unusable = plain_directory(load(folder, "poll_attempts"))
    assert_same_rows(reports.user_directory(spark, folder, quarantine_path=quarantine).collect(), users)
    assert_same_rows(spark.read.parquet(quarantine).select("endpoint_id", "position", "reason").collect(), unusable)


def test_directory_keeps_the_last_of_a_repeated_id(spark):
    items = [user(1), user(1, id="1", email=None), user(2, id=None), 7, {"id": 3}, user(4, first_name="x" * 256), user(5, id=True)]
    rows = [
        attempt(1, 1, 0, 200, json.dumps([user(9)])), attempt(2, 1, 5000, 200, json.dumps(items)), attempt(3, 1, 6000, 200, "[]"),
        attempt(4, 1, 7000, 503, json.dumps([user(8)])), attempt(5, 2, 0, 200, json.dumps([None])), attempt(6, 3, 0, 200, None),
    ]
    found = directory.response_users(directory.latest_usable_responses(attempts_df(spark, rows + rows[:2])))
    assert [(r.source_id, r.email) for r in directory.current_users(found).orderBy("source_id").collect()] == [("1", None), ("true", "u5@example.com")]
    reasons = [r.reason for r in found.where("endpoint_id = 1").orderBy("position").collect()]
    assert reasons == [None, None, "null_id", "not_object", "missing_key", "too_long", None]


def test_published_versions_replace_each_other(spark):
    root = scratch_path(spark, "published")
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)
    assert publish(spark.range(3), root) == 1
    first = read_published(spark, root)
    assert publish(spark.range(10, 12), root) == 2
    # A write that stopped before its record is never seen.
    spark.range(99).write.parquet(f"{root}/version-3-unfinished")
    assert sorted(r.id for r in read_published(spark, root).collect()) == [10, 11]
    assert first.count() == 3


# Published summaries -------------------------------------------------------


@FOLDERS
def test_drift_equals_a_plain_loop(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    lines = {(r["write_id"], r["line_no"]): r for r in load(folder, "result_lines")}
    series, expected = {}, []
    for row in sorted(lines.values(), key=lambda r: (r["written_at"], r["write_id"])):
        try:
            value = json.loads(row["line"])
        except ValueError:
            continue
        number = lambda v: v if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        total = number(value.get("total_records")) if isinstance(value, dict) else None
        if total is None or total != int(total):
            continue
        average = number(value.get("average_age"))
        old = series.get((row["path"], row["line_no"]))
        moved = average - old[2] if old and None not in (average, old[2]) else None
        expected.append((row["write_id"], row["line_no"], row["path"], int(total), average, old and old[0], old and int(total) - old[1], moved))
        series[row["path"], row["line_no"]] = (row["write_id"], int(total), average)
    assert_same_rows(reports.summary_drift(spark, folder).collect(), expected)
