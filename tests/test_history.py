"""User history, persons, merged users and other timeouts against plain loops
over whole sample tables, and on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from pathlib import Path

import pytest

from builders import attempt, attempts_df, user
from compare import assert_same_rows
from model import KEYS, _Num, _bad_constant, _text, first_arrivals, load, outcomes
from ingestkit.operators import directory, history
from ingestkit.operators.groups import linked_groups
from ingestkit.operators.payload import classify_runs
from ingestkit.operators.runs import timeout_tradeoff
from ingestkit.operators.users import merged_users
from ingestkit.plans import reports
from ingestkit.session import checkpoint_dir

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
#: All characters with the Unicode White_Space property.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def address(email):
    core = re.sub(rf"\A[{SPACE}]+|[{SPACE}]+\Z", "", email or "")
    return core.lower() if re.fullmatch(rf"[^@{SPACE}]+@[^@{SPACE}]+", core) else None


def snapshots(log):
    """endpoint -> [(polled_at, attempt_id, {source_id: texts}, all usable)] in order."""
    found = {}
    for a in first_arrivals(log):
        try:
            root = json.loads(a["body"] or "", parse_int=_Num, parse_float=_Num, parse_constant=_bad_constant)
        except ValueError:
            continue
        if a["status_code"] != 200 or not isinstance(root, list) or not root:
            continue
        usable = []
        for item in root:
            if isinstance(item, dict) and all(k in item for k in KEYS) and item["id"] is not None:
                texts = [_text(item[k]) for k in KEYS]
                if not any(t is not None and len(t.rstrip(" ")) > 255 for t in texts[1:]):
                    usable.append((texts[0], tuple(t and t[:255] for t in texts[1:])))
        found.setdefault(a["endpoint_id"], []).append((a["polled_at"], a["attempt_id"], dict(usable), usable))
    return {e: sorted(s, key=lambda x: x[:2]) for e, s in found.items()}


def plain_history(log):
    rows = []
    for endpoint, series in snapshots(log).items():
        open_ = {}
        for at, attempt_id, users, _ in series:
            for i in [i for i, v in open_.items() if users.get(i) != v[0]]:
                texts, first, start, n = open_.pop(i)
                rows.append((endpoint, i, first, *texts, start, at, n))
            for i, texts in users.items():
                old = open_.get(i, (texts, attempt_id, at, 0))
                open_[i] = (*old[:3], old[3] + 1)
        rows += [(endpoint, i, first, *texts, start, None, n) for i, (texts, first, start, n) in open_.items()]
    return rows


def plain_persons(log):
    emails = {}
    for endpoint, series in snapshots(log).items():
        for i, texts in (u for s in series for u in s[3]):
            emails.setdefault((endpoint, i), set()).add(address(texts[2]))
    person = {i: i for i in emails}

    def root(i):
        while person[i] != i:
            i = person[i]
        return i

    holder = {}
    for i in sorted(emails):
        for email in emails[i] - {None}:
            a, b = sorted((root(i), root(holder.setdefault(email, i))))
            person[b] = a
    size = {}
    for i in emails:
        size[root(i)] = size.get(root(i), 0) + 1
    return [(*i, *root(i), size[root(i)]) for i in emails]


def plain_merged(users):
    persons = {}
    for r in users:
        mail = address(r["email"])
        persons.setdefault(("mail", mail) if mail else ("id", r["id"]), []).append(r)
    rows = []
    for (kind, key), members in persons.items():
        last = max(members, key=lambda r: r["id"])
        times = [r["created_at"] for r in members if r["created_at"]]
        rows.append((min(r["id"] for r in members), last["firstname"], last["lastname"], key if kind == "mail" else last["email"], min(times, default=None), max(times, default=None), len(members)))
    return rows


@FOLDERS
def test_reports_equal_plain_loops(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    log = load(folder, "poll_attempts")
    got = reports.user_history(spark, folder).collect()
    assert_same_rows(got, plain_history(log))
    current = {(r.endpoint_id, r.source_id, r.firstname, r.lastname, r.email) for r in got if r.valid_to is None}
    assert current == {tuple(r)[:5] for r in reports.user_directory(spark, folder).collect()}
    assert_same_rows(reports.person_identities(spark, folder).collect(), plain_persons(log))
    assert_same_rows(reports.merged_users(spark, folder).collect(), plain_merged(load(folder, "stored_users")))


@FOLDERS
def test_timeouts_equal_runs_judged_one_by_one(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    log = load(folder, "poll_attempts")
    polled = {a["attempt_id"]: a["polled_at"] for a in first_arrivals(log)}
    expected = []
    for t in (30, 600, 3000, 6000):
        runs = outcomes(log, t).values()
        waited = sum((polled[r[1]] - r[0]).total_seconds() if r[1] is not None else t for r in runs)
        expected.append((t, sum(r[1] is not None for r in runs), sum(r[2] is None for r in runs), waited))
    got = [tuple(r) for r in reports.timeout_tradeoff(spark, folder, (30, 600, 3000, 6000)).collect()]
    assert [r[:3] for r in sorted(got)] == [r[:3] for r in expected]
    assert [r[3] for r in sorted(got)] == pytest.approx([r[3] for r in expected])


def test_users_that_change_leave_and_return(spark):
    ada, eve = user(1), user(2, last_name=None)
    bodies = [[ada, eve], [ada, eve], [eve], [ada, user(2)], ["odd"], [ada, user(2), eve], [ada, eve]]
    rows = [attempt(10 + i, 1, 60 * i, 200, json.dumps(b)) for i, b in enumerate(bodies)]
    rows += [attempt(30, 1, 90, 500, None), attempt(31, 1, 95, 200, "[]"), attempt(32, 2, 5, 200, json.dumps([ada]))]
    log = attempts_df(spark, rows)
    responses = directory.usable_responses(log)
    got = history.user_history(responses, directory.response_users(responses)).collect()
    assert sorted((r.endpoint_id, r.source_id, r.first_attempt_id, r.snapshots, r.valid_to is None) for r in got) == [
        (1, "1", 10, 2, False), (1, "1", 13, 1, False), (1, "1", 15, 2, True),
        (1, "2", 10, 3, False), (1, "2", 13, 1, False), (1, "2", 15, 2, True), (2, "1", 32, 1, True),
    ]


def test_history_stores_no_texts_on_the_way(spark):
    log = attempts_df(spark, [attempt(i, 1, i, 200, json.dumps([user(1), user(2)])) for i in range(5)])
    root = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(root.iterdir())
    responses = directory.usable_responses(log)
    assert history.user_history(responses, directory.response_users(responses)).count() == 2
    stored = [spark.read.parquet(str(p)).columns for p in set(root.iterdir()) - before]
    assert stored and not {"body", "email"} & {c for columns in stored for c in columns}


def test_empty_tables(spark):
    log = attempts_df(spark, [])
    responses = directory.usable_responses(log)
    users = directory.response_users(responses)
    assert history.user_history(responses, users).count() == history.person_identities(users).count() == 0
    assert [tuple(r) for r in timeout_tradeoff(classify_runs(log, 60), (30, 60)).orderBy("timeout_seconds").collect()] == [(30, 0, 0, 0.0), (60, 0, 0, 0.0)]


def test_rows_without_a_usable_email_stay_apart(spark):
    day = dt.datetime(2026, 3, 1)
    rows = [(1, "A", None, " Ann@x.org", day), (2, "B", "C", "ann@X.org ", None), (3, "D", None, None, None), (4, "D", None, None, day), (5, "E", None, "no mail", day), (6, "E", None, "no mail", day)]
    got = merged_users(spark.createDataFrame(rows, "id bigint, firstname string, lastname string, email string, created_at timestamp_ntz")).collect()
    assert sorted((r.id, r.firstname, r.email or "", r.copies) for r in got) == [
        (1, "B", "ann@x.org", 2), (3, "D", "", 1), (4, "D", "", 1), (5, "E", "no mail", 1), (6, "E", "no mail", 1)
    ]


def test_linked_groups_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    rng.shuffle(links)
    got = {r.member: r.least for r in linked_groups(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)} | {201: 200, 202: 200}
