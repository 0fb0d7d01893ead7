"""Run outcomes and ingested users equal a plain-Python model on whole tables."""

from __future__ import annotations

import pytest

from model import load, outcomes
from ingestkit.operators.payload import accepted_users, classify_runs, run_outcomes
from ingestkit.sources.tables import read_table


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_run_outcomes_and_users(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    expected = outcomes(load(folder, "poll_attempts"))
    classified = classify_runs(read_table(spark, folder, "poll_attempts")).cache()
    got = {
        (r.endpoint_id, r.run_date): (r.first_polled_at, r.ready_attempt_id, r.reject_reason)
        for r in run_outcomes(classified).collect()
    }
    assert got == {k: v[:3] for k, v in expected.items()}
    users = {
        (r.endpoint_id, r.run_date): (r.firstname, r.lastname, r.email)
        for r in accepted_users(classified).collect()
    }
    assert users == {k: v[3] for k, v in expected.items() if v[2] is None}
    classified.unpersist()


def test_content_type_mismatches(spark, data_root):
    import json

    from model import first_arrivals
    from ingestkit.plans import reports

    folder = str(data_root / "sf0.01")

    def strict(body):
        if body is None:
            return False
        try:
            json.loads(body, parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
            return True
        except ValueError:
            return False

    expected = {}
    for a in first_arrivals(load(folder, "poll_attempts")):
        if a["status_code"] != 200:
            continue
        declared = "json" in (a["content_type"] or "").lower()
        is_json = strict(a["body"])
        row = expected.setdefault(a["endpoint_id"], [0, 0, 0])
        row[0] += 1
        row[1] += declared and not is_json
        row[2] += is_json and not declared
    expected = {k: tuple(v) for k, v in expected.items() if v[1] or v[2]}
    got = {
        r.endpoint_id: (r.ok_attempts, r.declared_json_not_json, r.json_not_declared)
        for r in reports.content_type_mismatches(spark, folder).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_payload_profiles(spark, data_root, folder_name):
    import json

    from model import first_arrivals
    from ingestkit.plans import reports

    folder = str(data_root / folder_name)

    def parse(body):
        if body is None:
            return "invalid", None
        try:
            v = json.loads(body, parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
        except ValueError:
            return "invalid", None
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")
        return kind, v

    shapes, keys, objects = {}, {}, 0
    for a in first_arrivals(load(folder, "poll_attempts")):
        if a["status_code"] != 200:
            continue
        kind, v = parse(a["body"])
        n, e = shapes.get(kind, (0, 0))
        shapes[kind] = (n + 1, e + (len(v) if kind == "array" else 0))
        if kind == "array" and v and isinstance(v[0], dict):
            objects += 1
            for k in set(v[0]):
                keys[k] = keys.get(k, 0) + 1
    got_shapes = {r.root_kind: (r.attempts, r.elements) for r in reports.payload_shape_profile(spark, folder).collect()}
    assert got_shapes == {k: (n, e if k == "array" else None) for k, (n, e) in shapes.items()}
    got_keys = {r.key_name: (r.attempts, r.share) for r in reports.payload_key_profile(spark, folder).collect()}
    assert got_keys == {k: (n, n / objects) for k, n in keys.items()}
