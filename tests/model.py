"""A plain-Python model of the daily ingest rules, used as a brute-force
check of the Spark jobs on whole sample tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

KEYS = ("id", "first_name", "last_name", "email")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def first_arrivals(log: list[dict]) -> list[dict]:
    order = ("received_at", "endpoint_id", "run_date", "polled_at", "status_code", "body", "content_type", "latency_ms")

    def key(row):
        return tuple((row[c] is not None, row[c]) for c in order)

    best: dict = {}
    for row in log:
        cur = best.get(row["attempt_id"])
        if cur is None or key(row) < key(cur):
            best[row["attempt_id"]] = row
    return list(best.values())


class _Num(str):
    pass


def _bad_constant(_):
    raise ValueError("not JSON")


def _text(v):
    if v is None:
        return None
    if isinstance(v, _Num):
        return str(v)
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def outcomes(log: list[dict], timeout_s: int = 3000) -> dict:
    """Run key -> (first_polled_at, ready_attempt_id, reject_reason, texts)."""
    runs: dict = {}
    for a in first_arrivals(log):
        key = (a["endpoint_id"], a["run_date"])
        run = runs.setdefault(key, {"first": a["polled_at"], "ok": None})
        run["first"] = min(run["first"], a["polled_at"])
        if a["status_code"] == 200:
            cand = (a["polled_at"], a["attempt_id"], a["body"])
            if run["ok"] is None or cand[:2] < run["ok"][:2]:
                run["ok"] = cand
    result = {}
    for key, run in runs.items():
        ok = run["ok"]
        ready = ok is not None and (ok[0] - run["first"]).total_seconds() <= timeout_s
        result[key] = (run["first"], ok[1] if ready else None) + _judge(ok[2] if ready else None, ready)
    return result


def _judge(body, ready):
    if not ready:
        return ("not_ready", None)
    try:
        if body is None:
            raise ValueError
        root = json.loads(body, parse_int=_Num, parse_float=_Num, parse_constant=_bad_constant)
    except ValueError:
        return ("invalid_json", None)
    if not isinstance(root, list):
        return ("not_array", None)
    if not root:
        return ("empty_array", None)
    first = root[0]
    if not isinstance(first, dict):
        return ("not_object", None)
    if any(k not in first for k in KEYS):
        return ("missing_key", None)
    texts = [_text(first[k]) for k in KEYS[1:]]
    if any(t is not None and len(t.rstrip(" ")) > 255 for t in texts):
        return ("too_long", None)
    return (None, tuple(t[:255] if t is not None else None for t in texts))
