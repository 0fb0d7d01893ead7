"""Properties: every run lands in exactly one outcome, and the JSON facts
agree with a plain parse for generated documents."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from ingestkit.functions.json_text import payload_facts_of
from ingestkit.operators.payload import accepted_users, classify_runs, rejected_runs
from ingestkit.sources.tables import read_table


def test_accepted_and_rejected_partition_the_runs(spark, sf001):
    classified = classify_runs(read_table(spark, sf001, "poll_attempts")).cache()
    runs = {(r.endpoint_id, r.run_date) for r in classified.select("endpoint_id", "run_date").collect()}
    accepted = [(r.endpoint_id, r.run_date) for r in accepted_users(classified).collect()]
    rejected = [(r.endpoint_id, r.run_date) for r in rejected_runs(classified).collect()]
    assert len(accepted) + len(rejected) == len(runs)
    assert set(accepted) | set(rejected) == runs
    assert not set(accepted) & set(rejected)
    classified.unpersist()


scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**20), max_value=10**20),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=20),
)
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=8), inner, max_size=4)),
    max_leaves=12,
)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


@settings(max_examples=300, deadline=None)
@given(values, st.sampled_from(["", " ", "\n\t", "\r\n "]))
def test_facts_match_a_plain_parse(value, pad):
    text = pad + json.dumps(value) + pad
    kind, count, first_kind, keys, _ = payload_facts_of(text)
    assert kind == _kind(value)
    if kind == "array":
        assert count == len(value)
        assert first_kind == (_kind(value[0]) if value else None)
        if value and isinstance(value[0], dict):
            assert keys == list(value[0])


@settings(max_examples=200, deadline=None)
@given(values, st.sampled_from(["x", "]", ",", "'", "\x0c"]))
def test_trailing_text_is_invalid(value, tail):
    assert payload_facts_of(json.dumps(value) + tail)[0] == "invalid"
