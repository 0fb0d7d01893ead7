"""Strict JSON facts of response bodies and result lines (pure Python)."""

from __future__ import annotations

import pyarrow as pa
import pytest

from ingestkit.functions import json_text
from ingestkit.functions.json_text import payload_facts_of, summary_facts_of

# A made-up user for the test bodies.
USER = '"id":7,"first_name":"Ann","last_name":"Lee","email":"a@example.com"'


@pytest.mark.parametrize(
    "body, kind",
    [
        (None, "invalid"),
        ("", "invalid"),
        ("   ", "invalid"),
        ("[{" + USER, "invalid"),  # truncated
        ("[{'id':1}]", "invalid"),  # single quotes
        ("[1] trailing", "invalid"),
        ("[NaN]", "invalid"),
        ("﻿[1]", "invalid"),
        ("{" + USER + "}", "object"),
        ('"text"', "string"),
        ("42", "number"),
        ("true", "boolean"),
        ("null", "null"),
        (" \t\r\n[1]\n", "array"),
    ],
)
def test_root_kind(body, kind):
    assert payload_facts_of(body)[0] == kind


def test_array_facts_and_first_values():
    body = "[{" + USER + ',"extra":{"a":[1,2]}}, junk-is-not-here]'
    # The second element is junk, which makes the whole body invalid JSON.
    assert payload_facts_of(body)[0] == "invalid"
    body = "[{" + USER + ',"extra":{"a":[1,2]}}, 7, "x"]'
    kind, count, first_kind, keys, values = payload_facts_of(body)
    assert (kind, count, first_kind) == ("array", 3, "object")
    assert keys == ["id", "first_name", "last_name", "email", "extra"]
    assert values == ["7", "Ann", "Lee", "a@example.com"]


def test_values_keep_text_and_last_repeated_key_wins():
    body = '[{"id":4.50,"first_name":"  Zoë 😀 ","last_name":null,"email":"x","email":"Y@Z"}]'
    _, _, _, keys, values = payload_facts_of(body)
    assert keys == ["id", "first_name", "last_name", "email"]
    assert values == ["4.50", "  Zoë 😀 ", None, "Y@Z"]


def test_non_string_values_become_compact_json():
    body = '[{"id":"s1","first_name":{"a": [1, true]},"last_name":false,"email":["é"]}]'
    values = payload_facts_of(body)[4]
    assert values == ["s1", '{"a":[1,true]}', "false", '["é"]']


def test_empty_array_and_non_object_element():
    assert payload_facts_of("[]")[:3] == ("array", 0, None)
    assert payload_facts_of("[7, {}]")[:3] == ("array", 2, "number")
    assert payload_facts_of('[["x"]]')[:3] == ("array", 1, "array")


@pytest.mark.parametrize(
    "line, expected",
    [
        ('{"total_records": 3, "average_age": 36.0}', ("object", "ok", 3, "ok", 36.0)),
        ('{"total_records": 3.0, "average_age": 1.5E1}', ("object", "ok", 3, "ok", 15.0)),
        ('{"average_age": null, "total_records": 0}', ("object", "ok", 0, "null", None)),
        ('{"total_records": 2}', ("object", "ok", 2, "absent", None)),
        ('{"total_records": "3", "average_age": 1}', ("object", "bad", None, "ok", 1.0)),
        ('{"total_records": 3.5, "average_age": 1}', ("object", "bad", None, "ok", 1.0)),
        ('{"Total_Records": 3, "average_age": "36"}', ("object", "absent", None, "bad", None)),
        ('{"total_records": true}', ("object", "bad", None, "absent", None)),
        ('{"status": "completed", "input": {"total_records": 3}}', ("object", "absent", None, "absent", None)),
        ("{'total_records': 3}", ("invalid", None, None, None, None)),
        ('{"total_records": 3} x', ("invalid", None, None, None, None)),
        ("", ("invalid", None, None, None, None)),
        ("[1]", ("array", None, None, None, None)),
        (' {"total_records": 1e2}\r', ("object", "ok", 100, "absent", None)),
    ],
)
def test_summary_line_facts(line, expected):
    assert summary_facts_of(line) == expected


def test_deep_values_and_huge_numbers():
    deep = '[{"id": ' + "[" * 900 + "1" + "]" * 900 + ', "first_name": "a", "last_name": "b", "email": "c"}]'
    assert payload_facts_of(deep)[4][0] == "[" * 900 + "1" + "]" * 900
    assert summary_facts_of('{"total_records": 1e1000000}')[1:3] == ("ok", None)
    assert summary_facts_of('{"total_records": 9007199254740993}')[2] == 9007199254740993
    assert summary_facts_of('{"total_records": 1.5}')[1] == "bad"
    assert summary_facts_of('{"total_records": 20.0}')[2] == 20


def test_few_parsed_bodies_are_held_at_once():
    held, most = set(), 0

    class Parsed(list):
        def __del__(self):
            held.discard(id(self))

    def parse(text):
        nonlocal most
        value = Parsed([text])
        held.add(id(value))
        most = max(most, len(held))
        return value

    texts = pa.array([str(i) for i in range(5000)] + [None])
    found = json_text._parsed(texts, parse, pa.list_(pa.string()))
    assert found.to_pylist() == [[t] for t in texts.to_pylist()]
    assert most < 1000
