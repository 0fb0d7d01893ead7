"""Strict JSON inspection of response bodies and result lines.

Spark's own JSON readers are lenient in ways that change results here:
``from_json`` accepts single quotes and ignores trailing text, and
``try_parse_json`` accepts trailing text but rejects repeated keys.  The
ingest rules need RFC 8259 JSON with surrounding white space allowed,
repeated keys resolved to the last value, and numbers kept as written.

Each helper below is an Arrow-batched UDF that parses a text column
once per row and returns a small struct of facts about it; all further
classification, filtering and aggregation stays in built-in Spark
expressions.  Apply them after reducing to the rows that need parsing (one
body per run, one line per latest write) so that the Python work grows with
runs rather than with raw rows.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from decimal import Decimal, InvalidOperation
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# The four keys the ingest job reads from element 0 of a payload, in the
# order the users table stores them after renaming.
USER_KEYS = ("id", "first_name", "last_name", "email")

# The UDFs below are shipped to Python workers by value, together with the
# helpers of this module, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BIGINT_MIN = -(2**63)
_BIGINT_MAX = 2**63 - 1


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def loads_strict(text: str):
    """Parse one strict JSON value; raise ValueError when ``text`` is not one.

    Python's parser already refuses single quotes, truncation, trailing text
    and empty input, allows only JSON white space around the value and keeps
    the last of repeated keys.  It accepts NaN and Infinity, which JSON does
    not, so those are refused here; numbers stay as written.
    """
    return json.loads(
        text,
        parse_int=_Number,
        parse_float=_Number,
        parse_constant=_reject_constant,
    )


def json_kind(value) -> str:
    """JSON type name of a parsed value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, _Number):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def compact_json(value) -> str:
    """Compact JSON text of a parsed value, numbers as written.  Works on a
    stack of open parts, so that depth has no limit."""
    quoted = lambda text: json.dumps(text, ensure_ascii=False)
    parts, waiting = [], [value]
    while waiting:
        item = waiting.pop()
        if isinstance(item, _Written):
            parts.append(item.text)
        elif isinstance(item, list):
            inner = [x for v in item for x in (_Written(","), v)][1:]
            waiting += [_Written("]"), *reversed(inner), _Written("[")]
        elif isinstance(item, dict):
            inner = [x for k, v in item.items() for x in (_Written(","), _Written(quoted(k) + ":"), v)][1:]
            waiting += [_Written("}"), *reversed(inner), _Written("{")]
        elif isinstance(item, _Number):
            parts.append(str(item))
        else:
            parts.append(quoted(item))
    return "".join(parts)


class _Written(NamedTuple):
    """A piece of finished JSON text."""

    text: str


def field_text(value):
    """Text stored for a JSON value: a string as is, null as NULL, a number
    as written, anything else as compact JSON."""
    if value is None:
        return None
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return value
    return compact_json(value)


def _storable(text):
    """Arrow needs valid UTF-8; a lone surrogate from a ``\\ud800`` escape
    cannot be encoded, so it becomes U+FFFD."""
    if text is None:
        return None
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "surrogatepass").decode("utf-8", "replace")


# Texts whose parsed values are held as Python objects at one time.
_PARSED_AT_ONCE = 256


def _parsed(texts: pa.Array, parse: Callable, kind: pa.DataType) -> pa.Array:
    """``parse`` of every text.  A batch holds thousands of bodies, whose parsed
    values take many times their room, so they become Arrow data bit by bit."""
    parts = [pa.array([], kind)]
    for start in range(0, len(texts), _PARSED_AT_ONCE):
        parts.append(pa.array([parse(t) for t in texts.slice(start, _PARSED_AT_ONCE).to_pylist()], kind))
    return pa.concat_arrays(parts)


PAYLOAD_FACTS = T.StructType(
    [
        T.StructField("root_kind", T.StringType()),
        T.StructField("element_count", T.IntegerType()),
        T.StructField("first_kind", T.StringType()),
        T.StructField("first_keys", T.ArrayType(T.StringType())),
        T.StructField("first_values", T.ArrayType(T.StringType())),
    ]
)


def payload_facts_of(text, keys=USER_KEYS) -> tuple:
    """Facts about one body: root kind ('invalid' when not strict JSON or
    NULL), the array's element count, the kind of element 0, the distinct
    keys of element 0 when it is an object, and the texts of ``keys`` there
    (NULL where absent or JSON null)."""
    if text is None:
        return ("invalid", None, None, None, None)
    try:
        root = loads_strict(text)
    except (ValueError, RecursionError):
        return ("invalid", None, None, None, None)
    kind = json_kind(root)
    if kind != "array":
        return (kind, None, None, None, None)
    if not root:
        return (kind, 0, None, None, None)
    first = root[0]
    first_kind = json_kind(first)
    if first_kind != "object":
        return (kind, len(root), first_kind, None, None)
    names = [_storable(k) for k in first]
    values = [_storable(field_text(first[k])) if k in first else None for k in keys]
    return (kind, len(root), first_kind, names, values)


def payload_facts(body: Column | str, keys=USER_KEYS) -> Column:
    """Column of PAYLOAD_FACTS for a column of response bodies."""
    keys, names, kind = tuple(keys), PAYLOAD_FACTS.fieldNames(), to_arrow_type(PAYLOAD_FACTS)

    @F.arrow_udf(PAYLOAD_FACTS)
    def _facts(texts: pa.Array) -> pa.Array:
        return _parsed(texts, lambda t: dict(zip(names, payload_facts_of(t, keys))), kind)

    # Said to be non-deterministic so that no filter repeats the parsing.
    return _facts.asNondeterministic()(F.col(body) if isinstance(body, str) else body)


PAYLOAD_ELEMENTS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("missing", T.IntegerType()),
            T.StructField("values", T.ArrayType(T.StringType())),
        ]
    )
)


def payload_elements_of(text, keys=USER_KEYS) -> list | None:
    """Every element of a body that is a strict JSON array: its kind and, of an
    object, how many of ``keys`` it lacks and their texts (NULL where absent or
    JSON null).  None for any other body."""
    try:
        root = None if text is None else loads_strict(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(root, list):
        return None
    elements = []
    for item in root:
        kind = json_kind(item)
        found = item if kind == "object" else {}
        values = [_storable(field_text(found.get(k))) for k in keys]
        elements.append({"kind": kind, "missing": sum(k not in found for k in keys), "values": values})
    return elements


def payload_elements(body: Column | str, keys=USER_KEYS) -> Column:
    """Column of PAYLOAD_ELEMENTS for a column of response bodies."""
    keys, kind = tuple(keys), to_arrow_type(PAYLOAD_ELEMENTS)

    @F.arrow_udf(PAYLOAD_ELEMENTS)
    def _elements(texts: pa.Array) -> pa.Array:
        return _parsed(texts, lambda t: payload_elements_of(t, keys), kind)

    return _elements.asNondeterministic()(F.col(body) if isinstance(body, str) else body)


# A whole string in either kind of quotes; one that never ends takes in the rest.
_QUOTED = re.compile(r'"(?:[^"\\]|\\.)*(?:"|\\?$)|\'((?:[^\'\\]|\\.)*)(\'|\\?$)', re.DOTALL)
_IN_QUOTES = re.compile(r'\\.|"', re.DOTALL)


def double_quoted(text: str) -> str:
    """The text with single-quoted strings written as JSON strings.  Strings that
    never end stay as they are, and with them the text stays invalid."""

    def inner(found: re.Match) -> str:
        return {"\\'": "'", '"': '\\"'}.get(found[0], found[0])

    def rewrite(found: re.Match) -> str:
        return '"' + _IN_QUOTES.sub(inner, found[1]) + '"' if found[2] == "'" else found[0]

    return _QUOTED.sub(rewrite, text)


def leading_array(text: str) -> str | None:
    """The strict JSON array that a text begins with, after white space, without
    what follows; None if there is no whole one."""
    start = len(text) - len(text.lstrip(" \t\n\r"))
    decoder = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=_reject_constant)
    try:
        value, end = decoder.raw_decode(text, start)
    except (ValueError, RecursionError):
        return None
    return text[start:end] if isinstance(value, list) else None


# Ways to mend a body that is not strict JSON, in order of preference.
REPAIRS = {
    "trailing_text": leading_array,
    "quotes": double_quoted,
    "both": lambda text: leading_array(double_quoted(text)),
}


def repaired(body: Column | str, repair: str) -> Column:
    """Bodies after one of REPAIRS; NULL where it finds nothing to keep."""
    mend = REPAIRS[repair]

    @F.pandas_udf(T.StringType())
    def _repaired(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else mend(t) for t in texts], dtype=object)

    return _repaired.asNondeterministic()(F.col(body) if isinstance(body, str) else body)


SUMMARY_FACTS = T.StructType(
    [
        T.StructField("root_kind", T.StringType()),
        T.StructField("total_state", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("average_state", T.StringType()),
        T.StructField("average_age", T.DoubleType()),
    ]
)


def _integral(number: _Number) -> tuple[bool, int | None]:
    """Whether a number is integral, and its value if a BIGINT holds it."""
    try:
        value = Decimal(str(number))
    except InvalidOperation:
        return False, None
    if not value.is_finite():
        return False, None
    # Zeros alone may follow the point.
    digits, exponent = value.as_tuple().digits, value.as_tuple().exponent
    if exponent < 0 and any(digits[exponent:]) or value and value.adjusted() < 0:
        return False, None
    if value.adjusted() > 18:
        return True, None
    as_int = int(value)
    return True, as_int if _BIGINT_MIN <= as_int <= _BIGINT_MAX else None


def summary_facts_of(text) -> tuple:
    """Facts about one result line: root kind, whether total_records is
    'ok' (an integral JSON number), 'absent' or 'bad', its value, and whether
    average_age is 'ok' (a JSON number), 'null', 'absent' or 'bad', with its
    value."""
    if text is None:
        return ("invalid", None, None, None, None)
    try:
        root = loads_strict(text)
    except (ValueError, RecursionError):
        return ("invalid", None, None, None, None)
    kind = json_kind(root)
    if kind != "object":
        return (kind, None, None, None, None)
    total_state, total = "absent", None
    if "total_records" in root:
        raw = root["total_records"]
        integral, total = _integral(raw) if isinstance(raw, _Number) else (False, None)
        total_state = "ok" if integral else "bad"
    average_state, average = "absent", None
    if "average_age" in root:
        raw = root["average_age"]
        if raw is None:
            average_state = "null"
        elif isinstance(raw, _Number):
            average_state, average = "ok", float(raw)
        else:
            average_state = "bad"
    return (kind, total_state, total, average_state, average)


def summary_facts(line: Column | str) -> Column:
    """Column of SUMMARY_FACTS for a column of published JSON lines."""

    @F.pandas_udf(SUMMARY_FACTS)
    def _facts(texts: pd.Series) -> pd.DataFrame:
        rows = [summary_facts_of(t) for t in texts]
        facts = pd.DataFrame(rows, columns=SUMMARY_FACTS.fieldNames(), dtype=object)
        # Not by way of floats, which have no room for large totals.
        return facts.assign(total_records=pd.array([r[2] for r in rows], "Int64"))

    return _facts.asNondeterministic()(F.col(line) if isinstance(line, str) else line)
