"""Built-in column expressions for text limits, time spans and number text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column width of firstname, lastname and email in the users table.
VARCHAR_LIMIT = 255


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def overlong(value: Column | str, limit: int = VARCHAR_LIMIT) -> Column:
    """True when a value exceeds ``limit`` code points once trailing spaces
    (U+0020) are removed, which a VARCHAR(limit) column refuses."""
    return F.length(F.rtrim(_col(value))) > F.lit(limit)


def fit_varchar(value: Column | str, limit: int = VARCHAR_LIMIT) -> Column:
    """Cut a value whose excess over ``limit`` code points is only trailing
    spaces; shorter values and NULL pass unchanged."""
    v = _col(value)
    return F.when(F.length(v) > F.lit(limit), F.substring(v, 1, limit)).otherwise(v)


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ value, read
    from its calendar fields so that no session time zone (and no daylight
    saving jump) enters the arithmetic."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit(dt.date(1970, 1, 1))).cast("long")
    clock = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long")
    seconds = F.extract(F.lit("SECOND"), t)
    return days * F.lit(86_400_000_000) + clock * F.lit(1_000_000) + (seconds * 1_000_000).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` of two TIMESTAMP_NTZ values in seconds, as a double
    with microsecond precision."""
    micros = wall_micros(end) - wall_micros(start)
    return micros.cast("double") / F.lit(1_000_000.0)


def plus_seconds(ts: Column | str, seconds: int) -> Column:
    """A timestamp moved ``seconds`` later."""
    return _col(ts) + F.make_dt_interval(secs=F.lit(seconds))


def with_python_float_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add column ``target`` holding double ``source`` as Python's ``repr``
    writes it: the shortest digits that read back as the same double,
    positional when 1e-4 <= |x| < 1e16 with at least one digit after the
    point, otherwise ``d.ddde+XX``; NULL becomes ``None``.

    The shortest digits come from trying ``%.Ne`` for N = 0..16 and keeping
    the first text that casts back to the same value.  Each step is its own
    projection so Catalyst keeps the intermediate texts instead of inlining
    them many times over.
    """
    x = F.col(source)
    ax = F.abs(x)
    candidates = [F.format_string(f"%.{p}e", ax) for p in range(17)]
    shortest = F.coalesce(*[F.when(c.cast("double") == ax, c) for c in candidates])
    finite = (ax > 0) & ~F.isnan(x) & (ax != F.lit(float("inf")))
    staged = df.withColumn("__sci", F.when(finite, shortest))
    sci_text = F.col("__sci")
    staged = staged.withColumn(
        "__digits",
        F.regexp_replace(F.regexp_replace(F.substring_index(sci_text, "e", 1), "[.]", ""), "0+$", ""),
    ).withColumn("__exp", F.substring_index(sci_text, "e", -1).try_cast("int"))
    digits, exp = F.col("__digits"), F.col("__exp")
    n = F.length(digits)
    padded = F.rpad(digits, F.greatest(exp + F.lit(1), n), F.lit("0"))
    whole = F.when(exp >= 0, padded.substr(F.lit(1), exp + F.lit(1))).otherwise(F.lit("0"))
    fraction = F.when(
        exp >= 0,
        F.when(n > exp + F.lit(1), digits.substr(exp + F.lit(2), n)).otherwise(F.lit("0")),
    ).otherwise(F.concat(F.repeat(F.lit("0"), -exp - F.lit(1)), digits))
    positional = F.concat(whole, F.lit("."), fraction)
    lead = digits.substr(F.lit(1), F.lit(1))
    mantissa = F.when(n > 1, F.concat(lead, F.lit("."), digits.substr(F.lit(2), n))).otherwise(lead)
    exp_abs = F.abs(exp).cast("string")
    scientific = F.concat(
        mantissa,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), exp_abs)).otherwise(exp_abs),
    )
    magnitude = (
        F.when(sci_text.isNull(), F.lit("0.0"))
        .when((exp >= -4) & (exp < 16), positional)
        .otherwise(scientific)
    )
    sign = F.when(F.startswith(x.cast("string"), F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    text = (
        F.when(x.isNull(), F.lit("None"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.concat(sign, magnitude))
    )
    return staged.withColumn(target, text).drop("__sci", "__digits", "__exp")
