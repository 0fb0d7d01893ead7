"""JSON results and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_result(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines to ``path``, replacing earlier output; NULL
    fields are written as ``null`` rather than dropped, and keys keep the
    column order."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_quarantine(df: DataFrame, path: str, mode: str = "append") -> None:
    """Keep rejected rows as Parquet for inspection and repair."""
    df.write.mode(mode).parquet(path)
