"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each ``<job>.sql`` file computes what the job of the same name returns,
over views named after the tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
