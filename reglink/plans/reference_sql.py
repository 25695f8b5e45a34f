"""Reference SQL stating what jobs return, used to test them.

Each job that SQL can state has a file ``<job>.sql`` beside :mod:`reglink.plans.jobs`,
written for DuckDB over the tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files("reglink.plans")
    return {
        item.name[: -len(".sql")]: item.read_text(encoding="utf-8")
        for item in folder.iterdir()
        if item.name.endswith(".sql")
    }
