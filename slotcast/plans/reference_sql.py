"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each `sql/<job>.sql` file is written for DuckDB over the same tables,
registered as views under their table names. The test suite runs every
file beside its Spark job and compares the two results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("slotcast.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files("slotcast.plans").joinpath("sql", f"{name}.sql").read_text()
