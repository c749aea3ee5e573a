"""Reference SQL for DuckDB, one ``.sql`` file per job beside the jobs.

Each statement states what its job returns, over views named after the landed
tables. The test suite runs it with DuckDB and compares the rows with the
Spark job's rows.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("regaudit.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("regaudit.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
