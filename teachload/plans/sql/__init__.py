"""SQL statements (DuckDB dialect) that state what the jobs of ``teachload.plans.jobs`` return.

Each ``<job>.sql`` reads the source tables as views named after them and returns the job's rows;
the tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
