"""Plain SQL statements of what the table jobs compute, for checking them.

Each ``sql/<job>.sql`` file states one job's result in standard SQL over the
tables as views, independently of the DataFrame code that computes it.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement of job ``name``."""
    return resources.files("tributary.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    folder = resources.files("tributary.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
