"""DuckDB SQL statements of what the batch jobs return, used to test them.

Each ``<job>.sql`` file states one job's result over the raw tables registered
as views under their own names; tests run it in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
