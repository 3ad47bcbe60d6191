"""Runnable jobs: each takes (spark, tables_dir), scans the stored tables and returns a DataFrame.

``plain_sql(name)`` returns the plain-SQL statement of a job's result where
one can be written (DuckDB dialect over the tables as views of the same names);
tests compare the Spark plan against it.
"""

from __future__ import annotations

from importlib import resources


def plain_sql(name: str) -> str:
    """Plain-SQL statement of what job ``name`` returns (``<name>.sql`` in this package)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def plain_sql_names() -> list[str]:
    """Names of the jobs that have a plain-SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
